"""Wage expressions: parse free-text amounts, normalise pay units, annualise, flag outliers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from laborlens.functions.text import WHITESPACE, col, ustrip
from laborlens.settings import ANNUAL_FACTORS, UNIT_CUTOFFS

# A plain positive decimal: optional '+', digits with an optional point (or a
# point and digits), and an exponent without a minus sign.
AMOUNT_TEXT = r"^\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]\+?[0-9]+)?$"

CANONICAL_UNITS = ("HOUR", "WEEK", "BI-WEEKLY", "MONTH", "YEAR")


def parse_amount(c: Column | str) -> Column:
    """Money text -> double.

    Drops every '$', ',' and white-space character, keeps the text before the
    first '-' (so a range gives its lower end) and parses a plain decimal.
    Anything else, including negative numbers and those too large for a double, is NULL.
    """
    cleaned = F.translate(col(c), "$," + WHITESPACE, "")
    head = F.substring_index(cleaned, "-", 1)
    number = F.regexp_extract(head, "^(" + AMOUNT_TEXT[1:-1] + ")$", 1)
    return F.nullif(F.nullif(number, F.lit("")).try_cast("double"), F.lit(float("inf")))


def normalize_pay_unit(c: Column | str) -> Column:
    """Pay unit text -> HOUR, WEEK, BI-WEEKLY, MONTH, YEAR or NULL."""
    t = F.replace(F.upper(ustrip(c)), F.lit("_"), F.lit("-"))
    return F.try_element_at(_constant_map(UNIT_SPELLINGS), t)


# Accepted pay-unit spellings after strip, upper-casing and '_' -> '-'.
UNIT_SPELLINGS = {"HOUR": "HOUR", "WEEK": "WEEK", "BIWEEKLY": "BI-WEEKLY", "BI-WEEKLY": "BI-WEEKLY", "MONTH": "MONTH", "YEAR": "YEAR"}


def _constant_map(table: Mapping) -> Column:
    """A literal map; looking a value up reads it once, unlike a chain of CASE branches."""
    if not table:
        return F.create_map().cast("map<string,double>")
    return F.create_map(*[F.lit(x) for kv in table.items() for x in kv])


def _unit_lookup(unit: Column, table: Mapping[str, float]) -> Column:
    return F.try_element_at(_constant_map({k: float(v) for k, v in table.items()}), unit)


def annualize(amount: Column | str, unit: Column | str, factors: Mapping[str, float] = ANNUAL_FACTORS) -> Column:
    """Amount times the unit's yearly factor; NULL when either is missing."""
    return col(amount) * _unit_lookup(col(unit), factors)


def annual_wage(
    amount: Column | str,
    unit: Column | str,
    yearly_override: float | None,
    factors: Mapping[str, float] = ANNUAL_FACTORS,
) -> Column:
    """Yearly wage: an amount above the override is yearly whatever its unit.

    ``amount`` is a parsed double and ``unit`` a canonical unit.  ``None`` turns
    the override off.
    """
    a = col(amount)
    scaled = annualize(a, unit, factors)
    if yearly_override is None:
        return scaled
    return F.when(a > F.lit(float(yearly_override)), a).otherwise(scaled)


def unit_cutoff(unit: Column | str, cutoffs: Mapping[str, float] = UNIT_CUTOFFS) -> Column:
    """Largest plausible amount for a canonical unit, NULL when it has none."""
    return _unit_lookup(col(unit), {k.upper(): v for k, v in cutoffs.items()})


def is_unit_outlier(amount: Column | str, unit: Column | str, cutoffs: Mapping[str, float] = UNIT_CUTOFFS) -> Column:
    """True when the amount exceeds the cutoff of its stated unit; missing values never do."""
    return F.coalesce(col(amount) > unit_cutoff(unit, cutoffs), F.lit(False))
