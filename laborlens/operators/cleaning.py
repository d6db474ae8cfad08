"""Cleaning: append releases, annualise wages, drop implausible amounts.

The cleaned table is what every report reads: both releases appended by column
name, an ``OFFERED_WAGE_ANNUAL_USD`` column, and rows whose amount exceeds the
cutoff of its stated pay unit removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.functions.wages import (
    annual_wage,
    is_unit_outlier,
    normalize_pay_unit,
    parse_amount,
    unit_cutoff,
)
from laborlens.settings import DEFAULT_YEARLY_OVERRIDE, UNIT_CUTOFFS
from laborlens.sources.tables import coerce_dates, standardize_columns

AMOUNT_COLUMN = "WAGE_RATE_OF_PAY_FROM"
UNIT_COLUMN = "WAGE_UNIT_OF_PAY"
ANNUAL_COLUMN = "OFFERED_WAGE_ANNUAL_USD"


def union_periods(*releases: DataFrame) -> DataFrame:
    """Append releases by standardised column name.

    Names are stripped and upper-cased, date fields become timestamps in every
    release (so text and timestamp releases can be appended), a column missing
    from a release is NULL for its rows, and every row is kept.
    """
    prepared = [coerce_dates(standardize_columns(r)) for r in releases]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), prepared)


def _column_or_null(df: DataFrame, name: str):
    """The column whose standardised name is that of ``name``, or NULL."""
    found = [c for c in df.columns if c.strip().upper() == name.strip().upper()]
    return F.col("`" + found[0].replace("`", "``") + "`") if found else F.lit(None).cast("string")


def wage_parts(df: DataFrame, amount_col: str = AMOUNT_COLUMN, unit_col: str = UNIT_COLUMN) -> DataFrame:
    """Add the parsed amount ``_amount`` and canonical unit ``_unit`` (missing columns count as missing)."""
    return df.withColumns(
        {
            "_amount": parse_amount(_column_or_null(df, amount_col)),
            "_unit": normalize_pay_unit(_column_or_null(df, unit_col)),
        }
    )


def add_annual_wage(
    df: DataFrame,
    amount_col: str = AMOUNT_COLUMN,
    unit_col: str = UNIT_COLUMN,
    out_col: str = ANNUAL_COLUMN,
    yearly_override: float | None = DEFAULT_YEARLY_OVERRIDE,
) -> DataFrame:
    """Append the yearly wage; an amount above ``yearly_override`` is yearly whatever its unit."""
    df = standardize_columns(df)
    parts = wage_parts(df, amount_col, unit_col)
    return parts.withColumn(out_col, annual_wage("_amount", "_unit", yearly_override)).drop("_amount", "_unit")


def drop_wage_outliers(
    df: DataFrame,
    amount_col: str = AMOUNT_COLUMN,
    unit_col: str = UNIT_COLUMN,
    cutoffs=None,
) -> DataFrame:
    """Drop rows whose amount exceeds the cutoff of the stated unit.

    Overrides in ``cutoffs`` merge into the defaults; rows with a missing amount
    or unit stay.
    """
    table = dict(UNIT_CUTOFFS)
    table.update({k.upper(): v for k, v in (cutoffs or {}).items()})
    parts = wage_parts(df, amount_col, unit_col)
    return parts.where(~is_unit_outlier("_amount", "_unit", table)).drop("_amount", "_unit")


def clean_filings(
    releases: DataFrame,
    yearly_override: float | None = DEFAULT_YEARLY_OVERRIDE,
    cutoffs=None,
) -> DataFrame:
    """The analysis table: annual wage added, unit outliers removed.

    Wages are parsed once and feed both the annual wage and the outlier test.
    """
    table = dict(UNIT_CUTOFFS)
    table.update({k.upper(): v for k, v in (cutoffs or {}).items()})
    parts = wage_parts(releases)
    return (
        parts.where(~is_unit_outlier("_amount", "_unit", table))
        .withColumn(ANNUAL_COLUMN, annual_wage("_amount", "_unit", yearly_override))
        .drop("_amount", "_unit")
    )


def wage_amounts(releases: DataFrame) -> DataFrame:
    """Every distinct non-null amount text with its parsed value."""
    return (
        releases.select(F.col(AMOUNT_COLUMN).alias("raw_amount"))
        .where(F.col("raw_amount").isNotNull())
        .distinct()
        .withColumn("amount", parse_amount("raw_amount"))
    )


def pay_units(releases: DataFrame) -> DataFrame:
    """Every distinct non-null pay-unit text with its canonical unit."""
    return (
        releases.select(F.col(UNIT_COLUMN).alias("raw_unit"))
        .where(F.col("raw_unit").isNotNull())
        .distinct()
        .withColumn("unit", normalize_pay_unit("raw_unit"))
    )


def wage_pairs(releases: DataFrame, yearly_override: float | None = DEFAULT_YEARLY_OVERRIDE) -> DataFrame:
    """Every distinct (amount text, unit text) pair with its annual wage and outlier flag."""
    pairs = releases.select(
        F.col(AMOUNT_COLUMN).alias("raw_amount"), F.col(UNIT_COLUMN).alias("raw_unit")
    ).distinct()
    return (
        pairs.withColumns({"amount": parse_amount("raw_amount"), "unit": normalize_pay_unit("raw_unit")})
        .withColumns(
            {
                "annual_wage": annual_wage("amount", "unit", yearly_override),
                "is_outlier": is_unit_outlier("amount", "unit"),
            }
        )
    )


def wage_outlier_rows(releases: DataFrame) -> DataFrame:
    """The rows the unit-cutoff rule removes, with unit, amount and cutoff."""
    parts = wage_parts(releases)
    return parts.where(is_unit_outlier("_amount", "_unit")).select(
        "CASE_NUMBER",
        "EMPLOYER_NAME",
        AMOUNT_COLUMN,
        UNIT_COLUMN,
        F.col("_unit").alias("unit"),
        F.col("_amount").alias("amount"),
        unit_cutoff("_unit").alias("cutoff"),
    )
