"""Rounding and number formatting that match the report's published figures.

Spark's ``round`` rounds halves up; the report rounds halves to even, either on
the scaled binary value (``round_half_even``) or on the exact binary value
(``round_exact``), and formats whole numbers with thousands separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from laborlens.functions.text import col


def round_half_even(c: Column | str, digits: int) -> Column:
    """Scale by 10^digits, round to the nearest integer (halves to even), scale back."""
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def round_exact(c: Column | str, digits: int) -> Column:
    """Round the exact binary value to ``digits`` decimals, halves to even."""
    return F.replace(F.format_number(col(c), digits), F.lit(","), F.lit("")).try_cast("double")


def thousands(c: Column | str) -> Column:
    """Whole number with comma thousands separators, halves to even: 118,000."""
    return F.format_number(col(c), 0)


def percent(part: Column | str, whole: Column | str) -> Column:
    """part / whole * 100 as a double, NULL when whole is 0."""
    return F.try_divide(col(part).cast("double"), col(whole)) * F.lit(100.0)
