"""Approximate aggregates with stated error bounds, for very large tables.

Each one trades exactness for a fixed-size per-group state: HyperLogLog++ for
distinct counts and Greenwald-Khanna summaries for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.functions.text import nonblank
from laborlens.operators.distributions import quantile_grid
from laborlens.operators.frequencies import month_rows
from laborlens.operators.joins import attach_row


def approx_quantiles(df: DataFrame, value_col: str, step: float = 0.10, accuracy: int = 10000) -> DataFrame:
    """Quantiles whose rank error is at most n / accuracy; each value is an input value."""
    grid = quantile_grid(step)
    qs = df.where(F.col(value_col).isNotNull()).agg(
        F.percentile_approx(value_col, [q for _, q in grid], accuracy).alias("_q")
    ).where(F.col("_q").isNotNull())
    labels = F.array(*[F.lit(p) for p, _ in grid])
    return qs.select(F.inline(F.arrays_zip(labels.alias("percentile"), F.col("_q").alias("value")))).withColumn(
        "percentile", F.col("percentile").cast("int")
    )


def approx_monthly_cases(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct cases per decision month, HyperLogLog++ with relative deviation ``rsd``."""
    return month_rows(df).groupBy("DECISION_MONTH").agg(
        F.approx_count_distinct("CASE_NUMBER", rsd).alias("approx_case_count")
    )


def approx_employer_cases(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct cases per stripped employer name.

    A HyperLogLog sketch with 2**``lg_k`` registers errs by about 0.8 % at 14.  An employer with few cases
    has a short list instead of registers, so the many small ones take little memory.
    """
    return (
        df.select(nonblank("EMPLOYER_NAME").alias("EMPLOYER_NAME"), "CASE_NUMBER")
        .where(F.col("EMPLOYER_NAME").isNotNull())
        .groupBy("EMPLOYER_NAME")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("CASE_NUMBER", lg_k)).alias("approx_cases"))
    )


def heavy_employers(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Employers holding at least ``share`` of the non-blank rows, with their row counts.

    Counts are combined per task before the shuffle, so only one row per
    employer and task moves; the total is attached as a scalar subquery.
    """
    named = df.select(nonblank("EMPLOYER_NAME").alias("EMPLOYER_NAME")).where(F.col("EMPLOYER_NAME").isNotNull())
    counts = named.groupBy("EMPLOYER_NAME").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows").alias("_n"))
    return (
        attach_row(counts, total)
        .where(F.col("approx_rows") >= F.lit(share) * F.col("_n"))
        .select("EMPLOYER_NAME", "approx_rows")
    )
