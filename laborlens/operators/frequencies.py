"""Counts and shares: category shares, top-N rankings, flag shares, case totals, months.

Every aggregate takes an optional list of group columns (``by``), which is how
the cohort report computes all cohorts in one pass over the cleaned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions.dates import month_key
from laborlens.functions.rounding import percent, round_exact, round_half_even
from laborlens.functions.text import decimal_value, integer_value, nonblank, tags, upper_state
from laborlens.operators.joins import join_group_table


def _keys(by) -> list[str]:
    return list(by or [])


def _grouped(df: DataFrame, by) -> tuple[DataFrame, list[str], list[str]]:
    """Group columns to use, adding a constant one when there are none.

    Returns the frame, the group keys and the keys to keep in the output, so
    per-group totals are always a small keyed table joined back by key.
    """
    keys = _keys(by)
    if keys:
        return df, keys, keys
    return df.withColumn("_group", F.lit(0)), ["_group"], []


def value_shares(df: DataFrame, value, by=None, digits: int = 2, weight: str | None = None) -> DataFrame:
    """Rows per distinct non-null value and its share of the non-null rows.

    ``value`` is a column name or expression; values are compared as given
    (no stripping).  ``weight`` names a column of ready-made counts to sum
    instead of counting rows.  The share is rounded halves-to-even.
    """
    v = F.col(value) if isinstance(value, str) else value
    w = F.col(weight) if weight else F.lit(1)
    df, keys, out_keys = _grouped(df.select(*_keys(by), v.alias("value"), w.alias("_w")), by)
    counts = (
        df.where(F.col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(F.sum("_w").cast("bigint").alias("count"))
    )
    totals = counts.groupBy(*keys).agg(F.sum("count").alias("_total"))
    return join_group_table(counts, totals, keys).select(
        *out_keys, "value", "count", round_half_even(percent("count", "_total"), digits).alias("pct")
    )


def top_n_other(df: DataFrame, label, n: int | None = 40, by=None, digits: int = 1, weight: str | None = None) -> DataFrame:
    """Top-``n`` labels by rows plus an ``Other`` row for the rest.

    ``weight`` names a column of pre-aggregated row counts to sum instead of
    counting rows.

    Labels are stripped (case kept); NULL and blank labels are dropped.  Ties
    break on the label.  ``Other`` is added, with ``is_other`` true, only when
    more than ``n`` labels exist; ``n`` of ``None`` or <= 0 keeps every label.
    Shares are of the non-blank rows, rounded halves-to-even.
    """
    lab = nonblank(F.col(label) if isinstance(label, str) else label)
    w = F.col(weight) if weight else F.lit(1)
    df, keys, out_keys = _grouped(df.select(*_keys(by), lab.alias("value"), w.alias("_w")), by)
    counts = (
        df.where(F.col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(F.sum("_w").cast("bigint").alias("count"))
    )
    order = Window.partitionBy(*keys).orderBy(F.desc("count"), F.asc("value"))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    keep_all = n is None or n <= 0
    top = ranked if keep_all else ranked.where(F.col("rank") <= n)
    totals = counts.groupBy(*keys).agg(F.sum("count").alias("_total"), F.count(F.lit(1)).alias("_labels"))
    top = top.withColumn("is_other", F.lit(False))
    if not keep_all:
        top_sums = top.groupBy(*keys).agg(F.sum("count").alias("_top"))
        other = join_group_table(totals, top_sums, keys).where(F.col("_labels") > n).select(
            *keys,
            F.lit("Other").alias("value"),
            (F.col("_total") - F.col("_top")).alias("count"),
            F.lit(n + 1).alias("rank"),
            F.lit(True).alias("is_other"),
        )
        top = top.unionByName(other)
    return join_group_table(top, totals, keys).select(
        *out_keys,
        F.col("rank").cast("int").alias("rank"),
        "value",
        "count",
        round_half_even(percent("count", "_total"), digits).alias("pct"),
        "is_other",
    )


def nonzero_shares(df: DataFrame, columns, cohorts: dict | None = None) -> DataFrame:
    """Per column: rows whose value is a number above zero, out of all rows.

    ``cohorts`` maps a cohort name to a boolean column; all cohorts and columns
    are counted in one aggregate over the table.  Missing columns are skipped.
    The share is rounded like Python's ``round`` on the exact value and is NULL
    for an empty cohort.
    """
    cohorts = cohorts or {"all": F.lit(True)}
    present = [c for c in columns if c in df.columns]
    aggs = []
    for name, member in cohorts.items():
        aggs.append(F.count_if(member).alias(f"_total_{name}"))
        for c in present:
            aggs.append(F.count_if(member & F.coalesce(decimal_value(c) > 0, F.lit(False))).alias(f"_nz_{name}_{c}"))
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("cohort"),
            F.lit(c).alias("variable"),
            F.col(f"_nz_{name}_{c}").alias("nonzero_count"),
            F.col(f"_total_{name}").alias("total_rows"),
        )
        for name in cohorts
        for c in present
    ]
    out = row.select(F.inline(F.array(*entries)))
    return out.withColumn("pct_nonzero", round_exact(percent("nonzero_count", "total_rows"), 1))


def case_totals(df: DataFrame, by=None) -> DataFrame:
    """Distinct non-null cases and summed integer-text worker positions (NULL if the sum needs more than 64 bits)."""
    keys = _keys(by)
    return df.groupBy(*keys).agg(
        F.count_distinct("CASE_NUMBER").alias("total_cases"),
        F.coalesce(F.sum(integer_value("TOTAL_WORKER_POSITIONS").cast("decimal(20,0)")), F.lit(0)).try_cast("bigint").alias("total_positions"),
    )


def monthly_cases(df: DataFrame, by=None, date_col: str = "DECISION_DATE", fallback_col: str = "RECEIVED_DATE") -> DataFrame:
    """Distinct cases per month of the decision date.

    The fallback date is used for a whole group only when its decision date is
    NULL on every row; otherwise rows without a decision date are dropped.
    Rows are first reduced to distinct (group, decision month, fallback month,
    case); the per-group choice and the counts both read that one shuffle.
    """
    df, keys, out_keys = _grouped(df, by)
    pairs = df.select(
        *keys,
        month_key(date_col).alias("_dm"),
        month_key(fallback_col).alias("_fm"),
        "CASE_NUMBER",
    ).distinct()
    # Counting dated pairs (rather than a max, which ignores duplicates) keeps
    # this aggregate reading the distinct pairs, so both uses share one shuffle.
    flags = pairs.groupBy(*keys).agg((F.count_if(F.col("_dm").isNotNull()) > 0).alias("_has_date"))
    chosen = F.when(F.col("_has_date"), F.col("_dm")).otherwise(F.col("_fm"))
    return (
        join_group_table(pairs, flags, keys)
        .select(*keys, chosen.alias("DECISION_MONTH"), "CASE_NUMBER")
        .where(F.col("DECISION_MONTH").isNotNull())
        .groupBy(*keys, "DECISION_MONTH")
        .agg(F.count_distinct("CASE_NUMBER").alias("CASE_COUNT"))
        .select(*out_keys, "DECISION_MONTH", "CASE_COUNT")
    )


def monthly_cases_by_state(df: DataFrame, date_col: str = "DECISION_DATE", fallback_col: str = "RECEIVED_DATE") -> DataFrame:
    """Distinct cases per decision month and cleaned worksite state.

    The month rule is decided over the whole table (all states, blank ones
    too); like :func:`monthly_cases` it reads one shuffle of distinct
    (months, state, case) rows for both the rule and the counts.  Case
    numbers are never NULL, so every stated group counts at least one case.
    """
    pairs = df.select(
        month_key(date_col).alias("_dm"),
        month_key(fallback_col).alias("_fm"),
        upper_state("WORKSITE_STATE").alias("WORKSITE_STATE"),
        "CASE_NUMBER",
    ).distinct().withColumn("_group", F.lit(0))
    flags = pairs.groupBy("_group").agg((F.count_if(F.col("_dm").isNotNull()) > 0).alias("_has_date"))
    chosen = F.when(F.col("_has_date"), F.col("_dm")).otherwise(F.col("_fm"))
    # Rows without a state are dropped after counting (their count is 0), not
    # before: a filter on the state would be pushed below the distinct on one
    # branch only, and the two branches would read the source twice.
    stated_case = F.when(F.col("WORKSITE_STATE").isNotNull(), F.col("CASE_NUMBER"))
    return (
        join_group_table(pairs, flags, ["_group"])
        .select(chosen.alias("DECISION_MONTH"), "WORKSITE_STATE", "CASE_NUMBER")
        .where(F.col("DECISION_MONTH").isNotNull())
        .groupBy("DECISION_MONTH", "WORKSITE_STATE")
        .agg(F.count_distinct(stated_case).alias("CASE_COUNT"))
        .where(F.col("CASE_COUNT") > 0)
    )


def month_rows(df: DataFrame, by=None, date_col: str = "DECISION_DATE", fallback_col: str = "RECEIVED_DATE") -> DataFrame:
    """Rows with the ``DECISION_MONTH`` they count in; rows without a date are dropped.

    The fallback date serves a whole group only when its decision date is NULL
    on every row (no per-row fallback).  That choice is a one-row-per-group
    aggregate broadcast back to the rows.
    """
    df, keys, _ = _grouped(df, by)
    flags = df.groupBy(*keys).agg(F.max(F.col(date_col).isNotNull()).alias("_has_date"))
    chosen = F.when(F.col("_has_date"), F.col(date_col)).otherwise(F.col(fallback_col))
    return (
        join_group_table(df, flags, keys)
        .withColumn("DECISION_MONTH", month_key(chosen))
        .where(F.col("DECISION_MONTH").isNotNull())
        .drop("_has_date", "_group")
    )


def flagged_employers(df: DataFrame, flags=("H_1B_DEPENDENT", "SUPPORT_H1B"), answer: str = "Yes") -> DataFrame:
    """Distinct employer names (NULL is one value) per flag answered exactly ``answer``."""
    hits = tags([(F.coalesce(F.col(f) == F.lit(answer), F.lit(False)), F.lit(f)) for f in flags])
    return (
        df.select(F.explode(hits).alias("flag_column"), "EMPLOYER_NAME")
        .distinct()
    )


def flagged_employer_counts(spark, flagged: DataFrame, flags=("H_1B_DEPENDENT", "SUPPORT_H1B")) -> DataFrame:
    """Number of distinct flagged employers per flag, zero when none."""
    counts = flagged.groupBy("flag_column").agg(F.count(F.lit(1)).alias("employers"))
    dim = spark.createDataFrame([(f,) for f in flags], "flag_column string")
    return dim.join(counts, "flag_column", "left").select(
        "flag_column", F.coalesce("employers", F.lit(0)).cast("bigint").alias("employers")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Each column's type and non-null count against the row count, in one pass."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_nn_{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn_{i}").alias("non_null_count"),
            F.col("_rows").alias("row_count"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*entries)))
