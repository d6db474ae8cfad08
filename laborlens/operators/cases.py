"""Case-level work: repeated cases, the per-case merge, changes between releases, processing times, integer validation."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.functions.dates import month_key
from laborlens.functions.text import is_integer_text, nonblank, tags
from laborlens.operators.cleaning import union_periods
from laborlens.settings import DATE_COLUMNS, INTEGER_FIELDS
from laborlens.sources.tables import coerce_dates, path_exists, standardize_columns

# Bounds the hash values that are broadcast to find cases of two releases.
CASE_MARKS = 1 << 22


def repeated_cases(releases: dict[str, DataFrame]) -> DataFrame:
    """Case numbers on two or more rows across releases, with counts per release.

    ``releases`` maps a release name to its rows.  ``distinct_rows`` counts
    distinct full rows after the releases are aligned by column name.  Row
    counts per case come from the case column alone; the full-row distinct
    runs only over the rows of repeated cases (a semi join), spread by the
    whole row.
    """
    names = list(releases)
    tagged = [df.withColumn("_RELEASE", F.lit(name)) for name, df in releases.items()]
    union = union_periods(*tagged)
    per_case = (
        union.groupBy("CASE_NUMBER")
        .agg(*[F.count_if(F.col("_RELEASE") == F.lit(n)).alias(f"_n{i}") for i, n in enumerate(names)])
        .withColumn("rows", sum((F.col(f"_n{i}") for i in range(len(names))), F.lit(0)).cast("bigint"))
        .where(F.col("rows") >= 2)
    )
    row_cols = [c for c in union.columns if c != "_RELEASE"]
    distinct_rows = (
        union.join(per_case.select("CASE_NUMBER"), "CASE_NUMBER", "left_semi")
        .select(*row_cols)
        .distinct()
        .groupBy("CASE_NUMBER")
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    return per_case.join(distinct_rows, "CASE_NUMBER")


def case_rows_summary(rows: DataFrame, priority: int) -> DataFrame:
    """One row per case of a release: its best (priority, decision date, status) and row count."""
    return rows.groupBy("CASE_NUMBER").agg(
        F.max(F.struct(F.lit(priority).alias("priority"), F.col("DECISION_DATE").alias("date"), F.col("CASE_STATUS").alias("status"))).alias("best"),
        F.count(F.lit(1)).alias("rows_merged"),
    )


def merge_case_summaries(current: DataFrame | None, update: DataFrame) -> DataFrame:
    """Upsert release summaries: a higher-priority release wins, then the latest decision date.

    Row counts add up.  The status comes from a row carrying the winning date.
    """
    if current is None:
        return update
    both = current.select("CASE_NUMBER", "best", "rows_merged").unionByName(update)
    return both.groupBy("CASE_NUMBER").agg(F.max("best").alias("best"), F.sum("rows_merged").alias("rows_merged"))


class CaseTable:
    """A per-case table under ``path``, merged release by release.

    Every merge writes a new version folder and then appends a line naming the
    release and version to a small log table, so merging a release that is
    already logged changes nothing, and an interrupted merge leaves the last
    logged version current.
    """

    def __init__(self, spark: SparkSession, path: str, source_names: dict[int, str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.source_names = source_names
        self.log_path = f"{self.path}/_merged_releases"

    def _log(self) -> list:
        if not path_exists(self.spark, self.log_path):
            return []
        return self.spark.read.parquet(self.log_path).orderBy("sequence").collect()

    def merged_releases(self) -> list[str]:
        return [e["release"] for e in self._log()]

    def current(self) -> DataFrame | None:
        log = self._log()
        if not log:
            return None
        return self.spark.read.parquet(log[-1]["version"])

    def merge(self, release: str, rows: DataFrame, priority: int) -> DataFrame:
        """Merge one release's rows (with parsed DECISION_DATE) into the table."""
        log = self._log()
        if release in [e["release"] for e in log]:
            return self.current()
        merged = merge_case_summaries(self.current(), case_rows_summary(rows, priority))
        version = f"{self.path}/v-{uuid.uuid4().hex}"
        merged.write.mode("error").parquet(version)
        entry = self.spark.createDataFrame(
            [(len(log), release, version)], "sequence int, release string, version string"
        )
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return self.spark.read.parquet(version)

    def view(self) -> DataFrame:
        """The table with its public columns: case, winning release, date, status, row count."""
        current = self.current()
        if current is None:
            raise ValueError("nothing merged yet")
        source = None
        for prio, name in self.source_names.items():
            cond = F.col("best.priority") == F.lit(prio)
            source = F.when(cond, F.lit(name)) if source is None else source.when(cond, F.lit(name))
        return current.select(
            "CASE_NUMBER",
            source.alias("source"),
            F.col("best.date").alias("DECISION_DATE"),
            F.col("best.status").alias("CASE_STATUS"),
            F.col("rows_merged").cast("bigint").alias("rows_merged"),
        )


def invalid_integer_values(df: DataFrame, columns=INTEGER_FIELDS) -> DataFrame:
    """One row per row and field whose value is NULL or not integer text.

    The rows are unpivoted with ``inline`` over the present fields, so one scan
    covers every field.
    """
    present = [c for c in columns if c in df.columns]
    entries = tags(
        [(~is_integer_text(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))) for c in present],
        "struct<column_name:string,raw_value:string>",
    )
    return df.select("CASE_NUMBER", F.inline(entries))


def release_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Fields whose values differ between two releases, for cases in both.

    For every case and field that both releases have, the sets of distinct
    non-null values are compared: text as stored, dates by day.  Whole rows are
    moved only if their case number's mark, one of ``CASE_MARKS`` hash values,
    occurs for a case of both releases; the few others that share a mark drop
    out once their case is complete.
    """
    releases = [coerce_dates(standardize_columns(df)) for df in (before, after)]
    fields = [c for c in releases[0].columns if c in releases[1].columns and c != "CASE_NUMBER"]

    def text(c: str) -> Column:
        return F.date_format(c, "yyyy-MM-dd") if c in DATE_COLUMNS else F.col(c).cast("string")

    sides = [df.select("CASE_NUMBER", F.lit(side).alias("_side"), *[text(c).alias(c) for c in fields]) for side, df in enumerate(releases)]
    rows = sides[0].unionByName(sides[1]).where(F.col("CASE_NUMBER").isNotNull()).withColumn("_hash", F.xxhash64("CASE_NUMBER"))
    in_both = F.min("_side") < F.max("_side")
    mark = F.pmod("_hash", F.lit(CASE_MARKS)).alias("_mark")
    marks = rows.groupBy("_hash").agg(in_both.alias("_in_both")).where("_in_both").select(mark).distinct()
    marked = rows.select("*", mark).join(F.broadcast(marks), "_mark", "left_semi")

    def values(c: str, side: int) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("_side") == side, F.col(c))))

    # Rows are brought together before they are grouped: sets of nearly unique cases take more room than the rows.
    sets = marked.repartition("CASE_NUMBER").groupBy("CASE_NUMBER").agg(
        in_both.alias("_in_both"),
        *[F.struct(F.lit(c).alias("column_name"), values(c, 0).alias("before"), values(c, 1).alias("after")).alias(c) for c in fields],
    )
    changes = sets.where("_in_both").select("CASE_NUMBER", F.inline(F.array(*fields)))
    return changes.where(F.col("before") != F.col("after"))


def processing_times(df: DataFrame) -> DataFrame:
    """Days from receipt to decision per month of receipt and visa class.

    Undecided rows and rows decided before they were received are counted apart;
    with the decided ones they add up to the group's rows.  Days take few
    distinct values, so exact quantiles of any group stay small.
    """
    days = F.date_diff("DECISION_DATE", "RECEIVED_DATE").cast("long")
    rows = df.where(F.col("RECEIVED_DATE").isNotNull()).select(
        month_key("RECEIVED_DATE").alias("received_month"), F.upper(nonblank("VISA_CLASS")).alias("visa_class"), days.alias("_days")
    )
    decided = F.when(F.col("_days") >= 0, F.col("_days"))
    return rows.groupBy("received_month", "visa_class").agg(
        F.count(decided).alias("decided_rows"),
        F.count_if(F.col("_days").isNull()).alias("undecided_rows"),
        F.count_if(F.col("_days") < 0).alias("impossible_rows"),
        F.percentile(decided, 0.5).alias("median_days"),
        F.percentile(decided, 0.9).alias("p90_days"),
    )
