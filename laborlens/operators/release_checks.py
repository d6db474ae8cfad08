"""Checks and comparisons of whole releases: drift between two, what stands out in a cohort, refiled cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions.text import casefold, nonblank, upper_state
from laborlens.operators.cleaning import union_periods
from laborlens.operators.selection import in_cohort
from laborlens.settings import DATE_COLUMNS, JOB_TITLE_KEYWORDS, SOC_TARGETS


def release_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """How differently two releases fill each column.

    Shares of missing values (NULL or blank; dates that can't be read count), the
    share of new values in ``after``, and the distance between the two
    distributions from 0 (equal) to 1 (nothing in common).  All columns are counted by value in
    one scan, so only distinct values go on.
    """
    tagged = [df.withColumn("_AFTER", F.lit(side)) for side, df in enumerate((before, after))]
    rows = union_periods(*tagged)
    columns = [c for c in rows.columns if c != "_AFTER"]

    def value(c: str) -> Column:
        if c in DATE_COLUMNS:
            return F.date_format(c, "yyyy-MM-dd")
        text = F.col(c).cast("string")
        return F.when(nonblank(text).isNotNull(), text)

    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("_value")) for c in columns]))
    counts = rows.select("_AFTER", cells).groupBy("column_name", "_value").agg(
        F.count_if(F.col("_AFTER") == 0).alias("_n0"), F.count_if(F.col("_AFTER") == 1).alias("_n1")
    )
    filled = F.col("_value").isNotNull()

    def of_filled(side: int) -> Column:
        return F.sum(F.when(filled, F.col(f"_n{side}")).otherwise(0))

    totals = counts.groupBy("column_name").agg(
        *[F.try_divide(F.sum(f"_n{i}") - of_filled(i), F.sum(f"_n{i}")).alias(f"{name}_missing") for i, name in enumerate(("before", "after"))],
        *[of_filled(i).alias(f"_all{i}") for i in (0, 1)],
        F.try_divide(F.sum(F.when(filled & (F.col("_n0") == 0), F.col("_n1")).otherwise(0)), of_filled(1)).alias("new_share"),
    )
    gap = F.abs(F.try_divide("_n0", "_all0") - F.try_divide("_n1", "_all1"))
    distances = counts.where(filled).join(F.broadcast(totals.select("column_name", "_all0", "_all1")), "column_name")
    distances = distances.groupBy("column_name").agg((F.sum(gap) / 2).alias("distance"))
    listed = before.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    found = listed.join(totals, "column_name", "left").join(distances, "column_name", "left")
    return found.select("column_name", "before_missing", "after_missing", "new_share", "distance")


STANDOUT_FIELDS = ("EMPLOYER_NAME", "EMPLOYER_STATE", "WORKSITE_STATE")


def cohort_standouts(clean: DataFrame, soc_targets=SOC_TARGETS, keywords=JOB_TITLE_KEYWORDS, fields=STANDOUT_FIELDS) -> DataFrame:
    """How much more, or less, frequent each employer and state is inside a cohort than among all other filings.

    The score is the log-likelihood ratio of the two shares (G-test), negative
    for values that are rarer inside.
    """
    cohorts = ("data_positions", "transfers")
    inside = [in_cohort(clean, cohort, soc_targets, keywords).alias(cohort) for cohort in cohorts]
    cells = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), nonblank(f).alias("value")) for f in fields]))
    values = clean.select(*inside, *fields).select(*cohorts, cells).where(F.col("value").isNotNull()).groupBy("field", "value")
    values = values.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(cohort).alias(cohort) for cohort in cohorts])
    each = F.inline(F.array(*[F.struct(F.lit(c).alias("cohort"), F.col(c).alias("cohort_rows"), (F.col("_rows") - F.col(c)).alias("other_rows")) for c in cohorts]))
    counts = values.select("field", "value", each)
    totals = counts.groupBy("cohort", "field").agg(F.sum("cohort_rows").alias("_n"), F.sum("other_rows").alias("_m"))
    a, b, n, m = (F.col(c).cast("double") for c in ("cohort_rows", "other_rows", "_n", "_m"))
    share = (a + b) / (n + m)

    def term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)

    score = 2 * (term(a, n * share) + term(b, m * share) + term(n - a, n * (1 - share)) + term(m - b, m * (1 - share)))
    sign = F.when(F.coalesce(a * m < b * n, F.lit(False)), -1.0).otherwise(1.0)
    return counts.where(F.col("cohort_rows") > 0).join(F.broadcast(totals), ["cohort", "field"]).select(
        "cohort", "field", "value", "cohort_rows", "other_rows",
        (a / n).alias("cohort_share"), F.try_divide(b, m).alias("other_share"), F.round(sign * score, 2).alias("score"),
    )


WITHDRAWN = ("withdrawn", "certified - withdrawn")


def withdrawn_refilings(df: DataFrame) -> DataFrame:
    """For each withdrawn case the nearest case for the same job that was not withdrawn.

    Jobs are the same if employer, job title and worksite state agree on some row of
    each.  Within a job, cases are first reduced to one per day; running windows
    in both directions then carry the nearest day along, so no pairs are formed.
    """
    day = F.min(F.to_date("RECEIVED_DATE")).alias("_day")
    withdrawn = F.coalesce(casefold(nonblank("CASE_STATUS")).isin(*WITHDRAWN), F.lit(False))
    job = ["_employer", "_title", "_state"]
    rows = df.select(
        "CASE_NUMBER", "RECEIVED_DATE", withdrawn.alias("_withdrawn"),
        casefold(nonblank("EMPLOYER_NAME")).alias("_employer"), casefold(nonblank("JOB_TITLE")).alias("_title"), upper_state("WORKSITE_STATE").alias("_state"),
    ).where(F.col("CASE_NUMBER").isNotNull())
    cases = rows.groupBy("CASE_NUMBER").agg(day, F.max("_withdrawn").alias("_withdrawn"), F.collect_set(F.struct(*job)).alias("_jobs"))
    jobs = cases.where(F.col("_day").isNotNull()).select("CASE_NUMBER", "_day", "_withdrawn", F.inline("_jobs")).dropna(subset=job)

    days = jobs.groupBy(*job, "_day").agg(F.min(F.when(~F.col("_withdrawn"), F.col("CASE_NUMBER"))).alias("_open"))
    other = F.when(F.col("_open").isNotNull(), F.struct("_day", "_open"))
    same_job = Window.partitionBy(*job)
    near = days.select(
        *job, "_day",
        F.last(other, ignorenulls=True).over(same_job.orderBy("_day")).alias("_earlier"),
        F.last(other, ignorenulls=True).over(same_job.orderBy(F.desc("_day"))).alias("_later"),
    )

    def candidate(side: str) -> Column:
        apart = F.date_diff(F.col(side)["_day"], F.col("_day")).cast("long")
        return F.when(F.col(side).isNotNull(), F.struct(F.abs(apart).alias("_far"), (-apart).alias("_back"), F.col(side)["_open"].alias("_case")))

    found = jobs.where("_withdrawn").join(near, [*job, "_day"])
    best = found.groupBy("CASE_NUMBER").agg(F.min(F.least(candidate("_earlier"), candidate("_later"))).alias("_best"))
    return cases.where("_withdrawn").select("CASE_NUMBER").join(best, "CASE_NUMBER", "left").select(
        "CASE_NUMBER", F.col("_best._case").alias("other_case"), (-F.col("_best._back")).alias("days_apart")
    )
