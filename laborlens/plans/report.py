"""Report tables computed from the cleaned filing table.

Every builder takes the cleaned table (both releases, annual wage, unit
outliers removed), so the cohort report can compute all of them from one
written copy.  Cohort tables explode each row into the cohorts it belongs to
and aggregate once with ``cohort`` as a group key.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.functions.text import integer_value, nonblank, upper_state
from laborlens.operators import cleaning, distributions, frequencies, selection
from laborlens.settings import ATTESTATION_FLAGS, PETITION_FLAGS, ROLE_RULES, Settings

WAGE = cleaning.ANNUAL_COLUMN
ROLES = [r[0] for r in ROLE_RULES]
SETTINGS = Settings()


def _cohorts(clean: DataFrame, cohorts, settings: Settings = SETTINGS) -> DataFrame:
    return selection.with_cohorts(clean, cohorts, settings.soc_targets, settings.job_title_keywords)


def case_totals(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Distinct cases and summed worker positions per cohort (every cohort listed)."""
    totals = frequencies.case_totals(_cohorts(clean, selection.COHORTS, settings), by=["cohort"])
    return selection.cohort_frame(spark).join(totals, "cohort", "left").select(
        "cohort",
        F.coalesce("total_cases", F.lit(0)).cast("bigint").alias("total_cases"),
        F.coalesce("total_positions", F.lit(0)).cast("bigint").alias("total_positions"),
    )


def release_totals(spark: SparkSession, clean: DataFrame, releases, settings: Settings = SETTINGS) -> DataFrame:
    """Rows, distinct cases, positions and median wage per release and cohort, and over all releases together.

    ``clean`` has a ``RELEASE`` column.  Every release is listed with every
    cohort.  Rows are aggregated per release once; the figures over all releases
    (release ``all``) are put together from those.
    """
    everything = "all"
    if everything in releases:
        raise ValueError(f"a release can't be called {everything!r}")
    rows = _cohorts(clean, selection.COHORTS, settings).withColumnRenamed("RELEASE", "release")
    both = F.explode(F.array(F.col("release"), F.lit(everything)))
    keys = ["release", "cohort"]

    positions = F.sum(integer_value("TOTAL_WORKER_POSITIONS").cast("decimal(19,0)")).alias("total_positions")
    sums = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), positions)
    sums = sums.withColumn("release", both).groupBy(*keys).agg(F.sum("rows").alias("rows"), F.sum("total_positions").alias("total_positions"))

    seen = rows.where(F.col("CASE_NUMBER").isNotNull()).groupBy("cohort", "CASE_NUMBER").agg(F.collect_set("release").alias("_in"))
    cases = seen.select("cohort", F.explode(F.array_append("_in", F.lit(everything))).alias("release"))
    cases = cases.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_cases"))

    counts = distributions.value_counts(rows, WAGE, keys).withColumn("release", both)
    counts = counts.groupBy(*keys, WAGE).agg(F.sum("_freq").alias("_freq"))
    medians = distributions.exact_quantiles(counts, WAGE, [0.5], keys).select(*keys, F.col("_q")[0].alias("median_annual"))

    listed = [(release, cohort) for release in (*releases, everything) for cohort in selection.COHORTS]
    out = spark.createDataFrame(listed, "release string, cohort string")
    for part in (sums, cases, medians):
        out = out.join(part, keys, "left")
    return out.select(
        *keys,
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("total_cases", F.lit(0)).cast("bigint").alias("total_cases"),
        F.coalesce("total_positions", F.lit(0)).cast("decimal(38,0)").alias("total_positions"),
        "median_annual",
    )


def monthly_cases(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Distinct cases per decision month and cohort."""
    return frequencies.monthly_cases(_cohorts(clean, selection.COHORTS, settings), by=["cohort"])


def monthly_cases_by_worksite_state(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Distinct cases per decision month and worksite state."""
    return frequencies.monthly_cases_by_state(clean)


def status_shares(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Case status distribution for all filings and data positions."""
    rows = _cohorts(clean, ("all", "data_positions"), settings)
    return frequencies.value_shares(rows, "CASE_STATUS", by=["cohort"])


def visa_class_shares(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Visa class distribution: upper-cased for all filings, as stored for data positions."""
    rows = _cohorts(clean, ("all", "data_positions"), settings)
    value = F.when(F.col("cohort") == "all", F.upper("VISA_CLASS")).otherwise(F.col("VISA_CLASS"))
    return frequencies.value_shares(rows, value, by=["cohort"])


def full_time_shares(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Full-time position answers over the cleaned filings."""
    return frequencies.value_shares(clean, "FULL_TIME_POSITION")


def worker_positions_shares(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Stated worker positions per filing row, as stored."""
    return frequencies.value_shares(clean, "TOTAL_WORKER_POSITIONS")


def dependency_shares(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Answers to the two employer attestations over the cleaned filings."""
    rows = clean.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("flag_column"), F.col(f).alias("value")) for f in ATTESTATION_FLAGS]))
    )
    return frequencies.value_shares(rows, "value", by=["flag_column"])


def petition_flag_shares(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Share of rows with each petition flag above zero, for all filings and data positions."""
    df = clean
    position = selection.in_cohort(clean, "data_positions", settings.soc_targets, settings.job_title_keywords)
    member = {"all": F.lit(True), "data_positions": position}
    return frequencies.nonzero_shares(df, PETITION_FLAGS, member)


def support_shares_when_dependent(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """SUPPORT_H1B answers among rows whose employer answers exactly 'Yes' to H_1B_DEPENDENT."""
    dependent = clean.where(F.col("H_1B_DEPENDENT") == F.lit("Yes"))
    return frequencies.value_shares(dependent, "SUPPORT_H1B")


def flagged_employers(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Distinct employer names answering exactly 'Yes' to each attestation."""
    return frequencies.flagged_employers(clean, ATTESTATION_FLAGS)


def flagged_employer_counts(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Number of distinct employers answering exactly 'Yes' to each attestation."""
    flagged = frequencies.flagged_employers(clean, ATTESTATION_FLAGS)
    return frequencies.flagged_employer_counts(spark, flagged, ATTESTATION_FLAGS)


def _ranking(clean, label, n, cohorts, settings) -> DataFrame:
    rows = _cohorts(clean, cohorts, settings)
    return frequencies.top_n_other(rows, label, n, by=["cohort"])


def top_occupations(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """The 30 most frequent occupations plus Other, over all cleaned filings."""
    return _ranking(clean, "SOC_TITLE", settings.top_n_occupations, ("all",), settings)


def top_occupations_by_cohort(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """The 40 most frequent occupations plus Other, for every cohort."""
    return _ranking(clean, "SOC_TITLE", settings.top_n_labels, selection.COHORTS, settings)


def top_employers(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """The 40 largest employers plus Other, per cohort."""
    return _ranking(clean, "EMPLOYER_NAME", settings.top_n_labels, selection.COHORTS, settings)


def top_employer_states(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Employer state ranking, top 40 plus Other, per cohort."""
    return _ranking(clean, "EMPLOYER_STATE", settings.top_n_labels, selection.COHORTS, settings)


def top_worksite_states(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Worksite state ranking, top 40 plus Other, per cohort."""
    return _ranking(clean, "WORKSITE_STATE", settings.top_n_labels, selection.COHORTS, settings)


# ---------------------------------------------------------------- wage distributions


def occupation_medians(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Median annual wage of every occupation with at least 50 wage rows."""
    return distributions.occupation_medians(clean, WAGE, settings.min_group_rows)


def occupation_median_extremes(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """The ten highest and ten lowest occupation medians among occupations with enough rows (``min_extreme_rows``)."""
    meds = distributions.occupation_medians(clean, WAGE, settings.min_extreme_rows)
    return distributions.median_extremes(meds, "SOC_TITLE", settings.extremes)


def occupation_state_medians(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Median annual wage per occupation and worksite state, for pairs with at least 50 rows."""
    df = clean.select(
        nonblank("SOC_TITLE").alias("SOC_TITLE"), upper_state("WORKSITE_STATE").alias("WORKSITE_STATE"), WAGE
    ).where(F.col("SOC_TITLE").isNotNull() & F.col("WORKSITE_STATE").isNotNull())
    return distributions.group_medians(df, ["SOC_TITLE", "WORKSITE_STATE"], WAGE, settings.min_group_rows)


def wage_deciles(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Deciles of annual wage over the cleaned filings, with a formatted value."""
    return distributions.quantile_table(clean, WAGE, settings.quantile_step, formatted=True)


def wage_deciles_by_cohort(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Deciles of annual wage for every cohort, with a formatted value."""
    return distributions.quantile_table(
        _cohorts(clean, selection.COHORTS, settings), WAGE, settings.quantile_step, by=["cohort"], formatted=True
    )


def wage_summary(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of annual wage."""
    return distributions.describe_numeric(clean, WAGE)


def wage_box_stats(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Box-plot statistics of annual wage over the cleaned filings."""
    return distributions.box_stats(clean, WAGE).drop("n")


def wage_box_outliers(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Cleaned rows whose annual wage lies beyond the box-plot whiskers."""
    df = clean.select("CASE_NUMBER", "EMPLOYER_NAME", "SOC_TITLE", WAGE)
    stats = distributions.box_stats(df, WAGE)
    return distributions.box_outliers(df, stats, WAGE)


def _role_wages_by_cohort(clean, settings) -> DataFrame:
    rows = _cohorts(clean, ("all", "transfers"), settings)
    return selection.role_wages(rows, WAGE, keep=("cohort",))


def role_box_stats(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Box-plot statistics of annual wage per analytics role, for all filings and transfers."""
    stats = distributions.box_stats(_role_wages_by_cohort(clean, settings), WAGE, by=["cohort", "role"])
    return stats.select("cohort", "role", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def role_deciles(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Wide decile table of annual wage by analytics role, for all filings and transfers."""
    groups = selection.cohort_frame(spark, ("all", "transfers"))
    return distributions.role_quantiles(
        _role_wages_by_cohort(clean, settings), ROLES, settings.quantile_step, by=["cohort"], groups=groups
    )


def employer_wage_trend(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Median annual wage per decision month for the ``top_n_labels`` largest employers.

    Employers are ranked as in the employer ranking (stripped names, ties by
    name); the month follows the monthly case counts (decision date, or the
    received date when no row has one).  The ranking is at most that many rows, so
    it is broadcast to the rows.
    """
    ranking = frequencies.top_n_other(clean, "EMPLOYER_NAME", settings.top_n_labels).where(~F.col("is_other"))
    largest = F.broadcast(ranking.select(F.col("value").alias("EMPLOYER_NAME"), "rank"))
    rows = frequencies.month_rows(clean).select(
        nonblank("EMPLOYER_NAME").alias("EMPLOYER_NAME"), "DECISION_MONTH", WAGE
    )
    return (
        rows.join(largest, "EMPLOYER_NAME")
        .groupBy("EMPLOYER_NAME", "rank", "DECISION_MONTH")
        .agg(F.count(F.lit(1)).alias("rows"), F.median(WAGE).alias("median_annual"))
        .select("rank", "EMPLOYER_NAME", "DECISION_MONTH", "rows", "median_annual")
    )


def employer_wage_profile(spark: SparkSession, clean: DataFrame, settings: Settings = SETTINGS) -> DataFrame:
    """Per employer: rows, distinct cases, positions, median wage and data-position rows."""
    df = clean.select(
        nonblank("EMPLOYER_NAME").alias("EMPLOYER_NAME"),
        "CASE_NUMBER",
        integer_value("TOTAL_WORKER_POSITIONS").alias("_positions"),
        WAGE,
        selection.in_cohort(clean, "data_positions", settings.soc_targets, settings.job_title_keywords).alias("_position"),
    ).where(F.col("EMPLOYER_NAME").isNotNull())
    # Distinct cases apart: beside a median they would need one list of wages per employer and case.
    cases = df.groupBy("EMPLOYER_NAME").agg(F.count_distinct("CASE_NUMBER").alias("cases"))
    rest = df.groupBy("EMPLOYER_NAME").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("_positions"), F.lit(0)).cast("bigint").alias("positions"),
        F.median(WAGE).alias("median_annual"),
        F.count_if("_position").alias("data_position_rows"),
    )
    return rest.join(cases, "EMPLOYER_NAME").select("EMPLOYER_NAME", "rows", "cases", "positions", "median_annual", "data_position_rows")




# Tables of the cohort report, in reading order.
TABLES = (
    "case_totals",
    "monthly_cases",
    "status_shares",
    "visa_class_shares",
    "top_occupations",
    "top_occupations_by_cohort",
    "full_time_shares",
    "worker_positions_shares",
    "petition_flag_shares",
    "top_employers",
    "top_employer_states",
    "top_worksite_states",
    "wage_deciles",
    "wage_deciles_by_cohort",
    "wage_summary",
    "wage_box_stats",
    "wage_box_outliers",
    "occupation_medians",
    "occupation_median_extremes",
    "dependency_shares",
    "support_shares_when_dependent",
    "flagged_employers",
    "flagged_employer_counts",
    "role_box_stats",
    "role_deciles",
    "monthly_cases_by_worksite_state",
    "occupation_state_medians",
    "employer_wage_profile",
    "employer_wage_trend",
)


def write_report(
    spark: SparkSession, clean: DataFrame, out_dir: str, settings: Settings = SETTINGS, tables=TABLES, parallel: int = 4
) -> DataFrame:
    """Write every report table under ``out_dir`` and return an index (table, rows, path).

    ``clean`` should be a written table so each report job starts from storage
    rather than re-parsing the releases.  Independent tables run as concurrent
    Spark jobs.
    """
    def build(name: str):
        path = f"{out_dir.rstrip('/')}/{name}"
        globals()[name](spark, clean, settings).write.mode("error").parquet(path)
        return name, spark.read.parquet(path).count(), path

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        entries = list(pool.map(build, tables))
    return spark.createDataFrame(entries, "table string, rows bigint, path string")
