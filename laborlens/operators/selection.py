"""Selection: data positions, employer changes, target states, analytics roles, cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlens.functions.text import (
    casefold,
    contains_any,
    folded_in,
    integer_value,
    integer_value_strict,
    starts_with_any,
    tags,
    upper_state,
)
from laborlens.settings import (
    COHORTS,
    JOB_TITLE_KEYWORDS,
    ROLE_RULES,
    SOC_TARGETS,
    TARGET_STATES,
)


def title_match(soc_targets=SOC_TARGETS) -> Column:
    """Stripped, case-folded SOC_TITLE is a target occupation."""
    return folded_in("SOC_TITLE", soc_targets)


def keyword_match(keywords=JOB_TITLE_KEYWORDS) -> Column:
    """JOB_TITLE contains a keyword, ignoring case, without word boundaries."""
    return contains_any("JOB_TITLE", keywords)


def is_data_position(soc_targets=SOC_TARGETS, keywords=JOB_TITLE_KEYWORDS) -> Column:
    """Target occupation or a data keyword in the job title."""
    return title_match(soc_targets) | keyword_match(keywords)


def changes_employer() -> Column:
    """CHANGE_EMPLOYER is integer text above zero."""
    return F.coalesce(integer_value("CHANGE_EMPLOYER") > 0, F.lit(False))


def in_states(states=TARGET_STATES) -> Column:
    """Stripped, upper-cased worksite or employer state is a target state."""
    targets = list(states)
    return F.coalesce(upper_state("WORKSITE_STATE").isin(targets), F.lit(False)) | F.coalesce(
        upper_state("EMPLOYER_STATE").isin(targets), F.lit(False)
    )


def filter_positions(df: DataFrame, soc_targets=SOC_TARGETS, keywords=JOB_TITLE_KEYWORDS) -> DataFrame:
    """Data-position filings, columns unchanged."""
    return df.where(is_data_position(soc_targets, keywords))


def filter_transfers(df: DataFrame, strict: bool = False) -> DataFrame:
    """Filings that change employer, with CHANGE_EMPLOYER as an integer.

    By default rows whose flag is missing or not integer text are left out
    rather than failing the job (``validate_integer_fields`` reports them);
    ``strict`` fails the job on the first such value instead.
    """
    value = integer_value_strict("CHANGE_EMPLOYER", "CHANGE_EMPLOYER") if strict else integer_value("CHANGE_EMPLOYER")
    out = df.withColumn("_change", value).where(F.col("_change") > 0)
    cols = [F.col("_change").alias("CHANGE_EMPLOYER") if c == "CHANGE_EMPLOYER" else F.col(c) for c in df.columns]
    return out.select(*cols)


def preview_rows(df: DataFrame, keys, n: int = 5) -> DataFrame:
    """The first ``n`` rows in the order of ``keys`` (a preview needs explicit sort keys)."""
    return df.orderBy(*keys).limit(n)


def filter_states(df: DataFrame, states=TARGET_STATES) -> DataFrame:
    """Filings whose worksite or employer state is a target state."""
    return df.where(in_states(states))


def matched_titles(df: DataFrame, soc_targets=SOC_TARGETS) -> DataFrame:
    """Distinct raw SOC_TITLE values the occupation rule selects, with row counts."""
    return df.where(title_match(soc_targets)).groupBy("SOC_TITLE").agg(F.count(F.lit(1)).alias("rows"))


def matched_keywords(df: DataFrame, keywords=JOB_TITLE_KEYWORDS) -> DataFrame:
    """Distinct raw JOB_TITLE values the keyword rule selects, with row counts."""
    return df.where(keyword_match(keywords)).groupBy("JOB_TITLE").agg(F.count(F.lit(1)).alias("rows"))


def suggest_keywords(df: DataFrame, soc_targets=SOC_TARGETS, keywords=JOB_TITLE_KEYWORDS) -> DataFrame:
    """Two-word phrases in job titles that no keyword selects yet, with how many rows each would add and how many fit.

    A row fits if its occupation is a target.  Words are runs of letters and
    digits of the case-folded title; a row counts once per phrase.  Phrases that
    no fitting row has are left out.  Each distinct title is cut only once.
    """
    titles = df.where(F.col("JOB_TITLE").isNotNull() & ~keyword_match(keywords))
    titles = titles.select("JOB_TITLE", title_match(soc_targets).alias("_fits")).groupBy("JOB_TITLE")
    titles = titles.agg(F.count(F.lit(1)).alias("_rows"), F.count_if("_fits").alias("_target_rows"))
    words = titles.withColumn("_words", F.regexp_extract_all(casefold("JOB_TITLE"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))).where(F.size("_words") > 1)
    first = F.slice("_words", F.lit(1), F.size("_words") - 1)
    second = F.slice("_words", F.lit(2), F.size("_words") - 1)
    pairs = F.array_distinct(F.zip_with(first, second, lambda a, b: F.concat(a, F.lit(" "), b)))
    phrases = words.select(F.explode(pairs).alias("phrase"), "_rows", "_target_rows").groupBy("phrase")
    counted = phrases.agg(F.sum("_rows").alias("rows"), F.sum("_target_rows").alias("target_rows")).where(F.col("target_rows") > 0)
    return counted.withColumn("target_share", F.col("target_rows") / F.col("rows"))


def role_flags(rules=ROLE_RULES) -> dict[str, Column]:
    """Role name -> boolean: JOB_TITLE contains a phrase or SOC_TITLE starts with a prefix."""
    return {
        name: contains_any("JOB_TITLE", phrases) | starts_with_any("SOC_TITLE", prefixes)
        for name, phrases, prefixes in rules
    }


def _role_column(name: str) -> str:
    return "is_" + name.lower().replace(" ", "_")


def tag_roles(df: DataFrame, rules=ROLE_RULES) -> DataFrame:
    """Each distinct (JOB_TITLE, SOC_TITLE) pair with its role flags and row count.

    Counting pairs first means each title is matched once, however many rows share it.
    """
    pairs = df.groupBy("JOB_TITLE", "SOC_TITLE").agg(F.count(F.lit(1)).alias("rows"))
    flags = {_role_column(n): c for n, c in role_flags(rules).items()}
    return pairs.withColumns(flags).select("JOB_TITLE", "SOC_TITLE", *flags.keys(), "rows")


def role_array(rules=ROLE_RULES) -> Column:
    """Array of the role names a row matches."""
    return tags([(c, F.lit(n)) for n, c in role_flags(rules).items()])


def role_wages(df: DataFrame, wage_col: str = "OFFERED_WAGE_ANNUAL_USD", keep=("CASE_NUMBER",), rules=ROLE_RULES) -> DataFrame:
    """Long table (role, wage): one row per positive wage and matching role."""
    return (
        df.where(F.col(wage_col) > 0)
        .select(*keep, wage_col, F.explode(role_array(rules)).alias("role"))
        .select("role", *keep, wage_col)
    )


def cohort_array(soc_targets=SOC_TARGETS, keywords=JOB_TITLE_KEYWORDS, cohorts=COHORTS) -> Column:
    """Cohorts a cleaned row belongs to: all, data_positions, transfers (nested)."""
    pos = is_data_position(soc_targets, keywords)
    member = {
        "all": F.lit(True),
        "data_positions": pos,
        "transfers": pos & changes_employer(),
    }
    return tags([(member[c], F.lit(c)) for c in cohorts])


#: Where a written table keeps the cohorts of each row, so that later steps need not test titles again.
COHORT_COLUMN = "COHORTS"


def in_cohort(df: DataFrame, cohort: str, soc_targets=SOC_TARGETS, keywords=JOB_TITLE_KEYWORDS) -> Column:
    """Whether a row of ``df`` belongs to a cohort, from its stored cohorts if it has them."""
    if COHORT_COLUMN in df.columns:
        return F.array_contains(COHORT_COLUMN, cohort)
    return F.size(cohort_array(soc_targets, keywords, (cohort,))) > 0


def with_cohorts(df: DataFrame, cohorts=COHORTS, soc_targets=SOC_TARGETS, keywords=JOB_TITLE_KEYWORDS) -> DataFrame:
    """One row per (row, cohort it belongs to), with a ``cohort`` column.

    Rows are repeated at most once per cohort, so a grouped aggregate over
    ``cohort`` serves every cohort in one pass.  Stored cohorts are used if the
    table has them.
    """
    if COHORT_COLUMN in df.columns:
        found = df.withColumn("cohort", F.explode(COHORT_COLUMN)).drop(COHORT_COLUMN)
        return found.where(F.col("cohort").isin(*cohorts)) if set(cohorts) != set(COHORTS) else found
    return df.withColumn("cohort", F.explode(cohort_array(soc_targets, keywords, cohorts)))


def cohort_frame(spark, cohorts=COHORTS) -> DataFrame:
    """A dimension of cohort names, so empty cohorts still get their rows."""
    return spark.createDataFrame([(c,) for c in cohorts], "cohort string")
