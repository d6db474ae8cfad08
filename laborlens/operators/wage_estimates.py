"""Estimate missing wages from filings that state one.

The estimate starts from the median of the occupation and is corrected, step by
step, for worksite state, job title, employer and case.  A correction is the
group's mean deviation from what the earlier steps say, in logarithms, and is
weighed by its evidence: the fewer rows a group has, and the less groups of its
kind differ from one another, the nearer it stays to 0.  A filing whose title or
employer was never seen simply keeps the estimate of the wider groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlens.functions.text import casefold, nonblank, upper_state
from laborlens.operators.joins import attach_row
from laborlens.sources.tables import write_and_read

#: Deviations beyond a factor of e are typing errors more often than wages.
LARGEST_DEVIATION = 1.0


def occupation_key(c: str) -> Column:
    """Occupation compared without case, padding and plural endings."""
    return F.regexp_replace(casefold(nonblank(c)), r"s\b", "")


#: The corrections in order, from wide groups to narrow ones, and how each finds a filing's group.
STEPS = {
    "state": lambda: upper_state("WORKSITE_STATE"),
    "title": lambda: casefold(nonblank("JOB_TITLE")),
    "employer": lambda: casefold(nonblank("EMPLOYER_NAME")),
    "case": lambda: F.col("CASE_NUMBER"),
}


def step_effects(rows: DataFrame, key: str) -> DataFrame:
    """Per group of ``key``: its rows and its mean deviation, drawn towards 0 by the groups' own variance.

    The variance within groups and that between them come from one small table of
    group sums (analysis of variance).
    """
    e = F.greatest(F.lit(-LARGEST_DEVIATION), F.least(F.lit(LARGEST_DEVIATION), F.col("_left")))
    groups = rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(e).alias("_sum"), F.sum(e * e).alias("_squares")
    )
    n, mean_square = F.sum("_n"), F.sum(F.col("_sum") * F.col("_sum") / F.col("_n"))
    sums = groups.agg(
        F.try_divide(F.sum("_squares") - mean_square, n - F.count(F.lit(1))).alias("_within"),
        mean_square.alias("_explained"),
        F.count(F.lit(1)).alias("_groups"),
        n.alias("_all"),
    )
    between = (F.col("_explained") - F.col("_groups") * F.col("_within")) / F.col("_all")
    known = attach_row(groups, sums.select("_within", between.alias("_between")))
    weight = F.when(F.col("_between") > 0, F.col("_n") / (F.col("_n") + F.col("_within") / F.col("_between"))).otherwise(0.0)
    return known.select(key, F.col("_n").alias(f"_{key}_rows"), (weight * F.col("_sum") / F.col("_n")).alias("_effect"))


def estimate_wages(df: DataFrame, folder: str, wage_col: str = "OFFERED_WAGE_ANNUAL_USD") -> DataFrame:
    """Each filing without a wage, with an estimate, the narrowest group that took part in it and that group's rows.

    Filings with a wage above 0 are what it learns from.  Steps are written under
    ``folder``, which must be new.  Without any wage to learn from, estimates are NULL.
    """
    spark = df.sparkSession
    shown = ["CASE_NUMBER", "SOC_TITLE", "JOB_TITLE", "WORKSITE_STATE", "EMPLOYER_NAME"]
    keys = {"occupation": occupation_key("SOC_TITLE")} | {name: key() for name, key in STEPS.items()}
    rows = df.select(*shown, F.col(wage_col).alias("_wage")).withColumns(keys)
    wanted = rows.where(F.col("_wage").isNull()).drop("_wage")
    seen = rows.where(F.col("_wage") > 0).select(*keys, F.log("_wage").alias("_left"))
    seen = write_and_read(spark, seen, f"{folder}/seen")

    overall = seen.agg(F.percentile_approx("_left", 0.5).alias("_overall"))
    medians = seen.where(F.col("occupation").isNotNull()).groupBy("occupation").agg(
        F.count(F.lit(1)).alias("_occupation_rows"), F.percentile("_left", 0.5).alias("_effect")
    )

    def corrected(table: DataFrame, effects: DataFrame, key: str, start: Column) -> DataFrame:
        """The table with an estimate that includes one more step."""
        return table.join(effects, key, "left").withColumn("_estimate", start).drop("_effect")

    first = F.coalesce("_effect", "_overall")
    wanted = corrected(attach_row(wanted, overall), medians, "occupation", first).drop("_overall")
    seen = corrected(attach_row(seen, overall), medians, "occupation", first).drop("_overall", "_occupation_rows")
    seen = seen.withColumn("_left", F.col("_left") - F.col("_estimate"))
    for name in STEPS:
        seen = write_and_read(spark, seen.select(*STEPS, "_left"), f"{folder}/before_{name}")
        effects = write_and_read(spark, step_effects(seen, name), f"{folder}/{name}")
        effect = F.coalesce("_effect", F.lit(0.0))
        wanted = corrected(wanted, effects, name, F.col("_estimate") + effect)
        seen = seen.join(effects, name, "left").withColumn("_left", F.col("_left") - effect)

    narrowest = [*reversed(STEPS), "occupation"]
    basis = F.coalesce(*[F.when(F.col(f"_{name}_rows").isNotNull(), F.lit(name)) for name in narrowest], F.lit("all filings"))
    return wanted.select(
        *shown,
        F.round(F.exp("_estimate"), 2).alias("estimated_annual"),
        basis.alias("basis"),
        F.coalesce(*[F.col(f"_{name}_rows") for name in narrowest], F.lit(0)).alias("basis_rows"),
    )
