"""Approximate aggregates stay within their bounds; occupation suggestions beat a majority guess."""

from __future__ import annotations

from pyspark.sql import functions as F

from laborlens.functions.text import nonblank
from laborlens.operators import approx, frequencies, occupations
from laborlens.plans import jobs


def test_approx_bounds(spark, medium_dir):
    clean = jobs.cleaned(spark, medium_dir)
    exact = {r[1]: r[2] for r in frequencies.monthly_cases(clean).select(F.lit(0), "DECISION_MONTH", "CASE_COUNT").collect()}
    estimate = {r[0]: r[1] for r in approx.approx_monthly_cases(clean).collect()}
    assert set(exact) == set(estimate)
    assert all(abs(estimate[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    wages = sorted(r[0] for r in clean.where(F.col("OFFERED_WAGE_ANNUAL_USD").isNotNull()).select("OFFERED_WAGE_ANNUAL_USD").collect())
    n = len(wages)
    for r in approx.approx_quantiles(clean, "OFFERED_WAGE_ANNUAL_USD").collect():
        target = r["percentile"] / 100 * n
        ranks = [i + 1 for i, w in enumerate(wages) if w == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1

    rows = clean.select(nonblank("EMPLOYER_NAME").alias("e")).where("e IS NOT NULL")
    counts = {r[0]: r[1] for r in rows.groupBy("e").count().collect()}
    total = sum(counts.values())
    heavy = {r[0]: r[1] for r in approx.heavy_employers(clean, 0.01).collect()}
    assert {e for e, c in counts.items() if c >= 0.01 * total} <= set(heavy)
    assert all(counts[e] >= 0.005 * total and abs(heavy[e] - counts[e]) <= 0.001 * total for e in heavy)

    cases = {r[0]: r[1] for r in clean.select(nonblank("EMPLOYER_NAME").alias("e"), "CASE_NUMBER").where("e IS NOT NULL").groupBy("e").agg(F.count_distinct("CASE_NUMBER")).collect()}
    estimate = {r[0]: r[1] for r in approx.approx_employer_cases(clean).collect()}
    assert set(estimate) == set(cases)
    assert all(abs(estimate[e] - cases[e]) <= max(2, 0.05 * cases[e]) for e in cases)


def _held_out_accuracy(rows):
    held = F.xxhash64("CASE_NUMBER", "JOB_TITLE") % 5 == 0
    train, test = rows.where(~held), rows.where(held)
    guesses = occupations.suggest_occupations(test.withColumn("truth", nonblank("SOC_TITLE")), train, keep=("truth",))
    accuracy = guesses.agg(F.avg((F.col("suggested_soc_title") == F.col("truth")).cast("double"))).first()[0]
    majority = train.groupBy(nonblank("SOC_TITLE").alias("s")).count().orderBy(F.desc("count"), "s").first()["s"]
    baseline = test.agg(F.avg((nonblank("SOC_TITLE") == majority).cast("double"))).first()[0]
    return accuracy, baseline


def test_suggestions_learn_title_signal(spark):
    # Made-up filings: titles mostly decide the occupation, with some noise and a dominant class.
    rows = []
    for i in range(3000):
        family = i % 6
        title = ["Data Analyst", "Staff Accountant", "Software Engineer II", "Nurse", "Teacher", "Sales Rep"][family]
        soc = ["Data Scientists", "Accountants", "Software Developers", "Registered Nurses", "Teachers", "Sales"][family]
        if i % 10 == 0:
            soc = "Software Developers"
        rows.append((f"C{i}", title + (" senior" if i % 7 == 0 else ""), soc))
    df = spark.createDataFrame(rows, "CASE_NUMBER string, JOB_TITLE string, SOC_TITLE string")
    accuracy, baseline = _held_out_accuracy(df)
    assert accuracy > 0.8 > baseline


def test_suggestions_not_worse_than_majority_on_filings(spark, medium_dir):
    rows = jobs.releases(spark, medium_dir).where(nonblank("SOC_TITLE").isNotNull() & nonblank("JOB_TITLE").isNotNull())
    accuracy, baseline = _held_out_accuracy(rows)
    assert accuracy >= baseline - 0.01


def test_suggestion_job_covers_blank_occupations(spark, small_dir):
    out = jobs.occupation_from_job_title(spark, small_dir)
    blanks = jobs.releases(spark, small_dir).where(nonblank("SOC_TITLE").isNull()).count()
    assert out.count() == blanks
    assert out.where("suggested_soc_title IS NOT NULL").count() > 0
