"""Estimated wages are nearer to held-out ones than the median of the occupation."""

from __future__ import annotations

import math
import random
from statistics import mean, median

from pyspark.sql import functions as F

from laborlens.operators.wage_estimates import estimate_wages
from laborlens.plans import jobs

SCHEMA = "CASE_NUMBER string, SOC_TITLE string, JOB_TITLE string, WORKSITE_STATE string, EMPLOYER_NAME string, OFFERED_WAGE_ANNUAL_USD double"


def held_out_errors(spark, rows, folder) -> tuple[float, float]:
    """Mean error, as a log ratio, of the estimates and of occupation medians for every fifth row."""
    hidden = {f"{row[0]}/{i}" for i, row in enumerate(rows) if i % 5 == 0}
    known = [(f"{row[0]}/{i}", *row[1:5], None if i % 5 == 0 else row[5]) for i, row in enumerate(rows)]
    found = {r.CASE_NUMBER: r.estimated_annual for r in estimate_wages(spark.createDataFrame(known, SCHEMA), folder).collect()}
    wages: dict = {}
    for row in known:
        if row[5]:
            wages.setdefault((row[1] or "").strip(), []).append(row[5])
    medians = {title: median(values) for title, values in wages.items()}
    overall = median(w for values in wages.values() for w in values)
    truth = {f"{row[0]}/{i}": row for i, row in enumerate(rows)}
    assert hidden <= set(found)
    ours = mean(abs(math.log(found[k] / truth[k][5])) for k in hidden)
    plain = mean(abs(math.log(medians.get((truth[k][1] or "").strip(), overall) / truth[k][5])) for k in hidden)
    return ours, plain


def test_estimates_use_what_groups_tell(spark, scratch):
    """Made-up filings in which state and employer move the wage and the title does not."""
    rng = random.Random(3)
    states = {s: rng.gauss(0, 0.2) for s in ("NY", "CA", "TX", "OH", "WA")}
    employers = {f"Employer {i}": rng.gauss(0, 0.25) for i in range(40)}
    rows = []
    for i in range(4000):
        state, employer, title = rng.choice([*states]), rng.choice([*employers]), f"Title {rng.randrange(60)}"
        occupation = rng.choice(["Analysts", "analyst ", "Engineers", None])
        base = 11.5 if occupation == "Engineers" else 11.0
        wage = math.exp(base + states[state] + employers[employer] + rng.gauss(0, 0.1))
        rows.append((f"c{i}", occupation, title, state, employer, wage))
    ours, plain = held_out_errors(spark, rows, f"{scratch}/a")
    assert ours < 0.6 * plain


def test_estimates_on_filings_beat_occupation_medians(spark, medium_dir, scratch):
    wage = "OFFERED_WAGE_ANNUAL_USD"
    clean = jobs.cleaned(spark, medium_dir).where(F.col(wage) > 0)
    rows = [tuple(r) for r in clean.select("CASE_NUMBER", "SOC_TITLE", "JOB_TITLE", "WORKSITE_STATE", "EMPLOYER_NAME", wage).collect()]
    ours, plain = held_out_errors(spark, rows, f"{scratch}/b")
    assert ours < plain


def test_nothing_to_learn_from(spark, scratch):
    rows = [("a", None, None, None, None, None), ("b", "X", "Y", "NY", "Z", 0.0)]
    found = estimate_wages(spark.createDataFrame(rows, SCHEMA), f"{scratch}/c").collect()
    assert [(r.CASE_NUMBER, r.estimated_annual, r.basis) for r in found] == [("a", None, "all filings")]


def test_every_filing_without_a_wage_gets_an_estimate(spark, small_dir):
    clean = jobs.cleaned(spark, small_dir)
    found = jobs.estimate_missing_wages(spark, small_dir)
    assert found.count() == clean.where("OFFERED_WAGE_ANNUAL_USD is null").count() > 0
    assert found.where("estimated_annual is null or estimated_annual <= 0").count() == 0
