"""Transfer prospects: learned from the first release alone, and better than past transfers."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from laborlens.operators.prospects import transfer_prospects
from laborlens.plans import jobs

SCHEMA = "CASE_NUMBER string, EMPLOYER_NAME string, SOC_TITLE string, JOB_TITLE string, CHANGE_EMPLOYER string, RECEIVED_DATE string"


def chance(rows, value) -> float:
    """How often an employer that filed later has the higher value than one that did not; equal ones count half."""
    yes, no = ([value(r) for r in rows if r.filed_later == filed] for filed in (True, False))
    return sum((a > b) + 0.5 * (a == b) for a in yes for b in no) / (len(yes) * len(no))


def test_score_beats_past_cases(spark):
    """Made-up employers that each file at their own pace."""
    rng = random.Random(2)
    first, later = [], []
    for e in range(600):
        pace = rng.paretovariate(0.9)
        for month in range(1, 13):
            for _ in range(min(30, int(rng.expovariate(1 / pace)))):
                title = "Data Scientist" if rng.random() < 0.15 else "Teacher"
                row = (f"c{rng.random()}", f" Employer {e}", None, title, str(int(rng.random() < 0.4)), f"2025-{month:02d}-{rng.randint(1, 28):02d}")
                (first if month < 10 else later).append(row)
    made = [spark.createDataFrame(rows, SCHEMA).withColumn("RECEIVED_DATE", F.col("RECEIVED_DATE").cast("timestamp_ntz")) for rows in (first, later)]
    rows = transfer_prospects(*made).collect()
    assert len(rows) == len({r[1] for r in first}) and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.filed_later for r in rows) >= 100
    assert chance(rows, lambda r: r.score) > chance(rows, lambda r: r.past_cases) + 0.02
    without = {r.employer_key: r.score for r in transfer_prospects(made[0], made[1].limit(0)).collect()}
    assert without == pytest.approx({r.employer_key: r.score for r in rows})
    nothing = transfer_prospects(made[0].where("JOB_TITLE = 'Teacher'"), made[1]).collect()
    assert {r.score for r in nothing} == {0.0} and {r.past_cases for r in nothing} == {0}


def test_prospects_of_filings(spark, medium_dir):
    rows = jobs.transfer_prospects(spark, medium_dir).collect()
    listed = jobs.contacts.contact_rows(jobs.later_filings(spark, medium_dir))
    assert len({r.employer_key for r in rows}) == len(rows)
    assert {n.strip().casefold() for (n,) in listed.select("EMPLOYER_NAME").collect() if n} & {r.employer_key for r in rows} <= {
        r.employer_key for r in rows if r.filed_later
    }
