"""Any number of releases: from new workbooks to the report, and what a release changes."""

from __future__ import annotations

from statistics import median

import pytest

from laborlens.functions.text import INTEGER_TEXT
from laborlens.operators import cases, release_checks, selection
from laborlens.plans import jobs
from laborlens.settings import COHORTS, Settings

from oracle import rows_of


def plain_totals(rows) -> dict:
    """Totals per release and cohort from cleaned rows, worked out row by row."""
    import re

    out = {}
    releases = ("filings", "later_filings", "workbook_files", "all")
    for release in releases:
        for cohort in COHORTS:
            own = [r for r in rows if release in (r["RELEASE"], "all") and cohort in r["COHORTS"]]
            wages = [r["OFFERED_WAGE_ANNUAL_USD"] for r in own if r["OFFERED_WAGE_ANNUAL_USD"] is not None]
            counts = [r["TOTAL_WORKER_POSITIONS"] for r in own]
            positions = sum(int(c) for c in counts if c is not None and re.fullmatch(INTEGER_TEXT[1:-1], c.strip()))
            out[release, cohort] = (len(own), len({r["CASE_NUMBER"] for r in own}), positions, median(wages) if wages else None)
    return out


def test_changed_targets_reach_the_report(spark, small_dir):
    targets = Settings(soc_targets=("Financial Analysts",), job_title_keywords=("Teacher",))
    got = {r.cohort: r.total_cases for r in jobs.case_totals(spark, small_dir, targets).collect()}
    rows = jobs.cleaned(spark, small_dir).where(selection.is_data_position(("Financial Analysts",), ("Teacher",)))
    assert got["data_positions"] == rows.select("CASE_NUMBER").distinct().count() > 0


# Made-up rows of two releases.
FIRST = [("a", "x", "2025-01-02"), ("a", "y", None), ("b", "same", "2025-03-04"), ("c", None, None)]
SECOND = [("a", "y", "1/2/2025"), ("b", "same", "3/4/2025 10:00:00"), ("c", "z", "never"), ("d", "q", None)]


def test_changes_swap_with_the_releases(spark):
    first = spark.createDataFrame(FIRST, "CASE_NUMBER string, JOB_TITLE string, RECEIVED_DATE string")
    second = spark.createDataFrame([(d, t, n) for n, t, d in SECOND], "received_date string, ` job_title` string, case_number string")
    changes = rows_of(cases.release_changes(first, second).collect())
    assert changes == [("a", "JOB_TITLE", ("x", "y"), ("y",)), ("c", "JOB_TITLE", (), ("z",))]
    swapped = rows_of(cases.release_changes(second.union(second), first.union(first)).collect())
    assert swapped == [(case, name, after, before) for case, name, before, after in changes]
    assert cases.release_changes(first, first).collect() == []


def test_changes_move_only_rows_of_shared_cases(spark, monkeypatch):
    first = spark.createDataFrame(FIRST, "CASE_NUMBER string, JOB_TITLE string, RECEIVED_DATE string")
    second = spark.createDataFrame(SECOND, "CASE_NUMBER string, JOB_TITLE string, RECEIVED_DATE string")
    expected = [("a", "JOB_TITLE", ("x", "y"), ("y",)), ("c", "JOB_TITLE", (), ("z",))]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        changes = cases.release_changes(first, second)
        assert rows_of(changes.collect()) == expected
        plan = changes._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        # With a single mark every case is taken for a shared one at first.
        monkeypatch.setattr(cases, "CASE_MARKS", 1)
        assert rows_of(cases.release_changes(first, second).collect()) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_processing_times_add_up(spark, medium_dir):
    rows = jobs.processing_times(spark, medium_dir).collect()
    total = sum(r.decided_rows + r.undecided_rows + r.impossible_rows for r in rows)
    assert total == jobs.releases(spark, medium_dir).where("RECEIVED_DATE is not null").count()
    assert any(r.undecided_rows for r in rows) and any(r.impossible_rows for r in rows)


def test_drift_is_symmetric_and_ignores_repeats(spark, small_dir):
    first, second = jobs.filings(spark, small_dir), jobs.later_filings(spark, small_dir)
    there = {r.column_name: r for r in release_checks.release_drift(first, second).collect()}
    back = {r.column_name: r for r in release_checks.release_drift(second.union(second), first.union(first)).collect()}
    assert there.keys() == back.keys()
    for name, row in there.items():
        assert row.distance == pytest.approx(back[name].distance)
        assert (row.before_missing, row.after_missing) == pytest.approx((back[name].after_missing, back[name].before_missing))
    assert there["ORIGINAL_CERT_DATE"].after_missing == 1 and there["ORIGINAL_CERT_DATE"].distance is None
    same = release_checks.release_drift(first, first).where("distance > 1e-9 or new_share > 0")
    assert same.count() == 0
