"""Per-case merge, repeated cases and integer validation."""

from __future__ import annotations

import datetime as dt

from laborlens.operators import cases

D = dt.datetime
SCHEMA = "CASE_NUMBER string, DECISION_DATE timestamp_ntz, CASE_STATUS string"


def test_merge_later_release_wins_and_is_idempotent(spark, scratch):
    table = cases.CaseTable(spark, f"{scratch}/cases", {0: "filings", 1: "later_filings"})
    first = spark.createDataFrame([("a", D(2025, 1, 1), "Certified"), ("a", D(2025, 2, 1), "Withdrawn"), ("b", None, "Denied")], SCHEMA)
    later = spark.createDataFrame([("a", None, "Denied"), ("c", D(2025, 3, 1), "Certified")], SCHEMA)
    table.merge("filings", first, 0)
    table.merge("later_filings", later, 1)
    view = {r[0]: tuple(r)[1:] for r in table.view().collect()}
    assert view == {
        "a": ("later_filings", None, "Denied", 3),
        "b": ("filings", None, "Denied", 1),
        "c": ("later_filings", D(2025, 3, 1), "Certified", 1),
    }
    table.merge("later_filings", later, 1)
    assert {r[0]: tuple(r)[1:] for r in table.view().collect()} == view


def test_repeated_cases(spark):
    f = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y")], "CASE_NUMBER string, V string")
    later = spark.createDataFrame([("a", "z"), ("c", "w")], "CASE_NUMBER string, V string")
    out = {r["CASE_NUMBER"]: (r["rows"], r["_n0"], r["_n1"], r["distinct_rows"]) for r in cases.repeated_cases({"f": f, "l": later}).collect()}
    assert out == {"a": (3, 2, 1, 2)}


def test_invalid_integer_values(spark):
    df = spark.createDataFrame([("a", " 1 ", "1.0"), ("b", None, "-1")], "CASE_NUMBER string, TOTAL_WORKER_POSITIONS string, CHANGE_EMPLOYER string")
    out = sorted(tuple(r) for r in cases.invalid_integer_values(df).collect())
    assert out == [("a", "CHANGE_EMPLOYER", "1.0"), ("b", "TOTAL_WORKER_POSITIONS", None)]


def test_same_row_in_both_releases_is_one_distinct_row(spark):
    row = spark.createDataFrame([("I-1", "NY")], "CASE_NUMBER string, WORKSITE_STATE string")
    found = cases.repeated_cases({"first": row, "second": row}).first()
    assert (found["rows"], found["distinct_rows"]) == (2, 1)
