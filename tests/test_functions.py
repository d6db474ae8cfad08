"""Column expressions on small hand-made rows, including malformed values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from laborlens.functions import (
    annual_wage,
    casefold,
    contains_any,
    decimal_value,
    integer_value,
    is_integer_text,
    is_unit_outlier,
    normalize_pay_unit,
    parse_amount,
    parse_date_text,
    round_exact,
    round_half_even,
    thousands,
    ustrip,
)
from laborlens.functions.text import WHITESPACE
from laborlens.operators.selection import is_data_position, role_flags

# (amount text, unit text, parsed, canonical unit, annual wage with a 50,000 override, kept)
WAGE_CASES = [
    ("45.50", "Hour", 45.5, "HOUR", 94640.0, True),
    ("60-70", " hour ", 60.0, "HOUR", 124800.0, True),
    ("$120,000.00", "Year", 120000.0, "YEAR", 120000.0, True),
    ("1 200", "Week", 1200.0, "WEEK", 62400.0, True),
    ("4000", "bi_weekly", 4000.0, "BI-WEEKLY", 104000.0, True),
    ("4000", "Bi Weekly", 4000.0, None, None, True),
    ("1000", "Hour", 1000.0, "HOUR", 2080000.0, True),
    ("1001", "Hour", 1001.0, "HOUR", 2082080.0, False),
    ("90000", "Hour", 90000.0, "HOUR", 90000.0, False),
    ("10001", "Week", 10001.0, "WEEK", 520052.0, False),
    ("50000", "BIWEEKLY", 50000.0, "BI-WEEKLY", 1300000.0, True),
    ("50001", "Bi-Weekly", 50001.0, "BI-WEEKLY", 50001.0, False),
    ("50000", "Month", 50000.0, "MONTH", 600000.0, True),
    ("50001", "Month", 50001.0, "MONTH", 50001.0, True),
    ("250001", "Month", 250001.0, "MONTH", 250001.0, False),
    ("70000", None, 70000.0, None, 70000.0, True),
    ("40000", "Annual", 40000.0, None, None, True),
    ("0", "Year", 0.0, "YEAR", 0.0, True),
    ("-5", "Hour", None, "HOUR", None, True),
    ("1e-3", "Year", None, "YEAR", None, True),
    ("1d", "Year", None, "YEAR", None, True),
    (None, "Year", None, "YEAR", None, True),
    ("N/A", "Year", None, "YEAR", None, True),
    ("", "Year", None, "YEAR", None, True),
    ("１２０", "Year", None, "YEAR", None, True),  # full-width digits
    ("1 200\t", "Week", 1200.0, "WEEK", 62400.0, True),
    ("+1.5e2", "Hour", 150.0, "HOUR", 312000.0, True),
    (".5", "Hour", 0.5, "HOUR", 1040.0, True),
    ("TBD", "year ", None, "YEAR", None, True),
    ("125000", "Per Year", 125000.0, None, 125000.0, True),
    ("x5", "Hour", None, "HOUR", None, True),
    ("5x", "Hour", None, "HOUR", None, True),
    ("1.2.3", "Hour", None, "HOUR", None, True),
]


def test_whitespace_matches_python_strip():
    python_ws = {chr(i) for i in range(0x110000) if chr(i).isspace()}
    assert set(WHITESPACE) == python_ws


def test_wage_parsing_table(spark):
    df = spark.createDataFrame([(a, u) for a, u, *_ in WAGE_CASES], "a string, u string")
    out = df.select(
        parse_amount("a").alias("amount"), normalize_pay_unit("u").alias("unit")
    ).withColumns(
        {"annual": annual_wage("amount", "unit", 50000.0), "outlier": is_unit_outlier("amount", "unit")}
    ).collect()
    for row, (a, u, amount, unit, annual, kept) in zip(out, WAGE_CASES):
        assert row["amount"] == amount, (a, u)
        assert row["unit"] == unit, (a, u)
        assert row["annual"] == annual, (a, u)
        assert row["outlier"] is (not kept), (a, u)


def test_override_off_uses_unit_only(spark):
    df = spark.createDataFrame([(90000.0, "HOUR"), (70000.0, None)], "a double, u string")
    out = [r[0] for r in df.select(annual_wage("a", "u", None)).collect()]
    assert out == [90000.0 * 2080, None]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-07-14", dt.datetime(2025, 7, 14)),
        ("7/14/2025", dt.datetime(2025, 7, 14)),
        ("07/04/2025", dt.datetime(2025, 7, 4)),
        ("2025-7-4 13:05:09", dt.datetime(2025, 7, 4, 13, 5, 9)),
        ("7/4/2025 00:00:00", dt.datetime(2025, 7, 4)),
        (" 2025-07-14 ", dt.datetime(2025, 7, 14)),
        ("45852", None),
        ("2025-13-40", None),
        ("2025-02-29", None),
        ("2024-02-29", dt.datetime(2024, 2, 29)),
        ("2025-01-01 24:00:00", None),
        ("2025-01-01T00:00:00", None),
        ("n/a", None),
        ("", None),
        (None, None),
    ],
)
def test_date_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_date_text("s")).first()[0] == expected


def test_date_parsing_ignores_session_zone(spark):
    df = spark.createDataFrame([("2025-03-09 02:30:00",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        value = df.select(parse_date_text("s")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert value == dt.datetime(2025, 3, 9, 2, 30)


def test_integer_and_decimal_text(spark):
    values = [" 1 ", "-1", "+2", "1.0", "x", "N/A", "", None, "0", "3", "１"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(is_integer_text("s"), integer_value("s"), decimal_value("s")).collect()
    assert [r[0] for r in rows] == [True, True, True, False, False, False, False, False, True, True, False]
    assert [r[1] for r in rows] == [1, -1, 2, None, None, None, None, None, 0, 3, None]
    assert [r[2] for r in rows] == [1.0, -1.0, 2.0, 1.0, None, None, None, None, 0.0, 3.0, None]


def test_strip_and_casefold(spark):
    df = spark.createDataFrame([("  Data Scientists\t",), ("STRASSE",), ("straße",), ("ﬆ",)], "s string")
    rows = df.select(ustrip("s"), casefold("s")).collect()
    assert rows[0][0] == "Data Scientists"
    assert rows[1][1] == rows[2][1] == "strasse"
    assert rows[3][1] == "st"


def test_keyword_match_ignores_case_without_boundaries(spark):
    df = spark.createDataFrame([("SENIOR DATA ANALYST",), ("bigdata analytics",), ("Databank Analyst",), (None,)], "t string")
    hits = [r[0] for r in df.select(contains_any("t", ["Data Analyst", "Data Analytics"])).collect()]
    assert hits == [True, True, False, False]


def test_rounding(spark):
    df = spark.createDataFrame([(6.25,), (0.125,), (2.5,), (118000.5,), (0.15,)], "x double")
    rows = df.select(round_half_even("x", 1), round_exact("x", 1), thousands("x")).collect()
    assert [r[0] for r in rows] == [6.2, 0.1, 2.5, 118000.5, 0.2]
    assert [r[1] for r in rows] == [round(v, 1) for v in (6.25, 0.125, 2.5, 118000.5, 0.15)]
    assert rows[3][2] == "118,000"


# (job title, occupation, data position, analyst, scientist, business analyst)
TITLE_CASES = [
    ("Senior DATA ANALYST", "Statisticians", True, True, False, False),
    ("Engineer", "Data Scientists", True, False, True, False),
    ("Engineer", " data scientists ", True, False, False, False),
    ("Engineer", "Data Scientist", False, False, True, False),
    ("Data Science / Data Analytics Lead", "Business Intelligence Analysts", True, True, True, True),
    ("Database Analyst", "Database Administrators", False, False, False, False),
    ("Business Analyst II", None, True, False, False, True),
    (None, None, False, False, False, False),
]


def test_position_rule_and_roles_differ(spark):
    df = spark.createDataFrame([(j, s) for j, s, *_ in TITLE_CASES], "JOB_TITLE string, SOC_TITLE string")
    flags = role_flags()
    rows = df.select(
        is_data_position(), flags["Data Analyst"], flags["Data Scientist"], flags["Business Analyst"]
    ).collect()
    for row, case in zip(rows, TITLE_CASES):
        assert tuple(row) == case[2:], case


def test_keyword_match_folds_like_python_ignorecase(spark):
    import re

    titles = ["DATA SCİENTIST", "data ſcientist", "Dataſcience", "BUSINESS ANALYſT", "ﬁnance data analyst", "daTa sCıentist"]
    words = ["Data Scientist", "Business Analyst", "Data Analyst"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r[0] for r in df.select(contains_any("t", words)).collect()]
    pattern = re.compile("|".join(re.escape(w) for w in words), re.IGNORECASE)
    assert got == [bool(pattern.search(t)) for t in titles]


def test_casefold_matches_python_for_latin_targets(spark):
    from laborlens.functions import folded_in

    titles = ["Data Scientiſts", "DATA SCIENTISTS", " business intelligence analysts ", "Data Scientist", "Data ScienKists", None]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r[0] for r in df.select(folded_in("t", ["Data Scientists", "Business Intelligence Analysts"])).collect()]
    targets = {"data scientists", "business intelligence analysts"}
    assert got == [t is not None and t.strip().casefold() in targets for t in titles]


def test_strict_integer_cast_fails_on_bad_text(spark):
    from pyspark.errors import PySparkException

    from laborlens.functions.text import integer_value_strict
    from laborlens.operators.selection import filter_transfers

    good = spark.createDataFrame([(" 2 ",), ("0",)], "CHANGE_EMPLOYER string")
    assert [r[0] for r in filter_transfers(good, strict=True).collect()] == [2]
    bad = spark.createDataFrame([("1",), ("1.0",)], "CHANGE_EMPLOYER string")
    assert filter_transfers(bad).count() == 1
    with pytest.raises(PySparkException):
        bad.select(integer_value_strict("CHANGE_EMPLOYER")).collect()


def test_nanosecond_parquet_reads_as_timestamp_ntz(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from laborlens.sources.tables import read_parquet_nanos

    values = [dt.datetime(2025, 7, 14, 13, 5, 9, 123456), dt.datetime(1969, 12, 31, 23, 59, 59), None]
    table = pa.table({"RECEIVED_DATE": pa.array(values, type=pa.timestamp("ns")), "k": [1, 2, 3]})
    path = f"{scratch}/nanos.parquet"
    pq.write_table(table, path)
    df = read_parquet_nanos(spark, path, ["RECEIVED_DATE"])
    assert dict(df.dtypes)["RECEIVED_DATE"] == "timestamp_ntz"
    assert [r[0] for r in df.orderBy("k").collect()] == values
