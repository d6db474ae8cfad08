"""Aggregates on small hand-made tables with NULLs, blanks, ties and repeated rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from laborlens.operators import distributions, frequencies

D = dt.datetime


def _case_frame(spark, rows):
    return spark.createDataFrame(rows, "CASE_NUMBER string, DECISION_DATE timestamp_ntz, RECEIVED_DATE timestamp_ntz")


def test_monthly_cases_drop_rows_without_decision(spark):
    df = _case_frame(spark, [("a", D(2025, 2, 3), D(2025, 1, 1)), ("a", D(2025, 2, 9), D(2025, 1, 1)), ("b", None, D(2025, 1, 5))])
    assert [tuple(r) for r in frequencies.monthly_cases(df).collect()] == [("2025-02", 1)]


def test_monthly_cases_fall_back_per_table(spark):
    df = _case_frame(spark, [("a", None, D(2025, 1, 1)), ("a", None, D(2025, 1, 1)), ("b", None, D(2025, 1, 5))])
    assert [tuple(r) for r in frequencies.monthly_cases(df).collect()] == [("2025-01", 2)]


def test_monthly_cases_fall_back_per_group(spark):
    rows = [("all", "a", D(2025, 2, 3), D(2025, 1, 1)), ("x", "b", None, D(2025, 1, 5)), ("all", "b", None, D(2025, 1, 5))]
    df = spark.createDataFrame(rows, "cohort string, CASE_NUMBER string, DECISION_DATE timestamp_ntz, RECEIVED_DATE timestamp_ntz")
    out = sorted(tuple(r) for r in frequencies.monthly_cases(df, by=["cohort"]).collect())
    assert out == [("all", "2025-02", 1), ("x", "2025-01", 1)]


def test_value_shares(spark):
    df = spark.createDataFrame([("Y",), ("Y",), ("N",), (None,)], "v string")
    out = sorted(tuple(r) for r in frequencies.value_shares(df, "v").collect())
    assert out == [("N", 1, 33.33), ("Y", 2, 66.67)]


def _labels(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_top_n_with_other(spark):
    df = _labels(spark, ["A"] * 3 + [" A ", "B", "B", "C", "D", "", None])
    out = sorted(tuple(r) for r in frequencies.top_n_other(df, "v", 2).collect())
    assert out == [(1, "A", 4, 50.0, False), (2, "B", 2, 25.0, False), (3, "Other", 2, 25.0, True)]


def test_top_n_without_other_and_half_even(spark):
    df = _labels(spark, ["A"] * 15 + ["B"])
    out = sorted(tuple(r) for r in frequencies.top_n_other(df, "v", 2).collect())
    assert out == [(1, "A", 15, 93.8, False), (2, "B", 1, 6.2, False)]


def test_real_other_label_stays_separate(spark):
    df = _labels(spark, ["Other"] * 3 + ["A", "A", "B"])
    out = sorted(tuple(r) for r in frequencies.top_n_other(df, "v", 2).collect())
    assert out == [(1, "Other", 3, 50.0, False), (2, "A", 2, 33.3, False), (3, "Other", 1, 16.7, True)]


def test_top_n_ties_break_on_label(spark):
    df = _labels(spark, ["b", "a", "c", "c"])
    out = [tuple(r)[:2] for r in frequencies.top_n_other(df, "v", 2).orderBy("rank").collect()]
    assert out == [(1, "c"), (2, "a"), (3, "Other")]


def test_top_n_empty_input(spark):
    assert frequencies.top_n_other(_labels(spark, [None, " "]), "v", 2).count() == 0


def test_nonzero_shares(spark):
    df = spark.createDataFrame([("1",), ("0",), ("x",), (None,), ("-2",), ("3",)], "F string")
    row = frequencies.nonzero_shares(df, ["F", "MISSING"]).collect()
    assert [tuple(r) for r in row] == [("all", "F", 2, 6, 33.3)]


def test_nonzero_shares_empty_cohort(spark):
    df = spark.createDataFrame([("1",)], "F string")
    row = frequencies.nonzero_shares(df, ["F"], {"none": F.lit(False)}).first()
    assert (row["nonzero_count"], row["total_rows"], row["pct_nonzero"]) == (0, 0, None)


def test_group_medians(spark):
    rows = [("X", 10.0), (" X ", 20.0), ("X", None), ("x", 30.0), ("", 40.0), (None, 50.0)]
    df = spark.createDataFrame(rows, "SOC_TITLE string, OFFERED_WAGE_ANNUAL_USD double")
    out = sorted(tuple(r) for r in distributions.occupation_medians(df, min_count=2).collect())
    assert out == [("X", 2, 15.0)]


def test_quantiles_summary_and_box(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0, 10.0, None)], "w double")
    q = {r["percentile"]: r["value"] for r in distributions.quantile_table(df, "w", 0.25).collect()}
    assert q == {0: 1.0, 25: 1.75, 50: 2.5, 75: 4.75, 100: 10.0}
    s = distributions.describe_numeric(df, "w").first()
    assert (s["count"], s["mean"], round(s["std"], 4)) == (4, 4.0, 4.0825)
    b = distributions.box_stats(df, "w").first()
    assert (b["lower_whisker"], b["upper_whisker"], b["outliers"]) == (1.0, 4.75, 1)
    out = distributions.box_outliers(df, distributions.box_stats(df, "w"), "w").collect()
    assert [tuple(r) for r in out] == [(10.0, "high")]


def test_quantile_grid_and_empty_input(spark):
    assert [p for p, _ in distributions.quantile_grid(0.3)] == [0, 30, 60, 90]
    assert [p for p, _ in distributions.quantile_grid(0.01)][29] == 29
    empty = spark.createDataFrame([(None,)], "w double")
    assert distributions.quantile_table(empty, "w").count() == 0


def test_role_quantiles_keep_grid_for_empty_role(spark):
    df = spark.createDataFrame([("Data Analyst", 1.0), ("Data Analyst", 3.0)], "role string, OFFERED_WAGE_ANNUAL_USD double")
    out = distributions.role_quantiles(df, ["Data Analyst", "Business Analyst"], 0.5).orderBy("percentile").collect()
    assert [tuple(r) for r in out] == [(0, 1.0, None), (50, 2.0, None), (100, 3.0, None)]


def test_flagged_employers_count_null_name(spark):
    rows = [("Yes", "E1", None), ("Yes", "E1", None), ("yes", "E2", None), ("Yes", None, "Yes")]
    df = spark.createDataFrame(rows, "H_1B_DEPENDENT string, EMPLOYER_NAME string, SUPPORT_H1B string")
    flagged = frequencies.flagged_employers(df)
    counts = {r[0]: r[1] for r in frequencies.flagged_employer_counts(spark, flagged).collect()}
    assert counts == {"H_1B_DEPENDENT": 2, "SUPPORT_H1B": 1}


def test_case_totals_ignore_bad_positions(spark):
    rows = [("a", "1"), ("a", " 2"), ("b", "N/A"), ("c", None), (None, "3")]
    df = spark.createDataFrame(rows, "CASE_NUMBER string, TOTAL_WORKER_POSITIONS string")
    assert tuple(frequencies.case_totals(df).first()) == (3, 6)


def test_value_shares_from_ready_made_counts(spark):
    df = spark.createDataFrame([("Y", 2), ("N", 1), (None, 5)], "v string, n long")
    out = sorted(tuple(r) for r in frequencies.value_shares(df, "v", weight="n").collect())
    assert out == [("N", 1, 33.33), ("Y", 2, 66.67)]


def test_preview_rows_use_sort_keys(spark):
    from laborlens.operators.selection import preview_rows

    df = spark.createDataFrame([(3,), (1,), (2,)], "k int")
    assert [r[0] for r in preview_rows(df, ["k"], 2).collect()] == [1, 2]


def test_exact_quantiles_equal_percentile(spark):
    import random

    rng = random.Random(7)
    cases = {
        "spread": [rng.uniform(0, 1e6) for _ in range(2000)],
        "hot value": [50000.0] * 700 + [rng.choice([1.0, 2.5, 1e6, 123456.75]) for _ in range(300)],
        "one value": [42.0] * 5,
        "two values": [1.0, 3.0],
        "single": [7.5],
        "one absurd value": [1e20] + [rng.uniform(-50, 1e5) for _ in range(2000)],
    }
    fractions = [i / 10 for i in range(11)] + [0.25, 0.75, 0.33]
    for name, values in cases.items():
        df = spark.createDataFrame([(k, v) for v in values for k in ("a", None)] + [("b", None)], "k string, w double")
        counts = distributions.value_counts(df, "w", ["k"])
        got = {r.k: (r._n, r._q) for r in distributions.exact_quantiles(counts, "w", fractions, ["k"]).collect()}
        want = df.where("k = 'a'").agg(F.percentile("w", fractions)).first()[0]
        assert got == {"a": (len(values), want), None: (len(values), want)}, name


def test_quantile_table_without_values(spark):
    df = spark.createDataFrame([(None,)], "w double")
    assert distributions.quantile_table(df, "w").count() == 0
    assert distributions.describe_numeric(df, "w").first()["count"] == 0


def test_wage_rules_accept_column_names_in_any_case(spark):
    from laborlens.operators import cleaning

    rows = spark.createDataFrame([("5000", "Hour"), ("60", "hour"), ("1e999", "Year")], "Pay string, ` unit` string")
    assert cleaning.drop_wage_outliers(rows, "PAY", "Unit").count() == 2
    wages = cleaning.add_annual_wage(rows, "pay", "unit").select("OFFERED_WAGE_ANNUAL_USD").collect()
    assert sorted((w[0] for w in wages), key=str) == [10_400_000.0, 124_800.0, None]


def test_case_totals_survive_a_sum_past_64_bits(spark):
    from laborlens.operators import frequencies

    rows = spark.createDataFrame([("a", "9223372036854775807"), ("b", "5")], "CASE_NUMBER string, TOTAL_WORKER_POSITIONS string")
    assert tuple(frequencies.case_totals(rows).first()) == (2, None)
