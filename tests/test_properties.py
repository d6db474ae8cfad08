"""Properties that must hold for any input: checked on generated rows."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from laborlens.operators import cleaning, distributions, frequencies

from oracle import rows_of

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

labels = st.lists(st.one_of(st.none(), st.sampled_from(["A", " A", "B", "b", "", "  ", "Other", "Ç", "c"])), max_size=40)
amounts = st.one_of(
    st.none(),
    st.sampled_from(["45.50", "60-70", "$120,000.00", "1 200", "-5", "1e-3", "N/A", "90000", "250001", "1001", "0"]),
    st.integers(min_value=0, max_value=400000).map(str),
)
units = st.one_of(st.none(), st.sampled_from(["Hour", " hour ", "Year", "Week", "bi_weekly", "Bi Weekly", "Month", "Annual"]))


@SETTINGS
@given(values=labels, n=st.integers(min_value=1, max_value=4))
def test_top_n_counts_sum_to_non_blank_rows(spark, values, n):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = frequencies.top_n_other(df, "v", n).collect()
    non_blank = sum(1 for v in values if v is not None and v.strip())
    assert sum(r["count"] for r in out) == non_blank
    assert sorted(r["rank"] for r in out) == list(range(1, len(out) + 1))


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)), max_size=40))
def test_quantiles_are_monotone(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "w double")
    qs = [r["value"] for r in distributions.quantile_table(df, "w", 0.1).orderBy("percentile").collect()]
    assert qs == sorted(qs)
    present = [v for v in values if v is not None]
    assert (len(qs) == 11) if present else (qs == [])


@SETTINGS
@given(rows=st.lists(st.tuples(amounts, units), max_size=30))
def test_annual_wage_and_outlier_drop_commute(spark, rows):
    df = spark.createDataFrame(rows, "WAGE_RATE_OF_PAY_FROM string, WAGE_UNIT_OF_PAY string")
    first = cleaning.drop_wage_outliers(cleaning.add_annual_wage(df, yearly_override=50000.0))
    second = cleaning.add_annual_wage(cleaning.drop_wage_outliers(df), yearly_override=50000.0)
    assert rows_of(first.collect()) == rows_of(second.collect())
    assert rows_of(cleaning.clean_filings(df, 50000.0).collect()) == rows_of(first.collect())


@SETTINGS
@given(values=labels)
def test_results_ignore_partitioning(spark, values):
    df = spark.createDataFrame([(v, str(i % 3)) for i, v in enumerate(values)], "v string, cohort string")
    one = frequencies.top_n_other(df.coalesce(1), "v", 2, by=["cohort"])
    many = frequencies.top_n_other(df.repartition(7), "v", 2, by=["cohort"])
    assert rows_of(one.collect()) == rows_of(many.collect())
    shares_one = frequencies.value_shares(df.coalesce(1), "v", by=["cohort"])
    shares_many = frequencies.value_shares(df.repartition(5, "v"), "v", by=["cohort"])
    assert rows_of(shares_one.collect()) == rows_of(shares_many.collect())


def test_union_aligns_by_name_and_keeps_rows(spark):
    first = spark.createDataFrame(
        [("a", dt.datetime(2025, 1, 2), "2025-01-03")], "CASE_NUMBER string, RECEIVED_DATE timestamp_ntz, ORIGINAL_CERT_DATE string"
    )
    later = spark.createDataFrame(
        [("7/14/2025", "a", "Boston"), ("n/a", "b", None)], " received_date string, case_number string, WORKSITE_CITY string"
    )
    out = cleaning.union_periods(first, later)
    assert out.columns == ["CASE_NUMBER", "RECEIVED_DATE", "ORIGINAL_CERT_DATE", "WORKSITE_CITY"]
    assert sorted(rows_of(out.collect()), key=repr) == sorted(
        rows_of(
            [
                ("a", dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 3), None),
                ("a", dt.datetime(2025, 7, 14), None, "Boston"),
                ("b", None, None, None),
            ]
        ),
        key=repr,
    )


def test_standardize_rejects_colliding_names(spark):
    df = spark.createDataFrame([("a", "b")], "`Case_Number` string, `CASE_NUMBER ` string")
    with pytest.raises(ValueError):
        cleaning.union_periods(df)
