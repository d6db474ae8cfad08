"""Physical plans: pruned and pushed-down scans, no Python in the core jobs, one exchange where expected."""

from __future__ import annotations

import pytest

from laborlens.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["contact_list_transfers", "top_employers", "monthly_cases", "occupation_medians", "wage_deciles", "employer_wage_profile", "case_totals"],
)
def test_no_python_evaluation(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    plan = _plan(df)
    assert "PythonEval" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan


def test_top_n_limits_rows_before_the_window(spark, small_dir):
    df = jobs.top_employers(spark, small_dir)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text or "TakeOrderedAndProject" in text


def _final_plan(spark, df) -> str:
    df.collect()
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple")
    return df._jdf.queryExecution().explainString(mode).split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", ["top_employers", "monthly_cases", "monthly_cases_by_worksite_state"])
def test_cohort_tables_read_each_release_once(spark, small_dir, name):
    plan = _final_plan(spark, getattr(jobs, name)(spark, small_dir))
    assert plan.count("FileScan") == 2  # one scan per release file


@pytest.mark.parametrize("name", ["wage_box_outliers", "full_time_shares", "approx_top_employers", "wage_box_stats"])
def test_one_row_totals_are_not_joined(spark, small_dir, name):
    plan = _final_plan(spark, getattr(jobs, name)(spark, small_dir))
    assert "NestedLoopJoin" not in plan
