"""Every job with a DuckDB statement of its result gives the same rows as that SQL."""

from __future__ import annotations

import pytest

from laborlens.plans import jobs, oracles, streams
from oracle import compare, duck

QUERIES = oracles.oracle_queries()


def _job(name):
    return getattr(jobs, name, None) or getattr(streams, name)


@pytest.fixture(scope="module")
def medium_con(medium_dir):
    return duck(medium_dir)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, medium_dir, medium_con, name):
    ok, message = compare(_job(name)(spark, medium_dir), medium_con, QUERIES[name])
    assert ok, message


@pytest.mark.parametrize("name", ["clean_filings", "top_employers", "monthly_cases", "occupation_medians", "contact_list_with_worksites", "release_changes", "repair_pay_units", "withdrawn_refilings", "cohort_standouts"])
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    ok, message = compare(_job(name)(spark, odd), duck(odd), QUERIES[name])
    assert ok, message
