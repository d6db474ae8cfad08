"""The cohort report writes every table once, and each equals its standalone job."""

from __future__ import annotations

from laborlens.plans import jobs, report

from oracle import rows_of


def test_cohort_report_tables_equal_their_jobs(spark, small_dir):
    index = {r["table"]: (r["rows"], r["path"]) for r in jobs.cohort_report(spark, small_dir).collect()}
    assert set(index) == set(report.TABLES)
    for name in ("case_totals", "top_employers", "wage_deciles", "role_deciles", "employer_wage_trend"):
        rows, path = index[name]
        written = spark.read.parquet(path)
        direct = getattr(jobs, name)(spark, small_dir)
        assert rows == direct.count()
        assert rows_of(written.select(*direct.columns).collect()) == rows_of(direct.collect())
