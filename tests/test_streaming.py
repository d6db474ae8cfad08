"""Streams end equal to their batch results and survive restarts without duplicates."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from laborlens.operators import frequencies
from laborlens.plans import jobs, streams
from laborlens.sources.tables import stream_table
from laborlens.streaming import jobs as streaming

from oracle import rows_of


def test_monthly_cases_restart_does_not_double_count(spark, small_dir, scratch):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    streaming.stream_monthly_cases(stream_table(spark, small_dir, "filings"), out, ck)
    first = rows_of(streaming.read_latest(spark, out).collect())
    streaming.stream_monthly_cases(stream_table(spark, small_dir, "filings"), out, ck)
    assert rows_of(streaming.read_latest(spark, out).collect()) == first
    batch = (
        jobs.filings(spark, small_dir)
        .where(F.col("DECISION_DATE").isNotNull())
        .groupBy(F.date_format("DECISION_DATE", "yyyy-MM").alias("m"))
        .agg(F.count_distinct("CASE_NUMBER"))
    )
    assert first == rows_of(batch.collect())


def test_contact_list_restart_appends_nothing(spark, small_dir, scratch):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    streaming.stream_contact_list(stream_table(spark, small_dir, "filings"), out, ck)
    streaming.stream_contact_list(stream_table(spark, small_dir, "filings"), out, ck)
    assert rows_of(spark.read.parquet(out).collect()) == rows_of(jobs.contact_list_transfers(spark, small_dir).collect())


def test_top_employers_stream_equals_batch(spark, small_dir, scratch):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    streaming.stream_top_employers(stream_table(spark, small_dir, "filings"), out, ck)
    batch = frequencies.top_n_other(jobs.filings(spark, small_dir).withColumn("cohort", F.lit("all")), "EMPLOYER_NAME", 40, by=["cohort"])
    assert rows_of(streaming.read_latest(spark, out).collect()) == rows_of(batch.collect())


def _split_table(spark, data_dir, name, scratch, parts):
    """Copy a table into a folder of ``parts`` files so a stream sees several micro-batches."""
    target = os.path.join(scratch, "tables")
    spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).repartition(parts).write.parquet(
        os.path.join(target, f"{name}.parquet")
    )
    return target


def test_streams_over_several_batches_equal_batch_results(spark, small_dir, scratch):
    tables = _split_table(spark, small_dir, "filings", scratch, 4)
    monthly_out, monthly_ck = os.path.join(scratch, "m"), os.path.join(scratch, "mck")
    streaming.stream_monthly_cases(stream_table(spark, tables, "filings"), monthly_out, monthly_ck)
    epochs = spark.read.parquet(monthly_out).select("epoch").distinct().count()
    assert epochs >= 2
    batch = (
        jobs.filings(spark, small_dir)
        .where(F.col("DECISION_DATE").isNotNull())
        .groupBy(F.date_format("DECISION_DATE", "yyyy-MM").alias("m"))
        .agg(F.count_distinct("CASE_NUMBER"))
    )
    assert rows_of(streaming.read_latest(spark, monthly_out).collect()) == rows_of(batch.collect())

    contact_out, contact_ck = os.path.join(scratch, "c"), os.path.join(scratch, "cck")
    streaming.stream_contact_list(stream_table(spark, tables, "filings"), contact_out, contact_ck)
    assert rows_of(spark.read.parquet(contact_out).collect()) == rows_of(jobs.contact_list_transfers(spark, small_dir).collect())

    top_out, top_ck = os.path.join(scratch, "t"), os.path.join(scratch, "tck")
    streaming.stream_top_employers(stream_table(spark, tables, "filings"), top_out, top_ck)
    expected = frequencies.top_n_other(jobs.filings(spark, small_dir).withColumn("cohort", F.lit("all")), "EMPLOYER_NAME", 40, by=["cohort"])
    assert rows_of(streaming.read_latest(spark, top_out).collect()) == rows_of(expected.collect())


@pytest.mark.parametrize("name", ["stream_monthly_cases", "stream_top_employers", "stream_contact_list"])
def test_small_files_share_a_micro_batch(spark, small_dir, scratch, name):
    tables = _split_table(spark, small_dir, "filings", scratch, 6)
    result = getattr(streams, name)(spark, tables)
    base = result.inputFiles()[0].removeprefix("file://").partition("/result/")[0]
    assert [f for f in os.listdir(os.path.join(base, "checkpoint", "commits")) if f.isdigit()] == ["0"]
    assert rows_of(result.collect()) == rows_of(getattr(streams, name)(spark, small_dir).collect())
