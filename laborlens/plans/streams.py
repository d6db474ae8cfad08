"""Streaming jobs over a folder of tables: each table is read as a stream of arriving files.

Each job runs its stream to the end of the available input in a fresh folder
under the shared folder and returns the maintained result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laborlens.session import run_dir
from laborlens.sources.tables import stream_table
from laborlens.streaming import jobs

# Every micro-batch commits the state of all partitions, however little it reads, so small files are taken together.
BATCH_BYTES = 1 << 30


def _arriving(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(spark, data_dir, name, bytes_per_trigger=BATCH_BYTES)


def stream_monthly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct cases per decision month as filing rows arrive."""
    base = run_dir(spark, "stream_monthly_cases")
    jobs.stream_monthly_cases(_arriving(spark, data_dir, "filings"), f"{base}/result", f"{base}/checkpoint")
    return jobs.read_latest(spark, f"{base}/result")


def stream_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transfer contact list maintained as filing rows arrive."""
    base = run_dir(spark, "stream_contact_list")
    jobs.stream_contact_list(_arriving(spark, data_dir, "filings"), f"{base}/result", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/result")


def stream_top_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-40 employer ranking kept current as filing rows arrive."""
    base = run_dir(spark, "stream_top_employers")
    jobs.stream_top_employers(_arriving(spark, data_dir, "filings"), f"{base}/result", f"{base}/checkpoint")
    return jobs.read_latest(spark, f"{base}/result")


def stream_convert_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbooks converted as they land, with checkpointed progress."""
    base = run_dir(spark, "stream_convert_workbooks")
    jobs.stream_convert_workbooks(_arriving(spark, data_dir, "workbook_files"), f"{base}/out", f"{base}/checkpoint")
    return jobs.converted_rows(spark, f"{base}/out")
