"""Streaming jobs: results kept current as filing rows and workbooks arrive.

Each job runs a Structured Streaming query with a checkpoint folder, so a
restart resumes from the last committed micro-batch.  Sinks are either
exactly-once file sinks (append) or a ``foreachBatch`` that overwrites a
complete result, which is idempotent when a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from laborlens.functions.dates import month_key
from laborlens.functions.text import nonblank
from laborlens.operators.contacts import contact_rows
from laborlens.operators.frequencies import top_n_other
from laborlens.settings import Settings
from laborlens.sources import workbooks


# State in RocksDB lives on disk, so that it may outgrow an executor's memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _run(writer: DataStreamWriter, spark: SparkSession) -> None:
    """Run a stream over all available input; a checkpoint that exists keeps its own kind of state store.

    A stream copies the session's settings when it starts, so they are set only for that moment.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    try:
        for key, value in STATE_STORE.items():
            spark.conf.set(key, value)
        query = writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


EPOCH = "epoch"


def _epoch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{EPOCH}={batch_id}"


def _write_epoch(path: str):
    """Write each micro-batch's complete result to its own epoch folder.

    A batch replayed after a restart rewrites only the folder of that same
    batch, which this stream wrote itself.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_epoch_path(path, batch_id))

    return write


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The complete result of the latest epoch written by a complete-mode stream."""
    epochs = spark.read.parquet(path)
    latest = epochs.agg(F.max(EPOCH)).first()[0]
    return epochs.where(F.col(EPOCH) == F.lit(latest)).drop(EPOCH)


def monthly_case_counts(rows: DataFrame) -> DataFrame:
    """Running distinct cases per decision month of a stream of filing rows.

    Each (month, case) pair is kept once in the deduplication state, so
    repeated rows and replays do not change the counts.
    """
    pairs = rows.select(month_key("DECISION_DATE").alias("DECISION_MONTH"), "CASE_NUMBER").where(
        F.col("DECISION_MONTH").isNotNull()
    )
    return pairs.dropDuplicates(["DECISION_MONTH", "CASE_NUMBER"]).groupBy("DECISION_MONTH").agg(
        F.count(F.lit(1)).alias("CASE_COUNT")
    )


def stream_monthly_cases(rows: DataFrame, out_path: str, checkpoint: str) -> None:
    """Maintain the monthly case counts under ``out_path`` (see :func:`read_latest`)."""
    writer = (
        monthly_case_counts(rows)
        .writeStream.outputMode("complete")
        .foreachBatch(_write_epoch(out_path))
        .option("checkpointLocation", checkpoint)
    )
    _run(writer, rows.sparkSession)


def stream_contact_list(rows: DataFrame, out_path: str, checkpoint: str, settings: Settings = Settings()) -> None:
    """Append each new distinct contact row once to a Parquet table at ``out_path``.

    Deduplication state holds one entry per distinct contact row; the file
    sink commits each micro-batch exactly once.
    """
    cols = list(settings.contact_columns)
    contacts = contact_rows(rows, settings).select(*cols).dropDuplicates(cols)
    writer = (
        contacts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    _run(writer, rows.sparkSession)


def stream_top_employers(rows: DataFrame, out_path: str, checkpoint: str, n: int = 40) -> None:
    """Keep the top-``n`` employer ranking (plus Other) current under ``out_path`` (see :func:`read_latest`).

    The stream keeps a running count per employer; every micro-batch re-ranks
    the complete counts, which are one row per employer, not per filing.
    """
    counts = (
        rows.select(nonblank("EMPLOYER_NAME").alias("EMPLOYER_NAME"))
        .where(F.col("EMPLOYER_NAME").isNotNull())
        .groupBy("EMPLOYER_NAME")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )

    def rank(batch: DataFrame, batch_id: int) -> None:
        # The ranking reads the counts several times; each time would update the state again.
        batch.persist()
        try:
            ranking = top_n_other(batch.withColumn("cohort", F.lit("all")), "EMPLOYER_NAME", n, by=["cohort"], weight="_rows")
            ranking.write.mode("overwrite").parquet(_epoch_path(out_path, batch_id))
        finally:
            batch.unpersist()

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(rank)
        .option("checkpointLocation", checkpoint)
    )
    _run(writer, rows.sparkSession)


def stream_convert_workbooks(files: DataFrame, out_path: str, checkpoint: str, columns=None) -> None:
    """Convert workbooks as they land: rows appended per processed file, failures quarantined.

    A file is processed once per (path, modification time).  Each micro-batch
    writes its rows and quarantine entries under a folder named by the batch
    id, replacing that folder when a batch is replayed after a restart, so
    rows are neither lost nor repeated.
    """
    columns = list(columns or workbooks.FILING_COLUMNS)
    fresh = workbooks.normalize_files(files).dropDuplicates(["path", "modification_time"])

    def convert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staging = f"{out_path}/_staging/batch={batch_id}"
        workbooks.decode_workbooks(batch, columns).write.mode("overwrite").parquet(staging)
        decoded = spark.read.parquet(staging)
        workbooks.workbook_rows(decoded, columns).write.mode("overwrite").parquet(f"{out_path}/rows/batch={batch_id}")
        workbooks.quarantined(decoded).write.mode("overwrite").parquet(f"{out_path}/quarantine/batch={batch_id}")

    _run(fresh.writeStream.foreachBatch(convert).option("checkpointLocation", checkpoint), files.sparkSession)


def converted_rows(spark: SparkSession, out_path: str, columns=None) -> DataFrame:
    """All rows written by :func:`stream_convert_workbooks`."""
    columns = list(columns or workbooks.FILING_COLUMNS)
    return spark.read.parquet(f"{out_path}/rows").select(workbooks.SOURCE_COLUMN, *columns)
