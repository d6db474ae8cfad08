"""Table helpers that the corpus operators share."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import laborlens
from laborlens.session import run_dir

# Task functions travel with their code, so executors need no installed copy.
cloudpickle.register_pickle_by_value(laborlens)


def pick(df: DataFrame, *names: str, **renamed: str) -> DataFrame:
    """Only the named columns, found by exact name and optionally renamed (``new="old"``).

    Other columns may have any name, also one that differs from a picked one
    only in case or that an operator uses for its own results.
    """
    plain = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    wanted = {name: name for name in names} | renamed
    return plain.select(*[F.col(f"_{df.columns.index(old)}").alias(new) for new, old in wanted.items()])


def keep_rows(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose key is in the one-column table ``ids``, with all their columns."""
    plain = docs.toDF(*[f"_{i}" for i in range(len(docs.columns))])
    wanted = ids.toDF("_key")
    kept = plain.join(wanted, plain[f"_{docs.columns.index(key)}"] == wanted["_key"], "left_semi")
    return kept.toDF(*docs.columns)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back.

    Later steps then start from files that survive the loss of executors, and
    nothing above them is computed twice.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
