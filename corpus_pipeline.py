"""Prepare a text corpus for training: filter, de-duplicate, decontaminate and pack it.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with
their columns; the last one returns where each document's tokens go.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.llm.decontamination import drop_leaking
from laborlens.llm.language import keep_known_languages
from laborlens.llm.line_dedup import drop_shared_lines
from laborlens.llm.near_dedup import drop_near_copies
from laborlens.llm.packing import pack_documents
from laborlens.llm.tables import read_table, stored


#: Percent of their five-word shingles from which two documents count as near-duplicates.
NEAR_SIMILARITY = 80


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, because they have no letters."""
    return keep_known_languages(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete passages that earlier documents have, and documents that this leaves without text."""
    kept = drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(kept.schema["n_chars"].dataType)) if "n_chars" in kept.columns else kept


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_copies(docs, similarity=NEAR_SIMILARITY)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaking(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give the tokens of every document a place in sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to the written result of the one before."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
