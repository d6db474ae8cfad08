"""Exact de-duplication that splits frequent texts from the rest.

A few texts may be repeated in a large share of all rows.  Misra-Gries counters
find every digest that could be that frequent; its group is settled by an
aggregate combined inside each task and a small broadcast table, so its rows
are never shuffled.  All other digests go through an ordinary shuffle, in which
no group can be large any more.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.llm.tables import keep_rows, pick, read_table, stored

#: White space runs that differ from one space.
UNEVEN_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalized(text: str) -> F.Column:
    """The text with each white space run replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), UNEVEN_SPACE, " ")


def frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """At most ``counters`` digests, among them every one on more than 2 / (counters + 1) of the rows.

    Each task keeps a Misra-Gries summary; an estimate falls short of the true
    count by at most rows / (counters + 1), in a task as in the sum of all.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            found = batch.column("digest").value_counts()
            counts.update(dict(zip(found.field("values").to_pylist(), found.field("counts").to_pylist())))
            if len(counts) > counters:
                least = sorted(counts.values(), reverse=True)[counters]
                counts = Counter({digest: n - least for digest, n in counts.items() if n > least})
        yield pa.record_batch(
            {"digest": pa.array(counts.keys(), pa.binary()), "estimate": pa.array(counts.values(), pa.int64())}
        )

    rows = digests.count()
    summaries = digests.select("digest").mapInArrow(summarise, "digest binary, estimate long")
    total = summaries.groupBy("digest").agg(F.sum("estimate").alias("estimate"))
    return total.where(F.col("estimate") * (counters + 1) > rows).select("digest")


def exact_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", counters: int = 1000) -> DataFrame:
    """One row per document: the smallest key with an equal text, and how many rows have that text.

    Texts are equal if they are identical once each run of white space is one
    space; a null text is an empty one.  Rows that repeat a key with the same text
    all count and share the result.  An empty table gives an empty result.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    source = pick(docs, doc_id=key, text=text)
    digests = stored(source.select("doc_id", F.unhex(F.sha2(normalized("text"), 256)).alias("digest")), "exact_dedup")
    frequent = F.broadcast(stored(frequent_digests(digests, counters), "exact_dedup"))
    winner = [F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")]

    repeated = digests.join(frequent, "digest", "left_semi")
    winners = repeated.groupBy("digest").agg(*winner)
    settled = digests.join(F.broadcast(winners), "digest")

    rest = digests.join(frequent, "digest", "left_anti")
    others = rest.join(rest.groupBy("digest").agg(*winner), "digest")
    return settled.unionByName(others).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", counters: int = 1000) -> DataFrame:
    """The documents without later exact copies, with all their columns."""
    return keep_rows(docs, exact_groups(docs, key, text, counters).where("kept").select("doc_id"), key)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, over all documents."""
    return exact_groups(read_table(spark, data_dir, "documents"))
