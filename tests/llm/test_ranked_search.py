"""The ranking of documents by shared terms equals a plain evaluation of every pair."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql.types import LongType, StringType, StructField, StructType

from laborlens.llm.ranked_search import search_documents
from laborlens.llm.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = StructType([StructField("doc_id", LongType()), StructField("text", StringType())])
ITEMS = StructType([StructField("item_id", LongType()), StructField("text", StringType())])


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def every_pair(docs, items, k: int) -> list[tuple]:
    """The ranking worked out pair by pair."""
    found = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    found = [(doc_id, counts, counts.total()) for doc_id, counts in found if counts]
    n_docs, n_terms = len(found), sum(n for _, _, n in found)
    frequency = Counter(t for _, counts, _ in found for t in counts)
    wanted: dict = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    rows = []
    for item, words in wanted.items():
        scores = []
        for doc_id, counts, n in found:
            m = 50 + 50 * n * n_docs // n_terms
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1))) for t in words}
            score = sum(weight[t] * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * m)) for t in words)
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def found_rows(spark, docs, items, **options) -> list[tuple]:
    result = search_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), **options)
    return sorted(tuple(row) for row in result.collect())


def invented_text(rng: random.Random, words: int) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(words))


def test_ranking_equals_every_pair(spark):
    rng = random.Random(5)
    docs = [(i, invented_text(rng, rng.randint(1, 60))) for i in range(400)]
    docs += [(400 + i, docs[i][1]) for i in range(30)]  # equal scores
    docs += [(500, None), (501, ""), (502, " .,; "), (503, "W1 w1 É é " * 5000), (3, docs[3][1])]
    items = [(i, invented_text(rng, rng.randint(1, 15))) for i in range(40)] + [(50, None), (51, "absent words"), (52, "É!"), (7, "w1 w2")]
    expected = every_pair(docs, items, 10)
    assert {row[0] for row in expected} >= {52, 7}
    assert found_rows(spark, docs, items, k=10) == expected
    assert found_rows(spark, docs, items, k=10, block_bytes=300) == expected


def test_empty_tables_give_no_ranking(spark):
    assert found_rows(spark, [], [(1, "a b")]) == []
    assert found_rows(spark, [(1, "a b")], []) == []
    assert found_rows(spark, [(1, "a b")], [(1, None)]) == []


def test_ranking_of_benchmark_items(spark, small_dir):
    docs, items = read_table(spark, small_dir, "documents"), read_table(spark, small_dir, "benchmark")
    clashing = docs.withColumnRenamed("source", "TEXT").withColumnRenamed("lang", "score")
    result = sorted(tuple(row) for row in search_documents(clashing, items).collect())
    assert result == every_pair(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect(), 50)
