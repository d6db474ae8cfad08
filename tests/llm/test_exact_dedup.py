"""Groups of equal texts against a dictionary of normalised texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from laborlens.llm.exact_dedup import drop_exact_copies, exact_groups

SCHEMA = "doc_id long, text string, Digest string, TEXT_ int"


def grouped(docs) -> list[tuple]:
    texts: dict = {}
    plain = [(d[0], re.sub(r"[\x20\x09-\x0D]+", " ", d[1] or "")) for d in docs]
    for doc_id, text in plain:
        texts.setdefault(text, []).append(doc_id)
    return sorted(
        (doc_id, min(texts[text]), len(texts[text]), doc_id == min(texts[text]), hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in plain
    )


@pytest.mark.parametrize("counters", [1, 3, 1000])
def test_groups_equal_a_dictionary(spark, counters):
    rng = random.Random(counters)
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a b", "A b", " a b", "word " * 40_000, "word\n" * 40_000, "é", "é"]
    docs = [(i, rng.choice(["hot text", "hot \t text", *texts, f"own {i}"]), None, i) for i in rng.sample(range(1000), 400)]
    docs += docs[:20]
    frame = spark.createDataFrame(docs, SCHEMA).repartition(5)
    expected = grouped(docs)
    assert sorted(map(tuple, exact_groups(frame, counters=counters).collect())) == expected
    left = drop_exact_copies(frame, counters=counters)
    assert left.columns == frame.columns
    assert sorted(r[0] for r in left.collect()) == [row[0] for row in expected if row[3]]


def test_empty_table(spark):
    assert exact_groups(spark.createDataFrame([], SCHEMA)).collect() == []
