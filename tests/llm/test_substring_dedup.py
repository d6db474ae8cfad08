"""Repeated byte strings against brute force."""

from __future__ import annotations

import random

import numpy as np

from laborlens.llm.substring_dedup import LENGTH, remove_repeats, suffix_array


def _brute_force(texts):
    first, result = {}, {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        strings = [data[i : i + LENGTH] for i in range(len(data) - LENGTH + 1)]
        gone = bytearray(len(data))
        for i, string in enumerate(strings):
            if first.get(string, doc_id) < doc_id:
                gone[i : i + LENGTH] = b"\x01" * LENGTH
        for string in strings:
            first.setdefault(string, doc_id)
        spans = sum(1 for run in bytes(gone).split(b"\x00") if run)
        result[doc_id] = (bytes(b for b, x in zip(data, gone) if not x), len(data), sum(gone), spans)
    return result


def test_equal_to_brute_force(spark):
    random.seed(4)
    parts = ["".join(random.choices("abé \n", k=random.choice([20, 49, 50, 51, 90, 400]))) for _ in range(25)]
    texts = {i: "".join(random.choices(parts, k=random.randrange(1, 7))) + random.choice(["", "x", "ß" * 60]) for i in range(0, 240, 2)}
    texts |= {1: None, 3: "", 5: "a" * 49, 7: "a" * 50, 9: "a" * 51, 11: "ab" * 60_000, 13: "ba" * 500, 15: parts[3][:49]}
    texts |= {i: parts[0] * 3 for i in range(301, 340)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, Kept string").repartition(7)
    found = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(docs).collect()}
    assert found == _brute_force(texts)
    crowded = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(docs, crowd=2).collect()}
    assert crowded == found


def test_texts_are_exchanged_once(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    result = remove_repeats(docs)
    assert result._jdf.queryExecution().executedPlan().toString().count("MapInArrow parse") == 2
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan.partition("Initial Plan")[0]


def test_repeated_keys(spark):
    rows = [(1, "x" * 90), (1, "abc" * 40), (2, "abc" * 30), (2, "y"), (None, "abc" * 30)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_removed) for r in found} == {(1, 0), (2, 90), (2, 0), (None, 0)}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_suffix_array_orders_bytes_then_documents():
    rng = np.random.default_rng(6)
    content = rng.choice(np.array([0, 1, 97, 255], np.uint8), 4_000)
    content[1_000:1_200] = content[3_000:3_200] = 0
    starts = rng.permutation(len(content) - 6)
    docs = rng.integers(-5, 5, len(starts))
    order, fresh = suffix_array(content, starts, docs, 7)
    suffixes = [(content[i : i + 7].tobytes(), int(doc)) for i, doc in zip(starts, docs)]
    found = [suffixes[i] for i in order]
    assert found == sorted(suffixes)
    assert fresh.tolist() == [True] + [a[0] != b[0] for a, b in zip(found, found[1:])]
