"""Mixtures meet the sources' targets, repeat whole epochs first and prefer documents of high quality."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

import pytest

from laborlens.llm.source_mixing import mix_sources
from laborlens.llm.tables import read_table

SCHEMA = "doc_id long, text string, source string"


def shared_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Share by weight, stop at the limit and share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        rest = sum(weight[s] for s in names if s not in full)
        target = {s: Fraction(most * sizes[s]) if s in full else Fraction(left * weight[s], rest) for s in names}
        above = {s for s in names if target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def check(rows, docs) -> dict:
    sizes, taken = defaultdict(int), defaultdict(int)
    source = {doc_id: source for doc_id, _, source in docs}
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size
        sizes[source[row.doc_id]] += row.size
        taken[source[row.doc_id]] += row.taken
    targets = shared_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[source[row.doc_id]]
        assert row.target == pytest.approx(float(targets[source[row.doc_id]]))
        assert row.taken >= row.size * (int(row.target) // row.source_size if row.source_size else 0)
    for name, target in targets.items():
        assert abs(taken[name] - target) <= 1
    return taken


def test_targets_are_met_with_uneven_sources(spark):
    docs = [(i, "word " * (i % 9), "big") for i in range(600)]
    docs += [(1000 + i, "two words", s) for i, s in enumerate(["a", "b", None, "", "é", "a"])]
    docs += [(2000, None, "silent"), (2001, " \n", "silent"), (2002, "long " * 30_000, "one text"), (5, "word", "big")]
    source = dict.fromkeys(d[0] for d in docs)
    assert len(source) == len(docs) - 1
    frame = spark.createDataFrame(docs, SCHEMA)
    rows = mix_sources(frame).collect()
    assert len(rows) == len(docs)
    check(rows, docs)
    again = mix_sources(frame.repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_better_documents_are_taken_more_often(spark):
    docs = [(i, "some words here", "x" if i % 2 else "y") for i in range(4000)]
    quality = spark.createDataFrame([(i, 4.0) for i in range(0, 4000, 3)] + [(1, 0.0)], "doc_id long, weight double")
    rows = mix_sources(spark.createDataFrame(docs, SCHEMA), quality, source_weights=(1, 3)).collect()
    half = [r for r in rows if r.doc_id % 2]
    share = {good: sum(r.taken > 0 for r in half if (r.doc_id % 3 == 0) == good) / sum((r.doc_id % 3 == 0) == good for r in half) for good in (True, False)}
    assert share[True] > 1.5 * share[False]
    assert next(r.taken for r in rows if r.doc_id == 1) == 0


def test_empty_and_wordless_tables(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = mix_sources(spark.createDataFrame([(1, None, None), (2, "", "a")], SCHEMA)).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)]


def test_documents_with_clashing_columns(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    rows = mix_sources(docs.withColumnRenamed("lang", "KEY").withColumnRenamed("n_chars", "Source")).collect()
    check(rows, [tuple(r) for r in docs.select("doc_id", "text", "source").collect()])
