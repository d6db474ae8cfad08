"""Greedy string tiling: reordered passages, thresholds and odd rows."""

from __future__ import annotations

import random

import numpy as np

from laborlens.llm.decontamination import drop_leaking, find_leaks, tile

ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"


def _tables(spark):
    random.seed(3)
    noise = " ".join(random.choice("red green blue black white pink grey".split()) for _ in range(5_000))
    half = ITEM.split()
    docs = [
        (1, f"{noise} {ITEM.upper()}, {noise}", "a"),
        (2, f"start {' '.join(half[8:])} middle {' '.join(half[:8])} end", "b"),
        (3, f"only {' '.join(half[:7])} here", "c"),
        (4, None, "d"),
        (5, "", "e"),
        (6, " ".join(half[:10]), "f"),
        (7, " ".join(half[10:]), "g"),
        (8, " ".join(f"{a} {b}" for a, b in zip(half, half[::-1])), "h"),
    ]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, Item_ID string"),
        spark.createDataFrame([(10, ITEM), (11, "alpha beta"), (12, None), (None, ITEM)], "item_id long, text string"),
    )


def test_leaks(spark):
    docs, benchmark = _tables(spark)
    rows = {(row.doc_id, row.item_id): row for row in find_leaks(docs, benchmark).collect()}
    assert set(rows) == {(1, 10), (2, 10), (1, None), (2, None)}
    assert [(t.item_word, t.words) for t in rows[2, 10].tiles] == [(8, 7), (0, 8)]
    assert rows[1, 10].coverage == 1.0
    assert sorted(row.doc_id for row in drop_leaking(docs, benchmark).collect()) == [3, 4, 5, 6, 7, 8]
    assert drop_leaking(docs, benchmark).columns == docs.columns


def test_blocks_give_the_same_result(spark, monkeypatch):
    docs, benchmark = _tables(spark)
    whole = {(r.doc_id, r.item_id, r.matched_words) for r in find_leaks(docs, benchmark).collect()}
    monkeypatch.setattr("laborlens.llm.decontamination.item_blocks.__defaults__", (1,))
    assert {(r.doc_id, r.item_id, r.matched_words) for r in find_leaks(docs, benchmark).collect()} == whole


def test_empty_tables(spark):
    docs, benchmark = _tables(spark)
    assert find_leaks(docs.limit(0), benchmark).collect() == []
    assert find_leaks(docs, benchmark.limit(0)).collect() == []


def _plain_tiles(document: list[int], item: list[int], least: int) -> list[tuple[int, int, int]]:
    """Mark the longest common run of unmarked words, one at a time, by trying every pair of places."""
    document, item, tiles = list(document), list(item), []
    while True:
        best = (least - 1, 0, 0)
        for d in range(len(document)):
            for i in range(len(item)):
                n = 0
                while d + n < len(document) and i + n < len(item) and document[d + n] == item[i + n]:
                    n += 1
                best = max(best, (n, -d, -i))
        n, d, i = best[0], -best[1], -best[2]
        if n < least:
            return sorted(tiles)
        tiles.append((d, i, n))
        # Marked words equal nothing any more, not even each other.
        document[d : d + n] = [-2 * len(tiles)] * n
        item[i : i + n] = [-2 * len(tiles) - 1] * n


def test_tiles_equal_trying_every_pair():
    rng = random.Random(6)
    for _ in range(300):
        words = rng.choice([1, 2, 3, 12])
        document, item = ([rng.randrange(words) for _ in range(rng.randint(0, 40))] for _ in range(2))
        if rng.random() < 0.5:
            document[5:5] = item[3:15]
        hashed = [np.array(values, np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(7) for values in (document, item)]
        assert tile(*hashed, least=3) == _plain_tiles(document, item, 3)


def test_one_word_repeated_all_over(spark):
    docs = spark.createDataFrame([(1, "again " * 200_000), (2, "again " * 300)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "again " * 400), (2, "once again")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.matched_words for r in find_leaks(docs, benchmark).collect()}
    assert found == {(1, 1): 400}
