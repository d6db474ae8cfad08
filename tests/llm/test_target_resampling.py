"""Importance resampling equals a plain evaluation that puts every n-gram together."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from laborlens.llm.tables import read_table
from laborlens.llm.target_resampling import resample_towards, run_crcs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def runs(text: str | None, longest: int = 2) -> tuple[int, list[int]]:
    words = WORD.findall((text or "").translate(LOWER))
    joined = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10_000 for run in joined]


def plain(docs, target) -> list[tuple]:
    found = [(doc_id, *runs(text)) for doc_id, text in docs]
    source, wanted = Counter(b for _, _, f in found for b in f), Counter(b for text in target for b in runs(text)[1])
    s_all, t_all = source.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((source[b] + 1) * (t_all + 10_000)))) for b in range(10_000)]
    rows = []
    for doc_id, n_words, features in found:
        weight = sum(gain[b] for b in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(features), weight, score, n_words >= 20))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {id(r): i for i, r in enumerate(able[: 25 * len(able) // 100], 1)}
    return sorted((*r[:4], rank.get(id(r))) for r in rows)


def drawn(docs, target) -> list[tuple]:
    return sorted((tuple(row) for row in resample_towards(docs, target).collect()), key=lambda r: (r[:4], r[4] or 0))


def test_running_crcs_give_those_of_every_run():
    texts = [[], [b"one"], [b"a" * 200, b"\xc3\xa9", b"b" * 63, b"c" * 64, b"x"], [], [b"x", b"y"]]
    crcs, owners = run_crcs(texts, 3)
    expected = [(crc32(b" ".join(t[i : i + n])), o) for n in (1, 2, 3) for o, t in enumerate(texts) for i in range(len(t) - n + 1)]
    assert list(zip(crcs.tolist(), owners.tolist())) == expected


def test_draw_equals_plain_evaluation(spark, medium_dir):
    docs, target = read_table(spark, medium_dir, "documents"), read_table(spark, medium_dir, "benchmark")
    expected = plain(docs.select("doc_id", "text").collect(), [r.text for r in target.collect()])
    assert drawn(docs.withColumnRenamed("lang", "SCORE").withColumnRenamed("source", "higher"), target) == expected


def test_draw_with_odd_rows(spark):
    words = " ".join(f"word{i % 50}" for i in range(4000))
    docs = [(i, f"{i} " * (i % 40)) for i in range(200)] + [(300, None), (301, ""), (302, "?!"), (303, words), (304, words)]
    target = [words, None, ""]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    assert drawn(frame, wanted) == plain(docs, target)
    assert len(drawn(frame.union(frame), wanted)) == 2 * len(docs)
    assert drawn(frame.limit(0), wanted) == []
    assert drawn(frame, wanted.limit(0)) == plain(docs, [])
