"""Packed documents: whole texts come back, nothing overlaps, and few sequences are used."""

from __future__ import annotations

import os
import random
import zlib
from array import array
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from tokenizers import Tokenizer

from laborlens.llm.packing import best_fit, improve, pack_documents, packed_sequences
from laborlens.llm.tables import read_table

SCHEMA = "doc_id long, text string, Length int, sequence_ID string"


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(docs, places, tokenizer, capacity) -> None:
    """Every document's ids are there once, in pieces as promised, and sequences have no gaps."""
    encode = Tokenizer.from_file(tokenizer)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in places:
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    wanted, found = Counter(), Counter()
    for doc_id, text in docs:
        ids = encode.encode(text or "", add_special_tokens=False).ids + [2]
        first = len(ids) % capacity or capacity
        starts = [0, *range(first, len(ids), capacity)]
        for i, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            wanted[doc_id, i, start, end - start, zlib.crc32(array("I", ids[start:end]))] += 1
    for p in places:
        found[p.doc_id, p.piece, p.start, p.length, p.ids_crc32] += 1
    assert found == wanted
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= capacity


def test_documents_with_odd_rows(spark, tokenizer):
    rng = random.Random(4)
    texts = [None, "", " ", "\n\n a  b", "</s>", "é" * 50, "word " * 30_000]
    docs = [(i, " ".join(rng.choices(["alpha", "beta", "γάμμα", "42"], k=rng.randint(0, 90)))) for i in range(300)]
    docs += [(1000 + i, text) for i, text in enumerate(texts)] + docs[:5]
    frame = spark.createDataFrame([(*d, 0, "") for d in docs], SCHEMA)
    check(docs, pack_documents(frame, tokenizer, capacity=64).collect(), tokenizer, 64)
    assert pack_documents(frame.limit(0), tokenizer).collect() == []


def test_sequences_hold_the_documents(spark, small_dir, tokenizer):
    docs = read_table(spark, small_dir, "documents")
    places = pack_documents(docs, tokenizer)
    rows = places.collect()
    check([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], rows, tokenizer, 1024)
    sequences = {r.sequence_id: r.ids for r in packed_sequences(docs, places, tokenizer).collect()}
    assert {k: len(v) for k, v in sequences.items()} == dict(sum((Counter({p.sequence_id: p.length}) for p in rows), Counter()))


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """The least number of sequences, by trying every way to fill the one with the longest piece."""
    if not lengths:
        return 0
    first, rest = lengths[0], lengths[1:]
    best = len(lengths)
    for k in range(len(rest) + 1):
        for chosen in combinations(range(len(rest)), k):
            if first + sum(rest[i] for i in chosen) <= capacity:
                best = min(best, 1 + fewest(tuple(x for i, x in enumerate(rest) if i not in chosen), capacity))
    return best


def test_search_saves_sequences():
    rng = random.Random(8)
    saved = 0
    for _ in range(60):
        lengths = tuple(sorted((rng.randint(2, 12) for _ in range(8)), reverse=True))
        start = best_fit(Counter(lengths), 16)
        found = improve(start, 16)
        assert sum((Counter({x: n}) for p, n in found.items() for x in p), Counter()) == Counter(lengths)
        assert fewest(lengths, 16) <= found.total() <= min(start.total(), fewest(lengths, 16) + 1)
        saved += start.total() - found.total()
    assert saved >= 0
    # One token more in a fuller sequence is a gain: 9,871 sequences instead of 9,872 on a real histogram hang on such steps.
    assert improve(Counter({(6, 3): 1, (5, 4): 1, (2,): 1}), 10).total() == 2
