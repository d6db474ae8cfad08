"""Find benchmark items inside documents by greedy string tiling.

Word runs shared with an item are found through rolling hashes of five words.
For each document and item that share one, running Karp-Rabin hashes of falling
length find the longest common run of words, which is marked as a tile, again
and again, never overlapping earlier tiles.  How much of
the item the tiles cover does not depend on their order, so shuffled passages are
caught as well as verbatim ones.

The benchmark is scanned in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.llm.fingerprints import NOT_ALPHANUMERIC, powers, shingles, slices, words
from laborlens.llm.tables import pick, read_table, stored

#: Words in the shortest tile.
LEAST_TILE = 5
#: Share of an item's words that tiles must cover.
COVERAGE = 0.8
#: Bytes of benchmark text sent to the tasks at once.
BLOCK_BYTES = 4 << 20

Tile = tuple[int, int, int]
RESULT = "doc_id long, item_id long, item_words int, matched_words int, coverage double, tiles array<struct<doc_word:int,item_word:int,words:int>>"


class Block(NamedTuple):
    """Benchmark items, and the item of every five-word run, ordered by its hash."""

    ids: list[int | None]
    words: list[np.ndarray]
    seeds: np.ndarray
    items: np.ndarray
    present: np.ndarray


def item_blocks(benchmark: DataFrame, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The items of ``benchmark`` (item_id, text) with five words or more, in blocks of about ``limit`` bytes."""
    ids, texts, size = [], [], 0
    for row in benchmark.where("text is not null").toLocalIterator():
        if ids and size + len(row.text) > limit:
            yield index_items(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
    if ids:
        yield index_items(ids, texts)


def index_items(ids: list[int | None], texts: list[str]) -> Block:
    """Hash the words of the items and order their five-word runs."""
    hashed = []
    for text in texts:
        content = np.frombuffer(text.encode(), np.uint8)
        hashed.append(words(content, np.array([0, len(content)]), NOT_ALPHANUMERIC).hashes)
    runs = [shingles(item, LEAST_TILE) if len(item) >= LEAST_TILE else item[:0] for item in hashed]
    seeds = np.concatenate(runs)
    order = np.argsort(seeds, kind="stable")
    present = np.zeros(1 << max(16, (len(seeds) * 32).bit_length()), bool)
    present[seeds & np.uint64(len(present) - 1)] = True
    items = np.repeat(np.arange(len(ids)), [len(run) for run in runs])
    return Block(ids, hashed, seeds[order], items[order], present)


def window_hashes(hashes: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the runs of ``size`` words that are all free, and their Karp-Rabin hashes.

    A running sum gives each hash from the one before it, whatever the size.
    """
    up, down = powers(len(hashes) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * up[:-1], dtype=np.uint64)))
    taken = np.concatenate(([0], np.cumsum(~free)))
    at = np.flatnonzero(taken[size:] == taken[:-size])
    return at, (sums[at + size] - sums[at]) * down[at]


def tile(document: np.ndarray, item: np.ndarray, least: int = LEAST_TILE) -> list[Tile]:
    """Greedy string tiling: the longest common run of unmarked words first, until none has ``least`` words.

    Match lengths fall from one round to the next; each is found by halving, since
    a common run holds all shorter ones.  Memory grows with the words on both
    sides, however often they repeat.  Of equally long runs the first in the
    document is marked first.
    """
    tiles: list[Tile] = []
    doc_free, item_free = np.ones(len(document), bool), np.ones(len(item), bool)
    longest = min(len(document), len(item))
    while longest >= least:
        low, high = least - 1, longest
        while low < high:
            size = (low + high + 1) // 2
            common = np.isin(window_hashes(document, doc_free, size)[1], window_hashes(item, item_free, size)[1]).any()
            low, high = (size, high) if common else (low, size - 1)
        longest = low
        if longest < least:
            break
        waiting: dict[int, deque[int]] = {}
        for i, value in zip(*(values.tolist() for values in window_hashes(item, item_free, longest))):
            waiting.setdefault(value, deque()).append(i)
        places, hashes = window_hashes(document, doc_free, longest)
        marked, end = len(tiles), 0
        for k in np.flatnonzero(np.isin(hashes, np.fromiter(waiting, np.uint64, len(waiting)))).tolist():
            d, partners = int(places[k]), waiting[int(hashes[k])]
            if d < end:
                continue
            while partners and not item_free[partners[0] : partners[0] + longest].all():
                partners.popleft()
            if partners and (document[d : d + longest] == item[partners[0] : partners[0] + longest]).all():
                i, end = partners[0], d + longest
                tiles.append((d, i, longest))
                doc_free[d:end] = item_free[i : i + longest] = False
        if len(tiles) == marked:
            longest -= 1
    return sorted(tiles)


def _scan(docs: DataFrame, block: Block, coverage: float) -> DataFrame:
    """Tile every document of ``docs`` with the items of a block that share a seed with it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, content, offsets in slices(batch, "text"):
                found = words(content, offsets, NOT_ALPHANUMERIC)
                if len(found.hashes) < LEAST_TILE:
                    continue
                runs = shingles(found.hashes, LEAST_TILE)
                at = np.flatnonzero(block.present[runs & np.uint64(len(block.present) - 1)])
                first = np.searchsorted(block.seeds, runs[at], "left")
                last = np.searchsorted(block.seeds, runs[at], "right")
                rows = np.searchsorted(found.rows, at, "right") - 1
                inside = (last > first) & (at + LEAST_TILE <= found.rows[np.minimum(rows + 1, len(found.rows) - 1)])
                # A seed that a document repeats counts once, and so do its places in one item.
                seeds = np.unique(np.stack([rows[inside], first[inside], last[inside]], axis=1), axis=0)
                pairs = {(row, item) for row, low, high in seeds.tolist() for item in np.unique(block.items[low:high]).tolist()}
                results = []
                for row, item in sorted(pairs):
                    wording = block.words[item]
                    tiles = tile(found.hashes[found.rows[row] : found.rows[row + 1]], wording)
                    matched = sum(n for _, _, n in tiles)
                    if matched >= coverage * len(wording):
                        parts = [dict(zip(("doc_word", "item_word", "words"), t)) for t in tiles]
                        results.append((part.column("doc_id")[row].as_py(), block.ids[item], len(wording), matched, matched / len(wording), parts))
                if results:
                    yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*results), _KINDS)], names=_NAMES)

    return docs.mapInArrow(scan, RESULT)


_TILE = pa.struct([("doc_word", pa.int32()), ("item_word", pa.int32()), ("words", pa.int32())])
_NAMES = ["doc_id", "item_id", "item_words", "matched_words", "coverage", "tiles"]
_KINDS = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.list_(_TILE)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """Each document and benchmark item of which the document holds at least ``coverage``.

    Words are runs of letters and digits, compared without regard to ASCII case.
    Items of under five words, and null texts on either side, match nothing.
    Repeated rows are reported once each.  Either table may be empty.

    Returns doc_id, item_id, item_words, matched_words, coverage and the tiles.
    """
    spark = docs.sparkSession
    source = pick(docs, doc_id=key, text=text)
    found = [stored(_scan(source, block, coverage), "decontamination") for block in item_blocks(pick(benchmark, "item_id", "text"))]
    result = spark.createDataFrame([], RESULT)
    for leaks in found:
        result = result.unionByName(leaks)
    return result


def drop_leaking(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    plain = docs.toDF(*[f"_{i}" for i in range(len(docs.columns))])
    leaking = find_leaks(docs, benchmark, key, text, coverage).select(F.col("doc_id").alias("_key"))
    clean = plain.join(leaking, plain[f"_{docs.columns.index(key)}"] == leaking["_key"], "left_anti")
    return clean.toDF(*docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold a benchmark item, with the item and how much of it."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
