"""Pack tokenised documents into training sequences of a fixed length.

How many sequences are needed depends only on how many pieces there are of each
length, at most one count per length up to the capacity.  So a plan is made on
that small histogram: best fit first, then a local search that moves and
exchanges pieces between underfull sequences to raise the sum of squared fills
until sequences run empty.  Spark then deals every piece its place in the plan.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborlens.llm.tables import pick, read_table, stored

CAPACITY = 1024
END_ID = 2

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same split for texts without two successive white space characters.
SPLIT_SINGLE_SPACES = SPLIT.replace(r"|\s+(?!\S)", "")

Pattern = tuple[int, ...]


@lru_cache(maxsize=1)
def encoder(path: str) -> Callable[[str], list[int]]:
    """A function from text to token ids, equal to the tokenizer file's own encoding without special tokens added.

    Plain byte-level BPE files, whose ids follow their merges, run through the
    faster of two libraries; any other file, and texts that spell out an added
    token, use the tokenizer as it is.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def exact(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    added = [token["content"] for token in spec["added_tokens"]]
    vocabulary = {token: i for token, i in spec["model"]["vocab"].items() if token not in added}
    merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in spec["model"].get("merges", [])]
    splitter = spec.get("pre_tokenizer") or {}
    plain = (
        spec["model"].get("type") == "BPE"
        and spec.get("normalizer") is None
        and splitter.get("type") == "ByteLevel"
        and not splitter.get("add_prefix_space")
        and splitter.get("use_regex", True)
        and not spec["model"].get("ignore_merges")
        and [vocabulary.get(m) for m in merges] == list(range(256, 256 + len(merges)))
    )
    if not plain:
        return exact
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()}
    general, single = (
        tiktoken.Encoding(name, pat_str=split, mergeable_ranks=ranks, special_tokens={})
        for name, split in (("general", SPLIT), ("single_spaces", SPLIT_SINGLE_SPACES))
    )
    double_space = re.compile(r"\s\s")
    spelled_out = re.compile("|".join(map(re.escape, added)) or r"(?!)")

    def fast(text: str) -> list[int]:
        if spelled_out.search(text):
            return exact(text)
        return (general if double_space.search(text) else single).encode_ordinary(text)

    return fast


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise documents (doc_id, text), end each with ``end_id`` and cut those longer than ``capacity``.

    Of a longer document, the first piece takes the remainder and all others are full.
    Returns doc_id, piece, start, length, ids_crc32 (of the ids as little-endian 32-bit integers).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = array("I", encode(text.as_py() or ""))
                ids.append(end_id)
                start, end = 0, len(ids) % capacity or capacity
                piece = 0
                while start < len(ids):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
                    start, end, piece = end, end + capacity, piece + 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            if rows:
                yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(counts: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Fill sequences longest piece first, each piece where it leaves the least room.

    Sequences that hold the same lengths are one pattern with a count.
    """
    open_bins: dict[int, Counter[Pattern]] = {}
    rooms: list[int] = []
    done: Counter[Pattern] = Counter()
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            pattern, bins = next(iter(open_bins[room].items())) if at < len(rooms) else ((), left)
            each = min(room // length, left)
            used = min(bins, left // each)
            left -= used * each
            if at < len(rooms):
                open_bins[room][pattern] -= used
                if not open_bins[room][pattern]:
                    del open_bins[room][pattern]
                if not open_bins[room]:
                    del open_bins[room]
                    del rooms[at]
            filled, rest = pattern + (length,) * each, room - each * length
            if not rest:
                done[filled] += used
                continue
            if rest not in open_bins:
                open_bins[rest] = Counter()
                insort(rooms, rest)
            open_bins[rest][filled] += used
    for patterns in open_bins.values():
        done.update(patterns)
    return done


@lru_cache(maxsize=1 << 18)
def exchange(donor: Pattern, taker: Pattern, capacity: int) -> tuple[Pattern, Pattern] | None:
    """The exchange that fills ``taker`` most at the cost of ``donor``, which is no fuller.

    One piece moves over, alone or against one or two smaller ones.
    """
    room = capacity - sum(taker)
    pairs = {(y,) for y in taker} | {(a, b) for i, a in enumerate(taker) for b in taker[i + 1 :]} | {()}
    gain, best = 0, None
    for x in set(donor):
        for back in pairs:
            if gain < x - sum(back) <= room:
                gain, best = x - sum(back), (x, back)
    if best is None:
        return None
    x, back = best
    left, right = list(donor), list(taker)
    left.remove(x)
    for y in back:
        right.remove(y)
    return tuple(sorted([*left, *back], reverse=True)), tuple(sorted([*right, x], reverse=True))


def improve(patterns: Counter[Pattern], capacity: int) -> Counter[Pattern]:
    """Exchange pieces between underfull sequences until none fills the fuller one any more.

    The emptiest sequence that can give makes a fuller one fuller still, which
    raises the sum of squared fills, so the search ends.  It also ends once no
    plan could need fewer sequences.
    """
    patterns = Counter(patterns)
    fewest = -(-sum(sum(p) * n for p, n in patterns.items()) // capacity)
    while sum(patterns.values()) > fewest:
        underfull = sorted((p for p in patterns if sum(p) < capacity), key=lambda p: (sum(p), p))
        for i, donor in enumerate(underfull):
            takers = [(exchange(donor, p, capacity), p) for p in underfull[i + (patterns[donor] < 2) :]]
            gain, after, taker = max(((sum(a[1]) - sum(p), a, p) for a, p in takers if a), default=(0, None, None))
            if gain:
                break
        else:
            break
        times = patterns[donor] // 2 if donor == taker else min(patterns[donor], patterns[taker])
        for pattern, change in ((donor, -times), (taker, -times), (after[0], times), (after[1], times)):
            patterns[pattern] += change
        del patterns[()]
        patterns = +patterns
    return patterns


def plan_places(patterns: Counter[Pattern]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, in the order of their ranks.

    Rows of (length, first rank, end rank, first sequence, offset, pieces of that length per sequence).
    """
    places, ranks, sequence = [], Counter(), 0
    for pattern, bins in sorted(patterns.items(), reverse=True):
        offset = 0
        for length, each in sorted(Counter(pattern).items(), reverse=True):
            first = ranks[length]
            ranks[length] += bins * each
            places.append((length, first, ranks[length], sequence, offset, each))
            offset += length * each
        sequence += bins
    return places


def pack_documents(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Give every document's tokens a place in as few sequences of ``capacity`` tokens as the search finds.

    A null or empty text is the end token alone.  Rows that repeat a key are
    packed one by one.  An empty table gives no pieces.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(pick(docs, doc_id=key, text=text), tokenizer, capacity, end_id), "packing")
    histogram = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = plan_places(improve(best_fit(histogram, capacity), capacity))
    plan = spark.createDataFrame(
        places, "length long, first_rank long, end_rank long, first_sequence long, first_offset long, each long"
    )

    # A piece's rank among those of its length: the counts of earlier buckets, then its order in its own.
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    counts = dealt.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "start")
    ranked = (
        dealt.withColumn("own", F.row_number().over(order) - 1)
        .join(before, ["length", "bucket"])
        .withColumn("rank", F.col("before") + F.col("own"))
        .drop("bucket", "before", "own")
    )
    inside = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(plan.withColumnRenamed("length", "_length")), (F.col("length") == F.col("_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            (F.col("first_sequence") + F.floor(inside / F.col("each"))).alias("sequence_id"),
            (F.col("first_offset") + inside % F.col("each") * F.col("length")).alias("offset"),
        )
    )


def packed_sequences(docs: DataFrame, places: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID) -> DataFrame:
    """The token sequences themselves (sequence_id, ids) for documents with unique keys placed by ``pack_documents``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(tokenizer)
        for batch in batches:
            tokens = [ids(text or "") + [end_id] for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.array(tokens, pa.list_(pa.int32()))})

    tokens = pick(docs, doc_id=key, text=text).mapInArrow(encode, "doc_id long, ids array<int>")
    cut = places.join(tokens, "doc_id").select("sequence_id", "offset", F.slice("ids", F.col("start").cast("int") + 1, F.col("length").cast("int")).alias("ids"))
    rows = cut.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return rows.select("sequence_id", F.flatten("parts.ids").alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in sequences of 1024 tokens, with the 50k byte-level vocabulary of TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
