"""Draw documents that resemble a target distribution: importance resampling on hashed n-grams.

Every run of one or two words is hashed by the CRC-32 of its bytes into a fixed
number of buckets.  A document's weight is the mean log ratio of how frequent
its buckets are in the target texts and in all documents; adding Gumbel noise
and taking the highest sums draws without replacement by these weights.

No n-gram is ever put together.  Texts are scanned once, with their words joined
by one space, and the running CRC after each word is kept.  A CRC is
linear over GF(2), so the CRC of a stretch is that of the prefix at its end plus
that of the prefix at its start, shifted by the length of the stretch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborlens.llm.fingerprints import FOLD
from laborlens.llm.tables import pick, read_table, stored

BUCKETS = 10_000
LONGEST_RUN = 2
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = "7"
#: Bytes of text whose words are hashed at once.
SLICE_BYTES = 1 << 18

#: Reversed generator polynomial of CRC-32.
POLYNOMIAL = 0xEDB88320


def append_zero(crc: np.ndarray) -> np.ndarray:
    """Shift CRC registers by one zero byte."""
    for _ in range(8):
        crc = (crc >> 1) ^ np.where(crc & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    return crc


def lookup(operator: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """Apply a linear map, given by its values for each of the four bytes, to CRC registers."""
    return operator[0][crc & 255] ^ operator[1][crc >> 8 & 255] ^ operator[2][crc >> 16 & 255] ^ operator[3][crc >> 24]


def shift_operators(n: int = 32) -> list[np.ndarray]:
    """Linear maps that shift a CRC register by 1, 2, 4, ... bytes."""
    every_byte = np.arange(256, dtype=np.uint32)
    operators = [np.stack([append_zero(every_byte << 8 * i) for i in range(4)])]
    while len(operators) < n:
        last = operators[-1]
        operators.append(np.stack([lookup(last, table) for table in last]))
    return operators


SHIFTS = shift_operators()
#: The shifts by up to 63 bytes in one table, for all but very long runs.
SHORT = 64
SPACE = np.uint32(crc32(b" "))


def unshift_operator() -> np.ndarray:
    """The linear map that undoes a shift by one byte."""
    inverse = np.empty(256, np.uint32)
    low = append_zero(np.arange(256, dtype=np.uint32))
    inverse[low >> 24] = np.arange(256)
    every_byte = np.arange(256, dtype=np.uint32)
    operator = []
    for i in range(4):
        register = every_byte << 8 * i
        first = inverse[register >> 24]
        operator.append((register ^ low[first]) << 8 | first)
    return np.stack(operator)


def short_shifts() -> np.ndarray:
    """The linear maps for shifts by 0 to ``SHORT`` - 1 bytes."""
    every_byte = np.arange(256, dtype=np.uint32)
    maps = [np.stack([every_byte << 8 * i for i in range(4)])]
    while len(maps) < SHORT:
        maps.append(append_zero(maps[-1]))
    return np.stack(maps)


UNSHIFT = unshift_operator()
SHORT_SHIFTS = short_shifts()


def shifted(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Shift each CRC register by its number of bytes."""
    row = np.minimum(lengths, SHORT - 1) * 4
    table = SHORT_SHIFTS.reshape(-1)
    out = table[row * 256 + (crc & 255)]
    for i in (1, 2, 3):
        out ^= table[(row + i) * 256 + (crc >> 8 * i & 255)]
    far = np.flatnonzero(lengths >= SHORT)
    if len(far):
        rest = crc[far]
        for power in range(int(lengths[far].max()).bit_length()):
            chosen = np.flatnonzero(lengths[far] >> power & 1)
            rest[chosen] = lookup(SHIFTS[power], rest[chosen])
        out[far] = rest
    return out


def run_crcs(texts: list[list[bytes]], longest: int = LONGEST_RUN) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 of each run of 1 to ``longest`` successive words of a text, joined by one space, and the text it is in."""
    words = list(chain.from_iterable(texts))
    n = len(words)
    owners = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)))
    # The running CRC after the space that follows each word; the first is that of nothing.
    after_space = np.fromiter(accumulate(words, lambda crc, word: crc32(b" ", crc32(word, crc)), initial=0), np.uint32, n + 1)
    places = np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, n) + 1)))
    # Without that space: its own CRC cancelled, then the shift by one byte undone.
    ends = lookup(UNSHIFT, after_space[1:] ^ SPACE)
    crcs, found_in = [], []
    for size in range(1, min(longest, n) + 1):
        starts = np.arange(n - size + 1)
        if size > 1:
            starts = starts[owners[starts] == owners[starts + size - 1]]
        lengths = places[starts + size] - places[starts] - 1
        crcs.append(ends[starts + size - 1] ^ shifted(after_space[starts], lengths))
        found_in.append(owners[starts])
    return np.concatenate([np.zeros(0, np.uint32), *crcs]), np.concatenate([np.zeros(0, np.int64), *found_in])


def words_of(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[list[bytes]]]]:
    """The words of a batch's texts, in runs of rows (first, end) of about ``SLICE_BYTES`` of text."""
    first, texts, size = 0, [], 0
    for row, text in enumerate(batch.column("text")):
        text = text.as_py() or b""
        texts.append(text.translate(FOLD).split())
        size += len(text)
        if size > SLICE_BYTES or row + 1 == batch.num_rows:
            yield first, row + 1, texts
            first, texts, size = row + 1, [], 0


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; each task sends one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, texts in words_of(batch):
                counts += np.bincount(run_crcs(texts, longest)[0] % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": pa.array(used, pa.int64()), "n": pa.array(counts[used], pa.int64())})

    total = np.zeros(buckets, np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed shares in target and source, in thousandths rounded down."""
    n, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    ratios = (target + 1.0) * (all_source + n) / ((source + 1.0) * (all_target + n))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """Each document's words, features and floored mean gain (0 without features)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in words_of(batch):
                crcs, owners = run_crcs(texts, longest)
                n = np.bincount(owners, minlength=end - first)
                sums = np.bincount(owners, gains[crcs % np.uint32(len(gains))], minlength=end - first).astype(np.int64)
                columns = [np.fromiter(map(len, texts), np.int64, len(texts)), n, sums // np.maximum(n, 1)]
                yield pa.record_batch([batch.column("doc_id")[first:end], *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(seed: str) -> Column:
    """Standard Gumbel noise in thousandths, rounded down, fixed by doc_id and seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample_towards(
    docs: DataFrame,
    target: DataFrame,
    percent: int = DRAWN_PERCENT,
    least_words: int = LEAST_WORDS,
    longest: int = LONGEST_RUN,
    buckets: int = BUCKETS,
    seed: str = SEED,
) -> DataFrame:
    """Draw ``percent`` of the documents (doc_id, text) that have ``least_words``, preferring those like the target texts.

    Every document is returned; ``rank`` orders the drawn ones by falling score,
    equal scores by doc_id, and is null for the others.

    Null and empty texts have no features and weight 0.  Rows that repeat a doc_id
    are ranked one by one.  An empty target makes all buckets equally likely there;
    an empty table of documents gives an empty result.

    Scores are counted before ranks are given, so that documents are only put in
    order among those of equal score; the noise keeps these few.

    Returns doc_id, n_features, weight, score, rank.
    """
    docs = pick(docs, "doc_id", "text").select("doc_id", F.col("text").cast("binary").alias("text"))
    target = pick(target, "text").select(F.col("text").cast("binary").alias("text"))
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = document_weights(docs, gains, longest).withColumn("score", F.col("weight") + gumbel_noise(seed))
    scored = stored(scored, "target_resampling")

    eligible = F.col("n_words") >= least_words
    counts = scored.where(eligible).groupBy("score").agg(F.count("*").alias("n"))
    falling = Window.partitionBy(F.lit(0)).orderBy(F.desc("score"))
    higher = counts.select("score", (F.sum("n").over(falling) - F.col("n")).alias("higher"), F.sum("n").over(Window.partitionBy(F.lit(0))).alias("total"))
    higher = stored(higher.where(F.col("higher") < F.floor(F.col("total") * percent / 100)), "target_resampling")
    columns = ["doc_id", "n_features", "weight", "score"]
    equal = Window.partitionBy("score", eligible).orderBy("doc_id")
    ranked = scored.join(higher, "score", "left").withColumn("rank", F.col("higher") + F.row_number().over(equal))
    drawn = eligible & (F.col("rank") <= F.floor(F.col("total") * percent / 100))
    return ranked.select(*columns, F.when(drawn, F.col("rank")).cast("long").alias("rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn towards the distribution of the benchmark texts."""
    return resample_towards(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
