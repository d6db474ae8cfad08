"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

A document is the set of its five-word shingles.  A sketch fills its coordinates
in rounds that throw every shingle into one of them; later rounds reach the ones
still empty, and a last pass fills any that remain, so short documents get full
sketches as well.  Documents that agree on a band of coordinates are candidates,
and links are confirmed on the full sets.

Equal sets are grouped first and compared once.  In a band shared by many
documents, each is compared with the most central ones, one after the other.
Documents that this leaves in different groups are compared with each other only
if they differ from the first central one in the same way: similar sets that are both far from
it must share some of their differences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborlens.llm.fingerprints import mix, powers, shingles, slices, words
from laborlens.llm.tables import keep_rows, pick, read_table, stored
from laborlens.operators.components import component_roots

SHINGLE_WORDS = 5
#: Percent of the union that the intersection must reach.
SIMILARITY = 85
#: Bands of a sketch.
BANDS = 40
#: Share of the pairs just similar enough that may agree on no band.
MOST_MISSED = 1e-5
#: Times that each shared band compares its documents with new central ones before the rest meet each other.
CENTRAL_ROUNDS = 2

_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW = np.uint64(12)


def band_rows(similarity: int) -> int:
    """The most coordinates a band can have for pairs of this similarity to be found: 8 at 85 %, 6 at 80 %."""
    rows = 1
    while (1 - (similarity / 100) ** (rows + 1)) ** BANDS <= MOST_MISSED and rows < 16:
        rows += 1
    return rows


def sketch(values: np.ndarray, size: int = BANDS * band_rows(SIMILARITY)) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of 64-bit hashes.

    A coordinate holds the least (round, hash) that fell into it, with the round in the top bits.
    """
    seeds = mix(np.arange(1, 2 * size + 1, dtype=np.uint64))
    result = np.full(size, _FULL)
    done = 0
    while done < size and (result == _FULL).any():
        more = min(size - done, -(-7 * size // len(values)))
        rounds = np.arange(done, done + more, dtype=np.uint64)[:, None]
        hashes = mix(values + seeds[done : done + more, None])
        placed = (hashes >> _LOW) | (rounds << np.uint64(52))
        np.minimum.at(result, (hashes % np.uint64(size)).ravel(), placed.ravel())
        done += more
    for empty in np.flatnonzero(result == _FULL):
        result[empty] = mix(values + seeds[size + empty]).min()
    return result


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One key per band of a sketch; keys of different bands never meet."""
    rows = len(coordinates) // BANDS
    up, _ = powers(rows + 1)
    bands = mix((mix(coordinates).reshape(BANDS, rows) * up[1:]).sum(1, dtype=np.uint64))
    return bands - bands % np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64)


def shingle_sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's doc_id and its distinct shingles, in order of their hashes."""
    for part, content, offsets in slices(batch, "text"):
        found = words(content, offsets)
        for i, doc_id in enumerate(part.column("doc_id").to_pylist()):
            yield doc_id, np.unique(shingles(found.hashes[found.rows[i] : found.rows[i + 1]], SHINGLE_WORDS))


def sketch_documents(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): the size of its set, a 128-bit identity of the set, and its band keys."""
    size = BANDS * band_rows(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, values in shingle_sets(batch):
                sums = [int(mix(values ^ np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64)) for salt in (1, 2)]
                bands = band_keys(sketch(values, size)).astype(np.int64) if len(values) else []
                rows.append((doc_id, len(values), *sums, bands))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["doc_id", "n", "a", "b", "bands"])

    return docs.mapInArrow(run, "doc_id long, n long, a long, b long, bands array<long>")


def full_sets(docs: DataFrame) -> DataFrame:
    """The whole shingle sets of ``docs`` as bytes: id and hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows = [(doc_id, values.tobytes()) for doc_id, values in shingle_sets(part)]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.binary()))], names=["id", "hashes"])

    return docs.mapInArrow(run, "id long, hashes binary")


def verified(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (src, dst) whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                a, b = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= similarity * (len(a) + len(b) - common))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("id").alias("src"), F.col("hashes").alias("left"))
    right = sets.select(F.col("id").alias("dst"), F.col("hashes").alias("right"))
    return pairs.join(left, "src").join(right, "dst").select("src", "dst", "left", "right").mapInArrow(run, "src long, dst long")


def differences(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """How each document ``id`` of the pairs (id, hub) differs from its hub: the shingles that only one of the two has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                a, b = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
                parts.append(np.setxor1d(a, b, assume_unique=True).astype(np.int64))
            yield pa.record_batch([batch.column("id"), batch.column("hub"), pa.array(parts, pa.list_(pa.int64()))], names=["id", "hub", "parts"])

    left = sets.select("id", F.col("hashes").alias("left"))
    right = sets.select(F.col("id").alias("hub"), F.col("hashes").alias("right"))
    return pairs.join(left, "id").join(right, "hub").select("id", "hub", "left", "right").mapInArrow(run, "id long, hub long, parts array<long>")


def alike_differences(members: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Candidates (id, other) among the members (hub, id, n, root) of different groups, by their differences from the hub.

    Two sets that are similar enough, not both to the hub, share most of their differences from it.  Each
    looks for partners by its rarest differences only, as many as a partner may lack: the first common
    one is always among them.  A difference that a large group shares comes last and brings few together.
    """
    found = stored(differences(members.select("id", "hub"), sets), "near_dedup")
    parts = members.join(found, ["id", "hub"]).select("hub", "id", "n", "root", F.size("parts").alias("d"), F.explode("parts").alias("part"))
    shared = parts.groupBy("hub", "part").agg(F.count("*").alias("owners"), F.min("root").alias("low"), F.max("root").alias("high"))
    shared = shared.where("low < high").drop("low", "high")
    # Differences that other groups have too, from this one on.
    rest = F.row_number().over(Window.partitionBy("hub", "id").orderBy(F.desc("owners"), "part"))
    keys = parts.join(shared, ["hub", "part"]).withColumn("rest", rest).drop("owners")
    # A partner has at most 100 / similarity times as many shingles.
    keys = stored(keys.where((F.col("d") - F.col("rest")) * similarity <= F.col("n") * (100 - similarity)), "near_dedup")
    others = keys.select("hub", "part", *[F.col(name).alias(f"other_{name}") for name in ("id", "n", "root", "d", "rest")])
    # Differences that the two must share, from here on, for their union to be small enough.
    needed = (F.col("d") + F.col("other_d")) * (100 + similarity) - (F.col("n") + F.col("other_n")) * (100 - similarity)
    enough = F.least("rest", "other_rest") * 2 * (100 + similarity) >= needed
    close = F.least("n", "other_n") * 100 >= F.greatest("n", "other_n") * similarity
    pairs = keys.join(others, ["hub", "part"]).where((F.col("id") < F.col("other_id")) & (F.col("root") != F.col("other_root")) & close & enough)
    return pairs.select("id", F.col("other_id").alias("other"))


def _ordered(a: str, b: str) -> list[F.Column]:
    return [F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")]


def link_sets(docs: DataFrame, sketches: DataFrame, similarity: int) -> DataFrame:
    """Roots (src, dst) of the groups that links between different sets form; ``sketches`` has one row per set."""

    def save(df: DataFrame) -> DataFrame:
        return stored(df, "near_dedup")

    bands = sketches.select("doc_id", "n", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = save(bands.join(shared, "band").select("band", F.col("doc_id").alias("id"), "n", "size"))
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    sets = save(full_sets(docs.join(wanted, "doc_id", "left_semi")))
    # Central documents share their bands with most others: they are least edited.
    central = members.groupBy("id").agg(F.sum("size").alias("central"))
    open_members = save(members.join(central, "id").select("band", "id", "n", "central", F.col("id").alias("root")))
    close = (F.least("n", "other_n") * 100) >= (F.greatest("n", "other_n") * similarity)

    links, hubs = None, None
    for _ in range(CENTRAL_ROUNDS):
        pick_of = F.struct("central", "id", "n", "root")
        # One per band, and mostly the same one in all bands of a group, so a large group gives few pairs per document.
        others = open_members.groupBy("band").agg(F.max(pick_of).alias("hub")).select(
            "band", F.col("hub.id").alias("other"), F.col("hub.n").alias("other_n"), F.col("hub.root").alias("other_root")
        )
        hubs = others.select("band", F.col("other").alias("hub")) if hubs is None else hubs
        candidates = open_members.join(others, "band").where((F.col("id") != F.col("other")) & (F.col("root") != F.col("other_root")) & close)
        found = verified(candidates.select(*_ordered("id", "other")).distinct(), sets, similarity)
        links = save(found if links is None else links.unionByName(found))
        roots = component_roots(links, save)
        # Whoever met the central ones is done with them; bands whose other members are one group are done.
        tried = others.select("band", F.col("other").alias("id"))
        left = open_members.drop("root").join(tried, ["band", "id"], "left_anti")
        left = left.join(roots.select(F.col("src").alias("id"), F.col("dst").alias("root")), "id", "left").withColumn("root", F.coalesce("root", "id"))
        unsettled = left.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        open_members = save(left.join(unsettled, "band").select("band", "id", "n", "central", "root"))
        if open_members.isEmpty():
            return roots
    rest = save(open_members.join(hubs, "band").select("hub", "id", "n", "root").distinct())
    found = verified(alike_differences(rest, sets, similarity).select(*_ordered("id", "other")).distinct(), sets, similarity)
    return component_roots(save(links.unionByName(found)), save)


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Words are runs without white space, with A-Z lower-cased.  A text of fewer
    than five words is one shingle; one without words, or null, is linked with
    nothing.  Documents are linked if 100 * intersection >= similarity * union, and a group is all that
    links reach.  Keys are meant to be unique: rows that repeat one are sketched
    one by one but share a group.  An empty table gives an empty result.

    Returns doc_id, n_shingles, component_id (the smallest key of the group) and kept (whether that is the row's own).
    """
    source = pick(docs, doc_id=key, text=text)
    sketches = stored(sketch_documents(source, similarity), "near_dedup")
    identity = ["n", "a", "b"]
    firsts = sketches.where("n > 0").groupBy(*identity).agg(F.min("doc_id").alias("first_id"))
    classes = stored(sketches.select("doc_id", *identity).join(firsts, identity, "left"), "near_dedup")
    representatives = classes.where("doc_id = first_id").select("doc_id").distinct()
    roots = link_sets(source, sketches.join(representatives, "doc_id", "left_semi"), similarity)
    groups = classes.join(roots.select(F.col("src").alias("first_id"), "dst"), "first_id", "left")
    component = F.coalesce("dst", "first_id", "doc_id")
    return groups.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns."""
    return keep_rows(docs, near_groups(docs, key, text, similarity).where("kept").select("doc_id"), key)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_groups(read_table(spark, data_dir, "documents"))
