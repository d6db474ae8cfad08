"""Rank documents for each query item by the terms they share: a dual-tree search.

Items and documents are sparse vectors over the items' terms, and a document's
score for an item is their inner product.  Both sides are put in trees whose
nodes hold the largest value of every coordinate below them.  The inner product
of two nodes is then at least the score of any pair below them, so a pair of
nodes that stays under the weakest score still ranked by its items is skipped
with everything below it.  Nothing that belongs in the result is ever skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heappush, heappushpop
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from laborlens.llm.fingerprints import FOLD
from laborlens.llm.tables import pick, read_table, stored

#: A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Nodes or leaves below each node of a tree.
FANOUT = 8
#: Text bytes of the items that are searched for together; tasks hold one such block at a time.
BLOCK_BYTES = 8 << 20
#: Documents from which the first lower limits of the ranked scores are taken.
PILOT_DOCS = 20_000


class Nodes(NamedTuple):
    """One level of a tree: node i has the coordinates ``terms[starts[i]:starts[i + 1]]`` with their values."""

    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray


def level(owners: np.ndarray, terms: np.ndarray, values: np.ndarray, size: int) -> Nodes:
    """Nodes 0 to ``size`` - 1 with the largest value of each of their terms."""
    order = np.lexsort((terms, owners))
    owners, terms, values = owners[order], terms[order], values[order]
    first = np.flatnonzero(np.concatenate(([True], (owners[1:] != owners[:-1]) | (terms[1:] != terms[:-1]))) if len(owners) else np.zeros(0, bool))
    if len(first):
        values = np.maximum.reduceat(values, first)
    return Nodes(np.searchsorted(owners[first], np.arange(size + 1)), terms[first], values)


def tree(leaves: Nodes) -> list[Nodes]:
    """Levels of a tree from its leaves up to the first level that has one node."""
    levels = [leaves]
    while (size := len(levels[-1].starts) - 1) > 1:
        below = levels[-1]
        owners = np.repeat(np.arange(size) // FANOUT, np.diff(below.starts))
        levels.append(level(owners, below.terms, below.values, -(-size // FANOUT)))
    return levels


def inner_products(nodes: Nodes, chosen: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Inner product of each chosen node with the vector ``spread``."""
    starts, lengths = nodes.starts[chosen], nodes.starts[chosen + 1] - nodes.starts[chosen]
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
    sums = np.concatenate(([0], np.cumsum(spread[nodes.terms[places]] * nodes.values[places])))
    return sums[ends] - sums[ends - lengths]


def below(chosen: np.ndarray, size: int) -> np.ndarray:
    """The children of the chosen nodes on the next level, which has ``size`` nodes."""
    children = (chosen[:, None] * FANOUT + np.arange(FANOUT)).ravel()
    return children[children < size]


class Ranking:
    """The best documents seen so far for every item, and the scores a document must reach."""

    def __init__(self, items: list[Nodes], limits: np.ndarray, k: int):
        self.items, self.k = items, k
        self.best: list[list[tuple[int, int]]] = [[] for _ in limits]
        self.limits = [np.maximum(limits, 1)]
        for nodes in items[1:]:
            self.limits.append(np.minimum.reduceat(self.limits[-1], np.arange(0, len(self.limits[-1]), FANOUT)))

    def add(self, items: np.ndarray, scores: np.ndarray, doc_id: int) -> None:
        for item, score in zip(items.tolist(), scores.tolist()):
            best = self.best[item]
            if len(best) < self.k:
                heappush(best, (score, -doc_id))
            else:
                heappushpop(best, (score, -doc_id))
            if len(best) == self.k and best[0][0] > self.limits[0][item]:
                self.limits[0][item] = best[0][0]
                for up in range(1, len(self.limits)):
                    item //= FANOUT
                    self.limits[up][item] = self.limits[up - 1][item * FANOUT : (item + 1) * FANOUT].min()

    def search(self, docs: list[Nodes], doc_ids: list[int], spread: np.ndarray) -> None:
        """Visit pairs of nodes from the roots down; ``spread`` is a vector of zeros, one for each term."""
        top = len(self.items) - 1
        visits = [(len(docs) - 1, 0, top, np.zeros(1, np.int64))]
        while visits:
            height, node, depth, chosen = visits.pop()
            a, b = docs[height].starts[node : node + 2]
            terms = docs[height].terms[a:b]
            spread[terms] = docs[height].values[a:b]
            while True:
                bounds = inner_products(self.items[depth], chosen, spread)
                near = bounds >= self.limits[depth][chosen]
                chosen, bounds = chosen[near], bounds[near]
                if not depth or not len(chosen):
                    break
                depth -= 1
                chosen = below(chosen, len(self.items[depth].starts) - 1)
                if height:
                    break
            spread[terms] = 0
            if not len(chosen):
                continue
            if height:
                visits += [(height - 1, int(child), depth, chosen) for child in below(np.array([node]), len(docs[height - 1].starts) - 1)]
            else:
                self.add(chosen, bounds, doc_ids[node])


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and its counts of those in the vocabulary; none for documents without terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = Counter((text.as_py() or b"").translate(FOLD).split())
                if found:
                    known = vocabulary.keys() & found.keys()
                    rows.append((doc_id, found.total(), [vocabulary[t] for t in known], [found[t] for t in known]))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))
                yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], ["doc_id", "n", "terms", "counts"])

    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


def item_tree(items: list[list[int]], frequency: np.ndarray, weights: np.ndarray) -> tuple[list[int], list[Nodes]]:
    """Order in which items with similar frequent terms are neighbours, and the tree over them."""
    order = sorted(range(len(items)), key=lambda i: sorted(items[i], key=lambda t: (-frequency[t], t)))
    owners = np.repeat(np.arange(len(items)), [len(items[i]) for i in order])
    terms = np.array([t for i in order for t in items[i]], np.int64)
    return order, tree(level(owners, terms, weights[terms], len(items)))


def document_tree(batch: pa.RecordBatch, weights: np.ndarray, mean_terms: tuple[int, int]) -> tuple[list[Nodes], list[int]]:
    """The tree over a batch of term vectors, and the ids of its leaves.

    Documents whose strongest term is the same are neighbours.
    """
    lists = batch.column("terms")
    sizes = np.diff(lists.offsets.to_numpy())
    terms = lists.flatten().to_numpy().astype(np.int64)
    counts = batch.column("counts").flatten().to_numpy()
    docs, total = mean_terms
    lengths = 50 + np.array([50 * n * docs // total for n in batch.column("n").to_pylist()], np.int64)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    values = 1_000_000_000 * counts // (1000 * counts + 20 * lengths[owners])

    strongest = np.full(len(sizes), -1)
    order = np.lexsort((values * weights[terms], owners))
    strongest[owners[order]] = terms[order]
    leaves = np.argsort(strongest, kind="stable")
    place = np.empty(len(sizes), np.int64)
    place[leaves] = np.arange(len(sizes))
    ids = batch.column("doc_id").to_pylist()
    return tree(level(place[owners], terms, values, len(sizes))), [ids[i] for i in leaves]


def best_pairs(vectors: DataFrame, items: list[Nodes], weights: np.ndarray, limits: np.ndarray, mean_terms: tuple[int, int], k: int) -> DataFrame:
    """Every pair of item and document among the ``k`` best of its item, from each task its own (item, doc_id, score)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(items, limits, k)
        spread = np.zeros(len(weights), np.int64)
        for batch in batches:
            if batch.num_rows:
                ranking.search(*document_tree(batch, weights, mean_terms), spread)
        rows = [(item, -doc, score) for item, best in enumerate(ranking.best) for score, doc in best]
        if rows:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], ["item", "doc_id", "score"])

    return vectors.mapInArrow(search, "item long, doc_id long, score long")


def ranked(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of each item with their ranks, equal scores by doc_id."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ranking for items (item_id, words) that fit in the memory of a task."""
    spark = docs.sparkSession
    rows = items.collect()
    names = {t: i for i, t in enumerate(sorted({t for row in rows for t in row.words}))}
    vectors = stored(term_vectors(docs, {t.encode(): i for t, i in names.items()}), "ranked_search")
    n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(names), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in frequency], np.int64)

    order, nodes = item_tree([[names[t] for t in row.words] for row in rows], frequency, weights)
    search = (nodes, weights)
    pilot = vectors.sample(min(1.0, PILOT_DOCS / max(n_docs, 1)), seed=1)
    limits = np.zeros(len(rows), np.int64)
    for item, score in ranked(best_pairs(pilot, *search, limits, (n_docs, n_terms), k), k).where(F.col("rank") == k).select("item", "score").collect():
        limits[item] = score
    found = ranked(best_pairs(vectors, *search, limits, (n_docs, n_terms), k), k)
    kind = StructType([StructField("item", LongType()), items.schema["item_id"]])
    ids = spark.createDataFrame([(place, rows[i].item_id) for place, i in enumerate(order)], kind)
    return found.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each item (item_id, text), best first.

    A term's weight falls with the number of documents that hold it, and its
    repeats count less and less, the more so in long documents.  Only documents
    with a score above 0 are ranked; equal scores go by ascending doc_id.

    Null and empty texts have no terms.  Rows that share an item_id are one item
    with the terms of all.  Documents that repeat a doc_id are ranked one by one;
    those without one count in the statistics but are not ranked.
    An empty table on either side gives an empty result.

    Items are searched for in blocks of about ``block_bytes`` of text, which also
    bounds what the Spark driver and each task hold of them.

    Returns item_id, rank, doc_id, score.
    """
    docs, items = pick(docs, "doc_id", "text"), pick(items, "item_id", "text")
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), F.lit(0))
    items = items.where(F.col("text").isNotNull()).withColumn("words", F.array_distinct(words)).where(F.size("words") > 0)
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // block_bytes
    terms = items.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("words"))).alias("words"))
    if not size:
        nothing = docs.sparkSession.createDataFrame([], StructType([items.schema["item_id"]]))
        return nothing.selectExpr("item_id", "int(null) AS rank", "bigint(null) AS doc_id", "bigint(null) AS score")
    parts = [search_block(docs, terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), k) for block in range(blocks)]
    return reduce(DataFrame.unionByName, parts)


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
