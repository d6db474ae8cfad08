"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("least"))
    larger = both.where("dst > src").join(least, "src")
    return larger.select(F.col("dst").alias("src"), F.least("src", "least").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    others = edges.join(least, "src").where("dst <> least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return others.unionByName(least.select("src", F.col("least").alias("dst"))).distinct()


def component_roots(edges: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The smallest node of the component of every linked node but that smallest one itself.

    ``edges`` has src and dst, each link once in any direction.  Alternating large-star
    and small-star steps turn every component into a star; the number of steps grows
    with the logarithm of a component's size, also for long chains.  ``save``
    writes a step's links so that the next one starts from them.

    Returns src (the node) and dst (its root).
    """

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())

    links = save(edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    before, now = None, state(links)
    while before != now:
        links = save(_small_star(_large_star(links)))
        before, now = now, state(links)
    return links
