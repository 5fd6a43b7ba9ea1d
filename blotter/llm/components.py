"""Connected components of a graph given as a table of links.

Each round links every node to the smallest node it knows of, first among its larger
neighbours, then among its smaller ones, until every component is a star around its
smallest node.  The number of rounds grows with the logarithm of a component's size.
Minima are combined before the shuffle, so a node with very many links is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Replace each node's links by links from its neighbours to the smallest of them and itself."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a")) if larger else links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    moved = both.where("other > node") if larger else both
    found = moved.join(smallest, "node").select(F.col("least").alias("a"), F.col("other").alias("b"))
    if not larger:
        found = found.union(smallest.select("least", "node"))
    return found.where("a < b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether distinct links form stars: no link's larger end has another link."""
    ends = links.selectExpr("stack(2, a, 0, b, 1) as (node, larger)")
    return ends.groupBy("node").agg(F.count("*").alias("n"), F.max("larger").alias("larger")).where("n > 1 and larger = 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``component``.

    ``links`` has long columns ``a`` and ``b``.  Links of a node to itself and repeated ones
    are allowed.  Nodes without links to others are not in the result.
    """
    links = written(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    while not _settled(links):
        links = written(_to_smallest(_to_smallest(links, larger=True), larger=False), "links")
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(links.select("a", "a").distinct())


def with_links(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components after more links are added to those found before."""
    return connected_components(groups.select(F.col("component").alias("a"), F.col("node").alias("b")).union(links.select("a", "b")))
