"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.texts import staged


def components(links: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest node it is connected to.

    ``links`` has the columns ``a`` and ``b`` of one orderable type. Returns
    ``node`` and ``root``; a root labels itself.

    Rounds alternate between two steps until neither changes a link: hang the
    larger neighbours of each node on its smallest one, then do the same with
    the smaller ones. Paths halve from round to round, so that even long chains
    take few. Each round is stored in the shared folder, so that it is not
    computed again. Nodes with very many links are summed up before the shuffle,
    and their links stay spread.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = digest(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = staged(hang(both, both.groupBy("a").agg(F.min("b").alias("low")), larger=True), "links")
        small = staged(hang(large, large.groupBy("a").agg(F.min("b").alias("low")), larger=False), "links")
        edges, after = small, digest(small)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def digest(links: DataFrame) -> tuple:
    """Number and checksum of the links, to see whether a round changed any."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def hang(links: DataFrame, lowest: DataFrame, larger: bool) -> DataFrame:
    """Link the larger neighbours of each node to its smallest one, or the smaller ones and itself."""
    joined = links.join(lowest.withColumn("low", F.least("a", "low")), "a")
    moved = joined.where(F.col("b") > F.col("a")) if larger else joined
    out = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        out = out.union(lowest.select("a", F.col("low").alias("b")))
    return out.where("a != b").distinct()
