"""Connected components of a graph that may be too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.llm.common import stored


def _state(links: DataFrame) -> tuple:
    """A number of rows and an order-free checksum, which tell when links stop changing."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a``, ``b``) with the smallest node it can reach.

    Each round hangs the neighbours of a node on the smallest of them: first
    the larger ones, then the smaller ones. The links become stars around the
    smallest node of each component within a few rounds, also for long chains.
    Minima are aggregated before the shuffle, and links of a much-linked node are
    joined, never gathered. Returns ``node`` and ``component``, without rows for
    nodes that no link names.
    """
    def hang(pairs: DataFrame) -> DataFrame:
        return pairs.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                             F.least("a", "b").alias("b")).distinct()

    links = stored(hang(links), "components")
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        links = hang(both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"),
                                                                   F.col("low").alias("b")))
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        joined = links.join(lowest, "a")
        links = stored(hang(joined.select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
            .select("link.*")), "components")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
