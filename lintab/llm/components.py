"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lintab.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (two long columns ``a, b``); the root is the component's smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  The links end
    as stars around the roots after a number of passes that grows with the
    logarithm of the longest chain.  Only sums of hashes reach the driver.
    """
    now = saved(_downward(links), "links")
    state = _state(now)
    while True:
        both = now.select("a", "b").union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, F.col("b") > F.col("a"))
        now = saved(_to_smallest(_downward(large), F.lit(True), keep_self=True), "links")
        before, state = state, _state(now)
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(links: DataFrame, which, keep_self: bool = False) -> DataFrame:
    """Link the neighbours ``b`` of every ``a`` to the smallest node among them and ``a``."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = links.where(which).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if keep_self:
        moved = moved.union(least.select("a", F.col("m").alias("b")))
    return _downward(moved)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
