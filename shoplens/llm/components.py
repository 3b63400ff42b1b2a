"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import staged


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among them and itself.

    ``edges`` holds (a, b). The nodes linked anew are those above their hub
    (``larger_only``) or those below it and the hub itself. The smallest is
    found by a map-side combined aggregate, so a hub with any number of
    neighbours never meets in one task.
    """
    smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    linked = edges.join(smallest, "a")
    if larger_only:
        return linked.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = smallest.select("a", F.col("low").alias("b"))
    return linked.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own)


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, itself included.

    ``links`` holds pairs (a, b) of comparable ids, in any order, repeats and
    self-links allowed; the result holds (node, root) for every node that is
    linked to another. Alternates linking larger and smaller neighbours to the
    smallest one until nothing changes, which takes about as many steps as the
    logarithm of the longest path. Every step starts from a written table.
    """
    edges = staged(links.filter("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, True).filter("a <> b").distinct()
        small = _to_smallest(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), False)
        edges = staged(small.filter("a <> b").distinct(), "links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
