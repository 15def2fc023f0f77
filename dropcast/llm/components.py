"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropcast.llm.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that has an edge: (node, component).

    ``edges`` holds pairs of longs (a, b) in any order.  Each round hangs the
    neighbours of a node on its smallest neighbour, first the larger ones, then
    the smaller ones, until nothing changes; long chains take few rounds.  Nodes
    with very many edges are no hot spot, as only minima are gathered by node.
    """
    pairs = stage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while (now := _state(pairs)) != before:
        before = now
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        low = F.least("low", "a")
        pairs = both.join(lowest, F.col("a") == F.col("of")).where("b > a").select(F.col("b").alias("a"), low.alias("b"))
        lowest = pairs.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        hung = pairs.join(lowest, F.col("a") == F.col("of"))
        hung = hung.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a != b")
        pairs = stage(hung.distinct(), "edges")
    nodes = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def _state(pairs: DataFrame) -> tuple:
    """Number and checksum of the edges."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
