"""Connected components of a large graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.texts import written


def _lowest(edges: DataFrame) -> DataFrame:
    """Each edge with the smallest ``root`` its ``node`` has."""
    return edges.join(edges.groupBy("node").agg(F.min("root").alias("lowest")), "node")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).head())


def components(links: DataFrame, one: str, other: str) -> DataFrame:
    """``node, root`` for every linked node that is not itself the smallest of its component.

    Links have no direction, and may repeat or lead from a node to itself. Each
    round hangs the neighbours of a node below its smallest one, first the
    larger neighbours, then the smaller, until nothing changes; the number of
    rounds grows with the logarithm of the longest chain.
    """
    edges = written(links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("root"))
                    .where("node != root").distinct())
    state = _state(edges)
    while True:
        turned = edges.select(F.col("root").alias("node"), F.col("node").alias("root"))
        large = _lowest(edges.union(turned)).where("root > node").select(
            F.col("root").alias("node"), F.least("lowest", "node").alias("root")).distinct()
        low = _lowest(large)
        edges = written(low.select("node", F.col("lowest").alias("root")).union(
            low.where("root != lowest").select(F.col("root").alias("node"), F.col("lowest").alias("root"))).distinct())
        before, state = state, _state(edges)
        if state == before:
            return edges
