"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.llm.storage import stored


def _to_smallest(edges: DataFrame, keep: str) -> DataFrame:
    """Link the neighbours of each node ``u`` that ``keep`` selects to u's smallest neighbour or itself."""
    smallest = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("w"))
    moved = edges.where(keep).join(smallest, "u").select(F.col("v").alias("u"), F.col("w").alias("v"))
    return moved.union(smallest.select("u", F.col("w").alias("v"))).where("u > v").distinct()


def connected_components(edges: DataFrame, purpose: str) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) is connected with, as (node, root).

    Alternates two steps until nothing changes: every node links its larger neighbours,
    then its smaller ones, to the smallest it knows.  The rounds grow with the logarithm
    of the longest path.  Edges of a node with itself and edges with a null are left out.
    """
    now = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), purpose
    )
    state = None
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both, "v > u")
        now = stored(_to_smallest(large, "v < u"), purpose)
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
