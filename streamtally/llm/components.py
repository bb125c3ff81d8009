"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.tables import written


def _stars(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node, then every smaller one, to the smallest."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    low = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(low, "a")
    tied = F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")))
    return small.select(F.inline(tied)).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node with an edge.

    ``edges`` has columns ``a`` and ``b``.  Each step replaces edges by edges
    to smaller nodes of the same component and ends in one star per
    component after a number of steps that grows with the logarithm of the
    graph.  No step holds the neighbours of a node together: minima are
    pre-aggregated, and joins on a node with many neighbours can be split.
    Loops and repeated edges have no effect.
    """
    mark = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    now = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = now.agg(*mark).first()
    while True:
        now = written(_stars(now), "edges")
        after = now.agg(*mark).first()
        if after == before:
            break
        before = after
    tied = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return tied.union(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
