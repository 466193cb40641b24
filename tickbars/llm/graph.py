"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.batches import stored

#: Copies of each node's smallest neighbour, so that a node with very many links is joined by several tasks.
SPREAD = 16


def _with_least(edges: DataFrame) -> DataFrame:
    """Each row (a, b) with the smallest b of its a as ``least``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    spread = F.sequence(F.lit(0), F.lit(SPREAD - 1))
    dealt = edges.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(SPREAD)).cast("int"))
    return dealt.join(least.withColumn("part", F.explode(spread)), ["a", "part"])


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that occurs in ``links`` (a, b); the component is its smallest node.

    Each round hangs every node's larger neighbours, then the node itself, onto the smallest
    node it can see, which ends after about as many rounds as the logarithm of the longest
    path. Links to itself and nulls are ignored.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(_with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct())
        small = _with_least(large)
        small = small.select("a", F.col("least").alias("b")).unionByName(small.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = stored(small.distinct())
        # Done once every node has one edge, to a node that has none.
        ends = edges.select(F.col("b").alias("a"), F.lit(1).alias("end")).distinct()
        open_ends = edges.groupBy("a").agg(F.count("*").alias("n")).join(ends, "a", "left").where("n > 1 OR end = 1")
        if open_ends.isEmpty():
            heads = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(heads)
