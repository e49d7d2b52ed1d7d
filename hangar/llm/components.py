"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.llm.texts import store


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of the edges ``u``, ``v`` (longs), as ``node`` and ``root``.

    Stars are formed in turns: each node first ties its larger, then its smaller neighbours to the smallest
    it knows. Edges never grow in number, and the count of turns grows with the logarithm of the longest path.
    Nodes that only have an edge to themselves are left out.
    """
    edges = store(edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        tied = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = tied.groupBy("u").agg(F.min("v").alias("least"))
        rest = tied.join(least, "u").filter("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = store(rest.unionByName(least.select("u", F.col("least").alias("v"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
