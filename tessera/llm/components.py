"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a`` and ``b``).

    ``component`` is the smallest node that can be reached. Loops, repeated edges
    and both directions of an edge are fine; edges with a null end are left out.
    An empty table gives an empty result.

    Alternating star contraction: each node links its larger neighbours to the
    smallest one, then its smaller neighbours, until the edges are stars around the
    smallest nodes. The number of rounds grows with the logarithm of the longest
    chain. Minima are combined before the shuffle, so a node with very many links
    is one row per task there. Each round is stored in the shared folder.
    """
    edges = stored(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "edges",
    )
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        upper = (
            both.where("b > a")
            .join(low, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct()
        )
        low = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(
            lower.where("a <> b").union(low.select("a", F.col("low").alias("b"))).distinct(), "edges"
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
