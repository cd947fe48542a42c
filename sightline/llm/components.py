"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.sources.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node in ``links``.

    ``links`` has the long columns ``a`` and ``b``; their order, repeats and links of a
    node to itself do not matter. Links are rewired in rounds until each node is
    linked to the smallest one of its component: first every larger neighbour of a
    node moves to the node's smallest neighbour, then every smaller one does. The
    number of rounds grows with the logarithm of the longest path.
    """
    spark = links.sparkSession

    def rewired(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            around = edges
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = around.join(least, "a")
        if larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        return moved.where("a <> b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct(), spark, "links")
    before = state(edges)
    while before[0]:
        edges = materialize(rewired(rewired(edges, larger=True), larger=False), spark, "links")
        after = state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
