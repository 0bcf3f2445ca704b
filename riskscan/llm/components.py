"""Connected components of a graph that is stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscan.sources.workspace import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for edges ``a, b``.

    Every round gives a node the smallest label around it and then that label's
    own, so paths shrink by half. Each round is written out, which cuts lineage.
    """
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(edges.select(F.inline(ways)).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "labels")
    while True:
        around = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("root").alias("near"))
        nearest = labels.join(around, labels.node == around.a).select("node", "root", F.least("root", "near").alias("next"))
        ahead = labels.select(F.col("node").alias("next"), F.col("root").alias("further"))
        moved = stored(nearest.join(ahead, "next").select("node", "root", F.least("next", "further").alias("next")), "labels")
        labels = moved.select("node", F.col("next").alias("root"))
        if moved.where("root != next").isEmpty():
            return labels
