"""Samples of exact size that don't depend on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskscan.functions.schema import KEY, LABEL

_PREFIX = 4  # hex digits: up to 65,536 ranges of hashes


def balanced_sample(rows: DataFrame, seed: int = 1, label: str = LABEL, key: str = KEY) -> DataFrame:
    """As many rows of class 0 as of class 1: all of the rarer class, a fixed choice of the other.

    Taken are the rows whose ``md5('sample:<seed>:' || key)`` comes first in its
    class. Rows are counted by the start of that hash, which tells up to where all
    are taken; only those of the last range, a tiny share, are put in order. Keys
    must be unique. ``rows`` is read more than once. Without one of the classes the sample is empty.
    """
    digest = F.md5(F.concat(F.lit(f"sample:{seed}:"), F.col(key).cast("string")))
    lots = rows.where(F.col(label).isin(0, 1)).withColumn("_lot", digest).withColumn("_range", F.substring("_lot", 1, _PREFIX))
    counts = lots.groupBy(label, "_range").agg(F.count("*").alias("n"))
    sizes = {row[0]: row[1] for row in counts.groupBy(label).agg(F.sum("n")).collect()}
    wanted = min(sizes.get(0, 0), sizes.get(1, 0))
    # At most 65,536 rows a class from here on.
    upto = Window.partitionBy(label).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    cuts = counts.withColumn("_left", wanted - F.coalesce(F.sum("n").over(upto), F.lit(0))).where("_left > 0")
    cuts = cuts.select(F.col(label).alias("_label"), F.col("_range").alias("_from"), "_left", (F.col("_left") >= F.col("n")).alias("_whole"))
    chosen = lots.join(F.broadcast(cuts), (F.col(label) == F.col("_label")) & (F.col("_range") == F.col("_from")))
    place = F.row_number().over(Window.partitionBy(label).orderBy("_lot"))
    last = chosen.where("not _whole").withColumn("_place", place).where("_place <= _left")
    return chosen.where("_whole").select(rows.columns).unionByName(last.select(rows.columns))
