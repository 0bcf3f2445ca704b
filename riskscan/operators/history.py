"""What was known about a merchant when a transaction arrived.

A merchant may hold a large part of the feed, so its history is not gathered in
one task. Arrivals are cut into ranges by merchant and time. Each range adds up its
own rows, and a small table with the totals of every range gives it what came
before. The last hour's count is the difference between two running counts: up to
the arrival, and up to an hour earlier, for which each transaction has a second row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskscan.functions.exprs import present
from riskscan.functions.schema import KEY
from riskscan.sources.workspace import stored

HOUR = 3_600_000_000  # microseconds


def merchant_history(
    txns: DataFrame, recent: int = HOUR, merchant: str = "merchant_id", arrival: str = "ingested_at", amount: str = "Amount", key: str = KEY
) -> DataFrame:
    """``key, merchant, prior_txns, prior_hour_txns, prior_mean_amount, seconds_since_prior`` per transaction.

    The history is every transaction of the same merchant with a strictly earlier
    arrival; copies of a key count once. ``prior_hour_txns`` are those at most
    ``recent`` microseconds earlier. Amounts that are NULL or NaN don't enter the
    mean, which is NULL without any. Without a merchant all four values are NULL.
    """
    unique = txns.select(key, merchant, F.unix_micros(arrival).alias("_at"), F.when(present(amount), F.col(amount)).alias("_amount"))
    unique = unique.dropDuplicates([key])
    moments = F.array(
        F.struct(F.col("_at").alias("_time"), F.lit(1).cast("long").alias("_n"), F.col("_amount").alias("_sum")),
        F.struct((F.col("_at") - recent).alias("_time"), F.lit(0).cast("long").alias("_n"), F.lit(None).cast("double").alias("_sum")),
    )
    events = unique.where(F.col(merchant).isNotNull()).select(key, merchant, F.inline(moments))
    # Written once, so that the range numbers stay as they are whoever reads them.
    events = stored(events.repartitionByRange(merchant, "_time").withColumn("_range", F.spark_partition_id()), "arrivals")

    arrived = F.when(F.col("_n") == 1, F.col("_time"))
    totals = events.groupBy(F.col(merchant).alias("_merchant"), F.col("_range").alias("_own")).agg(
        F.sum("_n").alias("n"), F.sum("_sum").alias("sum"), F.count("_sum").alias("amounts"), F.max(arrived).alias("last")
    )
    ranges = Window.partitionBy("_merchant").orderBy("_own").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        "_merchant", "_own", *(how(c).over(ranges).alias(f"_{c}_before") for how, c in ((F.sum, "n"), (F.sum, "sum"), (F.sum, "amounts"), (F.max, "last")))
    )
    earlier = Window.partitionBy(merchant, "_range").orderBy("_time").rangeBetween(Window.unboundedPreceding, -1)
    zero = lambda c: F.coalesce(c, F.lit(0))
    running = events.select(
        "*",
        F.sum("_n").over(earlier).alias("_count"),
        F.sum("_sum").over(earlier).alias("_total"),
        F.count("_sum").over(earlier).alias("_amounts"),
        F.max(arrived).over(earlier).alias("_last"),
    ).join(before, (F.col(merchant) == F.col("_merchant")) & (F.col("_range") == F.col("_own")))
    running = running.select(
        key,
        merchant,
        "_n",
        "_time",
        (zero(F.col("_count")) + zero(F.col("_n_before"))).alias("count"),
        (zero(F.col("_total")) + zero(F.col("_sum_before"))).alias("total"),
        (zero(F.col("_amounts")) + zero(F.col("_amounts_before"))).alias("amounts"),
        F.greatest("_last", "_last_before").alias("last"),
    )
    own = lambda c: F.max(F.when(F.col("_n") == 1, c))
    found = running.groupBy(key).agg(
        F.first(merchant).alias(merchant),
        own(F.col("count")).alias("prior_txns"),
        (F.max("count") - F.min("count")).alias("prior_hour_txns"),
        own(F.when(F.col("amounts") > 0, F.col("total") / F.greatest("amounts", F.lit(1)))).alias("prior_mean_amount"),
        own((F.col("_time") - F.col("last")) / 1e6).alias("seconds_since_prior"),
    )
    none = [F.lit(None).cast(kind).alias(c) for c, kind in found.dtypes[2:]]
    return found.unionByName(unique.where(F.col(merchant).isNull()).select(key, merchant, *none))
