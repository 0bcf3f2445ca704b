"""Fraud cases as they arrive: each merchant's frauds, grouped by time.

Frauds at one merchant belong to one case as long as each follows another within
``GAP`` seconds. Copies of a transaction are dropped first, however late they come.
A batch is then added up by merchant and day, because frauds less than a day apart
always share a case. So only small rows are merged with the cases so far, also for a
merchant with very many frauds.

The cases are kept in two folders in turn. A batch reads the one of the batch before
and writes the other, so a batch that is repeated after a failure starts from the
same cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskscan.functions.exprs import present
from riskscan.functions.schema import CARD_TXNS_DDL, KEY, LABEL
from riskscan.streaming.feeds import read_batches, read_stream, run_query

GAP = 86_400
_CASE = ["merchant_id", "first_time", "last_time", "frauds", "amount"]


def add_up(frauds: DataFrame, gap: int = GAP) -> DataFrame:
    """Frauds of a merchant within the same ``gap`` seconds, as one row of the form of a case."""
    return frauds.groupBy("merchant_id", F.floor(F.col("Time") / gap).alias("_part")).agg(
        F.min("Time").alias("first_time"),
        F.max("Time").alias("last_time"),
        F.count("*").alias("frauds"),
        F.sum(F.when(present("Amount"), F.col("Amount"))).alias("amount"),
    ).select(_CASE)


def merge_cases(cases: DataFrame, gap: int = GAP) -> DataFrame:
    """Join cases of one merchant that are at most ``gap`` seconds apart."""
    earlier = Window.partitionBy("merchant_id").orderBy("first_time", "last_time").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("merchant_id").orderBy("first_time", "last_time").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("first_time") - F.max("last_time").over(earlier) > gap, F.lit(True))
    return (
        cases.withColumn("_new", apart.cast("int"))
        .withColumn("_case", F.sum("_new").over(upto))
        .groupBy("merchant_id", "_case")
        .agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), F.sum("frauds").alias("frauds"), F.sum("amount").alias("amount"))
        .select(_CASE)
    )


def fraud_cases_feed(
    spark: SparkSession, source: str, out_dir: str, gap: int = GAP, once: bool = True, max_files_per_trigger: int | None = None
):
    """Keep the fraud cases of a transaction feed up to date in ``out_dir``.

    Each batch also writes its new and changed cases to ``changes/batch_id=N``; a
    changed case replaces those that lie within its times. Read the results with
    :func:`fraud_cases` and :func:`changed_cases`.
    """
    frauds = (
        read_stream(spark, source, CARD_TXNS_DDL, max_files_per_trigger)
        .where((F.col(LABEL) == 1) & F.col("merchant_id").isNotNull() & present("Time"))
        .select(KEY, "merchant_id", "Time", "Amount")
        .dropDuplicates([KEY])
    )

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = add_up(batch, gap)
        folder = f"{out_dir}/cases/{batch_id % 2}"
        before = session.read.parquet(f"{out_dir}/cases/{(batch_id - 1) % 2}").select(_CASE) if batch_id else None
        merged = merge_cases(new.unionByName(before) if before is not None else new, gap)
        merged.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(folder)
        merged = session.read.parquet(folder).select(_CASE)
        if before is not None:
            # Cases only grow, so the number of frauds tells whether one has changed.
            merged = merged.join(before, ["merchant_id", "first_time", "last_time", "frauds"], "left_anti").select(_CASE)
        merged.write.mode("overwrite").parquet(f"{out_dir}/changes/batch_id={batch_id}")

    return run_query(frauds.writeStream.foreachBatch(update), f"{out_dir}/checkpoint", once)


def fraud_cases(spark: SparkSession, out_dir: str) -> DataFrame:
    """All cases after the latest batch: ``merchant_id, first_time, last_time, frauds, amount``."""
    both = spark.read.option("recursiveFileLookup", True).parquet(f"{out_dir}/cases")
    latest = both.agg(F.max("batch")).first()[0]
    return both.where(F.col("batch") == latest).select(_CASE)


def changed_cases(spark: SparkSession, out_dir: str) -> DataFrame:
    """New and changed cases of all batches."""
    return read_batches(spark, f"{out_dir}/changes")
