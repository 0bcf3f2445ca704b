"""Structured Streaming jobs over the transaction feed, scores and CSV lines.

Every job reads Parquet files as they land in a source path, keeps its
progress and state in a checkpoint folder and can be stopped and started
again at any point: a restart resumes from the checkpoint, so no input is
lost and none is counted twice.

Row outputs are written per micro-batch into ``batch_id=N`` folders with
overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it. Running totals are kept in streaming state and
the whole (small) result is rewritten after each batch.

Copies of a key are dropped with streaming de-duplication, whose state
grows with the number of distinct keys, so the jobs keep it in RocksDB, on
disk. Rows are scored first: only key, label and result are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscan.functions.exprs import all_present
from riskscan.functions.schema import (
    CARD_TXNS_DDL,
    CSV_LINES_DDL,
    DETECTOR_SCORES_DDL,
    FEATURES,
    KEY,
    LABEL,
)
from riskscan.operators import clustering as C
from riskscan.operators import evaluation as E
from riskscan.operators import svm as S
from riskscan.operators.features import FeatureScale, missing_features, rejection_reason, scale_features
from riskscan.sources import csv_lines as L


def read_stream(
    spark: SparkSession, source: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files under ``source`` (a folder or a glob) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_query(writer, checkpoint: str, once: bool):
    q = writer.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if once else q.trigger(processingTime="10 seconds")
    # A query keeps the settings that it starts with, so the session gets its own back.
    conf = SparkSession.active().conf
    before = conf.get(STATE_STORE_CONF)
    conf.set(STATE_STORE_CONF, ROCKSDB)
    try:
        query = q.start()
    finally:
        conf.set(STATE_STORE_CONF, before)
    if once:
        query.awaitTermination()
    return query


def _batch_writer(outputs: dict[str, Callable[[DataFrame], DataFrame]], out_dir: str):
    """A foreachBatch function writing each named output into its batch folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # Several outputs read the same micro-batch: compute it once.
        batch = batch.persist() if len(outputs) > 1 else batch
        try:
            for name, select in outputs.items():
                select(batch).write.mode("overwrite").parquet(
                    f"{out_dir}/{name}/batch_id={batch_id}"
                )
        finally:
            if len(outputs) > 1:
                batch.unpersist()

    return write


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """A batch-folder output read back as one table, without the batch column."""
    return spark.read.parquet(path).drop("batch_id")


# -- Transaction feed ------------------------------------------------------------------


def _usable_features() -> F.Column:
    return all_present(FEATURES)


def score_feed(
    spark: SparkSession,
    source: str,
    out_dir: str,
    scale: FeatureScale,
    model: S.LinearModel,
    once: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Scores arriving transactions with a linear model and flags fraud.

    Writes ``scored`` (``txn_id, Class, margin, predicted_fraud``, one row
    per key) and ``set_aside`` (``txn_id, Class, missing``: keys with a missing
    feature, and which).
    """
    feed = read_stream(spark, source, CARD_TXNS_DDL, max_files_per_trigger)
    feed = feed.withColumn("missing", missing_features())
    results = S.score_svm(scale_features(feed, scale, keep=(KEY, LABEL, "missing")), model)
    unique = results.drop("scaled").dropDuplicates([KEY])

    def scored(batch: DataFrame) -> DataFrame:
        return batch.where(F.size("missing") == 0).drop("missing")

    def set_aside(batch: DataFrame) -> DataFrame:
        return batch.where(F.size("missing") > 0).select(KEY, LABEL, "missing")

    writer = unique.writeStream.foreachBatch(
        _batch_writer({"scored": scored, "set_aside": set_aside}, out_dir)
    )
    return run_query(writer, f"{out_dir}/_checkpoint", once)


def flag_feed(
    spark: SparkSession,
    source: str,
    out_dir: str,
    scale: FeatureScale,
    centers: C.Centers,
    high_risk: list[int],
    once: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Assigns arriving transactions to clusters and flags high-risk ones.

    ``high_risk`` is learned beforehand from the labelled rows. Writes
    ``flagged`` (``txn_id, Class, cluster, predicted_fraud``, one per key).
    """
    feed = read_stream(spark, source, CARD_TXNS_DDL, max_files_per_trigger)
    hot = [int(c) for c in high_risk]
    assigned = C.assign_clusters(scale_features(feed.where(_usable_features()), scale), centers)
    flag = F.when(F.col("cluster").isin(hot), F.lit(1)).otherwise(F.lit(0))
    unique = assigned.select(KEY, LABEL, "cluster", flag.alias("predicted_fraud")).dropDuplicates([KEY])
    writer = unique.writeStream.foreachBatch(_batch_writer({"flagged": lambda b: b}, out_dir))
    return run_query(writer, f"{out_dir}/_checkpoint", once)


def cluster_profile_feed(
    spark: SparkSession,
    source: str,
    out_dir: str,
    scale: FeatureScale,
    centers: C.Centers,
    once: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Keeps a running per-cluster fraud profile of the feed in ``profile``."""
    feed = read_stream(spark, source, CARD_TXNS_DDL, max_files_per_trigger)
    rows = feed.where(F.col(LABEL).isNotNull() & _usable_features())
    assigned = C.assign_clusters(scale_features(rows, scale), centers).select(KEY, LABEL, "cluster")
    counts = C.cluster_class_pivot(assigned.dropDuplicates([KEY]))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("total", F.col("normal") + F.col("fraud")).withColumn(
            "fraud_rate_pct", F.lit(100) * F.col("fraud") / F.col("total")
        ).write.mode("overwrite").parquet(f"{out_dir}/profile")

    writer = counts.writeStream.outputMode("complete").foreachBatch(write)
    return run_query(writer, f"{out_dir}/_checkpoint", once)


def class_balance_feed(
    spark: SparkSession,
    source: str,
    out_dir: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Keeps running fraud and normal totals of every stored row in ``balance``."""
    feed = read_stream(spark, source, CARD_TXNS_DDL, max_files_per_trigger)
    y = F.col(LABEL)
    totals = feed.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(y == 1).alias("fraud"),
        F.count_if(y == 0).alias("normal"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        pct = F.try_divide(F.col("fraud") * F.lit(100.0), F.col("total"))
        batch.select(
            "total", "fraud", "normal", pct.alias("fraud_pct"), (F.lit(100.0) - pct).alias("normal_pct")
        ).write.mode("overwrite").parquet(f"{out_dir}/balance")

    writer = totals.writeStream.outputMode("complete").foreachBatch(write)
    return run_query(writer, f"{out_dir}/_checkpoint", once)


def validate_rows_feed(
    spark: SparkSession,
    source: str,
    out_dir: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Parts arriving transactions into usable ones and others, and counts their copies.

    Two queries share the source. One appends each key's first row to ``clean``
    or, with its reason, to ``quarantine``. The other appends the new count of
    every key that a batch brings to ``counts``; :func:`validated_rows` reads the
    latest ones.
    """
    feed = read_stream(spark, source, CARD_TXNS_DDL, max_files_per_trigger).withColumn("reason", rejection_reason())
    outputs = {
        "clean": lambda b: b.where(F.col("reason").isNull()).drop("reason"),
        "quarantine": lambda b: b.where(F.col("reason").isNotNull()),
    }
    q1 = run_query(
        feed.dropDuplicates([KEY]).writeStream.foreachBatch(_batch_writer(outputs, out_dir)),
        f"{out_dir}/_checkpoint_rows",
        once,
    )
    counts = feed.groupBy(KEY).agg(F.count(F.lit(1)).alias("copies"), F.max("reason").alias("reason"))
    q2 = run_query(
        counts.writeStream.outputMode("update").foreachBatch(_batch_writer({"counts": lambda b: b}, out_dir)),
        f"{out_dir}/_checkpoint_counts",
        once,
    )
    return q1, q2


def validated_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """``txn_id, copies, reason`` so far (NULL reason = usable)."""
    counts = read_batches(spark, f"{out_dir}/counts")
    return counts.groupBy(KEY).agg(F.max("copies").alias("copies"), F.max("reason").alias("reason"))


# -- Detector scores -------------------------------------------------------------------


def confusion_metrics_feed(
    spark: SparkSession,
    source: str,
    out_dir: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Keeps running confusion counts and quality metrics per detector in ``metrics``."""
    scores = read_stream(spark, source, DETECTOR_SCORES_DDL, max_files_per_trigger)
    unique = scores.dropDuplicates(["score_id"])
    counts = E.confusion_counts(unique, LABEL, "prediction", ("model",)).drop("actual_fraud")

    def write(batch: DataFrame, batch_id: int) -> None:
        E.classification_metrics(batch).write.mode("overwrite").parquet(f"{out_dir}/metrics")

    writer = counts.writeStream.outputMode("complete").foreachBatch(write)
    return run_query(writer, f"{out_dir}/_checkpoint", once)


# -- CSV export lines ------------------------------------------------------------------


def ingest_lines_feed(
    spark: SparkSession,
    source: str,
    out_dir: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Validates arriving CSV lines; keeps each record text at its first line.

    Two queries share the source. One appends invalid lines with their
    reason to ``quarantine``. The other keeps, per distinct valid text,
    the smallest ``(file_name, line_no)`` seen so far and appends each
    improvement, typed, to ``arrivals``; :func:`ingested_records` compacts
    them. Lines may arrive in any order and any number of batches.
    """
    lines = L.classify_lines(read_stream(spark, source, CSV_LINES_DDL, max_files_per_trigger))
    bad = lines.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    valid = lines.where((F.col("kind") == L.RECORD) & F.col("reason").isNull())
    firsts = valid.groupBy("text").agg(F.min(F.struct("file_name", "line_no")).alias("_first"))

    def arrivals(batch: DataFrame) -> DataFrame:
        return L.parse_records(batch.select("_first.file_name", "_first.line_no", "text", F.sha2("text", 256).alias("text_id")))

    q1 = run_query(
        bad.writeStream.foreachBatch(_batch_writer({"quarantine": lambda b: b}, out_dir)),
        f"{out_dir}/_checkpoint_quarantine",
        once,
    )
    q2 = run_query(
        firsts.writeStream.outputMode("update").foreachBatch(
            _batch_writer({"arrivals": arrivals}, out_dir)
        ),
        f"{out_dir}/_checkpoint_records",
        once,
    )
    return q1, q2


def ingested_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Writes ``records``, the typed records so far, and returns them.

    Each distinct text stands at its smallest line; earlier ``records`` are replaced.
    """
    arrivals = read_batches(spark, f"{out_dir}/arrivals")
    first = arrivals.groupBy("text_id").agg(F.min(F.struct(*L.RECORD_COLUMNS)).alias("first"))
    first.select("first.*").write.mode("overwrite").parquet(f"{out_dir}/records")
    return spark.read.parquet(f"{out_dir}/records")
