"""Streaming jobs run over the stored tables, read as streams.

Each function starts its job on a fresh output folder, processes what is
available, stops, and returns the final table. The scale and high-risk
clusters the stream needs are learned from the stored feed beforehand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskscan.functions.schema import KEY, LABEL
from riskscan.operators import clustering as C
from riskscan.operators import svm as S
from riskscan.plans.prepare import learn_scale, prepare
from riskscan.sources.tables import kmeans_centroids, svm_models
from riskscan.sources.workspace import run_dir
from riskscan.streaming import cases, feeds


def table_stream_path(tables_dir: str, name: str) -> str:
    """A glob naming exactly one stored table, as Spark's file stream needs."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def stored_high_risk(spark: SparkSession, tables_dir: str, k: int = 9):
    """The feature scale, the stored k-cluster centres and their high-risk ids."""
    prep = prepare(spark, tables_dir)
    centers = C.model_for_k(kmeans_centroids(spark, tables_dir), k)
    assigned = C.assign_clusters(prep.scaled, centers).select(KEY, LABEL, "cluster")
    hot = [r["cluster"] for r in C.high_risk_clusters(C.cluster_profile(assigned)).collect()]
    return prep.scale, centers, hot


def stream_score_svm_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores the feed as a stream with the first stored linear model."""
    out = run_dir(spark, "stream-svm")
    scale = learn_scale(spark, tables_dir)
    model = S.first_linear_model(svm_models(spark, tables_dir))
    feeds.score_feed(spark, table_stream_path(tables_dir, "card_txns"), out, scale, model)
    return feeds.read_batches(spark, f"{out}/scored")


def stream_flag_kmeans_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags the feed as a stream under the stored nine-cluster model."""
    out = run_dir(spark, "stream-kmeans")
    scale, centers, hot = stored_high_risk(spark, tables_dir)
    feeds.flag_feed(spark, table_stream_path(tables_dir, "card_txns"), out, scale, centers, hot)
    return feeds.read_batches(spark, f"{out}/flagged")


def stream_cluster_profile_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A running per-cluster fraud profile of the feed under the stored model."""
    out = run_dir(spark, "stream-profile")
    scale = learn_scale(spark, tables_dir)
    centers = C.model_for_k(kmeans_centroids(spark, tables_dir), 9)
    feeds.cluster_profile_feed(spark, table_stream_path(tables_dir, "card_txns"), out, scale, centers)
    return spark.read.parquet(f"{out}/profile")


def stream_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running fraud and normal totals of the feed."""
    out = run_dir(spark, "stream-balance")
    feeds.class_balance_feed(spark, table_stream_path(tables_dir, "card_txns"), out)
    return spark.read.parquet(f"{out}/balance")


def stream_validate_card_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks the feed as a stream: copies of every key and why it is set aside."""
    out = run_dir(spark, "stream-validate")
    feeds.validate_rows_feed(spark, table_stream_path(tables_dir, "card_txns"), out)
    return feeds.validated_rows(spark, out)


def stream_confusion_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running confusion counts and metrics of every detector in the score table."""
    out = run_dir(spark, "stream-metrics")
    feeds.confusion_metrics_feed(spark, table_stream_path(tables_dir, "detector_scores"), out)
    return spark.read.parquet(f"{out}/metrics")


def stream_ingest_card_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingests the CSV export lines as a stream; returns the typed records."""
    out = run_dir(spark, "stream-ingest")
    feeds.ingest_lines_feed(spark, table_stream_path(tables_dir, "card_csv_lines"), out)
    return feeds.ingested_records(spark, out)


def stream_fraud_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups each merchant's frauds into cases as they arrive; returns the final cases."""
    out = run_dir(spark, "stream-cases")
    cases.fraud_cases_feed(spark, table_stream_path(tables_dir, "card_txns"), out)
    return cases.fraud_cases(spark, out)
