"""Readers for the stored tables a fraud-detection job works from.

Each table is one Parquet dataset under a common folder. Reading through
these helpers keeps column pruning and filter push-down: callers select
and filter afterwards and Catalyst moves both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def card_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw transaction feed: keys, 30 features, label, landing time."""
    return read_table(spark, tables_dir, "card_txns")


def detector_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows of several detectors: model, label, margin, decision."""
    return read_table(spark, tables_dir, "detector_scores")


def kmeans_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored k-means models, one row per (model, cluster)."""
    return read_table(spark, tables_dir, "kmeans_centroids")


def svm_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored linear detectors: weights, intercept, decision threshold."""
    return read_table(spark, tables_dir, "svm_models")


def card_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw CSV export files, one row per physical line."""
    return read_table(spark, tables_dir, "card_csv_lines")
