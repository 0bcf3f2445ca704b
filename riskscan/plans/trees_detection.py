"""The boosted-trees detector job: train, score, evaluate on the holdout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscan.functions.schema import FEATURES, KEY, LABEL
from riskscan.operators import features as FT
from riskscan.operators.trees import boosted_probabilities
from riskscan.plans.prepare import feature_names
from riskscan.plans.svm_detection import evaluate_scored
from riskscan.sources.csv import csv_sink
from riskscan.sources.tables import card_txns
from riskscan.sources.workspace import run_dir, stored


def boosted_trees_detector(
    table: DataFrame, out_dir: str, label: str = LABEL, features: Sequence[str] | None = None, key: str = KEY, seed: int = 1
) -> DataFrame:
    """Boosted decision trees on any labelled table with a key; writes its results to ``out_dir``.

    Splits the rows 80/20 by key, as the SVM detector does, fits the trees to the
    train rows and scores all. Writes the scored rows as Parquet, and the confusion
    table and the ten metrics of the holdout as CSV, replacing earlier outputs.
    Returns ``key, label, split, probability, predicted_fraud``.
    """
    names = list(features) if features is not None else feature_names(table, label, key)
    rows = stored(FT.keyed_split(FT.feature_rows(table, names, label, key), 0.2, seed, key), "feature-rows")
    scored = boosted_probabilities(rows.where("split = 'train'"), rows, names, label, seed=seed)
    flag = F.when(F.col("probability") > 0.5, 1).otherwise(0).alias("predicted_fraud")
    scored.select(key, label, "split", "probability", flag).write.mode("overwrite").parquet(f"{out_dir}/scored")
    scored = table.sparkSession.read.parquet(f"{out_dir}/scored")
    confusion, metrics = evaluate_scored(scored.where("split = 'test'").withColumnRenamed("probability", "margin"), label)
    csv_sink(confusion, f"{out_dir}/confusion", files=1)
    csv_sink(metrics, f"{out_dir}/metrics", files=1)
    return scored


def boosted_trees_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The boosted-trees detector on ``card_txns``, judged on the same holdout as the SVM."""
    return boosted_trees_detector(card_txns(spark, tables_dir), run_dir(spark, "boosted-trees"), LABEL, FEATURES)
