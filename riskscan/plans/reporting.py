"""Reporting jobs: chart tables, detector comparison and scoring of unlabelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscan.functions.exprs import all_present
from riskscan.functions.schema import FEATURES, KEY, LABEL
from riskscan.operators import clustering as C
from riskscan.operators import evaluation as E
from riskscan.operators import reports as R
from riskscan.operators import profiling as P
from riskscan.operators import svm as S
from riskscan.operators.features import scale_features
from riskscan.plans.clustering import CLUSTER_PROFILE_SQL, _assigned_stored
from riskscan.plans.kmeans_detection import kmeans_on_feed
from riskscan.plans.prepare import prepare
from riskscan.plans.svm_detection import svm_on_feed
from riskscan.sources.csv import csv_sink, result_scan
from riskscan.sources.tables import card_txns, kmeans_centroids, svm_models
from riskscan.sources.workspace import run_dir, stored


def clusters_by_fraud_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: stored nine-cluster model ranked by falling fraud percentage."""
    assigned, _ = _assigned_stored(spark, tables_dir)
    return R.clusters_by_fraud_rate(C.cluster_profile(assigned))


def clusters_by_fraud_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: stored nine-cluster model ranked by falling fraud count."""
    assigned, _ = _assigned_stored(spark, tables_dir)
    return R.clusters_by_fraud_count(C.cluster_profile(assigned))


def detector_comparison_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``Metric, KMeans, SVM`` of the stored nine-cluster and first linear models.

    Both detectors score the same rows, one per transaction.
    """
    prep = prepare(spark, tables_dir)
    centers = C.model_for_k(kmeans_centroids(spark, tables_dir), 9)
    model = S.first_linear_model(svm_models(spark, tables_dir))
    scored = S.score_svm(C.assign_clusters(prep.scaled, centers), model, out="svm_flag")
    scored = stored(scored.select(LABEL, "cluster", "svm_flag"), "both-scores")
    hot = C.high_risk_clusters(C.cluster_profile(scored))
    both = C.flag_transactions(scored, hot, out="kmeans_flag")
    tables = {}
    for method, flag in (("KMeans", "kmeans_flag"), ("SVM", "svm_flag")):
        metrics = E.classification_metrics(E.confusion_counts(both, LABEL, flag))
        tables[method] = E.metrics_table(metrics, E.METRIC_NAMES)
    return R.compare_models(tables)


def score_unlabelled_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores rows still awaiting a label with both stored detectors.

    The feature scale and the high-risk clusters are learned from the
    labelled rows; the unlabelled rows are then scored on the map side
    and their copies collapsed.
    """
    prep = prepare(spark, tables_dir)
    centers = C.model_for_k(kmeans_centroids(spark, tables_dir), 9)
    model = S.first_linear_model(svm_models(spark, tables_dir))
    labelled = C.assign_clusters(prep.scaled, centers).select(KEY, LABEL, "cluster")
    hot = C.high_risk_clusters(C.cluster_profile(labelled))
    waiting = card_txns(spark, tables_dir).select(KEY, LABEL, *FEATURES).where(
        F.col(LABEL).isNull() & all_present(FEATURES)
    )
    scored = S.score_svm(
        C.assign_clusters(scale_features(waiting, prep.scale, keep=(KEY,)), centers),
        model,
        margin="svm_margin",
        out="svm_flag",
    ).select(KEY, "cluster", "svm_margin", "svm_flag")
    flagged = C.flag_transactions(
        scored.dropDuplicates([KEY]), hot, out="kmeans_flag"
    )
    return flagged.select(KEY, "cluster", "kmeans_flag", "svm_margin", "svm_flag")


def build_report(spark: SparkSession, kmeans_dir: str, svm_dir: str, out_dir: str) -> dict[str, str]:
    """Reloads both detectors' stored results and writes the chart tables.

    Writes the clusters by fraud rate and by fraud count, each detector's
    labelled confusion table and the model comparison, wide and long.
    """
    profile = result_scan(spark, f"{kmeans_dir}/profile", "profile")
    km_confusion = result_scan(spark, f"{kmeans_dir}/confusion", "confusion")
    svm_confusion = result_scan(spark, f"{svm_dir}/confusion", "confusion")
    km_metrics = result_scan(spark, f"{kmeans_dir}/metrics", "metrics")
    svm_metrics = result_scan(spark, f"{svm_dir}/metrics", "metrics")
    wide = R.compare_models({"KMeans": km_metrics, "SVM": svm_metrics})
    tables = {
        "clusters_by_fraud_rate": R.clusters_by_fraud_rate(profile),
        "clusters_by_fraud_count": R.clusters_by_fraud_count(profile),
        "kmeans_confusion": R.labelled_confusion(km_confusion),
        "svm_confusion": R.labelled_confusion(svm_confusion),
        "comparison": wide,
        "comparison_long": R.compare_models_long(wide, ["KMeans", "SVM"]),
    }
    paths = {}
    for name, df in tables.items():
        paths[name] = csv_sink(df, f"{out_dir}/{name}", files=1)
    return paths


def fraud_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs both detectors, reloads their results and builds the chart tables.

    Returns the long model comparison (metric, method, value, label).
    """
    base = run_dir(spark, "report")
    kmeans_on_feed(spark, tables_dir, f"{base}/kmeans")
    svm_on_feed(spark, tables_dir, f"{base}/svm")
    paths = build_report(spark, f"{base}/kmeans", f"{base}/svm", f"{base}/charts")
    return spark.read.schema("Metric STRING, Method STRING, Value DOUBLE, display STRING").option(
        "header", True
    ).csv(paths["comparison_long"])


def csv_sink_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the class distribution as headered CSV and reads it back typed."""
    out = f"{run_dir(spark, 'csv-sink')}/class_distribution"
    dist = P.class_distribution(card_txns(spark, tables_dir))
    csv_sink(dist, out, files=1)
    return result_scan(spark, out, "class_distribution")


def result_scan_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the SVM detector, then reloads its stored metrics with their schema."""
    out_dir = run_dir(spark, "result-scan")
    svm_on_feed(spark, tables_dir, out_dir)
    return result_scan(spark, f"{out_dir}/metrics", "metrics")


# -- Reference SQL (DuckDB) ------------------------------------------------------------

CLUSTERS_BY_FRAUD_COUNT_SQL = f"""
SELECT (row_number() OVER (ORDER BY fraud DESC, cluster))::INT AS rank, cluster, fraud
FROM ({CLUSTER_PROFILE_SQL})"""

CSV_SINK_RESULTS_SQL = "SELECT Class, count(*)::BIGINT AS count FROM card_txns GROUP BY Class"
