"""Fitted jobs checked by their laws, since fitted models vary between runs."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from riskscan.operators import clustering as C
from riskscan.operators import features as FT
from riskscan.plans import clustering, features, prepare, reporting

SCALE = "sf0.01"


def test_fit_kmeans_laws(spark):
    fitted = clustering.fit_kmeans(spark, data_dir(SCALE)).collect()
    prep = prepare.prepare(spark, data_dir(SCALE))
    n = prep.scaled.count()
    assert 0 < len(fitted) <= 9
    assert sum(r["size"] for r in fitted) == n
    centers = [(r["cluster"], list(r["center"])) for r in fitted]
    # Each centre is within the tolerance of the mean of its rows.
    assigned = C.assign_clusters(prep.scaled, centers)
    means = assigned.groupBy("cluster").agg(
        *[F.avg(F.col("scaled")[i]).alias(f"m{i}") for i in range(30)]
    ).collect()
    by_id = dict(centers)
    for r in means:
        shift = sum((r[f"m{i}"] - by_id[r["cluster"]][i]) ** 2 for i in range(30))
        assert shift < 1e-8


def test_sweep_k_laws(spark):
    sweep = clustering.sweep_k(spark, data_dir(SCALE), ks=range(2, 16)).collect()
    assert [r["k"] for r in sweep] == list(range(2, 16))
    for r in sweep:
        v = r["fraud_rate_variance"]
        assert v is None or 0.0 <= v <= 0.5


def test_random_split_is_complete_and_near_weights(spark):
    df = features.random_train_test_split(spark, data_dir(SCALE))
    n = df.count()
    assert df.select("txn_id").distinct().count() == n
    test = df.where("split = 'test'").count()
    assert abs(test - 0.2 * n) <= 4 * (0.16 * n) ** 0.5


def test_report_and_reloaded_metrics_are_complete(spark):
    tables = data_dir("sf0.001")
    report = reporting.fraud_report(spark, tables).collect()
    names = ["Accuracy", "Precision", "Recall", "F1_Score"]
    assert sorted((r["Metric"], r["Method"]) for r in report) == sorted((n, m) for n in names for m in ("KMeans", "SVM"))
    assert all(0.0 <= r["Value"] <= 1.0 and r["display"] for r in report)
    metrics = {r["metric"]: r["value"] for r in reporting.result_scan_metrics(spark, tables).collect()}
    split = features.keyed_train_test_split(spark, tables).where("split = 'test'").count()
    assert len(metrics) == 10 and sum(metrics[c] for c in ("TP", "FP", "TN", "FN")) == split
