"""Jobs without their own reference SQL agree with jobs that have one."""

from conftest import data_dir, rows_of
from riskscan.operators import evaluation as E
from riskscan.plans import clustering, evaluation, features, reporting
from riskscan.sources.tables import card_txns
from riskscan.streaming import runs

SCALE = "odd"


def test_evaluate_detector_scores_agrees_with_parts(spark):
    d = data_dir(SCALE)
    long = {(r["model"], r["metric"]): r["value"] for r in evaluation.evaluate_detector_scores(spark, d).collect()}
    complete = evaluation.unique_scores(spark, d).where(
        "Class IS NOT NULL AND margin IS NOT NULL AND prediction IS NOT NULL"
    )
    metrics = E.classification_metrics(E.confusion_counts(complete, "Class", "prediction", ("model",)))
    for r in metrics.collect():
        for m in ("TP", "FP", "TN", "FN", "Accuracy", "Precision", "Recall", "F1_Score"):
            assert long[(r["model"], m)] == float(r[m])
    for r in E.auc_exact(complete, by=("model",)).collect():
        assert abs(long[(r["model"], "AUC_ROC")] - r["auc_roc"]) < 1e-12
        assert abs(long[(r["model"], "AUC_PR")] - r["auc_pr"]) < 1e-12


def test_long_comparison_and_rate_ranking(spark):
    d = data_dir(SCALE)
    wide = {r["Metric"]: r for r in evaluation.compare_models(spark, d).collect()}
    for r in evaluation.compare_models_long(spark, d).collect():
        assert r["Value"] == wide[r["Metric"]][r["Method"]]
    ranked = [r["cluster"] for r in reporting.clusters_by_fraud_rate(spark, d).orderBy("rank").collect()]
    assert ranked == [r["cluster"] for r in clustering.cluster_profile(spark, d).collect()]


def test_validation_replaces_and_parts_its_tables(spark, tmp_path):
    feed = card_txns(spark, data_dir(SCALE))
    for _ in range(2):
        paths = features.validate_feed(feed, str(tmp_path))
    checked = spark.read.parquet(paths["checked"])
    assert checked.count() == feed.select("txn_id").distinct().count()
    assert checked.where("(status = 'clean') != (reason IS NULL)").count() == 0
    clean = checked.where("status = 'clean'").select(feed.columns)
    assert rows_of(clean.collect()) == rows_of(feed.distinct().join(clean.select("txn_id"), "txn_id", "left_semi").select(feed.columns).collect())
    report = spark.read.parquet(paths["report"]).agg({"keys": "sum", "removed_copies": "sum"}).first()
    assert sum(report) == feed.count()


def test_unlabelled_rows_are_scored_like_the_stream_scores_them(spark):
    d = data_dir(SCALE)
    waiting = reporting.score_unlabelled_txns(spark, d).select("txn_id", "svm_margin", "svm_flag")
    streamed = runs.stream_score_svm_fixed(spark, d).where("Class IS NULL").select("txn_id", "margin", "predicted_fraud")
    assert waiting.count() > 0
    assert rows_of(waiting.collect()) == rows_of(streamed.collect())
