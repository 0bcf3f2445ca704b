"""Operators on small rows built here, including edge cases and odd rows."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from riskscan.functions.exprs import format_fixed, unit_hash
from riskscan.operators import clustering as C
from riskscan.operators import evaluation as E
from riskscan.operators import features as FT
from riskscan.operators import profiling as P

AUC_ROWS = [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 1), (0.5, 0), (0.3, 0), (0.3, 1), (0.1, 0)]


def scores(spark, rows, model="m"):
    return spark.createDataFrame([(model, s, y) for s, y in rows], "model string, margin double, Class int")


@pytest.mark.parametrize("ranges", [None, 1, 3, 7])
def test_exact_auc_examples(spark, ranges):
    got = E.auc_exact(scores(spark, AUC_ROWS), score="margin", ranges=ranges).first()
    assert got["auc_roc"] == pytest.approx(0.75, abs=1e-12)
    assert got["auc_pr"] == pytest.approx(0.7818452380952381, abs=1e-12)
    tied_top = E.auc_exact(scores(spark, AUC_ROWS[1:]), ranges=ranges).first()
    assert tied_top["auc_roc"] == pytest.approx(0.6666666666666667, abs=1e-12)
    assert tied_top["auc_pr"] == pytest.approx(0.5277777777777778, abs=1e-12)


def test_auc_one_class_edges(spark):
    no_pos = E.auc_exact(scores(spark, [(0.4, 0), (0.2, 0)])).first()
    no_neg = E.auc_exact(scores(spark, [(0.4, 1), (0.2, 1)])).first()
    assert (no_pos["auc_roc"], no_pos["auc_pr"]) == (0.0, 0.0)
    assert (no_neg["auc_roc"], no_neg["auc_pr"]) == (1.0, 1.0)


@pytest.mark.parametrize("positives", [5, 50, 500, 20_000])
@pytest.mark.parametrize("noisy", [False, True])
def test_binned_areas_hold_for_rare_positives(spark, positives, noisy):
    rows = spark.range(200_000)
    if noisy:
        rows = rows.withColumn("id", F.when(F.col("id") < positives, (F.col("id") * 7919) % 60_000 + 0.5).otherwise(F.col("id")))
        label = (F.col("id") % 1 != 0).cast("int")
    else:
        label = (F.col("id") < positives).cast("int")
    df = rows.select((-F.col("id")).cast("double").alias("margin"), label.alias("Class"))
    exact, binned = E.auc_exact(df).first(), E.auc_binned(df).first()
    assert binned["auc_roc"] == pytest.approx(exact["auc_roc"], rel=0.05)
    assert binned["auc_pr"] == pytest.approx(exact["auc_pr"], rel=0.05)


def test_areas_without_rows_are_zero(spark):
    none = scores(spark, AUC_ROWS).where("false")
    assert tuple(E.auc_exact(none).first()) == tuple(E.auc_binned(none).first()) == (0.0, 0.0)


def test_one_model_of_any_size_assigns_the_nearest_centre(spark):
    rows = [(k, [float(k * 7 % 50), float(k % 11)]) for k in range(60)]
    df = spark.createDataFrame(rows, "id int, scaled array<double>")
    for n in (1, 9, 119):
        centers = [(c, [float(c * 13 % 47), float(c % 9)]) for c in range(n)]
        got = {r["id"]: r["cluster"] for r in C.assign_clusters(df, centers).collect()}
        near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, center)), c) for c, center in centers)[1]
        assert got == {k: near(v) for k, v in rows}


def test_clusters_of_many_models_are_found_once(spark, capsys):
    df = spark.createDataFrame([([1.0, 2.0], 1), ([5.0, 5.0], 0)], "scaled array<double>, Class int")
    models = {7: [(0, [0.0, 0.0]), (1, [5.0, 5.0])], 8: [(0, [1.0, 1.0])]}
    assigned = C.assign_many(df, models)
    assigned.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(map(tuple, assigned.collect())) == [(0, 7, 1), (0, 8, 0), (1, 7, 0), (1, 8, 0)]
    assert C.assign_many(df, {}).count() == 0


def _brute_auc(rows):
    P = sum(y for _, y in rows)
    N = len(rows) - P
    roc = pr = 0.0
    tp = fp = 0
    first = True
    prev_prec = None
    for s in sorted({s for s, _ in rows}, reverse=True):
        ptp, pfp = tp, fp
        tp += sum(1 for x, y in rows if x == s and y == 1)
        fp += sum(1 for x, y in rows if x == s and y == 0)
        roc += (fp - pfp) / N * (tp + ptp) / (2 * P)
        prec = tp / (tp + fp)
        if first:
            prev_prec, first = prec, False
        pr += (tp - ptp) / P * (prec + prev_prec) / 2
        prev_prec = prec
    return roc, pr


def test_ranged_curve_matches_brute_force_per_group(spark):
    rng = random.Random(7)
    data = []
    for model in ("a", "b", "c"):
        for _ in range(300):
            y = 1 if rng.random() < 0.2 else 0
            data.append((model, round(rng.gauss(y, 1.0), 1), y))
    df = spark.createDataFrame(data, "model string, margin double, Class int")
    got = {r["model"]: r for r in E.auc_exact(df, by=("model",), ranges=20).collect()}
    for model in ("a", "b", "c"):
        roc, pr = _brute_auc([(s, y) for m, s, y in data if m == model])
        assert got[model]["auc_roc"] == pytest.approx(roc, rel=1e-12)
        assert got[model]["auc_pr"] == pytest.approx(pr, rel=1e-12)
    binned = {r["model"]: r for r in E.auc_binned(df, by=("model",), num_bins=10).collect()}
    for model in ("a", "b", "c"):
        assert binned[model]["auc_roc"] == pytest.approx(got[model]["auc_roc"], rel=0.05)
        assert binned[model]["auc_pr"] == pytest.approx(got[model]["auc_pr"], rel=0.05)


def test_one_group_much_larger_than_the_others_is_cut_into_ranges(spark):
    rng = random.Random(11)
    data = [("small", 0.5, 1), ("small", 0.1, 0), (None, 0.2, 0), (None, 0.4, 1), (None, 0.3, 0)]
    data += [("large", round(rng.gauss(y, 1.0), 3), y) for y in [0, 0, 0, 1] * 1000]
    df = spark.createDataFrame(data, "model string, margin double, Class int")
    curve = E.score_curve(df, by=("model",), ranges=16)
    large = curve.where("model = 'large'").orderBy("idx").collect()
    assert [r["idx"] for r in large] == list(range(1, len(large) + 1))
    assert [r["margin"] for r in large] == sorted({s for m, s, _ in data if m == "large"}, reverse=True)
    got = {r["model"]: r for r in E.auc_exact(df, by=("model",), ranges=16).collect()}
    for model in ("small", "large", None):
        roc, pr = _brute_auc([(s, y) for m, s, y in data if m == model])
        assert got[model]["auc_roc"] == pytest.approx(roc, rel=1e-12)
        assert got[model]["auc_pr"] == pytest.approx(pr, rel=1e-12)


def test_best_threshold_matches_trying_every_score(spark):
    rng = random.Random(4)
    data = [("mixed", round(rng.gauss(y, 1.0), 1), y) for y in [0, 0, 1] * 60]
    data += [("no fraud", 0.2, 0), ("no fraud", 0.9, 0), ("only fraud", 0.2, 1), ("only fraud", 0.9, 1)]
    df = spark.createDataFrame(data + [("unlabelled", 0.1, None)], "model string, margin double, Class int")
    got = {r["model"]: tuple(r)[1:] for r in E.best_thresholds(df, by=("model",), ranges=5).collect()}

    def counts(model, cut):
        pairs = [(y, s > cut) for m, s, y in data if m == model]
        return [pairs.count(p) for p in ((1, True), (0, True), (0, False), (1, False))]

    def f1(c):
        return Fraction(2 * c[0], 2 * c[0] + c[1] + c[3]) if c[0] else Fraction(0)

    assert set(got) == {"mixed", "no fraud", "only fraud"}
    for model in got:
        cut = max({s for m, s, _ in data if m == model}, key=lambda s: (f1(counts(model, s)), s))
        assert got[model] == (cut, *counts(model, cut))


def _exact_display(x, d):
    q = Decimal(x).quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_UP)
    return f"{q:.{d}f}"


def test_format_fixed_rounds_the_exact_binary_value(spark):
    values = [0.15, 6.25, 0.5625, 72.55, 1.005, 2.675, 0.0, 100.0, 83.53909465020575, 0.35, -6.25, 99.95]
    rng = random.Random(3)
    values += [round(rng.uniform(0, 100), rng.randint(1, 5)) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", format_fixed(F.col("x"), 1).alias("d1"), format_fixed(F.col("x"), 3).alias("d3")).collect()
    for r in rows:
        assert r["d1"] == _exact_display(r["x"], 1), r
        assert r["d3"] == _exact_display(r["x"], 3), r
    assert dict((r["x"], r["d1"]) for r in rows)[6.25] == "6.3"
    assert dict((r["x"], r["d1"]) for r in rows)[0.15] == "0.1"


def test_confusion_and_metrics_edges(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (None, 1), (1, None)], "Class int, predicted_fraud int")
    counts = E.confusion_counts(df).first()
    assert (counts["TP"], counts["FP"], counts["TN"], counts["FN"]) == (0, 0, 1, 1)
    m = E.classification_metrics(E.confusion_counts(df)).first()
    assert (m["Precision"], m["Recall"], m["F1_Score"]) == (0.0, 0.0, 0.0)
    assert m["Accuracy"] == 0.5
    assert E.confusion_matrix(df).count() == 2


def test_published_metrics_from_published_counts(spark):
    df = spark.createDataFrame([(203, 40, 284275, 289), (47, 11, 56865, 32)], "TP long, FP long, TN long, FN long")
    rows = E.classification_metrics(df).collect()
    assert rows[0]["Accuracy"] == 0.9988448317632642
    assert rows[0]["Precision"] == 0.8353909465020576
    assert rows[0]["Recall"] == 0.41260162601626016
    assert rows[0]["F1_Score"] == 0.5523809523809524
    assert rows[1]["F1_Score"] == 0.6861313868613138


def test_scaler_divides_without_centring(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (6.0, 5.0)], "a double, b double")
    scale = FT.fit_scaler(df, ["a", "b"])
    assert scale.stddevs[0] == pytest.approx(2.160246899469287)
    got = df.select(*[c.alias(n) for c, n in zip(scale.scaled_columns(), "ab")]).collect()
    assert [r["b"] for r in got] == [0.0] * 4
    assert got[0]["a"] == pytest.approx(1.0 / 2.160246899469287)


def test_null_counts_treat_nan_as_value(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "x double")
    assert P.null_counts(df).first()["null_count"] == 1
    d = P.describe_columns(df).first()
    assert d["count"] == 2 and math.isnan(d["max"]) and d["min"] == 1.0


def test_rejection_reason_order(spark):
    feats = ["a", "b"]
    df = spark.createDataFrame(
        [(1, None, 1.0, 2.0), (2, 0, None, float("nan")), (3, 1, float("nan"), 1.0), (4, 0, 1.0, 2.0), (4, 0, 1.0, 2.0)],
        "txn_id long, Class int, a double, b double",
    )
    got = {r["txn_id"]: (r["copies"], r["reason"]) for r in FT.validate_txns(df, feats).collect()}
    assert got == {1: (1, "label_missing"), 2: (1, "feature_null"), 3: (1, "feature_nan"), 4: (2, None)}
    assert FT.feature_rows(df, feats).count() == 1


def test_keyed_split_ignores_partitioning(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "txn_id")
    a = {r[0]: r[1] for r in FT.keyed_split(df).collect()}
    b = {r[0]: r[1] for r in FT.keyed_split(df.repartition(7)).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "test") / len(a)
    assert 0.15 < share < 0.25
    # The draw is the first 8 hex digits of md5, over 2^32.
    import hashlib

    u = df.where("txn_id = 42").select(unit_hash("split:1:", F.col("txn_id"))).first()[0]
    assert u == int(hashlib.md5(b"split:1:42").hexdigest()[:8], 16) / 2**32


def test_nearest_center_ties_go_to_lower_id(spark):
    df = spark.createDataFrame([([0.0, 0.0],), ([2.0, 0.0],), ([1.0, 0.0],)], "scaled array<double>")
    centers = [(0, [0.0, 0.0]), (1, [2.0, 0.0])]
    got = [r["cluster"] for r in C.assign_clusters(df, centers).collect()]
    assert got == [0, 1, 0]
    many = [(i, [float(i), 0.0]) for i in range(40)]  # beyond the inline limit
    got_many = [r["cluster"] for r in C.assign_clusters(df, many).collect()]
    assert got_many == [0, 2, 1]


def test_cluster_tables_edges(spark):
    one = spark.createDataFrame([(0, 0), (0, 1)], "cluster int, Class int")
    assert C.fraud_rate_variance(C.cluster_fraud_rate(one)).first()[0] is None
    no_fraud = spark.createDataFrame([(0, 0), (1, 0)], "cluster int, Class int")
    assert [r["fraud"] for r in C.cluster_class_pivot(no_fraud).collect()] == [0, 0]
    border = spark.createDataFrame([(0, 1), (0, 1), (0, 0), (0, 0), (0, 0)], "cluster int, Class int")
    assert C.high_risk_clusters(C.cluster_profile(border)).count() == 0
    flagged = C.flag_transactions(border, C.high_risk_clusters(C.cluster_profile(border)))
    assert {r["predicted_fraud"] for r in flagged.collect()} == {0}
    sweep = spark.createDataFrame([(2, 0.1), (3, 0.3), (4, 0.3), (5, None)], "k int, fraud_rate_variance double")
    assert C.select_k(sweep).first()["k"] == 3


def test_kmeans_with_fewer_points_than_k(spark):
    df = spark.createDataFrame([([float(i), 0.0],) for i in range(4)] * 3, "scaled array<double>")
    centers = C.fit_kmeans(df, 9, seed=1, max_iter=20)
    assert len(centers) == 4
    sizes = C.cluster_sizes(C.assign_clusters(df, centers), centers).collect()
    assert sum(r["size"] for r in sizes) == 12


def _groups_far_from_zero(spark, groups=6, size=50):
    rng = random.Random(3)
    rows = [([1e6 + 10 * g + rng.random(), rng.random() - 20 * g], int(g == 2)) for g in range(groups) for _ in range(size)]
    return spark.createDataFrame(rows, "scaled array<double>, Class int").repartition(3).persist()


def test_all_clusterings_of_a_sweep_share_their_passes(spark):
    df = _groups_far_from_zero(spark)
    last_job = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup())
    df.count()
    before = last_job()
    sweep, fitted = C.sweep_k(df, range(2, 16), max_iter=20)
    df.count()
    assert last_job() - before < 50
    assert sorted(fitted) == list(range(2, 16)) and all(len(centers) == k for k, centers in fitted.items())
    assert {r["k"]: r["fraud_rate_variance"] for r in sweep.collect()}[6] == pytest.approx(1 / 6)


def test_a_longer_fit_goes_on_from_the_sweep(spark):
    df = _groups_far_from_zero(spark)
    _, fitted = C.sweep_k(df, range(2, 9), max_iter=2)
    for k in (4, 8):
        for (_, ours), (_, sweeps) in zip(C.fit_many(df, [k], max_iter=2)[k], fitted[k], strict=True):
            assert ours == pytest.approx(sweeps, rel=1e-12)
    centers = C.fit_many(df, [8], max_iter=200)[8]
    means = C.assign_clusters(df, centers).groupBy("cluster").agg(F.avg(F.col("scaled")[0]), F.avg(F.col("scaled")[1]))
    for cluster, *mean in means.collect():
        assert mean == pytest.approx(dict(centers)[cluster], abs=1e-4)
