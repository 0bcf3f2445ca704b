"""Calibration, intervals, drift, anomalies, history, samples and further detectors. All rows are made up for the tests."""

import datetime
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from riskscan.functions.schema import FEATURES, KEY, LABEL
from riskscan.operators import evaluation as E
from riskscan.operators import isolation
from riskscan.operators.bootstrap import METRICS, confidence_intervals
from riskscan.operators.calibration import calibrate, pool
from riskscan.operators.drift import feature_drift
from riskscan.operators.history import merchant_history
from riskscan.operators.sampling import balanced_sample
from riskscan.operators.trees import boosted_probabilities
from riskscan.plans import monitoring, trees_detection
from riskscan.sources import workspace

SCORES = "model string, margin double, Class int, prediction double"


def _scored(model, n, rate, noise, seed):
    pick = random.Random(seed)
    labels = [int(pick.random() < rate) for _ in range(n)]
    margins = [round(pick.gauss(y, noise), 2) for y in labels]
    return [(model, m, y, float(m > 0.8)) for m, y in zip(margins, labels)]


# -- Calibration -----------------------------------------------------------------------


def test_pools_of_a_small_example():
    assert pool([0, 1, 0, 1], [1, 1, 1, 1]).tolist() == [0, 1, 1, 2]
    assert pool([1, 0], [1, 3]).tolist() == [0, 0]
    assert pool([], []).tolist() == []


def test_probabilities_of_many_ranges_equal_those_of_one(spark):
    rows = _scored("a", 3000, 0.2, 1.0, 1) + _scored("b", 40, 0.5, 0.3, 2) + [("c", 1.0, 1, 1.0), ("a", float("nan"), 1, 1.0), ("a", None, 0, 0.0), ("a", 0.5, None, 0.0)]
    table = spark.createDataFrame(rows, SCORES)
    found = {(r.model, r.margin): r for r in calibrate(table, ranges=16).collect()}
    for model in "abc":
        points = {}
        for m, margin, y, _ in rows:
            if m == model and y is not None and margin is not None and margin == margin:
                pos, n = points.get(margin, (0, 0))
                points[margin] = pos + y, n + 1
        order = sorted(points)
        at = pool([points[m][0] for m in order], [points[m][1] for m in order])
        for k, margin in enumerate(order):
            own = [points[m] for m, p in zip(order, at) if p == at[k]]
            row = found.pop((model, margin))
            assert (row.fraud, row.n_rows) == points[margin]
            assert row.probability == pytest.approx(sum(p for p, _ in own) / sum(n for _, n in own))
    assert not found


# -- Areas and intervals ---------------------------------------------------------------


@pytest.mark.parametrize("positives", [5, 900, 20_000])
def test_thinned_areas_hold_for_inverted_rankings(spark, positives):
    rows = spark.range(40_000).select(F.col("id").cast("double").alias("margin"), (F.col("id") < positives).cast("int").alias(LABEL))
    mixed = rows.withColumn(LABEL, F.when(F.col("margin") > 39_980, 1).otherwise(F.col(LABEL)))
    for table in (rows, mixed):
        exact, binned = E.auc_exact(table).first(), E.auc_binned(table).first()
        assert tuple(binned) == pytest.approx(tuple(exact), rel=1e-9, abs=1e-12)
        assert E.binned_curve(table).count() <= 1000


def _metrics(margins, labels, flags, counts):
    tp, fp, fn, tn = (counts[(labels == y) & (flags == f)].sum() for y, f in ((1, 1), (0, 1), (1, 0), (0, 0)))
    ratio = lambda a, b: a / b if b else 0.0
    p, r = ratio(tp, tp + fp), ratio(tp, tp + fn)
    order = np.unique(-margins)
    t = np.array([counts[(-margins <= m) & (labels == 1)].sum() for m in order], float)
    f = np.array([counts[(-margins <= m) & (labels == 0)].sum() for m in order], float)
    t, f = t[t + f > 0], f[t + f > 0]
    precision = t / (t + f)
    roc = np.trapezoid(np.append(0, t), np.append(0, f)) / (t[-1] * f[-1])
    pr = np.trapezoid(np.append(precision[0], precision), np.append(0, t)) / t[-1]
    return [ratio(tp + tn, counts.sum()), p, r, ratio(2 * p * r, p + r), roc, pr]


def test_intervals_match_direct_resampling(spark):
    rows = _scored("a", 400, 0.15, 0.7, 5)
    table = spark.createDataFrame([*rows, ("a", None, 1, 1.0), ("none", 0.1, 0, 0.0), ("none", 0.4, 0, 1.0)], SCORES)
    found = {(r.model, r.metric): (r.value, r.low, r.high) for r in confidence_intervals(table, ranges=6).collect()}
    margins, labels, flags = (np.array(c) for c in list(zip(*rows))[1:])
    draws, random_ = [], np.random.default_rng(9)
    for _ in range(2000):
        draws.append(_metrics(margins, labels, flags, random_.poisson(1.0, len(rows))))
    value = _metrics(margins, labels, flags, np.ones(len(rows)))
    for k, metric in enumerate(METRICS):
        own, low, high = found["a", metric]
        drawn = np.array(draws)[:, k]
        assert own == pytest.approx(value[k])
        assert (drawn < low).mean() <= 0.04 and (drawn <= low).mean() >= 0.01
        assert (drawn > high).mean() <= 0.04 and (drawn >= high).mean() >= 0.01
    assert found["none", "AUC_ROC"] == (0.0, 0.0, 0.0) and found["none", "Accuracy"][0] == 0.5


# -- Isolation -------------------------------------------------------------------------


def _length(row, rows, random_, level=0):
    """Path of ``row`` in a tree that is only grown where the row goes."""
    varying = np.flatnonzero(rows.min(0) < rows.max(0))
    if level == isolation.DEPTH or not len(varying):
        return level + isolation.expected_path(len(rows))
    f = random_.choice(varying)
    cut = random_.uniform(rows[:, f].min(), rows[:, f].max())
    return _length(row, rows[(rows[:, f] > cut) == (row[f] > cut)], random_, level + 1)


def test_isolation_scores_match_single_paths_and_ignore_labels(spark):
    random_ = np.random.default_rng(2)
    values = np.vstack([random_.normal(size=(600, 3)), [[9.0, 9.0, 9.0]], np.zeros((40, 3))])
    rows = [(k, k % 2, *row) for k, row in enumerate(values.tolist())]
    table = spark.createDataFrame(rows, "txn_id long, Class int, a double, b double, c double")
    found = {r.txn_id: r.anomaly_score for r in isolation.isolation_scores(table, ["a", "b", "c"]).collect()}
    assert max(found, key=found.get) == 600
    for k in (0, 5, 600, 620):
        paths = [_length(values[k], values[random_.choice(len(values), 256, replace=False)], random_) for _ in range(1500)]
        assert found[k] == pytest.approx(2 ** -(np.mean(paths) / isolation.expected_path(256)), abs=0.02)
    other = isolation.isolation_scores(table.withColumn(LABEL, F.lit(None).cast("int")), ["a", "b", "c"])
    assert {r.txn_id: r.anomaly_score for r in other.collect()} == found


def test_isolation_of_one_row_and_of_none(spark):
    table = spark.createDataFrame([(1, None, 0.5)], "txn_id long, Class int, a double")
    assert isolation.isolation_scores(table, ["a"]).first().anomaly_score == 1.0
    assert isolation.isolation_scores(table.where("false"), ["a"]).count() == 0


# -- Drift -----------------------------------------------------------------------------


def test_drift_is_close_to_the_exact_distance(spark):
    random_ = np.random.default_rng(4)
    rows = [(int(d), float(v), float(1000 * v)) for d in (0, 1, 3) for v in np.round(random_.normal(d / 5, 1, 3000 + 500 * d), 1)]
    rows += [(1, None, None), (3, float("nan"), 1.0), (None, 5.0, 5.0), (4, None, None)]
    table = spark.createDataFrame(rows, "day long, a double, b double").repartition(7)
    found = {(r.day, r.feature): r for r in feature_drift(table, ["a", "b"]).collect()}
    assert set(found) == {(d, f) for d in (1, 3, 4) for f in "ab"}
    for day in (1, 3):
        own, earlier = ([v for d, v, _ in rows if d is not None and test(d) and v is not None and v == v] for test in (day.__eq__, day.__gt__))
        at = np.unique(own + earlier)
        share = lambda values: np.searchsorted(np.sort(values), at, "right") / len(values)
        row = found[day, "a"]
        assert (row.day_values, row.earlier_values) == (len(own), len(earlier))
        assert row.drift == pytest.approx(np.abs(share(own) - share(earlier)).max(), abs=0.001)
    assert found[1, "b"].drift == found[1, "a"].drift
    assert found[4, "a"].drift is None


# -- History and samples ---------------------------------------------------------------


def test_history_of_a_merchant_with_most_rows(spark):
    pick = random.Random(6)
    start = datetime.datetime(2024, 1, 1)
    rows = [(k, pick.choice([1, 1, 1, 2, None]), start + datetime.timedelta(seconds=pick.randrange(20_000)), pick.choice([1.5, 2.0, None, float("nan")])) for k in range(1500)]
    table = spark.createDataFrame(rows + rows[:50], "txn_id long, merchant_id long, ingested_at timestamp, Amount double")
    found = {r.txn_id: tuple(r)[2:] for r in merchant_history(table.repartition(4)).collect()}
    assert len(found) == len(rows)
    for k, merchant, at, _ in rows[::7]:
        if merchant is None:
            assert found[k] == (None,) * 4
            continue
        before = [(t, a) for _, m, t, a in rows if m == merchant and t < at]
        amounts = [a for _, a in before if a is not None and a == a]
        hour = sum((at - t).total_seconds() <= 3600 for t, _ in before)
        since = min(((at - t).total_seconds() for t, _ in before), default=None)
        assert found[k] == (len(before), hour, pytest.approx(np.mean(amounts)) if amounts else None, since)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_of_the_feed_matches_reference_sql(spark, duck, scale):
    """Sums of amounts may differ in their last bits, so means are compared within a tolerance."""
    found = {row[0]: tuple(row) for row in monitoring.merchant_history_features(spark, data_dir(scale)).collect()}
    expected = duck(scale).execute(monitoring.MERCHANT_HISTORY_FEATURES_SQL).fetchall()
    assert len(found) == len(expected)
    for row in expected:
        assert found[row[0]] == tuple(v if v is None else pytest.approx(v, rel=1e-12) for v in row)


def test_balanced_sample_needs_both_classes_and_ignores_partitions(spark):
    rows = spark.range(5000).select(F.col("id").alias(KEY), (F.col("id") % 9 == 0).cast("int").alias(LABEL))
    one = {tuple(r) for r in balanced_sample(rows.coalesce(1)).collect()}
    assert one == {tuple(r) for r in balanced_sample(rows.repartition(9)).collect()}
    assert sum(y for _, y in one) == 556 and len(one) == 1112
    assert balanced_sample(rows.where("Class = 0")).count() == 0


# -- Detectors -------------------------------------------------------------------------


def test_boosted_trees_learn_and_write_their_results(spark):
    scored = trees_detection.boosted_trees_detection(spark, data_dir("sf0.01"))
    rows = scored.where("split = 'train'").select(LABEL, "probability").toPandas()
    y, p = rows[LABEL], rows["probability"].clip(1e-15, 1 - 1e-15)
    loss = lambda chance: -(y * np.log(chance) + (1 - y) * np.log(1 - chance)).mean()
    assert loss(p) < loss(y.mean())
    folder = os.path.dirname(scored.inputFiles()[0].removeprefix("file:"))
    metrics = spark.read.option("header", True).csv(f"{folder}/../metrics")
    assert {r.metric for r in metrics.collect()} == {*E.METRIC_NAMES, *E.AUC_NAMES}


def test_boosted_trees_with_one_class_only(spark):
    rows = spark.createDataFrame([(1, 1, 0.5), (2, 1, 0.7)], "txn_id long, Class int, a double")
    assert {r.probability for r in boosted_probabilities(rows, rows, ["a"]).collect()} == {1.0}
    assert {r.probability for r in boosted_probabilities(rows.where("false"), rows, ["a"]).collect()} == {0.0}


def test_stored_tables_can_be_deleted(spark, tmp_path):
    table = workspace.stored(spark.range(3), "numbers")
    folder = os.path.dirname(table.inputFiles()[0].removeprefix("file:"))
    assert os.path.isdir(folder) and workspace.delete_stored(spark) >= 1
    assert not os.path.exists(folder) and workspace.delete_stored(spark) == 0
