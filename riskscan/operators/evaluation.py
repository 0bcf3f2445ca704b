"""Detector evaluation: confusion counts, quality metrics and ROC / PR areas.

Every operator takes any label, decision and score column and an optional
grouping (for example one group per detector), so one pass evaluates
many detectors at once.

The ROC and PR areas are exact by default: one curve point per distinct
score, highest first. The curve is built without ever sorting a whole
group in one task: distinct scores are range-partitioned and written once,
each range is ordered on its own, and each range learns the counts above
it from a small per-range table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskscan.functions.exprs import ratio
from riskscan.functions.schema import LABEL
from riskscan.sources.workspace import stored

METRIC_NAMES = ["TP", "FP", "TN", "FN", "Accuracy", "Precision", "Recall", "F1_Score"]
AUC_NAMES = ["AUC_ROC", "AUC_PR"]


def _is_one(c: Column) -> Column:
    return c.cast("double") == F.lit(1.0)


def _is_zero(c: Column) -> Column:
    return c.cast("double") == F.lit(0.0)


def confusion_matrix(
    df: DataFrame, label: str = LABEL, pred: str = "predicted_fraud", by: Sequence[str] = ()
) -> DataFrame:
    """``*by, label, pred, count`` for every observed (actual, predicted) pair.

    Rows with a NULL label or decision are left out; absent pairs have no row.
    """
    return (
        df.where(F.col(label).isNotNull() & F.col(pred).isNotNull())
        .groupBy(*by, label, pred)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def confusion_counts(
    df: DataFrame, label: str = LABEL, pred: str = "predicted_fraud", by: Sequence[str] = ()
) -> DataFrame:
    """``*by, TP, FP, TN, FN, actual_fraud`` in one conditional aggregate.

    Every group present in ``df`` gets a row, with zeros where nothing
    counts. ``actual_fraud`` is TP + FN, the fraud rows of which TP were found.
    """
    y, p = F.col(label), F.col(pred)
    return (
        df.groupBy(*by)
        .agg(
            F.count_if(_is_one(y) & _is_one(p)).alias("TP"),
            F.count_if(_is_zero(y) & _is_one(p)).alias("FP"),
            F.count_if(_is_zero(y) & _is_zero(p)).alias("TN"),
            F.count_if(_is_one(y) & _is_zero(p)).alias("FN"),
        )
        .withColumn("actual_fraud", F.col("TP") + F.col("FN"))
    )


def classification_metrics(counts: DataFrame) -> DataFrame:
    """Adds ``Accuracy, Precision, Recall, F1_Score`` to confusion counts.

    F1 is ``2 * (P * R) / (P + R)`` on the rounded P and R, and every ratio
    is 0.0 when its denominator is 0.
    """
    tp, fp, tn, fn = (F.col(c) for c in ("TP", "FP", "TN", "FN"))
    out = counts.withColumns(
        {
            "Accuracy": ratio(tp + tn, tp + tn + fp + fn),
            "Precision": ratio(tp, tp + fp),
            "Recall": ratio(tp, tp + fn),
        }
    )
    p, r = F.col("Precision"), F.col("Recall")
    return out.withColumn("F1_Score", ratio(F.lit(2.0) * (p * r), p + r))


# -- Score curves ----------------------------------------------------------------------


def score_points(df: DataFrame, label: str, score: str, by: Sequence[str]) -> DataFrame:
    """Distinct scores per group with their positive and negative counts."""
    y = F.col(label)
    return (
        df.where(y.isNotNull() & F.col(score).isNotNull())
        .groupBy(*by, score)
        .agg(
            F.count_if(_is_one(y)).alias("pos"),
            F.count_if(_is_zero(y)).alias("neg"),
        )
    )


def ranged_points(points: DataFrame, score: str, by: Sequence[str], ranges: int | None) -> DataFrame:
    """The points with ``_range``, their place among ranges of falling scores.

    They are written once, so the range numbers stay as they are whoever reads
    them. A range may hold the end of one group and the start of the next.
    """
    order = [*[F.col(b) for b in by], F.desc(score)]
    cut = points.repartitionByRange(ranges, *order) if ranges else points.repartitionByRange(*order)
    return stored(cut.withColumn("_range", F.spark_partition_id()), "score-points")


def score_curve(
    df: DataFrame,
    label: str = LABEL,
    score: str = "margin",
    by: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """One point per distinct score per group, highest first.

    Columns: ``*by, score, pos, neg, idx, tp, fp, pos_total, neg_total,
    points`` where ``tp`` and ``fp`` count the rows with a score at or above
    this one, ``idx`` is the point's 1-based position, ``pos_total`` and
    ``neg_total`` the group's positives and negatives and ``points`` its
    number of distinct scores. ``ranges`` is the number of tasks that order the
    scores, by default as many as the session's shuffles have.
    """
    points = ranged_points(score_points(df, label, score, by), score, by, ranges)
    per_range = points.groupBy(*by, "_range").agg(
        F.sum("pos").alias("_rpos"), F.sum("neg").alias("_rneg"), F.count(F.lit(1)).alias("_rn")
    )
    # One row for each range of a group, so one task per group is enough.
    whole = Window.partitionBy(*by)
    above = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    keys = [*by, "_range"]
    offsets = per_range.select(
        *[F.col(c).alias(f"_key{i}") for i, c in enumerate(keys)],
        F.coalesce(F.sum("_rpos").over(above), F.lit(0)).alias("_opos"),
        F.coalesce(F.sum("_rneg").over(above), F.lit(0)).alias("_oneg"),
        F.coalesce(F.sum("_rn").over(above), F.lit(0)).alias("_on"),
        F.sum("_rpos").over(whole).alias("pos_total"),
        F.sum("_rneg").over(whole).alias("neg_total"),
        F.sum("_rn").over(whole).alias("points"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_key{i}")) for i, c in enumerate(keys)]
    ordered = Window.partitionBy(*keys).orderBy(F.desc(score))
    within = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return points.join(offsets, same, "inner").select(
        *by,
        score,
        "pos",
        "neg",
        (F.col("_on") + F.row_number().over(ordered)).alias("idx"),
        (F.col("_opos") + F.sum("pos").over(within)).alias("tp"),
        (F.col("_oneg") + F.sum("neg").over(within)).alias("fp"),
        "pos_total",
        "neg_total",
        "points",
    )


def best_thresholds(
    df: DataFrame,
    label: str = LABEL,
    score: str = "margin",
    by: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """``*by, threshold, TP, FP, TN, FN`` at the score cut with the highest F1-score.

    Rows strictly above the threshold are flagged. Every distinct score is a
    candidate; the largest wins ties, so a group without positives gets its
    largest score, which flags nothing.
    """
    tp, fp = F.col("tp") - F.col("pos"), F.col("fp") - F.col("neg")
    # F1 = 2TP / (2TP + FP + FN) = 2TP / (flagged + positives). Equal fractions divide to equal doubles.
    f1 = F.when(tp == 0, F.lit(0.0)).otherwise(2 * tp / (tp + fp + F.col("pos_total")))
    cuts = score_curve(df, label, score, by, ranges).select(
        *by,
        f1.alias("f1"),
        F.col(score).alias("threshold"),
        tp.alias("TP"),
        fp.alias("FP"),
        (F.col("neg_total") - fp).alias("TN"),
        (F.col("pos_total") - tp).alias("FN"),
    )
    names = ["f1", "threshold", "TP", "FP", "TN", "FN"]
    best = cuts.groupBy(*by).agg(F.max(F.struct(*names)).alias("best"))
    return best.where(F.col("best").isNotNull()).select(*by, *[F.col(f"best.{n}") for n in names[1:]])


def _with_areas(curve: DataFrame) -> DataFrame:
    """The curve plus ``roc`` and ``pr``, the areas between each point and the one before."""
    tp, fp, npos, nneg = (F.col(c).cast("double") for c in ("tp", "fp", "pos_total", "neg_total"))
    ptp, pfp = tp - F.col("pos"), fp - F.col("neg")
    precision = tp / (tp + fp)
    before = F.when(ptp + pfp == 0, precision).otherwise(ptp / (ptp + pfp))
    both = (npos > 0) & (nneg > 0)
    return curve.withColumns(
        {
            "roc": F.when(both, (F.col("neg") / nneg) * ((tp + ptp) / (2 * npos))),
            "pr": F.when(both, (F.col("pos") / npos) * ((precision + before) / 2)),
        }
    )


def _total_areas(pieces: DataFrame, by: Sequence[str]) -> DataFrame:
    """``*by, auc_roc, auc_pr``: the areas of all pieces together."""
    sums = pieces.groupBy(*by).agg(
        F.first("pos_total").alias("_pos"), F.first("neg_total").alias("_neg"), F.sum("roc").alias("_roc"), F.sum("pr").alias("_pr")
    )

    def edge(value: Column) -> Column:
        return (
            F.when(F.coalesce("_pos", F.lit(0)) == 0, F.lit(0.0))
            .when(F.col("_neg") == 0, F.lit(1.0))
            .otherwise(value)
        )

    return sums.select(*by, edge(F.col("_roc")).alias("auc_roc"), edge(F.col("_pr")).alias("auc_pr"))


def auc_exact(
    df: DataFrame,
    label: str = LABEL,
    score: str = "margin",
    by: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """``*by, auc_roc, auc_pr``: exact areas under the ROC and PR curves.

    Tied scores form one slanted step. ROC starts at (0, 0); PR starts at
    (0, precision of the first point). No positives gives 0.0 for both,
    no negatives 1.0.
    """
    return _total_areas(_with_areas(score_curve(df, label, score, by, ranges)), by)


def binned_curve(
    df: DataFrame,
    label: str = LABEL,
    score: str = "margin",
    by: Sequence[str] = (),
    num_bins: int = 1000,
    ranges: int | None = None,
) -> DataFrame:
    """The score curve thinned to at most ``num_bins`` points a group, to draw or to store.

    Runs of neighbouring scores are merged, each of about as many distinct scores.
    A point has its run's lowest ``score``, ``tp`` and ``fp`` down to there, and
    ``roc`` and ``pr``, the run's shares of the areas under the full curve. They are
    added up score by score, so a thinned curve loses shape but no area, wherever
    the positives lie.
    """
    curve = _with_areas(score_curve(df, label, score, by, ranges))
    run = F.floor((F.col("idx") - 1) * F.lit(num_bins) / F.greatest("points", F.lit(num_bins)))
    totals = [F.first(c).alias(c) for c in ("pos_total", "neg_total")]
    return curve.groupBy(*by, run.alias("run")).agg(
        F.min(score).alias(score), F.max("tp").alias("tp"), F.max("fp").alias("fp"), F.sum("roc").alias("roc"), F.sum("pr").alias("pr"), *totals
    )


def auc_binned(
    df: DataFrame,
    label: str = LABEL,
    score: str = "margin",
    by: Sequence[str] = (),
    num_bins: int = 1000,
    ranges: int | None = None,
) -> DataFrame:
    """``*by, auc_roc, auc_pr`` from the points of :func:`binned_curve`."""
    return _total_areas(binned_curve(df, label, score, by, num_bins, ranges), by)


def metrics_table(metrics: DataFrame, names: Sequence[str] = METRIC_NAMES, by: Sequence[str] = ()) -> DataFrame:
    """Long form ``*by, metric, value``: one row per named metric, as doubles."""
    pairs = F.array(
        *[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names]
    )
    return metrics.select(*by, F.inline(pairs))
