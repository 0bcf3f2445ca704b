"""Evaluation jobs over stored detector scores, one group per detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscan.functions.exprs import ratio
from riskscan.functions.schema import LABEL
from riskscan.operators import evaluation as E
from riskscan.operators import reports as R
from riskscan.operators.bootstrap import confidence_intervals
from riskscan.operators.calibration import calibrate
from riskscan.sources.tables import detector_scores
from riskscan.sources.workspace import stored

# Detector names of the two methods the comparison charts set side by side.
KMEANS_MODEL = "kmeans_k9_flag"
SVM_MODEL = "svm_l2_r001"

BY_MODEL = ("model",)


def unique_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored scores with resent copies collapsed (one row per score_id)."""
    return detector_scores(spark, tables_dir).dropDuplicates(["score_id"])


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``model, Class, prediction, count`` for every observed pair."""
    return E.confusion_matrix(unique_scores(spark, tables_dir), LABEL, "prediction", BY_MODEL)


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``model, TP, FP, TN, FN, actual_fraud`` for every detector."""
    return E.confusion_counts(unique_scores(spark, tables_dir), LABEL, "prediction", BY_MODEL)


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts plus accuracy, precision, recall and F1-score per detector."""
    counts = E.confusion_counts(unique_scores(spark, tables_dir), LABEL, "prediction", BY_MODEL)
    return E.classification_metrics(counts).drop("actual_fraud")


def auc_roc_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under each detector's ROC curve of the margin."""
    return E.auc_exact(unique_scores(spark, tables_dir), LABEL, "margin", BY_MODEL).select(
        "model", "auc_roc"
    )


def auc_pr_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under each detector's precision-recall curve of the margin."""
    return E.auc_exact(unique_scores(spark, tables_dir), LABEL, "margin", BY_MODEL).select(
        "model", "auc_pr"
    )


def auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC and PR areas from a curve thinned to about 1000 points."""
    return E.auc_binned(unique_scores(spark, tables_dir), LABEL, "margin", BY_MODEL, 1000)


def tune_score_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each detector's margin threshold with the highest F1-score, and its metrics there."""
    best = E.best_thresholds(unique_scores(spark, tables_dir), LABEL, "margin", BY_MODEL)
    tp, fp, fn = F.col("TP"), F.col("FP"), F.col("FN")
    return best.withColumns(
        {
            "Precision": ratio(tp, tp + fp),
            "Recall": ratio(tp, tp + fn),
            "F1_Score": ratio(2 * tp, 2 * tp + fp + fn),
        }
    )


def calibrate_detector_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of fraud behind each detector's margins: ``model, margin, n_rows, fraud, probability``."""
    return calibrate(unique_scores(spark, tables_dir), LABEL, "margin", "model")


def metric_confidence_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``model, metric, value, low, high``: each detector's metrics with 95 percent bootstrap intervals."""
    return confidence_intervals(unique_scores(spark, tables_dir), LABEL, "margin", "prediction", "model")


def _complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = unique_scores(spark, tables_dir)
    return scores.where(
        F.col(LABEL).isNotNull() & F.col("margin").isNotNull() & F.col("prediction").isNotNull()
    )


def evaluate_detector_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``model, metric, value``: eight quality metrics and both exact areas."""
    scored = stored(_complete(spark, tables_dir), "complete-scores")
    metrics = E.classification_metrics(E.confusion_counts(scored, LABEL, "prediction", BY_MODEL))
    areas = E.auc_exact(scored, LABEL, "margin", BY_MODEL).withColumnsRenamed(
        {"auc_roc": "AUC_ROC", "auc_pr": "AUC_PR"}
    )
    # One row per detector on each side: a small join.
    joined = metrics.join(areas, "model", "left").fillna(0.0, subset=["AUC_ROC", "AUC_PR"])
    return E.metrics_table(joined, E.METRIC_NAMES + E.AUC_NAMES, BY_MODEL)


def labelled_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts per detector with class names and separators."""
    confusion = E.confusion_matrix(unique_scores(spark, tables_dir), LABEL, "prediction", BY_MODEL)
    return R.labelled_confusion(confusion, LABEL, "prediction", BY_MODEL)


def _method_metrics(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    # The filter comes first, so other detectors' rows are never shuffled.
    chosen = detector_scores(spark, tables_dir).where(F.col("model").isin(KMEANS_MODEL, SVM_MODEL))
    scores = chosen.dropDuplicates(["score_id"])
    metrics = E.classification_metrics(E.confusion_counts(scores, LABEL, "prediction", BY_MODEL))
    long = E.metrics_table(metrics, E.METRIC_NAMES, BY_MODEL)
    return {
        "KMeans": long.where(F.col("model") == KMEANS_MODEL),
        "SVM": long.where(F.col("model") == SVM_MODEL),
    }


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``Metric, KMeans, SVM``: both methods' quality metrics, matched by name."""
    return R.compare_models(_method_metrics(spark, tables_dir))


def compare_models_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``Metric, Method, Value, display``: the comparison in long form."""
    wide = R.compare_models(_method_metrics(spark, tables_dir))
    return R.compare_models_long(wide, ["KMeans", "SVM"])


# -- Reference SQL (DuckDB) ------------------------------------------------------------

_UNIQUE = "u AS (SELECT DISTINCT score_id, model, Class, margin, prediction FROM detector_scores)"

CONFUSION_MATRIX_SQL = f"""WITH {_UNIQUE}
SELECT model, Class, prediction, count(*)::BIGINT AS count FROM u
WHERE Class IS NOT NULL AND prediction IS NOT NULL GROUP BY model, Class, prediction"""

_COUNTS = f"""WITH {_UNIQUE},
c AS (SELECT model,
             count_if(Class = 1 AND prediction = 1.0)::BIGINT AS TP,
             count_if(Class = 0 AND prediction = 1.0)::BIGINT AS FP,
             count_if(Class = 0 AND prediction = 0.0)::BIGINT AS TN,
             count_if(Class = 1 AND prediction = 0.0)::BIGINT AS FN
      FROM u GROUP BY model),
m AS (SELECT *,
             CASE WHEN TP + TN + FP + FN = 0 THEN 0.0 ELSE (TP + TN) / (TP + TN + FP + FN) END AS Accuracy,
             CASE WHEN TP + FP = 0 THEN 0.0 ELSE TP / (TP + FP) END AS Precision,
             CASE WHEN TP + FN = 0 THEN 0.0 ELSE TP / (TP + FN) END AS Recall
      FROM c),
q AS (SELECT *, CASE WHEN Precision + Recall = 0 THEN 0.0
                     ELSE 2 * (Precision * Recall) / (Precision + Recall) END AS F1_Score FROM m)"""

CONFUSION_COUNTS_SQL = f"{_COUNTS} SELECT model, TP, FP, TN, FN, TP + FN AS actual_fraud FROM c"

CLASSIFICATION_METRICS_SQL = (
    f"{_COUNTS} SELECT model, TP, FP, TN, FN, Accuracy, Precision, Recall, F1_Score FROM q"
)

_AREAS = f"""WITH {_UNIQUE},
p AS (SELECT model, margin, count_if(Class = 1) AS pos, count_if(Class = 0) AS neg
      FROM u WHERE Class IS NOT NULL AND margin IS NOT NULL GROUP BY model, margin),
c AS (SELECT model, pos, neg,
             sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N
      FROM p WINDOW w AS (PARTITION BY model ORDER BY margin DESC ROWS UNBOUNDED PRECEDING)),
t AS (SELECT model, P, N,
             (neg / N) * ((tp + (tp - pos)) / (2 * P)) AS roc_piece,
             (pos / P) * ((tp / (tp + fp)
                           + CASE WHEN tp - pos + fp - neg = 0 THEN tp / (tp + fp)
                                  ELSE (tp - pos) / (tp - pos + fp - neg) END) / 2) AS pr_piece
      FROM c),
a AS (SELECT model,
             CASE WHEN any_value(P) = 0 THEN 0.0 WHEN any_value(N) = 0 THEN 1.0 ELSE sum(roc_piece) END AS auc_roc,
             CASE WHEN any_value(P) = 0 THEN 0.0 WHEN any_value(N) = 0 THEN 1.0 ELSE sum(pr_piece) END AS auc_pr
      FROM t GROUP BY model)"""

AUC_ROC_EXACT_SQL = f"{_AREAS} SELECT model, auc_roc FROM a"
AUC_PR_EXACT_SQL = f"{_AREAS} SELECT model, auc_pr FROM a"

TUNE_SCORE_THRESHOLDS_SQL = f"""WITH {_UNIQUE},
r AS (SELECT model, margin, Class FROM u WHERE Class IS NOT NULL AND margin IS NOT NULL),
p AS (SELECT model, margin, count_if(Class = 1) AS pos, count_if(Class = 0) AS neg FROM r GROUP BY model, margin),
c AS (SELECT model, margin AS threshold,
             (coalesce(sum(pos) OVER w, 0))::BIGINT AS TP, (coalesce(sum(neg) OVER w, 0))::BIGINT AS FP,
             (sum(pos) OVER (PARTITION BY model))::BIGINT AS P, (sum(neg) OVER (PARTITION BY model))::BIGINT AS N
      FROM p WINDOW w AS (PARTITION BY model ORDER BY margin DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
f AS (SELECT model, threshold, TP, FP, N - FP AS TN, P - TP AS FN,
             CASE WHEN TP + FP = 0 THEN 0.0 ELSE TP / (TP + FP) END AS Precision,
             CASE WHEN P = 0 THEN 0.0 ELSE TP / P END AS Recall,
             CASE WHEN TP = 0 THEN 0.0 ELSE 2 * TP / (TP + FP + P) END AS F1_Score
      FROM c)
SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY model ORDER BY F1_Score DESC, threshold DESC) = 1"""

# The value that never falls with the margin and is nearest to the labels: over all stretches of
# margins around a row, the greatest of the least shares of fraud (its max-min formula).
CALIBRATE_DETECTOR_SCORES_SQL = f"""WITH {_UNIQUE},
p AS (SELECT model, margin, count(*)::BIGINT AS n, count_if(Class = 1)::BIGINT AS f FROM u
      WHERE Class IN (0, 1) AND margin IS NOT NULL AND margin::VARCHAR NOT ILIKE '%nan%' GROUP BY model, margin),
c AS (SELECT *, row_number() OVER w AS i, sum(n) OVER w AS cn, sum(f) OVER w AS cf FROM p
      WINDOW w AS (PARTITION BY model ORDER BY margin)),
s AS (SELECT a.model, a.i AS lo, b.i AS hi, (b.cf - a.cf + a.f) / (b.cn - a.cn + a.n) AS share
      FROM c a JOIN c b ON a.model = b.model AND a.i <= b.i),
m AS (SELECT model, lo, hi, min(share) OVER (PARTITION BY model, lo ORDER BY hi DESC) AS least FROM s),
g AS (SELECT model, hi AS i, lo, least, max(least) OVER (PARTITION BY model, hi ORDER BY lo) AS probability FROM m)
SELECT c.model, c.margin, c.n AS n_rows, c.f AS fraud, g.probability
FROM c JOIN g ON c.model = g.model AND c.i = g.i AND g.lo = c.i"""

LABELLED_CONFUSION_SQL = f"""WITH {_UNIQUE}
SELECT model,
       CASE WHEN Class = 1 THEN 'Fraud' WHEN Class = 0 THEN 'Normal' END AS Actual,
       CASE WHEN prediction = 1.0 THEN 'Fraud' WHEN prediction = 0.0 THEN 'Normal' END AS Predicted,
       count(*)::BIGINT AS count,
       format('{{:,}}', count(*)::BIGINT) AS display
FROM u WHERE Class IS NOT NULL AND prediction IS NOT NULL GROUP BY model, Class, prediction"""

COMPARE_MODELS_SQL = f"""{_COUNTS},
l AS (UNPIVOT (SELECT model, Accuracy, Precision, Recall, F1_Score FROM q)
      ON Accuracy, Precision, Recall, F1_Score INTO NAME Metric VALUE v)
SELECT k.Metric, k.v AS KMeans, s.v AS SVM
FROM l k JOIN l s ON k.Metric = s.Metric
WHERE k.model = '{KMEANS_MODEL}' AND s.model = '{SVM_MODEL}'"""
