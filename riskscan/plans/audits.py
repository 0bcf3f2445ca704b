"""Where the stored detectors do well or badly: by merchant and by lateness.

Both jobs score every usable transaction once with the stored nine-cluster
model and the first stored linear model. Groups are combined before the
shuffle, so a merchant with a large share of all rows costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscan.functions.exprs import all_present, ratio
from riskscan.functions.schema import FEATURES, KEY, LABEL
from riskscan.operators import clustering as C
from riskscan.operators import svm as S
from riskscan.operators.features import fit_scaler, scale_features
from riskscan.plans.clustering import ASSIGNED_SQL, STORED_K
from riskscan.sources.tables import card_txns, kmeans_centroids, svm_models
from riskscan.sources.workspace import stored

# ``Time`` counts seconds from here.
FIRST_DAY = "2026-03-02"
LATE_SECONDS = 3600


def scored_txns(spark: SparkSession, tables_dir: str, keep: list[str]) -> DataFrame:
    """One row per transaction: ``keep, Class, margin, svm_flag, kmeans_flag``.

    The last three are NULL for transactions without a label or a feature.
    """
    usable = F.col(LABEL).isNotNull() & all_present(FEATURES)
    columns = dict.fromkeys([KEY, LABEL, *keep, *FEATURES])
    txns = stored(card_txns(spark, tables_dir).select(*columns).dropDuplicates([KEY]), "unique-txns")
    rows = txns.where(usable)
    centers = C.model_for_k(kmeans_centroids(spark, tables_dir), STORED_K)
    model = S.first_linear_model(svm_models(spark, tables_dir))
    vectors = scale_features(rows, fit_scaler(rows), keep=(*keep, LABEL))
    scored = stored(S.score_svm(C.assign_clusters(vectors, centers), model, out="svm_flag").drop("scaled"), "scores")
    hot = C.high_risk_clusters(C.cluster_profile(scored))
    flagged = C.flag_transactions(scored, hot, out="kmeans_flag").drop("cluster")
    return flagged.unionByName(txns.where(~usable).select(*keep, LABEL), allowMissingColumns=True)


def merchant_fraud_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud share of every merchant, and how much of its fraud each detector catches.

    Merchants without a labelled transaction are left out; transactions without a
    merchant form a group of their own.
    """
    fraud = F.col(LABEL) == 1
    counts = (
        scored_txns(spark, tables_dir, ["merchant_id"])
        .where(F.col(LABEL).isNotNull())
        .groupBy("merchant_id")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(fraud).alias("fraud"),
            F.count_if(fraud & F.col("margin").isNotNull()).alias("scored_fraud"),
            F.count_if(fraud & (F.col("kmeans_flag") == 1)).alias("kmeans_hits"),
            F.count_if(fraud & (F.col("svm_flag") == 1)).alias("svm_hits"),
        )
    )
    return counts.select(
        "merchant_id",
        "total",
        "fraud",
        (F.lit(100) * F.col("fraud") / F.col("total")).alias("fraud_rate_pct"),
        "scored_fraud",
        ratio(F.col("kmeans_hits"), F.col("scored_fraud")).alias("kmeans_recall"),
        ratio(F.col("svm_hits"), F.col("scored_fraud")).alias("svm_recall"),
    )


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per day that arrive over an hour late, or in time, and their scores.

    The shares and the mean margin are over the usable transactions, and NULL without any.
    """
    start = F.unix_seconds(F.to_timestamp(F.lit(f"{FIRST_DAY} 00:00:00+00:00")))
    delay = (F.unix_micros("ingested_at") - start * 1_000_000) / F.lit(1e6) - F.col("Time")
    day = F.date_add(F.lit(FIRST_DAY).cast("date"), F.floor(F.col("Time") / 86400).cast("int"))
    usable = F.col("margin").isNotNull()

    def share(condition):
        return (F.lit(100.0) * F.avg(F.when(usable, condition.cast("int")))).alias

    return (
        scored_txns(spark, tables_dir, ["Time", "ingested_at"])
        .groupBy(day.alias("day"), (delay > LATE_SECONDS).alias("late"))
        .agg(
            F.count(F.lit(1)).alias("txns"),
            F.count("margin").alias("scored"),
            share(F.col(LABEL) == 1)("fraud_pct"),
            share(F.col("kmeans_flag") == 1)("kmeans_flagged_pct"),
            share(F.col("svm_flag") == 1)("svm_flagged_pct"),
            F.avg("margin").alias("mean_margin"),
        )
    )


# -- Reference SQL (DuckDB) ------------------------------------------------------------

_SCORED_SQL = f"""{ASSIGNED_SQL},
hot AS (SELECT cluster FROM k9 GROUP BY cluster HAVING 100 * count_if(Class = 1) / count(*) > 40.0),
linear AS (SELECT * FROM svm_models ORDER BY model_id LIMIT 1),
margins AS (SELECT txn_id, threshold,
                   list_reduce(list_transform(range(1, 31), lambda i: x[i] * weights[i]), lambda a, b: a + b, 0.0)
                     + intercept AS margin
            FROM scaled, linear),
flags AS (SELECT txn_id, margin, (margin > threshold)::INT AS svm_flag,
                 (cluster IN (SELECT cluster FROM hot))::INT AS kmeans_flag
          FROM margins JOIN k9 USING (txn_id)),
txns AS (SELECT * FROM (SELECT DISTINCT txn_id, merchant_id, Time, ingested_at, Class FROM card_txns)
         LEFT JOIN flags USING (txn_id))"""

MERCHANT_FRAUD_PROFILE_SQL = f"""{_SCORED_SQL},
c AS (SELECT merchant_id, count(*)::BIGINT AS total, count_if(Class = 1)::BIGINT AS fraud,
             count_if(Class = 1 AND margin IS NOT NULL)::BIGINT AS scored_fraud,
             count_if(Class = 1 AND kmeans_flag = 1) AS k, count_if(Class = 1 AND svm_flag = 1) AS s
      FROM txns WHERE Class IS NOT NULL GROUP BY merchant_id)
SELECT merchant_id, total, fraud, 100 * fraud / total AS fraud_rate_pct, scored_fraud,
       CASE WHEN scored_fraud = 0 THEN 0.0 ELSE k / scored_fraud END AS kmeans_recall,
       CASE WHEN scored_fraud = 0 THEN 0.0 ELSE s / scored_fraud END AS svm_recall
FROM c"""

LATE_ARRIVAL_REPORT_SQL = f"""{_SCORED_SQL}
SELECT DATE '{FIRST_DAY}' + floor(Time / 86400)::INT AS day,
       epoch(ingested_at) - epoch(TIMESTAMPTZ '{FIRST_DAY} 00:00:00+00') - Time > {LATE_SECONDS} AS late,
       count(*)::BIGINT AS txns, count(margin)::BIGINT AS scored,
       100.0 * avg(CASE WHEN margin IS NOT NULL THEN (Class = 1)::INT END) AS fraud_pct,
       100.0 * avg(kmeans_flag) AS kmeans_flagged_pct, 100.0 * avg(svm_flag) AS svm_flagged_pct,
       avg(margin) AS mean_margin
FROM txns GROUP BY ALL"""
