"""Jobs around the detectors: further features, training samples, drift, and anomalies without labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscan.functions.exprs import present
from riskscan.functions.schema import FEATURES, KEY, LABEL
from riskscan.operators import features as FT
from riskscan.operators.drift import feature_drift as drift
from riskscan.operators.history import merchant_history
from riskscan.operators.isolation import isolation_scores
from riskscan.operators.sampling import balanced_sample
from riskscan.plans.prepare import FEATURE_ROWS_SQL, sql_is_number
from riskscan.sources.tables import card_txns
from riskscan.sources.workspace import stored

DAY = 86_400


def merchant_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, pace and usual amount of the merchant before each transaction arrived."""
    return merchant_history(card_txns(spark, tables_dir))


def balanced_training_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``txn_id, Class, features``: as many normal as fraudulent rows of the train split."""
    rows = FT.feature_rows(card_txns(spark, tables_dir)).where(FT.split_unit(1) < 0.8)
    return balanced_sample(stored(FT.assemble_features(rows).select(KEY, LABEL, "features"), "train-rows"))


def isolation_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``txn_id, Class, anomaly_score``: how easily each transaction is isolated; labels play no part."""
    return isolation_scores(stored(FT.feature_rows(card_txns(spark, tables_dir), label=None, extra=(LABEL,)), "feature-rows"))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature's distribution on a day is from that of all earlier days."""
    values = [c for c in FEATURES if c != "Time"]
    rows = card_txns(spark, tables_dir).where(present("Time")).select(KEY, F.floor(F.col("Time") / DAY).alias("day"), *values)
    return drift(rows.dropDuplicates([KEY]), values)


# -- Reference SQL (DuckDB) ------------------------------------------------------------

MERCHANT_HISTORY_FEATURES_SQL = f"""WITH u AS (
  SELECT DISTINCT txn_id, merchant_id, epoch_us(ingested_at) AS t, CASE WHEN {sql_is_number("Amount")} THEN Amount END AS a FROM card_txns),
h AS (SELECT txn_id, merchant_id, t, count(*) OVER earlier AS n, count(*) OVER recent AS r, avg(a) OVER earlier AS m, max(t) OVER earlier AS last
      FROM u WHERE merchant_id IS NOT NULL
      WINDOW earlier AS (PARTITION BY merchant_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             recent AS (PARTITION BY merchant_id ORDER BY t RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING))
SELECT txn_id, merchant_id, n AS prior_txns, r AS prior_hour_txns, m AS prior_mean_amount, (t - last) / 1e6 AS seconds_since_prior FROM h
UNION ALL SELECT txn_id, NULL, NULL, NULL, NULL, NULL FROM u WHERE merchant_id IS NULL"""

BALANCED_TRAINING_SAMPLE_SQL = f"""WITH {FEATURE_ROWS_SQL},
t AS (SELECT *, md5('sample:1:' || txn_id) AS lot FROM feature_rows
      WHERE Class IN (0, 1) AND ('0x' || md5('split:1:' || txn_id)[1:8])::BIGINT / 4294967296 < 0.8),
m AS (SELECT least(count_if(Class = 0), count_if(Class = 1)) AS m FROM t)
SELECT txn_id, Class, [{", ".join(FEATURES)}] AS features FROM t, m
QUALIFY row_number() OVER (PARTITION BY Class ORDER BY lot) <= m.m"""
