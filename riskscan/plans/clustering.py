"""Clustering jobs: stored and fitted k-means models applied to the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscan.functions.schema import FEATURES, KEY, LABEL
from riskscan.operators import clustering as C
from riskscan.plans.prepare import PREPARED_SQL, prepare
from riskscan.sources.tables import kmeans_centroids
from riskscan.sources.workspace import stored

STORED_K = 9


def _assigned_stored(spark: SparkSession, tables_dir: str, k: int = STORED_K) -> tuple[DataFrame, int]:
    """Scaled feature rows with the nearest centre of the stored k-cluster model."""
    prep = prepare(spark, tables_dir)
    centers = C.model_for_k(kmeans_centroids(spark, tables_dir), k)
    assigned = C.assign_clusters(prep.scaled, centers).select(KEY, LABEL, "cluster")
    return assigned, len(centers)


def assign_clusters_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``txn_id, Class, cluster`` under the stored nine-cluster model."""
    assigned, _ = _assigned_stored(spark, tables_dir)
    return assigned.select(KEY, LABEL, "cluster")


def cluster_fraud_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``cluster, fraud, total, fraud_rate`` of the stored nine-cluster model."""
    assigned, _ = _assigned_stored(spark, tables_dir)
    return C.cluster_fraud_rate(assigned)


def fraud_rate_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the stored nine-cluster model separates fraud."""
    assigned, _ = _assigned_stored(spark, tables_dir)
    return C.fraud_rate_variance(C.cluster_fraud_rate(assigned))


def cluster_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``cluster, Class, count`` under the stored nine-cluster model."""
    assigned, _ = _assigned_stored(spark, tables_dir)
    return C.cluster_class_counts(assigned)


def cluster_class_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``cluster, normal, fraud`` under the stored nine-cluster model."""
    assigned, _ = _assigned_stored(spark, tables_dir)
    return C.cluster_class_pivot(assigned)


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``cluster, normal, fraud, total, fraud_rate_pct``, riskiest first."""
    assigned, _ = _assigned_stored(spark, tables_dir)
    return C.cluster_profile(assigned)


def high_risk_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of the stored nine-cluster model with more than 40% fraud."""
    assigned, _ = _assigned_stored(spark, tables_dir)
    return C.high_risk_clusters(C.cluster_profile(assigned))


def flag_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``txn_id, Class, cluster, predicted_fraud`` under the stored model."""
    assigned = stored(_assigned_stored(spark, tables_dir)[0], "assigned")
    hot = C.high_risk_clusters(C.cluster_profile(assigned))
    return C.flag_transactions(assigned, hot).select(KEY, LABEL, "cluster", "predicted_fraud")


def sweep_k_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``k, model_id, fraud_rate_variance`` for every stored model, in one pass."""
    prep = prepare(spark, tables_dir)
    models = C.load_centers(kmeans_centroids(spark, tables_dir))
    scores = C.score_models(
        prep.scaled, {m: cs for m, (_, cs) in models.items()}
    )
    ks = spark.createDataFrame([(m, k) for m, (k, _) in models.items()], "model_id long, k int")
    return F.broadcast(ks).join(scores, "model_id").select("k", "model_id", "fraud_rate_variance")


def select_k_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k whose stored model separates fraud best; smallest k on ties."""
    return C.select_k(sweep_k_fixed(spark, tables_dir)).select("k", "fraud_rate_variance")


def sweep_k(spark: SparkSession, tables_dir: str, ks=range(2, 16), init_steps: int = 2) -> DataFrame:
    """Fits k-means for k = 2..15 (20 rounds, seed 1) and scores each k."""
    prep = prepare(spark, tables_dir)
    sweep, _ = C.sweep_k(prep.scaled, ks, seed=1, max_iter=20, init_steps=init_steps)
    return sweep


def _fit_and_assign(spark: SparkSession, tables_dir: str, k: int = 9, init_steps: int = 2):
    prep = prepare(spark, tables_dir)
    centers = C.fit_kmeans(prep.scaled, k, seed=1, max_iter=200, init_steps=init_steps)
    assigned = C.assign_clusters(prep.scaled, centers).select(KEY, LABEL, "cluster")
    return assigned, centers


def fit_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``cluster, center, size`` of a nine-cluster k-means of all scaled rows."""
    assigned, centers = _fit_and_assign(spark, tables_dir)
    return C.cluster_sizes(assigned, centers)


def fraud_cluster_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which clusters concentrate the fraud: a fitted nine-cluster profile."""
    assigned, _ = _fit_and_assign(spark, tables_dir)
    return C.cluster_profile(assigned)


# -- Reference SQL (DuckDB) ------------------------------------------------------------

_DIST = " + ".join(f"(x[{i + 1}] - center[{i + 1}]) ^ 2" for i in range(len(FEATURES)))

# Rows of the scaled feature table joined to every centre of the stored
# models, with the squared distance; the nearest wins, ties to the lower id.
ASSIGNED_SQL = f"""{PREPARED_SQL},
dist AS (SELECT s.txn_id, s.Class, m.model_id, m.k, m.cluster, {_DIST} AS d
         FROM scaled s, kmeans_centroids m),
assigned AS (SELECT txn_id, Class, model_id, any_value(k) AS k,
                    arg_min(cluster, (d, cluster)) AS cluster
             FROM dist GROUP BY txn_id, Class, model_id),
k9 AS (SELECT txn_id, Class, cluster FROM assigned
       WHERE model_id = (SELECT min(model_id) FROM kmeans_centroids WHERE k = 9))"""

ASSIGN_CLUSTERS_FIXED_SQL = f"{ASSIGNED_SQL} SELECT txn_id, Class, cluster FROM k9"

CLUSTER_FRAUD_RATE_SQL = f"""{ASSIGNED_SQL}
SELECT cluster, count_if(Class = 1)::BIGINT AS fraud, count(*)::BIGINT AS total,
       count_if(Class = 1) / count(*) AS fraud_rate
FROM k9 GROUP BY cluster"""

FRAUD_RATE_VARIANCE_SQL = f"""{ASSIGNED_SQL}
SELECT var_samp(rate) AS fraud_rate_variance
FROM (SELECT count_if(Class = 1) / count(*) AS rate FROM k9 GROUP BY cluster)"""

CLUSTER_CLASS_COUNTS_SQL = f"""{ASSIGNED_SQL}
SELECT cluster, Class, count(*)::BIGINT AS count FROM k9 GROUP BY cluster, Class"""

CLUSTER_CLASS_PIVOT_SQL = f"""{ASSIGNED_SQL}
SELECT cluster, count_if(Class = 0)::BIGINT AS normal, count_if(Class = 1)::BIGINT AS fraud
FROM k9 GROUP BY cluster"""

CLUSTER_PROFILE_SQL = f"""{ASSIGNED_SQL}
SELECT cluster, normal, fraud, normal + fraud AS total, 100 * fraud / (normal + fraud) AS fraud_rate_pct
FROM (SELECT cluster, count_if(Class = 0)::BIGINT AS normal, count_if(Class = 1)::BIGINT AS fraud
      FROM k9 GROUP BY cluster)"""

HIGH_RISK_CLUSTERS_SQL = f"SELECT * FROM ({CLUSTER_PROFILE_SQL}) WHERE fraud_rate_pct > 40.0"

FLAG_TRANSACTIONS_SQL = f"""{ASSIGNED_SQL},
hot AS (SELECT cluster FROM k9 GROUP BY cluster HAVING 100 * count_if(Class = 1) / count(*) > 40.0)
SELECT txn_id, Class, cluster,
       CASE WHEN cluster IN (SELECT cluster FROM hot) THEN 1 ELSE 0 END AS predicted_fraud
FROM k9"""

SWEEP_K_FIXED_SQL = f"""{ASSIGNED_SQL},
rates AS (SELECT model_id, any_value(k) AS k, cluster, count_if(Class = 1) / count(*) AS rate
          FROM assigned GROUP BY model_id, cluster)
SELECT k, model_id, var_samp(rate) AS fraud_rate_variance FROM rates GROUP BY model_id, k"""

SELECT_K_FIXED_SQL = f"""
SELECT k, fraud_rate_variance FROM ({SWEEP_K_FIXED_SQL})
ORDER BY fraud_rate_variance DESC NULLS LAST, k LIMIT 1"""
