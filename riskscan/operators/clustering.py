"""Clustering detector: k-means on scaled features, scored by fraud separation.

Rows are assigned to the nearest centre (squared Euclidean distance, ties to
the lower id) on Arrow batches with numpy, whatever the number of centres: as
generated code, the distances would outgrow what the JVM compiles. Centres are
model parameters, small vectors that are brought to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskscan.functions.schema import LABEL
from riskscan.operators import kmeans

Centers = list[tuple[int, list[float]]]

ROWS_AT_ONCE = 2048


def load_centers(centroids: DataFrame, k: int | None = None) -> dict[int, tuple[int, Centers]]:
    """Stored models as ``{model_id: (k, [(cluster, center), ...])}``.

    ``k`` keeps only the models with that many clusters. The table holds
    model parameters: one small row per centre.
    """
    sel = centroids.select("model_id", "k", "cluster", "center")
    if k is not None:
        sel = sel.where(F.col("k") == F.lit(k))
    rows = sel.orderBy("model_id", "cluster").collect()
    models: dict[int, tuple[int, Centers]] = {}
    for r in rows:
        mk, cs = models.setdefault(int(r["model_id"]), (int(r["k"]), []))
        cs.append((int(r["cluster"]), [float(v) for v in r["center"]]))
    return models


def model_for_k(centroids: DataFrame, k: int) -> Centers:
    """The centres of the stored model with ``k`` clusters (lowest model id)."""
    models = load_centers(centroids, k)
    if not models:
        raise ValueError(f"no stored model with k = {k}")
    return models[min(models)][1]


def assign_clusters(
    df: DataFrame, centers: Centers, vector: str = "scaled", out: str = "cluster"
) -> DataFrame:
    """Adds ``out``: the id of the nearest centre to the ``vector`` array."""
    if not centers:
        return df.withColumn(out, F.lit(None).cast("int"))
    return df.withColumn(out, _nearest_in_batches({0: centers})(F.col(vector))[0])


def _nearest_in_batches(models: Mapping[int, Centers]):
    """A vectorised UDF: for each row, the nearest centre id under every model.

    Distances are summed feature by feature in order; ``argmin`` keeps the first (lowest) id on ties.
    Few rows at a time are compared with all centres, so that the distances stay in the processor's cache.
    """
    ordered = [
        (np.array([c for _, c in sorted(cs)], dtype="float64"), np.array([i for i, _ in sorted(cs)]))
        for _, cs in sorted(models.items())
    ]

    @F.pandas_udf("array<int>")
    def nearest(vectors: pd.Series) -> pd.Series:
        out = np.empty((len(vectors), len(ordered)), dtype="int32")
        for at in range(0, len(vectors), ROWS_AT_ONCE):
            x = np.vstack(vectors.iloc[at : at + ROWS_AT_ONCE].to_numpy()).T.copy()
            for m, (centers, ids) in enumerate(ordered):
                d = np.zeros((centers.shape[0], x.shape[1]))
                for j in range(centers.shape[1]):
                    diff = x[j] - centers[:, j, None]
                    diff *= diff
                    d += diff
                out[at : at + ROWS_AT_ONCE, m] = ids[np.argmin(d, axis=0)]
        return pd.Series(list(out))

    return nearest


def assign_all(df: DataFrame, models: Mapping[int, Centers], vector: str = "scaled") -> DataFrame:
    """Adds ``_clusters``: an array of ``(model_id, cluster)``, one per model."""
    ordered = sorted(models.items())
    ids = F.array(*[F.lit(int(mid)) for mid, _ in ordered])
    clusters = _nearest_in_batches(models)(F.col(vector))
    return df.withColumn(
        "_clusters", F.arrays_zip(ids.alias("model_id"), clusters.alias("cluster"))
    )


def assign_many(
    df: DataFrame,
    models: Mapping[int, Centers],
    vector: str = "scaled",
    keep: Sequence[str] = (LABEL,),
) -> DataFrame:
    """Assigns every row under every model in one pass.

    Returns ``model_id, cluster, *keep``: one row per (row, model), made by
    exploding an array inside the scan stage, so a later grouping by
    ``(model_id, cluster)`` combines map-side before any shuffle.

    """
    # To skip rows with an empty array, ``inline`` would have Python find all clusters twice.
    explode = F.inline_outer if models else F.inline
    return assign_all(df, models, vector).select(*keep, explode("_clusters"))


def cluster_fraud_rate(
    assigned: DataFrame, cluster: str = "cluster", label: str = LABEL, by: Sequence[str] = ()
) -> DataFrame:
    """``*by, cluster, fraud, total, fraud_rate`` with the rate in [0, 1]."""
    return (
        assigned.groupBy(*by, cluster)
        .agg(
            F.count_if(F.col(label) == 1).alias("fraud"),
            F.count(F.lit(1)).alias("total"),
        )
        .withColumn("fraud_rate", F.col("fraud") / F.col("total"))
    )


def fraud_rate_variance(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sample variance of the clusters' fraud rates, each cluster weighing the same.

    NULL when fewer than two clusters are non-empty. It scores how well a
    clustering separates fraud using the label; it is not a silhouette.
    """
    return rates.groupBy(*by).agg(F.var_samp("fraud_rate").alias("fraud_rate_variance"))


def select_k(sweep: DataFrame) -> DataFrame:
    """The row with the highest variance; the smallest k wins ties, NULL ranks last."""
    return sweep.orderBy(F.desc_nulls_last("fraud_rate_variance"), F.asc("k")).limit(1)


def cluster_class_counts(
    assigned: DataFrame, cluster: str = "cluster", label: str = LABEL
) -> DataFrame:
    """``cluster, label, count``: one row per observed pair."""
    return assigned.groupBy(cluster, label).agg(F.count(F.lit(1)).alias("count"))


def cluster_class_pivot(
    assigned: DataFrame, cluster: str = "cluster", label: str = LABEL
) -> DataFrame:
    """``cluster, normal, fraud``: both columns exist and are 0 when absent.

    Written as two conditional counts rather than a pivot, so it needs no
    job to discover the label values and never loses a column.
    """
    return assigned.groupBy(cluster).agg(
        F.count_if(F.col(label) == 0).alias("normal"),
        F.count_if(F.col(label) == 1).alias("fraud"),
    )


def cluster_profile(
    assigned: DataFrame, cluster: str = "cluster", label: str = LABEL
) -> DataFrame:
    """``cluster, normal, fraud, total, fraud_rate_pct``, riskiest first.

    Ties in the rate are ordered by cluster id.
    """
    return (
        cluster_class_pivot(assigned, cluster, label)
        .withColumn("total", F.col("normal") + F.col("fraud"))
        .withColumn("fraud_rate_pct", F.lit(100) * F.col("fraud") / F.col("total"))
        .orderBy(F.desc("fraud_rate_pct"), F.asc(cluster))
    )


def high_risk_clusters(profile: DataFrame, threshold_pct: float = 40.0) -> DataFrame:
    """Clusters whose fraud percentage is strictly above ``threshold_pct``."""
    return profile.where(F.col("fraud_rate_pct") > F.lit(float(threshold_pct)))


def flag_transactions(
    assigned: DataFrame,
    high_risk: DataFrame,
    cluster: str = "cluster",
    out: str = "predicted_fraud",
) -> DataFrame:
    """Adds ``out`` = 1 for rows in a high-risk cluster, else 0.

    Only the ids of ``high_risk`` are used, at most one per cluster of the model.
    So they can be broadcast, and the big side is never shuffled.
    """
    hot = F.broadcast(high_risk.select(F.col(cluster).alias("_hot")).distinct())
    return (
        assigned.join(hot, F.col(cluster) == F.col("_hot"), "left")
        .withColumn(out, F.when(F.col("_hot").isNotNull(), F.lit(1)).otherwise(F.lit(0)))
        .drop("_hot")
    )


# -- Fitting ---------------------------------------------------------------------------


def as_ml_vectors(df: DataFrame, vector: str) -> tuple[DataFrame, str]:
    """``df`` with ``vector`` as an MLlib vector column, and that column's name.

    An array column is converted by a projection; a vector column is used
    as it is, so a persisted vector frame is not cached a second time.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.sql.types import ArrayType

    if isinstance(df.schema[vector].dataType, ArrayType):
        return df.select(array_to_vector(F.col(vector)).alias("_features")), "_features"
    return df, vector


def fit_kmeans(
    vectors: DataFrame,
    k: int,
    seed: int = 1,
    max_iter: int = 200,
    init_steps: int = 2,
    tol: float = 1e-4,
    vector: str = "scaled",
) -> Centers:
    """Euclidean k-means (MLlib, k-means|| start) on an array column.

    Returns the fitted centres as ``[(cluster, center), ...]``. With fewer
    distinct rows than ``k`` there are fewer centres. ``init_steps=2`` is
    MLlib's default; each extra step is one more pass over the data.
    """
    from pyspark.ml.clustering import KMeans

    data, col = as_ml_vectors(vectors, vector)
    model = KMeans(
        k=k,
        seed=seed,
        maxIter=max_iter,
        initSteps=init_steps,
        tol=tol,
        featuresCol=col,
        predictionCol="_prediction",
    ).fit(data)
    return [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]


def fit_many(
    vectors: DataFrame,
    ks: Sequence[int],
    seed: int = 1,
    max_iter: int = 20,
    init_steps: int = 2,
    tol: float = 1e-4,
    vector: str = "scaled",
) -> dict[int, Centers]:
    """Euclidean k-means on an array column for every k in ``ks``, in the same passes over the data.

    The centres for a k don't depend on the others, so fitting it alone, for more rounds, goes on from here.
    """
    found = kmeans.fit_all(vectors.select(vector), ks, seed, max_iter, init_steps, tol)
    return {k: list(enumerate(centers.tolist())) for k, centers in found.items()}


def cluster_sizes(assigned: DataFrame, centers: Centers, cluster: str = "cluster") -> DataFrame:
    """``cluster, center, size`` for the centres that received rows."""
    spark = assigned.sparkSession
    cdf = spark.createDataFrame(
        [(cid, vals) for cid, vals in centers], "cluster int, center array<double>"
    )
    sizes = assigned.groupBy(cluster).agg(F.count(F.lit(1)).alias("size"))
    return F.broadcast(cdf).join(sizes, cluster, "inner").select("cluster", "center", "size")


def sweep_k(
    vectors: DataFrame,
    ks: Sequence[int] = range(2, 16),
    seed: int = 1,
    max_iter: int = 20,
    init_steps: int = 2,
    label: str = LABEL,
    vector: str = "scaled",
) -> tuple[DataFrame, dict[int, Centers]]:
    """Fits one clustering per k and scores each by its fraud-rate variance.

    Every round of k-means is one pass over the data for all k. All fitted models are
    then applied in a single pass and scored by one grouping on ``(k, cluster)``.
    Returns ``(k, fraud_rate_variance)`` and the centres.
    """
    fitted = fit_many(vectors, ks, seed, max_iter, init_steps, vector=vector)
    scores = score_models(vectors, fitted, label, vector).collect()
    spark = vectors.sparkSession
    sweep = spark.createDataFrame(
        [(int(r["model_id"]), r["fraud_rate_variance"]) for r in scores],
        "k int, fraud_rate_variance double",
    ).orderBy("k")
    return sweep, fitted


def score_models(
    rows: DataFrame,
    models: Mapping[int, Centers],
    label: str = LABEL,
    vector: str = "scaled",
) -> DataFrame:
    """``model_id, fraud_rate_variance`` for every model, from one pass."""
    assigned = assign_many(rows, models, vector, keep=(label,))
    rates = cluster_fraud_rate(assigned, "cluster", label, by=("model_id",))
    return fraud_rate_variance(rates, by=("model_id",))


def rank_clusters(profile: DataFrame, by: str, cluster: str = "cluster") -> DataFrame:
    """Adds ``rank`` (1, 2, ...) by ``by`` descending, cluster id on ties.

    The window has no partition key; it only ever sees one row per cluster.
    """
    w = Window.orderBy(F.desc(by), F.asc(cluster))
    return profile.withColumn("rank", F.row_number().over(w))
