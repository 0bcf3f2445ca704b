"""Gradient-boosted decision trees as a fraud detector, by MLlib."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscan.functions.schema import FEATURES, LABEL


def boosted_probabilities(
    train: DataFrame,
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    rounds: int = 30,
    depth: int = 5,
    seed: int = 1,
    out: str = "probability",
) -> DataFrame:
    """``rows`` plus ``out``, the probability of class 1 by trees fitted to ``train``.

    Features are used as they are, since trees don't depend on their scale. Where all
    train rows have one class, every row gets that class; without train rows, class 0.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector, vector_to_array

    vector = array_to_vector(F.array(*[F.col(c).cast("double") for c in features]))
    known = train.select(F.col(label).cast("double").alias("_label"), vector.alias("_features"))
    least, most = known.agg(F.min("_label"), F.max("_label")).first()
    if least == most:
        return rows.withColumn(out, F.lit(least or 0.0))
    trees = GBTClassifier(
        featuresCol="_features",
        labelCol="_label",
        predictionCol="_prediction",
        maxIter=rounds,
        maxDepth=depth,
        stepSize=0.2,
        maxBins=64,
        seed=seed,
    )
    trees = trees.setProbabilityCol("_probability").setRawPredictionCol("_raw").fit(known)
    scored = trees.transform(rows.withColumn("_features", vector))
    return scored.withColumn(out, vector_to_array("_probability")[1]).select(*rows.columns, out)
