"""Shared first steps of every detector job.

Read the feed, keep one usable row per transaction, write those rows once,
then learn the feature scale and build the scaled vectors from that copy: the
feed is shuffled at full width a single time, however often a job reads its
rows. Only the 30 standard deviations come back to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscan.functions.schema import FEATURES, KEY, LABEL
from riskscan.operators.features import (
    FeatureScale,
    feature_rows,
    fit_scaler,
    keyed_split,
    scale_features,
)
from riskscan.operators.profiling import numeric_columns
from riskscan.sources.tables import card_txns
from riskscan.sources.workspace import stored


@dataclass
class Prepared:
    rows: DataFrame  # txn_id, Class, 30 raw features; one row per key
    scale: FeatureScale
    scaled: DataFrame  # txn_id, Class, scaled array<double>; one row per key


def learn_scale(spark: SparkSession, tables_dir: str) -> FeatureScale:
    """The feature scale alone, for jobs that don't read the rows again."""
    return fit_scaler(feature_rows(card_txns(spark, tables_dir)))


def prepare(spark: SparkSession, tables_dir: str) -> Prepared:
    """Feature rows of ``card_txns``, their scale and their scaled vectors."""
    rows = stored(feature_rows(card_txns(spark, tables_dir)), "feature-rows")
    scale = fit_scaler(rows)
    return Prepared(rows, scale, scale_features(rows, scale))


def feature_names(table: DataFrame, label: str, key: str | None) -> list[str]:
    """Every numeric column of a table but its label and key."""
    return [c for c in numeric_columns(table) if c not in (label, key)]


def split_vectors(
    table: DataFrame,
    label: str = LABEL,
    features: Sequence[str] | None = None,
    key: str | None = None,
    keep: Sequence[str] | None = None,
    scale_on: str = "all",
    seed: int = 1,
) -> tuple[DataFrame, DataFrame, FeatureScale]:
    """Scaled train and holdout rows of an 80/20 split of any labelled table.

    ``features`` defaults to :func:`feature_names`, ``keep`` to key, label and
    features. With a key, repeated keys count once and a hash of the key decides
    the side; otherwise all rows count and each is drawn on its own. Rows are
    written with their side, so it stays the same.

    ``scale_on="all"`` learns the scale from every feature row; ``"train"``
    learns it from the train rows only, so nothing of the holdout leaks in.
    """
    names = list(features) if features is not None else feature_names(table, label, key)
    rows = feature_rows(table, names, label, key)
    keep = [c for c in table.columns if c in rows.columns] if keep is None else keep
    if key:
        rows = keyed_split(rows, 0.2, seed, key)
    else:
        rows = rows.withColumn("split", F.when(F.rand(seed) < 0.2, "test").otherwise("train"))
    rows = stored(rows, "feature-rows")
    scale = fit_scaler(rows.where(F.col("split") == "train") if scale_on == "train" else rows, names)
    scaled = scale_features(rows, scale, keep=(*keep, "split"))
    train = scaled.where(F.col("split") == "train").drop("split")
    test = scaled.where(F.col("split") == "test").drop("split")
    return train, test, scale


def prepare_split(
    spark: SparkSession, tables_dir: str, scale_on: str = "all", seed: int = 1
) -> tuple[DataFrame, DataFrame, FeatureScale]:
    """Scaled train and holdout rows of the keyed split of ``card_txns``."""
    feed = card_txns(spark, tables_dir)
    return split_vectors(feed, LABEL, FEATURES, KEY, (KEY, LABEL), scale_on, seed)


def sql_is_number(col: str) -> str:
    """DuckDB test that a double cell is neither NULL nor NaN.

    The text form is compared because DuckDB may answer ``isnan`` from
    Parquet statistics, which leave NaN out.
    """
    return f"({col} IS NOT NULL AND {col}::VARCHAR NOT ILIKE '%nan%')"


# DuckDB text of the feature rows, shared by the reference SQL of the jobs:
# one row per txn_id whose label and 30 features are all numbers, and each
# feature's sample standard deviation over them.
FEATURE_ROWS_SQL = (
    "feature_rows AS (SELECT DISTINCT txn_id, Class, "
    + ", ".join(FEATURES)
    + " FROM card_txns WHERE Class IS NOT NULL AND "
    + " AND ".join(sql_is_number(c) for c in FEATURES)
    + ")"
)
FEATURE_STDDEV_SQL = (
    "sd AS (SELECT "
    + ", ".join(f"stddev_samp({c}) AS {c}" for c in FEATURES)
    + " FROM feature_rows)"
)
SCALED_ROWS_SQL = (
    "scaled AS (SELECT f.txn_id, f.Class, ["
    + ", ".join(
        f"CASE WHEN sd.{c} IS NULL OR sd.{c} = 0 THEN 0.0 ELSE f.{c} / sd.{c} END" for c in FEATURES
    )
    + "] AS x FROM feature_rows f, sd)"
)
PREPARED_SQL = f"WITH {FEATURE_ROWS_SQL}, {FEATURE_STDDEV_SQL}, {SCALED_ROWS_SQL}"
