"""Feature preparation: validation, feature rows, scaling and splits.

Both detectors work on *feature rows*: one row per transaction key whose
label and 30 features all hold numbers. The raw feed resends rows as exact
copies, so a key is kept once. Scaling divides each feature by its sample
standard deviation without centring, so signs and zeros survive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskscan.functions.exprs import all_present, present, unit_hash
from riskscan.functions.schema import FEATURES, KEY, LABEL, NON_FEATURES

# Reasons a transaction is set aside, in the order they are checked.
LABEL_MISSING = "label_missing"
FEATURE_NULL = "feature_null"
FEATURE_NAN = "feature_nan"
REASONS = [LABEL_MISSING, FEATURE_NULL, FEATURE_NAN]


def select_features(
    df: DataFrame, label: str = LABEL, exclude: Sequence[str] = NON_FEATURES
) -> DataFrame:
    """Every column but the label and the excluded keys, in table order."""
    drop = {label, *exclude}
    return df.select(*[c for c in df.columns if c not in drop])


def rejection_reason(
    features: Sequence[str] = FEATURES, label: str | None = LABEL
) -> Column:
    """Why a row cannot be a feature row, or NULL when it can.

    The first failing rule wins: a missing label, then a NULL feature,
    then a NaN feature.
    """
    any_null = F.lit(False)
    any_nan = F.lit(False)
    for c in features:
        any_null = any_null | F.col(c).isNull()
        any_nan = any_nan | F.isnan(F.col(c))
    rule = F.when(any_null, F.lit(FEATURE_NULL)).when(any_nan, F.lit(FEATURE_NAN))
    if label is not None:
        rule = F.when(F.col(label).isNull(), F.lit(LABEL_MISSING)).otherwise(rule)
    return rule


def validate_txns(
    txns: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    key: str = KEY,
) -> DataFrame:
    """One row per key: ``key, copies, reason`` (NULL reason = usable).

    Copies of a key are equal in every column, so the reason of any copy
    is the reason of all. Only the key and a short reason are shuffled,
    after a map-side partial count.
    """
    return (
        txns.select(F.col(key), rejection_reason(features, label).alias("reason"))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"), F.first("reason").alias("reason"))
        .select(key, "copies", "reason")
    )


def feature_rows(
    txns: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str | None = LABEL,
    key: str | None = KEY,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Usable transactions, one per key: ``key, label, *extra, *features``.

    Without a key, equal rows all stay.

    The filter runs before the de-duplication, so rejected rows are never
    shuffled. With ``label=None`` the label may be missing (used to score
    rows still awaiting a label); the label column is then kept as is.
    """
    keep = [c for c in (key, label, *extra, *features) if c]
    cond = all_present(features)
    if label is not None:
        cond = F.col(label).isNotNull() & cond
    rows = txns.select(*keep).where(cond)
    return rows.dropDuplicates([key]) if key else rows


def missing_features(features: Sequence[str] = FEATURES) -> Column:
    """The names of the features that hold no number, as an array."""
    return F.array_compact(F.array(*[F.when(~present(c), F.lit(c)) for c in features]))


def feature_quarantine(
    txns: DataFrame, features: Sequence[str] = FEATURES, key: str = KEY
) -> DataFrame:
    """Keys whose features are not all numbers: ``key, missing`` (names)."""
    return (
        txns.select(key, missing_features(features).alias("missing"))
        .where(F.size("missing") > 0)
        .dropDuplicates([key])
    )


def assemble_features(
    df: DataFrame, cols: Sequence[str] = FEATURES, out: str = "features"
) -> DataFrame:
    """Packs numeric columns into one ordered ``array<double>`` column."""
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in cols]))


@dataclass(frozen=True)
class FeatureScale:
    """Per-feature sample standard deviations, learned in one pass."""

    features: tuple[str, ...]
    stddevs: tuple[float | None, ...]

    def divisor_ok(self, i: int) -> bool:
        s = self.stddevs[i]
        return s is not None and s == s and s != 0.0

    def scaled_columns(self) -> list[Column]:
        """Each feature divided by its deviation; 0.0 where that is 0."""
        out = []
        for i, name in enumerate(self.features):
            if self.divisor_ok(i):
                out.append(F.col(name).cast("double") / F.lit(float(self.stddevs[i])))
            else:
                out.append(F.lit(0.0))
        return out

    def to_rows(self) -> list[tuple[str, int, float | None]]:
        return [(n, i, s) for i, (n, s) in enumerate(zip(self.features, self.stddevs))]


def fit_scaler(rows: DataFrame, features: Sequence[str] = FEATURES) -> FeatureScale:
    """Learns each feature's sample standard deviation over ``rows``.

    One global aggregate with map-side partial states; only 30 numbers
    come back to the driver.
    """
    vals = rows.agg(*[F.stddev_samp(F.col(c)).alias(c) for c in features]).first()
    return FeatureScale(tuple(features), tuple(vals[c] for c in features))


def scale_features(
    rows: DataFrame,
    scale: FeatureScale,
    keep: Sequence[str] = (KEY, LABEL),
    out: str = "scaled",
) -> DataFrame:
    """``keep`` columns plus ``out``: the scaled features as one array."""
    return rows.select(*keep, F.array(*scale.scaled_columns()).alias(out))


def scale_table(scale: FeatureScale, spark) -> DataFrame:
    """The learned scale as a table: ``feature, position, stddev``."""
    return spark.createDataFrame(
        scale.to_rows(), "feature string, position int, stddev double"
    )


def vector_elements(col: str, n: int = len(FEATURES)) -> list[Column]:
    """The ``n`` elements of an array column, as separate expressions."""
    return [F.col(col)[i] for i in range(n)]


# -- Train / holdout splits ------------------------------------------------------------


def split_unit(seed: int = 1, key: str = KEY) -> Column:
    """The repeatable draw in [0, 1) of the keyed split for ``seed``."""
    return unit_hash(f"split:{seed}:", F.col(key))


def keyed_split(
    rows: DataFrame, test_fraction: float = 0.2, seed: int = 1, key: str = KEY, out: str = "split"
) -> DataFrame:
    """Adds ``split``: ``'test'`` when the key's draw is at least 1 - fraction.

    The draw hashes the key, so membership never depends on partitioning,
    row order or retries, and no shuffle is needed.
    """
    u = split_unit(seed, key)
    return rows.withColumn(
        out, F.when(u >= F.lit(1.0 - test_fraction), F.lit("test")).otherwise(F.lit("train"))
    )


def random_split(
    rows: DataFrame,
    weights: tuple[float, float] = (0.8, 0.2),
    seed: int = 1,
    key: str = KEY,
    out: str = "split",
) -> DataFrame:
    """Adds ``split`` by independent seeded draws, as ``randomSplit`` does.

    Rows are sorted within their partition first (no shuffle), so a task
    retried after an executor loss draws the same numbers for the same
    rows. Membership may still change if the partitioning changes.
    """
    train_share = weights[0] / (weights[0] + weights[1])
    return rows.sortWithinPartitions(key).withColumn(
        out,
        F.when(F.rand(seed) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test")),
    )


def split_distribution(split_rows: DataFrame, label: str = LABEL, split: str = "split") -> DataFrame:
    """Rows per (split, class) and per split: ``split, label, count, split_total``.

    The window runs over the handful of aggregated rows, not over data.
    """
    counts = split_rows.groupBy(split, label).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(split)
    return counts.select(
        split, label, "count", F.sum("count").over(w).cast("long").alias("split_total")
    )
