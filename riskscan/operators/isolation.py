"""Anomaly scores without labels: how soon random splits part a row from the others.

Isolation trees are grown on the driver, each from ``TREE_ROWS`` rows of one random
sample, and applied to Arrow batches of all rows. The sample's size is fixed, so it
doesn't grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscan.functions.exprs import unit_hash
from riskscan.functions.schema import FEATURES, KEY, LABEL

TREES = 400
TREE_ROWS = 256
DEPTH = 8
SAMPLE_ROWS = 50_000
_ROWS_AT_ONCE = 4096


def expected_path(rows: int) -> float:
    """Mean number of splits that isolate one of ``rows`` rows: 2 H(n - 1) - 2 (n - 1) / n."""
    return float(2 * (1 / np.arange(1, rows)).sum() - 2 * (rows - 1) / rows) if rows > 1 else 0.0


def grow(rows: np.ndarray, random: np.random.Generator, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A tree as arrays: feature and value of each split, level by level, and the path length of each place below.

    Where a node is not split, all places below it have its length.
    """
    feature, value = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
    path = np.zeros(2**depth)
    todo = [(0, 0, rows)]
    while todo:
        node, level, own = todo.pop()
        low, high = own.min(axis=0), own.max(axis=0)
        varying = np.flatnonzero(low < high)
        if level == depth or not len(varying):
            first = (node + 1 - 2**level) << (depth - level)
            path[first : first + 2 ** (depth - level)] = level + expected_path(len(own))
            continue
        chosen = feature[node] = random.choice(varying)
        cut = value[node] = max(random.uniform(low[chosen], high[chosen]), np.nextafter(low[chosen], np.inf))
        right = own[:, chosen] >= cut
        todo += [(2 * node + 1, level + 1, own[~right]), (2 * node + 2, level + 1, own[right])]
    return feature, value, path


def mean_path(rows: np.ndarray, trees: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]], depth: int = DEPTH) -> np.ndarray:
    total, at = np.zeros(len(rows)), np.arange(len(rows))
    for feature, value, path in trees:
        node = np.zeros(len(rows), np.int64)
        for _ in range(depth):
            node = 2 * node + 1 + (rows[at, feature[node]] >= value[node])
        total += path[node + 1 - 2**depth]
    return total / len(trees)


def isolation_scores(
    rows: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = (KEY, LABEL), key: str = KEY, trees: int = TREES, seed: int = 1
) -> DataFrame:
    """``keep`` and ``anomaly_score``: ``2 ** -(mean path / expected path)``, near 1 for outliers.

    ``rows`` have unique keys and features that are all numbers. A single row scores 1.
    """
    count = rows.count()
    # The key's hash picks the sample, so its size stays close to the bound.
    picked = rows.where(unit_hash(f"isolation:{seed}:", F.col(key)) < SAMPLE_ROWS / max(count, 1)).orderBy(key)
    sample = np.column_stack([column.to_numpy() for column in picked.select(*features).toArrow().columns])
    random, size = np.random.default_rng(seed), min(TREE_ROWS, len(sample))
    forest = [grow(sample[random.choice(len(sample), size, replace=False)], random) for _ in range(trees)] if size else []
    shared = rows.sparkSession.sparkContext.broadcast(forest)
    usual = expected_path(size)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns[len(keep) :]])
            parts = [mean_path(values[k : k + _ROWS_AT_ONCE], shared.value) for k in range(0, len(values), _ROWS_AT_ONCE)]
            scores = 2 ** -(np.concatenate(parts) / usual) if usual else np.ones(len(values))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(scores)], [*keep, "anomaly_score"])

    schema = rows.select(*keep).withColumn("anomaly_score", F.lit(0.0)).schema
    numbers = [F.col(c).cast("double").alias(f"_{k}") for k, c in enumerate(features)]
    return rows.select(*keep, *numbers).mapInArrow(score, schema)
