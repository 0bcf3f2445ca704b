"""Scores turned into probabilities: isotonic regression of labels on scores.

Neighbouring scores are pooled until the share of positives never falls as the
score rises. Pools of a part of the scores are also pools, or parts of pools, of
the whole. So every range of scores is pooled on its own first, and what is left,
far fewer rows, is pooled again.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscan.functions.schema import LABEL
from riskscan.operators.evaluation import ranged_points, score_points


def pool(positives: Sequence[int], sizes: Sequence[int]) -> np.ndarray:
    """The pool (0, 1, ...) of each row, for rows in rising order of their scores.

    Shares are compared as fractions of whole numbers, without rounding.
    """
    pools: list[list[int]] = []  # positives, rows, members
    for pos, n in zip(positives, sizes):
        pools.append([pos, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.repeat(np.arange(len(pools)), [members for _, _, members in pools])


def calibrate(df: DataFrame, label: str = LABEL, score: str = "margin", by: str = "model", ranges: int | None = None) -> DataFrame:
    """``by, score, n_rows, fraud, probability`` for every distinct score of each group.

    The probabilities never fall as the score rises and have the least squared
    distance to the labels. Rows whose label is neither 0 nor 1, or whose score is
    NULL or NaN, don't count.
    """
    usable = df.where(F.col(label).isin(0, 1) & F.col(score).isNotNull() & ~F.isnan(score))
    points = ranged_points(score_points(usable, label, score, [by]), score, [by], ranges)
    kind = f"{by} {points.schema[by].dataType.simpleString()}"

    def pooled(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("score")
        pos = rows.column("pos").to_pylist()
        at = pool(pos, [p + n for p, n in zip(pos, rows.column("neg").to_pylist())])
        return rows.append_column("pool", pa.array(at))

    columns = f"{kind}, range int, score double, pos long, neg long"
    named = points.select(by, F.col("_range").alias("range"), F.col(score).cast("double").alias("score"), "pos", "neg")
    local = named.groupBy(by, "range").applyInArrow(pooled, f"{columns}, pool long")
    # Ranges of falling scores are numbered upwards, and pools within them by rising scores.
    parts = local.groupBy(by, "range", "pool").agg(F.min("score").alias("score"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    whole = parts.select(by, "range", "score", "pos", "neg", F.col("pool").alias("part"))

    def again(rows: pa.Table) -> pa.Table:
        rows = pooled(rows)
        pos, neg, at = (rows.column(c).to_numpy() for c in ("pos", "neg", "pool"))
        share = np.bincount(at, pos) / np.bincount(at, pos + neg)
        return pa.table({by: rows.column(by), "range": rows.column("range"), "pool": rows.column("part"), "probability": share[at]})

    shares = whole.groupBy(by).applyInArrow(again, f"{kind}, range int, pool long, probability double")
    shares = shares.select(F.col(by).alias("_by"), F.col("range").alias("_range"), F.col("pool").alias("_pool"), "probability")
    same = F.col(by).eqNullSafe(F.col("_by")) & (F.col("range") == F.col("_range")) & (F.col("pool") == F.col("_pool"))
    return local.join(shares, same).select(
        by, F.col("score").alias(score), (F.col("pos") + F.col("neg")).alias("n_rows"), F.col("pos").alias("fraud"), "probability"
    )
