"""Confidence intervals of detector metrics by a Poisson bootstrap.

In a resample every scored row counts a random number of times, Poisson with mean
one, so rows with equal score, prediction and label can be drawn together. Scores
are cut into ranges, and each range draws its part of all resamples at once. The
ranges' totals say how many rows lie above each one. With these, the ranges draw the
same numbers again, from the same seeds, and add up their pieces of the curves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscan.functions.schema import LABEL
from riskscan.operators.evaluation import AUC_NAMES, METRIC_NAMES, ranged_points

RESAMPLES = 2000
_CHUNK = 512
METRICS = [*METRIC_NAMES[4:], *AUC_NAMES]
#: What a range adds up for every resample: rows by label and prediction, and areas.
_PARTS = ["tp", "fn", "fp", "tn", "roc", "pr"]


def _draws(points: pa.Table, resamples: int, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks of points, by falling score: (new score begins, flagged, counts by label, point and resample).

    Column 0 counts each row once; the others are resamples.
    """
    points = points.sort_by([("score", "descending"), ("flag", "ascending")])
    score, flag = points.column("score").to_numpy(), points.column("flag").to_numpy() == 1
    rows = np.stack([points.column(c).to_numpy() for c in ("pos", "neg")]).astype(np.float64)
    random = np.random.default_rng([seed, points.column("range")[0].as_py()])
    starts = np.flatnonzero(np.append(True, score[1:] != score[:-1]))
    for at in range(0, len(starts), _CHUNK):
        own = slice(starts[at], starts[at + _CHUNK] if at + _CHUNK < len(starts) else len(score))
        drawn = random.poisson(rows[:, own, None], (2, own.stop - own.start, resamples))
        yield starts[at : at + _CHUNK] - own.start, flag[own], np.concatenate([rows[:, own, None], drawn], axis=2)


def _totals(points: pa.Table, resamples: int, seed: int) -> np.ndarray:
    """Positives and negatives, each flagged and not, of every resample."""
    total = np.zeros((4, resamples + 1))
    for _, flag, (pos, neg) in _draws(points, resamples, seed):
        total += [pos[flag].sum(0), pos[~flag].sum(0), neg[flag].sum(0), neg[~flag].sum(0)]
    return total


def _areas(points: pa.Table, above: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """Areas under both curves within a range, not yet divided by the numbers of rows.

    ``above`` holds the positives and negatives with higher scores.
    """
    tp, fp = above
    roc, pr = np.zeros(resamples + 1), np.zeros(resamples + 1)
    share = lambda t, f: np.divide(t, t + f, out=np.full_like(t, np.nan), where=t + f > 0)
    for starts, _, counts in _draws(points, resamples, seed):
        pos, neg = np.add.reduceat(counts, starts, axis=1)
        tps, fps = tp + pos.cumsum(0), fp + neg.cumsum(0)
        before = np.concatenate([[tp], tps[:-1]]), np.concatenate([[fp], fps[:-1]])
        roc += (neg * (tps + before[0]) / 2).sum(0)
        now, last = share(tps, fps), share(*before)
        pr += np.nansum(pos * (now + np.where(np.isnan(last), now, last)) / 2, axis=0)
        tp, fp = tps[-1], fps[-1]
    return np.stack([roc, pr])


def _metrics(tp: np.ndarray, fn: np.ndarray, fp: np.ndarray, tn: np.ndarray, roc: np.ndarray, pr: np.ndarray) -> np.ndarray:
    ratio = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=b > 0)
    positives, negatives = tp + fn, fp + tn
    precision, recall = ratio(tp, tp + fp), ratio(tp, positives)
    area = lambda value: np.where(positives == 0, 0.0, np.where(negatives == 0, 1.0, value))
    return np.stack(
        [
            ratio(tp + tn, positives + negatives),
            precision,
            recall,
            ratio(2 * precision * recall, precision + recall),
            area(ratio(roc, positives * negatives)),
            area(ratio(pr, positives)),
        ]
    )


def confidence_intervals(
    df: DataFrame,
    label: str = LABEL,
    score: str = "margin",
    prediction: str = "prediction",
    by: str = "model",
    level: float = 0.95,
    resamples: int = RESAMPLES,
    seed: int = 1,
    ranges: int | None = None,
) -> DataFrame:
    """``by, metric, value, low, high`` for accuracy, precision, recall, F1-score and both areas.

    ``low`` and ``high`` are the outer percentiles of each metric over the resamples,
    always values that occur. Rows whose label or prediction is neither 0 nor 1, or
    whose score is NULL or NaN, don't count.
    """
    usable = df.where(F.col(label).isin(0, 1) & F.col(prediction).isin(0.0, 1.0) & F.col(score).isNotNull() & ~F.isnan(score))
    points = usable.groupBy(by, score, F.col(prediction).cast("int").alias("flag")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    points = ranged_points(points, score, [by], ranges)
    points = points.select(by, F.col("_range").alias("range"), F.col(score).cast("double").alias("score"), "flag", "pos", "neg")
    name = pa.field(by, pa.string())
    packed = f"{by} string, range int, totals binary"

    def total(rows: pa.Table) -> pa.Table:
        found = _totals(rows, resamples, seed)
        return pa.table([rows.column(by)[:1], rows.column("range")[:1], pa.array([found.tobytes()])], [by, "range", "totals"])

    def running(rows: pa.Table) -> pa.Table:
        """Give each range the positives and negatives of the ranges with higher scores."""
        rows = rows.sort_by("range")
        found = np.frombuffer(b"".join(rows.column("totals").to_pylist())).reshape(len(rows), 4, -1)
        sides = np.stack([found[:, 0] + found[:, 1], found[:, 2] + found[:, 3]], axis=1)
        before = sides.cumsum(0) - sides
        both = [own.tobytes() + above.tobytes() for own, above in zip(found, before)]
        return pa.table([rows.column(by), rows.column("range"), pa.array(both)], [by, "range", "totals"])

    def areas(rows: pa.Table, above: pa.Table) -> pa.Table:
        own = np.frombuffer(above.column("totals")[0].as_py()).reshape(6, -1)
        found = np.concatenate([own[:4], _areas(rows, own[4:], resamples, seed)])
        columns = [pa.array(np.arange(resamples + 1)), *map(pa.array, found)]
        return pa.table([pa.array(rows.column(by)[:1].to_pylist() * (resamples + 1), name.type), *columns], [by, "resample", *_PARTS])

    def interval(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("resample")
        found = _metrics(*(rows.column(c).to_numpy() for c in _PARTS))
        drawn, out = np.sort(found[:, 1:], axis=1), int(np.ceil((1 - level) / 2 * resamples))
        model = pa.array(rows.column(by)[:1].to_pylist() * len(METRICS), name.type)
        columns = [METRICS, found[:, 0], drawn[:, out - 1], drawn[:, resamples - out]]
        return pa.table([model, *map(pa.array, columns)], [by, "metric", "value", "low", "high"])

    # One row of 2 x 4 numbers a resample for each range of a group: 100 KB, however many scores it has.
    above = points.groupBy(by, "range").applyInArrow(total, packed).groupBy(by).applyInArrow(running, packed)
    pieces = points.groupBy(by, "range").cogroup(above.groupBy(by, "range"))
    pieces = pieces.applyInArrow(areas, f"{by} string, resample long, " + ", ".join(f"{c} double" for c in _PARTS))
    sums = pieces.groupBy(by, "resample").agg(*[F.sum(c).alias(c) for c in _PARTS])
    return sums.groupBy(by).applyInArrow(interval, f"{by} string, metric string, value double, low double, high double")
