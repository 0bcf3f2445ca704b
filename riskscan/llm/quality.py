"""Grading of documents by ordinal regression on hashed text.

A cumulative-link (proportional odds) model: one weight per hashed feature gives
a document's score ``s``, and ordered thresholds ``t`` cut the scores into grades,
``P(grade <= k) = 1 / (1 + exp(s - t[k]))``. All grades share the weights. The
model yields the expected grade and the probability of reaching a given one.

Features are the distinct words (letters and digits only, lower case) and, in
steps, how much of the text is capitals, digits, signs and white space.

Weights are fitted by proximal gradient steps with an L1 penalty, so words that
say nothing get none, however long a document is. Fitting takes at most
``SAMPLE`` rated documents, those with the smallest hash of their id; scoring
covers all documents in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscan.llm.words import LETTERS, Block, blocks, words

SAMPLE = 10_000
BUCKETS = 1 << 18
LEAST_DOCUMENTS = 10
PENALTY = 2e-4
STEPS = 300
_STEP = 0.05
_SHORT = 64  # shares of a text count as if it had so many more plain letters
_SHAPES = (
    [*range(65, 91)],
    [*range(48, 58)],
    [c for c in range(33, 127) if not chr(c).isalnum()],
    [9, 10, 11, 12, 13, 32],
)
_KINDS = np.zeros((len(_SHAPES), 256), bool)
for _k, _bytes in enumerate(_SHAPES):
    _KINDS[_k, _bytes] = True


class Model(NamedTuple):
    """Weights by feature and the thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, scores: np.ndarray) -> np.ndarray:
        """Probability of at least grade 1, 2, ... for each score."""
        return _logistic(scores[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def features(block: Block, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of a block's distinct features, only of those in the mask ``wanted``."""
    found = words(block, lower=True, of=LETTERS)
    rows = np.repeat(np.arange(len(block.offsets) - 1), np.diff(found.first))
    feature = (found.hashes % np.uint64(BUCKETS)).astype(np.int64)
    if wanted is not None:
        use = wanted[feature]
        rows, feature = rows[use], feature[use]
    size = np.diff(block.offsets) + _SHORT
    shapes = []
    for kind, of in enumerate(_KINDS):
        count = np.concatenate([[0], np.cumsum(of[block.data])])[block.offsets]
        level = np.minimum(40 * np.diff(count) // size, 15)
        shapes.append(BUCKETS + 16 * kind + level)
    rows = np.concatenate([rows, *[np.arange(len(size))] * len(shapes)])
    both = np.unique(rows * (2 * BUCKETS) + np.concatenate([feature, *shapes]))
    return both // (2 * BUCKETS), both % (2 * BUCKETS)


def fit(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, steps: int = STEPS, penalty: float = PENALTY) -> Model:
    """Fit to documents ``rows[i]`` having feature ``columns[i]``; grades count from 0."""
    size = BUCKETS + 16 * len(_SHAPES)
    common = np.bincount(columns, minlength=size) >= min(LEAST_DOCUMENTS, max(1, len(grades) // 10))
    use = common[columns]
    rows, (names, columns) = rows[use], np.unique(columns[use], return_inverse=True)
    weights, n, top = np.zeros(len(names)), len(grades), int(grades.max(initial=1))
    share = np.cumsum(np.bincount(grades, minlength=top + 1) + 1.0)[:-1] / (n + top + 1)
    thresholds = np.log(share / (1 - share))
    moved, spread = np.zeros(len(names) + top), np.zeros(len(names) + top)
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights[columns], n)
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        above, below = _logistic(bounds[grades + 1] - score), _logistic(bounds[grades] - score)
        above[grades == top], below[grades == 0] = 1, 0
        chance = np.maximum(above - below, 1e-9)
        by_weight = np.bincount(columns, (1 - above - below)[rows], len(names)) / n
        up, down = above * (1 - above) / chance, below * (1 - below) / chance
        by_threshold = (np.bincount(grades, down, top + 1)[1:] - np.bincount(grades, up, top + 1)[:-1]) / n
        slope = np.concatenate([by_weight, by_threshold])
        moved = 0.9 * moved + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope**2
        rate = _STEP / (np.sqrt(spread / (1 - 0.999**step)) + 1e-4)
        change = rate * moved / (1 - 0.9**step)
        weights = weights - change[: len(names)]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate[: len(names)] * penalty, 0)
        thresholds = np.maximum.accumulate(thresholds - change[len(names) :])
    every = np.zeros(size)
    every[names] = weights
    return Model(every, thresholds)


def fit_grades(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit to ``ratings`` (``doc_id``, ``grade`` from 0) of ``docs``; NULLs don't count.

    Without any rating every document gets the middle of two grades.
    """
    chosen = (
        ratings.where("doc_id is not null and grade is not null")
        .select(F.col("doc_id").alias("rated"), F.col("grade").cast("int"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade")
        .limit(sample)
    )

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grades = batch.column(0)
            for block in blocks(batch.column(1)):
                rows, columns = features(block)
                at = np.searchsorted(rows, np.arange(len(block.offsets)))
                lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(columns.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([grades[block.rows], lists], ["grade", "features"])

    # At most ``sample`` ids and grades, so they fit in every task.
    texts = docs.select("doc_id", "text")
    rated = texts.join(F.broadcast(chosen), texts.doc_id == chosen.rated).select("grade", "text")
    found = rated.mapInArrow(listed, "grade int, features array<int>").toArrow().combine_chunks()
    lists = found.column("features").combine_chunks()
    if not len(lists):
        return Model(np.zeros(BUCKETS + 16 * len(_SHAPES)), np.zeros(1))
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return fit(rows, lists.flatten().to_numpy(), found.column("grade").to_numpy())


def grade_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` plus ``expected_grade`` and ``top_grade_probability``.

    A NULL text is graded like an empty one. Input columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        wanted = model.weights[:BUCKETS] != 0
        for batch in batches:
            scores = [np.zeros(0)]
            for block in blocks(batch.column("text")):
                rows, columns = features(block, wanted)
                scores.append(np.bincount(rows, model.weights[columns], len(block.offsets) - 1))
            reach = model.reach(np.concatenate(scores))
            columns = [*batch.columns, pa.array(reach.sum(axis=1)), pa.array(reach[:, -1])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "expected_grade", "top_grade_probability"])

    docs = docs.drop("expected_grade", "top_grade_probability")
    number = F.lit(0.0)
    return docs.mapInArrow(grade, docs.withColumns({"expected_grade": number, "top_grade_probability": number}).schema)
