"""Exact top-k search by inner product on a bit-sliced index.

Components become whole numbers, ``floor(SCALE * x)``. A block of rows keeps one
bitmap for every bit of every component. To score a query, the bitmaps of each
component are added as often as the query's own value says, with full adders on
whole bitmaps, which leaves one bitmap for every bit of all scores. The best rows
are picked from the highest of these downward: while fewer than ``k`` rows have a
bit, all of them are in; otherwise only they stay in question. Rows that remain
in question after the lowest bit have equal scores; the smallest ids get in.

Every block of rows is indexed once, and blocks of queries pass by it one after the
other, so a task holds one of each at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SCALE = 1024
QUERIES = 512
ROWS = 1 << 14


def _matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    """Whole-number components, one row a vector; shorter vectors end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    found = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    found[np.arange(found.shape[1]) < sizes[:, None]] = values
    return found


class BitSlices:
    """The index of a block of rows, which must be in ascending order of their ids."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.rows = len(values)
        words = -(-self.rows // 64)
        self.low = values.min(axis=0)
        self.bits = [int(v).bit_length() for v in values.max(axis=0) - self.low]
        self.slices = []
        for j, bits in enumerate(self.bits):
            shifted = (values[:, j] - self.low[j])[None] >> np.arange(bits)[:, None] & 1
            packed = np.zeros((bits, words * 8), np.uint8)
            packed[:, : -(-self.rows // 8)] = np.packbits(shifted.astype(bool), axis=1, bitorder="little")
            own = packed.view("<u8")
            self.slices.append((own, ~own))
        self.all = np.zeros(words * 8, np.uint8)
        self.all[: -(-self.rows // 8)] = np.packbits(np.ones(self.rows, bool), bitorder="little")
        self.all = self.all.view("<u8")

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the scores' bits, lowest first, less a constant of the query.

        A negative factor takes the complement, which differs from the negated
        component by a constant, so that only positive numbers are added.
        """
        columns: list[list[np.ndarray]] = [[] for _ in range(1)]
        for j, factor in enumerate(query.tolist()):
            own = self.slices[j][factor < 0]
            for shift in range(abs(factor).bit_length()):
                if abs(factor) >> shift & 1:
                    while len(columns) < shift + len(own):
                        columns.append([])
                    for bit, bitmap in enumerate(own):
                        columns[shift + bit].append(bitmap)
        total, weight = [], 0
        while weight < len(columns):
            column = columns[weight]
            if len(column) > 1 and weight + 1 == len(columns):
                columns.append([])
            while len(column) > 2:
                a, b, c = column.pop(), column.pop(), column.pop()
                half = a ^ b
                column.insert(0, half ^ c)
                columns[weight + 1].append(a & b | half & c)
            if len(column) == 2:
                a, b = column
                columns[weight + 1].append(a & b)
                column = [a ^ b]
            total.append(column[0] if column else np.zeros_like(self.all))
            weight += 1
        return total

    def top(self, query: np.ndarray, k: int, without: int | None = None) -> np.ndarray:
        """Places of the ``k`` rows with the highest scores, ties to the first."""
        sure, open_ = np.zeros_like(self.all), self.all.copy()
        if without is not None:
            open_[without // 64] &= ~np.uint64(1 << without % 64)
        for bitmap in reversed(self.scores(query)):
            having = open_ & bitmap
            count = int(np.bitwise_count(sure | having).sum())
            if count > k:
                open_ = having
            else:
                sure |= having
                open_ = open_ & ~bitmap
                if count == k:
                    return self._places(sure)
        found = self._places(sure)
        return np.append(found, self._places(open_)[: k - len(found)])

    def _places(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, finite)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = SCALE) -> DataFrame:
    """The ``k`` best other rows for every row of ``vectors`` where ``is_query`` holds.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``. Vectors that are NULL or
    hold a NULL or non-finite component, and rows with a NULL id, take no part.
    Shorter vectors count as ending in zeros. Returns ``query_id, rank, vec_id,
    score``; scores must fit 63 bits.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    rows = rows.select(F.col("vec_id").cast("long"), "embedding", is_query.alias("is_query"))
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    parts = lambda n, size: max(1, -(-n // size))
    block = lambda table, n: table.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("vec_id", "embedding"))).alias("rows")
    )
    # Queries are the smaller side, so they are copied to the blocks of rows, where they follow the block itself.
    row_blocks = parts(n_rows, ROWS)
    every_block = F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1).cast("long"))
    asked = block(rows.where("is_query"), parts(n_queries, QUERIES)).select(F.explode(every_block).alias("block"), F.lit(1).alias("turn"), "rows")
    indexed = block(rows, row_blocks).select("block", F.lit(0).alias("turn"), "rows")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, turn, own in (row for batch in batches for row in zip(*batch.columns)):
            ids, values = own.values.field("vec_id").to_numpy(), _matrix(own.values.field("embedding"), scale)
            if not turn.as_py():
                indexed_ids, index = ids, BitSlices(values)
                continue
            width = index.values.shape[1]
            values = np.pad(values[:, :width], ((0, 0), (0, max(0, width - values.shape[1]))))
            for name, query in zip(ids.tolist(), values):
                at = int(np.searchsorted(indexed_ids, name))
                best = index.top(query, k, at if at < len(indexed_ids) and indexed_ids[at] == name else None)
                columns = [np.full(len(best), name), indexed_ids[best], index.values[best] @ query]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    found = indexed.unionByName(asked).repartition("block").sortWithinPartitions("block", "turn")
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.mapInArrow(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
