"""Which hashes occur more than once in a corpus: a merged count-min sketch.

Each task sketches the hashes it sees. The sketches are cut into slices, every
slice is added up on its own, and one bit per cell says whether its count
reached two. A hash whose cells all have that bit *may* be repeated; any other
hash occurs once. Errors are on one side only: nothing repeated is ever missed,
whatever the number of cells, and a fuller sketch only lets more through.

The bits are broadcast. They take ``ROWS * 2**bits / 8`` bytes (64 MB with the
default), however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

BITS = 28
ROWS = 2
_SLICE_BITS = 22
_FLUSH = 4_000_000
_ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (hashes * np.uint64(_ODD[row])) >> np.uint64(64 - bits)


def _pack(cells: np.ndarray, slice_bits: int) -> bytes:
    """Sorted cells of a slice as 4-byte numbers, or as a bitmap where that is shorter."""
    if len(cells) * 32 < 1 << slice_bits:
        return cells.astype("<u4").tobytes()
    bitmap = np.zeros(1 << slice_bits, bool)
    bitmap[cells] = True
    return np.packbits(bitmap).tobytes()


def _unpack(packed: bytes, slice_bits: int) -> np.ndarray:
    if len(packed) * 8 == 1 << slice_bits:
        return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8)))
    return np.frombuffer(packed, "<u4")


def _sketch(hashes: np.ndarray, bits: int, slice_bits: int) -> pa.RecordBatch:
    parts, seen, again = [], [], []
    for row in range(ROWS):
        cells, counts = np.unique(_cells(hashes, row, bits), return_counts=True)
        cells = cells.astype(np.int64)
        for part in np.unique(cells >> slice_bits):
            lo, hi = np.searchsorted(cells, [part << slice_bits, (part + 1) << slice_bits])
            own = cells[lo:hi] - (part << slice_bits)
            parts.append(int(part) + (row << (bits - slice_bits)))
            seen.append(_pack(own, slice_bits))
            again.append(_pack(own[counts[lo:hi] > 1], slice_bits))
    return pa.RecordBatch.from_arrays(
        [pa.array(parts, pa.int32()), pa.array(seen, pa.binary()), pa.array(again, pa.binary())],
        ["part", "seen", "again"],
    )


def repeated_cells(
    docs: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int = BITS
) -> Broadcast:
    """Sketch the hashes of all rows; returns the broadcast bits for ``maybe_repeated``."""
    slice_bits = min(_SLICE_BITS, bits)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for hashes in hashes_of(batch):
                held.append(hashes)
                size += len(hashes)
                if size >= _FLUSH:
                    yield _sketch(np.concatenate(held), bits, slice_bits)
                    held, size = [], 0
        if size:
            yield _sketch(np.concatenate(held), bits, slice_bits)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, counts = None, np.zeros(1 << slice_bits, np.uint8)

        def total() -> pa.RecordBatch:
            bitmap = np.packbits(counts > 1).tobytes()
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([bitmap])], ["part", "bitmap"])

        for batch in batches:
            for at, seen, again in zip(*(c.to_pylist() for c in batch.columns)):
                if at != part:
                    if part is not None:
                        yield total()
                    part = at
                    counts[:] = 0
                for cells in (_unpack(seen, slice_bits), _unpack(again, slice_bits)):
                    counts[cells] = np.minimum(counts[cells] + 1, 2)
        if part is not None:
            yield total()

    parts = ROWS << (bits - slice_bits)
    merged = (
        docs.mapInArrow(sketch, "part int, seen binary, again binary")
        .repartition(min(parts, 64), "part")
        .sortWithinPartitions("part")
        .mapInArrow(add, "part int, bitmap binary")
    )
    bitmap = np.zeros((parts, (1 << slice_bits) // 8), np.uint8)
    for row in merged.toLocalIterator():  # one row a slice, so that the driver holds the bits once
        bitmap[row.part] = np.frombuffer(row.bitmap, np.uint8)
    return docs.sparkSession.sparkContext.broadcast(bitmap.reshape(ROWS, -1))


def maybe_repeated(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Per hash: False only if it occurs once in the sketched corpus."""
    bits = bitmap.shape[1].bit_length() + 2
    found = np.ones(len(hashes), bool)
    for row in range(ROWS):
        cells = _cells(hashes, row, bits)
        found &= (bitmap[row][cells >> np.uint64(3)] >> (np.uint8(7) - (cells & np.uint64(7)).astype(np.uint8))) & 1 > 0
    return found


def frequent_cells(
    docs: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int = 20
) -> Broadcast:
    """Broadcast counts of the cells that stand out: those of common hashes, and a few more. Others have 0.

    Every hash counts towards one of ``2**bits`` cells. A cell stands out if its
    count exceeds the mean by more than chance does; the mean is taken off, so what
    is left is about the number of times that its common hash occurs.
    """
    slice_bits = max(0, bits - 4)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for hashes in hashes_of(batch):  # one row's at a time, to hold little
                np.add.at(counts, (hashes >> np.uint64(64 - bits)).astype(np.int64), 1)
        parts = counts.reshape(-1, 1 << slice_bits)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(parts)), pa.int32()), pa.array([p.astype("<i4").tobytes() for p in parts])], ["part", "counts"]
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, "<i4").astype(np.int64)
        if totals:
            blobs = [total.tobytes() for total in totals.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(blobs)], ["part", "counts"])

    kind = "part int, counts binary"
    merged = docs.mapInArrow(count, kind).repartition(16, "part").mapInArrow(add, kind)
    totals = np.zeros((1 << (bits - slice_bits), 1 << slice_bits), np.int64)
    for row in merged.collect():  # 8 bytes a cell
        totals[row.part] = np.frombuffer(row.counts, np.int64)
    more = totals.ravel() - int(totals.mean())
    return docs.sparkSession.sparkContext.broadcast(np.where(more > 8 * totals.mean() ** 0.5 + 64, more, 0))
