"""Clusters of vectors around centroids, found with zone maps along a Hilbert curve.

Vectors become whole numbers, so that every sum and distance is exact. They are
ordered along a Hilbert curve, which keeps near ones together, and cut into
blocks that know the least and greatest value of each component: a box. Over a
box, the difference between the distances to two centroids has an exact bound. A
centroid that is farther away than another one all over the box is no candidate
for the block's vectors. They are compared with the remaining ones only.

The tighter the clusters, the fewer candidates remain; vectors spread evenly in
many dimensions have all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscan.sources.workspace import stored

BLOCK_ROWS = 256
LARGEST = 1 << 26
_GRID_BITS = 2
_RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def hilbert_keys(cells: np.ndarray, bits: int = _GRID_BITS) -> np.ndarray:
    """Place of each grid cell (one a row, ``bits`` bits a component) on the Hilbert curve, as big-endian bytes.

    Works on all rows at once. From the highest bit down, a cell's half in each
    dimension says how the curve inside is turned and mirrored; undoing that leaves
    Gray code, of which the bits are interleaved.
    """
    axes = cells.T.astype(np.int64)
    for level in reversed(range(1, bits)):
        below = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    gray = np.stack([axis >> level & 1 for level in reversed(range(bits)) for axis in axes], axis=1)
    places = np.bitwise_xor.accumulate(gray, axis=1)
    return np.packbits(places.astype(bool), axis=1)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a vector between ``low`` and ``high``."""
    middle = (low + high) // 2
    rival = centroids[np.argmin(((centroids - middle) ** 2).sum(axis=1))]
    # |x - rival|^2 - |x - c|^2 is linear in x, so each component is greatest at one end.
    slope = 2 * (centroids - rival)
    most = np.maximum(slope * low, slope * high).sum(axis=1) + (rival**2).sum() - (centroids**2).sum(axis=1)
    return np.flatnonzero(most >= 0)


def nearest(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, squared distance) per row; ties go to the smaller number."""
    few = candidates(values.min(axis=0), values.max(axis=0), centroids)
    # Floating-point products are faster, and exact below 2^53.
    kind = np.float64 if max(np.abs(values).max(), np.abs(centroids).max()) ** 2 * values.shape[1] < 1 << 50 else np.int64
    own, near = values.astype(kind), centroids[few].astype(kind)
    distances = (own**2).sum(axis=1)[:, None] - 2 * (own @ near.T) + (near**2).sum(axis=1)
    best = distances.argmin(axis=1)
    return few[best], distances[np.arange(len(values)), best].astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for ids, values in zip(*batch.columns):
            values = np.frombuffer(values.as_buffer(), "<i4").astype(np.int64)
            yield np.frombuffer(ids.as_buffer(), "<i8"), values.reshape(-1, dims)


def _along_curve(rows: DataFrame, scale: int, dims: int) -> DataFrame:
    """``rows`` (``vec_id, embedding``) as blocks: ``ids`` and ``vectors``, packed whole numbers."""
    least, most = rows.agg(F.min(F.array_min("embedding")), F.max(F.array_max("embedding"))).first()
    if least is None:
        least = most = 0.0
    if max(-least, most) * scale >= LARGEST:
        raise ValueError(f"components times {scale} must stay below {LARGEST}, for exact distances")
    step = max(most - least, 1e-300) / (1 << _GRID_BITS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
            cells = np.minimum((values - least) / step, (1 << _GRID_BITS) - 1).astype(np.int64)
            whole = np.floor(scale * values).astype("<i4")
            columns = [batch.column(0), *(pa.array([row.tobytes() for row in c], pa.binary()) for c in (hilbert_keys(cells), whole))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "place", "vector"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy().astype("<i8")
            vectors = batch.column(1).to_pylist()
            starts = range(0, len(ids), BLOCK_ROWS)
            columns = [[ids[k : k + BLOCK_ROWS].tobytes() for k in starts], [b"".join(vectors[k : k + BLOCK_ROWS]) for k in starts]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in columns], ["ids", "vectors"])

    return (
        rows.mapInArrow(place, "vec_id long, place binary, vector binary")
        .repartitionByRange("place", "vec_id")  # the id parts vectors of which there are many copies
        .sortWithinPartitions("place", "vec_id")
        .select("vec_id", "vector")
        .mapInArrow(cut, "ids binary, vectors binary")
    )


def _totals(blocks: DataFrame, centroids: np.ndarray) -> tuple[dict[tuple[int, int], int], list[int], list[int]]:
    """Sums by cluster and component, and each cluster's number of vectors and sum of distances."""
    k, dims = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dims + 2), np.int64)
        for _, values in _blocks(batches, dims):
            cluster, distance = nearest(values, centroids)
            np.add.at(sums, cluster, np.column_stack([values, np.ones_like(distance), distance]))
        at = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([*map(pa.array, at), pa.array(sums.ravel())], ["cluster", "part", "total"])

    # A number for each component of each centroid comes back, however many rows there are.
    found = blocks.mapInArrow(add, "cluster long, part long, total long").groupBy("cluster", "part").agg(F.sum("total"))
    total = {(cluster, part): value for cluster, part, value in found.collect()}
    return total, [total.get((c, dims), 0) for c in range(k)], [total.get((c, dims + 1), 0) for c in range(k)]


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, scale: int = 256, dims: int = 64, seed: int = 2) -> DataFrame:
    """The cluster of every vector of ``dims`` finite components, after ``rounds`` of refinement.

    ``vectors`` has ``vec_id`` and ``embedding``; components become
    ``floor(scale * x)``. The first centroids are the ``k`` vectors (or all, if
    fewer) with the smallest SHA-256 of ``<seed>:<vec_id>``. Each round moves every
    centroid to the floor of its vectors' mean; one without vectors stays.

    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256`` of the centroid's components, in decimal with commas.
    Other vectors, and rows without an id, are left out; repeated rows all count.
    """
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") == dims) & F.forall("embedding", finite)
    rows = vectors.where(usable).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(lot, "vec_id", "embedding").limit(k).collect()
    if not first:
        return spark.createDataFrame([], _RESULT)
    blocks = stored(_along_curve(rows, scale, dims), "vector-blocks")
    centroids = np.floor(scale * np.array([row.embedding for row in first])).astype(np.int64)
    for _ in range(rounds):
        total, sizes, _ = _totals(blocks, centroids)
        centroids = np.array(
            [[total[c, j] // n for j in range(dims)] if n else centroids[c].tolist() for c, n in enumerate(sizes)], np.int64
        )
    _, _, inertia = _totals(blocks, centroids)
    names = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_cluster, digests = np.array(inertia), pa.array(names)
        for ids, values in _blocks(batches, dims):
            cluster, distance = nearest(values, centroids)
            columns = [ids, cluster.astype(np.int32), distance, of_cluster[cluster], np.full(len(ids), sum(inertia))]
            columns = [*map(pa.array, columns), digests.take(pa.array(cluster))]
            yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in _RESULT.split(", ")])

    return blocks.mapInArrow(assign, _RESULT)
