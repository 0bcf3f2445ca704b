"""Packing of documents into fixed-length training sequences of balanced cost.

Attention makes a long piece dearer than as many tokens in short ones: a piece of
``n`` tokens is taken to cost ``n + QUADRATIC * n * n``. Documents are packed in
*shelves* of a few million tokens, each by itself within the task that read it:

1. A document longer than a sequence fills whole sequences with its front part.
2. What is left of all documents is assigned in descending size to the sequence
   with the lowest cost so far that has room; what doesn't fit there goes on in
   the next one.
3. The sequences of a shelf are full, but for a few whose lengths are powers of
   two and add up to the rest. So no sequence needs padding.

Tasks keep one shelf in memory, and nothing is shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from riskscan.llm.byte_bpe import encode_texts

LENGTH = 1024
END_ID = 0
SHELF_TOKENS = 2_000_000
QUADRATIC = 1 / 6144  # attention over its own tokens, against the layers' cost of each token
_OUT_TOKENS = 1_000_000
_SCHEMA = "doc_id long, start long, ids binary, length long, doc_tokens long, sequence_id long, offset long"


def pack(sizes: np.ndarray, length: int = LENGTH, quadratic: float = QUADRATIC) -> list[tuple[int, int, int, int, int]]:
    """Place documents of these sizes: (document, start, length, sequence, offset) of every piece."""
    pieces, sequence = [], 0
    rest = sizes % length
    for document in np.flatnonzero(sizes >= length).tolist():
        for start in range(0, int(sizes[document] - rest[document]), length):
            pieces.append((document, start, length, sequence, 0))
            sequence += 1
    full, last = divmod(int(rest.sum()), length)
    capacities = [length] * full + [1 << b for b in reversed(range(last.bit_length())) if last >> b & 1]
    cost = lambda n: n + quadratic * n * n
    # A shorter sequence counts as one that is filled already as far as it is shorter.
    agenda = [(cost(length - room) if room < length else 0.0, sequence + k, 0, room) for k, room in enumerate(capacities)]
    heapq.heapify(agenda)
    for document in np.argsort(-rest, kind="stable").tolist():
        start, left = int(sizes[document] - rest[document]), int(rest[document])
        while left:
            spent, at, offset, room = agenda[0]
            size = min(left, room)
            pieces.append((document, start, size, at, offset))
            start, left = start + size, left - size
            if size < room:
                heapq.heapreplace(agenda, (spent + cost(size), at, offset + size, room - size))
            else:
                heapq.heappop(agenda)
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: its ids (little-endian 32-bit) and its place.

    Every document ends with ``end_id``; NULL and empty texts consist of that
    alone. ``start`` counts the document's tokens before the piece, ``offset``
    those of the sequence. ``doc_id`` is passed on as it is, NULL included; other
    columns are left out.
    """

    def shelves(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
        names, rows, size = [], [], 0
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for block, ids, at in encode_texts(batch.column(1), tokenizer_path):
                ids = np.insert(ids, at[1:], end_id).astype("<u4")
                at = at + np.arange(len(at))
                names += doc_ids[block.rows]
                rows += [ids[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                size += len(ids)
                if size >= SHELF_TOKENS:
                    yield names, rows
                    names, rows, size = [], [], 0
        if rows:
            yield names, rows

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        for names, rows in shelves(batches):
            pieces = pack(np.fromiter(map(len, rows), np.int64, len(rows)), length)
            step = max(1, _OUT_TOKENS * len(pieces) // sum(map(len, rows)))
            for k in range(0, len(pieces), step):
                part = pieces[k : k + step]
                columns = [
                    pa.array([names[d] for d, *_ in part], pa.int64()),
                    pa.array([start for _, start, *_ in part], pa.int64()),
                    pa.array([rows[d][start : start + size].tobytes() for d, start, size, *_ in part], pa.binary()),
                    pa.array([size for _, _, size, *_ in part], pa.int64()),
                    pa.array([len(rows[d]) for d, *_ in part], pa.int64()),
                    pa.array([sequence + at for *_, at, _ in part], pa.int64()),
                    pa.array([offset for *_, offset in part], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids", "length", "doc_tokens", "sequence_id", "offset"])
            sequence += 1 + max(at for *_, at, _ in pieces)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(place, _SCHEMA)
