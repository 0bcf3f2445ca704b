"""Token ids in compact binary files, written and read by Spark tasks.

A file is a run of blocks. A block holds whole documents: a header of four
little-endian 64-bit numbers (documents, ids, distinct ids, data bytes), then

* the documents' ids and token counts (64-bit each),
* the distinct token ids by falling frequency, ties by id (32-bit),
* control bytes: two bits a token, how many bytes more than one its rank takes,
* data bytes: the ranks, in as few whole bytes each as they need.

Common tokens have small ranks and take a byte. Reading looks up the four lengths
of each control byte in a table, so numpy decodes a block at once.

Documents are ordered by a range shuffle, so files in the order of their names
hold ascending document ids. Files are started anew at ``FILE_BYTES``. A task
writes under a name of its own and renames when done, so a repeated task leaves
the same files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskscan.llm.byte_bpe import encode_texts

END_ID = 2
FILE_BYTES = 32 << 20
_EXTRA = np.array([[byte >> shift & 3 for shift in (0, 2, 4, 6)] for byte in range(256)], np.uint8)
_NO_ID = np.iinfo(np.int64).min  # stands for a NULL document id


def encode_block(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """A block of whole documents: their ids, token counts and all their token ids."""
    distinct, rank, frequency = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-frequency, kind="stable")
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order))
    rank = place[rank]
    extra = (rank > 0xFF).astype(np.uint8) + (rank > 0xFFFF) + (rank > 0xFFFFFF)
    spread = np.zeros((-len(rank) % 4) + len(rank), np.uint8)
    spread[: len(rank)] = extra
    control = (spread.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    data = rank.astype("<u4").view(np.uint8).reshape(-1, 4)[used]
    head = np.array([len(doc_ids), len(ids), len(distinct), len(data)], "<i8")
    parts = (head, doc_ids.astype("<i8"), counts.astype("<i8"), distinct[order].astype("<u4"), control, data)
    return b"".join(part.tobytes() for part in parts)


def decode_blocks(content: memoryview) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, token counts, token ids) of each block of a file."""
    at = 0

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(content, kind, count, at)
        at += found.nbytes
        return found

    while at < len(content):
        n_docs, n_ids, n_distinct, n_data = take("<i8", 4).tolist()
        doc_ids, counts, distinct = take("<i8", n_docs), take("<i8", n_docs), take("<u4", n_distinct)
        extra = _EXTRA[take("u1", -(-n_ids // 4))].ravel()[:n_ids]
        data = take("u1", n_data)
        start = np.cumsum(extra + 1, dtype=np.int64) - extra - 1
        rank = data[start].astype(np.uint32)
        for more in (1, 2, 3):
            longer = np.flatnonzero(extra >= more)
            if not len(longer):
                break
            rank[longer] |= data[start[longer] + more].astype(np.uint32) << np.uint32(8 * more)
        yield doc_ids, counts, distinct[rank]


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode every text and write it, followed by ``end_id``, to ``folder``.

    ``folder`` must be new and reachable by all executors. Returns the finished
    files: ``file``, ``n_docs``, ``n_tokens``. NULL texts count as empty; rows
    with a NULL ``doc_id`` come first. Rows with equal ids follow one another.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        part, attempt, number = TaskContext.get().partitionId(), uuid.uuid4().hex, 0
        held: list[bytes] = []
        size = docs_in = tokens_in = 0

        def finish() -> pa.RecordBatch:
            name = f"part-{part:06d}-{number:06d}.ids"
            with store.open_output_stream(f"{path}/.{attempt}-{name}") as out:
                for block in held:
                    out.write(block)
            store.move(f"{path}/.{attempt}-{name}", f"{path}/{name}")
            return pa.RecordBatch.from_pylist([{"file": name, "n_docs": docs_in, "n_tokens": tokens_in}])

        for batch in batches:
            names = batch.column(0).to_numpy(zero_copy_only=False)
            for block, ids, at in encode_texts(batch.column(1), tokenizer_path):
                held.append(encode_block(names[block.rows], np.diff(at) + 1, np.insert(ids, at[1:], end_id)))
                size, docs_in, tokens_in = size + len(held[-1]), docs_in + len(at) - 1, tokens_in + len(ids) + len(at) - 1
                if size >= FILE_BYTES:
                    yield finish()
                    held, number = [], number + 1
                    size = docs_in = tokens_in = 0
        if held:
            yield finish()

    files = (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write, "file string, n_docs long, n_tokens long")
    )
    # Written once: reading the list again must not write the files again.
    files.write.parquet(f"{folder}-list")
    return docs.sparkSession.read.parquet(f"{folder}-list")


def read_token_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (tokens of all before it), ``n_tokens``, ``ids``.

    ``ids`` are little-endian 32-bit numbers. ``files`` is the list that the
    writer returned; it has a row for every 32 MB, which one task adds up.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                start = 0
                for doc_ids, counts, ids in decode_blocks(memoryview(content.as_buffer())):
                    stop = np.cumsum(counts)
                    ids = ids.astype("<u4")
                    texts = [ids[a:b].tobytes() for a, b in zip((stop - counts).tolist(), stop.tolist())]
                    columns = {
                        "file": pa.array([path.rpartition("/")[2]] * len(counts)),
                        "doc_id": pa.array(doc_ids, mask=doc_ids == _NO_ID),
                        "in_file": pa.array(start + stop - counts),
                        "n_tokens": pa.array(counts),
                        "ids": pa.array(texts, pa.binary()),
                    }
                    yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
                    start += int(stop[-1])

    before = F.sum("n_tokens").over(W.orderBy("file").rowsBetween(W.unboundedPreceding, -1))
    starts = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "part-*.ids")
        .load(folder)
        .select("path", "content")
        .mapInArrow(read, "file string, doc_id long, in_file long, n_tokens long, ids binary")
        .join(starts, "file")
        .select("doc_id", (F.col("before") + F.col("in_file")).alias("start"), "n_tokens", "ids")
    )
