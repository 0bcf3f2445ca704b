"""Removal of passages that repeat across or within documents.

A *window* is ``WINDOW`` consecutive words of one document. A word goes when a
window over it has the same words as a window that starts earlier (in a document
with a smaller id, or further up in the same one), so the first occurrence of
every passage stays. All windows are judged on the texts as they come in.

1. Every window is stood for by an *anchor*, the n-gram in it with the smallest
   hash. Equal windows have equal anchors, and neighbours mostly share theirs,
   so about one word in seven carries one. A count-min sketch of the anchors
   (``repeats``) tells which may occur more than once.
2. Only windows over such anchors are grouped by a 128-bit hash, which finds the
   document that has each one first. Spark adds up before the shuffle, so a
   passage in a third of all documents is one row a task.
3. Each document gets the hashes of the windows it has first; every other
   window picked in step 2 is a repeat.

Rows with NULL text keep it and have no words. ``doc_id`` must be unique and not
NULL; a row without one is returned as it came.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscan.llm import repeats
from riskscan.llm.words import Block, Words, blocks, mix, ngrams, within_rows, words

WINDOW = 20
ANCHOR = 8
_PLACE = np.uint64((1 << 24) - 1)


def _anchors(found: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of a block (their first words), the place of each one's anchor, and all n-gram hashes.

    Of equal n-grams the last one counts, so every occurrence of a window has
    an anchor at the same distance.
    """
    at = within_rows(found.first, window)
    grams = ngrams(found.hashes, anchor)
    if not len(at):
        return at, at, grams
    span = window - anchor + 1
    low = (grams & ~_PLACE) | (_PLACE - (np.arange(len(grams), dtype=np.uint64) & _PLACE))
    width = 1
    while width * 2 <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < span:
        low = np.minimum(low[: len(low) - (span - width)], low[span - width :])
    offset = (_PLACE - (low[at] & _PLACE)).astype(np.int64)
    place = at + ((offset - at) & int(_PLACE))
    return at, place, grams


def _candidates(found: Words, bitmap: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that may be repeated: their first words and hashes."""
    at, place, grams = _anchors(found, window, anchor)
    if not len(at):
        return at, grams[:0]
    at = at[repeats.maybe_repeated(grams[place], bitmap)]
    return at, ngrams(found.hashes, window)[at] if len(at) else grams[:0]


def _without(text: bytes, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray) -> bytes:
    """``text`` without the words that are not ``kept``, white space between the others as it was.

    Of the white space before and after a cut, that with more line breaks stays,
    so paragraphs remain apart; if equal, that after it, which indents the next word.
    """
    if not kept.any():
        return b""
    parts, done = [], 0
    cuts = np.flatnonzero(np.diff(np.concatenate([[True], kept, [True]]))).reshape(-1, 2)
    for first, after in cuts.tolist():
        if first == 0:
            start, end = starts[0], starts[after]
        elif after == len(kept):
            start, end = ends[first - 1], ends[-1]
        elif text.count(b"\n", ends[first - 1], starts[first]) > text.count(b"\n", ends[after - 1], starts[after]):
            start, end = starts[first], starts[after]
        else:
            start, end = ends[first - 1], ends[after - 1]
        parts.append(text[done:start])
        done = end
    return b"".join([*parts, text[done:]])


def _keep(block: Block, found: Words, kept: np.ndarray) -> list[bytes]:
    """Each row's text without the words that go; rows that lose none are unchanged."""
    data, at = block.data.tobytes(), block.offsets.tolist()
    texts = [data[a:b] for a, b in zip(at[:-1], at[1:])]
    for row in np.unique(np.searchsorted(found.first, np.flatnonzero(~kept), "right") - 1).tolist():
        own = slice(found.first[row], found.first[row + 1])
        texts[row] = _without(texts[row], found.starts[own] - at[row], found.ends[own] - at[row], kept[own])
    return texts


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, sketch_bits: int = repeats.BITS
) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``n_words`` and ``n_removed``.

    Texts without a repeat are unchanged; the others keep the white space between
    the words that stay. A text that loses all its words becomes empty.
    Columns named ``n_words`` or ``n_removed`` in the input are replaced.
    """

    def anchors_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in blocks(batch.column(0)):
            _, place, grams = _anchors(words(block), window, anchor)
            yield grams[np.unique(place)]

    bits = repeats.repeated_cells(docs.where("doc_id is not null").select("text"), anchors_of, sketch_bits)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(1)):
                found = words(block)
                at, hashes = _candidates(found, bits.value, window, anchor)
                if len(at):
                    row = np.searchsorted(found.first, at, "right") - 1
                    other = ngrams(mix(found.hashes), window)[at]
                    columns = [hashes.view(np.int64), other.view(np.int64), ids[block.rows][row]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["h", "g", "doc_id"])

    first = (
        docs.where("doc_id is not null")
        .select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(windows, "h long, g long, doc_id long")
        .groupBy("h", "g")
        .agg(F.min("doc_id").alias("_first_in"))
        .groupBy("_first_in")
        .agg(F.collect_list("h").alias("_firsts"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            firsts, has_id = columns.pop("_firsts"), columns.pop("_has_id").to_numpy(zero_copy_only=False)
            has_text = columns["text"].is_valid().to_numpy(zero_copy_only=False)
            texts, n_words, n_removed = [], [], []
            for block in blocks(columns["text"]):
                found = words(block)
                at, hashes = _candidates(found, bits.value, window, anchor)
                row = np.searchsorted(found.first, at, "right") - 1
                repeat = np.zeros(len(at), bool)
                for r in np.unique(row).tolist():
                    lo, hi = np.searchsorted(row, [r, r + 1])
                    own = firsts[block.rows.start + r].values
                    _, earliest = np.unique(hashes[lo:hi], return_index=True)
                    again = np.ones(hi - lo, bool)
                    again[earliest] = False
                    if own is None:
                        again[:] = True
                    else:
                        again |= ~np.isin(hashes[lo:hi], own.to_numpy(zero_copy_only=False).view(np.uint64))
                    repeat[lo:hi] = again & has_id[block.rows.start + r]
                cover = np.zeros(len(found.starts) + 1, np.int64)
                np.add.at(cover, at[repeat], 1)
                np.subtract.at(cover, at[repeat] + window, 1)
                kept = np.cumsum(cover[:-1]) == 0
                texts += _keep(block, found, kept)
                count = np.diff(found.first)
                n_words.append(count)
                n_removed.append(count - np.diff(np.concatenate([[0], np.cumsum(kept)])[found.first]))
            texts = pa.array(texts, pa.binary(), mask=~has_text).cast(pa.string())
            columns |= {"text": texts, "n_words": pa.array(np.concatenate(n_words)), "n_removed": pa.array(np.concatenate(n_removed))}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kept = docs.drop("n_words", "n_removed")
    joined = kept.join(first, kept.doc_id == first._first_in, "left").drop("_first_in")
    joined = joined.withColumn("_has_id", F.col("doc_id").isNotNull())
    schema = kept.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return joined.mapInArrow(cut, schema)
