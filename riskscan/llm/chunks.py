"""Token ids of whole texts from a remembered encoding of their chunks.

Byte-pair encoders never join across certain places, such as the one between a
word and the space after it. Texts are cut there into *chunks*, each chunk is
looked up in a table of those met before, and only new ones are encoded. The
ids of a text are those of its chunks in order, gathered with numpy. The table
lives in the Python worker, is of fixed size and starts anew when it is full.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from riskscan.llm.words import Block, blocks, span_hashes

SLOT_BITS = 21
STORED_IDS = 16_000_000


class ChunkTable:
    """Ids by chunk hash.

    ``encode`` turns distinct chunks (bytes) into their ids; ``cuts`` marks the
    bytes of a block at which a chunk may begin. Each of ``names`` that stands in
    a text is a chunk of its own there.
    """

    def __init__(
        self,
        encode: Callable[[list[bytes]], Sequence[Sequence[int]]],
        cuts: Callable[[np.ndarray], np.ndarray],
        names: Sequence[bytes] = (),
    ):
        self.encode = encode
        self.cuts = cuts
        longest_first = sorted(names, key=len, reverse=True)
        self.names = re.compile(b"|".join(map(re.escape, longest_first))) if names else None
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(1 << SLOT_BITS, np.uint64)
        self.starts = np.zeros(1 << SLOT_BITS, np.int64)
        self.sizes = np.zeros(1 << SLOT_BITS, np.int32)
        self.ids = np.zeros(1 << 20, np.int32)
        self.used = 0

    def _store(self, rows: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        flat = np.fromiter(chain.from_iterable(rows), np.int32, int(sizes.sum()))
        if self.used + len(flat) > len(self.ids):
            self.ids = np.append(self.ids, np.zeros(len(self.ids) + len(flat), np.int32))
        starts = self.used + np.cumsum(sizes) - sizes
        self.ids[self.used : self.used + len(flat)] = flat
        self.used += len(flat)
        return starts, sizes

    def _isolate_names(self, block: Block, edge: np.ndarray) -> None:
        data, at = block.data.tobytes(), 0
        while found := self.names.search(data, at):
            start, end = found.span()
            if np.searchsorted(block.offsets, start, "right") < np.searchsorted(block.offsets, end):
                # It begins in one text and ends in another.
                at = start + 1
                continue
            edge[start:end] = False
            edge[start] = True
            edge[end : end + 1] = True
            at = end

    def block_ids(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, and where each row's begin (one more at the end)."""
        if self.used > STORED_IDS:
            self._clear()
        edge = self.cuts(block.data)
        if self.names:
            self._isolate_names(block, edge)
        edge[block.offsets[:-1][block.offsets[:-1] < len(edge)]] = True
        begin = np.flatnonzero(edge)
        end = np.append(begin[1:], len(edge))[: len(begin)]
        keys = span_hashes(block.data, begin, end) | np.uint64(1)
        slot = (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        start, size = self.starts[slot], self.sizes[slot].astype(np.int64)
        new = np.flatnonzero(self.keys[slot] != keys)
        if len(new):
            distinct, at, back = np.unique(keys[new], return_index=True, return_inverse=True)
            at, data = new[at], block.data.tobytes()
            starts, sizes = self._store(self.encode([data[a:b] for a, b in zip(begin[at].tolist(), end[at].tolist())]))
            start[new], size[new] = starts[back], sizes[back]
            self.keys[slot[at]], self.starts[slot[at]], self.sizes[slot[at]] = distinct, starts, sizes
        to = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(start - to[:-1], size) + np.arange(to[-1])]
        return ids, to[np.searchsorted(begin, block.offsets)]


def texts_ids(texts: pa.Array, table: ChunkTable) -> Iterator[tuple[Block, np.ndarray, np.ndarray]]:
    """Ids of each block of a string column, with the rows' bounds in them."""
    for block in blocks(texts):
        yield block, *table.block_ids(block)
