"""Words and word n-grams of Arrow text columns, hashed with numpy.

Texts are handled in blocks of whole rows, about a megabyte at a time, so the
temporary arrays stay small whatever the size of a batch; a longer text makes a
block of its own. A word is a run of bytes other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
#: Bytes that belong to words: all but white space, or only letters, digits and non-ASCII ones.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
LETTERS = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[65:91] = _BYTE[97:123]


class Block(NamedTuple):
    """``rows`` of a batch: their bytes, and where each begins and ends in them."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word bounds in a block's bytes, word hashes, and each row's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole rows; NULL counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + block_bytes, "right")) - 1)
        stop = min(stop, len(texts))
        yield Block(slice(row, stop), data[at[row] : at[stop]], at[row : stop + 1] - at[row])
        row = stop


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the multiplier and of its inverse, modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        _powers = tuple(
            np.multiply.accumulate(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)))
            for base in (_MULTIPLIER, _INVERSE)
        )
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over the whole value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hash of each byte span; equal bytes have equal hashes anywhere."""
    powers, inverses = _powers_to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_BYTE if lower else _BYTE)[data] * powers[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverses[starts])


def words(block: Block, lower: bool = False, of: np.ndarray = NOT_SPACE) -> Words:
    """The words of a block, made of bytes in ``of``; ``lower`` hashes A-Z like a-z."""
    inside = of[block.data]
    edges = block.offsets[(block.offsets > 0) & (block.offsets < len(inside))]
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    before[edges] = False
    after = np.append(inside, False)
    after[edges] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    hashes = span_hashes(block.data, starts, ends, lower)
    return Words(starts, ends, hashes, np.searchsorted(starts, block.offsets))


def ngrams(hashes: np.ndarray, n: int, multiplier: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Hash of the ``n`` words from each position on, row ends not considered."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total *= np.uint64(multiplier)
        total += hashes[k : k + count]
    return mix(total)


def within_rows(first: np.ndarray, n: int) -> np.ndarray:
    """Positions whose ``n`` words all belong to one row, ascending."""
    ends = np.repeat(first[1:], np.diff(first))
    at = np.arange(len(ends))
    return at[at + n <= ends]
