"""Byte-level BPE ids by the tokenizers library, each distinct chunk encoded once.

The pattern that splits a text before byte-pair merging lets a token begin with
white space but never go on past any that follows something else, and keeps
letters, digits and other signs apart. So a text may be cut before white space
that follows another character, and where ASCII letters, digits and signs meet
(but for apostrophes, which belong to contractions). Its ids are those of the pieces.
Names of special tokens, such as ``<|endoftext|>``, stand for these tokens in a text too.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from riskscan.llm.chunks import ChunkTable, texts_ids
from riskscan.llm.words import Block

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BLANK_OR_CONTROL = np.zeros(256, bool)
_BLANK_OR_CONTROL[:33] = True

_KIND = np.zeros(256, np.uint8)  # ASCII signs 1, digits 2, letters 3; 0 joins with anything
_KIND[33:127] = 1
_KIND[48:58] = 2
_KIND[65:91] = _KIND[97:123] = 3
_KIND[39] = 0


def boundaries(data: np.ndarray) -> np.ndarray:
    """True where a token surely begins.

    White space beyond ASCII is coded by two bytes of which the first is C2, or
    by three of which the first is E1, E2 or E3; after such bytes no cut is made.
    """
    cut = _SPACE[data]
    cut[:1] = False
    cut[1:] &= ~_BLANK_OR_CONTROL[data[:-1]]
    cut[2:] &= data[:-2] != 0xC2
    cut[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    kind = _KIND[data]
    cut[1:] |= (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
    return cut


def special_names(tokenizer: Tokenizer) -> dict[bytes, int]:
    """Ids of the tokens that are found by name before a text is split into words."""
    added = tokenizer.get_added_tokens_decoder()
    if any(token.lstrip or token.rstrip or token.single_word for token in added.values()):
        raise ValueError("a special token of this vocabulary takes its surroundings into account")
    return {token.content.encode(): number for number, token in added.items()}


@functools.lru_cache(maxsize=2)
def _table(path: str) -> ChunkTable:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task a core already
    tokenizer = Tokenizer.from_file(path)

    def encode(chunks: list[bytes]) -> list[list[int]]:
        texts = [chunk.decode() for chunk in chunks]
        return [found.ids for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return ChunkTable(encode, boundaries, list(special_names(tokenizer)))


def encode_texts(texts: pa.Array, path: str) -> Iterator[tuple[Block, np.ndarray, np.ndarray]]:
    """Ids of a string column with the tokenizer file at ``path``, block by block."""
    return texts_ids(texts, _table(path))
