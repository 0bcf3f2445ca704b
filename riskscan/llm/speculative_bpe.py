"""Byte-pair encoding that guesses a word's tokens and merges only where the guess fails.

The guess takes the longest token at each place of a word. Tokens ``a b`` stand
side by side in an encoding exactly if merging their bytes from scratch never
joins the end of ``a`` with the start of ``b``, and a word's guess is right
exactly if this holds for all its neighbours. Whether it holds follows from how
the two tokens were merged themselves, so all neighbours of a batch are tested at
once with numpy. Words with a failing pair go through the merges one by one.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskscan.llm.byte_bpe import boundaries, special_names
from riskscan.llm.chunks import ChunkTable, texts_ids

_NEVER = np.int64(1 << 40)
#: Chunks that are surely one word: letters, digits or signs, after a space or not.
_ONE_WORD = re.compile(rb" ?(?:[A-Za-z]+|[0-9]+|[!-&(-/:-@\[-`{-~]+)")


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a vocabulary file.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Tokens, the merges that make them, and the encoder that applies both."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters = byte_letters()
        ids = {bytes(letters[c] for c in name): number for name, number in model["vocab"].items()}
        size = self.library.get_vocab_size()
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        pairs = np.array([[model["vocab"][left], model["vocab"][right]] for left, right in merges], np.int64).reshape(-1, 2)
        made = np.array([model["vocab"][left + right] for left, right in merges], np.int64)
        # When each token is made, and of what; single bytes are there from the start.
        self.when = np.full(size, -1, np.int64)
        self.when[made] = np.arange(len(made))
        if len(np.unique(made)) < len(made) or (self.when[pairs].max(axis=1, initial=-1) >= self.when[made]).any():
            raise ValueError("this vocabulary's merges are not in the order in which they build on each other")
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.left[made], self.right[made] = pairs.T
        order = np.argsort(pairs[:, 0] * size + pairs[:, 1])
        self.keys = np.append((pairs[:, 0] * size + pairs[:, 1])[order], _NEVER)
        self.ranks = np.append(order, _NEVER)
        self.merges = {(a, b): (rank, t) for rank, ((a, b), t) in enumerate(zip(pairs.tolist(), made.tolist()))}
        self.byte = [ids[bytes([b])] for b in range(256)]

        # A token that its own bytes do not lead to is never part of an encoding.
        sound = self.when < 0
        for token in made[~self.joins(*pairs.T, before=np.arange(len(made)))].tolist():
            sound[token] = sound[self.left[token]] and sound[self.right[token]]
        self.ids = {text: number for text, number in ids.items() if sound[number]}
        self.reach: dict[bytes, int] = {}
        for text in self.ids:
            self.reach[text[:2]] = max(len(text), self.reach.get(text[:2], 1))

        self.special = special_names(self.library)
        text = dict(zip(ids.values(), ids)) | {number: name for name, number in self.special.items()}
        text = [text.get(number, b"") for number in range(size)]
        self.sizes = np.fromiter(map(len, text), np.int64, size)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(text), np.uint8)
        self.table = ChunkTable(self.encode_chunks, boundaries, list(self.special))

    def joins(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Per pair of tokens: would merging their bytes from scratch join them across the border?

        Only merges earlier than ``before`` count, if given. The merges of both
        tokens are undone from the latest backwards. At each moment the parts next
        to the border join if a merge of theirs comes before those undone so far;
        of equal merges, the one further left comes first.
        """
        found = np.zeros(len(a), bool)
        at, a, b = np.arange(len(a)), a.copy(), b.copy()
        a_until = np.full(len(a), _NEVER) if before is None else before
        b_until = a_until - 1
        while len(at):
            key = a * len(self.when) + b
            place = np.searchsorted(self.keys, key)
            rank = np.where(self.keys[place] == key, self.ranks[place], _NEVER)
            now = (rank < a_until) & (rank <= b_until)
            found[at[now]] = True
            undo_a = self.when[a] > self.when[b]
            a_until, b_until = np.where(undo_a, self.when[a], a_until), np.where(undo_a, b_until, self.when[b])
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            more = ~now & (a >= 0) & (b >= 0)
            at, a, b, a_until, b_until = at[more], a[more], b[more], a_until[more], b_until[more]
        return found

    def guess(self, word: bytes) -> list[int]:
        """The longest token at each place."""
        if (whole := self.ids.get(word)) is not None:
            return [whole]
        found, at, ids = [], 0, self.ids
        while at < len(word):
            for end in range(min(len(word), at + self.reach.get(word[at : at + 2], 1)), at, -1):
                if (token := ids.get(word[at:end])) is not None:
                    break
            found.append(token)
            at = end
        return found

    def merge(self, word: bytes) -> list[int]:
        """The tokens of a word by its merges, the earliest of the vocabulary first."""
        tokens = [self.byte[b] for b in word]
        follow, lead = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        merges = self.merges
        due = [(*merges[pair], at, *pair) for at, pair in enumerate(zip(tokens, tokens[1:])) if pair in merges]
        heapq.heapify(due)
        while due:
            _, made, at, left, right = heapq.heappop(due)
            gone = follow[at]
            if tokens[at] != left or gone >= len(tokens) or tokens[gone] != right:
                continue
            tokens[at], tokens[gone] = made, -1
            after = follow[at] = follow[gone]
            if after < len(tokens):
                lead[after] = at
                if (pair := (made, tokens[after])) in merges:
                    heapq.heappush(due, (*merges[pair], at, *pair))
            if (before := lead[at]) >= 0 and (pair := (tokens[before], made)) in merges:
                heapq.heappush(due, (*merges[pair], before, *pair))
        return [token for token in tokens if token >= 0]

    def words(self, chunk: bytes) -> list[bytes]:
        if _ONE_WORD.fullmatch(chunk):
            return [chunk]
        text = chunk.decode()
        return [text[a:b].encode() for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        found = [self.guess(word) for word in words]
        several = [k for k, tokens in enumerate(found) if len(tokens) > 1]
        if several:
            owner = np.repeat(several, [len(found[k]) for k in several])
            flat = np.fromiter((token for k in several for token in found[k]), np.int64, len(owner))
            pair = np.flatnonzero(owner[1:] == owner[:-1])
            wrong = self.joins(flat[pair], flat[pair + 1])
            for k in np.unique(owner[pair[wrong]]).tolist():
                found[k] = self.merge(words[k])
        return found

    def encode_chunks(self, chunks: list[bytes]) -> list[list[int]]:
        parts = [[] if chunk in self.special else self.words(chunk) for chunk in chunks]
        tokens = iter(self.encode_words([word for part in parts for word in part]))
        own = [[token for _ in part for token in next(tokens)] for part in parts]
        return [[self.special[chunk]] if chunk in self.special else ids for chunk, ids in zip(chunks, own)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that aren't whole characters become replacement characters."""
        sizes = self.sizes[ids]
        to = np.cumsum(sizes) - sizes
        data = self.bytes[np.repeat(self.starts[ids] - to, sizes) + np.arange(int(sizes.sum()))]
        return data.tobytes().decode(errors="replace")


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` plus ``ids``, the token ids of ``text`` as little-endian 32-bit numbers.

    They equal those of the tokenizers library without tokens added around a
    text. A NULL or empty text has no ids (an empty value). An input column named
    ``ids`` is replaced.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = vocabulary(tokenizer_path).table
        for batch in batches:
            for block, ids, at in texts_ids(batch.column("text"), table):
                ids = ids.astype("<u4")
                own = pa.array([ids[a:b].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist())], pa.binary())
                rows = batch.slice(block.rows.start, block.rows.stop - block.rows.start)
                yield pa.RecordBatch.from_arrays([*rows.columns, own], [*batch.schema.names, "ids"])

    docs = docs.drop("ids")
    return docs.mapInArrow(encode, docs.withColumn("ids", F.lit(b"")).schema)


def decode_tokens(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` plus ``decoded``, the text of its ``ids``; NULL stays NULL.

    Special tokens appear by name. An input column named ``decoded`` is replaced.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(tokenizer_path)
        for batch in batches:
            ids = (value.as_buffer() for value in batch.column("ids"))
            texts = pa.array([None if i is None else known.decode(np.frombuffer(i, "<u4")) for i in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    rest = encoded.drop("decoded")
    return rest.mapInArrow(decode, rest.withColumn("decoded", F.lit("")).schema)
