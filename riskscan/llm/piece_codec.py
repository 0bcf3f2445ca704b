"""SentencePiece ids of texts and back, for merge-type (BPE) vocabularies.

A text starts as single characters. An agenda, ordered by the score of the piece
that two neighbours would make (then from left to right), says which pair joins
next, until no pair is a piece. Characters without a piece become byte pieces.

Texts are cut before spaces that follow another character, because no piece goes
on past such a place, and every distinct chunk is encoded once. The library
encodes the new chunks of each Arrow batch too; a difference stops the job.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscan.llm.chunks import ChunkTable, texts_ids

SPACE = "▁"


def chunk_starts(data: np.ndarray) -> np.ndarray:
    """True at spaces after a character other than a space, and on both sides of line breaks."""
    cut = data == 32
    cut[:1] = False
    cut[1:] &= data[:-1] != 32
    cut[3:] &= (data[2:-1] != 0x81) | (data[1:-2] != 0x96) | (data[:-3] != 0xE2)  # the space sign itself
    line = data == 10
    cut |= line
    cut[1:] |= line[:-1]
    return cut


class PieceModel:
    """A vocabulary file, and the agenda that applies it."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.library.get_piece_size()
        names = self.library.id_to_piece(list(range(size)))
        if any(SPACE in piece.lstrip(SPACE) for piece in names):
            raise ValueError("a piece of this vocabulary goes on past a space")
        if any("\n" in piece for piece in names):
            raise ValueError("a piece of this vocabulary holds a line break")
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in range(size)]
        self.score = {p: self.library.get_score(i) for i, p in enumerate(names) if not special[i]}
        self.id = {p: i for i, p in enumerate(names) if not special[i]}
        self.byte = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        text = [b"" if special[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
        for b, i in enumerate(self.byte):
            text[i] = bytes([b])
        self.is_unknown = np.array([self.library.is_unknown(i) for i in range(size)])
        self.sizes = np.fromiter(map(len, text), np.int64, size)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(text), np.uint8)
        self.table = ChunkTable(self.encode_chunks, chunk_starts)

    def encode_chunk(self, text: str) -> list[int]:
        """Ids of one chunk, in which spaces are already space signs."""
        score = self.score
        symbols: list[str] = list(text)
        after = list(range(1, len(symbols))) + [-1]
        before = list(range(-1, len(symbols) - 1))
        agenda = []
        for left in range(len(symbols) - 1):
            pair = symbols[left] + symbols[left + 1]
            if pair in score:
                agenda.append((-score[pair], left, left + 1, pair))
        heapq.heapify(agenda)
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            if not symbols[left] or after[left] != right or symbols[left] + symbols[right] != pair:
                continue  # one of the two has joined another meanwhile
            symbols[left], symbols[right] = pair, ""
            follow = after[left] = after[right]
            if follow >= 0:
                before[follow] = left
                if (longer := pair + symbols[follow]) in score:
                    heapq.heappush(agenda, (-score[longer], left, follow, longer))
            lead = before[left]
            if lead >= 0 and (longer := symbols[lead] + pair) in score:
                heapq.heappush(agenda, (-score[longer], lead, left, longer))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self.id:
                ids.append(self.id[symbol])
            else:
                ids += [self.byte[b] for b in symbol.encode()]
        return ids

    def encode_chunks(self, chunks: list[bytes]) -> list[list[int]]:
        texts = [chunk.decode() for chunk in chunks]
        found = [self.encode_chunk(text.replace(" ", SPACE)) for text in texts]
        # The library puts a space sign before a text; a line break keeps it off the chunk.
        for text, own, ids in zip(texts, found, self.library.encode(["\n" + t for t in texts], num_threads=1)):
            if ids[2:] != own:
                raise ValueError(f"{text!r}: encoded as {own}, by the library as {ids[2:]}")
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; a sequence that isn't whole characters is left to the library."""
        sizes = self.sizes[ids]
        to = np.cumsum(sizes) - sizes
        data = self.bytes[np.repeat(self.starts[ids] - to, sizes) + np.arange(int(sizes.sum()))].tobytes()
        try:
            if self.is_unknown[ids].any():
                raise ValueError
            text = data.decode()
        except ValueError:
            return self.library.decode(ids.tolist())
        return text[1:] if text[:1] == " " else text


@functools.lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` plus ``ids``: begin id, the text's ids and end id as little-endian 32-bit numbers.

    A NULL or empty text has the begin and end ids only. An input column named
    ``ids`` is replaced.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        begin, end = np.array([[model.library.bos_id()], [model.library.eos_id()]], "<u4")
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
            found = []
            for _, ids, at in texts_ids(texts, model.table):
                ids = ids.astype("<u4")
                found += [b"".join((begin, ids[a:b], end)) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], [*batch.schema.names, "ids"])

    docs = docs.drop("ids")
    return docs.mapInArrow(encode, docs.withColumn("ids", F.lit(b"")).schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Replace ``ids`` (as made by ``encode_pieces``) by ``decoded``, their text; NULL stays NULL."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            ids = (i.as_buffer() for i in columns.pop("ids"))
            columns["decoded"] = pa.array([None if i is None else model.decode(np.frombuffer(i, "<u4")) for i in ids], pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    rest = encoded.drop("decoded")
    return rest.mapInArrow(decode, rest.drop("ids").withColumn("decoded", F.lit("")).schema)
