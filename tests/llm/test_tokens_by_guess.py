"""Byte-pair encoding by guess and check, against the tokenizers library. All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskscan.llm import byte_bpe, packing, queries, speculative_bpe

PIECES = [*"aaaabcdeht ' \n\t09!?.-éü日😀　²", " the", "<|endoftext|>", "<|endof", "text|>", "  ", "'s", "ing", "\r\n"]


@pytest.fixture(scope="module")
def path():
    return queries.vocabulary(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(7)
    made = ["".join(pick.choices(PIECES, k=pick.randint(0, 40))) for _ in range(4000)]
    letters = "".join(pick.choices("abcdefghijklmnopqrstuvwxyzABCDEF0123456789+/", k=50_000))
    return [*made, None, "", " ", "x" * 20_000, "ab" * 9_000, " " * 3_000, letters, "<|endof", "text|>"]


def test_ids_and_texts_equal_the_library(spark, path, texts):
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(k, text, "old") for k, text in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = speculative_bpe.encode_tokens(docs.repartition(3), path)
    found = speculative_bpe.decode_tokens(encoded, path).collect()
    assert len(found) == len(texts)
    for row in found:
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False) == (texts[row.doc_id] or "")


def test_broken_characters_decode_as_in_the_library(path):
    library, own, pick = Tokenizer.from_file(path), speculative_bpe.vocabulary(path), random.Random(3)
    for _ in range(500):
        ids = [pick.randrange(library.get_vocab_size()) for _ in range(4)]
        assert own.decode(np.array(ids)) == library.decode(ids, skip_special_tokens=False)


def test_guesses_fail_only_where_neighbours_join(path):
    """Neighbours join exactly if the encoding of their text differs from them."""
    library, own, pick = Tokenizer.from_file(path), speculative_bpe.vocabulary(path), random.Random(5)
    words = [text for text in own.ids if text.isalpha()]
    pairs = [(pick.choice(words), pick.choice(words)) for _ in range(2000)]
    a, b = (np.array([own.ids[pair[side]] for pair in pairs]) for side in (0, 1))
    joined = own.joins(a, b).tolist()
    assert any(joined) and not all(joined)
    for pair, x, y, found in zip(pairs, a.tolist(), b.tolist(), joined):
        assert found == (library.encode((pair[0] + pair[1]).decode(), add_special_tokens=False).ids != [x, y])


def test_names_of_special_tokens_stay_whole_in_other_encoders(spark, path, texts):
    """Packed ids equal the library's too, also where a name begins or ends a text."""
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    own = {}
    for piece in packing.pack_documents(docs, path).collect():
        own.setdefault(piece.doc_id, {})[piece.start] = np.frombuffer(piece.ids, "<u4").tolist()
    for doc_id, parts in own.items():
        expected = library.encode(texts[doc_id] or "", add_special_tokens=False).ids
        assert sum((part for _, part in sorted(parts.items())), []) == [*expected, packing.END_ID]


def test_special_tokens_that_take_spaces_are_refused(path, tmp_path):
    library = Tokenizer.from_file(path)
    from tokenizers import AddedToken

    library.add_special_tokens([AddedToken("<pad>", lstrip=True)])
    changed = os.path.join(tmp_path, "changed.json")
    library.save(changed)
    with pytest.raises(ValueError, match="surroundings"):
        byte_bpe.special_names(Tokenizer.from_file(changed))
