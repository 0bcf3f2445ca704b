"""All stages of the corpus pipeline in a row. Texts, labels and addresses are made up for the test."""

import random

import numpy as np
import pytest

import corpus_pipeline
from riskscan.llm import packing

EXTRA = "grade string, n_words string, n_removed string, expected_grade string, top_grade_probability string, ids string, n_chars long"


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The documents before and after each stage, and the packed pieces."""
    pick = random.Random(8)
    word = lambda: "".join(pick.choices("abcdefgh", k=pick.randint(3, 7)))
    prose = lambda n: "\n".join(" ".join(word() for _ in range(8)) for _ in range(n))
    texts = {k: prose(9) for k in range(300)}
    rude = {k: " ".join([word(), "zzvile", word(), "zzfoul"] * 12) for k in range(300, 400)}
    passage = " ".join(word() for _ in range(40))
    texts[500] = f"{prose(9)}\n\n{passage}\n{prose(3)}"
    texts[501] = f"{prose(9)}\n\n{passage}\n{prose(3)}"
    texts[502] = texts[7].replace("\n", " ", 1)  # the same words
    texts[503] = f"{prose(9)}\nWrite to ann@mail.example.com or so."
    texts[504] = texts[505] = None
    texts[506] = ""
    rows = [(k, text, *[f"{c}{k}" for c in "abcdef"], len(text or "")) for k, text in (texts | rude).items()]
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(rows, f"doc_id long, text string, {EXTRA}")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k < 300), int(k >= 300)) for k in range(400) if k % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    found = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        found.append(corpus_pipeline.stored(stage(spark, found[-1], folder), name.replace(" ", "-")))
    return found


def _by_id(docs):
    return {row.doc_id: row for row in docs.collect()}


def test_columns_of_the_caller_come_back(stages):
    before = _by_id(stages[0])
    for docs in stages[1:-1]:
        assert docs.schema == stages[0].schema
        for doc_id, row in _by_id(docs).items():
            assert tuple(row)[2:8] == tuple(before[doc_id])[2:8]
            assert row.n_chars in (len(row.text or ""), None)


def test_each_stage_does_its_part_and_leaves_clean_texts_alone(stages):
    start, good, single, cut, hidden = map(_by_id, stages[:-1])
    assert not {k for k in good if 300 <= k < 400}
    assert len([k for k in good if k < 300]) > 290
    assert set(good) - set(single) <= {502} and (502 not in good or 502 not in single)
    for doc_id, row in cut.items():
        assert row.text == single[doc_id].text or doc_id == 501
    if 501 in cut and 500 in cut:
        assert len(cut[501].text.split()) == len(start[501].text.split()) - 40
    for doc_id, row in hidden.items():
        assert row.text == (cut[doc_id].text if doc_id != 503 else cut[503].text.replace("ann@mail.example.com", "[EMAIL]"))


def test_the_pieces_hold_all_texts_that_are_left(stages):
    left, sizes = set(_by_id(stages[-2])), {}
    for piece in stages[-1].collect():
        sizes[piece.doc_id] = sizes.get(piece.doc_id, 0) + len(np.frombuffer(piece.ids, "<u4"))
        assert piece.length <= packing.LENGTH
    assert set(sizes) == left
