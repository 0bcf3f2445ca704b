"""The corpus operators against plain versions of themselves, on rows made up for the tests."""

import hashlib
import os
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskscan.llm import licences, merkle, packing, passages, personal_data, piece_codec, quality, queries, similar_sets, token_files, top_vectors
from riskscan.sources.workspace import run_dir

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("abcdefghé", k=pick.randint(1, 4)))
    prose = [[word() for _ in range(pick.randint(1, 120))] for _ in range(60)]
    shared = [word() for _ in range(30)]
    texts = [" ".join(p) for p in prose]
    texts += [" ".join(p[:20] + shared + p[20:]) for p in prose[:15]]
    texts += [" ".join([*p[:-1], "Edited"]) for p in prose[:25]]
    texts += texts[:6]
    return texts + ["", None, " ", "one", "a " * 70, "x" * 40_000, "line\nbreak\n\n\nend 　 ▁   b", "日本語 テスト 😀😀", "\tTab  two   spaces "]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns whose names the operators use themselves."""
    rows = [(3 * k + 1, text, "n", k) for k, text in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, root int").repartition(5)


@pytest.fixture(scope="module")
def texts():
    return {3 * k + 1: text or "" for k, text in enumerate(_texts())}


@pytest.fixture(scope="module")
def byte_ids(texts):
    tokenizer = Tokenizer.from_file(queries.vocabulary(queries.BYTE_TOKENIZER))
    return {k: tokenizer.encode(t, add_special_tokens=False).ids for k, t in texts.items()}


def test_pieces_match_the_library_and_decode(docs, texts):
    path = queries.vocabulary(queries.PIECE_MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = piece_codec.encode_pieces(docs, path)
    for row in encoded.collect():
        expected = library.encode(texts[row.doc_id], add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
    for row in piece_codec.decode_pieces(encoded, path).collect():
        assert row.decoded == library.decode(library.encode(texts[row.doc_id]))


def test_packing_keeps_every_token_once_without_padding(docs, byte_ids):
    pieces = packing.pack_documents(docs, queries.vocabulary(queries.BYTE_TOKENIZER)).collect()
    ids, filled = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        ids[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        filled[p.sequence_id][p.offset] = p.length
        assert p.doc_tokens == len(byte_ids[p.doc_id]) + 1
    for doc_id, expected in byte_ids.items():
        assert sum((part for _, part in sorted(ids[doc_id].items())), []) == [*expected, packing.END_ID]
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces.items()):
            assert offset == at
            at += length
        assert at <= packing.LENGTH and at & (at - 1) == 0


def test_packing_balances_cost():
    sizes = np.array([1000, 24, 512, 512, 256, 256, 256, 256])
    cost = defaultdict(float)
    for _, _, n, sequence, _ in packing.pack(sizes, quadratic=1.0):
        cost[sequence] += n + n * n
    assert max(cost.values()) == 1000 * 1001 + 24 * 25
    assert len(cost) == 3


def test_token_files_return_what_was_written(spark, docs, byte_ids):
    folder = run_dir(spark, "token-files")
    files = token_files.write_token_files(docs, queries.vocabulary(queries.BYTE_TOKENIZER), folder)
    found = {row.doc_id: row for row in token_files.read_token_files(spark, folder, files).collect()}
    start = 0
    for doc_id, ids in sorted(byte_ids.items()):
        assert (found[doc_id].start, found[doc_id].n_tokens) == (start, len(ids) + 1)
        assert np.frombuffer(found[doc_id].ids, "<u4").tolist() == [*ids, token_files.END_ID]
        start += len(ids) + 1
    assert len(found) == len(byte_ids)


def test_token_blocks_hold_large_ids():
    ids = np.array([7, 7, 70_000, 2**31 - 1, *range(70_000)])
    block = token_files.encode_block(np.array([5]), np.array([len(ids)]), ids)
    ((doc_ids, counts, decoded),) = token_files.decode_blocks(memoryview(block * 1))
    assert (doc_ids.tolist(), counts.tolist(), decoded.tolist()) == ([5], [len(ids)], ids.tolist())


def _without_repeats(texts, window=20):
    seen, found = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = SPACE.findall(text)
        gone = set()
        for k in range(len(words) - window + 1):
            if (part := tuple(words[k : k + window])) in seen:
                gone.update(range(k, k + window))
            seen.add(part)
        found[doc_id] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return found


def test_repeated_passages_go_but_for_the_first(docs, texts):
    expected = _without_repeats(texts)
    found = passages.remove_repeated_passages(docs, sketch_bits=20)
    assert found.columns == [*docs.columns, "n_words", "n_removed"]
    rows = found.collect()
    assert {r.doc_id: (r.n_words, r.n_removed, " ".join(SPACE.findall(r.text or ""))) for r in rows} == expected
    assert all((r.text or "") == texts[r.doc_id] for r in rows if not r.n_removed)
    assert sum(removed for _, removed, _ in expected.values()) > 1000


def test_cut_texts_keep_their_white_space(spark, tmp_path):
    passage = " ".join(f"w{k}" for k in range(25))
    texts = {
        1: f"Title\n\n\t{passage}\n",
        2: f"  One\ttwo\n\n{passage} three\n    four  five\n",
        3: f"{passage}\n\nSix\n\n    {passage}\n    seven\n\n{passage}",
        4: passage,
        5: "\ta\n\n  b  c\r\n",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.text for r in passages.remove_repeated_passages(docs, sketch_bits=20).collect()}
    assert found == {1: texts[1], 2: "  One\ttwo\n\nthree\n    four  five\n", 3: "Six\n\n    seven", 4: "", 5: texts[5]}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    digests = {r.doc_id: r.kept_sha256 for r in queries.cut_repeated_passages(spark, str(tmp_path)).collect()}
    assert digests == {k: hashlib.sha256(" ".join(text.split()).encode()).hexdigest() for k, text in found.items()}


def _similar(texts):
    sets = {}
    for doc_id, text in texts.items():
        words = SPACE.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in sets}


def test_similar_documents_are_grouped_exactly(docs, texts):
    expected = _similar(texts)
    found = similar_sets.similar_documents(docs, sketch_bits=20)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected
    assert sum(doc_id != group for doc_id, (_, group) in expected.items()) > 15


def test_sets_of_very_common_shingles_meet_in_more_lots(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "LOT_SETS", 10)
    pick = random.Random(8)
    base = [f"w{k}" for k in range(60)]
    texts = {k: " ".join(f"x{pick.random()}" if pick.random() < 0.03 else w for w in base) for k in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    found = similar_sets.similar_documents(docs, sketch_bits=20)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == _similar(texts)


def test_signature_trees_link_what_pairs_link():
    pick = random.Random(3)
    base = pick.sample(range(2000), 60)
    sets = {k: {x if pick.random() > k % 9 / 30 else pick.randrange(2000) for x in base} for k in range(150)}
    leaves = [similar_sets.Leaf(k, len(s), sum(1 << x for x in s), 0) for k, s in sets.items()]
    tree, pairs = similar_sets.Groups(), similar_sets.Groups()
    list(similar_sets.link_sets(leaves, tree, 80))
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                pairs.join(a, b)
    assert [tree.root(k) for k in sets] == [pairs.root(k) for k in sets]


def test_fingerprints_tell_equal_texts_and_edits(docs, texts):
    found = {row.doc_id: row for row in merkle.compare_with_edits(docs).collect()}
    order = sorted(texts)
    for k, doc_id in enumerate(order):
        text, after = texts[doc_id], texts[order[(k + 1) % len(order)]]
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert found[doc_id].n_chars == len(text)
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[doc_id].fingerprint == found[doc_id].edited_fingerprint) == (text == edited)
    assert len({row.fingerprint for row in found.values()}) == len(set(texts.values()))


def test_changed_paragraphs_are_located(spark):
    pair = spark.createDataFrame([("a\nb\n\nc\nd", "a\nb\n\nc\nD\ne")], "old string, new string")
    changed = merkle.changed_paragraphs(merkle.tree(F.col("old")), merkle.tree(F.col("new")))
    assert [tuple(place) for place in pair.select(changed.alias("at")).first().at] == [(1, 1), (1, 2)]


def test_top_vectors_match_sorted_scores(spark):
    pick = np.random.default_rng(2)
    vectors = {k: pick.normal(size=12).round(1).tolist() for k in range(400)}
    vectors |= {k: vectors[7] for k in range(400, 430)}  # ties
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (None, vectors[1])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for row in top_vectors.top_inner_products(table, F.col("vec_id") % 100 == 0).orderBy("rank").collect():
        found[row.query_id].append((row.vec_id, row.score))
    whole = {k: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for k, v in vectors.items()}
    for query in range(0, 430, 100):
        scores = sorted((-int(whole[k] @ whole[query]), k) for k in whole if k != query)[:10]
        assert found[query] == [(k, -score) for score, k in scores]
    assert set(found) == {0, 100, 200, 300, 400}


#: Made up for the test: no such person, card, host or key exists.
PRIVATE = [
    ("Write to jo.b+x@mail.example.com, not @home or a@b", [("email", 9, 32)]),
    ("at 10.0.0.255 and 1.2.3.256 or 1.2.3", [("ip", 3, 13)]),
    ("pay 4539 1488 0343 6467 or 4539148803436468", [("card", 4, 23)]),
    ("call +1 (017) 555-7713 now, +12 no", [("phone", 5, 22)]),
]


def test_personal_data_of_fixed_forms():
    for text, expected in PRIVATE:
        assert personal_data.fixed_forms(text) == expected


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text):
    return [int(c) for c in text if c.isdigit()]


def _card_number(text):
    digits = _digits(text)[::-1]
    doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)]
    return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0


def test_fixed_forms_equal_plain_patterns():
    pick, parts = random.Random(11), ["1", "1.2", ".33", "25", "255", "4111111111111111", "555", " ", "-", ".", "a", "b.c", "@", "+", "(", ")", "%", "é", "\n"]
    rules = {"email": (EMAIL, lambda m: True), "ip": (IP, lambda m: all(int(p) <= 255 for p in m.split("."))), "card": (CARD, _card_number), "phone": (PHONE, lambda m: 9 <= len(_digits(m)) <= 15)}
    found = set()
    for _ in range(30_000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 16)))
        expected = [(kind, *m.span()) for kind, (form, keep) in rules.items() for m in form.finditer(text) if keep(m[0])]
        assert personal_data.fixed_forms(text) == expected, text
        found.update(kind for kind, _, _ in expected)
    assert found == set(rules)


def test_long_lines_of_numbers_take_linear_time():
    labels = frozenset({"x: _"})
    seconds = []
    for size in (60_000, 480_000):
        start = time.process_time()
        personal_data.personal_data_in("1 " * size + "1x", labels)
        seconds.append(time.process_time() - start)
    assert seconds[1] < 24 * max(seconds[0], 0.01)  # eight times the text; quadratic time would be 64 times


def test_labels_may_be_looked_for_in_several_passes(spark):
    # Made up for the test: no such phone or key exists.
    rows = [(k, f"{label}: +1 (017) 555-77{k}3 x", "p") for k, label in enumerate(["phone", "mobile", "fax", "home"] * 8)]
    rows += [(100, "Fax: 017 555-7713 or home: 017 555-7719", "q"), (101, None, "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, places string")
    expected = {tuple(r) for r in personal_data.redact(docs).collect()}
    assert (100, "Fax: [IDENTIFIER] or home: [IDENTIFIER]", "q") in expected
    assert {tuple(r) for r in personal_data.redact(docs, labels_at_once=2).collect()} == expected
    spans = lambda found: {r.doc_id: r.spans for r in found.collect()}
    assert spans(personal_data.find_personal_data(docs, labels_at_once=2)) == spans(personal_data.find_personal_data(docs))


def test_identifiers_are_learned_from_their_labels(spark):
    key = hashlib.sha256
    rows = [(k, f'é token = "{key(str(k).encode()).hexdigest()}" end') for k in range(20)]
    rows += [(50, "token = 'Z9-unseen-1' at a@b.example.com"), (51, "chapter: version2"), (52, None), (53, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: [tuple(s) for s in row.spans] for row in personal_data.find_personal_data(docs).collect()}
    assert found[50] == [("email", 25, 40), ("identifier", 9, 20)]
    assert found[3] == [("identifier", 11, 75)]
    assert found[51] == found[52] == found[53] == []
    hidden = {row.doc_id: row.text for row in personal_data.redact(docs).collect()}
    assert hidden[50] == "token = '[IDENTIFIER]' at [EMAIL]" and hidden[52] is None


def test_data_of_fixed_forms_teaches_its_labels(spark):
    # Made up for the test: no such person, card or phone exists.
    cards = ["4539 1488 0343 6467", "4111 1111 1111 1111", "5500 0000 0000 0004", "4012 8888 8888 1881", "5105 1051 0510 5100", "4222 2222 2222 2"]
    texts = [f"Phone: +1 (017) 555-77{k}3 x" for k in range(6)] + [f"Card no = {card}." for card in cards]
    texts += [f"E-mail: {name}@mail.example.com" for name in ("ann", "bo", "cy", "dee", "eve", "flo")]
    texts += [f"so please call +1 (017) 555-66{k}3" for k in range(6)] + [f"+1 (017) 555-55{k}3 is mine" for k in range(6)]
    private = {
        "Phone: 017 555-7713": "017 555-7713",
        "Card no = 4539 1488 0343 6460, old": "4539 1488 0343 6460",
        "E-mail: gus@intranet": "gus@intranet",
        "Or please call (017) 555 7719.": "(017) 555 7719",
        "So 017-555-7714 is mine": "017-555-7714",
    }
    plain = ["Chapter: 017 555-7713", "Phone: none known", "we counted 1234567 of them", "E-mail: later"]
    rows = list(enumerate([*texts, *private, *plain]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {rows[r.doc_id][1]: [(s.kind, rows[r.doc_id][1][s.start : s.end]) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert {text: found[text] for text in private} == {text: [("identifier", value)] for text, value in private.items()}
    assert all(found[text] == [] for text in plain)
    assert all(len(found[text]) == 1 and found[text][0][0] != "identifier" for text in texts)


def test_every_row_is_redacted_by_its_own_text(spark):
    # Made up for the test: no such person or phone exists.
    rows = [(None, "Ask ann@mail.example.com"), (7, "Call +1 (017) 555-7713 now"), (7, "A longer text, then bo@mail.example.com"), (7, "Nothing here")]
    hidden = personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(None, "Ask [EMAIL]"), (7, "Call [PHONE] now"), (7, "A longer text, then [EMAIL]"), (7, "Nothing here")]
    assert sorted(map(tuple, hidden), key=str) == sorted(expected, key=str)


def test_licences_are_found_in_other_spellings(spark):
    mit = licences.KNOWN[0][1]
    docs = spark.createDataFrame(
        [
            (1, "Copyright (c) 2020 Nobody\n\n" + mit.upper().replace("SUBLICENSE", "SUB-LICENCE")),
            (2, "Text.\nlicensed under the apache licence, version 2.0"),
            (3, None),
            (4, mit[:-10]),
        ],
        "doc_id long, text string",
    )
    found = licences.scan_licences(docs, licences.known_licences(spark)).collect()
    assert {r.doc_id: (r.license, r.notices) for r in found} == {1: ("MIT", []), 2: (None, ["Apache-2.0"]), 3: (None, []), 4: (None, [])}


def test_whole_licences_and_file_headers_are_found(spark):
    texts = dict(licences.whole_licences()[::-1])
    bsd = texts["BSD-3-Clause"].replace("the University", "Example Works").replace("THE REGENTS AND", "THE COPYRIGHT HOLDERS AND")
    apache = """/*
 * Copyright 2020 Nobody
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 */
int main;"""
    gpl = """import os
# This program is not a paragraph of its own.

# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.

x = 1"""
    rows = [*texts.items(), ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, Nobody\n\n" + bsd.replace("\n3. ", "\n* "))]
    rows += [("Apache-2.0", re.sub(r"\s+", " ", texts["Apache-2.0"][: texts["Apache-2.0"].index("2. Grant")]) + "changed")]
    docs = spark.createDataFrame([*((k, text) for k, (_, text) in enumerate(rows)), (100, apache), (101, gpl)], "doc_id long, text string")
    found = {r.doc_id: (r.license, r.notices) for r in licences.scan_licences(docs, licences.known_licences(spark)).collect()}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0"} <= set(texts)
    assert [found[k][0] for k in range(len(rows))] == [name for name, _ in rows[:-1]] + [None]
    assert found[100] == (None, ["Apache-2.0"]) and found[101] == (None, ["GPL-3.0-or-later"])


def test_grades_hold_for_unseen_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rated = queries.ratings(spark.read.parquet(f"{tables}/labels.parquet"))
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = quality.fit_grades(docs, rated.where("doc_id % 2 = 0"))
    assert (np.diff(model.thresholds) >= 0).all()
    share = F.avg((F.col("top_grade_probability") >= 0.5).cast("int"))
    unseen = quality.grade_documents(docs, model).join(rated.where("doc_id % 2 = 1"), "doc_id")
    kept = dict(unseen.groupBy("grade").agg(share).collect())
    # Half the labels are about 2,000 ratings, and a quarter of the toxic texts hold no telling word.
    assert kept[2] > 0.97 and kept[1] < 0.3 and kept[0] < 0.2


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("doc_id < 0")
    path = queries.vocabulary(queries.BYTE_TOKENIZER)
    folder = run_dir(spark, "token-files")
    results = [
        similar_sets.similar_documents(none, sketch_bits=20),
        passages.remove_repeated_passages(none, sketch_bits=20),
        merkle.compare_with_edits(none),
        personal_data.redact(none),
        packing.pack_documents(none, path),
        licences.scan_licences(none, licences.known_licences(spark)),
        piece_codec.encode_pieces(none, queries.vocabulary(queries.PIECE_MODEL)),
        quality.grade_documents(none, quality.fit_grades(none, none.selectExpr("doc_id", "root as grade"))),
        top_vectors.top_inner_products(none.selectExpr("doc_id as vec_id", "array(1f) as embedding"), F.lit(True)),
    ]
    assert all(result.isEmpty() for result in results)
    assert token_files.write_token_files(none, path, folder).isEmpty()
