"""Personal data in texts: fixed forms, and identifiers learned from the words around them.

E-mail and IP addresses, payment cards and phone numbers have forms of their own
(``BASE``). Other identifiers are recognised by what stands around them. These
*labels* are learned from the corpus itself:

1. Data of a fixed form, and everything else that is written like an identifier or
   a number, is listed with its labels: a word with a mark before it, such as
   ``phone:`` or ``token =``, or else the two words before it; and the two after it.
   Data of a fixed form and long keys of hexadecimal digits are the seeds.
2. Spark scores the graph of labels and values in turns: a label is as good as
   the mean score of its values, and a value as good as its labels together.
3. Labels that score at least ``CONFIDENCE`` with ``SUPPORT`` values or more mark
   every value beside them as an ``identifier``.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscan.sources.workspace import stored

BASE = ("email", "ip", "card", "phone")
FOUND = "identifier"
ROUNDS = 3
CONFIDENCE = 0.8
SUPPORT = 5
LABELS_AT_ONCE = 500_000
_SMOOTHING = 0.5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_WORD_VALUE = r"[_+/.@-]*+(?P<word>(?=[A-Za-z_+/.-]*+[0-9@])[A-Za-z0-9](?:[A-Za-z0-9_+/@-]|\.(?=[A-Za-z0-9_+/@-]))++)"
_ALONE = r"(?<![\w+/.@-])"
#: Groups of digits as in phone and card numbers, with nothing else attached, or one word with a digit or "@" in it.
_VALUE = re.compile(
    rf"{_ALONE}(?:(?P<run>[+(]{{0,2}}[0-9](?:[ ().-]{{0,3}}[0-9])++)(?P<alone>(?![\w@/+-]|:[0-9]))?|{_WORD_VALUE})"
)
_WORD = re.compile(_ALONE + _WORD_VALUE)
_LEAST = 6
_MARKED = re.compile(r"""([^\W\d_]{2,24})[ \t"']{0,2}([:=#])[ \t]{0,2}["'(]?\Z""")
_BEFORE = re.compile(r"""(?:([^\W\d_]{1,24})[ \t]{1,2})?([^\W\d_]{1,24})[ \t]{1,2}["'(]?\Z""")
_AFTER = re.compile(r"""["')]?[ \t]{1,2}([^\W\d_]{1,24})(?:[ \t]{1,2}([^\W\d_]{1,24}))?""")
_KEY = re.compile(r"(?=.*[0-9])(?=.*[a-fA-F])[0-9a-fA-F]{32,}")

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    # Only one "@" is in an address, so looking around each is linear in the text.
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def fixed_forms(text: str) -> list[Span]:
    """Data of the ``BASE`` kinds: kind by kind, then by place."""
    found = list(_emails(text))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m.groups()):
                found.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 13:
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and _luhn(digits):
                    found.append(("card", *m.span()))
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


def _labels(text: str, start: int, end: int) -> Iterator[str]:
    """What stands before and after a value, in lower case; ``_`` is the value's place."""
    if marked := _MARKED.search(text, max(0, start - 32), start):
        yield f"{marked[1]}{marked[2]}_".lower()
    elif before := _BEFORE.search(text, max(0, start - 53), start):
        yield " ".join([*filter(None, before.groups()), "_"]).lower()
    if after := _AFTER.match(text, end):
        yield " ".join(["_", *filter(None, after.groups())]).lower()


def _values(text: str) -> Iterator[tuple[int, int]]:
    """Places of everything that is written like an identifier or a number."""
    at = refused = 0
    while True:
        if at < refused:
            # No part of a refused run of digits is a number either, so only words are looked for in it.
            word = _WORD.search(text, at, refused + 2)
            if word and word.start() < refused:
                word = _WORD.match(text, word.start())
                yield word.span("word")
                at = word.end()
                continue
            at = refused
        if not (found := _VALUE.search(text, at)):
            return
        if found["run"] is not None and found["alone"] is None:
            at, refused = found.start(), found.end()
            continue
        yield found.span("word" if found["run"] is None else "run")
        at = found.end()


def labelled_values(text: str, base: list[Span]) -> Iterator[tuple[str, bool, int, int]]:
    """Values with each of their labels: label, whether the value is a seed, start, end.

    They are the spans in ``base``, and other values that don't overlap any of these.
    """
    for _, start, end in base:
        for label in _labels(text, start, end):
            yield label, True, start, end
    taken = sorted((start, end) for _, start, end in base)
    reach = list(accumulate((end for _, end in taken), max))
    for start, end in _values(text):
        before = bisect_left(taken, (end,))
        if end - start >= _LEAST and not (before and reach[before - 1] > start):
            seed = bool(_KEY.fullmatch(text, start, end))
            for label in _labels(text, start, end):
                yield label, seed, start, end


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels, values, seeds = [], [], []
        for text in batch.column(0).to_pylist():
            for label, seed, start, end in labelled_values(text, fixed_forms(text)):
                labels.append(label)
                values.append(int.from_bytes(blake2b(text[start:end].encode(), digest_size=8).digest(), "little", signed=True))
                seeds.append(seed)
        columns = [pa.array(labels, pa.string()), pa.array(values, pa.int64()), pa.array(seeds, pa.bool_())]
        yield pa.RecordBatch.from_arrays(columns, ["label", "value", "seed"])


def trusted_labels(edges: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Score ``edges`` (``label, value, seed``, each pair once) in turns; returns good labels."""
    scores = edges.select("label", "value", F.col("seed").cast("double").alias("score"))
    for turn in range(rounds):
        labels = scores.groupBy("label").agg(
            (F.sum("score") / (F.count("*") + _SMOOTHING)).alias("trust"), F.count("*").alias("values")
        )
        if turn + 1 < rounds:
            joint = 1 - F.exp(F.sum(F.log1p(-F.least("trust", F.lit(0.999)))))
            values = edges.join(labels, "label").groupBy("value").agg(F.greatest(F.max(F.col("seed").cast("double")), joint).alias("score"))
            scores = edges.select("label", "value").join(values, "value")
    return labels.where((F.col("trust") >= CONFIDENCE) & (F.col("values") >= SUPPORT)).select("label")


def learn_labels(docs: DataFrame) -> DataFrame:
    """``label``: those that mark identifiers in the texts of ``docs``."""
    found = docs.where("text is not null").select("text").mapInArrow(_edges, "label string, value long, seed boolean")
    edges = stored(found.groupBy("label", "value").agg(F.max("seed").alias("seed")), "labels")
    return stored(trusted_labels(edges), "trusted-labels")


def identifiers_in(text: str, labels: frozenset[str], base: list[Span]) -> set[tuple[int, int]]:
    """Places beside one of ``labels`` that hold no data of a fixed form."""
    if not labels:
        return set()
    return {(start, end) for label, _, start, end in labelled_values(text, base) if label in labels} - {span[1:] for span in base}


def _with_places(docs: DataFrame, places: str, labels_at_once: int) -> tuple[DataFrame, frozenset[str]]:
    """``docs`` plus ``places`` of identifiers, and the labels that remain to be looked for.

    No task holds more than about ``labels_at_once`` labels. If there are more, all
    but the last lot are looked for here, in a pass over the texts for each.
    """
    known = learn_labels(docs)
    lots = -(-known.count() // labels_at_once)
    docs = docs.withColumn(places, F.array().cast("array<struct<start:int,end:int>>"))
    labels: frozenset[str] = frozenset()
    for lot in range(lots):
        if lot:
            docs = stored(docs.mapInArrow(_looking_for(labels, places), docs.schema), "identifiers")
        own = known.where(F.pmod(F.xxhash64("label"), F.lit(lots)) == lot)
        labels = frozenset(row.label for row in own.toLocalIterator())
    return docs, labels


def _looking_for(labels: frozenset[str], places: str):
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            found = []
            for text, before in zip(columns["text"].to_pylist(), columns[places].to_pylist()):
                new = identifiers_in(text or "", labels, fixed_forms(text or ""))
                found.append([*before, *({"start": start, "end": end} for start, end in new)])
            columns[places] = pa.array(found, batch.schema.field(places).type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return look


def personal_data_in(text: str, labels: frozenset[str], places: Sequence[dict] = ()) -> list[Span]:
    """Data of fixed forms, then identifiers beside one of ``labels`` or at ``places``."""
    base = fixed_forms(text)
    learned = identifiers_in(text, labels, base) | {(place["start"], place["end"]) for place in places}
    return base + [(FOUND, *place) for place in sorted(learned)]


def find_personal_data(docs: DataFrame, labels_at_once: int = LABELS_AT_ONCE) -> DataFrame:
    """``doc_id`` and ``spans``: all personal data of each text, kind by kind, then by place.

    Places count characters; ends are exclusive. Learned identifiers never overlap
    data of a fixed form. A NULL or empty text has none.
    """
    docs, labels = _with_places(docs.selectExpr("cast(doc_id as long) doc_id", "text"), "places", labels_at_once)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            found = [personal_data_in(text or "", labels, places) for text, places in rows]
            spans = [[dict(zip(("kind", "start", "end"), span)) for span in row] for row in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS)], ["doc_id", "spans"])

    return docs.mapInArrow(find, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")


def of_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def printed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, labels_at_once: int = LABELS_AT_ONCE) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind, such as ``[EMAIL]``.

    Overlapping data becomes one mark, that of the first. Other columns stay. Each
    row is handled by its own text alone, so ``doc_id`` may repeat, be NULL or be absent.
    """
    column = "places" + "_" * max(map(len, docs.columns))  # longer than any name in use
    marked, labels = _with_places(docs, column, labels_at_once)

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            texts, places = columns["text"].to_pylist(), columns.pop(column).to_pylist()
            for row, text in enumerate(texts):
                if text and (spans := personal_data_in(text, labels, places[row])):
                    parts, done = [], 0
                    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
                        if start >= done:
                            parts += [text[done:start], f"[{kind.upper()}]"]
                        done = max(done, end)
                    texts[row] = "".join(parts) + text[done:]
            columns["text"] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return marked.mapInArrow(hide, docs.schema)
