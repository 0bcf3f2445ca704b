"""Licence scans: texts, paragraphs and lines that are, word for word, a known licence or notice.

A text is brought into a canonical form: lower case, no lines that only state a
copyright, no list marks or punctuation, one spelling for equivalent words, and one
name for the holders that a licence speaks of. Its digest is looked up, by a hash
join, among the digests of the known texts. Whole licences are in the folder
``licence_texts``, a file for each, named by its SPDX identifier.
"""

from __future__ import annotations

from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words that licence comparison treats as the same, without punctuation, as (spelling, canonical form).
SPELLINGS = (
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non infringement", "noninfringement"),
    ("non commercial", "noncommercial"),
    ("copyright owner", "copyright holder"),
    ("https ", "http "),
)
#: Places where a licence names its holders, as (pattern, canonical form).
HOLDERS = (
    (r"neither the name (?:of )?(?:[^ ]++ ){1,20}?nor the names of", "neither the name of the holder nor the names of"),
    (r"software is provided by (?:[^ ]++ ){1,20}?as is", "software is provided by the holder as is"),
    (r"in no event shall (?:[^ ]++ ){1,20}?be liable", "in no event shall the holder be liable"),
)
#: Lines that only state a copyright or its holder's address, and marks of list items. "(c) You" is an item.
_LINE_STARTS = (
    r"(?m)^[ \t#*/;%-]*+(?:(?:copyright (?:\(c\)|©|[0-9\[<{])|\(c\)(?! you)|©|all rights reserved|51 franklin st|59 temple pl)[^\n]*+"
    r"|\(?(?:[0-9]{1,2}|[a-z])[.)][ \t])"
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted"""
_ISC_REST = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO
THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""

_GNU_HEADER = """This {what} is free software; you can redistribute it and/or modify it under the terms of the
GNU {name} as published by the Free Software Foundation; either version {version} of the License, or
(at your option) any later version."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at"""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://{www}mozilla.org/MPL/2.0/."""

#: SPDX identifiers with a licence's whole text, or a notice that refers to it.
KNOWN = (
    ("MIT", _MIT),
    ("MIT", f"MIT License {_MIT}"),
    ("ISC", f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies. {_ISC_REST}"),
    ("0BSD", f"{_ISC_GRANT}. {_ISC_REST}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MIT", f"The MIT License (MIT) {_MIT}"),
    ("MIT", f"The MIT License {_MIT}"),
    ("ISC", f"ISC License {_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies. {_ISC_REST}"),
    ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", f"{_APACHE_HEADER} http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", _MPL_HEADER.format(www="")),
    ("MPL-2.0", _MPL_HEADER.format(www="www.")),
    *(
        (f"{spdx}-{version if '.' in version else version + '.0'}-or-later", _GNU_HEADER.format(what=what, name=name, version=version))
        for spdx, name, versions in (
            ("GPL", "General Public License", "123"),
            ("LGPL", "Lesser General Public License", ("2.1", "3")),
            ("LGPL", "Library General Public License", "2"),
            ("AGPL", "Affero General Public License", "3"),
        )
        for version in versions
        for what in ("program", "library", "file", "software")
    ),
)
#: Headings that often stand above a licence whose text has none.
_HEADINGS = {
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'),
    "Zlib": ("zlib License", "The zlib License"),
}
_END = "END OF TERMS AND CONDITIONS"


def whole_licences() -> list[tuple[str, str]]:
    """SPDX identifiers and texts of the files in ``licence_texts``, also as they are often shortened or headed."""
    found = []
    for file in sorted(files(__package__).joinpath("licence_texts").iterdir(), key=lambda file: file.name):
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        found += [(name, text), *((name, f"{heading}\n\n{text}") for heading in _HEADINGS.get(name, ()))]
        if _END in text:  # instructions for use follow
            terms = text[: text.index(_END)]
            found += [(name, terms), (name, terms + _END)]
    return found


def canonical(text: Column) -> Column:
    """The form in which licence texts are compared; NULL counts as empty."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _LINE_STARTS, " ")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}]++", " ")
    text = reduce(lambda t, pair: F.replace(t, *map(F.lit, pair)), SPELLINGS, text)
    return F.trim(reduce(lambda t, pair: F.regexp_replace(t, *pair), HOLDERS, text))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """``license`` and ``digest`` of the built-in texts; more rows can be added."""
    known = spark.createDataFrame([*KNOWN, *whole_licences()], "license string, text string")
    return known.select("license", digest(F.col("text")).alias("digest")).distinct()


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, ``license`` of the whole text, and ``notices``: licences named by a line or paragraph of it.

    One row per document; ``license`` is NULL and ``notices`` empty where nothing
    is known. A licence that is one paragraph is no notice of itself. ``doc_id`` must
    be unique; rows without one find nothing.
    """
    part = lambda kind: lambda text: F.struct(F.lit(kind).alias("kind"), text.alias("text"))
    # Lines without letters and digits, such as those of a comment, part paragraphs; those of one line are lines.
    paragraphs = F.filter(F.split("text", r"\n[^\p{L}\p{N}\n]*+(?=\n)"), lambda text: F.trim(text, F.lit("\n")).contains("\n"))
    parts = F.concat(
        F.array(part("whole")(F.col("text"))), F.transform(F.split("text", "\n"), part("line")), F.transform(paragraphs, part("paragraph"))
    )
    of = lambda kind: F.when(F.col("kind") == kind, F.col("license"))
    found = (
        docs.where("text is not null")
        .select("doc_id", F.explode(parts).alias("part"))
        .select("doc_id", "part.kind", digest(F.col("part.text")).alias("digest"))
        .join(F.broadcast(known), "digest")
        .groupBy("doc_id")
        .agg(F.min(of("whole")).alias("license"), F.collect_set(of("line")).alias("lines"), F.collect_set(of("paragraph")).alias("paragraphs"))
    )
    others = F.filter("paragraphs", lambda name: ~name.eqNullSafe(F.col("license")))
    found = found.select("doc_id", "license", F.sort_array(F.array_union("lines", others)).alias("notices"))
    none = F.array().cast("array<string>")
    return docs.select("doc_id").join(found, "doc_id", "left").withColumn("notices", F.coalesce("notices", none))
