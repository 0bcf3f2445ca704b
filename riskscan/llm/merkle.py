"""Fingerprints of texts as Merkle trees, in Spark's own functions.

A text consists of *sections* (ended by blank lines), these of *paragraphs*
(lines) and these of *pieces* of up to ``PIECE`` characters, counted from the
paragraph's start. A piece's digest is the hash of its characters; every higher
node's digest is that of its children's. Equal roots mean equal texts. Where roots
differ, only branches with other digests need to be followed to find the edit,
and the share of equal pieces says how alike two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskscan.sources.workspace import stored

PIECE = 64


def tree(text: Column) -> Column:
    """Digests of a text's pieces, by section and paragraph; NULL counts as empty."""
    piece = rf"[^\n]{{1,{PIECE}}}+\n*+|\n++"
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), r"(?<=\n\n)(?!\n)"),
        lambda section: F.transform(
            F.split(section, r"(?<=\n)(?!\n)"),
            lambda paragraph: F.transform(
                F.regexp_extract_all(paragraph, F.lit(piece), F.lit(0)), lambda part: F.xxhash64(part)
            ),
        ),
    )


def fingerprint(nodes: Column) -> Column:
    """The root's digest, a colon, and those of the sections."""
    joined = lambda children: F.md5(F.array_join(children, " "))
    paragraph = lambda pieces: joined(F.transform(pieces, lambda digest: digest.cast("string")))
    sections = F.transform(nodes, lambda section: joined(F.transform(section, paragraph)))
    return F.concat(joined(sections), F.lit(":"), F.array_join(sections, "."))


def pieces(nodes: Column) -> Column:
    """The distinct piece digests of a tree."""
    return F.array_distinct(F.flatten(F.flatten(nodes)))


def likeness(own: Column, other: Column) -> Column:
    """Share of pieces, given as by ``pieces``, that two trees have in common: 1 for equal ones."""
    both = F.size(own) + F.size(other)
    return F.when(both == 0, 1.0).otherwise(2 * F.size(F.array_intersect(own, other)) / both)


def changed_paragraphs(old: Column, new: Column) -> Column:
    """Places (section and paragraph, from 0) at which the tree ``new`` differs from ``old``.

    Sections with equal pieces are not looked into.
    """
    at = lambda nodes, k: F.coalesce(F.get(nodes, k), F.array())
    places = F.transform(
        new,
        lambda section, s: F.when(section == at(old, s), F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(
            F.filter(
                F.transform(
                    section,
                    lambda paragraph, p: F.when(
                        ~paragraph.eqNullSafe(F.get(at(old, s), p)),
                        F.struct(s.alias("section"), p.alias("paragraph")),
                    ),
                ),
                lambda place: place.isNotNull(),
            )
        ),
    )
    return F.flatten(places)


def _before(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``previous`` (the next smaller id; for the first, the last) and half its length.

    Ids are ordered in ranges. Only the last id of each range meets in one task.
    """
    half = F.floor(F.char_length(F.coalesce("text", F.lit(""))) / 2).alias("half")
    ordered = docs.select("doc_id", half).repartitionByRange("doc_id").withColumn("part", F.spark_partition_id())
    ordered = stored(ordered, "document-order")
    last = F.struct("doc_id", "half")
    ends = ordered.groupBy("part").agg(F.max("doc_id").alias("doc_id"), F.max_by("half", "doc_id").alias("half"))
    every = W.orderBy("part").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    ends = ends.select("part", F.coalesce(F.lag(last).over(W.orderBy("part")), F.last(last).over(every)).alias("end"))
    found = F.coalesce(F.lag(last).over(W.partitionBy("part").orderBy("doc_id")), "end")
    return (
        ordered.join(ends, "part")
        .withColumn("found", found)
        .select("doc_id", F.col("found.doc_id").alias("previous"), F.col("found.half").alias("half"))
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the text with its second half replaced.

    The last ``floor(n / 2)`` characters give way to the first as many (or all) of
    the document with the next id; the first follows the last. ``near_edited`` and
    ``near_next`` are the likeness to the edited and to the next text. ``doc_id``
    must be unique; rows without one are left out. NULL texts count as empty.
    """
    docs = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    linked = docs.join(_before(docs), "doc_id").withColumn("tree", tree(F.col("text")))
    heads = linked.select(
        F.col("previous").alias("doc_id"),
        F.expr("substring(text, 1, cast(half as int))").alias("head"),
        pieces(F.col("tree")).alias("next_pieces"),
    )
    n_chars = F.char_length("text")
    edited = F.concat(F.expr("substring(text, 1, char_length(text) - cast(floor(char_length(text) / 2) as int))"), "head")
    return (
        linked.select("doc_id", "text", "tree")
        .join(heads, "doc_id")
        .select("doc_id", n_chars.cast("long").alias("n_chars"), "tree", "next_pieces", edited.alias("edited"))
        .withColumn("edited_tree", tree(F.col("edited")))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            fingerprint(F.col("tree")).alias("fingerprint"),
            fingerprint(F.col("edited_tree")).alias("edited_fingerprint"),
            pieces(F.col("tree")).alias("own"),
            pieces(F.col("edited_tree")).alias("edited"),
            "next_pieces",
            F.size(changed_paragraphs(F.col("tree"), F.col("edited_tree"))).alias("edited_paragraphs"),
        )
        .withColumns({"near_edited": likeness(F.col("own"), F.col("edited")), "near_next": likeness(F.col("own"), F.col("next_pieces"))})
        .drop("own", "edited", "next_pieces")
    )
