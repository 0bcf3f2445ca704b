"""Cleans a corpus of documents and packs it into training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All but
the last return documents with the columns they came with, whatever their names;
only ``text`` and its length ``n_chars`` change. ``doc_id`` must be unique. ``run``
writes every stage's result and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscan.llm import packing, passages, personal_data, queries, similar_sets
from riskscan.sources.workspace import stored


def _set_apart(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``others``, all other columns, so that no stage can mistake them for its own."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c not in ("doc_id", "text"))).alias("others"))


def _as_before(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` in the columns of ``docs``, with ``n_chars``, if there, counted anew."""
    columns = {c: F.col(c if c in ("doc_id", "text") else f"others.`{c}`") for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return changed.select([column.alias(c) for c, column in columns.items()])


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model grades as poor or toxic."""
    return _as_before(queries.good_documents(spark, _set_apart(docs), tables_dir), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = similar_sets.similar_documents(docs)
    others = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages of 20 words or more that an earlier document has too."""
    return _as_before(passages.remove_repeated_passages(_set_apart(docs)), docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _as_before(personal_data.redact(_set_apart(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the texts into pieces that fill sequences of 1,024 tokens."""
    return packing.pack_documents(docs, queries.vocabulary(queries.BYTE_TOKENIZER))


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the packed pieces."""
    docs = queries.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
