"""Jobs over a folder of tables: each applies an operator to a whole table.

Texts are reduced to digests, so results can be compared without storing them.
The folder with the tokenizers' vocabulary files is named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscan.llm import (
    licences,
    merkle,
    packing,
    passages,
    personal_data,
    piece_codec,
    quality,
    similar_sets,
    speculative_bpe,
    token_files,
    top_vectors,
    zone_clusters,
)
from riskscan.sources.tables import read_table
from riskscan.sources.workspace import run_dir

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def encode_and_decode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every text, and the text that they decode to."""
    model = vocabulary(PIECE_MODEL)
    encoded = piece_codec.encode_pieces(documents(spark, tables_dir).select("doc_id", "text"), model)
    digests = encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids"
    )
    decoded = piece_codec.decode_pieces(digests, model)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_and_decode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every text, and the text that they decode to."""
    path = vocabulary(BYTE_TOKENIZER)
    encoded = speculative_bpe.encode_tokens(documents(spark, tables_dir).select("doc_id", "text"), path)
    decoded = speculative_bpe.decode_tokens(encoded.select("doc_id", "ids"), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def list_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of personal data in every text."""
    found = personal_data.find_personal_data(documents(spark, tables_dir))
    count = lambda kind: F.size(personal_data.of_kind(F.col("spans"), kind)).cast("long").alias(f"n_{kind}")
    base = personal_data.printed(personal_data.of_kind(F.col("spans"), *personal_data.BASE))
    return found.select(
        "doc_id",
        *(count(kind) for kind in personal_data.BASE),
        F.sha2(base, 256).alias("base_sha256"),
        personal_data.printed(F.col("spans")).alias("spans"),
    )


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return similar_sets.similar_documents(documents(spark, tables_dir))


def fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle fingerprints of every text before and after an edit of its second half."""
    return merkle.compare_with_edits(documents(spark, tables_dir))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches by inner product for every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_vectors.top_inner_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def cluster_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty clusters of the vectors, with each vector's distance to its centroid."""
    return zone_clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings"))


def find_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences and licence notices in every document."""
    return licences.scan_licences(documents(spark, tables_dir), licences.known_licences(spark))


def ratings(labels: DataFrame) -> DataFrame:
    """Grades from labels: 0 for toxic texts, 1 for poor ones, 2 for good ones."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("toxic") == 0) & (F.col("quality") == 1), 2)
    return labels.select("doc_id", grade.alias("grade"))


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` that are good with a probability of one half or more, with their grades."""
    labelled = ratings(read_table(spark, tables_dir, "labels"))
    graded = quality.grade_documents(docs, quality.fit_grades(documents(spark, tables_dir), labelled))
    return graded.where("top_grade_probability >= 0.5")


def select_good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that the quality model keeps: id, expected grade, probability of the top grade."""
    kept = good_documents(spark, documents(spark, tables_dir), tables_dir)
    return kept.select("doc_id", "expected_grade", "top_grade_probability")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1,024 tokens."""
    pieces = packing.pack_documents(documents(spark, tables_dir), vocabulary(BYTE_TOKENIZER))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all token ids to binary files and list what the files hold."""
    folder = run_dir(spark, "token-files")
    files = token_files.write_token_files(documents(spark, tables_dir), vocabulary(BYTE_TOKENIZER), folder)
    stored = token_files.read_token_files(spark, folder, files)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every text repeats earlier passages, and a digest of the words that are left.

    For the digest, words are joined by single spaces, so it is independent of line breaks.
    """
    kept = passages.remove_repeated_passages(documents(spark, tables_dir).select("doc_id", "text"))
    left = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]++", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(left, 256).alias("kept_sha256"))
