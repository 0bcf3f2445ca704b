"""Batch ingest of raw CSV export lines into a typed, de-duplicated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscan.sources import csv_lines as L
from riskscan.sources.csv import csv_sink
from riskscan.sources.tables import card_csv_lines
from riskscan.sources.workspace import run_dir


def ingest_lines(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Validates export lines and writes the typed table, quarantine and report.

    Lines are classified once and written (``classified``); every output
    reads that copy. Valid records with the same text are kept once, at
    their smallest ``(file_name, line_no)``. Outputs, replacing earlier
    ones in ``out_dir``: ``records`` (typed rows), ``quarantine``
    (``file_name, line_no, line, reason``) and ``report`` (counts).
    """
    spark = lines.sparkSession
    classified_path = f"{out_dir}/classified"
    L.classify_lines(lines).write.mode("overwrite").parquet(classified_path)
    classified = spark.read.parquet(classified_path)

    valid = classified.where((F.col("kind") == L.RECORD) & F.col("reason").isNull())
    records = L.parse_records(L.first_occurrences(valid)).select(*L.RECORD_COLUMNS)
    records.write.mode("overwrite").parquet(f"{out_dir}/records")

    bad = classified.where(F.col("reason").isNotNull())
    bad.select("file_name", "line_no", "line", "reason").write.mode("overwrite").parquet(
        f"{out_dir}/quarantine"
    )

    is_valid = (F.col("kind") == L.RECORD) & F.col("reason").isNull()
    report = classified.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("kind") == L.HEADER).alias("headers"),
        F.count_if(F.col("kind") == L.EMPTY).alias("empty"),
        F.count_if(is_valid).alias("valid"),
        (F.count_if(is_valid) - F.count_distinct(F.when(is_valid, F.col("text")))).alias("repeated"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
    )
    report.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/report")
    return {
        "records": f"{out_dir}/records",
        "quarantine": f"{out_dir}/quarantine",
        "report": f"{out_dir}/report",
    }


def usable_records(lines: DataFrame, out_dir: str) -> DataFrame:
    """Typed records of headered exports, for the detectors.

    Writes ``lines``: how many lines there were, and how many were not usable,
    headers and empty lines included.
    """
    records = L.labelled_records(lines, L.header_columns(lines))
    counts = records.agg(F.count(F.lit(1)).alias("lines_read"), F.count_if(~F.col("usable")).alias("not_usable"))
    csv_sink(counts, f"{out_dir}/lines", files=1)
    return records.where("usable").drop("usable")


def ingest_card_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads raw CSV export lines with the declared schema; returns the typed records."""
    paths = ingest_lines(card_csv_lines(spark, tables_dir), run_dir(spark, "ingest"))
    return spark.read.parquet(paths["records"])
