"""CSV sources and sinks for inputs and stored result tables.

Result tables (metrics, confusion counts, cluster profiles, sweeps) are
written as headered CSV so that reporting tools can read them, and read
back with declared schemas so nothing is inferred twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schemas of the stored result tables, by kind.
RESULT_SCHEMAS = {
    "metrics": "metric STRING, value DOUBLE",
    "confusion": "Class INT, predicted_fraud INT, count BIGINT",
    "profile": "cluster INT, normal BIGINT, fraud BIGINT, total BIGINT, fraud_rate_pct DOUBLE",
    "sweep": "k INT, fraud_rate_variance DOUBLE",
    "class_distribution": "Class INT, count BIGINT",
    "split_distribution": "split STRING, Class INT, count BIGINT, split_total BIGINT",
}


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Reads headered CSV files.

    Without a schema, column types are inferred from the data, which costs
    an extra pass; with one, nothing is inferred.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def csv_sink(df: DataFrame, path: str, files: int | None = None) -> str:
    """Writes ``df`` as headered CSV, replacing the folder's earlier contents.

    The output keeps its partitioning. ``files`` merges it into that many
    files, which suits result tables of a few hundred rows.
    """
    out = df.coalesce(files) if files else df
    out.write.mode("overwrite").option("header", True).csv(path)
    return path


def result_scan(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Reloads a stored result table of the given kind with its declared schema."""
    if kind not in RESULT_SCHEMAS:
        raise ValueError(f"unknown result kind {kind!r}; expected one of {sorted(RESULT_SCHEMAS)}")
    return csv_scan(spark, path, RESULT_SCHEMAS[kind])
