"""Profiling jobs over the raw transaction feed, repeats included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscan.functions.schema import FEATURES, LABEL, NUMERIC_PROFILE_COLUMNS
from riskscan.operators import profiling as P
from riskscan.sources import csv_lines as L
from riskscan.sources.csv import csv_sink
from riskscan.sources.tables import card_csv_lines, card_txns
from riskscan.sources.workspace import run_dir


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the transaction table."""
    return P.table_shape(card_txns(spark, tables_dir))


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per class label, NULL being a value of its own, ascending."""
    return P.class_distribution(card_txns(spark, tables_dir))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, fraud and normal counts and the fraud / normal percentages."""
    return P.class_balance(card_txns(spark, tables_dir))


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of every numeric column."""
    return P.describe_columns(card_txns(spark, tables_dir), NUMERIC_PROFILE_COLUMNS)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL cells per column, for all 34 columns."""
    return P.null_counts(card_txns(spark, tables_dir))


def profile_feed(txns: DataFrame, out_dir: str) -> dict[str, str]:
    """Writes the feed's profile: shape, classes, balance and column statistics.

    Returns the folder of each written table.
    """
    outputs = {
        "shape": P.table_shape(txns),
        "class_distribution": P.class_distribution(txns),
        "class_balance": P.class_balance(txns),
        "columns": P.column_profile(txns, NUMERIC_PROFILE_COLUMNS),
    }
    paths = {}
    for name, df in outputs.items():
        path = f"{out_dir}/{name}"
        df.coalesce(1).write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def profile_card_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles the raw feed and returns the per-column statistics.

    Also writes the table shape, the rows per class and the fraud share.
    """
    paths = profile_feed(card_txns(spark, tables_dir), run_dir(spark, "profile"))
    return spark.read.parquet(paths["columns"])


def profile_csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics, missing and unreadable fields of every column of headered CSV exports.

    Also writes the number of rows and columns, the records per class and the
    share of fraud among all records.
    """
    out_dir = run_dir(spark, "profile-csv")
    lines = card_csv_lines(spark, tables_dir)
    columns = L.header_columns(lines)
    at = columns.index(LABEL)
    records = L.classify_lines(lines).where(F.col("kind") == L.RECORD)
    label = F.get(F.split("text", ",", -1), F.lit(at))
    labels = records.select(F.regexp_replace(label, '"', "").try_cast("int").alias(LABEL))
    csv_sink(P.class_distribution(labels), f"{out_dir}/class_distribution", files=1)
    shape = P.class_balance(labels).select(
        F.col("total").alias("n_rows"), F.lit(len(columns)).alias("n_columns"), "fraud_pct"
    )
    csv_sink(shape, f"{out_dir}/shape", files=1)
    return L.field_profile(lines, columns)


# -- Reference SQL (DuckDB) ------------------------------------------------------------

TABLE_SHAPE_SQL = "SELECT count(*)::BIGINT AS n_rows, 34::INT AS n_columns FROM card_txns"

CLASS_DISTRIBUTION_SQL = (
    "SELECT Class, count(*)::BIGINT AS count FROM card_txns GROUP BY Class"
)

CLASS_BALANCE_SQL = """
SELECT total, fraud, normal, fraud * 100.0 / total AS fraud_pct,
       100.0 - fraud * 100.0 / total AS normal_pct
FROM (SELECT count(*)::BIGINT AS total,
             count_if(Class = 1)::BIGINT AS fraud,
             count_if(Class = 0)::BIGINT AS normal
      FROM card_txns)
"""


def _stats_select(col: str, with_nulls: bool, count_name: str) -> str:
    x = f"{col}::DOUBLE"
    nulls = f", count_if({col} IS NULL)::BIGINT AS null_count" if with_nulls else ""
    return (
        f"SELECT '{col}' AS \"column\", count({col})::BIGINT AS {count_name}, "
        f"avg({x}) AS mean, stddev_samp({x}) AS stddev, "
        f"min({x}) AS min, max({x}) AS max{nulls} FROM card_txns"
    )


DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    _stats_select(c, False, "count") for c in NUMERIC_PROFILE_COLUMNS
)

PROFILE_CARD_TXNS_SQL = " UNION ALL ".join(
    _stats_select(c, True, "n") for c in NUMERIC_PROFILE_COLUMNS
)

_ALL_COLUMNS = ["txn_id", "merchant_id"] + FEATURES + ["Class", "ingested_at"]

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count_if({c} IS NULL)::BIGINT AS null_count FROM card_txns"
    for c in _ALL_COLUMNS
)
