"""Profiling of a labelled table: shape, class balance, statistics, gaps.

Each operator is one aggregate over the table: wide statistics are
computed in a single pass and reshaped afterwards, never one scan per
column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskscan.functions.schema import LABEL


def table_shape(df: DataFrame) -> DataFrame:
    """``n_rows, n_columns`` of the table as stored."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def class_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    """``label, count``: rows per label value, NULL first, ascending."""
    return (
        df.groupBy(label)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc_nulls_first(label))
    )


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """``total, fraud, normal, fraud_pct, normal_pct`` in one aggregate.

    ``normal_pct`` is ``100 - fraud_pct``, so unlabelled rows fall on the
    normal side of the percentage.
    """
    y = F.col(label)
    counts = df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(y == 1).alias("fraud"),
        F.count_if(y == 0).alias("normal"),
    )
    fraud_pct = F.try_divide(F.col("fraud") * F.lit(100.0), F.col("total"))
    return counts.select(
        "total",
        "fraud",
        "normal",
        fraud_pct.alias("fraud_pct"),
        (F.lit(100.0) - fraud_pct).alias("normal_pct"),
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def describe_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``column, count, mean, stddev, min, max`` per numeric column.

    ``count`` counts non-NULL cells (NaN included). NaN ranks above every
    number, so one NaN makes mean, stddev and max NaN. Statistics are
    doubles. All columns are summarised by one aggregate.
    """
    names = list(cols) if cols is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(names):
        x = F.col(c).cast("double")
        aggs += [
            F.count(F.col(c)).alias(f"c{i}"),
            F.avg(x).alias(f"a{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"c{i}").alias("count"),
                F.col(f"a{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(names)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``column, null_count`` for every column, whatever its type.

    NaN is a value, not a gap. Columns without NULLs have a row with 0.
    """
    names = list(cols) if cols is not None else df.columns
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(names)])
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("null_count"))
            for i, c in enumerate(names)
        ]
    )
    return agg.select(F.inline(rows))


def column_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``column, n, mean, stddev, min, max, null_count`` in one aggregate.

    ``n + null_count`` equals the row count for every column.
    """
    names = list(cols) if cols is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(names):
        x = F.col(c).cast("double")
        aggs += [
            F.count(F.col(c)).alias(f"c{i}"),
            F.avg(x).alias(f"a{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
            F.count_if(F.col(c).isNull()).alias(f"z{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"c{i}").alias("n"),
                F.col(f"a{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
                F.col(f"z{i}").alias("null_count"),
            )
            for i, c in enumerate(names)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))
