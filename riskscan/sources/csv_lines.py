"""Validation and typing of raw CSV export lines, one row per physical line.

Export files arrive as lines (``file_name, line_no, line``). Each line is
checked against the declared record layout with column expressions only,
so batch and streaming ingest share the same rules and nothing is inferred:

* one trailing carriage return, then trailing blanks, are dropped;
* empty lines and header lines (starting with ``"Time``) are skipped;
* a record has exactly 31 comma-separated fields: an integer ``Time``,
  29 decimal numbers (``V1..V28, Amount``; optionally signed, with an
  exponent; ``NaN`` is NaN and an empty field is NULL) and ``Class``,
  which after removing one pair of enclosing double quotes is 0 or 1.
  Case and blanks inside fields are not forgiven.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscan.functions.schema import FEATURES

FIELD_COUNT = len(FEATURES) + 1

# Patterns of the record layout.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
HEADER_PREFIX = '"Time'

# Line kinds and rejection reasons.
HEADER, EMPTY, RECORD = "header", "empty", "record"
BAD_FIELD_COUNT = "field_count"
BAD_TIME = "bad_time"
BAD_NUMBER = "bad_number"
BAD_LABEL = "bad_label"


def trimmed_text(line: Column) -> Column:
    """The line without one trailing carriage return and trailing blanks."""
    return F.rtrim(F.regexp_replace(line, r"\r\z", ""))


def _label_text(field: Column) -> Column:
    return F.regexp_replace(field, r'^"(.*)"\z', "$1")


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``text`` (trimmed line), ``kind`` and ``reason`` (NULL when valid).

    ``kind`` is ``header``, ``empty`` or ``record``; only records get a
    reason. Rules are checked in order: field count, time, numbers, label.
    """
    text = trimmed_text(F.col(line))
    fields = F.split(text, ",", -1)
    numbers_ok = F.forall(
        F.slice(fields, 2, len(FEATURES) - 1),
        lambda f: (f == F.lit("")) | (f == F.lit("NaN")) | f.rlike(DECIMAL_PATTERN),
    )
    label = _label_text(F.element_at(fields, FIELD_COUNT))
    reason = (
        F.when(F.size(fields) != FIELD_COUNT, F.lit(BAD_FIELD_COUNT))
        .when(~F.element_at(fields, 1).rlike(INTEGER_PATTERN), F.lit(BAD_TIME))
        .when(~numbers_ok, F.lit(BAD_NUMBER))
        .when(~label.isin("0", "1"), F.lit(BAD_LABEL))
    )
    kind = (
        F.when(F.col("text") == "", F.lit(EMPTY))
        .when(F.col("text").startswith(HEADER_PREFIX), F.lit(HEADER))
        .otherwise(F.lit(RECORD))
    )
    return (
        lines.withColumn("text", text)
        .withColumn("kind", kind)
        .withColumn("reason", F.when(F.col("kind") == RECORD, reason))
    )


def header_columns(lines: DataFrame) -> list[str]:
    """The column names in the first header line, by file name and line number."""
    texts = lines.select("file_name", "line_no", trimmed_text(F.col("line")).alias("text"))
    header = texts.where(F.col("text").startswith(HEADER_PREFIX)).orderBy("file_name", "line_no").first()
    if header is None:
        raise ValueError("the export lines have no header")
    return [name.removeprefix('"').removesuffix('"') for name in header["text"].split(",")]


def labelled_records(lines: DataFrame, columns: Sequence[str], label: str = "Class") -> DataFrame:
    """One row per line: ``usable`` and the typed ``columns``.

    A usable line has one field for each column: 0 or 1 for the label, bare or
    in double quotes, and a decimal number for every other one.
    """
    fields = F.split(trimmed_text(F.col("line")), ",", -1)
    at = list(columns).index(label)
    numbers = F.filter(fields, lambda f, i: i != at)
    usable = (
        (F.size(fields) == len(columns))
        & F.forall(numbers, lambda f: f.rlike(DECIMAL_PATTERN))
        & _label_text(F.get(fields, F.lit(at))).isin("0", "1")
    )
    typed = [
        _label_text(F.get("fields", F.lit(i))).try_cast("int").alias(c)
        if i == at
        else F.get("fields", F.lit(i)).try_cast("double").alias(c)
        for i, c in enumerate(columns)
    ]
    return lines.select(F.coalesce(usable, F.lit(False)).alias("usable"), fields.alias("fields")).select("usable", *typed)


def field_profile(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column, n, mean, stddev, min, max, null_count, invalid_count`` of the records' fields.

    ``n`` counts decimal numbers and NaN, ``null_count`` empty or absent fields
    and ``invalid_count`` all others. Surplus fields are ignored. The fields are
    combined by column before the shuffle.
    """
    records = classify_lines(lines).where(F.col("kind") == RECORD)
    names = F.array(*[F.lit(c) for c in columns])
    fields = F.slice(F.split("text", ",", -1), 1, len(columns))
    pairs = records.select(F.inline(F.arrays_zip(names.alias("column"), fields.alias("field"))))
    field = F.coalesce(_label_text(F.col("field")), F.lit(""))
    readable = field.rlike(DECIMAL_PATTERN) | (field == "NaN")
    value = F.when(readable, field.try_cast("double"))
    return (
        pairs.select("column", value.alias("value"), (field == "").alias("empty"))
        .groupBy("column")
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("stddev"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            F.count_if("empty").alias("null_count"),
            F.count_if(F.col("value").isNull() & ~F.col("empty")).alias("invalid_count"),
        )
    )


def _number(field: Column) -> Column:
    return F.when(field == "", F.lit(None).cast("double")).otherwise(field.try_cast("double"))


def parse_records(records: DataFrame, text: str = "text") -> DataFrame:
    """Typed columns ``Time, V1..V28, Amount`` (double) and ``Class`` (int) of valid records."""
    fields = F.split(F.col(text), ",", -1)
    cols = [F.element_at(fields, 1).try_cast("double").alias(FEATURES[0])]
    cols += [_number(F.element_at(fields, i + 1)).alias(c) for i, c in enumerate(FEATURES) if i > 0]
    cols.append(_label_text(F.element_at(fields, FIELD_COUNT)).try_cast("int").alias("Class"))
    keep = [c for c in records.columns if c not in (text,)]
    return records.select(*keep, *cols)


def first_occurrences(valid: DataFrame, text: str = "text") -> DataFrame:
    """One row per distinct record text, at its smallest ``(file_name, line_no)``.

    A grouping on the text with map-side partial minimums, so a record
    repeated many times is combined before the shuffle.
    """
    return (
        valid.groupBy(text)
        .agg(F.min(F.struct("file_name", "line_no")).alias("_first"))
        .select("_first.file_name", "_first.line_no", text)
    )


RECORD_COLUMNS = ["file_name", "line_no"] + FEATURES + ["Class"]
