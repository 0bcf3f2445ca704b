"""Feature jobs: validate the feed, pick and pack features, scale, split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscan.functions.schema import FEATURES, KEY, LABEL
from riskscan.operators import features as FT
from riskscan.plans.prepare import FEATURE_ROWS_SQL, PREPARED_SQL, learn_scale, prepare, sql_is_number
from riskscan.sources.tables import card_txns
from riskscan.sources.workspace import run_dir


def validate_feed(txns: DataFrame, out_dir: str) -> dict[str, str]:
    """Checks the raw feed and writes the clean and set-aside rows.

    One shuffle by key collapses resent copies, which are counted before it.
    The checked rows are written once, to ``checked``, with their ``copies`` and
    ``reason``; its partitions ``status=clean`` and ``status=quarantine`` hold
    the usable rows and the others. ``report`` has the keys and the removed copies
    for each reason. Returns the folders of both tables.
    """
    # As a number, the reason can be aggregated by hash, like the numeric columns.
    reasons = F.array(*[F.lit(r) for r in FT.REASONS])
    number = F.coalesce(F.array_position(reasons, FT.rejection_reason()), F.lit(0))
    others = [c for c in txns.columns if c != KEY]
    checked = (
        txns.withColumn("_reason", number)
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in (*others, "_reason")])
        .withColumn("reason", F.get(reasons, F.col("_reason") - 1))
        .withColumn("status", F.when(F.col("_reason") == 0, "clean").otherwise("quarantine"))
        .select(*txns.columns, "copies", "reason", "status")
    )
    paths = {name: f"{out_dir}/{name}" for name in ("checked", "report")}
    checked.write.mode("overwrite").partitionBy("status").parquet(paths["checked"])
    report = (
        txns.sparkSession.read.parquet(paths["checked"])
        .groupBy(F.coalesce("reason", F.lit("usable")).alias("reason"))
        .agg(F.count(F.lit(1)).alias("keys"), (F.sum("copies") - F.count(F.lit(1))).alias("removed_copies"))
    )
    report.coalesce(1).write.mode("overwrite").parquet(paths["report"])
    return paths


def validate_card_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapses resent rows and sets aside unlabelled or incomplete ones.

    Returns ``txn_id, copies, reason`` (NULL reason = usable) read back
    from the written check.
    """
    paths = validate_feed(card_txns(spark, tables_dir), run_dir(spark, "validate"))
    return spark.read.parquet(paths["checked"]).select(KEY, "copies", "reason")


def select_feature_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 feature columns of every stored row, values unchanged."""
    return FT.select_features(card_txns(spark, tables_dir))


def assemble_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``txn_id, Class, features``: one ordered array per usable key.

    Keys with a NULL or NaN feature are set aside in a quarantine table
    naming the missing features.
    """
    txns = card_txns(spark, tables_dir)
    FT.feature_quarantine(txns).write.mode("overwrite").parquet(
        f"{run_dir(spark, 'assemble')}/quarantine"
    )
    rows = FT.feature_rows(txns, label=None, extra=(LABEL,))
    return FT.assemble_features(rows).select(KEY, LABEL, "features")


def feature_std_devs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``feature, position, stddev``: the learned scale of each feature."""
    return FT.scale_table(learn_scale(spark, tables_dir), spark)


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``txn_id, Class, scaled``: every usable row divided by the feature scale."""
    return prepare(spark, tables_dir).scaled


def keyed_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``txn_id, Class, split``: about 80/20, fixed by a hash of the key."""
    rows = FT.feature_rows(card_txns(spark, tables_dir))
    return FT.keyed_split(rows).select(KEY, LABEL, "split")


def random_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``txn_id, Class, split`` by independent seeded draws, weights 0.8 / 0.2."""
    rows = FT.feature_rows(card_txns(spark, tables_dir))
    return FT.random_split(rows, (0.8, 0.2), seed=1).select(KEY, LABEL, "split")


def split_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``split, Class, count, split_total`` of the keyed split."""
    rows = FT.feature_rows(card_txns(spark, tables_dir))
    return FT.split_distribution(FT.keyed_split(rows))


# -- Reference SQL (DuckDB) ------------------------------------------------------------

_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in FEATURES)
_ANY_NAN = " OR ".join(f"{c}::VARCHAR ILIKE '%nan%'" for c in FEATURES)

VALIDATE_CARD_TXNS_SQL = f"""
SELECT txn_id, count(*)::BIGINT AS copies,
       any_value(CASE WHEN Class IS NULL THEN 'label_missing'
                      WHEN {_ANY_NULL} THEN 'feature_null'
                      WHEN {_ANY_NAN} THEN 'feature_nan' END) AS reason
FROM card_txns GROUP BY txn_id
"""

SELECT_FEATURE_COLUMNS_SQL = "SELECT " + ", ".join(FEATURES) + " FROM card_txns"

ASSEMBLE_FEATURE_VECTORS_SQL = (
    "SELECT DISTINCT txn_id, Class, ["
    + ", ".join(FEATURES)
    + "] AS features FROM card_txns WHERE "
    + " AND ".join(sql_is_number(c) for c in FEATURES)
)

FEATURE_STD_DEVS_SQL = (
    f"WITH {FEATURE_ROWS_SQL} "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {i}::INT AS position, stddev_samp({c}) AS stddev FROM feature_rows"
        for i, c in enumerate(FEATURES)
    )
)

SCALE_FEATURES_SQL = f"{PREPARED_SQL} SELECT txn_id, Class, x AS scaled FROM scaled"

SPLIT_UNIT_SQL = (
    "(('0x' || substr(md5('split:1:' || txn_id::VARCHAR), 1, 8))::UBIGINT::DOUBLE / 4294967296.0)"
)

KEYED_TRAIN_TEST_SPLIT_SQL = f"""
WITH {FEATURE_ROWS_SQL}
SELECT txn_id, Class, CASE WHEN {SPLIT_UNIT_SQL} >= 0.8 THEN 'test' ELSE 'train' END AS split
FROM feature_rows
"""

SPLIT_DISTRIBUTION_SQL = f"""
WITH s AS ({KEYED_TRAIN_TEST_SPLIT_SQL}),
c AS (SELECT split, Class, count(*)::BIGINT AS count FROM s GROUP BY split, Class)
SELECT split, Class, count, (sum(count) OVER (PARTITION BY split))::BIGINT AS split_total FROM c
"""
