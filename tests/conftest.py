import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["card_txns", "card_csv_lines", "detector_scores", "kmeans_centroids", "svm_models"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("riskscan-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("riskscan.work.dir", tempfile.mkdtemp(prefix="riskscan-test-"))
    yield session


@pytest.fixture(scope="session")
def duck():
    def connect(scale: str):
        con = duckdb.connect()
        for t in TABLES:
            path = os.path.join(data_dir(scale), f"{t}.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        return con

    return connect


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(values) -> list:
    """Rows as sorted tuples, doubles compared to 9 significant digits."""
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)
