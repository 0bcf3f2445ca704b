"""Where jobs keep their outputs, intermediate tables and streaming progress.

On a cluster every executor must reach these folders. They lie under the folder
that ``riskscan.work.dir`` names, which can be set in a running session, or else
under the session's checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_CONF = "riskscan.work.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and intermediate tables."""
    base = (
        spark.conf.get(WORK_CONF, None)
        or spark.conf.get(CHECKPOINT_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base:
        raise RuntimeError(f"set {WORK_CONF} or {CHECKPOINT_CONF} to a folder that every executor can reach")
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``."""
    return f"{work_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


_made: list[str] = []


def stored(table: DataFrame, job: str) -> DataFrame:
    """Write ``table`` to a new folder and read it back, so that it is computed once.

    Results of a job may read the folder, so it stays until :func:`delete_stored`.
    """
    path = run_dir(table.sparkSession, job)
    _made.append(path)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def delete_stored(spark: SparkSession) -> int:
    """Delete all tables that :func:`stored` made in this process; returns their number.

    Call it when the results of the jobs so far are written or collected: they can't
    be read again afterwards. Outputs that jobs write for users stay.
    """
    files, count = spark.sparkContext._jvm.org.apache.hadoop.fs, 0
    while _made:
        path = files.Path(_made.pop())
        count += path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return count
