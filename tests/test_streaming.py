"""Streaming jobs: a stop and restart gives the batch result, nothing twice."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from conftest import data_dir, rows_of
from riskscan.plans import clustering, evaluation, features, ingest, profiling
from riskscan.streaming import feeds
from riskscan.streaming.runs import stored_high_risk


def _split_into_files(table: str, scale: str, parts: int, reverse: bool = False) -> tuple[str, list[str]]:
    """Copies a stored table into ``parts`` Parquet files in a staging folder."""
    t = pq.read_table(os.path.join(data_dir(scale), f"{table}.parquet"))
    staging = tempfile.mkdtemp(prefix="riskscan-stage-")
    step = (t.num_rows + parts - 1) // parts
    names = []
    for i in range(parts):
        name = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), name)
        names.append(name)
    return staging, names[::-1] if reverse else names


def _land(files: list[str]) -> str:
    landing = tempfile.mkdtemp(prefix="riskscan-landing-")
    return landing, lambda chosen: [os.link(f, os.path.join(landing, os.path.basename(f))) for f in chosen]


def test_class_balance_resumes_after_stop(spark):
    _, files = _split_into_files("card_txns", "sf0.01", 3)
    landing, land = _land(files)
    out = tempfile.mkdtemp(prefix="riskscan-out-")
    land(files[:1])
    feeds.class_balance_feed(spark, landing, out)
    land(files[1:])
    feeds.class_balance_feed(spark, landing, out, max_files_per_trigger=1)
    got = spark.read.parquet(f"{out}/balance")
    assert rows_of(got.collect()) == rows_of(profiling.class_balance(spark, data_dir("sf0.01")).collect())


def test_confusion_metrics_resume_without_double_counting(spark):
    _, files = _split_into_files("detector_scores", "odd", 4)
    landing, land = _land(files)
    out = tempfile.mkdtemp(prefix="riskscan-out-")
    land(files[:2])
    feeds.confusion_metrics_feed(spark, landing, out, max_files_per_trigger=1)
    land(files[2:])
    feeds.confusion_metrics_feed(spark, landing, out)
    got = spark.read.parquet(f"{out}/metrics")
    want = evaluation.classification_metrics(spark, data_dir("odd"))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_cluster_profile_and_flags_resume(spark):
    _, files = _split_into_files("card_txns", "odd", 3)
    landing, land = _land(files)
    scale, centers, hot = stored_high_risk(spark, data_dir("odd"))
    out_p = tempfile.mkdtemp(prefix="riskscan-out-")
    out_f = tempfile.mkdtemp(prefix="riskscan-out-")
    land(files[:1])
    feeds.cluster_profile_feed(spark, landing, out_p, scale, centers)
    feeds.flag_feed(spark, landing, out_f, scale, centers, hot)
    land(files[1:])
    feeds.cluster_profile_feed(spark, landing, out_p, scale, centers)
    feeds.flag_feed(spark, landing, out_f, scale, centers, hot)
    profile = spark.read.parquet(f"{out_p}/profile")
    assert rows_of(profile.collect()) == rows_of(clustering.cluster_profile(spark, data_dir("odd")).collect())
    flagged = feeds.read_batches(spark, f"{out_f}/flagged")
    assert flagged.count() == flagged.select("txn_id").distinct().count()
    labelled = flagged.where("Class IS NOT NULL").select("txn_id", "Class", "cluster", "predicted_fraud")
    want = clustering.flag_transactions(spark, data_dir("odd"))
    assert rows_of(labelled.collect()) == rows_of(want.collect())


def test_csv_ingest_in_reverse_order_keeps_first_lines(spark):
    _, files = _split_into_files("card_csv_lines", "sf0.1", 4, reverse=True)
    landing, land = _land(files)
    out = tempfile.mkdtemp(prefix="riskscan-out-")
    land(files[:2])
    feeds.ingest_lines_feed(spark, landing, out)
    land(files[2:])
    feeds.ingest_lines_feed(spark, landing, out, max_files_per_trigger=1)
    got = feeds.ingested_records(spark, out)
    want = ingest.ingest_card_csv(spark, data_dir("sf0.1"))
    assert rows_of(got.collect()) == rows_of(want.collect())
    assert rows_of(spark.read.parquet(f"{out}/records").collect()) == rows_of(want.collect())


def test_validation_counts_copies_across_a_stop(spark):
    _, files = _split_into_files("card_txns", "odd", 3, reverse=True)
    landing, land = _land(files)
    out = tempfile.mkdtemp(prefix="riskscan-out-")
    land(files[:1])
    feeds.validate_rows_feed(spark, landing, out)
    land(files[1:])
    feeds.validate_rows_feed(spark, landing, out, max_files_per_trigger=1)
    want = features.validate_card_txns(spark, data_dir("odd"))
    assert rows_of(feeds.validated_rows(spark, out).collect()) == rows_of(want.collect())
    parts = {name: feeds.read_batches(spark, f"{out}/{name}") for name in ("clean", "quarantine")}
    for name, usable in (("clean", "reason IS NULL"), ("quarantine", "reason IS NOT NULL")):
        assert rows_of(parts[name].select("txn_id").collect()) == rows_of(want.where(usable).select("txn_id").collect())
