"""Fraud cases from a stream that stops, restarts and gets late rows. All rows are made up for the test."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskscan.functions.schema import CARD_TXNS_DDL
from riskscan.streaming import cases

DAY = 86_400


def _expected(rows):
    frauds = defaultdict(list)
    for txn_id, merchant, time, amount, label in set(rows):
        if label == 1 and merchant is not None and time == time:
            frauds[merchant].append((time, txn_id, amount))
    found = set()
    for merchant, own in frauds.items():
        own.sort(key=lambda row: row[:2])
        start = 0
        for k in range(1, len(own) + 1):
            if k == len(own) or own[k][0] - own[k - 1][0] > DAY:
                amounts = [a for _, _, a in own[start:k] if a is not None]
                found.add((merchant, own[start][0], own[k - 1][0], k - start, sum(amounts) if amounts else None))
                start = k
    return found


@pytest.mark.parametrize("runs", [1, 3])
def test_cases_don_t_depend_on_batches_or_restarts(spark, tmp_path, runs):
    pick = random.Random(3)
    rows = [(k, pick.choice([1, 1, 1, 2, 3, None]), float(pick.randrange(60 * DAY)), pick.choice([0.5, 2.0, None]), pick.choice([0, 1, 1])) for k in range(240)]
    rows += [(1000, 5, 0.0, None, 1), (1001, 5, float(DAY), None, 1), (1002, 5, 2.0 * DAY + 1, None, 1)]
    files = [rows[k::6] for k in range(6)]
    files[5] = files[5] + files[0]  # resent much later
    kind = "txn_id long, merchant_id long, Time double, Amount double, Class int"
    columns = [part.split()[0] for part in CARD_TXNS_DDL.split(", ")]
    source, out = str(tmp_path / "feed"), str(tmp_path / "out")
    for run in range(runs):
        for own in files[run * 6 // runs : (run + 1) * 6 // runs]:
            table = spark.createDataFrame(own, kind)
            missing = [F.lit(None).cast("timestamp" if c == "ingested_at" else "double").alias(c) for c in columns if c not in table.columns]
            table.select("*", *missing).select(columns).coalesce(1).write.mode("append").parquet(source)
        cases.fraud_cases_feed(spark, source, out, max_files_per_trigger=2)
    found = {tuple(row) for row in cases.fraud_cases(spark, out).collect()}
    assert found == _expected(rows)
    assert found <= {tuple(row) for row in cases.changed_cases(spark, out).collect()}
