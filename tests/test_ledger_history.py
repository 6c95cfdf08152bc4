"""Versions of ledger lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from recurra.plans.ledger_history import line_versions


def test_small_partitions_of_versions_are_not_merged(spark):
    rows = [("recent", i, 1, "5.00", dt.datetime(2026, 1, 1)) for i in range(100)]
    ledger = spark.createDataFrame(rows, "feed string, transaction_id long, lineid int, amount_usd string, ver_date timestamp_ntz")
    versions = line_versions(ledger)
    assert versions.select(F.spark_partition_id().alias("p")).distinct().count() > 1
    assert versions.count() == 100
