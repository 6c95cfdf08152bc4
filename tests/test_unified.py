"""The unified metrics table keeps every feed row and amount, each under its source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from recurra.operators import feeds as FD
from recurra.plans import  unified
from recurra.sources.sinks import write_job_table

AS_OF = dt.date(2026, 12, 15)


def test_masked_parents(spark):
    df = spark.createDataFrame([("- None -",), ("",), (None,), ("Acme Payments Ltd",),
                                ("Acme",)], "p string")
    got = [r[0] for r in df.select(unified.mask_parent(F.col("p"))).collect()]
    assert got == ["Unknown Customer"] * 4 + ["Acme"]


def test_snapshot_stamps(spark):
    run_ts = dt.datetime(2026, 7, 1, 12, 0)
    row = spark.range(1).select(*[c.alias(n) for n, c in FD.snapshot_stamps(
        dt.date(2026, 7, 1), run_ts, "America/New_York").items()]).first()
    assert row.data_valid_thru == dt.date(2026, 6, 30)
    assert row.snapshot_at == run_ts and row.snapshot_utc_offset_hours == -4.0
    winter = FD.snapshot_stamps(dt.date(2026, 1, 5), dt.datetime(2026, 1, 5), "America/New_York")
    assert spark.range(1).select(winter["snapshot_utc_offset_hours"]).first()[0] == -5.0
