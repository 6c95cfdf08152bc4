"""Merge branches of the keyed fact on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from recurra.plans import metrics

T0 = dt.datetime(2026, 1, 1, 0, 15)
T1 = dt.datetime(2026, 1, 1, 0, 45)
SCHEMA = "record_id string, row_hash string, amount_usd decimal(38,2), note string"
FACT = SCHEMA + ", is_deleted boolean, last_updated_at timestamp_ntz, last_action string"


def _fact(spark, rows):
    return spark.createDataFrame(rows, FACT)


def test_a_refresh_writes_its_counts(spark, small_root, monkeypatch):
    written = {}
    keep = metrics.write_job_table

    def noted(session, table, name):
        written[name] = keep(session, table, name)
        return written[name]

    monkeypatch.setattr(metrics, "write_job_table", noted)
    fact = metrics.refresh_metrics_fact(spark, small_root)
    counts = {r.action: r["count"] for r in written["metrics_merge_counts"].collect()}
    assert sum(counts.values()) == fact.count() and counts["inserted"] > 0
