"""Clustered writes: disjoint, sorted ranges per file."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recurra.sources.sinks import rebuild_table, write_clustered


def test_clustered_files_cover_disjoint_sorted_ranges(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="recurra-sinks-"), "t")
    df = spark.range(5000).select((F.col("id") % 11).alias("stamp"), F.col("id").alias("key"))
    back = write_clustered(df, path, ["stamp", "key"], files=4)
    assert back.count() == 5000
    ranges = []
    for f in glob.glob(os.path.join(path, "*.parquet")):
        t = pq.read_table(f)
        if t.num_rows == 0:
            continue
        pairs = list(zip(t.column("stamp").to_pylist(), t.column("key").to_pylist()))
        assert pairs == sorted(pairs)
        ranges.append((pairs[0], pairs[-1]))
    ranges.sort()
    assert len(ranges) == 4
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_declared_schema_refuses_missing_and_extra_columns(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="recurra-sinks-"), "t")
    df = spark.range(3).withColumn("x", F.lit(1))
    declared = df.select("x", "id").schema
    assert rebuild_table(df, path, declared).columns == ["x", "id"]
    for wrong in (df.drop("x"), df.withColumn("y", F.lit(2))):
        with pytest.raises(ValueError):
            rebuild_table(wrong, path, declared)
