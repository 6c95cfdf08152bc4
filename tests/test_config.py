"""Written job tables land under the shared folder, each run in its own version."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from recurra.config import new_run_dir, work_dir
from recurra.sources.sinks import write_job_table


def test_work_dir_is_the_checkpoint_folder(spark):
    assert work_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_each_run_writes_a_new_version(spark):
    a = new_run_dir(spark, "probe")
    b = new_run_dir(spark, "probe")
    assert a != b and a.startswith(work_dir(spark))
    df = spark.range(10).select(F.col("id"))
    first = write_job_table(spark, df, "probe")
    second = write_job_table(spark, df.where("id < 5"), "probe")
    files_1, files_2 = first.inputFiles(), second.inputFiles()
    assert first.count() == 10 and second.count() == 5
    dirs = {os.path.dirname(f) for f in files_1} | {os.path.dirname(f) for f in files_2}
    assert len(dirs) == 2
