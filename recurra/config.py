"""Run parameters shared by the jobs.

Every clock read of the finance jobs is replaced by an explicit reporting date
(``as_of``) and run timestamp (``run_ts``).  The defaults below are the reporting
date of the example tables shipped with the project; callers pass their own.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import SparkSession

# Reporting date and run time used when a caller does not pass its own.
DEFAULT_AS_OF = dt.date(2026, 12, 15)
DEFAULT_RUN_TS = dt.datetime(2026, 12, 15, 0, 15)

# Reporting date and run time of the previous metrics cycle, which an incremental
# refresh merges into.
PREVIOUS_AS_OF = dt.date(2026, 11, 30)
PREVIOUS_RUN_TS = dt.datetime(2026, 11, 30, 0, 15)

# Tombstones younger than this survive a purge.
DEFAULT_GRACE = dt.timedelta(minutes=90)

# Largest dimension a join may broadcast: at most this many rows, holding at most
# this many bytes of column data (text measured by its UTF-8 length).
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 128 * 1024 * 1024


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and streaming checkpoints.

    The cluster names a shared folder in ``spark.checkpoint.dir``; without one
    the session's warehouse folder is used.  The folder is never removed here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run of one job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(work_dir(spark), "recurra", name, f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints at the shared folder when none is configured yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(work_dir(spark), "recurra", "_checkpoints"))
