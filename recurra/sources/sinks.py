"""Writers for the tables the jobs maintain.

Tables are written as Parquet into versioned folders: a job never overwrites the
folder it reads from, and a re-run writes a new version.  Reading the written
folder back cuts the lineage, so downstream stages start from files rather than
from the whole upstream plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from recurra.config import new_run_dir


def rebuild_table(df: DataFrame, path: str, schema: T.StructType | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Full refresh of the table at ``path`` and return it read back.

    With ``schema`` the output is conformed by name (``DataFrame.to``): columns
    are reordered and cast, and a missing or extra column fails the job.
    """
    if schema is not None and sorted(df.columns) != sorted(schema.names):
        raise ValueError(f"columns {df.columns} do not match the table's {schema.names}")
    out = df.to(schema) if schema is not None else df
    w = out.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_job_table(spark: SparkSession, df: DataFrame, name: str,
                    partition_by: list[str] | None = None,
                    schema: T.StructType | None = None) -> DataFrame:
    """Write ``df`` as a new version of job table ``name`` and return it read back."""
    path = os.path.join(new_run_dir(spark, name), name)
    return rebuild_table(df, path, schema, partition_by)


def write_clustered(df: DataFrame, path: str, by: str | list[str], files: int | None = None
                    ) -> DataFrame:
    """Lay the table out by ``by`` so that range filters on it skip whole files.

    Rows are range-partitioned on ``by`` and sorted inside each file, so every
    file covers a narrow, disjoint range and Parquet min/max statistics let a
    reader filtering on the first column skip the rest.  Extra columns in ``by``
    break ties, so a value shared by most rows (one load stamp, say) still
    spreads over many files instead of landing in one.

    Without ``files`` the number of ranges is left to adaptive execution, which
    merges small ranges up to the advisory partition size, so a small table is
    not cut into one tiny file per core of a large cluster.
    """
    cols = [by] if isinstance(by, str) else list(by)
    ranged = (df.repartitionByRange(files, *cols) if files
              else df.repartitionByRange(*cols))
    ranged.sortWithinPartitions(*cols).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a stage to SQL users under ``name`` without materializing it."""
    df.createOrReplaceTempView(name)
    return df
