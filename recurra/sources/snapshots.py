"""Selection of the current load of staged tables.

Staged tables hold many loads, each stamped with ``ver_date``.  Only the newest
load counts, table-wide rather than per key.  The newest stamp is a scalar
subquery: Spark evaluates it once with a partial/final aggregate over the stamp
column alone and pushes the comparison into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_stamp(df: DataFrame, version: str = "ver_date", grain: str = "timestamp") -> Column:
    """Scalar subquery returning the newest load stamp (or load day for ``grain='date'``)."""
    v = F.col(version) if grain == "timestamp" else F.to_date(F.col(version))
    return df.select(F.max(v)).scalar()


def second_newest_stamp(df: DataFrame, version: str = "ver_date", grain: str = "timestamp"
                        ) -> Column:
    """Scalar subquery returning the stamp (or day) just before the newest one."""
    v = F.col(version) if grain == "timestamp" else F.to_date(F.col(version))
    top = newest_stamp(df, version, grain)
    return df.where(v < top).select(F.max(v)).scalar()


def latest_snapshot(df: DataFrame, version: str = "ver_date", grain: str = "timestamp"
                    ) -> DataFrame:
    """Keep every row of the newest load.

    ``grain='timestamp'`` keeps the single newest load; ``grain='date'`` keeps all
    loads stamped on the newest day (daily feeds re-deliver in several parts).
    """
    if grain == "timestamp":
        return df.where(F.col(version) == newest_stamp(df, version, grain))
    # The bare column is compared with the start of the newest day, so that the condition
    # reaches the Parquet scan and older loads are skipped.
    kind = df.schema[version].dataType.simpleString()
    return df.where(F.col(version) >= df.select(F.max(F.to_date(version)).cast(kind)).scalar())


def union_snapshots(*parts: DataFrame) -> DataFrame:
    """Bag union by column name; overlapping rows are kept (see ``check_unique_key``)."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def current_feeds(ledger: DataFrame, grains: dict[str, str] | None = None) -> DataFrame:
    """Current rows of a multi-feed staging table.

    ``grains`` maps each feed to its snapshot grain; by default the hourly
    ``recent`` feed keeps its newest load and the daily ``history`` feed keeps
    every load of its newest day.
    """
    grains = grains or {"recent": "timestamp", "history": "date"}
    parts = [latest_snapshot(ledger.where(F.col("feed") == feed), grain=grain)
             for feed, grain in grains.items()]
    return union_snapshots(*parts)
