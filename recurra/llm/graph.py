"""Connected groups of linked keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.sources.sinks import write_job_table


def connected_groups(links: DataFrame) -> DataFrame:
    """Columns key and root, the smallest key of its group, from links (key, other).

    Every round a key takes the smallest root among its neighbours, then that root's own
    root, so long chains shorten by about half each time.  Keys without links are absent.
    Both sides of each join grow with the links, so neither is broadcast.
    """
    spark = links.sparkSession
    both = write_job_table(spark, links.select("key", "other").union(links.select("other", "key"))
                           .where("key <> other").distinct(), "links")
    roots = write_job_table(spark, both.groupBy("key").agg(
        F.least("key", F.min("other")).alias("root")), "roots")
    while True:
        near = both.join(roots.select(F.col("key").alias("other"), "root").hint("merge"), "other").select("key", "root")
        lower = near.union(roots).groupBy("key").agg(F.min("root").alias("root"))
        further = roots.select(F.col("key").alias("root"), F.col("root").alias("_next"))
        lower = lower.join(further.hint("merge"), "root", "left").select(
            "key", F.least("root", "_next").alias("root"))
        lower = write_job_table(spark, lower, "roots")
        if lower.join(roots.hint("merge"), ["key", "root"], "left_anti").isEmpty():
            return lower
        roots = lower
