"""Names that stand for one thing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.functions.columns import ColumnOrName, col
from recurra.sources.sinks import write_job_table


def name_key(name: ColumnOrName) -> Column:
    """Form in which names compare: without surrounding spaces and in lower case."""
    return F.lower(F.trim(col(name)))


def linked_names(links: DataFrame) -> DataFrame:
    """``name`` and ``root`` (the smallest linked name) of every name in ``links`` (a, b).

    Links hold in both directions and through further names.  In each pass a name takes the
    smallest root among its neighbours and then the root of that root, so the passes grow with
    the logarithm of a chain's length.  Each pass is a written table, from which a lost task
    starts again.
    """
    spark = links.sparkSession
    pairs = links.select("a", "b").union(links.select("b", "a")).union(links.select("a", "a")).union(links.select("b", "b"))
    edges = write_job_table(spark, pairs.distinct(), "name_links")
    roots = write_job_table(spark, edges.groupBy(F.col("a").alias("name")).agg(F.min("b").alias("root")), "name_roots")
    while True:
        near = (edges.join(roots, F.col("b") == F.col("name")).groupBy("a").agg(F.min("root").alias("near")))
        further = roots.select(F.col("name").alias("near"), F.col("root").alias("further"))
        passed = write_job_table(spark, near.join(further, "near").select(F.col("a").alias("name"), F.least("near", "further").alias("root")), "name_roots")
        if passed.join(roots, ["name", "root"], "left_anti").isEmpty():
            return passed
        roots = passed
