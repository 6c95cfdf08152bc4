"""Reconciliation of two versions of a table.

Each comparison is one or two aggregates and at most one join, never a row
loop: totals and per-tuple sums are partial/final hash aggregates, so only one
row per group and task crosses the shuffle, and keyed comparisons are a single
join on the key.  Nullable columns are compared null-safely, so a null on both
sides is equal and a null on one side is a difference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compare_totals(a: DataFrame, b: DataFrame, measure: str, by: Sequence[str] = (),
                   labels: tuple[str, str] = ("old", "new"), digits: int = 2) -> DataFrame:
    """Row count and rounded total of ``measure`` for each side, optionally per ``by``."""
    def side(df: DataFrame, label: str) -> DataFrame:
        return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                                   F.round(F.sum(measure), digits).alias("total")) \
            .select(F.lit(label).alias("side"), *by, "rows", "total")
    return side(a, labels[0]).unionByName(side(b, labels[1]))


def compare_dimensions(a: DataFrame, b: DataFrame, dims: Sequence[str], measure: str,
                       only_mismatches: bool = False) -> DataFrame:
    """Count and sum per dimension tuple on each side; differences are a - b, with a
    missing side counted as 0.  Tuples match null-safely."""
    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy(*dims).agg(F.count(F.lit(1)).alias(f"rows_{tag}"),
                                     F.sum(measure).alias(f"total_{tag}")) \
            .select(*[F.col(d).alias(f"{tag}_{d}") for d in dims], f"rows_{tag}",
                    f"total_{tag}")
    sa, sb = side(a, "a"), side(b, "b")
    on = [F.col(f"a_{d}").eqNullSafe(F.col(f"b_{d}")) for d in dims]
    j = sa.join(sb, on, "full_outer")
    zero_rows = F.lit(0).cast("long")
    out = j.select(
        *[F.coalesce(f"a_{d}", f"b_{d}").alias(d) for d in dims],
        F.coalesce("rows_a", zero_rows).alias("rows_a"),
        F.coalesce("rows_b", zero_rows).alias("rows_b"),
        F.col("total_a"), F.col("total_b"))
    out = out.withColumns({
        "rows_diff": F.col("rows_a") - F.col("rows_b"),
        "total_diff": F.coalesce("total_a", F.lit(0)) - F.coalesce("total_b", F.lit(0)),
    })
    if only_mismatches:
        out = out.where((F.col("rows_diff") != 0) | (F.col("total_diff") != 0))
    return out


def compare_columns(a: DataFrame, b: DataFrame, key: Sequence[str], cols: Sequence[str]
                    ) -> DataFrame:
    """Keyed rows whose values differ, one row per differing column with both values."""
    ka = a.select(*key, *[F.col(c).alias(f"a_{c}") for c in cols])
    kb = b.select(*[F.col(k).alias(f"_k_{k}") for k in key],
                  *[F.col(c).alias(f"b_{c}") for c in cols])
    j = ka.join(kb, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in key])
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"a_{c}").cast("string").alias("value_a"),
                 F.col(f"b_{c}").cast("string").alias("value_b")) for c in cols]))
    return (j.select(*key, pairs.alias("_p")).select(*key, "_p.*")
            .where(~F.col("value_a").eqNullSafe(F.col("value_b"))))


def compare_slice(a: DataFrame, b: DataFrame, predicate: Column,
                  labels: tuple[str, str] = ("old", "new"),
                  order: Sequence[str] = ()) -> DataFrame:
    """The same filtered slice of both tables stacked with a side label.

    Meant for eyeballing a few rows (one customer, one month); the predicate is
    pushed into each side's scan, so only the slice is read.
    """
    out = (a.where(predicate).select(F.lit(labels[0]).alias("side"), *a.columns)
           .unionByName(b.where(predicate).select(F.lit(labels[1]).alias("side"), *b.columns)))
    return out.orderBy(*order, "side") if order else out


def row_set_diff(a: DataFrame, b: DataFrame, ignore: Sequence[str] = (),
                 labels: tuple[str, str] = ("a_only", "b_only")) -> DataFrame:
    """Distinct rows in one side but not the other, ignoring the ``ignore`` columns.

    Each side is read once, and equal rows meet in one aggregate.
    """
    da, db = a.drop(*ignore), b.drop(*ignore)
    both = da.withColumn("_in_a", F.lit(True)).unionByName(db.withColumn("_in_a", F.lit(False)))
    rows = both.groupBy(*da.columns).agg(F.bool_or("_in_a").alias("_a"), F.bool_and("_in_a").alias("_only_a"))
    side = F.when(F.col("_only_a"), labels[0]).when(~F.col("_a"), labels[1])
    return rows.select(side.alias("side"), *da.columns).where(F.col("side").isNotNull())


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row of plain values: rows that differ in any value or null differ in it."""
    row = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns]))
    return F.unhex(F.sha2(row, 256))


def check_dependency(df: DataFrame, key: Sequence[str], attr: str) -> DataFrame:
    """Groups of ``key`` holding several values of ``attr`` (null counts as a value):
    what carrying one value per group with ``max`` would lose."""
    a = F.col(attr)
    return (df.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("rows"),
                 (F.count_distinct(a) + F.max(F.when(a.isNull(), 1).otherwise(0)))
                 .cast("long").alias("distinct_values"))
            .where(F.col("distinct_values") > 1))


def rank_discrepancies(diff: DataFrame, measure: str, tie: Sequence[str] = ()) -> DataFrame:
    """Differences ordered by absolute size, largest first (ties by ``tie``).

    A global sort: meant for the already-small output of a comparison, read top
    down when chasing a gap.
    """
    return diff.orderBy(F.abs(F.col(measure)).desc_nulls_last(), *tie)
