"""Enrichment joins against lookup dimensions.

Dimensions are broadcast only after a bounded probe proves them small in rows
and in bytes (``sized_broadcast``); a dimension that has grown past either bound
is joined with an ordinary shuffle join instead, and AQE's skew handling splits
hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurra.config import BROADCAST_BYTE_LIMIT, BROADCAST_ROW_LIMIT


_SIZE_CHECKS: dict[tuple, bool] = {}


def _plan_key(dim: DataFrame, max_rows: int, max_bytes: int) -> tuple:
    """Identity of a dimension's data: its analyzed plan and the files it reads."""
    plan = dim._jdf.queryExecution().analyzed().semanticHash()
    return plan, tuple(sorted(dim.inputFiles())), max_rows, max_bytes


def _row_bytes(schema: T.StructType) -> Column:
    """Bytes of column data in a row: text and binary by length, nested values by
    the length of their JSON text, fixed-width values by their width."""
    total = F.lit(0).cast("long")
    for f in schema.fields:
        c, t = F.col(f"`{f.name}`"), f.dataType
        if isinstance(t, (T.StringType, T.BinaryType)):
            size = F.octet_length(c)
        elif isinstance(t, (T.StructType, T.ArrayType, T.MapType)):
            size = F.octet_length(F.to_json(c))
        elif isinstance(t, T.DecimalType):
            size = F.lit(16)
        elif isinstance(t, (T.BooleanType, T.ByteType)):
            size = F.lit(1)
        else:
            size = F.lit(8)
        total = total + F.coalesce(size, F.lit(0))
    return total


def sized_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                    max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast when it holds at most ``max_rows`` rows and
    ``max_bytes`` bytes of column data.

    One aggregate over at most ``max_rows + 1`` rows measures both, so the probe
    stays cheap even when the dimension turned out large; in that case the plain
    DataFrame is returned and Spark plans a shuffle join.  The answer is
    remembered for the same plan over the same files, so a dimension used by
    several jobs is measured once.
    """
    key = _plan_key(dim, max_rows, max_bytes)
    small = _SIZE_CHECKS.get(key)
    if small is None:
        probe = dim.limit(max_rows + 1).agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(_row_bytes(dim.schema)), F.lit(0)).alias("bytes")).first()
        small = probe["rows"] <= max_rows and probe["bytes"] <= max_bytes
        _SIZE_CHECKS[key] = small
    return F.broadcast(dim) if small else dim


def spread_key(key: Column, usable: Column, *tie: str) -> Column:
    """Join key that is ``key`` where ``usable``, else a value unique to the row.

    Rows that cannot match (blank invoice numbers, say) would otherwise share one
    key and pile into a single shuffle partition; a private key spreads them
    evenly and still matches nothing on the other side.
    """
    private = F.concat(F.lit("\u0000"), F.xxhash64(*tie).cast("string"))
    return F.when(usable, key).otherwise(private)


def canonical_parent_map(aliases: DataFrame) -> DataFrame:
    """One mapped name per upper-cased original name (the smallest when several differ)."""
    return (aliases.groupBy(F.upper("globalultimateparent_orig").alias("_parent_key"))
            .agg(F.min("globalultimateparent_mapped").alias("_parent_mapped")))


def canonicalize_parent(df: DataFrame, aliases: DataFrame, src: str = "globalultimateparent",
                        out: str = "parent_clean") -> DataFrame:
    """Case-insensitive single-hop parent mapping; a miss keeps the raw name."""
    m = sized_broadcast(canonical_parent_map(aliases))
    joined = df.join(m, F.upper(F.col(src)) == m["_parent_key"], "left")
    return joined.withColumn(out, F.coalesce("_parent_mapped", src)).drop("_parent_key",
                                                                          "_parent_mapped")


def enrich_dimension(df: DataFrame, dim: DataFrame, left_key: Column | str, dim_key: str,
                     cols: dict[str, str]) -> DataFrame:
    """Left equi-join pulling ``cols`` (dimension column -> output name) from ``dim``.

    The dimension must be unique on ``dim_key`` so that row counts are preserved.
    """
    lk = F.col(left_key) if isinstance(left_key, str) else left_key
    sel = [F.col(dim_key).alias("_dim_key")] + [F.col(c).alias(o) for c, o in cols.items()]
    d = sized_broadcast(dim.select(*sel))
    return df.join(d, lk == d["_dim_key"], "left").drop("_dim_key")


def join_any_key(df: DataFrame, dim: DataFrame, dim_key: str, keys: Sequence[Column]
                 ) -> DataFrame:
    """Left join matching ``dim_key`` against any of ``keys``.

    Every (row, dimension row) pair that matches through some key is kept, so a
    row matching two dimension rows through different keys appears twice (use
    ``any_key_fanout`` to find such rows); a row matching nothing appears once
    with nulls.  The keys must differ from each other on every row, and ``df``
    and ``dim`` must not share column names (alias them first).  Instead of
    a nested-loop join on an OR condition, each key is its own equi-join against
    the size-checked dimension, and the rows matching no key come from
    anti-joins, so the work stays linear in the rows.
    """
    d = sized_broadcast(dim)
    dim_cols = [c for c in dim.columns]
    matched = None
    rest = df
    for k in keys:
        m = df.join(d, k == d[dim_key], "inner").select(*df.columns, *[d[c] for c in dim_cols])
        matched = m if matched is None else matched.unionByName(m)
        rest = rest.join(d, k == d[dim_key], "left_anti")
    unmatched = rest.select(*rest.columns, *[F.lit(None).cast(t).alias(c)
                                             for c, t in dim.dtypes])
    return matched.unionByName(unmatched)


def any_key_fanout(df: DataFrame, dim: DataFrame, dim_key: str, keys: Sequence[Column],
                   row_id: str) -> DataFrame:
    """Rows (by ``row_id``) that match more than one dimension row through ``keys``."""
    d = sized_broadcast(dim.select(F.col(dim_key).alias("_dk")))
    parts = [df.join(d, k == d["_dk"], "inner").select(row_id, "_dk") for k in keys]
    hits = parts[0]
    for p in parts[1:]:
        hits = hits.unionByName(p)
    return (hits.groupBy(row_id).agg(F.count(F.lit(1)).alias("matches"),
                                     F.array_sort(F.collect_set("_dk")).alias("matched_keys"))
            .where(F.col("matches") > 1))


def extend_dimension(dim: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The dimension with the ``rows`` appended whose key it lacks; rows it has are never replaced."""
    return dim.unionByName(rows.join(dim.select(key), key, "left_anti"))


def missing_keys(a: DataFrame, b: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``a`` whose key has no match in ``b`` (left anti-join)."""
    return a.join(b.select(*on).distinct(), list(on), "left_anti")
