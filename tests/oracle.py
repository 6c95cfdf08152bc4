"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4) if isinstance(v, float) else str(v))
                 for v in row)


def rows_equal(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return str(a) == str(b) if type(a) is not type(b) else a == b


def compare(df, sql: str, root: str, max_report: int = 5) -> list[str]:
    """Return a list of differences (empty when the results agree as bags)."""
    cols = df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    rel = duckdb_over(root).sql(sql)
    want_cols = rel.columns
    problems: list[str] = []
    if [c.lower() for c in want_cols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark={cols} sql={want_cols}")
        return problems
    want = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    if len(got) != len(want):
        problems.append(f"row counts differ: spark={len(got)} sql={len(want)}")
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if not all(rows_equal(x, y) for x, y in zip(g, w)):
            problems.append(f"spark={g}\n  sql={w}")
            if len(problems) >= max_report:
                break
    return problems
