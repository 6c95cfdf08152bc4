"""Reconciliation operators and the any-key join on hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from recurra.operators import reconcile as R
from recurra.operators.enrich import any_key_fanout, join_any_key


def _a(spark):
    return spark.createDataFrame(
        [(1, "x", "p", 10.0), (2, None, "p", 5.0), (3, "y", None, 1.0), (3, "y", None, 1.0)],
        "id int, d string, e string, v double")


def _b(spark):
    return spark.createDataFrame(
        [(1, "x", "p", 10.0), (2, None, "q", 7.0), (4, "z", "p", 2.0)],
        "id int, d string, e string, v double")


def test_compare_totals(spark):
    got = {(r.side, r.d): (r.rows, r.total)
           for r in R.compare_totals(_a(spark), _b(spark), "v", by=["d"]).collect()}
    assert got == {("old", "x"): (1, 10.0), ("old", None): (1, 5.0), ("old", "y"): (2, 2.0),
                   ("new", "x"): (1, 10.0), ("new", None): (1, 7.0), ("new", "z"): (1, 2.0)}


def test_compare_dimensions_is_null_safe_and_counts_missing_sides_as_zero(spark):
    got = {r.d: (r.rows_a, r.rows_b, r.rows_diff, r.total_diff)
           for r in R.compare_dimensions(_a(spark), _b(spark), ["d"], "v").collect()}
    assert got == {"x": (1, 1, 0, 0.0), None: (1, 1, 0, -2.0), "y": (2, 0, 2, 2.0),
                   "z": (0, 1, -1, -2.0)}
    mism = R.compare_dimensions(_a(spark), _b(spark), ["d"], "v", only_mismatches=True)
    assert {r.d for r in mism.collect()} == {None, "y", "z"}


def test_compare_columns_reports_each_differing_value(spark):
    got = {(r.id, r.column_name): (r.value_a, r.value_b)
           for r in R.compare_columns(_a(spark), _b(spark), ["id"], ["d", "e", "v"]).collect()}
    assert got == {(2, "e"): ("p", "q"), (2, "v"): ("5.0", "7.0")}


def test_compare_slice_and_row_set_diff(spark):
    s = R.compare_slice(_a(spark), _b(spark), F.col("e") == "p", order=["id"]).collect()
    assert [(r.side, r.id) for r in s] == [("new", 1), ("old", 1), ("old", 2), ("new", 4)]
    d = {(r.side, r.id) for r in R.row_set_diff(_a(spark), _b(spark), ignore=["v"]).collect()}
    assert d == {("a_only", 2), ("a_only", 3), ("b_only", 2), ("b_only", 4)}


def test_check_dependency_counts_null_as_a_value(spark):
    got = {r.d: r.distinct_values
           for r in R.check_dependency(_a(spark).unionByName(_b(spark)), ["d"], "e").collect()}
    assert got == {None: 2}


def test_join_any_key_matches_a_brute_force_or_join(spark):
    rows = spark.createDataFrame(
        [(1, "Quill", "Direct"), (2, "Quill", "Ecomm"), (3, "Kelp", None), (4, "Nope", "Direct"),
         (5, None, None)], "row_id int, product string, flag string")
    dim = spark.createDataFrame(
        [("QUILL", "g1"), ("QUILL_DIRECT", "g2"), ("KELP_", "g3"), ("QUILL_ECOMM", "g4"),
         ("QUILL_ECOMM", "g5")], "lk string, grp string")
    keys = [F.upper("product"), F.upper(F.concat(F.col("product"), F.lit("_"), F.col("flag")))]
    got = sorted((r.row_id, r.grp) for r in join_any_key(rows, dim, "lk", keys).collect())
    brute = rows.join(dim, (F.upper("product") == F.col("lk"))
                      | (F.upper(F.concat("product", F.lit("_"), "flag")) == F.col("lk")), "left")
    want = sorted((r.row_id, r.grp) for r in brute.collect())
    assert got == want
    fan = {r.row_id: (r.matches, r.matched_keys)
           for r in any_key_fanout(rows, dim, "lk", keys, "row_id").collect()}
    assert fan == {1: (2, ["QUILL", "QUILL_DIRECT"]), 2: (3, ["QUILL", "QUILL_ECOMM"])}


def test_rank_discrepancies(spark):
    d = R.compare_dimensions(_a(spark), _b(spark), ["d"], "v", only_mismatches=True)
    got = [r.d for r in R.rank_discrepancies(d, "total_diff", tie=["d"]).collect()]
    # |-2| for null and z, |2| for y: ties ordered by d, nulls first.
    assert got == [None, "y", "z"]
