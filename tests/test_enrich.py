"""Size-checked broadcasts and spread join keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from recurra.operators.enrich import sized_broadcast, spread_key


def _join_strategy(spark, fact, dim) -> str:
    plan = fact.join(dim, "k", "left")._jdf.queryExecution().executedPlan().toString()
    return "broadcast" if "BroadcastHashJoin" in plan else "shuffle"


def test_broadcast_needs_both_bounds(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = spark.range(100).select((F.col("id") % 7).alias("k"))
        dim = spark.range(50).select(F.col("id").alias("k"),
                                     F.repeat(F.lit("x"), 100).alias("label"))
        # 50 rows of 8 + 100 bytes each: 5,400 bytes.
        assert _join_strategy(spark, fact, sized_broadcast(dim, 50, 5_400)) == "broadcast"
        assert _join_strategy(spark, fact, sized_broadcast(dim, 49, 10**6)) == "shuffle"
        assert _join_strategy(spark, fact, sized_broadcast(dim, 50, 5_399)) == "shuffle"
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_null_text_counts_zero_bytes(spark):
    dim = spark.createDataFrame([(1, None), (2, "ab")], "k long, label string")
    plan = sized_broadcast(dim, 2, 8 + 8 + 2)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in plan


def test_spread_key_keeps_usable_keys_and_separates_the_rest(spark):
    rows = [("INV-1", 1), ("INV-1", 2), ("", 3), ("", 4), (None, 5), (None, 6)]
    df = spark.createDataFrame(rows, "inv string, line long")
    usable = F.coalesce(F.trim("inv") != "", F.lit(False))
    keys = [r.k for r in df.select(spread_key(F.col("inv"), usable, "line").alias("k"))
            .orderBy("line").collect()]
    assert keys[0] == keys[1] == "INV-1"
    assert len(set(keys[2:])) == 4 and all(k.startswith("\u0000") for k in keys[2:])
