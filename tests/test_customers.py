"""Customer names brought together on hand-built rows (all names are made up for the test)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from recurra.operators.names import linked_names
from recurra.plans import customers


def test_long_chains_of_names_end_at_the_smallest(spark):
    links = spark.range(40).select(F.format_string("n%02d", F.col("id") + 1).alias("a"), F.format_string("n%02d", "id").alias("b"))
    got = {tuple(r) for r in linked_names(links.union(spark.sql("select 'y', 'x' union all select 'y', 'z'"))).collect()}
    assert got == {(f"n{i:02d}", "n00") for i in range(41)} | {(n, "x") for n in "xyz"}


def test_aliases_link_in_both_directions_and_case_changes_nothing(spark):
    rows = spark.createDataFrame([("acme ", 1), ("ACME", 2), ("Acme Labs", 4), ("old acme", 8), ("Other", 16), ("other", 32), (None, 64), (" ", 128)], "name string, usd int")
    aliases = spark.createDataFrame([("Acme Labs", "Acme Group"), ("ACME GROUP", "acme"), ("Old Acme", "Acme"), (None, "Other"), ("Acme", "")],
                                    "globalultimateparent_orig string, globalultimateparent_mapped string")
    got = {r.customer: (r.spellings, r.ledger_usd, r.arr) for r in
           customers.overview_from(customers.named_amounts(rows, "name", ledger_usd=F.col("usd")), aliases).collect()}
    assert got == {"Acme": (4, Decimal(15), 0.0), "Other": (2, Decimal(48), 0.0), "Unknown Parent": (1, Decimal(192), 0.0)}


def test_without_aliases_each_name_is_a_customer(spark):
    none = spark.createDataFrame([], "globalultimateparent_orig string, globalultimateparent_mapped string")
    rows = spark.sql("select 'A' name union all select 'b'")
    assert {r.customer for r in customers.overview_from(customers.named_amounts(rows, "name", opportunities=F.lit(1)), none).collect()} == {"A", "b"}
