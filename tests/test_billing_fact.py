"""The billing fact reconciles with its inputs; the report numbers its rows without gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from recurra.plans import billing_fact as B
from recurra.plans.lines import typed_lines
from recurra.sources.tables import load_table


def test_fact_keeps_every_line_and_amount(spark, odd_root):
    fact = B.billing_fact_frame(spark, odd_root)
    lines = typed_lines(spark, odd_root)
    pf = load_table(spark, odd_root, "proforma_lines")
    got = fact.agg(F.sum("amount_usd"), F.sum("line_count")).first()
    want_amt = lines.agg(F.sum("amount_usd")).first()[0] + pf.agg(F.sum("amount_usd")).first()[0]
    assert got[0] == want_amt
    assert got[1] == lines.count() + pf.count()
    assert fact.groupBy(*B.FACT_DIMENSIONS).count().where("count > 1").isEmpty()


def test_report_ids_and_scaffold(spark, small_root):
    as_of = dt.date(2026, 9, 30)
    fact = B.billing_fact_frame(spark, small_root, as_of)
    report = B.report_from(fact, as_of).cache()
    n = report.count()
    ids = report.agg(F.min("row_id"), F.max("row_id"), F.countDistinct("row_id")).first()
    assert tuple(ids) == (1, n, n)
    scaffold = report.where("is_scaffold")
    assert scaffold.count() > 0
    assert scaffold.where(F.col("amount_usd").isNotNull()).isEmpty()
    months = {r[0] for r in scaffold.select("date").distinct().collect()}
    assert months == {dt.date(2026, 10, 1), dt.date(2026, 11, 1), dt.date(2026, 12, 1)}
    real = report.where(~F.col("is_scaffold"))
    assert real.where(F.col("invoiceno").isNull() | F.col("segment").isNull()).isEmpty()
    assert real.count() == fact.count()


def test_null_profile_splits_real_and_scaffold(spark):
    rows = [(1, None, False), (None, "x", False), (None, None, True)]
    df = spark.createDataFrame(rows, "a int, b string, is_scaffold boolean")
    prof = {(r.column_name, r.row_kind): (r.rows, r.nulls)
            for r in B.null_profile(df).collect()}
    assert prof == {("a", "real"): (2, 1), ("b", "real"): (2, 1), ("a", "scaffold"): (1, 1),
                    ("b", "scaffold"): (1, 1)}


def test_fact_monthly_and_local_values_add_up(spark, small_root):
    fact = B.billing_fact_frame(spark, small_root)
    assert fact.where(F.col("year_split").isNull() | F.col("pull_in_flag").isNull()
                      | F.col("hosting").isNull()).isEmpty()
    # Without short terms the monthly-contract value equals the annualized one.
    long_terms = fact.where(F.col("contract_length") >= 32)
    assert long_terms.where(F.abs(F.col("monthly_arr") - F.col("annualized")) > 1e-6).isEmpty()
    proforma = fact.where(F.col("source") == "Proforma")
    assert proforma.where(F.col("acv_local").isNotNull()
                          | F.col("annualized_local").isNotNull()).isEmpty()


def test_fact_labels_on_odd_rows_match_a_direct_computation(spark, odd_root):
    fact = B.billing_fact_frame(spark, odd_root).select(
        "date", "contract_start", "quarter_end", "pull_in_flag", "hosting", "billing_category",
        "year2", "year_split").collect()
    for r in fact:
        late = (r.contract_start is not None
                and r.contract_start - dt.timedelta(days=1) > r.quarter_end)
        assert r.pull_in_flag == ("Yes" if late else "No")
        assert (r.hosting != "") == (r.billing_category == "Marketplace")
        if r.hosting:
            assert r.hosting in ("Cloud", "Data Center", "Server")
        assert r.year_split == ("1 Year or Less" if r.year2 == 0 else "1 Year or More")


def test_acquired_rows_get_the_labels_of_ledger_lines(spark):
    rows = [("1", "New", "Direct"), ("2", "Existing", "Direct"), ("3", "Renewal", "Direct"),
            ("4", "Existing", "Ecomm"), ("5", "", "Direct"), ("6", None, "Direct")]
    df = spark.createDataFrame(rows, "id string, order_type string, direct_ecomm_flag string")
    nothing = F.lit(None).cast("string")
    out = B.with_order_labels(df, "order_type", nothing, nothing).withColumn(
        "location", B.salesperson_location(nothing))
    got = {r.id: (r.order_type_final, r.new_expansion, r.billing_category, r.location)
           for r in out.collect()}
    assert got == {
        "1": ("License", "New", "Direct License", "Unassigned"),
        "2": ("License", "Expansion", "Direct License", "Unassigned"),
        "3": ("Renewal", "Renewal", "Direct Renewal", "Unassigned"),
        "4": ("License", "Expansion", "Self-Serve", ""),
        "5": ("-", "", "Uncategorized", "Unassigned"),
        "6": (None, None, "Uncategorized", "Unassigned")}


def test_deals_are_counted_on_the_collapsed_amount(spark, small_root):
    fact = B.billing_fact_frame(spark, small_root)
    assert fact.where("line_count > 1").count() > 0
    assert fact.where("deal_count <> sign(amount_usd)").isEmpty()
    raw = fact.where("source = 'Proforma' and order_type_final in ('New', 'Existing')")
    assert raw.isEmpty()


def test_fact_shuffles_its_lines_once(spark, odd_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = B.billing_fact_frame(spark, odd_root).where("source = 'As Reported'")
        plan = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not [x for x in plan.splitlines() if "Exchange hashpartitioning" in x and "billing_period" in x]


def test_lines_without_invoice_number_share_a_fact_row(spark, odd_root):
    fact = B.billing_fact_frame(spark, odd_root).where("source = 'As Reported' and trim(coalesce(invoiceno, '')) = ''")
    assert fact.groupBy(*B.FACT_DIMENSIONS).count().where("count > 1").isEmpty()
    assert fact.where("invoice_tier is not null").isEmpty()


def test_report_without_months_to_come_reads_the_fact_once(spark):
    columns = ", ".join(f"'x' {c}" for c in B.SCAFFOLD_DIMENSIONS)
    fact = spark.sql(f"select {columns}, date'2026-12-01' date, '2026' year, date'2026-12-31' quarter_end, 'q42026' quarter_label, "
                     "'1' invoiceno, 1.0 amount_usd from range(2)")
    december, november = (B.report_rows(fact, dt.date(2026, month, 30)) for month in (12, 11))
    assert december._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
    assert (december.count(), november.count()) == (2, 3)
