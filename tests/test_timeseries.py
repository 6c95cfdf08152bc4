"""Period series over hand-built months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from recurra.operators.timeseries import (expand_active_months, lagged_levels, level_changes, level_spans, month_series,
                                          sparse_lag, with_active_span)
from recurra.plans.arr import (cohort_grains, prior_acv_from, retention_conservation, retention_from, with_first_sales,
                               with_units)


def test_sums_beyond_a_long_stay_exact(spark):
    jan, largest = dt.date(2026, 1, 31), 2**63 - 1
    rows = [("a", jan, largest), ("a", jan, largest), ("a", jan, 1), ("b", jan, 5),
            ("b", jan, -5), ("c", None, 1)]
    series = month_series(spark.createDataFrame(rows, "k string, month_end date, units long"),
                          ["k"])
    m = 2026 * 12 + 1
    assert {(r.k, r.m): int(r.units) for r in series.collect()} == {
        ("a", m): 2 * largest + 1, ("b", m): 0}
    lagged = sparse_lag(series, ["k"], "m", "units", {"prior": 1}, m + 1)
    assert {(r.k, r.m): (int(r.cur), int(r.prior)) for r in lagged.collect()} == {
        ("a", m): (2 * largest + 1, 0), ("a", m + 1): (0, 2 * largest + 1)}


DAY = dt.date
LINES = [("1", "a", "x", DAY(2020, 1, 1), DAY(2021, 12, 31), 10.0), ("2", "a", "x", DAY(2020, 6, 15), DAY(2020, 9, 30), -10.0),
         ("3", "a", "y", DAY(2021, 3, 1), DAY(2022, 2, 28), 6.0), ("4", None, "x", DAY(2020, 2, 10), DAY(2020, 3, 31), 3.0),
         ("5", None, "x", DAY(2020, 8, 1), DAY(2020, 8, 31), None), ("6", "a", "x", DAY(2020, 5, 2), DAY(2020, 5, 9), 8.0),
         ("7", "b", "y", None, DAY(2021, 1, 1), 5.0), ("4", None, "x", DAY(2020, 2, 10), DAY(2020, 3, 31), 3.0)]


def _lines(spark):
    return with_units(spark.createDataFrame(
        LINES, "line_key string, parent_clean string, product string, contract_start date, contract_end date, acv double"))


def test_changes_give_the_same_series_as_the_months(spark):
    lines, keys, lags = _lines(spark), ["parent_clean", "product"], {"prior": 1, "year": 12}
    months = month_series(expand_active_months(lines, "contract_start", "contract_end"), keys)
    want = sparse_lag(months, keys, "m", "units", lags, months.select(F.max("m")).scalar())
    got = lagged_levels(lines, keys, lags).select(*want.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_a_long_contract_has_two_changes(spark):
    lines = spark.createDataFrame([("a", DAY(1900, 1, 1), DAY(2899, 12, 31), 5)], "k string, s date, e date, units long")
    changes = level_changes(with_active_span(lines, "s", "e"), ["k"])
    assert [(r.m, int(r.change)) for r in changes.orderBy("m").collect()] == [(1900 * 12 + 1, 5), (2900 * 12 + 1, -5)]


def test_prior_acv_of_lines_adds_up_to_the_month_before(spark):
    rows = prior_acv_from(_lines(spark), ["parent_clean", "product"]).collect()
    shares = {(r.line_key, r.month_end): r.prior_acv for r in rows if r.parent_clean == "a" and r.product == "x"}
    # Line 2 cancels line 1 from June to September: May's ARR is lost in June and back in October.
    assert shares["1", DAY(2020, 5, 31)] == 10 and shares["1", DAY(2020, 6, 30)] == 0
    assert shares[None, DAY(2020, 6, 30)] == 10 and shares["1", DAY(2020, 10, 31)] == 0
    assert sum(r.line_key == "4" for r in rows) == 4 and not any(r.line_key in ("6", "7") for r in rows)


def test_retention_of_lines_has_every_section(spark):
    retention = retention_from(_lines(spark), ["parent_clean", "product"])
    rows = {(r.section, r.product, r.period_end): (r.cur_arr, r.prior_arr, r.first_sale, r.age_quarters)
            for r in retention.where("parent_clean = 'a'").collect()}
    first = DAY(2020, 3, 31)
    assert rows["Month", "x", DAY(2020, 1, 31)] == (10, 0, first, None)
    assert rows["Month YoY", "y", DAY(2022, 2, 28)] == (6, 0, first, 9)
    assert rows["Quarter", "x", DAY(2020, 6, 30)] == (0, 10, first, 2)
    assert rows["Quarter YoY", "x", DAY(2021, 3, 31)] == (10, 10, first, 5)
    assert ("Month", "y", DAY(2022, 3, 31)) not in rows


def test_retention_of_lines_loses_no_prior_amount(spark):
    checks = retention_conservation(retention_from(_lines(spark), ["parent_clean", "product"])).collect()
    assert {r.section for r in checks} == {"Month", "Month YoY", "Quarter", "Quarter YoY"}
    assert all(r.holds for r in checks)


def test_prior_acv_is_split_by_further_dimensions(spark):
    lines = _lines(spark).withColumn("kind", F.when(F.col("line_key") == "1", "first"))
    rows = prior_acv_from(lines, ["parent_clean", "product", "kind"]).where("parent_clean = 'a' and product = 'x'").collect()
    june = {(r.line_key, r.kind): r.prior_acv for r in rows if r.month_end == DAY(2020, 7, 31)}
    assert june == {("1", "first"): 10, ("2", None): -10}


def test_finer_cohorts_have_their_own_first_sale(spark):
    out = retention_from(_lines(spark), ["parent_clean", "product"], cohorts={"product": ["parent_clean", "product"]},
                         sections=("Month",)).where("parent_clean = 'a'")
    assert {(r.product, r.first_sale, r.first_sale_product) for r in out.collect()} == {
        ("x", DAY(2020, 3, 31), DAY(2020, 3, 31)), ("y", DAY(2020, 3, 31), DAY(2021, 3, 31))}
    assert out.where("product = 'y' and period_end = '2021-04-30'").first().age_quarters_product == 2


def test_retention_shuffles_lines_once(spark):
    lines = _lines(spark).withColumn("kind", F.lit("first"))
    out = retention_from(lines, ["parent_clean", "product", "kind"], cohorts={"product": ["parent_clean", "product"]})
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "InMemoryTableScan" not in plan


def _partitions(spark, rows):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        return rows.select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_groups_of_a_large_customer_are_spread_over_tasks(spark):
    rows = [(str(i), "a", "x", f"region {i}", DAY(2020, 1, 1), DAY(2020, 12, 31), 1.0) for i in range(100)]
    lines = with_units(spark.createDataFrame(rows, "line_key string, parent_clean string, product string, region string, "
                                                   "contract_start date, contract_end date, acv double"))
    keys, cohorts = ["parent_clean", "product", "region"], {"product": ["parent_clean", "product"]}
    out = retention_from(with_first_sales(lines, cohort_grains("parent_clean", cohorts)), keys, cohorts=cohorts)
    assert _partitions(spark, out) > 1
    assert sorted(map(str, out.collect())) == sorted(map(str, retention_from(lines, keys, cohorts=cohorts).collect()))
    assert {(r.first_sale, r.first_sale_product) for r in out.collect()} == {(DAY(2020, 3, 31), DAY(2020, 3, 31))}


def test_prior_acv_shuffles_each_grouping_column_with_the_lines_only(spark):
    lines = _lines(spark).withColumn("region", F.concat("product", F.lit("!")))
    plan = prior_acv_from(lines, ["parent_clean", "product", "region"])._jdf.queryExecution().executedPlan().toString()
    exchanges = [x for x in plan.splitlines() if "Exchange hashpartitioning" in x]
    assert exchanges and not any("region" in x for x in exchanges)
    missing = prior_acv_from(_lines(spark), ["parent_clean", "product"]).where("parent_clean is null").collect()
    assert {(r.month_end, r.is_churn, r.prior_acv) for r in missing if r.is_churn} == {(DAY(2020, 4, 30), True, 6.0)}


def test_changes_are_not_merged_into_large_partitions(spark):
    lines = spark.createDataFrame([(str(i), DAY(2020, 1, 1), DAY(2020, 12, 31), i) for i in range(100)], "k string, s date, e date, units long")
    changes = level_changes(with_active_span(lines, "s", "e"), ["k"])
    assert changes.select(F.spark_partition_id().alias("p")).distinct().count() > 1


def test_lagged_values_are_sorted_and_not_summed_in_a_table(spark):
    changes = spark.createDataFrame([("a", 10, 5), ("a", 11, -5), ("a", 11, 3), ("a", 12, -3)], "k string, m int, change long")
    spans = level_spans(changes, ["k"], {"prior": 1}, F.lit(99))
    assert "Aggregate" not in spans._jdf.queryExecution().executedPlan().toString()
    assert [(r.first_m, r.last_m, int(r.cur), int(r.prior)) for r in spans.orderBy("first_m").collect()] == [
        (10, 10, 5, 0), (11, 11, 3, 5), (12, 12, 0, 3)]


def test_retention_without_cohorts_sorts_once(spark):
    keys, sections = ["parent_clean", "product"], ("Quarter YoY",)
    plain = retention_from(_lines(spark), keys, parent=None, sections=sections)
    assert plain._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    dated = retention_from(_lines(spark), keys).where("section = 'Quarter YoY'").select(*plain.columns)
    assert sorted(map(str, plain.collect())) == sorted(map(str, dated.collect()))
