"""Reports on recurring revenue: renewals falling due, the yearly bridge and portfolios."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.config import DEFAULT_AS_OF
from recurra.functions.columns import UNITS_PER_DOLLAR, from_units, month_end_from_index, quarter_end, to_units
from recurra.operators.enrich import extend_dimension, sized_broadcast
from recurra.operators.timeseries import month_series
from recurra.plans.arr import ARR_LINES_SQL, QUARTERLY_ARR_BY_PARENT_SQL, UNITS_SQL, arr_lines, quarterly_parent_series, waterfall_frame
from recurra.sources.tables import load_table


def ratio(part: Column, whole: Column) -> Column:
    """``part / whole``, or null when ``whole`` is 0."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


def settled(units: Column) -> Column:
    """Exact units of an amount, or 0 below half a cent."""
    return F.when(F.abs(units) * 200 < UNITS_PER_DOLLAR, F.lit(0)).otherwise(units)


def due_contracts(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Contract lines per customer, product and last day: their number, their value in exact
    units and whether they were renewed, lost or are open.

    A line is renewed if any line of the same customer and product runs on the day after its
    end.  Each line adds one to its customer and product on its first day and takes it back
    the day after its last, so a running sum over the days tells how many run: no line is
    ever paired with another, however many a customer has.
    """
    lines = lines.where(F.col("contract_start") <= F.col("contract_end"))
    units = F.coalesce(to_units("acv"), F.lit(0))
    events = F.array(
        F.struct(F.col("contract_start").alias("day"), F.lit(1).alias("change"), F.lit(0).alias("due"), F.lit(0).cast("long").alias("units")),
        F.struct(F.date_add("contract_end", 1).alias("day"), F.lit(-1).alias("change"), F.lit(1).alias("due"), units.alias("units")))
    days = lines.select("parent_clean", "product", F.inline(events)).groupBy("parent_clean", "product", "day").agg(
        F.sum("change").alias("change"), F.sum("due").alias("due"), F.sum(F.col("units").cast("decimal(38,0)")).alias("units"))
    running = F.sum("change").over(Window.partitionBy("parent_clean", "product").orderBy("day"))
    due = days.withColumn("running", running).where("due > 0").withColumn("end", F.date_sub("day", 1))
    outcome = F.when(F.col("running") > 0, "renewed").when(F.col("end") < F.lit(as_of), "lost").otherwise("open")
    return due.withColumn("outcome", outcome)


def renewals_from(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Value of contract lines by the quarter in which they fall due, and what became of it."""
    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("outcome") == name, F.col("units"))), F.lit(0)).alias(name)

    sums = due_contracts(lines, as_of).groupBy(quarter_end("end").alias("quarter_end"), "product").agg(
        F.sum("due").alias("lines"), F.sum("units").alias("units"), *map(total, ("renewed", "lost", "open")))
    return sums.select("quarter_end", "product", "lines", from_units("units").alias("due_acv"),
                       *(from_units(name).alias(f"{name}_acv") for name in ("renewed", "lost", "open")),
                       ratio(F.col("renewed"), F.col("renewed") + F.col("lost")).alias("renewal_rate"))


def renewal_outcomes(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recurring contracts falling due per quarter and product: renewed, lost or still open."""
    return renewals_from(arr_lines(spark, root), as_of)


MOVEMENTS = ["opening", "new_arr", "returning_arr", "expansion", "contraction", "churn", "closing"]


def bridge_from(balances: DataFrame) -> DataFrame:
    """Yearly movements per quarter-end from each customer's balances.

    ``balances`` has parent_clean, m (the month), cur and prior_y (the balance a year before),
    both in exact units.  Less than half a cent counts as nothing.
    """
    rows = balances.withColumns({"cur": settled(F.col("cur")), "prior": settled(F.col("prior_y"))})
    first = F.min(F.when(F.col("cur") != 0, F.col("m"))).over(Window.partitionBy("parent_clean"))
    rows = rows.withColumn("known", F.coalesce(first < F.col("m"), F.lit(False)))
    cur, prior = F.col("cur"), F.col("prior")
    change, both = settled(cur - prior), (cur != 0) & (prior != 0)
    parts = {"opening": prior, "closing": cur, "new_arr": F.when((prior == 0) & ~F.col("known"), cur),
             "returning_arr": F.when((prior == 0) & F.col("known"), cur), "expansion": F.when(both & (change > 0), change),
             "contraction": F.when(both & (change < 0), -change), "churn": F.when(cur == 0, prior)}
    sums = rows.groupBy("m").agg(*(F.coalesce(F.sum(parts[name]), F.lit(0)).alias(name) for name in MOVEMENTS))
    kept = F.col("opening") - F.col("contraction") - F.col("churn")
    return sums.select(month_end_from_index("m").alias("quarter_end"), *(from_units(name).alias(name) for name in MOVEMENTS),
                       ratio(kept + F.col("expansion"), F.col("opening")).alias("net_retention"),
                       ratio(kept, F.col("opening")).alias("gross_retention"))


BRIDGE_COLUMNS = ["quarter_end", "opening", "new_arr", "returning_arr", "expansion", "contraction", "churn", "closing",
                  "net_retention", "gross_retention"]


def arr_movement_bridge(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How each quarter's ARR came about from that of a year before."""
    last = as_of.year * 12 + (as_of.month + 2) // 3 * 3
    return bridge_from(quarterly_parent_series(spark, root).where(F.col("m") <= last)).select(*BRIDGE_COLUMNS)


# Portfolios of products that the product dimension lacks.
PORTFOLIO_OVERRIDES = {"Gannet Test Cloud": "Testing", "pellucid suite": "Other"}


def arr_by_portfolio(spark: SparkSession, root: str, overrides: Mapping[str, str] = PORTFOLIO_OVERRIDES) -> DataFrame:
    """Month-end ARR and number of products per reporting portfolio.

    Products without a portfolio share the null one.
    """
    known = load_table(spark, root, "product_lookup").select(F.col("product_rollup_map").alias("_product"), F.col("pbt_group").alias("portfolio"))
    added = spark.createDataFrame(list(overrides.items()), "_product string, portfolio string")
    portfolios = sized_broadcast(extend_dimension(known, added, "_product").groupBy("_product").agg(F.min("portfolio").alias("portfolio")))
    months = month_series(waterfall_frame(spark, root), ["product"])
    return (months.join(portfolios, F.col("product") == F.col("_product"), "left").groupBy("portfolio", "m")
            .agg(F.sum("units").alias("units"), F.count("product").alias("products"))
            .select("portfolio", month_end_from_index("m").alias("month_end"), from_units("units").alias("arr"), "products"))


# -- reference SQL ----------------------------------------------------------------------------

RENEWAL_OUTCOMES_SQL = f"""
with {ARR_LINES_SQL},
due as (select row_number() over () n, *, coalesce({UNITS_SQL}, 0) units from al where s <= e),
followed as (
  select distinct d.n from due d join due f on f.parent_clean is not distinct from d.parent_clean
    and f.product is not distinct from d.product and d.e + 1 between f.s and f.e),
told as (select due.*, case when f.n is not null then 'renewed' when e < DATE '{DEFAULT_AS_OF}' then 'lost' else 'open' end outcome
         from due left join followed f using (n)),
sums as (
  select last_day(date_trunc('quarter', e) + interval 2 month) quarter_end, product, count(*) lines, sum(units) / 1e6 due_acv,
    coalesce(sum(units) filter (outcome = 'renewed'), 0) / 1e6 renewed_acv, coalesce(sum(units) filter (outcome = 'lost'), 0) / 1e6 lost_acv,
    coalesce(sum(units) filter (outcome = 'open'), 0) / 1e6 open_acv from told group by 1, 2)
select *, case when renewed_acv + lost_acv <> 0 then renewed_acv / (renewed_acv + lost_acv) end renewal_rate from sums
"""

ARR_MOVEMENT_BRIDGE_SQL = f"""
with balances as ({QUARTERLY_ARR_BY_PARENT_SQL}),
b as (
  select parent_clean, quarter_end, case when abs(arr) < 0.005 then 0 else arr end cur,
    case when abs(prior_year_arr) < 0.005 then 0 else prior_year_arr end prior
  from balances where quarter_end <= last_day(date_trunc('quarter', DATE '{DEFAULT_AS_OF}') + interval 2 month)),
k as (select *, case when abs(cur - prior) < 0.005 then 0 else cur - prior end change,
        exists (select 1 from b o where o.parent_clean is not distinct from b.parent_clean and o.quarter_end < b.quarter_end and o.cur <> 0) known
      from b),
s as (
  select quarter_end, sum(prior) opening, coalesce(sum(cur) filter (prior = 0 and not known), 0) new_arr,
    coalesce(sum(cur) filter (prior = 0 and known), 0) returning_arr,
    coalesce(sum(change) filter (cur <> 0 and prior <> 0 and change > 0), 0) expansion,
    coalesce(-sum(change) filter (cur <> 0 and prior <> 0 and change < 0), 0) contraction,
    coalesce(sum(prior) filter (cur = 0), 0) churn, sum(cur) closing from k group by 1)
select *, case when opening <> 0 then (opening + expansion - contraction - churn) / opening end net_retention,
  case when opening <> 0 then (opening - contraction - churn) / opening end gross_retention from s
"""

ARR_BY_PORTFOLIO_SQL = f"""
with {ARR_LINES_SQL},
added as (select * from (values {', '.join(f"('{p}', '{g}')" for p, g in PORTFOLIO_OVERRIDES.items())}) v(product, portfolio)
          where product not in (select product_rollup_map from product_lookup)),
portfolios as (select product, min(portfolio) portfolio from (
  select product_rollup_map product, pbt_group portfolio from product_lookup union all select * from added) group by 1)
select portfolio, month_end, sum(coalesce({UNITS_SQL}, 0)) / 1e6 arr, count(distinct product) products
from wf left join portfolios using (product) where month_end is not null group by 1, 2
"""
