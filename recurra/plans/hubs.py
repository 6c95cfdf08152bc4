"""Booked, billed and recurring revenue side by side per product hub."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.config import DEFAULT_AS_OF
from recurra.functions.columns import from_units, is_blank, quarter_end
from recurra.operators.enrich import sized_broadcast
from recurra.operators.timeseries import UNIT_SUM
from recurra.plans.arr import ARR_LINES_SQL, UNITS_SQL, waterfall_frame
from recurra.plans.billing_columns import BILLING_FACT_COLUMNS_SQL, billing_columns_frame
from recurra.plans.metrics import CRM_BOOKINGS_FEED_SQL, crm_bookings_feed
from recurra.sources.tables import load_table

MEASURES = {"booked_usd": "decimal(38,2)", "held_usd": "decimal(38,2)", "billed_usd": "decimal(38,2)", "arr": UNIT_SUM}


def hub_sums(rows: DataFrame, date: str, key: Column, products: DataFrame, product_key: str, **measures: Column) -> DataFrame:
    """Measures of one source per quarter and hub.

    Rows are summed per quarter and product key before the key is looked up in ``products``; of
    several hubs of a key the smallest counts, so that no row counts twice.
    """
    sums = rows.groupBy(quarter_end(date).alias("quarter_end"), key.alias("key")).agg(
        *(F.sum(measures.get(m, F.lit(0)).cast(kind)).cast(kind).alias(m) for m, kind in MEASURES.items()))
    hubs = products.where(~is_blank(product_key)).groupBy(F.col(product_key).alias("key")).agg(F.min("product_hub").alias("product_hub"))
    return sums.join(sized_broadcast(hubs), "key", "left").select("quarter_end", "product_hub", *MEASURES)


def product_hub_scorecard(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Booked, held, billed and recurring revenue per quarter and product hub, through ``as_of``'s quarter.

    Each source finds its hub by its own product key; what finds none shares the null hub, so
    every measure adds up to its source.
    """
    products = load_table(spark, root, "product_lookup")
    amount = F.col("amount_usd")
    bookings = crm_bookings_feed(spark, root, as_of).where(F.col("source").isin("CRM", "CRM Hold"))
    waterfall = waterfall_frame(spark, root).where(F.col("month_end") == quarter_end("month_end"))
    rows = hub_sums(bookings, "close_date", F.upper("product_group"), products.where(F.col("direct_ecomm_map") == "Direct"), "crm_lookup_upper",
                    booked_usd=F.when(F.col("source") == "CRM", amount), held_usd=F.when(F.col("source") == "CRM Hold", amount))
    rows = rows.union(hub_sums(billing_columns_frame(spark, root, as_of), "date", F.upper(F.concat("product", F.lit("_"), "channel")), products,
                               "lookup_map_upper", billed_usd=amount))
    rows = rows.union(hub_sums(waterfall, "month_end", F.col("product"), products, "product_rollup_map", arr=F.col("units")))
    last = quarter_end(F.lit(as_of))
    sums = rows.where(F.col("quarter_end") <= last).groupBy("quarter_end", "product_hub").agg(
        *(F.coalesce(F.sum(m), F.lit(0)).cast(kind).alias(m) for m, kind in MEASURES.items()))
    return sums.withColumn("arr", from_units("arr"))


# -- reference SQL: the hub of every row ------------------------------------------------------

PRODUCT_HUB_SCORECARD_SQL = f"""
with {ARR_LINES_SQL},
rows as (
  select close_date d, (select min(product_hub) from product_lookup where direct_ecomm_map = 'Direct' and crm_lookup_upper = upper(product_group)
      and trim(crm_lookup_upper) <> '') hub, case when source = 'CRM' then amount_usd end booked, case when source = 'CRM Hold' then amount_usd end held,
    null::decimal(38,2) billed, null::double arr from ({CRM_BOOKINGS_FEED_SQL})
  union all select date, (select min(product_hub) from product_lookup where lookup_map_upper = upper(product || '_' || channel)), null, null, amount_usd, null
    from ({BILLING_FACT_COLUMNS_SQL})
  union all select month_end, (select min(product_hub) from product_lookup where product_rollup_map = product and trim(product) <> ''), null, null, null, {UNITS_SQL}
    from wf where month(month_end) in (3, 6, 9, 12))
select last_day(date_trunc('quarter', d) + interval 2 month) quarter_end, hub product_hub, coalesce(sum(booked), 0)::decimal(38,2) booked_usd,
  coalesce(sum(held), 0)::decimal(38,2) held_usd, coalesce(sum(billed), 0)::decimal(38,2) billed_usd, coalesce(sum(arr), 0) / 1e6 arr
from rows where d <= last_day(date_trunc('quarter', DATE '{DEFAULT_AS_OF}') + interval 2 month) group by 1, 2
"""
