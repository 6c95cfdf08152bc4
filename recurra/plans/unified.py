"""The unified metrics table: every feed on one schema, keyed for incremental merges.

Actuals, CRM bookings, marketplace sales, card payments, plans and ARR are each
shaped to the same columns, stacked with ``unionByName`` (no shuffle), summed to one
row per record, given product attributes from the product dimension (a broadcast
join on the product-and-channel key, size-checked), period flags against the
reporting date and the record key and content hash used by the metrics merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.config import DEFAULT_AS_OF, DEFAULT_RUN_TS
from recurra.functions.columns import ilike_any, is_blank
from recurra.operators import classify as K
from recurra.operators import contracts as C
from recurra.operators import feeds as FD
from recurra.operators import merge as M
from recurra.operators.enrich import sized_broadcast
from recurra.plans.channels import channel_rules
from recurra.plans.feeds import closed_lines, plan_scenario_feed
from recurra.plans.lines import typed_lines
from recurra.plans.metrics_table import arr_by_channel
from recurra.sources.tables import load_table

MONEY = "decimal(38,6)"
UNKNOWN_CUSTOMER = "Unknown Customer"
# Parent names that stand for no real customer.
SENTINEL_PARENTS = ("- None -",)
# Parent names (patterns) of payment intermediaries rather than customers.
INTERMEDIARY_PATTERNS = ("%Marketplace%", "%Payments%")

DIMENSIONS = ["source", "source_group", "type", "date", "reference", "parent", "product",
              "channel", "order_type", "license_renewal"]
# Customers masked as unknown stay separate records.
RECORD_COLUMNS = [*DIMENSIONS, "parent_unmasked"]
MEASURES = ["amount_usd", "acv", "my", "acv_prior"]
PRODUCT_ATTRIBUTES = {"product_name": "product_name", "product_group_map": "product_group",
                      "core_noncore": "core_flag", "pbt_group": "pbt_group", "ai": "ai"}
UNIFIED_COLUMNS = [*RECORD_COLUMNS, *MEASURES, "row_count", *PRODUCT_ATTRIBUTES.values(),
                   "in_month_flag", "in_quarter_flag", "in_current_year_flag",
                   "in_prev_quarter_flag", "record_id", "row_hash"]


def mask_parent(parent: Column) -> Column:
    """Sentinel, blank and intermediary parents become one unknown customer."""
    masked = (is_blank(parent) | parent.isin(*SENTINEL_PARENTS)
              | F.coalesce(ilike_any(parent, INTERMEDIARY_PATTERNS), F.lit(False)))
    return F.when(masked, UNKNOWN_CUSTOMER).otherwise(parent)


def source_group(source: Column) -> Column:
    return (F.when(source == "ARR", "ARR").when(source == "Actuals", "Actuals")
            .when(source.isin("CRM", "CRM Hold", "Marketplace", "Self-Serve"), "In Month")
            .when(source == "Plan", "Plan"))


def _shape(df: DataFrame, **cols) -> DataFrame:
    """Project a feed onto the unified dimensions and measures (missing ones null).

    Each keyword names a source column or gives a Column; absent ones and empty
    texts are null.
    """
    types = {"date": "date", **dict.fromkeys(MEASURES, MONEY)}
    out = []
    for c in ["source", "type", "date", "reference", "parent_unmasked", "product", "channel",
              "order_type", "license_renewal", *MEASURES]:
        v = cols.get(c)
        v = F.lit(None) if v is None else (F.col(v) if isinstance(v, str) else v)
        v = v.cast(types[c]) if c in types else F.nullif(v.cast("string"), F.lit(""))
        out.append(v.alias(c))
    return df.select(*out)


def feed_rows(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """All six feeds stacked on the unified columns."""
    crm = FD.crm_feed(load_table(spark, root, "crm_bookings"), as_of)
    mkt = FD.marketplace_feed(load_table(spark, root, "marketplace_sales"), as_of)
    card = FD.card_payments_feed(load_table(spark, root, "card_payments"), as_of)
    plans = plan_scenario_feed(spark, root, as_of)
    plan_channel = F.when(F.col("direct_indirect").ilike("%Ecomm%"), "Ecomm").otherwise(
        "Direct")
    closed = C.billing_measures(closed_lines(K.with_channel(typed_lines(spark, root), channel_rules(spark, root, "billing")), as_of),
                                as_of=as_of)
    direct, ecomm, billings = F.lit("Direct"), F.lit("Ecomm"), F.lit("Billings")
    parts = [
        _shape(closed, source=F.lit("Actuals"), type=billings, date="date",
               reference="invoiceno", parent_unmasked="parent_clean", product="product",
               channel="direct_ecomm_flag", order_type="ordertype1", amount_usd="amount_usd",
               acv="acv", my="my"),
        _shape(crm, source="source", type="type", date="close_date", product="product_group",
               channel=direct, order_type="order_type_final", amount_usd="amount_usd",
               acv="acv", my="my"),
        _shape(mkt, source=F.lit("Marketplace"), type=billings, date="sale_date",
               reference="transaction_id", product="product", channel=ecomm,
               license_renewal="license_renewal", amount_usd="amount_usd", acv="acv"),
        _shape(card, source=F.lit("Self-Serve"), type=billings, date=F.to_date("created"),
               reference="payment_id", product="product", channel=ecomm,
               license_renewal="license_renewal", amount_usd="amount_usd", acv="acv"),
        _shape(plans, source=F.lit("Plan"), type="type", date="date", product="product_name",
               channel=plan_channel, order_type="order_type_final", amount_usd="amount_usd",
               acv="acv", my="my"),
        _shape(arr_by_channel(spark, root, as_of), source=F.lit("ARR"), type=F.lit("ARR"),
               date="period_end", parent_unmasked="parent_clean", product="product",
               channel="channel", acv="acv", acv_prior="acv_prior"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unified_from(rows: DataFrame, dim: DataFrame, anchor: dt.date) -> DataFrame:
    """One row per record with its summed measures, product attributes, masked parent,
    source group, period flags and keys, ready to be merged into a keyed fact.

    Measures are decimals, so sums and hashes do not depend on the order of rows;
    ``row_count`` tells how many feed rows a record stands for.
    """
    rows = (rows.withColumns({"parent": mask_parent(F.col("parent_unmasked")),
                              "source_group": source_group(F.col("source"))})
            .groupBy(*RECORD_COLUMNS)
            .agg(*[F.sum(m).cast(MONEY).alias(m) for m in MEASURES],
                 F.count(F.lit(1)).alias("row_count")))
    attrs = dim.where(~is_blank("lookup_map_upper")).dropDuplicates(["lookup_map_upper"])
    attrs = sized_broadcast(attrs.select(
        F.col("lookup_map_upper").alias("_key"),
        *[F.col(c).alias(o) for c, o in PRODUCT_ATTRIBUTES.items()]))
    key = F.upper(F.concat_ws("_", "product", "channel"))
    j = rows.join(attrs, key == F.col("_key"), "left").drop("_key")
    j = j.withColumns(FD.period_flags("date", anchor))
    j = j.withColumns({M.KEY: M.record_digest(RECORD_COLUMNS),
                       M.HASH: M.content_digest(RECORD_COLUMNS, MEASURES)})
    return j.select(*UNIFIED_COLUMNS)


def unified_metrics(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                    run_ts: dt.datetime = DEFAULT_RUN_TS, zone: str = "UTC") -> DataFrame:
    """Every metric feed on one schema with product attributes, flags, record keys and
    the snapshot's run stamps (outside the hashes, so they never move a record)."""
    u = unified_from(feed_rows(spark, root, as_of), load_table(spark, root, "product_lookup"),
                     as_of)
    return u.withColumns(FD.snapshot_stamps(as_of, run_ts, zone))
