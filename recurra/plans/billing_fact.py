"""The billing fact and its report.

The fact is built in one pass: typed ledger lines are labelled (channel, product
taxonomy, revenue stream), measured (contract length, ACV and the year split),
joined to the CRM invoice lookup and the invoice size bands, appended with the
acquired-company rows conformed to the same shape, and collapsed to the billing
grain.  Dimension joins are broadcast behind size checks; the CRM join, the
invoice totals and the billing grain share one shuffle on the invoice number,
with blank invoice numbers (a large share of the lines) spread by other parts of
the grain so they never land in one partition.

The report adds what readers need on each read: synthetic invoice numbers for
blank ones, a segment default, null-measure scaffold rows for the remaining
months of the reporting year and gap-free row ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.config import DEFAULT_AS_OF, DEFAULT_RUN_TS, PREVIOUS_AS_OF
from recurra.functions.columns import (annualize, blank_to_null, ilike_any, is_blank,
                                       quarter_end, quarter_label, ts_ntz)
from recurra.operators import classify as K
from recurra.operators import contracts as C
from recurra.operators.enrich import canonicalize_parent
from recurra.plans.billing import append_months, assign_row_ids, attach_invoice_tiers, future_months
from recurra.plans.channels import channel_rules
from recurra.plans.crm import crm_lookup, is_direct_line, join_crm
from recurra.plans.lines import INVOICE_KEY, typed_lines, with_invoice_key
from recurra.sources.sinks import write_job_table
from recurra.sources.tables import load_table

# Summed at the billing grain.
FACT_MEASURES = ["amount_usd", "acv", "my", "annualized", "monthly_arr", "year1", "year2",
                 "beyond2", "overage_value", "acv_local", "annualized_local"]
# Carried with max so that they do not split the grain.
FACT_CARRIED = ["transaction_id"]
# The billing grain.  Currency is part of it, so local-currency values are summed
# per currency only.
FACT_DIMENSIONS = [
    "source", "date", "year", "quarter_end", "quarter_label", "invoiceno", "invoice_tier",
    "parent_clean", "product", "product_rollup_calc", "direct_ecomm_flag", "reporting_channel",
    *K.TAXONOMY_COLUMNS, "stream_revenue", "stream_reporting", "recurring_status",
    "order_type_final", "new_expansion", "billing_category", "region", "naics_sector",
    "salesperson_location", "segment", "crm_account_name", "close_date", "contract_start",
    "contract_end", "contract_length", "term", "multi_year", "billing_period", "pull_status",
    "pull_band", "hosting", "entity", "currency",
]
# Dimensions that lines have before any join.  Lines without an invoice number are spread by these,
# so that those of one fact row stay together.
SPREAD_BY = ("date", "product", "parent_clean", "contract_start", "contract_end", "currency")
# Columns that the labels and measures of a ledger line are made from.
LINE_COLUMNS = ["transaction_id", "date", "invoiceno", "product", "product_rollup_calc", "direct_ecomm_flag", "parent_clean",
                "contract_start", "contract_end", "amount_usd", "amountforeigncurrency", "itemcategory1", "incomeaccountname",
                "customercategory", "type", "ordertype1", "crm_type", "region", "naics_sector", "salesperson_location",
                "entitynohierarchy", "currency"]
# Reporting products (patterns) reported as the Ecomm channel.
ECOMM_REPORTING_PATTERNS = ("%Ecomm%", "Vellum%", "Kelp%")
DEFAULT_SEGMENT = "Core"
ECOMM_SEGMENT = "Ecomm"
DIRECT_DEFAULT_LOCATION = "Unassigned"
NON_RECURRING = ("Professional Services", "Perpetual License", "Training")
SYNTHETIC_PREFIX = "NOINV"


def order_type_final(order_type: Column, crm_type: Column) -> Column:
    """New or Existing -> License; Renewal stays; blank falls back to the CRM type ('-')."""
    fallback = (F.when(crm_type.isin("New", "Expansion"), "License")
                .when(crm_type == "Renewal", "Renewal").otherwise("-"))
    return (F.when(order_type.isin("New", "Existing"), "License")
            .when(order_type == "Renewal", "Renewal")
            .when(F.trim(order_type) == "", fallback)
            .otherwise(order_type))


def new_expansion(final: Column, crm_type: Column, order_type: Column) -> Column:
    crm_blank = is_blank(crm_type)
    return (F.when(final == "Renewal", "Renewal")
            .when(crm_type == "New", "New")
            .when(~crm_blank | (order_type == "Existing"), "Expansion")
            .otherwise(order_type))


def billing_category(channel: Column, category: Column, final: Column) -> Column:
    return (F.when(category == "Marketplace", "Marketplace")
            .when((channel == "Direct") & (final == "License"), "Direct License")
            .when((channel == "Direct") & (final == "Renewal"), "Direct Renewal")
            .when(channel == "Ecomm", "Self-Serve")
            .otherwise("Uncategorized"))


def recurring_status(category: Column) -> Column:
    return (F.when(is_blank(category), "Unknown")
            .when(category.isin(*NON_RECURRING), "Non-Recurring").otherwise("Recurring"))


def _labels(df: DataFrame) -> DataFrame:
    """Fiscal labels, reporting channel, stream and pull-forward status of measured rows."""
    status, band = C.pull_forward("date", "contract_start")
    renewal = F.col("order_type_final") == "Renewal"
    stream = F.col("stream_revenue")
    return df.withColumns({
        "year": F.year("date").cast("string"),
        "quarter_end": quarter_end("date"),
        "quarter_label": quarter_label("date"),
        "reporting_channel": F.when(F.coalesce(ilike_any("product_for_reporting",
                                                          ECOMM_REPORTING_PATTERNS),
                                                F.lit(False)), "Ecomm").otherwise("Direct"),
        "stream_reporting": K.reporting_stream(stream),
        "pull_status": F.when(renewal, status),
        "pull_band": F.when(renewal, band),
    })


def with_order_labels(df: DataFrame, order_type: str, crm_type: Column, category: Column
                      ) -> DataFrame:
    """Final order type, new or expansion, and billing category of ledger lines and
    acquired-company rows alike."""
    df = df.withColumn("order_type_final", order_type_final(F.col(order_type), crm_type))
    final = F.col("order_type_final")
    return df.withColumns({
        "new_expansion": new_expansion(final, crm_type, F.col(order_type)),
        "billing_category": billing_category(F.col("direct_ecomm_flag"), category, final)})


def salesperson_location(*known: Column) -> Column:
    """The first known location; Direct lines without one are unassigned."""
    default = F.when(F.col("direct_ecomm_flag") == "Direct", DIRECT_DEFAULT_LOCATION)
    return F.coalesce(*known, default, F.lit(""))


def ledger_billing_lines(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Typed ledger lines with every billing label and measure, one row per line.

    The lines are shuffled once, by ``INVOICE_KEY`` and before they get their labels: CRM
    attributes, invoice totals and the sums of the fact all find their rows in place.
    """
    lines = K.with_channel(typed_lines(spark, root), channel_rules(spark, root, "billing")).select(*LINE_COLUMNS)
    lines = attach_invoice_tiers(join_crm(with_invoice_key(lines, SPREAD_BY), crm_lookup(spark, root)))
    lines = K.product_taxonomy(lines, load_table(spark, root, "product_lookup"))
    lines = C.billing_measures(lines, as_of=as_of)
    lines = lines.withColumns({
        "source": F.lit("As Reported"),
        "stream_revenue": K.revenue_stream("incomeaccountname"),
        "recurring_status": recurring_status(F.col("itemcategory1")),
        "close_date": C.effective_close_date("date", "crm_closedate", is_direct_line()),
        "salesperson_location": salesperson_location(
            F.col("crm_location"), blank_to_null("salesperson_location")),
        "segment": F.when(F.col("direct_ecomm_flag") == "Ecomm", ECOMM_SEGMENT)
        .otherwise(F.coalesce("crm_segment", F.lit(DEFAULT_SEGMENT))),
        "invoice_tier": F.col("tier"),
        "hosting": C.marketplace_hosting("customercategory", "itemcategory1"),
        "entity": F.col("entitynohierarchy"),
        # The ledger stores the local-currency amount with the opposite sign.
        "acv_local": C.billing_acv(-F.col("amountforeigncurrency"), "contract_length",
                                   F.coalesce(F.upper("itemcategory1") == "PERPETUAL LICENSE",
                                              F.lit(False))),
        "annualized_local": annualize(-F.col("amountforeigncurrency"), "contract_length"),
    })
    return _labels(with_order_labels(lines, "ordertype1", F.col("crm_type"),
                                     F.col("customercategory")))


def proforma_billing_lines(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Acquired-company rows in the billing-line shape; their ACV skips the perpetual test."""
    pf = canonicalize_parent(load_table(spark, root, "proforma_lines"),
                             load_table(spark, root, "parent_aliases"))
    pf = pf.select(
        F.lit(None).cast("long").alias("transaction_id"), "date",
        blank_to_null("invoiceno").alias("invoiceno"), "parent_clean", "product",
        F.col("product").alias("product_rollup_calc"),
        F.coalesce("direct_ecomm_flag", F.lit("Direct")).alias("direct_ecomm_flag"),
        F.col("contract_start_date").alias("contract_start"),
        F.col("contract_end_date").alias("contract_end"), "amount_usd",
        F.col("stream").alias("stream_revenue"), F.col("itemcategory"),
        "order_type", "region", "naics_sector", "salesperson_location",
        F.lit(None).cast("string").alias("_no_category"))
    pf = K.product_taxonomy(pf, load_table(spark, root, "product_lookup"))
    pf = C.billing_measures(pf, category="_no_category", as_of=as_of).drop("_no_category")
    pf = pf.withColumns({
        "source": F.lit("Proforma"),
        "invoice_tier": F.lit(None).cast("string"),
        "recurring_status": recurring_status(F.col("itemcategory")),
        "salesperson_location": salesperson_location(blank_to_null("salesperson_location")),
        "segment": F.when(F.col("direct_ecomm_flag") == "Ecomm", ECOMM_SEGMENT)
        .otherwise(F.lit(DEFAULT_SEGMENT)),
        "crm_account_name": F.lit(None).cast("string"),
        "close_date": F.col("date"),
        "hosting": F.lit(""),
        "entity": F.lit(None).cast("string"),
        "currency": F.lit(None).cast("string"),
        "acv_local": F.lit(None).cast("double"),
        "annualized_local": F.lit(None).cast("double"),
    })
    no_text = F.lit(None).cast("string")
    return _labels(with_order_labels(pf, "order_type", no_text, no_text))


def collapse_lines(lines: DataFrame, dims: list[str] = FACT_DIMENSIONS,
                   measures: list[str] = FACT_MEASURES, carried: list[str] = FACT_CARRIED
                   ) -> DataFrame:
    """Sum the measures per grain; carried ids keep their maximum (map-side combined)."""
    return lines.groupBy(*dims).agg(
        *[F.sum(m).alias(m) for m in measures],
        *[F.max(c).alias(c) for c in carried],
        F.count(F.lit(1)).alias("line_count"))


def billing_fact_frame(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                       run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    cols = FACT_DIMENSIONS + FACT_MEASURES + FACT_CARRIED
    # No row of the fact holds lines of both sources, so each is summed on its own.
    ledger = collapse_lines(ledger_billing_lines(spark, root, as_of).select(INVOICE_KEY, *cols), [INVOICE_KEY, *FACT_DIMENSIONS])
    fact = ledger.drop(INVOICE_KEY).unionByName(collapse_lines(proforma_billing_lines(spark, root, as_of).select(*cols)))
    # Labels that follow from the grain or from the summed measures.
    fact = fact.withColumns({
        "deal_count": C.deal_count("amount_usd"),
        "year_split": C.year_split_label("year2"),
        "pull_in_flag": C.pull_in_flag("date", "contract_start"),
    })
    return fact.withColumn("ver_date", ts_ntz(run_ts))


def billing_fact(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The billing fact, rebuilt and written as a new table version."""
    return write_job_table(spark, billing_fact_frame(spark, root, as_of), "billing_fact")


# Dimensions a scaffold tuple must have complete (no nulls) to get future-month rows.
SCAFFOLD_DIMENSIONS = ["source", "parent_clean", "product", "direct_ecomm_flag",
                       "product_group", "display_name", "order_type_final", "new_expansion",
                       "billing_category", "region", "naics_sector", "salesperson_location",
                       "segment", "stream_reporting", "recurring_status"]


def report_rows(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Fact rows plus scaffold rows, with synthetic invoice numbers, without row ids."""
    synthetic = F.concat_ws("-", F.lit(SYNTHETIC_PREFIX), F.col("date").cast("string"),
                            F.coalesce("product", F.lit("")),
                            F.col("amount_usd").cast("decimal(20,2)").cast("string"))
    real = fact.withColumns({
        "invoiceno": F.when(is_blank("invoiceno"), synthetic).otherwise(F.col("invoiceno")),
        "segment": F.coalesce(blank_to_null("segment"), F.lit(DEFAULT_SEGMENT)),
        "is_scaffold": F.lit(False),
    })
    months = future_months(as_of)
    # Without months to come there is nothing to look for in the fact.
    tuples = fact.where(F.lit(bool(months))).select(*SCAFFOLD_DIMENSIONS).dropna().distinct()
    scaffold = append_months(tuples, months, "date").withColumns({
        "is_scaffold": F.lit(True), "year": F.year("date").cast("string"),
        "quarter_end": quarter_end("date"), "quarter_label": quarter_label("date")})
    return real.unionByName(scaffold, allowMissingColumns=True)


def report_from(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Fact rows plus scaffold rows, with synthetic invoice numbers and fresh row ids."""
    return assign_row_ids(report_rows(fact, as_of),
                          ["date", "invoiceno", "transaction_id", "source", "product",
                           "parent_clean", "amount_usd"])


def billing_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Billing fact for readers, as of the reporting date."""
    return report_from(billing_fact(spark, root, as_of), as_of)


def null_profile(report: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null count of every column, split into real and scaffold rows (one aggregate)."""
    cols = columns or [c for c in report.columns if c not in ("is_scaffold", "row_id")]
    counts = report.groupBy(F.when(F.col("is_scaffold"), "scaffold").otherwise("real")
                            .alias("row_kind")).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot(["row_kind", "_rows"], cols, "column_name", "nulls").withColumnRenamed(
        "_rows", "rows")


def compare_null_profiles(a: DataFrame, b: DataFrame) -> DataFrame:
    """Null profiles of two report versions side by side; a missing side counts 0."""
    pa = a.select("column_name", "row_kind", F.col("rows").alias("rows_a"),
                  F.col("nulls").alias("nulls_a"))
    pb = b.select("column_name", "row_kind", F.col("rows").alias("rows_b"),
                  F.col("nulls").alias("nulls_b"))
    j = pa.join(pb, ["column_name", "row_kind"], "full_outer")
    zero = F.lit(0).cast("long")
    return j.select("column_name", "row_kind",
                    F.coalesce("rows_a", zero).alias("rows_a"),
                    F.coalesce("nulls_a", zero).alias("nulls_a"),
                    F.coalesce("rows_b", zero).alias("rows_b"),
                    F.coalesce("nulls_b", zero).alias("nulls_b"),
                    (F.coalesce("nulls_b", zero) - F.coalesce("nulls_a", zero)).alias("diff"))


def billing_report_null_profile(spark: SparkSession, root: str,
                                as_of_a: dt.date = PREVIOUS_AS_OF,
                                as_of_b: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Null counts per report column, real against scaffold rows, for two report dates.

    Row ids are never null and are not profiled, so the reports are built without
    them (no sort and no write).
    """
    a = report_rows(billing_fact_frame(spark, root, as_of_a), as_of_a)
    b = report_rows(billing_fact_frame(spark, root, as_of_b), as_of_b)
    return compare_null_profiles(null_profile(a), null_profile(b))
