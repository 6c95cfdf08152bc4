"""Metric feeds: each source shaped onto the shared metrics schema.

Every feed is a filter plus a projection of one scan, so Spark pushes the date
window into the Parquet reader and each feed stays a single narrow stage.  The
split of one event into license and renewal rows uses ``inline`` over a
two-element array (a ``Generate``), never a self-union that would scan twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.functions.columns import ColumnOrName, col

# Marketplace contracts shorter than this many days book their whole amount as ACV.
MARKETPLACE_ANNUALIZE_FROM_DAYS = 370

# License share of each self-serve card product; products absent here are dropped.
CARD_LICENSE_SHARE = {
    "Quill API Hub": 0.6,
    "Tamarack Cloud Test": 0.5,
    "Vellum Docs": 0.7,
    "Harbor Registry": 0.4,
    "Kelp Perf": 0.55,
}
# Card products booked at net instead of gross.
CARD_NET_PRODUCTS = ("Vellum Docs",)
# Card products whose fees and disputes count as zero.
CARD_ZERO_FEE_PRODUCTS = ("Kelp Perf",)


def snapshot_stamps(as_of: dt.date, run_ts: dt.datetime, zone: str = "UTC"
                    ) -> dict[str, Column]:
    """Run stamps of a metrics snapshot: data valid through the day before ``as_of``,
    the snapshot time, and the UTC offset in hours of ``zone`` at that time."""
    offset = ZoneInfo(zone).utcoffset(run_ts.replace(tzinfo=None))
    return {
        "data_valid_thru": F.date_sub(F.lit(as_of), 1),
        "snapshot_at": F.lit(run_ts).cast("timestamp_ntz"),
        "snapshot_utc_offset_hours": F.lit(offset.total_seconds() / 3600.0),
    }


def period_flags(date: ColumnOrName, anchor: dt.date) -> dict[str, Column]:
    """Same month, quarter, year and previous quarter as ``anchor``; false for null dates."""
    d = col(date)
    a = F.lit(anchor)
    prev_q = F.add_months(F.trunc(a, "quarter"), -3)

    def flag(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    return {
        "in_month_flag": flag(F.trunc(d, "month") == F.trunc(a, "month")),
        "in_quarter_flag": flag(F.trunc(d, "quarter") == F.trunc(a, "quarter")),
        "in_current_year_flag": flag(F.year(d) == F.year(a)),
        "in_prev_quarter_flag": flag(F.trunc(d, "quarter") == prev_q),
    }


def crm_feed(bookings: DataFrame, as_of: dt.date) -> DataFrame:
    """Direct bookings closed by ``as_of``; held bookings go to their own source.

    A null hold flag drops the row; the hold amount survives on held rows only.
    """
    held = F.col("pf_hold_flag") == 1
    return (bookings
            .where((F.col("close_date") <= F.lit(as_of)) & (F.col("route") == "Direct")
                   & F.col("pf_hold_flag").isNotNull())
            .select("booking_id",
                    F.when(held, "CRM Hold").otherwise("CRM").alias("source"),
                    "report_month", "close_date", "product_group", "type", "order_type_final",
                    "amount_usd", "acv", F.col("my_amount").alias("my"), "pf_hold_flag",
                    F.when(held, F.col("pf_hold_amount")).alias("pf_hold_amount")))


def split_license_renewal(df: DataFrame, license_amount: Column, renewal_amount: Column,
                          keep: Sequence[str], amount: str = "amount") -> DataFrame:
    """One row per non-null, non-zero part, labelled License or Renewal."""
    parts = F.array(
        F.struct(F.lit("License").alias("license_renewal"), license_amount.alias(amount)),
        F.struct(F.lit("Renewal").alias("license_renewal"), renewal_amount.alias(amount)))
    out = df.select(*keep, F.inline(parts))
    return out.where(F.col(amount).isNotNull() & (F.col(amount) != 0))


def marketplace_acv(amount: ColumnOrName, length: ColumnOrName,
                    annualize_from: int = MARKETPLACE_ANNUALIZE_FROM_DAYS) -> Column:
    """Whole amount for short or unknown terms, else amount / length x 365."""
    a, n = col(amount).cast("double"), col(length)
    return F.when(n.isNull() | (n < annualize_from), a).otherwise(a / n * 365.0)


def marketplace_rows(sales: DataFrame) -> DataFrame:
    """Marketplace sales as License and Renewal rows with annualized ACV, no window."""
    keep = ["transaction_id", "sale_date", "product", "hosting", "contract_length",
            "billing_period", "new_expansion"]
    rows = split_license_renewal(sales, F.col("license_billings"), F.col("renewal_billings"),
                                 keep, "amount_usd")
    return rows.select("transaction_id", "sale_date", "product", "hosting", "license_renewal",
                       "amount_usd",
                       marketplace_acv("amount_usd", "contract_length").alias("acv"),
                       "billing_period", "new_expansion")


def marketplace_feed(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Sales from the first of the month before ``as_of``'s month through ``as_of``."""
    start = F.add_months(F.trunc(F.lit(as_of), "month"), -1)
    return marketplace_rows(sales.where(F.col("sale_date").between(start, F.lit(as_of))))


def card_rows(payments: DataFrame, shares: Mapping[str, float] = CARD_LICENSE_SHARE,
              net_products: Sequence[str] = CARD_NET_PRODUCTS,
              zero_fee_products: Sequence[str] = CARD_ZERO_FEE_PRODUCTS) -> DataFrame:
    """Card payments split into license and renewal amounts by product share, no window.

    The share table is a literal map, so the lookup is an expression inside the
    projection rather than a join.
    """
    pairs = []
    for k, v in shares.items():
        pairs += [F.lit(k), F.lit(float(v))]
    share = F.try_element_at(F.create_map(*pairs), F.col("product"))
    base = F.when(F.col("product").isin(*net_products), F.col("net")).otherwise(F.col("gross"))
    zeroed = (F.col("product").isin(*zero_fee_products)
              & F.col("reporting_category").isin("fee", "dispute"))
    amount = F.when(zeroed, F.lit(0.0)).otherwise(base.cast("double"))
    df = payments.select(
        F.coalesce("invoice_id", "charge_id", "balance_transaction_id").alias("payment_id"),
        "balance_transaction_id", "created", "created_utc", "product",
        amount.alias("_amt"), share.alias("_share")).where(F.col("_share").isNotNull())
    rows = split_license_renewal(df, F.col("_amt") * F.col("_share"),
                                 F.col("_amt") * (1.0 - F.col("_share")),
                                 ["payment_id", "balance_transaction_id", "created",
                                  "created_utc", "product"], "amount_usd")
    return rows.withColumn("acv", F.col("amount_usd"))


def card_window(as_of: dt.date) -> tuple[Column, Column]:
    """First day of the month before ``as_of``'s quarter start, and ``as_of`` - 1 day."""
    start = F.add_months(F.trunc(F.lit(as_of), "quarter"), -1)
    return start, F.date_sub(F.lit(as_of), 1)


def card_payments_feed(payments: DataFrame, as_of: dt.date, **kw) -> DataFrame:
    start, end = card_window(as_of)
    day = F.to_date("created")
    rows = card_rows(payments.where(day.between(start, end)), **kw)
    return rows.select("payment_id", "created", "product", "license_renewal", "amount_usd", "acv")
