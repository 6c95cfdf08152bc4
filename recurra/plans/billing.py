"""Billing jobs over the typed transaction lines.

Per-line measures are narrow projections evaluated in the scan's generated code.
Per-invoice and per-quarter summaries are hash aggregates with map-side partial
aggregation, so only one row per group and map task crosses the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.config import DEFAULT_AS_OF
from recurra.functions.columns import (annualize, blank_to_null, is_blank, quarter_end,
                                      quarter_label)
from recurra.operators import contracts as C
from recurra.operators.enrich import any_key_fanout, join_any_key, sized_broadcast
from recurra.plans.lines import INVOICE_KEY, typed_lines, with_invoice_key, with_lines
from recurra.sources.sinks import write_job_table
from recurra.sources.tables import load_table

MEASURE_COLUMNS = ["contract_length", "acv", "my", "annualized", "year1", "year2", "beyond2",
                   "term", "multi_year", "billing_period"]


def billing_line_measures(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF
                          ) -> DataFrame:
    """Contract length, ACV, multi-year part, annualized value, year split, term and period."""
    m = C.billing_measures(typed_lines(spark, root), as_of=as_of)
    return m.select("feed", "transaction_id", "lineid", *MEASURE_COLUMNS)


def acv_method_diff(spark: SparkSession, root: str) -> DataFrame:
    """Billing ACV against ARR ACV per line with both contract dates."""
    lines = typed_lines(spark, root).where(F.col("contract_start").isNotNull()
                                           & F.col("contract_end").isNotNull())
    n = C.contract_length("contract_start", "contract_end")
    out = lines.select("transaction_id", "lineid", n.alias("contract_length"), "amount_usd")
    out = out.withColumns({
        "billing_acv": C.billing_acv("amount_usd", "contract_length"),
        "arr_acv": annualize("amount_usd", "contract_length"),
    })
    return out.select("transaction_id", "lineid", "contract_length", "billing_acv", "arr_acv",
                      (F.col("arr_acv") - F.col("billing_acv")).alias("diff"))


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Exact as-reported total and size band per non-blank invoice number."""
    return (lines.where(~is_blank("invoiceno")).groupBy("invoiceno")
            .agg(F.sum("amount_usd").cast("decimal(38,2)").alias("invoice_total"))
            .withColumn("tier", C.invoice_tier("invoice_total")))


def invoice_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Size band of each invoice by its absolute total."""
    return invoice_totals(typed_lines(spark, root))


def attach_invoice_tiers(lines: DataFrame) -> DataFrame:
    """Give every line its invoice's total and band; lines without an invoice number get none.

    The lines are summed on the shared invoice key (``with_invoice_key``); a key column already
    on them is kept, and lines already partitioned on it are not shuffled again.
    """
    had_key = INVOICE_KEY in lines.columns
    total = F.sum("amount_usd").over(Window.partitionBy(INVOICE_KEY)).cast("decimal(38,2)")
    out = with_invoice_key(lines).withColumn("invoice_total", F.when(~is_blank("invoiceno"), total))
    out = out.withColumn("tier", F.when(~is_blank("invoiceno"), C.invoice_tier("invoice_total")))
    return out if had_key else out.drop(INVOICE_KEY)


def deal_counts_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Signed deal count and billed amount per product and quarter label."""
    lines = typed_lines(spark, root)
    return (lines.groupBy("product", quarter_label("date").alias("quarter_label"))
            .agg(F.sum(C.deal_count("amount_usd")).cast("long").alias("deals"),
                 F.sum("amount_usd").cast("decimal(38,2)").alias("amount_usd")))


def pull_forward_renewals(spark: SparkSession, root: str) -> DataFrame:
    """Renewals billed ahead of their quarter, banded by how early, per quarter."""
    lines = typed_lines(spark, root).where(F.col("ordertype1") == "Renewal")
    status, band = C.pull_forward("date", "contract_start")
    return (lines.groupBy(quarter_end("date").alias("quarter_end"), status.alias("status"),
                          band.alias("band"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("amount_usd").cast("decimal(38,2)").alias("amount_usd")))


def list_price_discounts(spark: SparkSession, root: str) -> DataFrame:
    """List price and discount rate implied by the local amount and the line discount."""
    lines = typed_lines(spark, root)
    local = (-F.col("amountforeigncurrency")).cast("decimal(20,2)")
    out = lines.select("transaction_id", "lineid", local.alias("local_amount"), "discount_pct")
    list_price, discount = C.list_price_discount("local_amount", "discount_pct")
    return out.select("transaction_id", "lineid", "local_amount", list_price.alias("list_price"),
                      discount.alias("discount"))


def synthetic_keys(lines: DataFrame, prefix: str = "NOINV") -> DataFrame:
    """Fill blank invoice numbers with a synthetic key; add a delimited line key."""
    synthetic = F.concat_ws("-", F.lit(prefix), F.col("date").cast("string"),
                            F.col("lineid").cast("string"), F.coalesce("product", F.lit("")),
                            F.col("amount_usd").cast("decimal(20,2)").cast("string"))
    return lines.withColumns({
        "invoice_key": F.when(is_blank("invoiceno"), synthetic).otherwise(F.col("invoiceno")),
        "line_key": F.concat_ws("|", F.col("transaction_id").cast("string"),
                                F.col("lineid").cast("string")),
    })


def synthetic_invoice_keys(spark: SparkSession, root: str) -> DataFrame:
    return synthetic_keys(typed_lines(spark, root)).select("transaction_id", "lineid",
                                                           "invoice_key", "line_key")


ROW_ID_ORDER = ["date", "invoiceno", "transaction_id", "lineid", "feed", "amount_usd"]


def assign_row_ids(df: DataFrame, order: list[str]) -> DataFrame:
    """Gap-free ids 1..n over a total order, without sorting into one task.

    Rows are range-partitioned on the whole sort key, so even a date holding a
    large share of the rows is split across tasks, and sorted inside each
    partition.  Each row is tagged with its partition and its position there;
    the tagged rows are written once (cutting the lineage, so every later step
    sees the same partitioning), each partition's offset is the running count of
    the partitions before it, taken over the small per-partition count table,
    and the id is offset plus position.
    """
    spark = df.sparkSession
    sort = [F.col(c).asc_nulls_last() for c in order]
    tagged = (df.repartitionByRange(*sort).sortWithinPartitions(*sort)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    tagged = write_job_table(spark, tagged, "row_ids")
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_c").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    offsets = sized_broadcast(offsets.select(F.col("_pid").alias("_op"), "_offset"))
    return (tagged.join(offsets, F.col("_pid") == F.col("_op"))
            .withColumn("row_id", (F.col("_offset") + F.col("_pos") + 1).cast("long"))
            .drop("_pid", "_op", "_pos", "_offset"))


def billing_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free row ids from 1 over a total order of the billing lines."""
    ids = assign_row_ids(typed_lines(spark, root).select(*ROW_ID_ORDER), ROW_ID_ORDER)
    return ids.select("row_id", "transaction_id", "lineid", "date", "invoiceno")


def billing_carry_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Billing-grain groups holding several transaction ids."""
    grain = ["invoiceno", "date", "product", "parent_clean", "contract_start", "contract_end"]
    return (typed_lines(spark, root).groupBy(*grain)
            .agg(F.count_distinct("transaction_id").alias("distinct_ids"),
                 F.max("transaction_id").alias("max_id"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("distinct_ids") > 1))


def recurring_subset(lines: DataFrame, rules: C.RecurringRules = C.RecurringRules()) -> DataFrame:
    return lines.where(C.is_recurring(F.col("itemcategory1"), F.col("item"), F.col("product"),
                                      F.col("date"), rules))


def recurring_lines(spark: SparkSession, root: str,
                    rules: C.RecurringRules = C.RecurringRules()) -> DataFrame:
    """Ledger lines eligible for ARR."""
    return recurring_subset(typed_lines(spark, root), rules).select(
        "feed", "transaction_id", "lineid", "item", "itemcategory1", "amount_usd")


def lines_vs_recurring_totals(spark: SparkSession, root: str,
                              rules: C.RecurringRules = C.RecurringRules()) -> DataFrame:
    """All lines against ARR-eligible lines per product, in one aggregation pass."""
    lines = typed_lines(spark, root)
    rec = F.coalesce(C.is_recurring(F.col("itemcategory1"), F.col("item"), F.col("product"),
                                    F.col("date"), rules), F.lit(False))
    zero = F.lit(0).cast("decimal(38,2)")
    out = lines.groupBy("product").agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.sum("amount_usd").cast("decimal(38,2)").alias("all_amount"),
        F.count_if(rec).alias("recurring_rows"),
        F.coalesce(F.sum(F.when(rec, F.col("amount_usd"))), zero).cast("decimal(38,2)")
        .alias("recurring_amount"))
    return out.withColumn("removed_amount",
                          (F.col("all_amount") - F.col("recurring_amount")).cast("decimal(38,2)"))


def future_months(as_of: dt.date) -> list[dt.date]:
    """First day of each month after ``as_of``'s month in the same year (none in December)."""
    return [dt.date(as_of.year, m, 1) for m in range(as_of.month + 1, 13)]


def append_months(tuples: DataFrame, months: list[dt.date], name: str = "month_start"
                  ) -> DataFrame:
    """One row per tuple and month: the month list is a literal array exploded in place."""
    arr = F.array(*[F.lit(m) for m in months]) if months else F.array().cast("array<date>")
    return tuples.withColumn(name, F.explode(arr))


def future_month_scaffold(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF
                          ) -> DataFrame:
    """Null-measure rows for every complete dimension tuple and each remaining month."""
    dims = ["product", "region", "naics_sector"]
    tuples = typed_lines(spark, root).select(*dims).dropna().distinct()
    return (append_months(tuples, future_months(as_of))
            .withColumn("amount_usd", F.lit(None).cast("decimal(20,2)")))


def conform_proforma(pf: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Acquired-company rows in the transaction-line shape."""
    n = C.contract_length("contract_start_date", "contract_end_date", as_of)
    out = pf.select(
        "row_id", F.lit("Proforma").alias("source"), "date", "amount_usd",
        F.col("contract_start_date").alias("contract_start"),
        F.col("contract_end_date").alias("contract_end"),
        F.col("stream").alias("category"),
        F.coalesce("direct_ecomm_flag", F.lit("Direct")).alias("channel"),
        F.col("acv").alias("supplied_acv"),
        C.billing_acv("amount_usd", n).alias("billing_acv"),
        blank_to_null("invoiceno").alias("invoiceno"))
    return out


def proforma_conformed(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF
                       ) -> DataFrame:
    return conform_proforma(load_table(spark, root, "proforma_lines"), as_of)


def proforma_product_keys() -> list:
    """Product-dimension keys of an acquired-company row: the upper-cased product, and
    the upper-cased product with its channel suffix."""
    return [F.upper("product"),
            F.upper(F.concat(F.col("product"), F.lit("_"), F.col("direct_ecomm_flag")))]


def proforma_products(spark: SparkSession, root: str) -> DataFrame:
    """Acquired-company rows with the product-dimension row(s) they match by either key."""
    pf = load_table(spark, root, "proforma_lines").select(
        "row_id", "product", "direct_ecomm_flag", "amount_usd")
    dim = load_table(spark, root, "product_lookup").select(
        "lookup_map_upper", F.col("productgroup").alias("dim_product_group"),
        F.col("product_name").alias("dim_product_name"),
        F.col("direct_indirect").alias("dim_route"))
    return join_any_key(pf, dim, "lookup_map_upper", proforma_product_keys())


def proforma_lookup_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Acquired-company rows that match more than one product-dimension row through the
    plain and the channel-suffixed key, and would be counted more than once."""
    pf = load_table(spark, root, "proforma_lines")
    dim = load_table(spark, root, "product_lookup")
    return any_key_fanout(pf, dim, "lookup_map_upper", proforma_product_keys(), "row_id")


# -- reference SQL ---------------------------------------------------------------------------

_AS_OF = f"DATE '{DEFAULT_AS_OF.isoformat()}'"

BILLING_LINE_MEASURES_SQL = with_lines(f"""
, m0 as (select *, (datediff('day', coalesce(contract_start, {_AS_OF}),
                              coalesce(contract_end, {_AS_OF})) + 1)::int as n,
          coalesce(upper(itemcategory1) = 'PERPETUAL LICENSE', false) as perp,
          amount_usd::double as a from transaction_lines),
m1 as (select *,
  case when n = 0 then 0.0 when perp or n <= 366 then a else a / n * 365.0 end acv,
  case when n = 0 then 0.0 else a / n * 365.0 end annualized,
  case when n = 0 then 0.0 when n <= 366 then a else a / n * 365.0 end year1,
  case when n > 731 then a / n * (n - 731) else 0.0 end beyond2 from m0)
select feed, transaction_id, lineid, n contract_length, acv, a - acv my, annualized, year1,
  case when n >= 367 then a - year1 - beyond2 else 0.0 end year2, beyond2,
  case when n > 1096 then '3 years plus' when n > 730 then '3 years' when n > 366 then '2 years'
       when n > 363 then '1 year' else 'Less than 1 year' end term,
  case when n > 548 then 1 else 0 end multi_year,
  case when n <= 33 then 'Monthly' else 'Annual' end billing_period
from m1
""")

ACV_METHOD_DIFF_SQL = with_lines("""
, m as (select transaction_id, lineid,
          (datediff('day', contract_start, contract_end) + 1)::int n, amount_usd::double a
        from transaction_lines where contract_start is not null and contract_end is not null),
v as (select *, case when n = 0 then 0.0 when n <= 366 then a else a / n * 365.0 end b,
                case when n = 0 then 0.0 else a / n * 365.0 end r from m)
select transaction_id, lineid, n contract_length, b billing_acv, r arr_acv, r - b diff from v
""")

_TIER_CASE = """case when abs(t) = 0 then '' when abs(t) <= 5000 then '$0-5k'
  when abs(t) <= 10000 then '$5-10k' when abs(t) <= 25000 then '$10-25k'
  when abs(t) <= 50000 then '$25-50k' when abs(t) <= 100000 then '$50-100k'
  when abs(t) <= 250000 then '$100-250k' else '$250k+' end"""

INVOICE_TIERS_SQL = with_lines(f"""
, s as (select invoiceno, sum(amount_usd)::decimal(38,2) t from transaction_lines
        where invoiceno is not null and trim(invoiceno) <> '' group by invoiceno)
select invoiceno, t invoice_total, {_TIER_CASE} tier from s
""")

DEAL_COUNTS_BY_QUARTER_SQL = with_lines("""
select product, 'q' || quarter(date) || year(date) quarter_label,
  sum(case when amount_usd = 0 then 0 when amount_usd > 0 then 1 else -1 end)::bigint deals,
  sum(amount_usd)::decimal(38,2) amount_usd
from transaction_lines group by all
""")

PULL_FORWARD_RENEWALS_SQL = with_lines("""
, r as (select *, (date_trunc('quarter', date) + interval 3 month - interval 1 day)::date qe
        from transaction_lines where ordertype1 = 'Renewal'),
s as (select *, case when contract_start <= qe + 1 then 'INQ' else 'Pull' end status,
             datediff('day', qe, contract_start) + 1 d from r)
select qe quarter_end, status,
  case when status = 'INQ' or contract_start is null then 'INQ' when d < 31 then '30 Days'
       when d < 61 then '60 Days' when d < 91 then '90 Days' else '+90 Days' end band,
  count(*) lines, sum(amount_usd)::decimal(38,2) amount_usd
from s group by all
""")

LIST_PRICE_DISCOUNTS_SQL = with_lines("""
, v as (select transaction_id, lineid, (-amountforeigncurrency)::decimal(20,2) local_amount,
          discount_pct::double / 100.0 d from transaction_lines),
w as (select *, case when d = 1.0 then local_amount::double
                     else local_amount::double / (1.0 - d) end list_price from v)
select transaction_id, lineid, local_amount, list_price,
  1.0 - case when list_price = 0 then 0.0 else local_amount::double / list_price end discount
from w
""")

SYNTHETIC_INVOICE_KEYS_SQL = with_lines("""
select transaction_id, lineid,
  case when invoiceno is null or trim(invoiceno) = '' then
    'NOINV-' || strftime(date, '%Y-%m-%d') || '-' || lineid || '-' || coalesce(product, '') || '-'
    || amount_usd::decimal(20,2)::varchar
  else invoiceno end invoice_key,
  transaction_id || '|' || lineid line_key
from transaction_lines
""")

BILLING_ROW_IDS_SQL = with_lines("""
select row_number() over (order by date asc nulls last, invoiceno asc nulls last,
         transaction_id asc nulls last, lineid asc nulls last, feed asc nulls last,
         amount_usd asc nulls last) row_id, transaction_id, lineid, date, invoiceno
from transaction_lines
""")

BILLING_CARRY_CONFLICTS_SQL = with_lines("""
select invoiceno, date, product, parent_clean, contract_start, contract_end,
  count(distinct transaction_id) distinct_ids, max(transaction_id) max_id, count(*) rows
from transaction_lines group by all having count(distinct transaction_id) > 1
""")

_RECURRING_COND = """itemcategory1 is not null and item is not null
  and upper(itemcategory1) not in ('PROFESSIONAL SERVICES', 'PERPETUAL LICENSE', 'TRAINING')"""

RECURRING_LINES_SQL = with_lines(f"""
select feed, transaction_id, lineid, item, itemcategory1, amount_usd from transaction_lines
where {_RECURRING_COND}
""")

LINES_VS_RECURRING_TOTALS_SQL = with_lines(f"""
, f as (select product, amount_usd, coalesce({_RECURRING_COND}, false) rec from transaction_lines)
select product, count(*) all_rows, sum(amount_usd)::decimal(38,2) all_amount,
  count(*) filter (where rec) recurring_rows,
  coalesce(sum(amount_usd) filter (where rec), 0)::decimal(38,2) recurring_amount,
  (sum(amount_usd) - coalesce(sum(amount_usd) filter (where rec), 0))::decimal(38,2) removed_amount
from f group by product
""")

FUTURE_MONTH_SCAFFOLD_SQL = with_lines(f"""
, t as (select distinct product, region, naics_sector from transaction_lines
        where product is not null and region is not null and naics_sector is not null),
m as (select unnest(generate_series(date_trunc('month', {_AS_OF}) + interval 1 month,
                                    date_trunc('year', {_AS_OF}) + interval 11 month,
                                    interval 1 month))::date month_start)
select t.product, t.region, t.naics_sector, m.month_start, null::decimal(20,2) amount_usd
from t, m
""")

PROFORMA_CONFORMED_SQL = f"""
with p as (select *, (datediff('day', coalesce(contract_start_date, {_AS_OF}),
                               coalesce(contract_end_date, {_AS_OF})) + 1)::int n
           from proforma_lines)
select row_id, 'Proforma' source, date, amount_usd, contract_start_date contract_start,
  contract_end_date contract_end, stream category, coalesce(direct_ecomm_flag, 'Direct') channel,
  acv supplied_acv,
  case when n = 0 then 0.0 when n <= 366 then amount_usd::double
       else amount_usd::double / n * 365.0 end billing_acv,
  case when trim(invoiceno) = '' then null else invoiceno end invoiceno
from p
"""

PROFORMA_LOOKUP_FANOUT_SQL = """
with hits as (
  select p.row_id, d.lookup_map_upper as k
  from proforma_lines p join product_lookup d on upper(p.product) = d.lookup_map_upper
  union all
  select p.row_id, d.lookup_map_upper
  from proforma_lines p
  join product_lookup d on upper(p.product || '_' || p.direct_ecomm_flag) = d.lookup_map_upper
)
select row_id, count(*) as matches, list_sort(list_distinct(list(k))) as matched_keys
from hits group by row_id having count(*) > 1
"""

PROFORMA_PRODUCTS_SQL = """
select p.row_id, p.product, p.direct_ecomm_flag, p.amount_usd, d.lookup_map_upper,
       d.productgroup as dim_product_group, d.product_name as dim_product_name,
       d.direct_indirect as dim_route
from proforma_lines p
left join product_lookup d
  on upper(p.product) = d.lookup_map_upper
  or upper(p.product || '_' || p.direct_ecomm_flag) = d.lookup_map_upper
"""
