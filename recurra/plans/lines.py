"""Transaction lines: the typed, enriched ledger every other job starts from.

``typed_lines`` reads both ledger feeds with the declared schema, keeps each
feed's current load, types the staged text (strict casts for transaction date,
quantity and money, lenient ones for contract dates) and enriches each line with
its canonical parent, salesperson, region and industry sector.  All enrichment
joins are against dimensions whose size is checked before they are broadcast, so
the fact itself is never shuffled for them; a hot parent or country costs nothing.

The rest of the module holds the ledger's data-quality jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.functions.columns import blank_to_null, is_blank, lenient_date
from recurra.operators.enrich import (canonical_parent_map, canonicalize_parent,
                                      enrich_dimension, sized_broadcast, spread_key)
from recurra.operators.reconcile import row_digest
from recurra.plans.industry import INDUSTRY_SECTORS_SQL, industry_sectors_from
from recurra.sources.sinks import publish_view, write_job_table
from recurra.sources.snapshots import current_feeds, latest_snapshot, newest_stamp, second_newest_stamp
from recurra.sources.tables import load_table

MONEY = "decimal(20,2)"

# Columns that tell ledger lines apart (exact repeats aside), used to spread rows.
LINE_IDENTITY = ("feed", "transaction_id", "lineid", "date", "amount_usd")

# Join key of the per-invoice lookups (CRM attributes, invoice totals).
INVOICE_KEY = "_invoice_key"

TRANSACTION_LINE_COLUMNS = [
    "feed", "transaction_id", "lineid", "invoiceno", "type", "date", "quantity", "amount_usd",
    "discount_pct", "contract_start", "contract_end", "product", "parent_clean",
    "salesperson_name", "region", "naics_sector",
]


def current_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Raw current rows: newest recent load plus every load of the newest history day."""
    return current_feeds(load_table(spark, root, "ledger_lines"))


def type_staging(raw: DataFrame) -> DataFrame:
    """Cast staged text.

    Transaction date, quantity and money are cast strictly, so a malformed value
    fails the job; contract dates are parsed leniently and a missing discount is 0.
    """
    return raw.withColumns({
        "date": F.col("date").cast("date"),
        "quantity": F.col("quantity").cast(MONEY),
        "amount_usd": F.col("amount_usd").cast(MONEY),
        "amount": F.col("amount").cast(MONEY),
        "amountforeigncurrency": F.col("amountforeigncurrency").cast(MONEY),
        "discount_pct": F.coalesce(F.col("inline_discount").cast(MONEY), F.lit(0).cast(MONEY)),
        "contract_start": lenient_date("contractitemstartdate"),
        "contract_end": lenient_date("contractitemenddate"),
    })


def current_staff(staff: DataFrame) -> DataFrame:
    """One row per employee from the newest snapshot day (not an as-of lookup)."""
    day = latest_snapshot(staff, grain="date")
    return (day.groupBy("employee_id")
            .agg(F.max_by(F.struct("first_name", "last_name", "location"), "ver_date").alias("s"))
            .select("employee_id",
                    F.concat(F.col("s.first_name"), F.lit(" "), F.col("s.last_name"))
                    .alias("salesperson_name"),
                    F.col("s.location").alias("salesperson_location")))


def typed_lines(spark: SparkSession, root: str) -> DataFrame:
    """All ledger columns, typed and enriched; one row per current staged row."""
    lines = type_staging(current_ledger(spark, root))
    lines = canonicalize_parent(lines, load_table(spark, root, "parent_aliases"))
    staff = current_staff(load_table(spark, root, "staff"))
    lines = enrich_dimension(lines, staff, F.col("salesperson").try_cast("bigint"), "employee_id",
                             {"salesperson_name": "salesperson_name",
                              "salesperson_location": "salesperson_location"})
    lines = enrich_dimension(lines, load_table(spark, root, "geo_map"), "ship_country",
                             "original_country",
                             {"mapped_region": "region", "mapped_subregion": "subregion"})
    sectors = industry_sectors_from(load_table(spark, root, "industry_codes"))
    lines = enrich_dimension(lines, sectors, F.trim("naics"), "naics_code",
                             {"naics_sector": "_sector"})
    return (lines.withColumn("naics_sector", F.coalesce("_sector", F.lit("N/A")))
            .drop("_sector"))


def with_invoice_key(lines: DataFrame, tie: tuple[str, ...] = LINE_IDENTITY) -> DataFrame:
    """Add the join key of per-invoice lookups, unless the lines carry it already.

    The key is the invoice number, or a value private to the line when the
    number is blank (see ``spread_key``), so the many cash sales and journals
    without one never meet in one shuffle partition; ``tie`` names the columns
    that tell rows apart.  Every per-invoice join uses this one column, so after
    the first of them has hash-partitioned the lines on it the later joins
    reuse that partitioning instead of shuffling the lines again.
    """
    if INVOICE_KEY in lines.columns:
        return lines
    usable = ~is_blank("invoiceno")
    return lines.withColumn(INVOICE_KEY, spread_key(F.col("invoiceno"), usable, *tie))


def transaction_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current typed ledger lines, published as the ``transaction_lines`` view."""
    return publish_view(typed_lines(spark, root).select(*TRANSACTION_LINE_COLUMNS),
                        "transaction_lines")


def latest_staff(spark: SparkSession, root: str) -> DataFrame:
    """Salesperson directory from the newest employee snapshot day."""
    day = latest_snapshot(load_table(spark, root, "staff"), grain="date")
    return day.select("employee_id",
                      F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
                      .alias("salesperson_name"), "location")


def staff_version_changes(spark: SparkSession, root: str) -> DataFrame:
    """Employees whose attributes differ between the two newest snapshot days."""
    staff = load_table(spark, root, "staff")
    day = F.to_date("ver_date")
    cols = ["first_name", "last_name", "location"]
    new = staff.where(day == newest_stamp(staff, grain="date"))
    old = staff.where(day == second_newest_stamp(staff, grain="date"))
    j = (old.select("employee_id", *[F.col(c).alias(f"o_{c}") for c in cols])
         .join(new.select("employee_id", *[F.col(c).alias(f"n_{c}") for c in cols]), "employee_id"))
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"o_{c}").alias("old_value"),
                 F.col(f"n_{c}").alias("new_value")) for c in cols]))
    return (j.select("employee_id", pairs.alias("p")).select("employee_id", "p.*")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def canonical_parents(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw parent name on current lines with its canonical name."""
    raw = current_ledger(spark, root).groupBy(F.col("globalultimateparent").alias("raw_parent")) \
        .agg(F.count(F.lit(1)).alias("lines"))
    m = sized_broadcast(canonical_parent_map(load_table(spark, root, "parent_aliases")))
    j = raw.join(m, F.upper("raw_parent") == m["_parent_key"], "left")
    return j.select("raw_parent", F.coalesce("_parent_mapped", "raw_parent").alias("canonical"),
                    F.col("_parent_mapped").isNotNull().alias("matched"), "lines")


def _conflicts(df: DataFrame, table: str, key, target: str) -> DataFrame:
    t = F.col(target)
    return (df.groupBy(key.cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 (F.count_distinct(t) + F.max(F.when(t.isNull(), 1).otherwise(0))).cast("long")
                 .alias("distinct_targets"))
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), "key_value", "rows", "distinct_targets"))


def lookup_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Dimension keys that occur more than once and would multiply a join."""
    aliases = load_table(spark, root, "parent_aliases")
    products = load_table(spark, root, "product_lookup")
    geo = load_table(spark, root, "geo_map")
    staff = latest_snapshot(load_table(spark, root, "staff"), grain="date")
    parts = [
        _conflicts(aliases, "parent_aliases", F.upper("globalultimateparent_orig"),
                   "globalultimateparent_mapped"),
        _conflicts(products.where(F.trim("lookup_map_upper") != ""), "product_lookup",
                   F.col("lookup_map_upper"), "product_rollup_map"),
        _conflicts(geo, "geo_map", F.col("original_country"), "mapped_region"),
        _conflicts(staff, "staff", F.col("employee_id"), "location"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def line_channel_key(df: DataFrame) -> DataFrame:
    """Product-dimension key of a line: upper product rollup, '_', Direct or Ecomm."""
    ecomm = (F.col("customercategory") == "Marketplace") | (F.col("type") == "Cash Sale")
    channel = F.when(ecomm, "Ecomm").otherwise("Direct")
    return df.withColumn("lookup_key", F.concat(F.upper("product_rollup"), F.lit("_"), channel))


def product_lookup_misses(spark: SparkSession, root: str) -> DataFrame:
    """Product-channel keys of lines with no row in the product dimension."""
    lines = line_channel_key(typed_lines(spark, root))
    dim = sized_broadcast(load_table(spark, root, "product_lookup")
                          .select(F.col("lookup_map_upper").alias("lookup_key")).distinct())
    return (lines.join(dim, "lookup_key", "left_anti").groupBy("lookup_key")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("amount_usd").cast("decimal(38,2)").alias("amount_usd")))


def unknown_countries(spark: SparkSession, root: str) -> DataFrame:
    """Ship-to countries with no entry in the country map, with line counts."""
    lines = current_ledger(spark, root)
    geo = sized_broadcast(load_table(spark, root, "geo_map")
                          .select(F.col("original_country").alias("ship_country")))
    return (lines.join(geo, "ship_country", "left_anti").groupBy("ship_country")
            .agg(F.count(F.lit(1)).alias("lines")))


def unmatched_industry_codes(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed industry codes of lines that resolve to no sector; blank counts as null."""
    lines = current_ledger(spark, root).select(blank_to_null(F.trim("naics")).alias("naics"))
    sectors = sized_broadcast(industry_sectors_from(load_table(spark, root, "industry_codes"))
                              .select(F.col("naics_code").alias("naics")))
    return (lines.join(sectors, "naics", "left_anti").groupBy("naics")
            .agg(F.count(F.lit(1)).alias("lines")))


def cast_rejects(lines: DataFrame) -> DataFrame:
    """Contract-date text that is present but fails the lenient parse."""
    fields = {"contract_start": "contractitemstartdate", "contract_end": "contractitemenddate"}
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(raw).alias("raw_value"),
                 lenient_date(raw).alias("parsed")) for f, raw in fields.items()]))
    return (lines.select("transaction_id", "lineid", pairs.alias("p"))
            .select("transaction_id", "lineid", "p.*")
            .where(F.col("raw_value").isNotNull() & (F.trim("raw_value") != "")
                   & F.col("parsed").isNull())
            .drop("parsed"))


def ledger_cast_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Current ledger rows whose contract dates fail the lenient parse, quarantined."""
    return write_job_table(spark, cast_rejects(current_ledger(spark, root)), "ledger_cast_rejects")


def ledger_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Line keys occurring more than once in the current loads."""
    lines = current_ledger(spark, root)
    rows = lines.select("transaction_id", "lineid", "feed", row_digest(lines.columns).alias("row"))
    return (rows.groupBy("transaction_id", "lineid")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.size(F.collect_set("feed")).cast("long").alias("feeds"),
                 (F.min("row") == F.max("row")).alias("identical"))
            .where(F.col("occurrences") > 1))


def ledger_feed_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Lines carried by both feeds in their current loads."""
    lines = current_ledger(spark, root)
    return (lines.groupBy("transaction_id", "lineid")
            .agg(F.count_if(F.col("feed") == "recent").alias("recent_rows"),
                 F.count_if(F.col("feed") == "history").alias("history_rows"),
                 (F.count_distinct("amount_usd") == 1).alias("same_amount"))
            .where((F.col("recent_rows") > 0) & (F.col("history_rows") > 0)))


def _recent_loads(spark: SparkSession, root: str) -> tuple[DataFrame, object, object]:
    recent = load_table(spark, root, "ledger_lines").where(F.col("feed") == "recent")
    return recent, second_newest_stamp(recent), newest_stamp(recent)


def ledger_load_totals_diff(spark: SparkSession, root: str) -> DataFrame:
    """Row count and amount per product and currency: previous against newest recent load."""
    recent, old_v, new_v = _recent_loads(spark, root)
    is_old, is_new = F.col("ver_date") == old_v, F.col("ver_date") == new_v
    amt = F.col("amount_usd").cast(MONEY)
    zero = F.lit(0).cast("decimal(38,2)")
    agg = (recent.where(is_old | is_new).groupBy("product", "currency")
           .agg(F.count_if(is_old).alias("old_count"), F.count_if(is_new).alias("new_count"),
                F.coalesce(F.sum(F.when(is_old, amt)), zero).cast("decimal(38,2)").alias("old_amount"),
                F.coalesce(F.sum(F.when(is_new, amt)), zero).cast("decimal(38,2)").alias("new_amount")))
    out = agg.withColumns({
        "diff_count": F.col("old_count") - F.col("new_count"),
        "diff_amount": (F.col("old_amount") - F.col("new_amount")).cast("decimal(38,2)"),
    }).where((F.col("diff_count") != 0) | (F.col("diff_amount") != 0))
    return (out.select("product", "currency", "old_count", "new_count", "diff_count", "old_amount",
                       "new_amount", "diff_amount")
            .orderBy(F.abs("diff_amount").desc(), F.col("product").asc_nulls_last(),
                     F.col("currency").asc_nulls_last()))


def ledger_load_row_diff(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows in one recent load but not the other, ignoring the load stamp."""
    recent, old_v, new_v = _recent_loads(spark, root)
    keep = ["transaction_id", "lineid", "amount_usd", "product"]
    is_old, is_new = F.col("ver_date") == old_v, F.col("ver_date") == new_v
    rows = (recent.where(is_old | is_new)
            .select(*keep, is_new.alias("new"), row_digest(recent.drop("ver_date").columns).alias("row"))
            .groupBy("row", *keep).agg(F.bool_or("new").alias("in_new"), F.bool_and("new").alias("only_new")))
    return (rows.where(F.col("only_new") | ~F.col("in_new"))
            .select(F.when(F.col("in_new"), "new_only").otherwise("old_only").alias("side"), *keep))


def lines_dimension_totals(spark: SparkSession, root: str) -> DataFrame:
    """Row count and amount per product, region and sector, plus a grand-total row."""
    lines = typed_lines(spark, root)
    dims = ["product", "region", "naics_sector"]
    g = lines.groupingSets([dims, []], *dims).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount_usd").cast("decimal(38,2)").alias("amount_usd"),
        F.grouping_id().alias("_gid"))
    return g.select(*dims, (F.col("_gid") != 0).alias("is_total"), "rows", "amount_usd")


# -- reference SQL (DuckDB over the input tables registered as views) ----------------------

CURRENT_LEDGER_SQL = """
select * from ledger_lines where feed = 'recent'
  and ver_date = (select max(ver_date) from ledger_lines where feed = 'recent')
union all
select * from ledger_lines where feed = 'history'
  and cast(ver_date as date) = (select max(cast(ver_date as date)) from ledger_lines
                                where feed = 'history')
"""

TYPED_LINES_SQL = f"""
with l as ({CURRENT_LEDGER_SQL}),
pa as (select upper(globalultimateparent_orig) k, min(globalultimateparent_mapped) m
       from parent_aliases group by 1),
st as (select employee_id, first_name || ' ' || last_name as salesperson_name,
              location as salesperson_location
       from staff where cast(ver_date as date) = (select max(cast(ver_date as date)) from staff)
       qualify row_number() over (partition by employee_id order by ver_date desc) = 1),
sec as ({INDUSTRY_SECTORS_SQL})
select l.* exclude (date, quantity, amount_usd, amount, amountforeigncurrency),
  cast(l.date as date) as date,
  cast(l.quantity as decimal(20,2)) as quantity,
  cast(l.amount_usd as decimal(20,2)) as amount_usd,
  cast(l.amount as decimal(20,2)) as amount,
  cast(l.amountforeigncurrency as decimal(20,2)) as amountforeigncurrency,
  coalesce(cast(l.inline_discount as decimal(20,2)), 0::decimal(20,2)) as discount_pct,
  coalesce(try_strptime(l.contractitemstartdate, '%Y-%m-%d'),
           try_strptime(l.contractitemstartdate, '%m/%d/%Y'))::date as contract_start,
  coalesce(try_strptime(l.contractitemenddate, '%Y-%m-%d'),
           try_strptime(l.contractitemenddate, '%m/%d/%Y'))::date as contract_end,
  coalesce(pa.m, l.globalultimateparent) as parent_clean,
  st.salesperson_name, st.salesperson_location,
  g.mapped_region as region, g.mapped_subregion as subregion,
  coalesce(sec.naics_sector, 'N/A') as naics_sector
from l
left join pa on pa.k = upper(l.globalultimateparent)
left join st on st.employee_id = try_cast(l.salesperson as bigint)
left join geo_map g on g.original_country = l.ship_country
left join sec on sec.naics_code = trim(l.naics)
"""


def with_lines(body: str) -> str:
    """Reference SQL ``body`` reading the typed lines as ``transaction_lines``."""
    return f"with transaction_lines as ({TYPED_LINES_SQL})\n{body}"


TRANSACTION_LINES_SQL = with_lines(
    "select " + ", ".join(TRANSACTION_LINE_COLUMNS) + " from transaction_lines")

LATEST_STAFF_SQL = """
select employee_id, first_name || ' ' || last_name as salesperson_name, location from staff
where cast(ver_date as date) = (select max(cast(ver_date as date)) from staff)
"""

STAFF_VERSION_CHANGES_SQL = """
with d as (select distinct cast(ver_date as date) d from staff),
n as (select * from staff where cast(ver_date as date) = (select max(d) from d)),
o as (select * from staff where cast(ver_date as date) =
        (select max(d) from d where d < (select max(d) from d))),
j as (select o.employee_id, o.first_name ofn, n.first_name nfn, o.last_name oln,
             n.last_name nln, o.location olo, n.location nlo
      from o join n on o.employee_id = n.employee_id)
select employee_id, 'first_name' column_name, ofn old_value, nfn new_value from j
  where ofn is distinct from nfn
union all select employee_id, 'last_name', oln, nln from j where oln is distinct from nln
union all select employee_id, 'location', olo, nlo from j where olo is distinct from nlo
"""

CANONICAL_PARENTS_SQL = f"""
with l as ({CURRENT_LEDGER_SQL}),
pa as (select upper(globalultimateparent_orig) k, min(globalultimateparent_mapped) m
       from parent_aliases group by 1),
r as (select globalultimateparent raw_parent, count(*) lines from l group by 1)
select r.raw_parent, coalesce(pa.m, r.raw_parent) canonical, pa.m is not null matched, r.lines
from r left join pa on pa.k = upper(r.raw_parent)
"""

LOOKUP_KEY_CONFLICTS_SQL = """
with s as (select * from staff
           where cast(ver_date as date) = (select max(cast(ver_date as date)) from staff)),
u as (
  select 'parent_aliases' t, upper(globalultimateparent_orig) k, globalultimateparent_mapped v
    from parent_aliases
  union all select 'product_lookup', lookup_map_upper, product_rollup_map from product_lookup
    where trim(lookup_map_upper) <> ''
  union all select 'geo_map', original_country, mapped_region from geo_map
  union all select 'staff', cast(employee_id as varchar), location from s
)
select t table_name, k key_value, count(*) rows,
       count(distinct v) + max(case when v is null then 1 else 0 end) distinct_targets
from u group by t, k having count(*) > 1
"""

PRODUCT_LOOKUP_MISSES_SQL = with_lines("""
, k as (select upper(product_rollup) || '_' ||
           case when customercategory = 'Marketplace' or type = 'Cash Sale'
                then 'Ecomm' else 'Direct' end as lookup_key, amount_usd
        from transaction_lines)
select lookup_key, count(*) lines, sum(amount_usd)::decimal(38,2) amount_usd from k
where lookup_key is null or lookup_key not in (select lookup_map_upper from product_lookup
                                               where lookup_map_upper is not null)
group by lookup_key
""")

UNKNOWN_COUNTRIES_SQL = f"""
with l as ({CURRENT_LEDGER_SQL})
select ship_country, count(*) lines from l
where ship_country is null or ship_country not in (select original_country from geo_map)
group by ship_country
"""

UNMATCHED_INDUSTRY_CODES_SQL = f"""
with l as ({CURRENT_LEDGER_SQL}), sec as ({INDUSTRY_SECTORS_SQL}),
n as (select case when trim(naics) = '' then null else trim(naics) end naics from l)
select naics, count(*) lines from n
where naics is null or naics not in (select naics_code from sec)
group by naics
"""

LEDGER_CAST_REJECTS_SQL = f"""
with l as ({CURRENT_LEDGER_SQL}),
u as (select transaction_id, lineid, 'contract_start' field, contractitemstartdate raw_value from l
      union all
      select transaction_id, lineid, 'contract_end', contractitemenddate from l)
select * from u where raw_value is not null and trim(raw_value) <> ''
  and try_strptime(raw_value, '%Y-%m-%d') is null and try_strptime(raw_value, '%m/%d/%Y') is null
"""

LEDGER_DUPLICATE_KEYS_SQL = f"""
with l as ({CURRENT_LEDGER_SQL})
select transaction_id, lineid, count(*) occurrences, count(distinct feed) feeds,
       count(distinct l) = 1 identical
from l group by transaction_id, lineid having count(*) > 1
"""

LEDGER_FEED_OVERLAP_SQL = f"""
with l as ({CURRENT_LEDGER_SQL})
select transaction_id, lineid, count(*) filter (where feed = 'recent') recent_rows,
       count(*) filter (where feed = 'history') history_rows,
       count(distinct amount_usd) = 1 same_amount
from l group by transaction_id, lineid
having count(*) filter (where feed = 'recent') > 0 and count(*) filter (where feed = 'history') > 0
"""

_RECENT_LOADS_SQL = """
r as (select * from ledger_lines where feed = 'recent'),
v as (select max(ver_date) nv, (select max(ver_date) from r
                                 where ver_date < (select max(ver_date) from r)) ov from r)
"""

LEDGER_LOAD_TOTALS_DIFF_SQL = f"""
with {_RECENT_LOADS_SQL},
a as (select product, currency,
        count(*) filter (where ver_date = (select ov from v)) old_count,
        count(*) filter (where ver_date = (select nv from v)) new_count,
        coalesce(sum(cast(amount_usd as decimal(20,2))) filter (where ver_date = (select ov from v)), 0)
          ::decimal(38,2) old_amount,
        coalesce(sum(cast(amount_usd as decimal(20,2))) filter (where ver_date = (select nv from v)), 0)
          ::decimal(38,2) new_amount
      from r where ver_date in (select ov from v union all select nv from v)
      group by product, currency)
select product, currency, old_count, new_count, old_count - new_count diff_count,
       old_amount, new_amount, (old_amount - new_amount)::decimal(38,2) diff_amount
from a where old_count <> new_count or old_amount <> new_amount
order by abs(old_amount - new_amount) desc, product asc nulls last, currency asc nulls last
"""

LEDGER_LOAD_ROW_DIFF_SQL = f"""
with {_RECENT_LOADS_SQL},
o as (select * exclude (ver_date) from r where ver_date = (select ov from v)),
n as (select * exclude (ver_date) from r where ver_date = (select nv from v)),
oo as (select * from o except select * from n),
nn as (select * from n except select * from o)
select 'old_only' side, transaction_id, lineid, amount_usd, product from oo
union all
select 'new_only', transaction_id, lineid, amount_usd, product from nn
"""

LINES_DIMENSION_TOTALS_SQL = with_lines("""
select product, region, naics_sector, false is_total, count(*) rows,
       sum(amount_usd)::decimal(38,2) amount_usd
from transaction_lines group by product, region, naics_sector
union all
select null, null, null, true, count(*), sum(amount_usd)::decimal(38,2) from transaction_lines
""")
