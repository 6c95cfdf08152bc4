"""Customers across all sources, whatever their names look like there."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.config import DEFAULT_AS_OF
from recurra.functions.columns import annualize, from_units, is_blank, to_units
from recurra.operators import contracts as C
from recurra.operators.names import linked_names, name_key
from recurra.operators.timeseries import UNIT_SUM
from recurra.plans.arr import UNITS_SQL
from recurra.plans.channels import NON_RECURRING_STREAMS
from recurra.plans.lines import CURRENT_LEDGER_SQL, current_ledger, type_staging
from recurra.sources.tables import load_table

UNKNOWN = "Unknown Parent"
MEASURES = {"ledger_usd": "decimal(38,2)", "acquired_usd": "decimal(38,2)", "marketplace_usd": "decimal(38,2)", "opportunities": "long", "arr": UNIT_SUM}


def named_amounts(rows: DataFrame, name: str, **measures: Column) -> DataFrame:
    """Measures of one source summed per name as given; those it lacks are 0."""
    sums = (F.coalesce(F.sum(measures.get(m, F.lit(0)).cast(kind)), F.lit(0)).cast(kind).alias(m) for m, kind in MEASURES.items())
    return rows.groupBy(F.col(name).alias("given")).agg(*sums)


def overview_from(amounts: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per customer from sums per given name.

    ``aliases`` has globalultimateparent_orig and globalultimateparent_mapped.  Names are one
    customer if they agree without surrounding spaces and case or if aliases link them.  Only
    sums per name are joined, never the rows behind them.
    """
    name = F.when(is_blank("given"), UNKNOWN).otherwise(F.trim("given"))
    amounts = amounts.withColumn("shown", name).withColumn("name", name_key("shown"))
    aliases = aliases.where(~is_blank("globalultimateparent_orig") & ~is_blank("globalultimateparent_mapped"))
    roots = linked_names(aliases.select(name_key("globalultimateparent_orig").alias("a"), name_key("globalultimateparent_mapped").alias("b")))
    mapped = aliases.select(F.trim("globalultimateparent_mapped").alias("mapped")).withColumn("name", name_key("mapped"))
    mapped = mapped.join(roots, "name").groupBy("root").agg(F.min("mapped").alias("mapped"))
    customers = amounts.join(roots, "name", "left").withColumn("root", F.coalesce("root", "name")).groupBy("root").agg(
        F.min("shown").alias("shown"), F.count_distinct("given").alias("spellings"), *(F.sum(m).cast(kind).alias(m) for m, kind in MEASURES.items()))
    return customers.join(mapped, "root", "left").select(
        F.coalesce("mapped", "shown").alias("customer"), "spellings", *[m for m in MEASURES if m != "arr"], from_units("arr").alias("arr"))


def customer_overview(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Billings, acquired and marketplace revenue, opportunities and current ARR of every customer."""
    day = F.lit(as_of)
    ledger = type_staging(current_ledger(spark, root))
    recurs = C.is_recurring(F.col("itemcategory1"), F.col("item"), F.col("product"), F.col("date"))
    acv = to_units(annualize("amount_usd", C.contract_length("contract_start", "contract_end")))
    acquired = load_table(spark, root, "proforma_lines")
    excluded = F.coalesce(F.upper("stream").isin(*[s.upper() for s in NON_RECURRING_STREAMS]), F.lit(False))
    sales = load_table(spark, root, "marketplace_sales").dropDuplicates(["transaction_id"])
    sold = F.coalesce("license_billings", F.lit(0)) + F.coalesce("renewal_billings", F.lit(0))
    parts = [
        named_amounts(ledger, "globalultimateparent", ledger_usd=F.col("amount_usd"),
                      arr=F.when(recurs & day.between(F.col("contract_start"), F.col("contract_end")), acv)),
        named_amounts(acquired, "globalultimateparent", acquired_usd=F.col("amount_usd"),
                      arr=F.when(~excluded & day.between(F.col("contract_start_date"), F.col("contract_end_date")), to_units("acv"))),
        named_amounts(sales, "customer_name", marketplace_usd=sold),
        named_amounts(load_table(spark, root, "crm_opportunities"), "account_name", opportunities=F.lit(1))]
    amounts = parts[0]
    for part in parts[1:]:
        amounts = amounts.union(part)
    return overview_from(amounts, load_table(spark, root, "parent_aliases"))


# -- reference SQL: names reached through aliases, step by step --------------------------------

CUSTOMER_OVERVIEW_SQL = f"""
with recursive l as ({CURRENT_LEDGER_SQL}),
typed as (
  select *, coalesce(try_strptime(contractitemstartdate, '%Y-%m-%d'), try_strptime(contractitemstartdate, '%m/%d/%Y'))::date s,
    coalesce(try_strptime(contractitemenddate, '%Y-%m-%d'), try_strptime(contractitemenddate, '%m/%d/%Y'))::date e from l),
active as (
  select globalultimateparent given, amount_usd::double / (e - s + 1) * 365 acv from typed
  where DATE '{DEFAULT_AS_OF}' between s and e and itemcategory1 is not null and item is not null
    and upper(itemcategory1) not in ('PROFESSIONAL SERVICES', 'PERPETUAL LICENSE', 'TRAINING')
  union all
  select globalultimateparent, acv::double from proforma_lines where DATE '{DEFAULT_AS_OF}' between contract_start_date and contract_end_date
    and not coalesce(upper(stream) in ('PROFESSIONAL SERVICES', 'PERPETUAL LICENSE'), false)),
amounts as (
  select globalultimateparent given, amount_usd::decimal(20,2) ledger, 0 acquired, 0 market, 0 opps, 0::bigint arr from l
  union all select globalultimateparent, 0, amount_usd, 0, 0, 0 from proforma_lines
  union all select customer_name, 0, 0, coalesce(license_billings, 0) + coalesce(renewal_billings, 0), 0, 0
            from (select * from marketplace_sales qualify row_number() over (partition by transaction_id) = 1)
  union all select account_name, 0, 0, 0, 1, 0 from crm_opportunities
  union all select given, 0, 0, 0, 0, coalesce({UNITS_SQL}, 0) from active),
pa as (select trim(globalultimateparent_orig) o, trim(globalultimateparent_mapped) m from parent_aliases
       where trim(globalultimateparent_orig) <> '' and trim(globalultimateparent_mapped) <> ''),
edges as (select lower(o) a, lower(m) b from pa union select lower(m), lower(o) from pa),
reach as (select a, a b from edges union select r.a, e.b from reach r join edges e on r.b = e.a),
roots as (select a, min(b) root from reach group by 1),
mapped as (select root, min(m) m from pa join roots on a = lower(m) group by 1),
named as (select *, case when coalesce(trim(given), '') = '' then '{UNKNOWN}' else trim(given) end shown from amounts),
sums as (
  select coalesce(root, lower(shown)) root, min(shown) shown, count(distinct given) spellings, sum(ledger)::decimal(38,2) ledger_usd,
    sum(acquired)::decimal(38,2) acquired_usd, sum(market)::decimal(38,2) marketplace_usd, sum(opps)::bigint opportunities, sum(arr) / 1e6 arr
  from named left join roots on a = lower(shown) group by 1)
select coalesce(m, shown) customer, spellings, ledger_usd, acquired_usd, marketplace_usd, opportunities, arr from sums left join mapped using (root)
"""
