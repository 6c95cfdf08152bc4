"""Revenue earned over the terms of billed contracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.functions.columns import month_end_from_index, month_index
from recurra.plans.lines import CURRENT_LEDGER_SQL, current_ledger, type_staging
from recurra.sources.tables import load_table

# Earned parts of an amount; the same part enters and leaves a balance, so balances return to 0.
PART = "decimal(38,12)"


def schedule_from(lines: DataFrame) -> DataFrame:
    """Amounts billed and earned per product and month, with what is deferred and not yet billed.

    ``lines`` has product, date, contract_start, contract_end, amount_usd and at_once (earned
    whole on its date).  Otherwise each day of the contract earns an equal part; without a
    usable contract the line is earned on its date.  Lines of one month, product and contract
    term are added up first and then spread over the months of the term, so work follows terms
    and months, never days.  A part earned after the month of billing is deferred from billing
    until then.  What is unbilled follows from that: billed less earned is always deferred less
    unbilled.
    """
    zero = F.lit(0).cast(PART)
    whole = F.coalesce(F.col("at_once") | (F.col("contract_end") < F.col("contract_start")), F.lit(False))
    whole = whole | F.col("contract_start").isNull() | F.col("contract_end").isNull()
    month = F.trunc("date", "month")
    terms = lines.select("product", month_index("date").alias("billed_in"), F.when(whole, month).otherwise(F.col("contract_start")).alias("first"),
                         F.when(whole, month).otherwise(F.col("contract_end")).alias("last"), "amount_usd")
    terms = terms.groupBy("product", "billed_in", "first", "last").agg(F.sum("amount_usd").alias("amount"))
    months = terms.withColumn("m", F.explode(F.sequence(month_index("first"), month_index("last"))))
    end = month_end_from_index("m")
    days = F.date_diff(F.least("last", end), F.greatest("first", F.trunc(end, "month"))) + 1
    part = F.col("amount").cast("double") * days / (F.date_diff("last", "first") + 1)
    months = months.withColumn("part", part.cast(PART))

    later = F.col("m") > F.col("billed_in")
    starts = F.col("m") == month_index("first")

    def event(at: str, billed: Column, earned: Column, deferred: Column) -> Column:
        return F.struct(F.col(at).alias("at"), billed.cast(PART).alias("billed"), earned.alias("earned"), deferred.cast(PART).alias("deferred"))

    events = F.inline(F.array(event("billed_in", F.when(starts, F.col("amount")).otherwise(zero), zero, F.when(later, F.col("part")).otherwise(zero)),
                              event("m", zero, F.col("part"), F.when(later, -F.col("part")).otherwise(zero))))
    names = ["billed", "earned", "deferred"]
    sums = months.select("product", events).groupBy("product", "at").agg(*(F.sum(n).alias(n) for n in names))

    order = Window.partitionBy("product").orderBy("at")
    billed, earned, deferred = (F.sum(n).over(order) for n in names)
    balances = sums.select("product", "at", "billed", "earned", deferred.alias("open_deferred"), (deferred - billed + earned).alias("open_unbilled"),
                           F.lead("at", 1).over(order).alias("next"))
    # Months in which nothing is billed or earned keep the balances of the month before.
    filled = balances.withColumn("m", F.explode(F.sequence("at", F.coalesce(F.col("next") - 1, F.col("at")))))

    def money(amount: Column) -> Column:
        return F.when(F.abs(amount) < 0.005, 0.0).otherwise(amount.cast("double"))

    def moved(name: str) -> Column:
        return F.when(F.col("m") == F.col("at"), F.col(name)).otherwise(zero)

    return filled.select("product", F.trunc(month_end_from_index("m"), "month").alias("month"), moved("billed").cast("decimal(38,2)").alias("billed_usd"),
                         money(moved("earned")).alias("earned_usd"), money(F.col("open_deferred")).alias("deferred_usd"),
                         money(F.col("open_unbilled")).alias("unbilled_usd"))


def revenue_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per product and month of ledger and acquired-company lines; perpetual licenses
    are earned when they are billed."""
    columns = ["product", "date", "contract_start", "contract_end", "amount_usd"]
    ledger = type_staging(current_ledger(spark, root)).select(*columns, F.col("itemcategory1").alias("category"))
    acquired = load_table(spark, root, "proforma_lines").select(
        "product", "date", F.col("contract_start_date").alias("contract_start"), F.col("contract_end_date").alias("contract_end"),
        "amount_usd", F.col("stream").alias("category"))
    return schedule_from(ledger.unionByName(acquired).select(*columns, (F.upper("category") == "PERPETUAL LICENSE").alias("at_once")))


# -- reference SQL: every line against every month of its product ------------------------------

REVENUE_SCHEDULE_SQL = f"""
with l as ({CURRENT_LEDGER_SQL}),
given as (
  select product, date::date d, amount_usd::decimal(20,2) amount, itemcategory1 category,
    coalesce(try_strptime(contractitemstartdate, '%Y-%m-%d'), try_strptime(contractitemstartdate, '%m/%d/%Y'))::date s,
    coalesce(try_strptime(contractitemenddate, '%Y-%m-%d'), try_strptime(contractitemenddate, '%m/%d/%Y'))::date e from l
  union all select product, date, amount_usd, stream, contract_start_date, contract_end_date from proforma_lines),
lines as (
  select product, d, amount, case when once then d else s end s, case when once then d else e end e
  from (select *, s is null or e is null or e < s or coalesce(upper(category) = 'PERPETUAL LICENSE', false) once from given)),
spans as (select product, date_trunc('month', least(min(d), min(s))) lo, date_trunc('month', greatest(max(d), max(e))) hi from lines group by 1),
months as (select product, unnest(generate_series(lo, hi, interval 1 month))::date m from spans),
parts as (
  select m.product, m.m, l.d, l.amount, last_day(m.m) z,
    amount::double * greatest(0, least(l.e, last_day(m.m)) - l.s + 1) / (l.e - l.s + 1) by_end,
    amount::double * greatest(0, least(l.e, m.m - 1) - l.s + 1) / (l.e - l.s + 1) before
  from months m join lines l on l.product is not distinct from m.product),
sums as (
  select product, m as month, coalesce(sum(amount) filter (date_trunc('month', d) = m), 0)::decimal(38,2) billed_usd, sum(by_end - before) earned_usd,
    coalesce(sum(amount::double - by_end) filter (d <= z), 0) deferred_usd, coalesce(sum(by_end) filter (d > z), 0) unbilled_usd
  from parts group by 1, 2)
select product, month, billed_usd, case when abs(earned_usd) < 0.005 then 0 else earned_usd end earned_usd,
  case when abs(deferred_usd) < 0.005 then 0 else deferred_usd end deferred_usd,
  case when abs(unbilled_usd) < 0.005 then 0 else unbilled_usd end unbilled_usd from sums
"""
