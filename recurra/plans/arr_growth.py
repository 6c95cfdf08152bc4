"""How recurring revenue grows: what is left of each cohort, which products follow which, and the year ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.config import DEFAULT_AS_OF
from recurra.functions.columns import UNITS_PER_DOLLAR, from_units, is_blank, month_end_from_index, month_index, to_units
from recurra.operators.timeseries import UNIT_SUM, expand_active_months, level_changes
from recurra.plans.arr import ARR_LINES_SQL, UNITS_SQL, arr_lines, with_units
from recurra.plans.arr_reports import due_contracts, ratio, settled
from recurra.sources.sinks import write_job_table
from recurra.sources.tables import load_table


def _quarter_month(m: Column) -> Column:
    """Index of the last month of the quarter holding month ``m``."""
    return m + F.pmod(-m, F.lit(3))


def _total(units: Column) -> Column:
    return F.coalesce(F.sum(units.cast(UNIT_SUM)), F.lit(0).cast(UNIT_SUM))


def cohorts_from(waterfall: DataFrame, as_of: dt.date) -> DataFrame:
    """What is left of each first-sale cohort at every quarter-end through ``as_of``'s quarter.

    ``waterfall`` has parent_clean, month_end, order_type and units.  It is summed to customers
    and months before anything else; a customer's first month is then found among its months.
    Quarters in which nothing is left come from the cohort's first quarter, which always exists.
    """
    last = as_of.year * 12 + (as_of.month + 2) // 3 * 3
    months = (waterfall.where(F.col("month_end").isNotNull()).groupBy("parent_clean", month_index("month_end").alias("m"))
              .agg(settled(_total(F.col("units"))).alias("units"),
                   _total(F.when(F.col("order_type") == "Renewal", F.col("units"))).alias("renewal")))
    first = F.min(F.when(F.col("units") != 0, F.col("m"))).over(Window.partitionBy("parent_clean"))
    months = months.withColumn("first", first).withColumns({"cohort": _quarter_month(F.col("first")), "q": _quarter_month(F.col("m"))})
    months = months.where((F.col("m") >= F.col("first")) & (F.col("q") <= last))

    at_end = F.col("m") == F.col("q")
    sums = months.groupBy("cohort", "q").agg(
        F.count_if(F.col("m") == F.col("first")).alias("joined"), F.count_if(at_end & (F.col("units") > 0)).alias("active"),
        _total(F.when(at_end, F.col("units"))).alias("units"), _total(F.when(at_end, F.col("renewal"))).alias("renewal"))
    quarters = F.when(F.col("q") == F.col("cohort"), F.sequence("cohort", F.lit(last), F.lit(3))).otherwise(F.array("q"))
    names = ["joined", "active", "units", "renewal"]
    dense = sums.withColumn("at", F.explode(quarters)).groupBy("cohort", "at").agg(
        *(F.sum(F.when(F.col("at") == F.col("q"), F.col(n)).otherwise(0)).alias(n) for n in names))

    cohort = Window.partitionBy("cohort")
    customers = F.sum("joined").over(cohort)
    opening = F.sum(F.when(F.col("at") == F.col("cohort"), F.col("units"))).over(cohort)
    rows = dense.withColumns({"customers": customers, "opening": settled(opening), "units": settled(F.col("units"))})
    return rows.select(
        month_end_from_index("cohort").alias("first_sale"), month_end_from_index("at").alias("quarter_end"),
        ((F.col("at") - F.col("cohort")) / 3 + 1).cast("int").alias("age_quarters"), "customers", "active", from_units("units").alias("arr"),
        from_units(settled(F.col("units") - F.col("renewal"))).alias("license_arr"), from_units(settled(F.col("renewal"))).alias("renewal_arr"),
        ratio(F.col("active"), F.col("customers")).alias("customer_retention"), ratio(F.col("units"), F.col("opening")).alias("arr_retention"))


def cohort_retention(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers and ARR left of each first-sale cohort per quarter, split into license and renewal."""
    lines = expand_active_months(arr_lines(spark, root), "contract_start", "contract_end")
    return cohorts_from(lines.withColumn("units", to_units("acv")), as_of)


def paths_from(waterfall: DataFrame) -> DataFrame:
    """Paths (see ``paths_among``) of a waterfall with parent_clean, product, month_end and units."""
    month = month_index("month_end")
    return paths_among(waterfall.withColumns({"first_m": month, "last_m": month}))


def paths_among(lines: DataFrame) -> DataFrame:
    """For each ordered pair of products, the customers who started the second in a later month.

    ``lines`` are those of ``with_units``.  A product starts in the first month in which its
    lines add up to a cent; only months where a line starts or ends can be that month.  A
    customer's starts, one for each product it ever had, are gathered in one row; that list is
    as long as the catalogue at most, and pairs are read off it without joining customers to
    themselves.
    """
    named = lines.where(~is_blank("parent_clean") & ~is_blank("product"))
    level = F.sum("change").over(Window.partitionBy("parent_clean", "product").orderBy("m")).cast(UNIT_SUM)
    months = level_changes(named, ["parent_clean", "product"]).withColumn("units", level)
    starts = months.where(F.col("units") >= UNITS_PER_DOLLAR // 100).groupBy("parent_clean", "product").agg(F.min(F.struct("m", "units")).alias("s"))
    customers = starts.groupBy("parent_clean").agg(F.collect_list(F.struct("product", "s.m", "s.units")).alias("starts"))
    owned = customers.select(F.explode("starts").alias("a"), "starts")
    # Besides its later products, each start gives one entry without a product, which counts the owner.
    owner = F.struct(F.lit(None).cast("string").alias("product"), F.col("a.m").alias("m"), F.lit(0).cast(UNIT_SUM).alias("units"))
    later = F.filter("starts", lambda s: s["m"] > F.col("a.m"))
    pairs = owned.select("a", F.explode(F.concat(F.array(owner), later)).alias("b"))
    sums = pairs.groupBy(F.col("a.product").alias("from_product"), F.col("b.product").alias("to_product")).agg(
        F.count(F.lit(1)).alias("adopters"), F.sum(F.col("b.m") - F.col("a.m")).alias("months"), F.sum("b.units").alias("units"))
    owners = F.max(F.when(F.col("to_product").isNull(), F.col("adopters"))).over(Window.partitionBy("from_product"))
    return sums.withColumn("owners", owners).where(F.col("to_product").isNotNull()).select(
        "from_product", "to_product", "owners", "adopters", ratio(F.col("adopters"), F.col("owners")).alias("adoption_rate"),
        ratio(F.col("months"), F.col("adopters")).alias("mean_months"), from_units("units").alias("added_arr"))


def cross_sell_paths(spark: SparkSession, root: str) -> DataFrame:
    """Which products customers add after which, how many do, how soon and for how much."""
    return paths_among(with_units(arr_lines(spark, root)))


def outlook_from(lines: DataFrame, plan: DataFrame, as_of: dt.date) -> DataFrame:
    """ARR expected per product at the twelve month-ends from ``as_of``'s month on, against plan.

    ``lines`` are contract lines with their ACV; ``plan`` has product, date and amount_usd.
    Contracts that end within the year count on at the rate at which the product's contracts of
    the last year were renewed.  All parts are added up in one aggregate per product and month.
    """
    first = as_of.year * 12 + as_of.month
    months = F.sequence(F.lit(first), F.lit(first + 11))
    money = "decimal(38,2)"

    def part(rows: DataFrame, m: Column, **values: Column) -> DataFrame:
        kinds = {"contracted": UNIT_SUM, "expiring": UNIT_SUM, "renewed": UNIT_SUM, "lost": UNIT_SUM, "plan": money}
        return rows.select("product", m.alias("m"), *(values.get(n, F.lit(0)).cast(kind).alias(n) for n, kind in kinds.items()))

    active = expand_active_months(lines, "contract_start", "contract_end").withColumn("m", month_index("month_end"))
    active = active.where(F.col("m").between(first, first + 11))
    due = due_contracts(lines, as_of)
    year = due.where(F.col("end").between(F.add_months(F.lit(as_of), -12), F.date_sub(F.lit(as_of), 1)))
    # A contract counts as expiring from the first month-end after its last day.
    gone = month_index(F.date_add("end", 1))
    expiring = due.where((F.col("outcome") == "open") & (gone <= first + 11)).withColumn("gone", F.greatest(gone, F.lit(first)))

    def units_if(outcome: str) -> Column:
        return F.when(F.col("outcome") == outcome, F.col("units")).otherwise(0)

    names = lines.select("product").union(plan.select("product")).distinct()
    parts = [part(names, F.explode(months)), part(active, F.col("m"), contracted=F.coalesce(to_units("acv"), F.lit(0))),
             part(year, F.lit(first), renewed=units_if("renewed"), lost=units_if("lost")),
             part(expiring, F.explode(F.sequence("gone", F.lit(first + 11))), expiring=F.col("units")),
             part(plan.where(month_index("date").between(first, first + 11)), month_index("date"), plan=F.col("amount_usd"))]
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.union(more)
    sums = rows.groupBy("product", "m").agg(*(F.sum(n).alias(n) for n in rows.columns[2:]))
    product = Window.partitionBy("product")
    renewed, lost = F.sum("renewed").over(product), F.sum("lost").over(product)
    rate = F.least(F.greatest(F.coalesce(ratio(renewed, renewed + lost), F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    expected = from_units("expiring") * F.col("renewal_rate")
    return sums.withColumn("renewal_rate", rate).select(
        month_end_from_index("m").alias("month_end"), "product", from_units("contracted").alias("contracted_arr"), "renewal_rate",
        expected.alias("expected_renewals"), (from_units("contracted") + expected).alias("expected_arr"), F.col("plan").cast(money).alias("plan_arr"),
        (from_units("contracted") + expected - F.col("plan").cast("double")).alias("gap"))


def arr_outlook(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, scenario: str = "Budget") -> DataFrame:
    """ARR under contract plus expected renewals for twelve months, against the ARR plan of ``scenario``.

    The contract lines are written once and read for each part of the outlook.
    """
    lines = arr_lines(spark, root).select("parent_clean", "product", "contract_start", "contract_end", "acv")
    plan = load_table(spark, root, "plan_rows").where((F.col("plan_kind") == "arr") & (F.col("scenario") == scenario))
    return outlook_from(write_job_table(spark, lines, "arr_lines"), plan.select(F.col("product_name").alias("product"), "date", "amount_usd"), as_of)


# -- reference SQL ----------------------------------------------------------------------------

COHORT_RETENTION_SQL = f"""
with {ARR_LINES_SQL},
w as (select al.*, month_end from al join cal on month_end between s and e),
g as (select parent_clean, month_end, sum({UNITS_SQL}) / 1e6 total, coalesce(sum({UNITS_SQL}) filter (order_type = 'Renewal'), 0) / 1e6 renewal
      from w group by 1, 2),
a as (select parent_clean, month_end, case when abs(total) < 0.005 then 0 else total end arr, renewal from g),
f as (select parent_clean, last_day(date_trunc('quarter', min(month_end)) + interval 2 month)::date first_sale from a where arr <> 0 group by 1),
c as (select first_sale, count(*) customers from f group by 1),
q as (select first_sale, customers, last_day(unnest(generate_series(date_trunc('month', first_sale), DATE '{DEFAULT_AS_OF}' + interval 2 month, interval 3 month))::date) quarter_end from c),
s as (
  select q.first_sale, q.quarter_end, customers, count(*) filter (arr > 0) active, coalesce(sum(arr), 0) arr, coalesce(sum(renewal), 0) renewal_arr
  from q left join (f join a on f.parent_clean is not distinct from a.parent_clean) on f.first_sale = q.first_sale and a.month_end = q.quarter_end
  where q.quarter_end <= last_day(date_trunc('quarter', DATE '{DEFAULT_AS_OF}') + interval 2 month) group by 1, 2, 3)
select s.first_sale, s.quarter_end, ((year(s.quarter_end) - year(s.first_sale)) * 4 + quarter(s.quarter_end) - quarter(s.first_sale) + 1)::int age_quarters,
  s.customers, s.active, s.arr, s.arr - s.renewal_arr license_arr, s.renewal_arr, s.active / s.customers customer_retention,
  case when o.arr <> 0 then s.arr / o.arr end arr_retention
from s join s o on o.first_sale = s.first_sale and o.quarter_end = s.first_sale
"""

CROSS_SELL_PATHS_SQL = f"""
with {ARR_LINES_SQL},
g as (select parent_clean p, product, month_end, sum({UNITS_SQL}) / 1e6 arr from wf
      where month_end is not null and trim(parent_clean) <> '' and trim(product) <> '' group by 1, 2, 3 having arr >= 0.01),
f as (select p, product, min(month_end) m, arg_min(arr, month_end) arr from g group by 1, 2),
o as (select product, count(*) owners from f group by 1)
select a.product from_product, b.product to_product, any_value(owners) owners, count(*) adopters, count(*) / any_value(owners) adoption_rate,
  avg(datediff('month', a.m, b.m)) mean_months, sum(b.arr) added_arr
from f a join f b on a.p = b.p and a.m < b.m join o on o.product = a.product group by 1, 2
"""

ARR_OUTLOOK_SQL = f"""
with {ARR_LINES_SQL},
day as (select DATE '{DEFAULT_AS_OF}' d),
plan as (select product_name product, last_day(date) month_end, amount_usd from plan_rows where plan_kind = 'arr' and scenario = 'Budget'),
due as (select row_number() over () n, *, coalesce({UNITS_SQL}, 0) / 1e6 value from al where s <= e),
followed as (select distinct a.n from due a join due b on a.parent_clean is not distinct from b.parent_clean
             and a.product is not distinct from b.product and a.e + 1 between b.s and b.e),
told as (select due.*, case when f.n is not null then 'renewed' when e < d then 'lost' else 'open' end outcome from due cross join day left join followed f using (n)),
rates as (select product, sum(value) filter (outcome = 'renewed') r, sum(value) t from told, day where e >= d - interval 1 year and e < d group by 1),
names as (select product from al union select product from plan),
months as (select last_day(unnest(generate_series(date_trunc('month', d), date_trunc('month', d) + interval 11 month, interval 1 month))::date) month_end from day),
x as (
  select month_end, product,
    coalesce((select sum({UNITS_SQL}) / 1e6 from wf where wf.month_end = m.month_end and wf.product is not distinct from n.product), 0) contracted_arr,
    coalesce((select case when t <> 0 then greatest(0, least(1, coalesce(r, 0) / t)) end from rates where rates.product is not distinct from n.product), 0) renewal_rate,
    coalesce((select sum(value) from told where outcome = 'open' and e < m.month_end and told.product is not distinct from n.product), 0) ending,
    coalesce((select sum(amount_usd) from plan where plan.month_end = m.month_end and plan.product is not distinct from n.product), 0)::decimal(38,2) plan_arr
  from names n cross join months m)
select month_end, product, contracted_arr, renewal_rate, ending * renewal_rate expected_renewals, contracted_arr + ending * renewal_rate expected_arr, plan_arr,
  contracted_arr + ending * renewal_rate - plan_arr::double gap from x
"""
