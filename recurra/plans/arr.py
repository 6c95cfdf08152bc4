"""Annual recurring revenue: eligible lines, the monthly waterfall and its series.

``arr_lines`` unions ARR-eligible ledger lines with acquired-company rows.  The
waterfall repeats each line once per active month-end with its full ACV; it is
a narrow ``Generate`` over the lines, so it scales with line-months and never
shuffles.  The customers' series, retention and prior ACV don't sum the waterfall:
they shuffle each line's first and last month only (see ``operators.timeseries``).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from recurra.config import DEFAULT_AS_OF
from recurra.functions.columns import (annualize, from_units, month_end_from_index, month_index,
                                       quarter_index, to_units)
from recurra.operators import contracts as C
from recurra.operators.channels import channel_decision
from recurra.operators.enrich import canonicalize_parent
from recurra.operators.timeseries import (calendar, expand_active_months, is_quarter_end_month,
                                          lagged_levels, last_active_month, level_changes,
                                          level_spans, month_series, shuffle_partitions, sparse_lag,
                                          with_active_span, with_month_end)
from recurra.plans.billing import recurring_subset
from recurra.plans.channels import ACQUIRED_ATTRIBUTES, LEDGER_ATTRIBUTES, recurring_acquired
from recurra.plans.lines import TYPED_LINES_SQL, typed_lines
from recurra.sources.sinks import write_job_table
from recurra.sources.tables import load_table

WATERFALL_COLUMNS = ["line_key", "source", "parent_clean", "product", "month_end", "acv"]


def proforma_recurring(spark: SparkSession, root: str, rules: list[Row] | None = None) -> DataFrame:
    pf = canonicalize_parent(recurring_acquired(load_table(spark, root, "proforma_lines")),
                             load_table(spark, root, "parent_aliases"))
    return pf.select(
        F.concat(F.lit("P|"), F.col("row_id").cast("string")).alias("line_key"),
        F.lit("Proforma").alias("source"), "parent_clean", "product",
        F.col("contract_start_date").alias("contract_start"),
        F.col("contract_end_date").alias("contract_end"),
        F.col("acv").cast("double").alias("acv"), "order_type", *_channel(rules, ACQUIRED_ATTRIBUTES))


def _channel(rules: list[Row] | None, attributes: dict[str, str]) -> list[Column]:
    return [] if rules is None else [channel_decision(rules, attributes)["channel"].alias("channel")]


def arr_lines(spark: SparkSession, root: str, rules: C.RecurringRules = C.RecurringRules(),
              channel_rules: list[Row] | None = None) -> DataFrame:
    """ARR-eligible ledger lines and acquired-company rows with their ACV and order type, and
    with their channel if its rules are given."""
    ledger = recurring_subset(typed_lines(spark, root), rules)
    n = C.contract_length("contract_start", "contract_end")
    ledger = ledger.select(
        F.concat_ws("|", "feed", F.col("transaction_id").cast("string"),
                    F.col("lineid").cast("string")).alias("line_key"),
        F.lit("As Reported").alias("source"), "parent_clean", "product", "contract_start",
        "contract_end", annualize("amount_usd", n).alias("acv"), F.col("ordertype1").alias("order_type"),
        *_channel(channel_rules, LEDGER_ATTRIBUTES))
    return ledger.unionByName(proforma_recurring(spark, root, channel_rules))


def with_units(lines: DataFrame) -> DataFrame:
    """Lines with their first and last active month and exact units of their ACV."""
    return with_active_span(lines, "contract_start", "contract_end").withColumn("units", to_units("acv"))


def waterfall_from(lines: DataFrame) -> DataFrame:
    return expand_active_months(lines, "contract_start", "contract_end").select(*WATERFALL_COLUMNS)


def waterfall_frame(spark: SparkSession, root: str) -> DataFrame:
    """Lazy waterfall: each line once per active month-end, with exact units of its ACV."""
    return waterfall_from(arr_lines(spark, root)).withColumn("units", to_units("acv"))


def arr_waterfall(spark: SparkSession, root: str) -> DataFrame:
    """The waterfall table, written as a new version and read back."""
    return write_job_table(spark, waterfall_from(arr_lines(spark, root)), "arr_waterfall")


def _monthly(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    return month_series(waterfall_frame(spark, root), keys).cache()


def monthly_parent_series(spark: SparkSession, root: str) -> DataFrame:
    """cur and prior units per parent and month index."""
    return lagged_levels(with_units(arr_lines(spark, root)), ["parent_clean"], {"prior": 1})


def monthly_arr_by_parent(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's ARR this month against last month."""
    s = monthly_parent_series(spark, root)
    return s.select("parent_clean", month_end_from_index("m").alias("month_end"),
                    from_units("cur").alias("cur_arr"), from_units("prior").alias("prior_arr"))


def quarterly_parent_series(spark: SparkSession, root: str) -> DataFrame:
    """cur, prior_q and prior_y units per parent and quarter-end month index."""
    months = lagged_levels(with_units(arr_lines(spark, root)), ["parent_clean"], {"prior_q": 3, "prior_y": 12})
    return months.where(is_quarter_end_month("m"))


def quarterly_arr_by_parent(spark: SparkSession, root: str) -> DataFrame:
    """Quarter-end ARR balance with the prior quarter's and the prior year's."""
    s = quarterly_parent_series(spark, root)
    return s.select("parent_clean", month_end_from_index("m").alias("quarter_end"),
                    from_units("cur").alias("arr"), from_units("prior_q").alias("prior_quarter_arr"),
                    from_units("prior_y").alias("prior_year_arr"))


def arr_by_product_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ARR per product with last month's and last year's."""
    g = _monthly(spark, root, ["product"])
    last = g.select(F.max("m")).scalar()
    s = sparse_lag(g, ["product"], "m", "units", {"pm": 1, "py": 12}, last)
    return s.select("product", month_end_from_index("m").alias("month_end"),
                    from_units("cur").alias("arr"), from_units("pm").alias("prior_month"),
                    from_units("py").alias("prior_year"))


def reporting_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Month-ends spanning the waterfall, with quarter numbers and quarter-end flags."""
    months = waterfall_frame(spark, root).select(month_index("month_end").alias("m"))
    cal = with_month_end(calendar(months))
    return cal.select("month_end", F.trunc("month_end", "month").alias("month_start"),
                      (F.year("month_end") * 10 + F.quarter("month_end")).alias("yearquarternum"),
                      is_quarter_end_month("m").alias("is_quarter_end"))


def churned_parents(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose ARR fell to zero after a non-zero month, with the amount lost."""
    s = monthly_parent_series(spark, root).where((F.col("cur") == 0) & (F.col("prior") != 0))
    return s.select("parent_clean", month_end_from_index("m").alias("month_end"),
                    from_units("prior").alias("lost_arr"))


def active_parents_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Customers with positive ARR per month, and how many started and stopped."""
    g = _monthly(spark, root, ["parent_clean"])
    s = monthly_parent_series(spark, root).where(F.col("parent_clean").isNotNull())
    counts = s.groupBy("m").agg(
        F.count_if(F.col("cur") > 0).alias("active"),
        F.count_if((F.col("cur") > 0) & (F.col("prior") <= 0)).alias("started"),
        F.count_if((F.col("cur") <= 0) & (F.col("prior") > 0)).alias("stopped"))
    cal = calendar(g)
    out = cal.join(counts, "m", "left").na.fill(0, ["active", "started", "stopped"])
    return out.select(month_end_from_index("m").alias("month_end"), "active", "started", "stopped")


def with_group(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``_group``, a digest of the keys, so that sums and spans of groups stay narrow
    however many keys there are."""
    return lines.withColumn("_group", F.unhex(F.md5(F.to_json(F.struct(*keys)))))


def with_group_columns(spans: DataFrame, lines: DataFrame, columns: list[str]) -> DataFrame:
    """The spans of each ``_group`` with the given columns, which all of its lines share."""
    groups = lines.select("_group", *columns).repartition(shuffle_partitions(lines), "_group").distinct()
    return groups.join(spans, "_group")


def prior_acv_from(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Line-level prior-month ACV over any grouping ``keys`` of lines (see ``with_units``).

    Each line gets its share of its group's prior month: line / group current x
    group prior (0 when the group's current total is 0).  A group that vanished
    gets one churn row holding the whole prior month, so the prior values add up
    to every group's prior month under any coarser regrouping.  Lines meet the spans
    over which their group stays the same; months are written out after the join.
    """
    lines = with_group(lines, keys)
    spans = level_spans(level_changes(lines, ["_group"]), ["_group"], {"prior": 1}, last_active_month(lines))
    spans = spans.withColumnsRenamed({"first_m": "_first", "last_m": "_last"})
    share = F.when(F.col("cur") == 0, F.lit(0.0)).otherwise(
        F.col("acv") / from_units("cur") * from_units("prior"))
    months = F.sequence(F.greatest("first_m", "_first"), F.least("last_m", "_last"))
    detail = (lines.select("_group", "line_key", *keys, "acv", "first_m", "last_m").join(spans, "_group")
              .where((F.col("first_m") <= F.col("_last")) & (F.col("last_m") >= F.col("_first")))
              .select("line_key", *keys, "acv", share.alias("prior_acv"), F.explode(months).alias("m"))
              .select("line_key", *keys, month_end_from_index("m").alias("month_end"), "acv", "prior_acv",
                      F.lit(False).alias("is_churn")))
    churn = with_group_columns(spans.where((F.col("cur") == 0) & (F.col("prior") != 0)), lines, keys).select(
        *keys, "prior", F.explode(F.sequence("_first", "_last")).alias("m")).select(
        F.lit(None).cast("string").alias("line_key"), *keys,
        month_end_from_index("m").alias("month_end"), F.lit(0.0).alias("acv"),
        from_units("prior").alias("prior_acv"), F.lit(True).alias("is_churn"))
    return detail.unionByName(churn)


def arr_prior_acv(spark: SparkSession, root: str) -> DataFrame:
    """Line-level prior-month ACV per customer and product, plus churn rows.

    The lines are written once and read for the waterfall table, for the groups' totals and
    for the shares.
    """
    lines = write_job_table(spark, arr_lines(spark, root), "arr_lines")
    write_job_table(spark, waterfall_from(lines), "arr_waterfall")
    return prior_acv_from(with_units(lines), ["parent_clean", "product"])


def parent_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """First-sale quarter of each customer and its age at every later quarter-end with ARR."""
    g = _monthly(spark, root, ["parent_clean"])
    first = (g.where(F.col("units") != 0).groupBy(F.col("parent_clean").alias("_fp"))
             .agg(F.min("m").alias("_first_m")))
    q = quarterly_parent_series(spark, root).where(F.col("cur") != 0)
    j = q.join(first, F.col("parent_clean").eqNullSafe(F.col("_fp"))).drop("_fp")
    first_sale = F.last_day(F.add_months(F.trunc(month_end_from_index("_first_m"), "quarter"), 2))
    qe = month_end_from_index("m")
    out = j.select("parent_clean", qe.alias("quarter_end"), first_sale.alias("first_sale"),
                   from_units("cur").alias("arr"))
    out = out.where(F.col("quarter_end") >= F.col("first_sale"))
    age = ((F.year("quarter_end") * 4 + F.quarter("quarter_end"))
           - (F.year("first_sale") * 4 + F.quarter("first_sale")) + 1).cast("int")
    return out.select("parent_clean", "quarter_end", "first_sale", age.alias("age_quarters"), "arr")


RETENTION_KEYS = ["parent_clean", "product"]
# Retention sections: name, months back to the prior value, quarter-ends only.
RETENTION_SECTIONS = (("Month", 1, False), ("Month YoY", 12, False), ("Quarter", 3, True),
                      ("Quarter YoY", 12, True))
RETENTION_COLUMNS = ["section", "parent_clean", "product", "period_end", "cur_arr", "prior_arr",
                     "first_sale", "age_quarters"]


def with_first_sale(changes: DataFrame, grain: list[str], name: str) -> DataFrame:
    """Adds ``name``: the quarter-end of the first month in which everything that shares the
    ``grain`` columns has non-zero ARR."""
    level = F.sum("change").over(Window.partitionBy(*grain).orderBy("m"))
    first = F.min(F.when(F.col("_level") != 0, F.col("m"))).over(Window.partitionBy(*grain))
    quarter = F.last_day(F.add_months(F.trunc(month_end_from_index("_first_m"), "quarter"), 2))
    return (changes.withColumn("_level", level).withColumn("_first_m", first)
            .withColumn(name, quarter).drop("_level", "_first_m"))


def with_first_sales(lines: DataFrame, grains: dict[str, list[str]]) -> DataFrame:
    """Adds each name in ``grains`` to the lines (see ``with_first_sale``); the first grain is part
    of all others.

    First sales are found from the sums per combination of the grains' columns, which are few
    for a customer however many lines it has.
    """
    columns = list(dict.fromkeys(c for grain in grains.values() for c in grain))
    dated = level_changes(lines, columns, together=next(iter(grains.values())))
    for name, grain in grains.items():
        dated = with_first_sale(dated, grain, name)
    found = dated.groupBy(*[F.col(c).alias(f"_{c}") for c in columns]).agg(*[F.max(n).alias(n) for n in grains])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    return lines.join(found, same, "left").drop(*[f"_{c}" for c in columns])


def cohort_age(period_end: Column, first_sale: Column) -> Column:
    """Calendar quarters since the first sale, counting the first quarter as 1."""
    return F.when(period_end >= first_sale,
                  (quarter_index(period_end) - quarter_index(first_sale) + 1).cast("int"))


def cohort_grains(parent: str, cohorts: dict[str, list[str]] | None) -> dict[str, list[str]]:
    """The columns that share each first-sale column: the customer's own, then finer ones."""
    return {"first_sale": [parent], **{f"first_sale_{name}": grain for name, grain in (cohorts or {}).items()}}


def retention_from(lines: DataFrame, keys: list[str], parent: str | None = "parent_clean",
                   cohorts: dict[str, list[str]] | None = None,
                   sections: tuple[str, ...] | None = None) -> DataFrame:
    """All four retention sections over grouping ``keys`` of lines (see ``with_units``).

    The changes of each group carry the values 1, 3 and 12 months back, and each section is
    a filter of that single result.  Cohorts are per ``parent`` over all of its keys
    (``first_sale``, ``age_quarters``); each entry of ``cohorts`` adds ``first_sale_<name>``
    and ``age_quarters_<name>`` for a finer cohort grain (a subset of ``keys`` with the
    parent).  They are found before months are written out.  Lines that have them already (see
    ``with_first_sales``) need not meet the other lines of their customer, so a large one is
    spread over tasks.  ``sections`` limits the output to the named sections (all four by default).
    Without a ``parent`` there are no cohorts and no columns for them.
    """
    grains = {} if parent is None else cohort_grains(parent, cohorts)
    chosen = [x for x in RETENTION_SECTIONS if sections is None or x[0] in sections]
    lags, last = {f"p{step}": step for _, step, _ in chosen}, last_active_month(lines)
    if parent is None:
        spans = level_spans(level_changes(lines, keys), keys, lags, last)
    elif set(grains) <= set(lines.columns):
        grouped = with_group(lines, keys)
        spans = level_spans(level_changes(grouped, ["_group"]), ["_group"], lags, last)
        spans = with_group_columns(spans, grouped, [*keys, *grains])
    else:
        dated = level_changes(lines, keys, together=[parent])
        for name, grain in grains.items():
            dated = with_first_sale(dated, grain, name)
        spans = level_spans(dated, keys, lags, last, carried=list(grains))
    qe = is_quarter_end_month("m")
    parts = [F.struct(F.lit(name).alias("section"), F.col(f"p{step}").alias("prior"),
                      (qe if quarter_only else F.lit(True)).alias("_in"))
             for name, step, quarter_only in chosen]
    if all(quarter_only for _, _, quarter_only in chosen):
        first_end = F.col("first_m") + F.pmod(-F.col("first_m"), F.lit(3))
        ends = F.when(first_end <= F.col("last_m"), F.sequence(first_end, F.col("last_m"), F.lit(3)))
    else:
        ends = F.sequence("first_m", "last_m")
    months = spans.withColumn("m", F.explode(ends))
    rows = months.select(*keys, *grains, "m", "cur", F.inline(F.array(*parts)))
    rows = rows.where(F.col("_in") & ((F.col("cur") != 0) | (F.col("prior") != 0)))
    rows = rows.withColumn("period_end", month_end_from_index("m"))
    return rows.select("section", *keys, "period_end",
                       from_units("cur").alias("cur_arr"), from_units("prior").alias("prior_arr"),
                       *[c for name in grains for c in (
                           F.col(name), cohort_age(F.col("period_end"), F.col(name))
                           .alias(name.replace("first_sale", "age_quarters", 1)))])


def retention_frame(spark: SparkSession, root: str) -> DataFrame:
    """Retention per customer and product (see ``retention_from``)."""
    return retention_from(with_units(arr_lines(spark, root)), RETENTION_KEYS)


def arr_retention(spark: SparkSession, root: str) -> DataFrame:
    """Current and prior ARR per customer and product in four sections, written as a table."""
    return write_job_table(spark, retention_frame(spark, root), "arr_retention")


def retention_conservation(retention: DataFrame, rel_tol: float = 1e-6) -> DataFrame:
    """Per section and period: total prior against the total current one step back."""
    totals = retention.groupBy("section", "period_end").agg(
        F.sum("prior_arr").alias("prior_total"), F.sum("cur_arr").alias("cur_total"))
    steps = F.create_map(*[x for name, step, _ in RETENTION_SECTIONS
                           for x in (F.lit(name), F.lit(step))])
    t = totals.withColumn("_earlier", F.last_day(F.add_months(
        "period_end", -F.element_at(steps, F.col("section")))))
    e = totals.select(F.col("section").alias("_s"), F.col("period_end").alias("_p"),
                      F.col("cur_total").alias("earlier_cur_total"))
    j = t.join(e, (F.col("section") == F.col("_s")) & (F.col("_earlier") == F.col("_p")), "left")
    earlier = F.coalesce("earlier_cur_total", F.lit(0.0))
    holds = (F.abs(F.col("prior_total") - earlier)
             <= rel_tol * F.greatest(F.abs("prior_total"), F.abs(earlier)))
    return j.select("section", "period_end", "prior_total", earlier.alias("earlier_cur_total"),
                    holds.alias("holds"))


def retention_prior_conservation(spark: SparkSession, root: str) -> DataFrame:
    """Check that each section's prior totals equal its current totals one step back."""
    return retention_conservation(arr_retention(spark, root))


def arr_metrics_from(retention: DataFrame, as_of: dt.date) -> DataFrame:
    """Quarter-over-year rows from January three years back through ``as_of``'s quarter."""
    a = F.lit(as_of)
    start = F.add_months(F.trunc(a, "year"), -36)
    end = F.last_day(F.add_months(F.trunc(a, "quarter"), 2))
    q = retention.where((F.col("section") == "Quarter YoY")
                        & F.col("period_end").between(start, end))
    return q.groupBy("period_end", "parent_clean", "product").agg(
        F.sum("cur_arr").alias("acv"), F.sum("prior_arr").alias("acv_prior"))


def arr_metrics_feed(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF
                     ) -> DataFrame:
    """Quarter-over-year ARR of the last three years for the metrics table."""
    retention = retention_from(with_units(arr_lines(spark, root)), RETENTION_KEYS, parent=None, sections=("Quarter YoY",))
    return arr_metrics_from(retention, as_of)


# -- reference SQL: dense forms (range join to a calendar, scaffold and lag) ----------------

# An ACV in whole micro-units, halves rounded away from zero.
UNITS_SQL = "((case when acv < 0 then -1 else 1 end) * floor(abs(acv) * 1000000 + 0.5))::bigint"

ARR_LINES_SQL = f"""
lines as ({TYPED_LINES_SQL}),
pa as (select upper(globalultimateparent_orig) k, min(globalultimateparent_mapped) m
       from parent_aliases group by 1),
al as (
  select feed || '|' || transaction_id || '|' || lineid line_key, 'As Reported' source,
    parent_clean, product, contract_start s, contract_end e,
    case when datediff('day', contract_start, contract_end) + 1 = 0 then 0.0
         else amount_usd::double / (datediff('day', contract_start, contract_end) + 1) * 365.0
    end acv, ordertype1 order_type
  from lines where itemcategory1 is not null and item is not null
    and upper(itemcategory1) not in ('PROFESSIONAL SERVICES', 'PERPETUAL LICENSE', 'TRAINING')
  union all
  select 'P|' || row_id, 'Proforma', coalesce(pa.m, p.globalultimateparent), product,
    contract_start_date, contract_end_date, acv::double, order_type
  from proforma_lines p left join pa on pa.k = upper(p.globalultimateparent)
  where not coalesce(upper(stream) in ('PROFESSIONAL SERVICES', 'PERPETUAL LICENSE'), false)
),
span as (select min(s) lo, max(e) hi from al),
cal as (select last_day(d::date) month_end from (
          select unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi),
                                        interval 1 month)) d from span)),
wf as (select al.line_key, al.source, al.parent_clean, al.product, c.month_end, al.acv
       from al left join cal c on c.month_end between al.s and al.e)
"""

ARR_WATERFALL_SQL = f"with {ARR_LINES_SQL} select * from wf"

_MONTHLY_DENSE = f"""
g as (select {{keys}}, month_end, sum({UNITS_SQL}) u from wf where month_end is not null
      group by all),
b as (select min(month_end) lo, max(month_end) hi from g),
mc as (select last_day(d::date) month_end from (
         select unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi),
                                       interval 1 month)) d from b)),
k as (select distinct {{keys}} from g),
d as (select k.*, mc.month_end, coalesce(g.u, 0) u
      from k cross join mc left join g on {{join}} and g.month_end = mc.month_end)
"""


def _dense(keys: list[str]) -> str:
    join = " and ".join(f"g.{k} is not distinct from k.{k}" for k in keys)
    return _MONTHLY_DENSE.replace("{keys}", ", ".join(keys)).replace("{join}", join)


MONTHLY_ARR_BY_PARENT_SQL = f"""
with {ARR_LINES_SQL}, {_dense(['parent_clean'])},
x as (select parent_clean, month_end, u cur,
        coalesce(lag(u) over (partition by parent_clean order by month_end), 0) prior from d)
select parent_clean, month_end, cur / 1e6 cur_arr, prior / 1e6 prior_arr from x
where cur <> 0 or prior <> 0
"""

QUARTERLY_ARR_BY_PARENT_SQL = f"""
with {ARR_LINES_SQL}, {_dense(['parent_clean'])},
q as (select * from d where month(month_end) in (3, 6, 9, 12)),
x as (select parent_clean, month_end, u cur,
        coalesce(lag(u, 1) over w, 0) pq, coalesce(lag(u, 4) over w, 0) py
      from q window w as (partition by parent_clean order by month_end))
select parent_clean, month_end quarter_end, cur / 1e6 arr, pq / 1e6 prior_quarter_arr,
  py / 1e6 prior_year_arr from x where cur <> 0 or pq <> 0 or py <> 0
"""

ARR_BY_PRODUCT_MONTH_SQL = f"""
with {ARR_LINES_SQL}, {_dense(['product'])},
x as (select product, month_end, u cur,
        coalesce(lag(u, 1) over w, 0) pm, coalesce(lag(u, 12) over w, 0) py
      from d window w as (partition by product order by month_end))
select product, month_end, cur / 1e6 arr, pm / 1e6 prior_month, py / 1e6 prior_year from x
where cur <> 0 or pm <> 0 or py <> 0
"""

REPORTING_CALENDAR_SQL = f"""
with {ARR_LINES_SQL},
b as (select min(month_end) lo, max(month_end) hi from wf),
mc as (select last_day(d::date) month_end from (
         select unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi),
                                       interval 1 month)) d from b))
select month_end, date_trunc('month', month_end)::date month_start,
  (year(month_end) * 10 + quarter(month_end))::int yearquarternum,
  month(month_end) in (3, 6, 9, 12) is_quarter_end
from mc
"""

_PARENT_MONTHLY = f"""
{ARR_LINES_SQL}, {_dense(['parent_clean'])},
x as (select parent_clean, month_end, u cur,
        coalesce(lag(u) over (partition by parent_clean order by month_end), 0) prior from d)
"""

CHURNED_PARENTS_SQL = f"""
with {_PARENT_MONTHLY}
select parent_clean, month_end, prior / 1e6 lost_arr from x where cur = 0 and prior <> 0
"""

ACTIVE_PARENTS_BY_MONTH_SQL = f"""
with {_PARENT_MONTHLY}
select month_end, count(*) filter (where parent_clean is not null and cur > 0) active,
  count(*) filter (where parent_clean is not null and cur > 0 and prior <= 0) started,
  count(*) filter (where parent_clean is not null and cur <= 0 and prior > 0) stopped
from x group by month_end
"""

ARR_PRIOR_ACV_SQL = f"""
with {ARR_LINES_SQL}, {_dense(['parent_clean', 'product'])},
x as (select parent_clean, product, month_end, u cur,
        coalesce(lag(u) over (partition by parent_clean, product order by month_end), 0) prior
      from d)
select w.line_key, w.parent_clean, w.product, w.month_end, w.acv,
  case when x.cur = 0 then 0.0 else w.acv / (x.cur / 1e6) * (x.prior / 1e6) end prior_acv,
  false is_churn
from wf w join x on w.parent_clean is not distinct from x.parent_clean
  and w.product is not distinct from x.product and w.month_end = x.month_end
union all
select null, parent_clean, product, month_end, 0.0, prior / 1e6, true from x
where cur = 0 and prior <> 0
"""

PARENT_COHORTS_SQL = f"""
with {ARR_LINES_SQL}, {_dense(['parent_clean'])},
f as (select parent_clean,
        last_day(date_trunc('quarter', min(month_end)) + interval 2 month)::date first_sale
      from d where u <> 0 group by parent_clean),
q as (select * from d where month(month_end) in (3, 6, 9, 12) and u <> 0)
select q.parent_clean, q.month_end quarter_end, f.first_sale,
  ((year(q.month_end) * 4 + quarter(q.month_end)) - (year(f.first_sale) * 4 + quarter(f.first_sale))
   + 1)::int age_quarters, q.u / 1e6 arr
from q join f on q.parent_clean is not distinct from f.parent_clean
where q.month_end >= f.first_sale
"""

_RETENTION_SQL = f"""
{ARR_LINES_SQL}, {_dense(['parent_clean', 'product'])},
x as (select parent_clean, product, month_end, u cur,
        coalesce(lag(u, 1) over w, 0) p1, coalesce(lag(u, 12) over w, 0) p12
      from d window w as (partition by parent_clean, product order by month_end)),
xq as (select parent_clean, product, month_end, u cur,
         coalesce(lag(u, 1) over w, 0) p3, coalesce(lag(u, 4) over w, 0) p12
       from d where month(month_end) in (3, 6, 9, 12)
       window w as (partition by parent_clean, product order by month_end)),
r as (select 'Month' section, parent_clean, product, month_end, cur, p1 prior from x
      union all select 'Month YoY', parent_clean, product, month_end, cur, p12 from x
      union all select 'Quarter', parent_clean, product, month_end, cur, p3 from xq
      union all select 'Quarter YoY', parent_clean, product, month_end, cur, p12 from xq),
pm as (select parent_clean, month_end, sum(u) u from d group by all),
f as (select parent_clean,
        last_day(date_trunc('quarter', min(month_end)) + interval 2 month)::date first_sale
      from pm where u <> 0 group by parent_clean),
ret as (
  select section, r.parent_clean, product, month_end period_end, cur / 1e6 cur_arr,
    prior / 1e6 prior_arr, f.first_sale,
    case when month_end >= f.first_sale then ((year(month_end) * 4 + quarter(month_end))
      - (year(f.first_sale) * 4 + quarter(f.first_sale)) + 1)::int end age_quarters
  from r left join f on r.parent_clean is not distinct from f.parent_clean
  where cur <> 0 or prior <> 0)
"""

ARR_RETENTION_SQL = f"with {_RETENTION_SQL} select * from ret"

RETENTION_PRIOR_CONSERVATION_SQL = f"""
with {_RETENTION_SQL},
t as (select section, period_end, sum(prior_arr) prior_total, sum(cur_arr) cur_total
      from ret group by all),
stp as (select * from (values ('Month', 1), ('Month YoY', 12), ('Quarter', 3), ('Quarter YoY', 12))
        v(section, step))
select t.section, t.period_end, t.prior_total, coalesce(e.cur_total, 0.0) earlier_cur_total,
  abs(t.prior_total - coalesce(e.cur_total, 0.0))
    <= 1e-6 * greatest(abs(t.prior_total), abs(coalesce(e.cur_total, 0.0))) holds
from t join stp on stp.section = t.section
left join t e on e.section = t.section
  and e.period_end = last_day(t.period_end - to_months(stp.step))
"""

ARR_METRICS_FEED_SQL = f"""
with {_RETENTION_SQL}
select period_end, parent_clean, product, sum(cur_arr) acv, sum(prior_arr) acv_prior
from ret where section = 'Quarter YoY'
  and period_end between date_trunc('year', DATE '{DEFAULT_AS_OF.isoformat()}') - interval 36 month
  and last_day(date_trunc('quarter', DATE '{DEFAULT_AS_OF.isoformat()}') + interval 2 month)
group by all
"""
