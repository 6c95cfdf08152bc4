"""Channel of every billing and ARR line under the rules of the ``channel_rules`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from recurra.operators import contracts as C
from recurra.operators.channels import channel_decision, ordered_rules
from recurra.plans.lines import CURRENT_LEDGER_SQL, current_ledger, type_staging
from recurra.sources.tables import load_table

# Columns of ledger lines and of acquired-company lines that rules ask for.
LEDGER_ATTRIBUTES = {"product": "product_rollup", "customercategory": "customercategory", "type": "type",
                     "name": "name", "external_id": "transexternalid", "date": "date"}
ACQUIRED_ATTRIBUTES = {"product": "product", "datasource": "datasource", "direct_ecomm_flag": "direct_ecomm_flag",
                       "external_id": "externalid", "date": "date"}
# Acquired-company streams that are not recurring revenue.
NON_RECURRING_STREAMS = ("Professional Services", "Perpetual License")


def channel_rules(spark: SparkSession, root: str, fact: str) -> list[Row]:
    """The ordered rules of ``billing`` or ``arr`` lines."""
    return ordered_rules(load_table(spark, root, "channel_rules"), fact)


def recurring_acquired(lines: DataFrame) -> DataFrame:
    """Acquired-company lines that count toward ARR."""
    listed = F.upper("stream").isin(*[s.upper() for s in NON_RECURRING_STREAMS])
    return lines.where(~F.coalesce(listed, F.lit(False)))


def channel_rule_lists(spark: SparkSession, root: str) -> DataFrame:
    """Channel of each line of both facts, and the rule that decided it.

    A ledger line counts for billing and, if it recurs, for ARR as well; both channels come
    from one read of the ledger.
    """
    billing, arr = channel_rules(spark, root, "billing"), channel_rules(spark, root, "arr")

    def decided(fact: str, rules: list[Row], attributes: dict[str, str]):
        return F.struct(F.lit(fact).alias("fact"), channel_decision(rules, attributes).alias("decision"))

    ledger = type_staging(current_ledger(spark, root))
    recurs = C.is_recurring(F.col("itemcategory1"), F.col("item"), F.col("product"), F.col("date"))
    ledger = ledger.select(
        F.concat_ws("|", "feed", "transaction_id", "lineid").alias("line_key"),
        F.inline(F.array_compact(F.array(decided("billing", billing, LEDGER_ATTRIBUTES),
                                         F.when(recurs, decided("arr", arr, LEDGER_ATTRIBUTES))))))
    acquired = recurring_acquired(load_table(spark, root, "proforma_lines")).select(
        F.concat(F.lit("P|"), F.col("row_id").cast("string")).alias("line_key"), F.lit("arr").alias("fact"),
        channel_decision(arr, ACQUIRED_ATTRIBUTES).alias("decision"))
    return ledger.union(acquired).select("fact", "line_key", "decision.rule_id", "decision.base_channel", "decision.channel")


# -- reference SQL: every line against every rule ---------------------------------------------

# Reads lines (n, fact, line_key and the attributes) and gives decided (n, rule_id, base_channel, channel).
DECIDED_SQL = """
matched as (
  select n, step, rule_id, r.channel from lines l join channel_rules r on r.fact = l.fact
    and (r.product is null or r.product = l.product)
    and (r.datasource is null or r.datasource = l.datasource)
    and (r.customercategory is null or r.customercategory = l.customercategory)
    and (r.type is null or r.type = l.type)
    and (r.direct_ecomm_flag is null or r.direct_ecomm_flag = l.direct_ecomm_flag)
    and (r.last_date is null or l.date <= r.last_date)
    and (r.name_part is null or contains(lower(l.name), lower(r.name_part)))
    and (r.external_blank is null or r.external_blank = (coalesce(l.external_id, '') = ''))),
firsts as (
  select n, min(rule_id) filter (step = 1) rule_id, arg_min(channel, rule_id) filter (step = 1) base,
    arg_min(channel, rule_id) filter (step = 2) correction from matched group by n),
decided as (
  select l.n, rule_id, coalesce(base, 'Ecomm') base_channel,
    case when coalesce(base, 'Ecomm') = 'Ecomm' then coalesce(correction, 'Ecomm') else base end channel
  from lines l left join firsts using (n))
"""

CHANNEL_RULE_LISTS_SQL = f"""
with ledger as ({CURRENT_LEDGER_SQL}),
both_facts as (
  select 'billing' fact, feed || '|' || transaction_id || '|' || lineid line_key, product_rollup product,
    null datasource, customercategory, type, null direct_ecomm_flag, name, transexternalid external_id,
    cast(date as date) date from ledger
  union all
  select 'arr', feed || '|' || transaction_id || '|' || lineid, product_rollup, null, customercategory, type, null,
    name, transexternalid, cast(date as date) from ledger where itemcategory1 is not null and item is not null
    and upper(itemcategory1) not in ('PROFESSIONAL SERVICES', 'PERPETUAL LICENSE', 'TRAINING')
  union all
  select 'arr', 'P|' || row_id, product, datasource, null, null, direct_ecomm_flag, null, externalid, date
  from proforma_lines where coalesce(upper(stream), '') not in ('PROFESSIONAL SERVICES', 'PERPETUAL LICENSE')),
lines as (select row_number() over () n, * from both_facts),
{DECIDED_SQL}
select fact, line_key, rule_id, base_channel, channel from lines join decided using (n)
"""
