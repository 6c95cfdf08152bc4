"""Direct or Ecomm channel of a line, decided by an ordered list of rules.

The rules are rows of a table, so that the people who own them can change them without a
release.  A rule applies when all conditions it states hold.  The list becomes one ``case``
expression: each line is matched in the pass that reads it, without a join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from recurra.functions.columns import ColumnOrName, col, first_match

# What a rule may ask of a line, value by value.
EXACT_CONDITIONS = ("product", "datasource", "customercategory", "type", "direct_ecomm_flag")
DEFAULT_CHANNEL = "Ecomm"
# A longer list is no longer something people keep by hand, nor an expression.
MOST_RULES = 1000


def ordered_rules(table: DataFrame, fact: str) -> list[Row]:
    """The rules of one fact in the order in which they are tried."""
    rules = table.where(F.col("fact") == fact).orderBy("rule_id").limit(MOST_RULES + 1).collect()
    if len(rules) > MOST_RULES:
        raise ValueError(f"more than {MOST_RULES} channel rules for {fact}")
    return rules


def applies(rule: Row, line: Mapping[str, ColumnOrName]) -> Column:
    """True when a line meets all conditions of a rule; a value it lacks meets none.

    ``line`` maps the names in ``EXACT_CONDITIONS``, ``date``, ``name`` and ``external_id``
    to the line's columns.  Only the external id may be asked to be missing.
    """
    value = {name: col(c) for name, c in line.items()}
    nothing = F.lit(None).cast("string")
    conditions = [value.get(name, nothing) == rule[name] for name in EXACT_CONDITIONS if rule[name] is not None]
    if rule.last_date is not None:
        conditions.append(value["date"] <= F.lit(rule.last_date))
    if rule.name_part is not None:
        conditions.append(F.contains(F.lower(value.get("name", nothing)), F.lit(rule.name_part.lower())))
    if rule.external_blank is not None:
        blank = F.coalesce(value.get("external_id", nothing), F.lit("")) == ""
        conditions.append(blank if rule.external_blank else ~blank)
    return reduce(Column.__and__, conditions, F.lit(True))


def channel_decision(rules: Sequence[Row], line: Mapping[str, ColumnOrName]) -> Column:
    """Struct of base_channel, the rule_id that decided it (null for the default) and channel.

    The first applying rule of step 1 gives the base channel.  The first one of step 2 may
    correct lines that came out as the default.
    """
    def first(step: int) -> Column:
        found = [(applies(r, line), F.struct(F.lit(r.rule_id).cast("long").alias("rule_id"), F.lit(r.channel).alias("channel")))
                 for r in rules if r.step == step]
        return first_match(found) if found else F.lit(None).cast("struct<rule_id:long,channel:string>")

    decided = first(1)
    base = F.coalesce(decided["channel"], F.lit(DEFAULT_CHANNEL))
    corrected = F.when(base == DEFAULT_CHANNEL, first(2)["channel"])
    return F.struct(base.alias("base_channel"), decided["rule_id"].alias("rule_id"),
                    F.coalesce(corrected, base).alias("channel"))
