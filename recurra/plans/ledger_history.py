"""How ledger lines changed from load to load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.operators.enrich import sized_broadcast
from recurra.operators.timeseries import shuffle_partitions
from recurra.sources.tables import load_table

LINE = ["feed", "transaction_id", "lineid"]


def line_versions(ledger: DataFrame, daily: tuple[str, ...] = ("history",)) -> DataFrame:
    """Every version of each ledger line, with the time from which and until which it was current.

    A load is all rows of one stamp, or for the feeds in ``daily`` all rows of one day, known by
    the day's last stamp.  A version is a run of successive loads that hold the line equally
    often and with the same amount.  Lines are shuffled once, on their own key; the list of
    loads is the only thing joined to them.
    """
    stamp = F.col("ver_date")
    load = F.when(F.col("feed").isin(*daily), F.to_date(stamp).cast("timestamp_ntz")).otherwise(stamp)
    rows = ledger.select(*LINE, F.col("amount_usd").cast("decimal(20,2)").alias("amount"), stamp, load.alias("load"))

    by_feed = Window.partitionBy("feed").orderBy("load")
    loads = rows.groupBy("feed", "load").agg(F.max("ver_date").alias("loaded_at"))
    loads = loads.select("feed", "load", "loaded_at", F.row_number().over(by_feed).alias("n"), F.lead("loaded_at").over(by_feed).alias("replaced_at"))

    states = (rows.join(sized_broadcast(loads), ["feed", "load"]).repartition(shuffle_partitions(ledger), *LINE).groupBy(*LINE, "n", "loaded_at", "replaced_at")
              .agg(F.count(F.lit(1)).alias("copies"), F.sum("amount").cast("decimal(38,2)").alias("amount_usd")))
    by_line = Window.partitionBy(*LINE).orderBy("n")
    before = F.lag(F.struct("n", "copies", "amount_usd")).over(by_line)
    change = (F.when(before.isNull(), "New").when(before["n"] < F.col("n") - 1, "Returned")
              .when((before["copies"] != F.col("copies")) | (before["amount_usd"] != F.col("amount_usd")), "Changed"))
    runs = states.withColumn("change", change).withColumn("run", F.count("change").over(by_line))
    versions = runs.groupBy(*LINE, "run").agg(
        F.min("loaded_at").alias("valid_from"), F.max_by("replaced_at", "n").alias("valid_to"), F.max("change").alias("change"),
        F.max("copies").alias("copies"), F.max("amount_usd").alias("amount_usd"))
    return versions.drop("run")


def ledger_line_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each ledger line across all loads, so that changed past figures can be explained."""
    return line_versions(load_table(spark, root, "ledger_lines"))


# -- reference SQL: each line against every load of its feed ----------------------------------

LEDGER_LINE_HISTORY_SQL = """
with r as (select *, case when feed = 'history' then date_trunc('day', ver_date) else ver_date end load from ledger_lines),
loads as (select feed, load, max(ver_date) t, row_number() over (partition by feed order by load) n from r group by 1, 2),
states as (
  select k.feed, k.transaction_id, k.lineid, l.n, l.t, count(r.feed) copies, coalesce(sum(r.amount_usd::decimal(20,2)), 0)::decimal(38,2) amount_usd
  from (select distinct feed, transaction_id, lineid from r) k join loads l using (feed)
  left join r on r.feed = k.feed and r.transaction_id = k.transaction_id and r.lineid = k.lineid and r.load = l.load group by 1, 2, 3, 4, 5),
w as (select *, lag(copies) over v c, lag(amount_usd) over v a, max(copies) over (v rows between unbounded preceding and 1 preceding) seen
      from states window v as (partition by feed, transaction_id, lineid order by n)),
edges as (select * from w where c is null or c <> copies or a <> amount_usd),
ended as (select *, lead(t) over (partition by feed, transaction_id, lineid order by n) valid_to from edges)
select feed, transaction_id, lineid, t valid_from, valid_to,
  case when coalesce(seen, 0) = 0 then 'New' when c = 0 then 'Returned' else 'Changed' end change, copies, amount_usd
from ended where copies > 0
"""
