"""The keyed metrics fact over CRM bookings: record keys, seed, merge cycles and reads.

The booking feed is hashed into a ``record_id`` (its dimensions) and a
``row_hash`` (dimensions plus measures), aggregated to one row per record and
merged into the fact with one full outer join per cycle (see
``recurra.operators.merge``).  Each cycle writes a new version of the fact under
the shared work folder and reads it back, so later stages start from files.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.config import (DEFAULT_AS_OF, DEFAULT_GRACE, DEFAULT_RUN_TS, PREVIOUS_AS_OF,
                            PREVIOUS_RUN_TS, new_run_dir)
from recurra.operators import merge as M
from recurra.operators.feeds import crm_feed, period_flags
from recurra.sources.sinks import write_clustered, write_job_table
from recurra.sources.tables import load_table

# Dimensions of a booking record, in digest order.
RECORD_DIMS = ["source", "report_month", "close_date", "product_group", "type",
               "order_type_final", "pf_hold_flag"]
# Measures that enter the content hash, in digest order.
RECORD_MEASURES = ["amount_usd", "acv", "my", "pf_hold_amount"]
# Period flags move with the calendar, not with the data: kept out of both digests.
VOLATILE = ["in_month_flag", "in_quarter_flag", "in_current_year_flag", "in_prev_quarter_flag"]
FACT_COLUMNS = ["record_id", "row_hash", "amount_usd", "is_deleted", "last_updated_at"]
SUM_TYPE = "decimal(38,2)"


def crm_bookings_feed(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF
                      ) -> DataFrame:
    """Direct CRM bookings closed by the reporting date, held ones as their own source."""
    return crm_feed(load_table(spark, root, "crm_bookings"), as_of)


def with_record_keys(feed: DataFrame) -> DataFrame:
    return feed.withColumns({
        "record_id": M.record_digest(RECORD_DIMS),
        "row_hash": M.content_digest(RECORD_DIMS, RECORD_MEASURES),
    })


def metric_record_keys(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF
                       ) -> DataFrame:
    """Record key and content hash of every booking-feed row."""
    return with_record_keys(crm_bookings_feed(spark, root, as_of)).select(
        "booking_id", "record_id", "row_hash", "amount_usd")


def metric_record_collisions(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF
                             ) -> DataFrame:
    """Record texts that repeat in the feed, with occurrences and their exact amount."""
    feed = crm_bookings_feed(spark, root, as_of).withColumn("key_text", M.record_text(RECORD_DIMS))
    return (feed.groupBy("key_text")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.sum("amount_usd").cast(SUM_TYPE).alias("amount_usd"))
            .where("occurrences > 1"))


def anchor_period_flags(spark: SparkSession, root: str, anchor: dt.date = DEFAULT_AS_OF
                        ) -> DataFrame:
    """Each booking's close date flagged against the anchor's month, quarter and year."""
    feed = crm_bookings_feed(spark, root, anchor)
    return feed.select("booking_id", "close_date",
                       *[c.alias(n) for n, c in period_flags("close_date", anchor).items()])


def metrics_source(feed: DataFrame, anchor: dt.date) -> DataFrame:
    """Feed rows summed to one row per record key, hashed from the sums.

    A repeated record is resolved by adding its measures (a partial/final hash
    aggregate on the key), never by dropping rows.
    """
    keyed = feed.withColumn("record_id", M.record_digest(RECORD_DIMS))
    agg = keyed.groupBy("record_id").agg(
        *[F.max(d).alias(d) for d in RECORD_DIMS],
        *[F.sum(m).cast(SUM_TYPE).alias(m) for m in RECORD_MEASURES])
    agg = agg.withColumn("row_hash", M.content_digest(RECORD_DIMS, RECORD_MEASURES))
    flags = period_flags("close_date", anchor)
    return agg.select("record_id", "row_hash", *RECORD_DIMS, *RECORD_MEASURES,
                      *[c.alias(n) for n, c in flags.items()])


def booking_source(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    return metrics_source(crm_bookings_feed(spark, root, as_of), as_of)


def fact_path(spark: SparkSession, name: str = "metrics_fact") -> str:
    return os.path.join(new_run_dir(spark, name), name)


def write_fact(df: DataFrame, path: str) -> DataFrame:
    """Write one fact version clustered by update time and read it back."""
    return write_clustered(df, path, [M.STAMP, M.KEY])


def seed(spark: SparkSession, source: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return write_fact(M.seed_fact(source, run_ts), fact_path(spark))


def refresh(spark: SparkSession, target: DataFrame, source: DataFrame, run_ts: dt.datetime
            ) -> DataFrame:
    """One cycle: reject repeated source keys, merge, write a new version, read it back.

    How many keys took each action is written as job table ``metrics_merge_counts``.
    """
    M.require_unique_key(source)
    merged = M.merge_snapshot(target, source, run_ts, volatile=VOLATILE)
    fact = write_fact(merged, fact_path(spark))
    write_job_table(spark, M.action_counts(fact), "metrics_merge_counts")
    return fact


def seed_metrics_fact(spark: SparkSession, root: str, as_of: dt.date = PREVIOUS_AS_OF,
                      run_ts: dt.datetime = PREVIOUS_RUN_TS) -> DataFrame:
    """First load of the keyed metrics fact."""
    return seed(spark, booking_source(spark, root, as_of), run_ts).select(*FACT_COLUMNS)


def refreshed_fact(spark: SparkSession, root: str, as_of1: dt.date = PREVIOUS_AS_OF,
                   run_ts1: dt.datetime = PREVIOUS_RUN_TS, as_of2: dt.date = DEFAULT_AS_OF,
                   run_ts2: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The fact after seeding at ``as_of1`` and merging the ``as_of2`` source."""
    target = seed(spark, booking_source(spark, root, as_of1), run_ts1)
    return refresh(spark, target, booking_source(spark, root, as_of2), run_ts2)


def refresh_metrics_fact(spark: SparkSession, root: str, **kw) -> DataFrame:
    """One incremental cycle of the metrics fact; the whole new version."""
    return refreshed_fact(spark, root, **kw).select(*FACT_COLUMNS)


def merge_action_counts(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Keys inserted, replaced, refreshed, revived, deleted and kept by one cycle."""
    return M.action_counts(refreshed_fact(spark, root, **kw))


def purge_metric_tombstones(spark: SparkSession, root: str,
                            run_ts: dt.datetime = DEFAULT_RUN_TS + dt.timedelta(hours=2),
                            grace: dt.timedelta = DEFAULT_GRACE) -> DataFrame:
    """The refreshed fact rewritten without tombstones older than the grace period."""
    purged = M.purge_tombstones(refreshed_fact(spark, root), run_ts, grace)
    return write_fact(purged, fact_path(spark)).select("record_id", "is_deleted",
                                                       "last_updated_at")


def metric_changes_since(spark: SparkSession, root: str,
                         watermark: dt.datetime = PREVIOUS_RUN_TS) -> DataFrame:
    """Rows a consumer that last read at ``watermark`` must pick up."""
    return M.changes_since(refreshed_fact(spark, root), watermark).select(
        "record_id", "row_hash", "is_deleted", "last_updated_at")


def write_metrics_by_update_time(spark: SparkSession, root: str) -> DataFrame:
    """The refreshed fact laid out by update time, read back from its files."""
    fact = refreshed_fact(spark, root)
    path = fact_path(spark, "metrics_fact_by_update_time")
    return write_clustered(fact, path, [M.STAMP, M.KEY]).select("record_id", "last_updated_at")


def acceptance_checks(spark: SparkSession, previous: DataFrame, base: DataFrame,
                      changed: DataFrame, removed: DataFrame,
                      run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The six acceptance checks of the incremental fact over four merge sources.

    ``previous`` seeds the fact and ``base`` is merged into it; ``changed`` is
    ``base`` with some measures altered and ``removed`` is ``changed`` without
    some keys.  Every check is a distributed aggregate; only booleans reach the
    driver.
    """
    step = dt.timedelta(minutes=30)
    t0 = seed(spark, previous, run_ts - step)
    t1 = refresh(spark, t0, base, run_ts)
    unique_key = M.duplicate_keys(t1).isEmpty()
    live = t1.where(~F.col(M.DELETED)).select("record_id", "row_hash", "amount_usd")
    fresh = seed(spark, base, run_ts).select("record_id", "row_hash", "amount_usd")
    parity = live.exceptAll(fresh).isEmpty() and fresh.exceptAll(live).isEmpty()

    t2 = refresh(spark, t1, base, run_ts + step)
    noop = M.stamp_moves(t1, t2).isEmpty()

    t3 = refresh(spark, t2, changed, run_ts + 2 * step)
    want = (base.select("record_id", F.col("row_hash").alias("_h"))
            .join(changed.select("record_id", "row_hash"), "record_id")
            .where(F.col("_h") != F.col("row_hash")).select("record_id"))
    got = M.stamp_moves(t2, t3)
    change = (not want.isEmpty()) and want.exceptAll(got).isEmpty() and got.exceptAll(want).isEmpty()

    t4 = refresh(spark, t3, removed, run_ts + 3 * step)
    gone = changed.select("record_id").exceptAll(removed.select("record_id"))
    tomb = t4.where(F.col(M.DELETED)).select("record_id")
    delete = (not gone.isEmpty()) and gone.exceptAll(tomb).isEmpty()

    t5 = refresh(spark, t4, changed, run_ts + 4 * step)
    back = t5.where(~F.col(M.DELETED)).select("record_id")
    reappear = gone.exceptAll(back).isEmpty()

    results = [("unique_key", unique_key), ("rebuild_parity", parity), ("noop_rerun", noop),
               ("change", change), ("delete", delete), ("reappear", reappear)]
    return spark.createDataFrame(results, "check string, passed boolean")


# -- reference SQL ------------------------------------------------------------------------

_AS_OF = f"DATE '{DEFAULT_AS_OF.isoformat()}'"
_PREV = f"DATE '{PREVIOUS_AS_OF.isoformat()}'"


def _feed_sql(as_of: str) -> str:
    return f"""
select booking_id, case when pf_hold_flag = 1 then 'CRM Hold' else 'CRM' end source,
  report_month, close_date, product_group, type, order_type_final, amount_usd, acv,
  my_amount my, pf_hold_flag, case when pf_hold_flag = 1 then pf_hold_amount end pf_hold_amount
from crm_bookings
where close_date <= {as_of} and route = 'Direct' and pf_hold_flag is not null"""


_TEXT = ("coalesce(source, '') || '||' || coalesce(strftime(report_month, '%Y-%m-%d'), '') "
         "|| '||' || coalesce(strftime(close_date, '%Y-%m-%d'), '') || '||' || "
         "coalesce(product_group, '') || '||' || coalesce(type, '') || '||' || "
         "coalesce(order_type_final, '') || '||' || coalesce(pf_hold_flag::varchar, '')")
_MEASURES = ("coalesce(amount_usd::varchar, '') || '||' || coalesce(acv::varchar, '') || '||' || "
             "coalesce(my::varchar, '') || '||' || coalesce(pf_hold_amount::varchar, '')")

CRM_BOOKINGS_FEED_SQL = _feed_sql(_AS_OF)

METRIC_RECORD_KEYS_SQL = f"""
select booking_id, md5({_TEXT}) record_id, md5({_TEXT} || '||' || {_MEASURES}) row_hash, amount_usd
from ({_feed_sql(_AS_OF)})
"""

METRIC_RECORD_COLLISIONS_SQL = f"""
select {_TEXT} key_text, count(*) occurrences, sum(amount_usd)::decimal(38,2) amount_usd
from ({_feed_sql(_AS_OF)}) group by 1 having count(*) > 1
"""

ANCHOR_PERIOD_FLAGS_SQL = f"""
select booking_id, close_date,
  coalesce(date_trunc('month', close_date) = date_trunc('month', {_AS_OF}), false) in_month_flag,
  coalesce(date_trunc('quarter', close_date) = date_trunc('quarter', {_AS_OF}), false)
    in_quarter_flag,
  coalesce(year(close_date) = year({_AS_OF}), false) in_current_year_flag,
  coalesce(date_trunc('quarter', close_date) = date_trunc('quarter', {_AS_OF}) - interval 3 month,
           false) in_prev_quarter_flag
from ({_feed_sql(_AS_OF)})
"""


def _source_sql(as_of: str) -> str:
    return f"""
select record_id, md5(t || '||' || {_MEASURES}) row_hash, amount_usd from (
  select md5({_TEXT}) record_id, {_TEXT} t, sum(amount_usd)::decimal(38,2) amount_usd,
    sum(acv)::decimal(38,2) acv, sum(my)::decimal(38,2) my,
    sum(pf_hold_amount)::decimal(38,2) pf_hold_amount
  from ({_feed_sql(as_of)}) group by all)"""


_TS1 = f"TIMESTAMP '{PREVIOUS_RUN_TS.isoformat(sep=' ')}'"
_TS2 = f"TIMESTAMP '{DEFAULT_RUN_TS.isoformat(sep=' ')}'"

SEED_METRICS_FACT_SQL = f"""
select record_id, row_hash, amount_usd, false is_deleted, {_TS1} last_updated_at
from ({_source_sql(_PREV)})
"""

_MERGED_SQL = f"""
t as ({SEED_METRICS_FACT_SQL}), s as ({_source_sql(_AS_OF)}),
j as (
  select coalesce(s.record_id, t.record_id) record_id,
    case when t.record_id is null then 'inserted'
         when s.record_id is not null and t.row_hash <> s.row_hash then 'replaced'
         when s.record_id is not null and not t.is_deleted then 'refreshed'
         when s.record_id is not null then 'revived'
         when not t.is_deleted then 'deleted' else 'kept' end action,
    t.row_hash t_hash, s.row_hash s_hash, t.amount_usd t_amt, s.amount_usd s_amt,
    t.last_updated_at t_ts
  from t full join s on t.record_id = s.record_id),
m as (
  select record_id,
    case when action in ('inserted', 'replaced') then s_hash else t_hash end row_hash,
    case when action in ('inserted', 'replaced') then s_amt else t_amt end amount_usd,
    action in ('deleted', 'kept') is_deleted,
    case when action in ('inserted', 'replaced', 'deleted') then {_TS2} else t_ts end
      last_updated_at,
    action
  from j)
"""

REFRESH_METRICS_FACT_SQL = f"""
with {_MERGED_SQL}
select record_id, row_hash, amount_usd, is_deleted, last_updated_at from m
"""

MERGE_ACTION_COUNTS_SQL = f"""
with {_MERGED_SQL},
a as (select * from (values ('inserted'), ('replaced'), ('refreshed'), ('revived'), ('deleted'),
                            ('kept')) v(action))
select a.action, count(m.record_id) count from a left join m on m.action = a.action group by a.action
"""

_PURGE_TS = f"TIMESTAMP '{(DEFAULT_RUN_TS + dt.timedelta(hours=2) - DEFAULT_GRACE).isoformat(sep=' ')}'"

PURGE_METRIC_TOMBSTONES_SQL = f"""
with {_MERGED_SQL}
select record_id, is_deleted, last_updated_at from m
where not is_deleted or last_updated_at >= {_PURGE_TS}
"""

METRIC_CHANGES_SINCE_SQL = f"""
with {_MERGED_SQL}
select record_id, row_hash, is_deleted, last_updated_at from m where last_updated_at > {_TS1}
"""

WRITE_METRICS_BY_UPDATE_TIME_SQL = f"""
with {_MERGED_SQL}
select record_id, last_updated_at from m
"""
