"""Streaming jobs over a folder of tables, one function per job.

Each job runs its stream to the end of the available input (``availableNow``)
with its checkpoint and output under a fresh folder in the shared work folder,
then returns the resulting table.  Restarting a job with the same folders
resumes from its checkpoint instead of reprocessing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from recurra.config import new_run_dir
from recurra.sources.tables import table_path
from recurra.streaming import totals


def event_source(root: str, table: str) -> str:
    """Stream source for a table: its folder of files, or the single file it is."""
    return table_path(root, table) + "*"


def stream_card_payments_feed(spark: SparkSession, root: str) -> DataFrame:
    """Distinct card payments folded into per-day license and renewal totals."""
    run = new_run_dir(spark, "stream_card_payments_feed")
    return totals.stream_card_totals(spark, event_source(root, "card_payments"),
                                     os.path.join(run, "out"), os.path.join(run, "checkpoint"))


def stream_marketplace_feed(spark: SparkSession, root: str) -> DataFrame:
    """Distinct marketplace sales kept as monthly license and renewal totals."""
    run = new_run_dir(spark, "stream_marketplace_feed")
    return totals.stream_marketplace_totals(spark, event_source(root, "marketplace_sales"),
                                            os.path.join(run, "out"),
                                            os.path.join(run, "checkpoint"))


STREAM_CARD_PAYMENTS_FEED_SQL = """
with c as (select distinct * from card_payments),
r as (select * from (values ('Quill API Hub', 0.6), ('Tamarack Cloud Test', 0.5),
        ('Vellum Docs', 0.7), ('Harbor Registry', 0.4), ('Kelp Perf', 0.55)) v(product, share)),
p as (
  select created_utc::date "day", c.product,
    case when c.product = 'Kelp Perf' and reporting_category in ('fee', 'dispute') then 0.0
         when c.product = 'Vellum Docs' then net::double else gross::double end amt,
    r.share::double share
  from c join r on r.product = c.product),
u as (select "day", product, 'License' license_renewal, amt * share amount_usd from p
      union all select "day", product, 'Renewal', amt * (1.0 - share) from p)
select "day", product, license_renewal, sum(amount_usd) amount_usd from u
where amount_usd is not null and amount_usd <> 0 group by all
"""

STREAM_MARKETPLACE_FEED_SQL = """
with s as (select distinct * from marketplace_sales),
u as (select sale_date, product, contract_length, 'License' license_renewal,
        license_billings amount_usd from s
      union all select sale_date, product, contract_length, 'Renewal', renewal_billings from s)
select date_trunc('month', sale_date)::date "month", product, license_renewal,
  sum(amount_usd)::decimal(38,2) amount_usd,
  sum(case when contract_length is null or contract_length < 370 then amount_usd::double
           else amount_usd::double / contract_length * 365.0 end) acv
from u where amount_usd is not null and amount_usd <> 0 group by all
"""
