"""Streaming feed totals: redelivered events dropped, late events folded into their period.

Events are read with Structured Streaming from a folder of files, deduplicated
on their event id with Spark's stateful ``dropDuplicates`` (state kept per id in
the checkpoint, so a restart still recognises ids seen before), shaped by the
batch feed's own projection and summed per period.  The aggregate runs in
complete mode: its size is bounded by periods x products x 2, not by events.
Each micro-batch writes the whole aggregate as a new version folder, so a
replayed batch rewrites the same version and readers never see a half-written
one.

The deduplication state holds one entry per event id, hash-partitioned over the
shuffle partitions.  No watermark bounds it: a watermark would drop events that
arrive late and forget ids before a late redelivery.  On a cluster, run these
streams with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so the state lives on local
disk and in the checkpoint rather than on the executor heap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recurra.operators import feeds as FD
from recurra.sources.tables import SCHEMAS
from recurra.streaming.versions import latest_version, version_path


def _versioned_sink(out_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(version_path(out_dir, batch_id))
    return write


def run_totals(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
               ) -> StreamingQuery:
    """Start the aggregate ``stream`` writing versions to ``out_dir``."""
    w = (stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(_versioned_sink(out_dir)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_events(spark: SparkSession, path: str, table: str, max_files: int | None = None
                ) -> DataFrame:
    r = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


def card_day_totals(events: DataFrame) -> DataFrame:
    """Distinct card payments split by product share and summed per day of ``created_utc``."""
    rows = FD.card_rows(events.dropDuplicates(["balance_transaction_id"]))
    return (rows.groupBy(F.to_date("created_utc").alias("day"), "product", "license_renewal")
            .agg(F.sum("amount_usd").alias("amount_usd")))


def marketplace_month_totals(events: DataFrame) -> DataFrame:
    """Distinct marketplace sales as License and Renewal rows summed per sale month."""
    rows = FD.marketplace_rows(events.dropDuplicates(["transaction_id"]))
    return (rows.groupBy(F.trunc("sale_date", "month").alias("month"), "product",
                         "license_renewal")
            .agg(F.sum("amount_usd").cast("decimal(38,2)").alias("amount_usd"),
                 F.sum("acv").alias("acv")))


def stream_card_totals(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """Run the card-payment stream to the end of its input and return the totals."""
    q = run_totals(card_day_totals(read_events(spark, source, "card_payments", max_files)),
                   out_dir, checkpoint)
    q.awaitTermination()
    return latest_version(spark, out_dir)


def stream_marketplace_totals(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                              max_files: int | None = None) -> DataFrame:
    """Run the marketplace stream to the end of its input and return the totals."""
    q = run_totals(marketplace_month_totals(
        read_events(spark, source, "marketplace_sales", max_files)), out_dir, checkpoint)
    q.awaitTermination()
    return latest_version(spark, out_dir)
