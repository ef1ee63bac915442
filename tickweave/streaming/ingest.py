"""Incremental tick landing from the feed, resumable from its checkpoints.

The batch job ``plans.ingest.tick_ingest`` rebuilds whole trade dates; this
job appends each micro-batch of newly landed files instead.  The per-batch
router keeps the first-received valid copy of a tick id, also across batches, and the file sink's checkpoint makes a restart after a stop append
nothing twice.  Invalid rows go to a quarantine table with their reason.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.plans.ingest import TICK_COLUMNS, tick_projection, tick_reason
from tickweave.streaming.bars import BarJob
from tickweave.sources.paths import exists
from tickweave.streaming.feed import BatchTable, new_run, run_available, tick_feed
from tickweave.streaming.subscriptions import is_summary

QUARANTINE_COLUMNS = ["tick_id", "ticker", "event_time", "receive_time", "type", "value", "size",
                      "condition_codes", "broker_code", "reason"]


def valid_ticks(clean: DataFrame) -> DataFrame:
    """Valid rows of the router's stream, replays removed, in the clean table's columns."""
    return tick_projection(clean.filter(tick_reason().isNull())).withColumn("trade_date", F.to_date("event_time")).select(*TICK_COLUMNS)


def quarantined(feed: DataFrame) -> DataFrame:
    """Invalid non-summary rows with their reason."""
    bad = feed.filter(~F.coalesce(is_summary(), F.lit(False)) & tick_reason().isNotNull())
    return tick_projection(bad).withColumn("reason", tick_reason()).select(*QUARANTINE_COLUMNS)


class QuarantineWriter:
    """foreachBatch handler: invalid rows whose tick id has no landed valid copy, one folder per batch.

    A valid copy that lands after the batch of its invalid copy leaves that
    quarantine row in place; readers can anti-join the table to drop it.
    """

    def __init__(self, out: str, ticks_path: str):
        self.table = BatchTable(os.path.join(out, "quarantine"))
        self.ticks_path = ticks_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(["tick_id", "receive_time"])
        earlier = [self.table.part(b) for b in self.table.batches() if b < batch_id]
        if earlier:
            rows = rows.join(spark.read.parquet(*earlier).select("tick_id", "receive_time"), ["tick_id", "receive_time"], "left_anti").select(*batch.columns)
        if exists(self.ticks_path):
            landed = spark.read.parquet(self.ticks_path).select("tick_id")
            rows = rows.join(landed, "tick_id", "left_anti").select(*batch.columns)
        self.table.write(rows, batch_id)


def stream_tick_ingest(spark: SparkSession, base: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Append newly landed ticks to a clean table partitioned by trade_date; return the table."""
    out = out_dir or new_run(spark, "stream_tick_ingest")
    job = BarJob(spark, base, out, delay_minutes=None, max_files_per_trigger=max_files_per_trigger,
                 copy_class=tick_reason().isNull())
    job.route()
    table = os.path.join(out, "ticks")
    run_available(valid_ticks(job.clean_stream()).writeStream.format("parquet")
                  .partitionBy("trade_date").option("path", table)
                  .option("checkpointLocation", os.path.join(out, "chk", "ticks")), "tick_ingest")
    feed = tick_feed(spark, base, max_files_per_trigger)
    run_available(quarantined(feed).writeStream.foreachBatch(QuarantineWriter(out, table))
                  .option("checkpointLocation", os.path.join(out, "chk", "quarantine")), "tick_quarantine")
    return spark.read.parquet(table).select(*TICK_COLUMNS)


def ingest_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine table written by ``stream_tick_ingest`` under ``out_dir``."""
    return (spark.read.option("basePath", os.path.join(out_dir, "quarantine"))
            .parquet(os.path.join(out_dir, "quarantine", "batch=*")).select(*QUARANTINE_COLUMNS))


def stream_late_rows(spark: SparkSession, base: str, delay_minutes: int = 10, out_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Route the feed in receive order and return the side table of late rows."""
    job = BarJob(spark, base, out_dir or new_run(spark, "stream_late_rows"), delay_minutes,
                 max_files_per_trigger=max_files_per_trigger)
    job.route()
    return job.late_rows()
