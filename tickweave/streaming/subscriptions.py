"""Subscription-style stream jobs over the tick feed.

Every job reads the tick landing folder as a file stream and runs to the end
of the data available now (``availableNow``), so the same code serves a live
feed and a replay.  Per-trigger work happens either in Spark's own stateful
operators or in a ``foreachBatch``
handler that writes each micro-batch once to a ``BatchTable``; a restart over
the same checkpoint finds the batch written and skips it.  Current views
(running VWAP, topic states, the order book) are aggregates over those
per-batch partial tables, so no state ever passes through the driver and a
hot ticker is pre-aggregated inside each task before any shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.functions.text import decimal_text
from tickweave.operators.asof import asof_latest
from tickweave.operators.joins import broadcast_if_small
from tickweave.operators.bars import in_time_window
from tickweave.plans.ingest import master_table
from tickweave.plans.refdata import nav_relationships, shared_targets, usable_funds
from tickweave.sources import SCHEMAS
from tickweave.streaming.bars import BarJob
from tickweave.streaming.feed import BatchTable, PartialWriter, latest_per_key, new_run, run_available, tick_feed

TICK_COLUMNS = SCHEMAS["ticks"].fieldNames()


def _typ() -> Column:
    return F.upper(F.trim("type"))


def is_summary() -> Column:
    return _typ() == "SUMMARY"


def is_data_loss() -> Column:
    return is_summary() & (F.upper(F.trim("sub_type")) == "DATALOSS")


def _run_batches(spark: SparkSession, base: str, out: str, name: str, handler, frame=None,
                 max_files_per_trigger: int | None = None) -> None:
    """Run ``handler`` over the feed (or over ``frame(feed)``) as a foreachBatch query."""
    feed = tick_feed(spark, base, max_files_per_trigger)
    src = frame(feed) if frame is not None else feed
    writer = src.writeStream.foreachBatch(handler).option("checkpointLocation", os.path.join(out, "chk", name))
    run_available(writer, name)


# --------------------------------------------------------------------------- replays

def stream_replay_dedupe(spark: SparkSession, base: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Drop replayed ticks from the live stream; return the appended first arrivals."""
    job = BarJob(spark, base, out_dir or new_run(spark, "stream_replays"), delay_minutes=None,
                 max_files_per_trigger=max_files_per_trigger, copy_class=F.lit(True))
    sink = job.run_sink(job.clean_stream().select(*TICK_COLUMNS), "ticks")
    return spark.read.schema(SCHEMAS["ticks"]).parquet(sink)


# --------------------------------------------------------------------------- running VWAP

VWAP_PARTIAL = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("trade_date", T.DateType()),
    T.StructField("pv", T.DoubleType()), T.StructField("volume", T.LongType()),
    T.StructField("num_trades", T.LongType()), T.StructField("last_event_time", T.TimestampType())])


def vwap_partials(trades: DataFrame) -> DataFrame:
    return (trades.groupBy("ticker", F.to_date("event_time").alias("trade_date"))
            .agg(F.sum(F.col("value") * F.col("size")).alias("pv"), F.sum("size").cast("long").alias("volume"),
                 F.count(F.lit(1)).alias("num_trades"), F.max("event_time").alias("last_event_time")))


def current_vwap(partials: DataFrame) -> DataFrame:
    """The running VWAP table: the sum of all batch partials per ticker and day."""
    agg = partials.groupBy("ticker", "trade_date").agg(
        F.sum("pv").alias("pv"), F.sum("volume").cast("long").alias("volume"),
        F.sum("num_trades").cast("long").alias("num_trades"), F.max("last_event_time").alias("last_event_time"))
    return agg.select("ticker", "trade_date", (F.col("pv") / F.col("volume")).alias("vwap"), "volume",
                      "num_trades", "last_event_time")


def stream_running_vwap(spark: SparkSession, base: str, start_time: str | None = None, end_time: str | None = None,
                        out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running VWAP per ticker and UTC day over a time-of-day window; late trades count.

    Each trigger adds one partial row per ticker and day it touched; the
    current value is the sum of partials, so the result does not depend on
    the order in which trades arrive.
    """
    counted = ((_typ() == "TRADE") & F.col("value").isNotNull() & F.col("size").isNotNull() & (F.col("size") > 0)
               & in_time_window(F.col("event_time"), start_time, end_time))
    out = out_dir or new_run(spark, "stream_vwap")
    job = BarJob(spark, base, out, delay_minutes=None, max_files_per_trigger=max_files_per_trigger,
                 copy_class=counted)
    job.route()
    partials = BatchTable(os.path.join(out, "vwap_partials"))
    trades = job.clean_stream().filter(counted)
    writer = (trades.writeStream.foreachBatch(PartialWriter(partials, vwap_partials))
              .option("checkpointLocation", os.path.join(out, "chk", "vwap")))
    run_available(writer, "running_vwap")
    return current_vwap(partials.read(spark, VWAP_PARTIAL))


# --------------------------------------------------------------------------- data loss

LOSS_PARTIAL = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("event_date", T.DateType()),
    T.StructField("data_loss_events", T.LongType()), T.StructField("first_event_time", T.TimestampType()),
    T.StructField("last_event_time", T.TimestampType())])


def loss_partials(events: DataFrame) -> DataFrame:
    return (events.groupBy("ticker", F.to_date("event_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("data_loss_events"), F.min("event_time").alias("first_event_time"),
                 F.max("event_time").alias("last_event_time")))


def without_summaries(feed: DataFrame) -> DataFrame:
    """The data stream downstream jobs read: no SUMMARY rows of any sub_type."""
    return feed.filter(~is_summary())


def stream_data_loss_counts(spark: SparkSession, base: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Count data-loss events per ticker and day; also land the summary-free data stream."""
    out = out_dir or new_run(spark, "stream_data_loss")
    job = BarJob(spark, base, out, delay_minutes=None, max_files_per_trigger=max_files_per_trigger,
                 copy_class=is_data_loss())
    job.route()
    events = job.clean_stream().filter(is_data_loss())
    partials = BatchTable(os.path.join(out, "loss_partials"))
    run_available(events.writeStream.foreachBatch(PartialWriter(partials, loss_partials))
                  .option("checkpointLocation", os.path.join(out, "chk", "loss")), "data_loss_counts")
    data = without_summaries(tick_feed(spark, base, max_files_per_trigger))
    run_available(data.writeStream.format("parquet").option("path", os.path.join(out, "data"))
                  .option("checkpointLocation", os.path.join(out, "chk", "data")), "summary_free_ticks")
    agg = partials.read(spark, LOSS_PARTIAL).groupBy("ticker", "event_date").agg(
        F.sum("data_loss_events").cast("long").alias("data_loss_events"),
        F.min("first_event_time").alias("first_event_time"), F.max("last_event_time").alias("last_event_time"))
    return agg


def summary_free_ticks(spark: SparkSession, out_dir: str) -> DataFrame:
    """The summary-free data stream landed by ``stream_data_loss_counts`` in ``out_dir``."""
    return spark.read.schema(SCHEMAS["ticks"]).parquet(os.path.join(out_dir, "data"))


# --------------------------------------------------------------------------- tick-mode fields

def tick_fields(feed: DataFrame) -> DataFrame:
    """One row per ticker, field and update: <TYPE>_PRICE and <TYPE>_SIZE, null cells skipped."""
    typ = _typ()
    cells = F.array(
        F.struct(F.concat(typ, F.lit("_PRICE")).alias("field"), decimal_text("value").alias("value")),
        F.struct(F.concat(typ, F.lit("_SIZE")).alias("field"), F.col("size").cast("string").alias("value")))
    rows = without_summaries(feed).select("tick_id", "ticker", F.col("event_time").alias("timestamp"),
                                          F.inline(cells))
    return rows.filter(F.col("value").isNotNull()).select("tick_id", "ticker", "field", "value", "timestamp")


def stream_tick_fields(spark: SparkSession, base: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Reshape the tick stream to field updates; every input row, replays included, gives its cells."""
    out = out_dir or new_run(spark, "stream_tick_fields")
    feed = tick_feed(spark, base, max_files_per_trigger)
    sink = os.path.join(out, "fields")
    run_available(tick_fields(feed).writeStream.format("parquet").option("path", sink)
                  .option("checkpointLocation", os.path.join(out, "chk", "fields")), "tick_fields")
    return spark.read.parquet(sink)


# --------------------------------------------------------------------------- first N updates

FIRST_COLUMNS = ["ticker", "update_no", "tick_id", "event_time", "receive_time", "type", "value", "size"]


class FirstUpdates:
    """foreachBatch handler keeping the first ``n`` updates per ticker across all batches.

    Beside the rows, each batch writes a snapshot of the updates taken so far
    per ticker (one row per ticker); the next batch reads only that snapshot.
    """

    def __init__(self, out: str, n: int):
        self.table = BatchTable(os.path.join(out, "first_updates"))
        self.taken = BatchTable(os.path.join(out, "first_updates_taken"))
        self.n = int(n)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.done(batch_id) and self.taken.done(batch_id):
            return
        spark = batch.sparkSession
        w = Window.partitionBy("ticker").orderBy("receive_time", "tick_id")
        # row_number <= n is planned as a per-partition group limit before the shuffle.
        ranked = without_summaries(batch).withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= self.n)
        before = [b for b in self.taken.batches() if b < batch_id]
        if before:
            prior = spark.read.schema(TAKEN_SCHEMA).parquet(self.taken.part(before[-1]))
        else:
            prior = spark.createDataFrame([], TAKEN_SCHEMA)
        ranked = ranked.join(prior, "ticker", "left")
        no = (F.coalesce(F.col("_taken"), F.lit(0)) + F.col("_r")).cast("int")
        self.table.write(ranked.withColumn("update_no", no).filter(F.col("update_no") <= self.n)
                         .select(*FIRST_COLUMNS), batch_id)
        # The counts come from the rows as written, so the batch is not computed twice.
        written = spark.read.parquet(self.table.part(batch_id))
        now = written.groupBy("ticker").agg(F.max("update_no").alias("_taken"))
        snapshot = (prior.unionByName(now).groupBy("ticker").agg(F.max("_taken").cast("int").alias("_taken")))
        self.taken.write(snapshot, batch_id)


TAKEN_SCHEMA = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("_taken", T.IntegerType())])


def stream_first_updates(spark: SparkSession, base: str, n: int = 5, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Snapshot: the first ``n`` non-summary updates per ticker in arrival order; ends when the input is read."""
    out = out_dir or new_run(spark, "stream_first_updates")
    handler = FirstUpdates(out, n)
    _run_batches(spark, base, out, "first_updates", handler, None, max_files_per_trigger)
    return handler.table.read(spark, T.StructType([f for f in _first_schema()])).select(*FIRST_COLUMNS)


def _first_schema():
    fields = {f.name: f for f in SCHEMAS["ticks"].fields}
    return [fields["ticker"], T.StructField("update_no", T.IntegerType())] + [
        fields[c] for c in FIRST_COLUMNS[2:]]


# --------------------------------------------------------------------------- conflation

CONFLATED_COLUMNS = ["batch_id", "ticker", "type", "tick_id", "event_time", "receive_time", "value", "size"]


class Conflator:
    """foreachBatch handler: per trigger, the newest BID and ASK per ticker plus every trade."""

    def __init__(self, out: str):
        self.table = BatchTable(os.path.join(out, "conflated"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        d = without_summaries(batch).withColumn("type", _typ())
        quotes = d.filter(F.col("type").isin("BID", "ASK") & F.col("value").isNotNull())
        newest = (quotes.groupBy("ticker", "type")
                  .agg(F.max(F.struct("receive_time", "tick_id", "event_time", "value", "size")).alias("_q"))
                  .select("ticker", "type", "_q.*"))
        trades = d.filter(F.col("type") == "TRADE").select(*newest.columns)
        self.table.write(trades.unionByName(newest).withColumn("batch_id", F.lit(batch_id).cast("long"))
                         .select(*CONFLATED_COLUMNS), batch_id)


def stream_conflated_quotes(spark: SparkSession, base: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Conflate quotes to the newest bid and ask per ticker per trigger while trades pass through."""
    out = out_dir or new_run(spark, "stream_conflation")
    handler = Conflator(out)
    _run_batches(spark, base, out, "conflation", handler, None, max_files_per_trigger)
    return spark.read.parquet(os.path.join(handler.table.path, "batch=*")).select(*CONFLATED_COLUMNS)


# --------------------------------------------------------------------------- health

HEALTH_PARTIAL = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("received", T.LongType()),
    T.StructField("dropped", T.LongType()), T.StructField("data_loss_events", T.LongType()),
    T.StructField("last_receive_time", T.TimestampType()), T.StructField("last_event_time", T.TimestampType()),
    T.StructField("last_data_time", T.TimestampType())])


def health_partials(batch: DataFrame) -> DataFrame:
    """Per ticker in one batch: rows received, rows dropped from the data stream, data-loss events, times.

    A row is dropped when it is a SUMMARY row or a market row without a
    usable price or size (the rows tick ingestion quarantines).
    """
    usable = ((_typ().isin("TRADE", "BID", "ASK")) & F.col("value").isNotNull() & ~F.isnan("value")
              & (F.col("value") > 0) & F.col("size").isNotNull() & (F.col("size") >= 0))
    return batch.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("received"),
        F.count(F.when(~usable, 1)).alias("dropped"),
        F.count(F.when(is_data_loss(), 1)).alias("data_loss_events"),
        F.max("receive_time").alias("last_receive_time"), F.max("event_time").alias("last_event_time"),
        F.max(F.when(usable, F.col("receive_time"))).alias("last_data_time"))


def stream_health(spark: SparkSession, base: str, out_dir: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Per subscription (ticker): received and dropped counts, data-loss events, last update times."""
    out = out_dir or new_run(spark, "stream_health")
    partials = BatchTable(os.path.join(out, "health_partials"))
    _run_batches(spark, base, out, "health", PartialWriter(partials, health_partials), None,
                 max_files_per_trigger)
    return partials.read(spark, HEALTH_PARTIAL).groupBy("ticker").agg(
        F.sum("received").cast("long").alias("received"), F.sum("dropped").cast("long").alias("dropped"),
        F.sum("data_loss_events").cast("long").alias("data_loss_events"),
        F.max("last_receive_time").alias("last_receive_time"), F.max("last_event_time").alias("last_event_time"),
        F.max("last_data_time").alias("last_data_time"))


# --------------------------------------------------------------------------- topic states

TOPIC_COLUMNS = ["ticker", "state", "changed_at", "last_update", "reason"]
TOPIC_SCHEMA = "ticker string, state string, changed_at timestamp, last_update timestamp, reason string"


class TopicStates:
    """foreachBatch handler: the state machine of each topic.

    A topic is pending from its first row until its first usable market row, then streaming. A data-loss
    event with no usable row after it marks it failed; usable data afterwards returns it to streaming. A
    topic without rows for ``silence`` minutes of the feed's time is terminated, until it has rows again.
    Each batch writes the states of all topics; the next one reads only that snapshot.
    """

    def __init__(self, out: str, silence: int):
        self.states = BatchTable(os.path.join(out, "topic_states"))
        self.silence = F.expr(f"INTERVAL {int(silence)} MINUTES")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.states.done(batch_id):
            return
        usable = _typ().isin("TRADE", "BID", "ASK") & F.col("value").isNotNull()
        per = batch.groupBy("ticker").agg(
            F.min("receive_time").alias("first_seen"), F.max("receive_time").alias("last_seen"),
            F.max(F.when(usable, F.col("receive_time"))).alias("last_data"),
            F.min(F.when(usable, F.col("receive_time"))).alias("first_data"),
            F.max(F.when(is_data_loss(), F.col("receive_time"))).alias("last_loss"))
        prior = self.current(batch.sparkSession, batch_id)
        j = per.join(prior.select("ticker", *[F.col(c).alias(f"p_{c}") for c in TOPIC_COLUMNS[1:]]), "ticker", "full_outer")
        old = F.when(F.col("first_seen").isNull() | (F.col("first_seen") <= F.col("p_last_update") + self.silence), F.col("p_state"))
        failed = F.coalesce(F.col("last_loss") > F.coalesce("last_data", F.lit("1970-01-01").cast("timestamp")), F.lit(False))
        state = (F.when(failed, "failed").when(F.col("last_data").isNotNull(), "streaming").otherwise(F.coalesce(old, F.lit("pending"))))
        began = F.when(failed, F.col("last_loss")).when(F.col("last_data").isNotNull(), F.col("first_data")).otherwise(F.col("first_seen"))
        reason = F.when(state == "failed", "data loss").when(state == "pending", "no market data yet")
        self.states.write(j.select("ticker", state.alias("state"), F.when(old == state, F.col("p_changed_at")).otherwise(began).alias("changed_at"),
                                   F.greatest("last_seen", "p_last_update").alias("last_update"), reason.alias("reason")), batch_id)

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest snapshot, or the newest of the batches before ``before``."""
        found = [b for b in self.states.batches() if before is None or b < before]
        return spark.read.schema(TOPIC_SCHEMA).parquet(self.states.part(found[-1])) if found else spark.createDataFrame([], TOPIC_SCHEMA)


def stream_topic_state(spark: SparkSession, base: str, silence_minutes: int = 24 * 60, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Current state of each subscribed topic (ticker) and the time of its last change."""
    out = out_dir or new_run(spark, "stream_topics")
    handler = TopicStates(out, silence_minutes)
    _run_batches(spark, base, out, "topic_state", handler, None, max_files_per_trigger)
    topics = handler.current(spark)
    newest = topics.agg(F.max("last_update")).first()[0]
    ended = F.col("last_update") + handler.silence
    silent = F.coalesce(ended < F.lit(newest), F.lit(False))
    return topics.select("ticker", F.when(silent, "terminated").otherwise(F.col("state")).alias("state"), F.when(silent, ended).otherwise(F.col("changed_at")).alias("changed_at"),
                         "last_update", F.when(silent, "no rows any more").otherwise(F.col("reason")).alias("reason"))


# --------------------------------------------------------------------------- order book

BOOK_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("side", T.StringType()),
    T.StructField("broker", T.StringType()), T.StructField("receive_time", T.TimestampType()),
    T.StructField("tick_id", T.LongType()), T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()), T.StructField("batch", T.LongType())])


class BookUpdates:
    """foreachBatch handler: per trigger, the newest quote of each (ticker, side, broker)."""

    def __init__(self, out: str):
        self.log = BatchTable(os.path.join(out, "book_log"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        side = _typ()
        q = (batch.filter(side.isin("BID", "ASK"))
             .select("ticker", side.alias("side"),
                     F.coalesce(F.nullif(F.trim("broker_code"), F.lit("")), F.lit("")).alias("broker"),
                     "receive_time", "tick_id", F.col("value").alias("price"), "size"))
        newest = (q.groupBy("ticker", "side", "broker")
                  .agg(F.max(F.struct("receive_time", "tick_id", "price", "size")).alias("_q"))
                  .select("ticker", "side", "broker", "_q.*"))
        self.log.write(newest, batch_id)


def order_book(log: DataFrame) -> DataFrame:
    """Current book: each broker's newest quote per side; a null price or zero size withdraws it.

    Levels rank the standing quotes by price, best first (highest bid,
    lowest ask), ties by earlier arrival.
    """
    cur = latest_per_key(log, ["ticker", "side", "broker"])
    live = cur.filter(F.col("price").isNotNull() & ~F.isnan("price") & (F.col("price") > 0)
                      & F.coalesce(F.col("size") > 0, F.lit(False)))
    best = F.when(F.col("side") == "BID", -F.col("price")).otherwise(F.col("price"))
    w = Window.partitionBy("ticker", "side").orderBy(best, "receive_time", "tick_id")
    return live.select("ticker", "side", F.row_number().over(w).alias("level"), "price", "size",
                       F.when(F.col("broker") != "", F.col("broker")).alias("broker"),
                       F.col("receive_time").alias("updated_at"))


def stream_order_book(spark: SparkSession, base: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the current order book per ticker by side and level from quote updates."""
    out = out_dir or new_run(spark, "stream_book")
    handler = BookUpdates(out)
    _run_batches(spark, base, out, "order_book", handler, None, max_files_per_trigger)
    return order_book(handler.log.read(spark, BOOK_SCHEMA))


# --------------------------------------------------------------------------- NAV enrichment

class MappingError(ValueError):
    """A fund-to-target mapping that would make enrichment ambiguous."""


NAV_STATE = T.StructType([
    T.StructField("target", T.StringType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("tick_id", T.LongType()), T.StructField("inav", T.DoubleType()), T.StructField("batch", T.LongType())])


class NavEnricher:
    """foreachBatch handler: fund trades with the prevailing indicative NAV of their target.

    The newest iNAV per target carries over between triggers in a per-batch
    log, so a trade early in a batch still finds the value of an earlier batch.
    """

    def __init__(self, out: str, mapping: DataFrame):
        self.mapping = mapping
        self.out = BatchTable(os.path.join(out, "enriched"))
        self.navs = BatchTable(os.path.join(out, "inav_log"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.out.done(batch_id) and self.navs.done(batch_id):
            return
        spark = batch.sparkSession
        d = batch.withColumn("_t", _typ()).filter(F.col("value").isNotNull())
        targets = self.mapping.select(F.col("inav_target").alias("ticker")).distinct()
        navs = (d.filter(F.col("_t") == "TRADE").join(targets, "ticker")
                .select(F.col("ticker").alias("target"), "event_time", "tick_id", F.col("value").alias("inav")))
        # Each batch's log holds the newest iNAV of every target seen so far.
        before = [b for b in self.navs.batches() if b < batch_id]
        state = T.StructType(NAV_STATE.fields[:-1])
        carried = (spark.read.schema(state).parquet(self.navs.part(before[-1])) if before
                   else spark.createDataFrame([], state))
        known = navs.unionByName(carried)
        trades = (d.filter(F.col("_t") == "TRADE").join(self.mapping, "ticker")
                  .select("tick_id", "ticker", "event_time", F.col("value").alias("price"), "size",
                          F.col("inav_target").alias("target")))
        enriched = asof_latest(trades, known, ["target"], "event_time", "tick_id", ["inav"])
        prem = F.when(F.col("inav") > 0, (F.col("price") / F.col("inav") - 1) * 10_000)
        self.out.write(enriched.select("tick_id", "ticker", "event_time", "price", "size", F.col("target").alias(
            "inav_ticker"), "inav", prem.alias("premium_bp")), batch_id)
        self.navs.write(latest_per_key(known.withColumn("batch", F.lit(0)), ["target"]), batch_id)


def nav_mapping(master: DataFrame, strict: bool = True) -> DataFrame:
    """Validated fund -> iNAV target pairs; with ``strict``, a target shared by two funds stops the start.

    Without ``strict`` the shared targets are left out.  The mapping has one
    row per fund.
    """
    rel = usable_funds(nav_relationships(master)).filter(F.col("inav_target").isNotNull())
    shared = shared_targets(nav_relationships(master))
    if strict:
        first = shared.limit(1).collect()
        if first:
            raise MappingError(f"iNAV target {first[0].target} is claimed by funds {first[0].funds}")
    return (rel.join(shared.select(F.col("target").alias("inav_target")), "inav_target", "left_anti")
            .select(F.col("fund_ticker").alias("ticker"), "inav_target"))


def stream_nav_enrich(spark: SparkSession, base: str, strict: bool = True, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Enrich each fund's trades with its iNAV stream, after checking the mapping before start."""
    out = out_dir or new_run(spark, "stream_nav")
    # Checked once before start: the mapping is broadcast to every batch only under the row bound.
    mapping = broadcast_if_small(nav_mapping(master_table(spark, base), strict).cache())
    handler = NavEnricher(out, mapping)
    _run_batches(spark, base, out, "nav_enrich", handler, None, max_files_per_trigger)
    return spark.read.parquet(os.path.join(handler.out.path, "batch=*")).drop("batch")


# --------------------------------------------------------------------------- dynamic topics

class TopicFilter:
    """foreachBatch handler: keep rows of the topics listed in a table re-read at every trigger."""

    def __init__(self, out: str, topics_path: str):
        self.topics_path = topics_path
        self.out = BatchTable(os.path.join(out, "subscribed"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        topics = spark.read.parquet(self.topics_path).select(F.trim("ticker").alias("ticker")).distinct()
        self.out.write(batch.join(topics, "ticker", "left_semi")
                       .withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)


def subscription_topics(master: DataFrame, asset_classes=("Equity", "Index", "Comdty", "Corp")) -> DataFrame:
    """The topics table of a subscription: tickers of the master in the given asset classes."""
    return master.filter(F.col("asset_class").isin(*asset_classes)).select("ticker").distinct()


def stream_dynamic_topics(spark: SparkSession, base: str, topics_path: str | None = None, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass the rows of subscribed topics; the topics table may change between triggers.

    Without ``topics_path`` a topics table is written from the security master.
    """
    out = out_dir or new_run(spark, "stream_dynamic")
    if topics_path is None:
        topics_path = os.path.join(out, "topics")
        subscription_topics(master_table(spark, base)).write.mode("overwrite").parquet(topics_path)
    handler = TopicFilter(out, topics_path)
    _run_batches(spark, base, out, "dynamic_topics", handler, None, max_files_per_trigger)
    return spark.read.parquet(os.path.join(handler.out.path, "batch=*")).drop("batch")


# --------------------------------------------------------------------------- reference SQL (DuckDB)

REPLAY_DEDUPE_SQL = """
SELECT tick_id, ticker, event_time, receive_time, type, sub_type, value, size, condition_codes, broker_code
FROM (SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY receive_time) AS rn FROM ticks) t WHERE rn = 1
"""

RUNNING_VWAP_SQL = """
WITH t AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY receive_time) AS rn FROM ticks
  WHERE upper(trim(type)) = 'TRADE' AND value IS NOT NULL AND size IS NOT NULL AND size > 0) x WHERE rn = 1)
SELECT ticker, CAST(event_time AS DATE) AS trade_date, sum(value * size) / sum(size) AS vwap,
       sum(size)::BIGINT AS volume, count(*) AS num_trades, max(event_time) AS last_event_time
FROM t GROUP BY ALL
"""

DATA_LOSS_COUNTS_SQL = """
WITH t AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY receive_time) AS rn FROM ticks
  WHERE upper(trim(type)) = 'SUMMARY' AND upper(trim(sub_type)) = 'DATALOSS') x WHERE rn = 1)
SELECT ticker, CAST(event_time AS DATE) AS event_date, count(*) AS data_loss_events,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM t GROUP BY ALL
"""

TICK_FIELDS_SQL = """
SELECT tick_id, ticker, upper(trim(type)) || '_PRICE' AS field,
       regexp_replace(CAST(value AS VARCHAR), '\\.0$', '') AS value, event_time AS timestamp
FROM ticks WHERE upper(trim(type)) <> 'SUMMARY' AND value IS NOT NULL
UNION ALL
SELECT tick_id, ticker, upper(trim(type)) || '_SIZE', CAST(size AS VARCHAR), event_time
FROM ticks WHERE upper(trim(type)) <> 'SUMMARY' AND size IS NOT NULL
"""

FIRST_UPDATES_SQL = """
SELECT * FROM (
  SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY receive_time, tick_id) AS INTEGER) AS update_no,
         tick_id, event_time, receive_time, type, value, size
  FROM ticks WHERE upper(trim(type)) <> 'SUMMARY') t
WHERE update_no <= 5
"""
