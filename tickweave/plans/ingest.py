"""Landing jobs: raw vendor tables into clean, keyed tables.

* history: text values per (ticker, date, field), latest load winning, typed.
* ticks: schema applied, invalid rows quarantined, replays removed.
* security master: one row per security_id, newest update winning, upsertable.
* corporate actions: repeated deliveries removed, dividend types normalised.
* constituents: member lists per holder and snapshot date.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.functions.text import canonical_name, clean_text, parse_number
from tickweave.session import prepare, run_path
from tickweave.sources import read_table, write_table
from tickweave.sources.paths import exists
from tickweave.sources.keys import KeyIndex
from tickweave.sources.versioned import VersionedTable

TEXT_FIELD = "FUT_CUR_GEN_TICKER"


# --------------------------------------------------------------------------- history

def resolve_history(raw: DataFrame) -> DataFrame:
    """One row per (ticker, date, field): the winning load of each key.

    ticker is trimmed and field trimmed and upper-cased; the value is cleaned
    (blank and null tokens become null).  The row with the greatest loaded_at
    wins, the greater cleaned text breaking a tie.  ``n_loads`` counts the
    distinct loaded_at values of the key.  Winners whose value is null are kept.

    One hash aggregate on the key, with map-side partial aggregation; the set of
    load times per key is as small as the number of restatements of that key.
    """
    base = raw.select(
        F.trim("ticker").alias("ticker"), "date", F.upper(F.trim("field")).alias("field"),
        clean_text("value").alias("value"), "loaded_at")
    return (base.groupBy("ticker", "date", "field")
            .agg(F.max(F.struct("loaded_at", "value")).alias("w"),
                 F.size(F.collect_set("loaded_at")).cast("long").alias("n_loads"))
            .select("ticker", "date", "field", F.col("w.value").alias("value"),
                    F.col("w.loaded_at").alias("loaded_at"), "n_loads"))


def typed_history(resolved: DataFrame) -> DataFrame:
    """Resolved rows with ``value_num`` (numeric fields) and ``value_text`` (text fields)."""
    is_text = F.col("field") == TEXT_FIELD
    return resolved.select(
        "ticker", "date", "field",
        F.when(~is_text, parse_number("value")).alias("value_num"),
        F.when(is_text, F.col("value")).alias("value_text"),
        "value", "loaded_at", "n_loads")


HISTORY_KEY = ["ticker", "date", "field"]
HISTORY_COLUMNS = ["ticker", "date", "field", "value_num", "value_text", "loaded_at", "n_loads"]


def clean_history(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(history, quarantine) from raw field_history rows.

    history keeps keys whose winning value is non-null and, for numeric
    fields, parses as a finite number.  quarantine holds winners that fail to
    parse, with the raw text and a reason.
    """
    typed = typed_history(resolve_history(raw))
    good = F.col("value").isNotNull() & (F.col("value_text").isNotNull() | F.col("value_num").isNotNull())
    history = typed.filter(good).select(*HISTORY_COLUMNS)
    quarantine = (typed.filter(F.col("value").isNotNull() & ~good)
                  .select("ticker", "date", "field", "value", "loaded_at",
                          F.lit("unparsable number").alias("reason")))
    return history, quarantine


def history_table(spark: SparkSession, base: str) -> DataFrame:
    """The clean typed history of the landing folder, as a lazy plan."""
    return clean_history(read_table(spark, base, "field_history"))[0]


def history_loads(raw: DataFrame) -> DataFrame:
    """One row per (ticker, date, field) with all its ``loads`` (loaded_at, value), oldest first.

    Keys and values are cleaned as by :func:`resolve_history`. Of values loaded at one time the greatest
    text counts, and a null only if there is no other.
    """
    rows = raw.select(F.trim("ticker").alias("ticker"), "date", F.upper(F.trim("field")).alias("field"),
                      F.struct("loaded_at", clean_text("value").alias("value")).alias("load"))
    return _one_per_time(rows.groupBy(*HISTORY_KEY).agg(F.collect_set("load").alias("loads")))


def merged_loads(rows: DataFrame) -> DataFrame:
    """The rows of several :func:`history_loads` with all loads of a key in one."""
    return _one_per_time(rows.groupBy(*HISTORY_KEY).agg(F.flatten(F.collect_list("loads")).alias("loads")))


def _one_per_time(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("loads", F.sort_array("loads"))
    return rows.withColumn("loads", F.filter("loads", lambda x, i: ~x["loaded_at"].eqNullSafe(F.get("loads", i + 1)["loaded_at"])))


def landed_history(spark: SparkSession, out: str, version: int | None = None, known_at: Column | None = None) -> DataFrame:
    """Typed rows of the history table under ``out``, with the ``reason`` of those that no reader should take.

    ``version`` reads an earlier landing, and ``known_at`` the values as they were known at that time.
    """
    rows = VersionedTable(spark, os.path.join(out, "history")).read(version=version)
    if known_at is not None:
        rows = rows.withColumn("loads", F.filter("loads", lambda x: x["loaded_at"] <= known_at)).filter(F.size("loads") > 0)
    last = F.element_at("loads", -1)
    typed = typed_history(rows.select(*HISTORY_KEY, last["value"].alias("value"), last["loaded_at"].alias("loaded_at"), F.size("loads").cast("long").alias("n_loads")))
    return typed.withColumn("reason", F.when(F.col("value").isNull(), "withdrawn").when(F.coalesce("value_text", F.col("value_num").cast("string")).isNull(), "unparsable number"))


def land_history(raw: DataFrame, out: str) -> None:
    """Merge raw field_history rows into the history table under ``out``, partitioned by year and month.

    The table keeps every load of a key, null and unparsable ones too: a later one hides the value
    before it, and landing a table in pieces, in any order or twice gives what one landing gives.
    """
    table = VersionedTable(raw.sparkSession, os.path.join(out, "history"))
    table.land(history_loads(raw), F.date_format("date", "yyyy-MM"), merged_loads)


def history_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Land field_history and return the clean history; :func:`history_quarantine` has the values that don't parse."""
    prepare(spark)
    out = out or run_path(spark, "history_ingest")
    land_history(read_table(spark, base, "field_history"), out)
    return landed_history(spark, out).filter("reason is null").select(*HISTORY_COLUMNS)


def history_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Newest values under ``out`` that should be numbers and don't parse, with the reason."""
    return landed_history(spark, out).filter("reason = 'unparsable number'").select(*HISTORY_KEY, "value", "loaded_at", "reason")


def value_versions(loads: DataFrame) -> DataFrame:
    """Every value that each key ever had, with the time from which and until which it was the known one.

    A load that says the same as the one before starts no version. A withdrawn or unparsable value is a
    version with neither number nor text.
    """
    is_text = F.col("field") == TEXT_FIELD
    states = F.transform("loads", lambda x: F.struct(F.when(~is_text, parse_number(x["value"])).alias("value_num"), F.when(is_text, x["value"]).alias("value_text"),
                                                     x["loaded_at"].alias("valid_from")))
    rows = loads.select(*HISTORY_KEY, states.alias("states"))
    value = lambda x: F.struct(x["value_num"], x["value_text"])
    new = F.filter("states", lambda x, i: (i == 0) | ~value(x).eqNullSafe(value(F.get("states", i - 1))))
    rows = rows.select(*HISTORY_KEY, new.alias("versions")).select("*", F.posexplode("versions").alias("at", "now"))
    return rows.select(*HISTORY_KEY, (F.col("at") + 1).alias("version"), "now.*", F.get("versions", F.col("at") + 1)["valid_from"].alias("valid_to"))


def history_versions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Land field_history and return all versions of every value."""
    prepare(spark)
    out = out or run_path(spark, "history_versions")
    land_history(read_table(spark, base, "field_history"), out)
    return value_versions(VersionedTable(spark, os.path.join(out, "history")).read())


# --------------------------------------------------------------------------- ticks

TICK_TYPES = ["TRADE", "BID", "ASK"]

TICK_COLUMNS = ["tick_id", "ticker", "event_time", "receive_time", "trade_date", "type", "value",
                "size", "condition_codes", "broker_code"]


def _empty_to_null(col: str):
    return F.when(F.col(col) == "", F.lit(None).cast("string")).otherwise(F.col(col))


def tick_projection(raw: DataFrame) -> DataFrame:
    """Raw tick columns trimmed and upper-cased as the clean table holds them (no trade_date yet)."""
    return raw.select(
        "tick_id", F.trim("ticker").alias("ticker"), "event_time", "receive_time",
        F.upper(F.trim("type")).alias("type"), "value", "size",
        _empty_to_null("condition_codes").alias("condition_codes"),
        _empty_to_null("broker_code").alias("broker_code"))


def tick_reason() -> Column:
    """Why a tick row is invalid, or null when it is valid; reads raw or projected columns alike."""
    ticker, typ = F.trim("ticker"), F.upper(F.trim("type"))
    return (F.when(ticker.isNull() | (ticker == ""), F.lit("empty ticker"))
            .when(typ.isNull() | ~typ.isin(TICK_TYPES), F.lit("unknown type"))
            .when(F.col("value").isNull() | F.isnan("value") | (F.abs("value") == float("inf"))
                  | (F.col("value") <= 0), F.lit("bad value"))
            .when(F.col("size").isNull() | (F.col("size") < 0), F.lit("bad size")))


def clean_ticks(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ticks, quarantine) from raw tick rows.

    A row is valid when its trimmed ticker is non-empty, its type is TRADE,
    BID or ASK, its value is finite and positive and its size non-negative.
    SUMMARY rows belong to the data-loss counts and appear in neither output.
    Replayed copies of a tick_id collapse to the earliest receive_time; the
    aggregate runs map-side first, so replays are merged before the shuffle.
    Invalid rows of a tick id that also has a valid copy are not quarantined.
    """
    t = tick_projection(raw)
    t = t.filter(F.col("type").isNull() | (F.col("type") != "SUMMARY")).withColumn("reason", tick_reason())
    valid = t.filter(F.col("reason").isNull()).drop("reason")
    rest = [c for c in valid.columns if c not in ("tick_id", "receive_time")]
    ticks = (valid.groupBy("tick_id")
             .agg(F.min(F.struct("receive_time", *rest)).alias("k"))
             .select("tick_id", "k.*")
             .withColumn("trade_date", F.to_date("event_time"))
             .select(*TICK_COLUMNS))
    # A tick id with a valid copy is landed, never quarantined. Only ids of invalid rows are looked up.
    invalid = t.filter(F.col("reason").isNotNull()).dropDuplicates(["tick_id", "receive_time"])
    landed = valid.select("tick_id").join(invalid.select("tick_id"), "tick_id", "left_semi").distinct()
    quarantine = invalid.join(landed, "tick_id", "left_anti")
    return ticks, quarantine


def tick_table(spark: SparkSession, base: str) -> DataFrame:
    """Clean ticks of the landing folder, as a lazy plan."""
    prepare(spark)
    return clean_ticks(read_table(spark, base, "ticks"))[0]


def _one_verdict(rows: DataFrame) -> DataFrame:
    """Of the landed copies of each tick the valid one received first, else all its invalid rows."""
    valid = rows.filter("reason is null").groupBy("tick_id").agg(F.min(F.struct("receive_time", *[c for c in rows.columns if c not in ("tick_id", "receive_time")])).alias("_k"))
    valid = valid.select("tick_id", "_k.*").select(*rows.columns)
    invalid = rows.filter("reason is not null").dropDuplicates(["tick_id", "receive_time"])
    return valid.unionByName(invalid.join(valid.select("tick_id"), "tick_id", "left_anti"))


def tick_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Land ticks as a clean table partitioned by trade date; :func:`tick_quarantine` has the invalid rows.

    The copy received first wins, whatever the trade dates of the others. An index of landed tick ids
    finds the parts that hold earlier copies, so a landing reads and writes only those and its own.
    """
    prepare(spark)
    out = out or run_path(spark, "tick_ingest")
    ticks, quarantine = clean_ticks(read_table(spark, base, "ticks"))
    rows = ticks.withColumn("reason", F.lit(None).cast("string")).unionByName(quarantine.withColumn("trade_date", F.to_date("event_time")))
    part = F.concat(F.when(F.col("reason").isNull(), "").otherwise(INVALID), F.col("trade_date").cast("string"))
    table, index = VersionedTable(spark, os.path.join(out, "ticks")), KeyIndex(spark, os.path.join(out, "tick_ids"), ["tick_id"])
    staged = table.stage(rows, part)
    ids = table.staged_rows(staged).select("tick_id", part.alias("part"))
    earlier = index.earlier(ids)
    also = [r.part for r in earlier.select("part").distinct().collect()] if earlier is not None else []
    # Entered before the version is published: an entry too many costs a read, one too few would leave a copy.
    index.add(ids, uuid.uuid4().hex)
    table.commit(staged, _one_verdict, also)
    return landed_ticks(spark, out)


INVALID = "invalid-"


def landed_ticks(spark: SparkSession, out: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Clean ticks under ``out``; only the parts of trade dates from ``start`` to ``end`` are read."""
    wanted = lambda part: not part.startswith(INVALID) and (start is None or part >= str(start)) and (end is None or part <= str(end))
    return VersionedTable(spark, os.path.join(out, "ticks")).read(wanted).select(*TICK_COLUMNS)


def tick_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Invalid ticks under ``out`` without a valid copy, with the reason."""
    return VersionedTable(spark, os.path.join(out, "ticks")).read(lambda part: part.startswith(INVALID))


# --------------------------------------------------------------------------- security master

MASTER_COLUMNS = ["security_id", "ticker", "name", "asset_class", "security_type", "isin",
                  "exchange_code", "country", "currency", "sector", "parent_ticker", "nav_ticker",
                  "inav_ticker", "entitlement_id", "listed_date", "updated_at"]


def clean_master(raw: DataFrame) -> DataFrame:
    """One cleaned row per security_id, the greatest updated_at winning.

    Text is trimmed and null tokens become null; names have inner white space
    collapsed; ISINs are upper-cased; currency keeps its case (GBp is pence).
    """
    text = ["ticker", "asset_class", "security_type", "exchange_code", "country", "currency", "sector",
            "parent_ticker", "nav_ticker", "inav_ticker", "parsekyable_des"]
    cols = {c: clean_text(c) for c in text}
    cols["name"] = F.regexp_replace(clean_text("name"), r"\s+", " ")
    cols["isin"] = F.upper(clean_text("isin"))
    cleaned = raw.withColumns(cols)
    others = [c for c in MASTER_COLUMNS + ["parsekyable_des"] if c not in ("security_id", "updated_at")]
    return (cleaned.groupBy("security_id")
            .agg(F.max(F.struct("updated_at", *others)).alias("w"))
            .select("security_id", "w.*"))


def master_table(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned security master of the landing folder (with parsekyable_des), lazily."""
    return clean_master(read_table(spark, base, "securities"))


def upsert_latest(existing: DataFrame, batch: DataFrame, key: str, order: str) -> DataFrame:
    """Merge ``batch`` into ``existing`` by ``key``; the greater ``order`` wins, existing on a tie."""
    cols = existing.columns
    both = (existing.select(*cols, F.lit(1).alias("_src"))
            .unionByName(batch.select(*cols, F.lit(0).alias("_src"))))
    rest = [c for c in cols if c not in (key, order)]
    return (both.groupBy(key).agg(F.max(F.struct(order, "_src", *rest)).alias("w"))
            .select(key, *[F.col(f"w.{c}").alias(c) for c in [order] + rest]).select(*cols))


def security_master_load(spark: SparkSession, base: str, master_path: str | None = None,
                         out: str | None = None, first_load: bool = False) -> DataFrame:
    """Upsert the cleaned securities into the master table, keyed by security_id.

    ``master_path`` names the current master table (none: start empty).  It must
    exist unless ``first_load`` is set.  The
    merged master is written as a new table at ``out`` and returned; loading
    the same input again leaves it unchanged.
    """
    prepare(spark)
    batch = master_table(spark, base).select(*MASTER_COLUMNS)
    merged = batch
    if master_path and not exists(master_path) and not first_load:
        raise FileNotFoundError(f"no master table at {master_path}; set first_load to start one")
    if master_path and exists(master_path):
        existing = spark.read.schema(batch.schema).parquet(master_path).select(*MASTER_COLUMNS)
        merged = upsert_latest(existing, batch, "security_id", "updated_at")
    out = out or run_path(spark, "security_master")
    return write_table(merged, out)


# --------------------------------------------------------------------------- corporate actions

CORP_COLUMNS = ["ticker", "field", "declared_date", "ex_date", "record_date", "payable_date", "amount",
                "frequency", "dividend_type", "type_key"]


def clean_corp_actions(raw: DataFrame) -> DataFrame:
    """Corporate actions with exact repeated deliveries removed and types normalised.

    Rows differing in any column are all kept (an event split over two amount
    rows stays two rows).  ``type_key`` is the canonical name of the type.
    """
    return (raw.distinct()
            .withColumn("dividend_type", clean_text("dividend_type"))
            .withColumn("type_key", canonical_name("dividend_type"))
            .select(*CORP_COLUMNS))


def corp_action_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Land corporate actions as a clean event table; returns the stored table."""
    prepare(spark)
    out = out or run_path(spark, "corp_actions")
    return write_table(clean_corp_actions(read_table(spark, base, "corp_actions")), out)


# --------------------------------------------------------------------------- constituents

def normalize_members(raw: DataFrame, member_col: str = "member_ticker_and_exchange_code") -> DataFrame:
    """Member table per (holder, snapshot date, member) with summed weight and shares.

    The member text is trimmed, blank becomes null and null members are
    dropped; ``member_count`` is the number of distinct members of the
    holder and date.
    """
    m = F.trim(F.col(member_col))
    rows = (raw.withColumn("member", F.when(m != "", m))
            .filter(F.col("member").isNotNull()))
    agg = (rows.groupBy("holder_ticker", "as_of_date", "member")
           .agg(F.sum("percent_weight").alias("weight"), F.sum("shares").cast("long").alias("shares")))
    w = Window.partitionBy("holder_ticker", "as_of_date")
    return agg.withColumn("member_count", F.count(F.lit(1)).over(w).cast("long"))


MEMBER_KEY = ["holder_ticker", "as_of_date", "member"]


def _members_of_files(rows: DataFrame) -> DataFrame:
    """Members with the sums of all files that list them; of a file that landed again, the newer sums count."""
    files = rows.select(*MEMBER_KEY, F.explode("files").alias("file")).groupBy(*MEMBER_KEY, F.col("file.path").alias("path")).agg(F.max("file").alias("file"))
    total = lambda name: F.sum(f"file.{name}").alias(name)
    sums = files.groupBy(*MEMBER_KEY).agg(total("weight"), total("shares"), F.collect_list("file").alias("files"))
    holder = Window.partitionBy("holder_ticker", "as_of_date")
    return sums.withColumn("member_count", F.count(F.lit(1)).over(holder)).select(*rows.columns)


def constituent_normalize(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge the members into the table partitioned by as_of_date and return it.

    A member's weight and shares are sums over all files that ever landed, so its rows may land apart.
    """
    prepare(spark)
    out = out or run_path(spark, "constituents")
    raw = read_table(spark, base, "constituents")
    member = F.nullif(F.trim("member_ticker_and_exchange_code"), F.lit(""))
    rows = raw.select(F.trim("holder_ticker").alias("holder_ticker"), "as_of_date", member.alias("member"), "percent_weight", "shares",
                      raw.metadataColumn("_metadata")["file_path"].alias("path")).filter("member is not null")
    sums = rows.groupBy(*MEMBER_KEY, "path").agg(F.sum("percent_weight").alias("weight"), F.sum("shares").cast("long").alias("shares"))
    none = lambda kind: F.lit(None).cast(kind)
    fresh = sums.select(*MEMBER_KEY, none("double").alias("weight"), none("long").alias("shares"), none("long").alias("member_count"),
                        F.array(F.struct("path", F.current_timestamp().alias("landed_at"), "weight", "shares")).alias("files"))
    table = VersionedTable(spark, out).land(_members_of_files(fresh), F.col("as_of_date").cast("string"), _members_of_files)
    return table.select(*MEMBER_KEY, "weight", "shares", "member_count")


# --------------------------------------------------------------------------- reference SQL
# Plain SQL statements of the same results, used by the tests as an independent
# second implementation (DuckDB dialect, landing tables registered as views).

CLEAN_VALUE_SQL = ("CASE WHEN lower(trim(value)) IN ('', 'nan', 'n/a', '#n/a', 'null') THEN NULL "
                   "ELSE trim(value) END")

NUMBER_SQL = ("CASE WHEN regexp_full_match(replace(trim({v}), ',', ''), "
              "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
              "AND isfinite(TRY_CAST(replace(trim({v}), ',', '') AS DOUBLE)) "
              "THEN TRY_CAST(replace(trim({v}), ',', '') AS DOUBLE) END")

RESOLVED_HISTORY_SQL = f"""
SELECT ticker, date, field, value, loaded_at, n_loads FROM (
  SELECT ticker, date, field, value, loaded_at,
         count(DISTINCT loaded_at) OVER (PARTITION BY ticker, date, field) AS n_loads,
         row_number() OVER (PARTITION BY ticker, date, field
                            ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
  FROM (SELECT trim(ticker) AS ticker, date, upper(trim(field)) AS field,
               {CLEAN_VALUE_SQL} AS value, loaded_at FROM field_history) s
) r WHERE rn = 1
"""

HISTORY_INGEST_SQL = f"""
SELECT ticker, date, field, value_num, value_text, loaded_at, n_loads FROM (
  SELECT ticker, date, field,
         CASE WHEN field <> 'FUT_CUR_GEN_TICKER' THEN {NUMBER_SQL.format(v='value')} END AS value_num,
         CASE WHEN field = 'FUT_CUR_GEN_TICKER' THEN value END AS value_text,
         value, loaded_at, n_loads
  FROM ({RESOLVED_HISTORY_SQL}) w
) t WHERE value IS NOT NULL AND (value_text IS NOT NULL OR value_num IS NOT NULL)
"""

MASTER_SQL = """
SELECT * FROM (
  SELECT security_id,
         CASE WHEN lower(trim(ticker)) IN ('', 'nan', 'n/a', '#n/a', 'null') THEN NULL ELSE trim(ticker) END AS ticker,
         CASE WHEN lower(trim(currency)) IN ('', 'nan', 'n/a', '#n/a', 'null') THEN NULL ELSE trim(currency) END AS currency,
         row_number() OVER (PARTITION BY security_id ORDER BY updated_at DESC) AS rn
  FROM securities) m WHERE rn = 1
"""
