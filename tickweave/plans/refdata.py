"""Reference data: identifier resolution, issuers, fund NAV targets, entitlements, search.

Look-ups against the security master are equi-joins on a key the master is
first reduced to (one row per ISIN or ticker), so a repeated key in the
master never multiplies request rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.functions.instruments import equity_ticker, index_ticker, is_equity, last_token
from tickweave.operators.shape import date_span, latest_dated, ordered_index, stable_union
from tickweave.plans.ingest import history_table, master_table
from tickweave.session import prepare, work_dir
from tickweave.sources import read_table


class ValidationError(RuntimeError):
    """A job's input breaks a rule the job must enforce."""


# --------------------------------------------------------------------------- ISINs and issuers

def resolve_isins(requests: DataFrame, master: DataFrame) -> DataFrame:
    """requests (input_order, isin) to tradable equity tickers through the master."""
    by_isin = (master.filter(F.col("isin").isNotNull())
               .groupBy("isin").agg(F.min(F.struct("security_id", "parsekyable_des", "exchange_code")).alias("m"))
               .select(F.col("isin").alias("input_isin"), F.lit(True).alias("_hit"),
                       F.col("m.parsekyable_des").alias("parsekyable_des"),
                       F.col("m.exchange_code").alias("primary_exchange")))
    req = requests.select("input_order", F.upper(F.trim("isin")).alias("input_isin"))
    out = req.join(by_isin, "input_isin", "left")
    resolved = equity_ticker(F.col("parsekyable_des"), F.col("primary_exchange"))
    out = out.withColumn("resolved_ticker", resolved)
    ok = F.col("resolved_ticker").isNotNull()
    return out.select(
        F.col("input_order").cast("long"), "input_isin", F.concat(F.lit("/ISIN/"), "input_isin").alias("lookup_ticker"),
        "parsekyable_des", "primary_exchange", "resolved_ticker",
        F.when(ok, F.lit("resolved")).otherwise(F.lit("unresolved")).alias("status"),
        F.when(ok, F.lit(None).cast("string")).when(F.col("_hit").isNull(), F.lit("no match"))
        .otherwise(F.lit("no ticker")).alias("error"))


def isin_resolve(spark: SparkSession, base: str) -> DataFrame:
    """Every ISIN of the securities table, in security_id order, resolved to its equity ticker."""
    prepare(spark)
    raw = read_table(spark, base, "securities").select("security_id", "isin")
    requests = ordered_index(raw, ["security_id"], "input_order")
    return resolve_isins(requests, master_table(spark, base))


def issuer_map(master: DataFrame) -> DataFrame:
    bonds = master.filter(F.col("asset_class") == "Corp")
    parent = F.col("parent_ticker")
    issuer = F.when(parent.isNotNull(), F.when(last_token(parent) == "Equity", parent)
                    .otherwise(F.concat(parent, F.lit(" Equity"))))
    by_ticker = (master.filter(F.col("ticker").isNotNull()).groupBy("ticker")
                 .agg(F.min(F.struct("security_id", "isin")).alias("m"))
                 .select(F.col("ticker").alias("issuer_ticker"), F.col("m.isin").alias("issuer_isin")))
    out = bonds.select("security_id", F.col("ticker").alias("bond_ticker"), F.col("isin").alias("bond_isin"),
                       "parent_ticker", issuer.alias("issuer_ticker")).join(by_ticker, "issuer_ticker", "left")
    return out.select("security_id", "bond_ticker", "bond_isin", "parent_ticker", "issuer_ticker", "issuer_isin",
                      F.when(F.col("issuer_isin").isNotNull(), F.lit("resolved")).otherwise(F.lit("unresolved"))
                      .alias("status"))


def issuer_isins(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return issuer_map(master_table(spark, base))


# --------------------------------------------------------------------------- fund NAV targets

def _target_check(master: DataFrame) -> DataFrame:
    """(ticker, found, is_index) per master ticker."""
    return (master.filter(F.col("ticker").isNotNull()).groupBy("ticker")
            .agg(F.max((F.col("sector") == "Index") & F.col("name").isNotNull()).alias("is_index"))
            .withColumn("found", F.lit(True)))


def nav_relationships(master: DataFrame) -> DataFrame:
    funds = master.filter(F.col("security_type") == "ETP").select(
        "security_id", F.col("ticker").alias("fund_ticker"),
        index_ticker("nav_ticker").alias("nav_target"), index_ticker("inav_ticker").alias("inav_target"))
    funds = ordered_index(funds, ["security_id"], "input_order")
    chk = _target_check(master)
    for leg in ("nav", "inav"):
        c = chk.select(F.col("ticker").alias(f"{leg}_target"), F.col("found").alias(f"_{leg}_found"),
                       F.col("is_index").alias(f"_{leg}_index"))
        funds = funds.join(c, f"{leg}_target", "left")
        t = F.col(f"{leg}_target")
        valid = F.when(t.isNotNull(), F.coalesce(F.col(f"_{leg}_index"), F.lit(False)))
        reason = (F.when(t.isNull() | valid, F.lit(None).cast("string"))
                  .when(F.col(f"_{leg}_found").isNull(), F.concat(F.lit(f"{leg} target "), t, F.lit(" not found")))
                  .otherwise(F.concat(F.lit(f"{leg} target "), t, F.lit(" not an index"))))
        funds = funds.withColumn(f"{leg}_valid", valid).withColumn(f"_{leg}_reason", reason)
    reasons = F.concat_ws("; ", F.col("_nav_reason"), F.col("_inav_reason"))
    return funds.select("input_order", "fund_ticker", "nav_target", "nav_valid", "inav_target", "inav_valid",
                        F.when(reasons != "", reasons).alias("reasons"))


def etf_nav_relationships(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return nav_relationships(master_table(spark, base))


def usable_funds(relationships: DataFrame) -> DataFrame:
    """Funds whose targets carry no false valid flag."""
    return relationships.filter(F.coalesce(F.col("nav_valid"), F.lit(True))
                                & F.coalesce(F.col("inav_valid"), F.lit(True)))


def _require_valid(requests: DataFrame) -> None:
    bad = requests.filter((F.col("nav_valid") == F.lit(False)) | (F.col("inav_valid") == F.lit(False)))
    first = bad.select("fund_ticker", "reasons").limit(1).collect()
    if first:
        raise ValidationError(f"fund {first[0].fund_ticker}: {first[0].reasons}")


def _nav_legs(requests: DataFrame) -> DataFrame:
    """(fund_ticker, nav_key, nav_field, nav_source) per request."""
    has = F.col("nav_target").isNotNull()
    return requests.select(
        "fund_ticker", "nav_target", "inav_target",
        F.when(has, F.col("nav_target")).otherwise(F.col("fund_ticker")).alias("_nkey"),
        F.when(has, F.lit("PX_LAST")).otherwise(F.lit("FUND_NET_ASSET_VAL")).alias("nav_source"))


def nav_snapshot(requests: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """Latest NAV and indicative NAV on or before ``as_of`` per requested fund."""
    _require_valid(requests)
    latest = (history.filter((F.col("date") <= F.lit(as_of)) & F.col("field").isin("PX_LAST", "FUND_NET_ASSET_VAL")
                             & F.col("value_num").isNotNull())
              .groupBy("ticker", "field").agg(latest_dated().alias("l")))
    legs = _nav_legs(requests)
    nav = latest.select(F.col("ticker").alias("_nkey"), F.col("field").alias("nav_source"),
                        F.col("l.value_num").alias("nav"), F.col("l.date").alias("nav_date"))
    inav = latest.filter(F.col("field") == "PX_LAST").select(
        F.col("ticker").alias("inav_target"), F.col("l.value_num").alias("inav"), F.col("l.date").alias("inav_date"))
    out = legs.join(nav, ["_nkey", "nav_source"], "left").join(inav, "inav_target", "left")
    return out.select("fund_ticker", "nav_target", "nav", "nav_date", "nav_source", "inav_target", "inav",
                      "inav_date")


def _day(d):
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def etf_nav_snapshot(spark: SparkSession, base: str, as_of="2025-06-30") -> DataFrame:
    prepare(spark)
    req = usable_funds(nav_relationships(master_table(spark, base)))
    return nav_snapshot(req, history_table(spark, base), _day(as_of))


def nav_history(requests: DataFrame, history: DataFrame, start, end) -> DataFrame:
    """Daily NAV and indicative NAV per fund on the union of both series' dates, unfilled.

    Fails when one series holds two different values for one date.
    """
    _require_valid(requests)
    h = history.filter(F.col("date").between(F.lit(start), F.lit(end))
                       & F.col("field").isin("PX_LAST", "FUND_NET_ASSET_VAL") & F.col("value_num").isNotNull())
    legs = _nav_legs(requests)
    nav = legs.join(h.select(F.col("ticker").alias("_nkey"), F.col("field").alias("nav_source"), "date",
                             F.col("value_num").alias("_nav")), ["_nkey", "nav_source"])
    inav = (legs.filter(F.col("inav_target").isNotNull())
            .join(h.filter(F.col("field") == "PX_LAST")
                  .select(F.col("ticker").alias("inav_target"), "date", F.col("value_num").alias("_inav")),
                  "inav_target"))
    both = (nav.select("fund_ticker", "date", "_nav", F.lit(None).cast("double").alias("_inav"))
            .unionByName(inav.select("fund_ticker", "date", F.lit(None).cast("double").alias("_nav"), "_inav")))
    series = both.groupBy("fund_ticker", "date").agg(
        F.min("_nav").alias("nav"), F.max("_nav").alias("_nav_hi"),
        F.min("_inav").alias("inav"), F.max("_inav").alias("_inav_hi"))
    clash = series.filter((F.col("nav") != F.col("_nav_hi")) | (F.col("inav") != F.col("_inav_hi")))
    first = clash.select("fund_ticker", "date").limit(1).collect()
    if first:
        raise ValidationError(f"fund {first[0].fund_ticker} has two values on {first[0].date}")
    meta = legs.select("fund_ticker", "nav_source", "nav_target", "inav_target")
    return series.join(meta, "fund_ticker").select("fund_ticker", "date", "nav", "inav", "nav_source",
                                                    "nav_target", "inav_target")


def etf_nav_history(spark: SparkSession, base: str, start="2024-01-01", end="2025-06-30") -> DataFrame:
    prepare(spark)
    req = usable_funds(nav_relationships(master_table(spark, base)))
    return nav_history(req, history_table(spark, base), _day(start), _day(end))


def shared_targets(relationships: DataFrame) -> DataFrame:
    """NAV or indicative NAV targets claimed by two or more funds, with the sorted fund list."""
    pairs = (relationships.select(F.col("nav_target").alias("target"), "fund_ticker")
             .unionByName(relationships.select(F.col("inav_target").alias("target"), "fund_ticker"))
             .filter(F.col("target").isNotNull() & F.col("fund_ticker").isNotNull()).distinct())
    return (pairs.groupBy("target").agg(F.count(F.lit(1)).alias("n_funds"),
                                        F.sort_array(F.collect_list("fund_ticker")).alias("funds"))
            .filter(F.col("n_funds") >= 2))


def ambiguous_nav_targets(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return shared_targets(nav_relationships(master_table(spark, base)))


# --------------------------------------------------------------------------- entitlements, unknown tickers

DEFAULT_GRANTS = (14001, 14002, 15010)


def entitlements(securities: DataFrame, grants) -> DataFrame:
    g = [int(x) for x in grants]
    return securities.select("security_id", "ticker", "entitlement_id",
                             F.coalesce(F.col("entitlement_id").isin(g), F.lit(False)).alias("entitled"))


def failed_entitlements(checked: DataFrame) -> DataFrame:
    """Distinct entitlement ids of the rows the user may not see."""
    return checked.filter(~F.col("entitled")).select("entitlement_id").distinct()


def entitlement_check(spark: SparkSession, base: str, grants=DEFAULT_GRANTS) -> DataFrame:
    prepare(spark)
    return entitlements(read_table(spark, base, "securities"), grants)


def unknown_tickers(ticks: DataFrame, history: DataFrame, master: DataFrame) -> DataFrame:
    """Feed tickers absent from the master, with where they appear, row counts and first sighting.

    The per-ticker summary of the feeds (one row per ticker, map-side combined)
    is checkpointed, so the check that some ticker is known and the result
    read the feeds once.
    """
    t = (ticks.groupBy(F.trim("ticker").alias("ticker"))
         .agg(F.count(F.lit(1)).alias("_tn"), F.min("event_time").alias("_tf")))
    h = (history.groupBy(F.trim("ticker").alias("ticker"))
         .agg(F.count(F.lit(1)).alias("_hn"), F.min("date").alias("_hd")))
    feed = t.join(h, "ticker", "full").checkpoint()
    known = master.filter(F.col("ticker").isNotNull()).select("ticker").distinct()
    if not feed.join(known, "ticker", "left_semi").limit(1).collect():
        raise ValidationError("no ticker of the feeds is known to the security master")
    out = feed.join(known, "ticker", "left_anti")
    src = (F.when(F.col("_tn").isNotNull() & F.col("_hn").isNotNull(), F.lit("both"))
           .when(F.col("_tn").isNotNull(), F.lit("ticks")).otherwise(F.lit("history")))
    return out.select("ticker", src.alias("source"),
                      (F.coalesce("_tn", F.lit(0)) + F.coalesce("_hn", F.lit(0))).cast("long").alias("n_rows"),
                      F.least(F.col("_tf"), F.col("_hd").cast("timestamp")).alias("first_seen"))


def unresolved_securities(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    work_dir(spark)
    return unknown_tickers(read_table(spark, base, "ticks"), read_table(spark, base, "field_history"),
                           master_table(spark, base))


# --------------------------------------------------------------------------- search and universes

MAX_RESULTS = 1000


def search(securities: DataFrame, query: str, asset_class: str | None = None, max_results: int = 20) -> DataFrame:
    """The first ``max_results`` instruments by ticker whose name or ticker contains ``query``, case-blind."""
    k = max(0, min(int(max_results), MAX_RESULTS))
    q = query.strip().lower()
    hit = F.lower("name").contains(q) | F.lower("ticker").contains(q)
    df = securities.filter(hit)
    if asset_class:
        df = df.filter(F.lower(F.trim("asset_class")) == asset_class.strip().lower())
    top = df.orderBy("ticker", "security_id").limit(k)
    rank = F.row_number().over(Window.orderBy("ticker", "security_id"))
    return top.select(rank.cast("int").alias("rank"), "ticker", F.trim("name").alias("name"), "asset_class",
                      "security_type")


def instrument_search(spark: SparkSession, base: str, query: str = "cap", asset_class: str | None = None,
                      max_results: int = 20) -> DataFrame:
    prepare(spark)
    return search(read_table(spark, base, "securities"), query, asset_class, max_results)


def bonds_in(master: DataFrame, currency: str = "USD") -> DataFrame:
    return (master.filter((F.col("asset_class") == "Corp") & (F.lower("currency") == currency.strip().lower()))
            .select("ticker", "name", "isin", "currency", "parent_ticker", "security_id"))


def bond_universe(spark: SparkSession, base: str, currency: str = "USD", active_only: bool = False) -> DataFrame:
    """Corporate bonds in ``currency``; ``active_only`` is accepted and has no effect."""
    prepare(spark)
    return bonds_in(master_table(spark, base), currency)


def coverage(master: DataFrame, history: DataFrame) -> DataFrame:
    """Equities of the master in its order, then those that only have history, each with the days its values span."""
    equities = lambda df, place: df.filter(is_equity("ticker")).select("ticker", place.cast("long").alias("place"))
    listed = stable_union(equities(master, F.col("security_id")), equities(history, F.lit(0)), ["ticker"], ["place"])
    spans = history.groupBy("ticker").agg(*date_span("date"), F.count_distinct("date").alias("n_days"))
    return listed.join(spans, "ticker", "left").select(
        "position", "ticker", F.col("in_first").alias("in_master"), "first_date", "last_date", F.coalesce("n_days", F.lit(0)).alias("n_days"))


def equity_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Which equities have history, from when to when, and which of them the master lacks."""
    prepare(spark)
    return coverage(master_table(spark, base), history_table(spark, base))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

def _clean(c: str) -> str:
    return f"CASE WHEN lower(trim({c})) IN ('', 'nan', 'n/a', '#n/a', 'null') THEN NULL ELSE trim({c}) END"


CLEAN_MASTER_SQL = f"""
SELECT security_id, {_clean('ticker')} AS ticker, regexp_replace({_clean('name')}, '\\s+', ' ', 'g') AS name,
       {_clean('asset_class')} AS asset_class, {_clean('security_type')} AS security_type,
       upper({_clean('isin')}) AS isin, {_clean('exchange_code')} AS exchange_code, {_clean('country')} AS country,
       {_clean('currency')} AS currency, {_clean('sector')} AS sector, {_clean('parent_ticker')} AS parent_ticker,
       {_clean('nav_ticker')} AS nav_ticker, {_clean('inav_ticker')} AS inav_ticker,
       {_clean('parsekyable_des')} AS parsekyable_des, entitlement_id, listed_date, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY updated_at DESC) AS rn FROM securities) s
WHERE rn = 1
"""

_EQUITY_SQL = """CASE WHEN {p} IS NULL OR trim({p}) = '' THEN NULL
     WHEN list_contains(string_split_regex(trim({p}), '\\s+'), 'Equity') THEN trim({p})
     WHEN len(string_split_regex(trim({p}), '\\s+')) = 1 THEN CASE WHEN {e} IS NOT NULL THEN trim({p}) || ' ' || {e} || ' Equity' END
     ELSE trim({p}) || ' Equity' END"""

ISIN_RESOLVE_SQL = f"""
WITH m AS ({CLEAN_MASTER_SQL}),
b AS (SELECT isin AS input_isin, parsekyable_des AS p, exchange_code AS e FROM
        (SELECT *, row_number() OVER (PARTITION BY isin ORDER BY security_id) AS k FROM m WHERE isin IS NOT NULL) x
      WHERE k = 1),
r AS (SELECT row_number() OVER (ORDER BY security_id) - 1 AS input_order, upper(trim(isin)) AS input_isin FROM securities),
j AS (SELECT r.input_order, r.input_isin, b.p, b.e, b.input_isin IS NOT NULL AS hit FROM r LEFT JOIN b USING (input_isin)),
k AS (SELECT *, {_EQUITY_SQL.format(p='p', e='e')} AS rt FROM j)
SELECT input_order, input_isin, '/ISIN/' || input_isin AS lookup_ticker, p AS parsekyable_des, e AS primary_exchange,
       rt AS resolved_ticker, CASE WHEN rt IS NOT NULL THEN 'resolved' ELSE 'unresolved' END AS status,
       CASE WHEN rt IS NOT NULL THEN NULL WHEN NOT hit THEN 'no match' ELSE 'no ticker' END AS error
FROM k
"""

ISSUER_ISINS_SQL = f"""
WITH m AS ({CLEAN_MASTER_SQL}),
t AS (SELECT ticker AS issuer_ticker, isin AS issuer_isin FROM
        (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY security_id) AS k FROM m WHERE ticker IS NOT NULL) x
      WHERE k = 1),
b AS (SELECT security_id, ticker AS bond_ticker, isin AS bond_isin, parent_ticker,
             CASE WHEN parent_ticker IS NULL THEN NULL
                  WHEN string_split_regex(trim(parent_ticker), '\\s+')[-1] = 'Equity' THEN parent_ticker
                  ELSE parent_ticker || ' Equity' END AS issuer_ticker
      FROM m WHERE asset_class = 'Corp')
SELECT b.*, t.issuer_isin, CASE WHEN t.issuer_isin IS NOT NULL THEN 'resolved' ELSE 'unresolved' END AS status
FROM b LEFT JOIN t USING (issuer_ticker)
"""

_INDEX_SQL = """CASE WHEN length(trim(regexp_replace(trim({c}), '(?i)(^|\\s+)index(\\s+index)*$', ''))) > 0
     THEN trim(regexp_replace(trim({c}), '(?i)(^|\\s+)index(\\s+index)*$', '')) || ' Index' END"""

NAV_RELATIONSHIPS_SQL = f"""
WITH m AS ({CLEAN_MASTER_SQL}),
c AS (SELECT ticker, bool_or(sector = 'Index' AND name IS NOT NULL) AS is_index FROM m WHERE ticker IS NOT NULL GROUP BY 1),
f AS (SELECT row_number() OVER (ORDER BY security_id) - 1 AS input_order, ticker AS fund_ticker,
             {_INDEX_SQL.format(c='nav_ticker')} AS nav_target, {_INDEX_SQL.format(c='inav_ticker')} AS inav_target
      FROM m WHERE security_type = 'ETP'),
j AS (SELECT f.*, cn.ticker IS NOT NULL AS nf, cn.is_index AS ni, ci.ticker IS NOT NULL AS inf_, ci.is_index AS ii
      FROM f LEFT JOIN c cn ON cn.ticker = f.nav_target LEFT JOIN c ci ON ci.ticker = f.inav_target),
v AS (SELECT *, CASE WHEN nav_target IS NOT NULL THEN coalesce(ni, false) END AS nav_valid,
                CASE WHEN inav_target IS NOT NULL THEN coalesce(ii, false) END AS inav_valid FROM j),
r AS (SELECT *, concat_ws('; ',
        CASE WHEN nav_valid = false THEN 'nav target ' || nav_target || CASE WHEN nf THEN ' not an index' ELSE ' not found' END END,
        CASE WHEN inav_valid = false THEN 'inav target ' || inav_target || CASE WHEN inf_ THEN ' not an index' ELSE ' not found' END END)
        AS rs FROM v)
SELECT input_order, fund_ticker, nav_target, nav_valid, inav_target, inav_valid, CASE WHEN rs <> '' THEN rs END AS reasons
FROM r
"""


def nav_snapshot_sql(history_sql: str, as_of: str = "2025-06-30") -> str:
    return f"""
WITH h AS ({history_sql}),
rel AS ({NAV_RELATIONSHIPS_SQL}),
q AS (SELECT fund_ticker, nav_target, inav_target, coalesce(nav_target, fund_ticker) AS nkey,
             CASE WHEN nav_target IS NOT NULL THEN 'PX_LAST' ELSE 'FUND_NET_ASSET_VAL' END AS nav_source
      FROM rel WHERE coalesce(nav_valid, true) AND coalesce(inav_valid, true)),
l AS (SELECT ticker, field, date, value_num FROM
        (SELECT *, row_number() OVER (PARTITION BY ticker, field ORDER BY date DESC) AS k FROM h
         WHERE date <= DATE '{as_of}' AND field IN ('PX_LAST', 'FUND_NET_ASSET_VAL') AND value_num IS NOT NULL) x
      WHERE k = 1)
SELECT q.fund_ticker, q.nav_target, n.value_num AS nav, n.date AS nav_date, q.nav_source, q.inav_target,
       i.value_num AS inav, i.date AS inav_date
FROM q LEFT JOIN l n ON n.ticker = q.nkey AND n.field = q.nav_source
       LEFT JOIN l i ON i.ticker = q.inav_target AND i.field = 'PX_LAST'
"""


def nav_history_sql(history_sql: str, start: str = "2024-01-01", end: str = "2025-06-30") -> str:
    return f"""
WITH h AS (SELECT * FROM ({history_sql}) x WHERE date BETWEEN DATE '{start}' AND DATE '{end}' AND value_num IS NOT NULL),
rel AS ({NAV_RELATIONSHIPS_SQL}),
q AS (SELECT fund_ticker, nav_target, inav_target, coalesce(nav_target, fund_ticker) AS nkey,
             CASE WHEN nav_target IS NOT NULL THEN 'PX_LAST' ELSE 'FUND_NET_ASSET_VAL' END AS nav_source
      FROM rel WHERE coalesce(nav_valid, true) AND coalesce(inav_valid, true)),
n AS (SELECT q.fund_ticker, h.date, h.value_num AS nav FROM q JOIN h ON h.ticker = q.nkey AND h.field = q.nav_source),
i AS (SELECT q.fund_ticker, h.date, h.value_num AS inav FROM q JOIN h ON h.ticker = q.inav_target AND h.field = 'PX_LAST'),
u AS (SELECT coalesce(n.fund_ticker, i.fund_ticker) AS fund_ticker, coalesce(n.date, i.date) AS date, n.nav, i.inav
      FROM n FULL JOIN i ON n.fund_ticker = i.fund_ticker AND n.date = i.date)
SELECT u.fund_ticker, u.date, u.nav, u.inav, q.nav_source, q.nav_target, q.inav_target
FROM u JOIN q USING (fund_ticker)
"""


AMBIGUOUS_NAV_TARGETS_SQL = f"""
WITH rel AS ({NAV_RELATIONSHIPS_SQL}),
p AS (SELECT DISTINCT target, fund_ticker FROM (SELECT nav_target AS target, fund_ticker FROM rel
      UNION ALL SELECT inav_target, fund_ticker FROM rel) x WHERE target IS NOT NULL AND fund_ticker IS NOT NULL)
SELECT target, count(*) AS n_funds, list_sort(list(fund_ticker)) AS funds FROM p GROUP BY 1 HAVING count(*) >= 2
"""

ENTITLEMENT_CHECK_SQL = """
SELECT security_id, ticker, entitlement_id, coalesce(entitlement_id IN (14001, 14002, 15010), false) AS entitled
FROM securities
"""

UNRESOLVED_SECURITIES_SQL = f"""
WITH m AS (SELECT DISTINCT ticker FROM ({CLEAN_MASTER_SQL}) x WHERE ticker IS NOT NULL),
t AS (SELECT trim(ticker) AS ticker, count(*) AS tn, min(event_time) AS tf FROM ticks GROUP BY 1),
h AS (SELECT trim(ticker) AS ticker, count(*) AS hn, min(date) AS hd FROM field_history GROUP BY 1),
f AS (SELECT coalesce(t.ticker, h.ticker) AS ticker, tn, tf, hn, hd FROM t FULL JOIN h ON t.ticker = h.ticker)
SELECT ticker, CASE WHEN tn IS NOT NULL AND hn IS NOT NULL THEN 'both' WHEN tn IS NOT NULL THEN 'ticks' ELSE 'history' END
         AS source,
       coalesce(tn, 0) + coalesce(hn, 0) AS n_rows, least(tf, CAST(hd AS TIMESTAMP)) AS first_seen
FROM f WHERE ticker NOT IN (SELECT ticker FROM m)
"""

INSTRUMENT_SEARCH_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ticker, security_id) AS INTEGER) AS rank, ticker, trim(name) AS name,
       asset_class, security_type
FROM (SELECT * FROM securities WHERE contains(lower(name), 'cap') OR contains(lower(ticker), 'cap')
      ORDER BY ticker, security_id LIMIT 20) x
"""

BOND_UNIVERSE_SQL = f"""
SELECT ticker, name, isin, currency, parent_ticker, security_id FROM ({CLEAN_MASTER_SQL}) m
WHERE asset_class = 'Corp' AND lower(currency) = 'usd'
"""


def equity_coverage_sql(history_sql: str) -> str:
    return f"""
WITH h AS ({history_sql}),
m AS (SELECT ticker, min(security_id) AS place FROM ({CLEAN_MASTER_SQL}) s WHERE contains(ticker, 'Equity') AND NOT contains(ticker, '=') GROUP BY ticker),
d AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_days FROM h
      WHERE contains(ticker, 'Equity') AND NOT contains(ticker, '=') GROUP BY ticker)
SELECT row_number() OVER (ORDER BY m.ticker IS NULL, m.place, ticker) - 1 AS position, ticker, m.ticker IS NOT NULL AS in_master,
       first_date, last_date, coalesce(n_days, 0) AS n_days
FROM m FULL JOIN d USING (ticker)
"""
