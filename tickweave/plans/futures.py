"""Futures: ticker grammar, n-th contract resolution, active contract choice, curves with carry.

Resolution never pairs every request with every contract: contracts are
ranked by maturity once, an as-of lookup finds how many have matured by the
request date, and an equi-join on rank picks the n-th one after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.functions.instruments import SPECIFIC_CONTRACT, code_of_month, first_token, last_token, month_of_code
from tickweave.operators.asof import asof_dated
from tickweave.plans.ingest import history_table
from tickweave.session import prepare
from tickweave.sources import read_table


def month_ends(start: str, end: str):
    """Column of the month-end dates from ``start`` to ``end`` (an array literal of bounded size)."""
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    out = []
    y, m = s.year, s.month
    while True:
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        d = nxt - dt.timedelta(days=1)
        if d > e:
            break
        if d >= s:
            out.append(d)
        y, m = nxt.year, nxt.month
    return F.array(*[F.lit(d) for d in out])


def parse_contract_tickers(tickers: DataFrame, col: str = "ticker") -> DataFrame:
    """Root, month code, month, year digits, generic index and asset of futures tickers."""
    t = first_token(col)
    spec = t.rlike(SPECIFIC_CONTRACT)
    pat = r"^(.+)([FGHJKMNQUVXZ])([0-9]{1,2})$"
    code = F.regexp_extract(t, pat, 2)
    gen = F.regexp_extract(t, r"^(.*[^0-9])([0-9])$", 2)
    return tickers.select(
        F.col(col).alias("ticker"), spec.alias("is_specific"),
        F.when(spec, F.regexp_extract(t, pat, 1)).alias("root"),
        F.when(spec, code).alias("month_code"),
        F.when(spec, month_of_code(code)).alias("month"),
        F.when(spec, F.regexp_extract(t, pat, 3)).alias("year_digits"),
        F.when(~spec & (gen != ""), gen.cast("int")).alias("generic_index"),
        last_token(col).alias("asset"))


def contract_ticker_parse(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    ch = read_table(spark, base, "futures_chain")
    names = (ch.select(F.trim("generic_ticker").alias("ticker"))
             .unionByName(ch.select(F.trim("contract_ticker").alias("ticker")))
             .filter(F.col("ticker").isNotNull()).distinct())
    return parse_contract_tickers(names)


def ranked_contracts(chain: DataFrame) -> DataFrame:
    """Distinct contracts per generic with a maturity, ranked 1.. by (maturity, ticker)."""
    c = (chain.filter(F.col("last_tradeable_dt").isNotNull())
         .groupBy("generic_ticker", "contract_ticker").agg(F.min("last_tradeable_dt").alias("last_tradeable_dt")))
    w = Window.partitionBy("generic_ticker").orderBy("last_tradeable_dt", "contract_ticker")
    return c.withColumn("rank", F.row_number().over(w))


def nth_contracts(requests: DataFrame, chain: DataFrame) -> DataFrame:
    """For requests (generic_ticker, as_of_date, n): the n-th contract maturing strictly after the date."""
    ranked = ranked_contracts(chain)
    matured = asof_dated(requests, ranked, "generic_ticker", "generic_ticker", "as_of_date", "last_tradeable_dt",
                         "rank", "_m", tiebreak="rank")
    want = matured.withColumn("rank", F.coalesce(F.col("_mvalue"), F.lit(0)) + F.col("n")).drop("_mvalue", "_mdate")
    return want.join(ranked, ["generic_ticker", "rank"], "left").drop("rank")


def futures_requests(chain: DataFrame, start="2024-01-31", end="2025-06-30", ns=(1, 2, 3)) -> DataFrame:
    gens = chain.select("generic_ticker").distinct()
    return gens.select("generic_ticker", F.explode(month_ends(start, end)).alias("as_of_date"),
                       F.explode(F.array(*[F.lit(n) for n in ns])).alias("n"))


def futures_nth_contract(spark: SparkSession, base: str, ns=(1, 2, 3)) -> DataFrame:
    prepare(spark)
    chain = read_table(spark, base, "futures_chain")
    out = nth_contracts(futures_requests(chain, ns=ns), chain)
    return out.select("generic_ticker", "as_of_date", F.col("n").cast("int"), "contract_ticker", "last_tradeable_dt")


# A contract may stop trading some months before the month it is named for.
NAMED_AHEAD = 3


def generated_candidates(requests: DataFrame, until: dt.date, today: dt.date | None = None) -> DataFrame:
    """Contract tickers a generic may resolve to when no chain is listed.

    ``requests`` has (generic_ticker, as_of_date, n, cycle).  Candidates are
    the months from the as-of date's to that of ``until`` whose code is in the
    cycle (all months when the cycle is blank), as root + month code + year +
    asset, the year in one digit when ``today`` is given and the as-of date
    lies in its month, else in two.
    """
    cycle = F.upper(F.trim(F.coalesce(F.col("cycle"), F.lit(""))))
    first = F.trunc("as_of_date", "month")
    ahead = F.greatest(F.lit(0), F.months_between(F.trunc(F.lit(until), "month"), first).cast("int"))
    r = requests.select("generic_ticker", "as_of_date", "n", cycle.alias("_cycle"), F.explode(F.sequence(F.lit(0), ahead)).alias("_off"))
    r = r.withColumn("_month", F.add_months(first, F.col("_off"))).withColumn("_code", code_of_month(F.month("_month")))
    r = r.filter((F.col("_cycle") == "") | (F.instr(F.col("_cycle"), F.col("_code")) > 0))
    year = F.year("_month")
    one_digit = F.lit(False) if today is None else first == F.trunc(F.lit(today), "month")
    digits = F.when(one_digit, (year % 10).cast("string")).otherwise(F.lpad((year % 100).cast("string"), 2, "0"))
    root = F.regexp_extract(first_token("generic_ticker"), r"^(.*[^0-9])[0-9]+$", 1)
    return r.select("generic_ticker", "as_of_date", "n",
                    F.concat(root, F.col("_code"), digits, F.lit(" "), last_token("generic_ticker")).alias("contract_ticker"))


def nth_generated(requests: DataFrame, maturities: DataFrame, today: dt.date | None = None) -> DataFrame:
    """n-th contract per request among generated candidates maturing strictly after the date.

    ``maturities`` has (contract_ticker, last_tradeable_dt); candidates
    without a known maturity drop out.  Fewer than n valid candidates gives
    a null contract.  One row per request.  Candidates reach as far as the
    known maturities do, so no contract is out of reach.
    """
    latest = maturities.agg(F.add_months(F.max("last_tradeable_dt"), NAMED_AHEAD).alias("d")).first().d
    m = (maturities.filter(F.col("last_tradeable_dt").isNotNull())
         .groupBy("contract_ticker").agg(F.min("last_tradeable_dt").alias("last_tradeable_dt")))
    c = generated_candidates(requests, latest or dt.date.min, today).join(m, "contract_ticker")
    c = c.filter(F.col("last_tradeable_dt") > F.col("as_of_date"))
    w = Window.partitionBy("generic_ticker", "as_of_date", "n").orderBy("last_tradeable_dt", "contract_ticker")
    hit = c.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == F.col("n"))
    keys = requests.select("generic_ticker", "as_of_date", "n")
    return keys.join(hit.select("generic_ticker", "as_of_date", "n", "contract_ticker", "last_tradeable_dt"),
                     ["generic_ticker", "as_of_date", "n"], "left")


def futures_nth_generated(spark: SparkSession, base: str, ns=(1, 2, 3)) -> DataFrame:
    """n-th contracts resolved from the generics' month cycles, with maturities looked up in the chain."""
    prepare(spark)
    chain = read_table(spark, base, "futures_chain")
    cycles = chain.groupBy("generic_ticker").agg(F.max("cycle").alias("cycle"))
    req = futures_requests(chain, ns=ns).join(cycles, "generic_ticker")
    out = nth_generated(req, chain.select("contract_ticker", "last_tradeable_dt"))
    return out.select("generic_ticker", "as_of_date", F.col("n").cast("int"), "contract_ticker", "last_tradeable_dt")


def active_contracts(requests: DataFrame, chain: DataFrame, history: DataFrame, lookback_days: int = 10) -> DataFrame:
    """Active contract per (generic_ticker, as_of_date): mapped current contract, else maturity and volume rule.

    Front and second contracts come from one n-th contract pass, and both of
    their volumes from one as-of look-up, keyed by contract; a group-by per
    request puts them side by side.
    """
    mapping = history.filter(F.col("field") == "FUT_CUR_GEN_TICKER").select("ticker", "date", "value_text")
    volume = history.filter((F.col("field") == "PX_VOLUME") & F.col("value_num").isNotNull()).select(
        "ticker", "date", "value_num")
    req = requests.select("generic_ticker", "as_of_date")
    lo = F.date_sub("as_of_date", lookback_days)
    mapped = asof_dated(req, mapping, "generic_ticker", "ticker", "as_of_date", "date", "value_text", "_map")
    mapped = mapped.withColumn("mapped", F.when(F.col("_mapdate") >= lo, F.col("_mapvalue"))).drop("_mapvalue", "_mapdate")
    legs = nth_contracts(req.select("*", F.explode(F.array(F.lit(1), F.lit(2))).alias("n")), chain)
    legs = asof_dated(legs, volume, "contract_ticker", "ticker", "as_of_date", "date", "value_num", "_v")
    recent = F.when(F.col("_vdate") >= lo, F.col("_vvalue"))
    leg = lambda n, c: F.max(F.when(F.col("n") == n, c))
    both = legs.groupBy("generic_ticker", "as_of_date").agg(
        leg(1, F.col("contract_ticker")).alias("front"), leg(1, F.col("last_tradeable_dt")).alias("front_ltd"),
        leg(2, F.col("contract_ticker")).alias("second"), leg(1, recent).alias("fv"), leg(2, recent).alias("sv"))
    rows = mapped.join(both, ["generic_ticker", "as_of_date"], "left")
    fv, sv = F.col("fv"), F.col("sv")
    month = lambda c: F.year(c) * 12 + F.month(c)
    rolled = F.col("front_ltd").isNotNull() & (month(F.col("as_of_date")) >= month(F.col("front_ltd")))
    candidate = F.when(rolled, F.col("second")).otherwise(F.col("front"))
    by_volume = F.when(sv.isNotNull() & (fv.isNull() | (sv > fv)), F.col("second")).otherwise(candidate)
    return rows.select("generic_ticker", "as_of_date",
                       F.coalesce(F.col("mapped"), by_volume).alias("contract_ticker"),
                       F.when(F.col("mapped").isNotNull(), F.lit("mapped")).otherwise(F.lit("rule")).alias("source"))


def active_futures_contract(spark: SparkSession, base: str, lookback_days: int = 10) -> DataFrame:
    prepare(spark)
    chain = read_table(spark, base, "futures_chain")
    req = futures_requests(chain, ns=(1,)).drop("n")
    return active_contracts(req, chain, history_table(spark, base), lookback_days)


def curve(chain: DataFrame, quotes: DataFrame, max_contracts: int | None = None) -> DataFrame:
    """Ordered contracts per generic with bid, ask, mid and annualised carry to the previous point.

    prev mid and prev expiry are each the latest non-null value among lower
    generic numbers, taken independently.
    """
    c = chain.groupBy("generic_ticker", "contract_ticker").agg(
        F.min("chain_position").alias("_pos"), F.min("last_tradeable_dt").alias("last_tradeable_dt"))
    if max_contracts and max_contracts > 0:
        c = c.withColumn("_r", F.row_number().over(Window.partitionBy("generic_ticker").orderBy("_pos", "contract_ticker")))
        c = c.filter(F.col("_r") <= max_contracts).drop("_r")
    w = Window.partitionBy("generic_ticker").orderBy(F.col("last_tradeable_dt").asc_nulls_first(), "_pos", "contract_ticker")
    c = c.withColumn("generic_number", F.row_number().over(w).cast("int"))
    c = c.join(quotes, "contract_ticker", "left")
    mid = F.when(F.col("px_bid").isNotNull() & F.col("px_ask").isNotNull(), (F.col("px_bid") + F.col("px_ask")) / 2)
    c = c.withColumn("mid", mid)
    prev = Window.partitionBy("generic_ticker").orderBy("generic_number").rowsBetween(Window.unboundedPreceding, -1)
    c = (c.withColumn("_pm", F.last("mid", ignorenulls=True).over(prev))
         .withColumn("_pe", F.last("last_tradeable_dt", ignorenulls=True).over(prev)))
    days = F.datediff("last_tradeable_dt", "_pe")
    carry = F.when(F.col("mid").isNotNull() & F.col("_pm").isNotNull() & (F.col("_pm") != 0) & (days > 0),
                   (F.col("mid") / F.col("_pm") - 1) / (days / F.lit(365.25)))
    return c.select(F.col("generic_ticker").alias("source_ticker"), "contract_ticker", "generic_number", "px_bid",
                    "px_ask", "last_tradeable_dt", "mid", carry.alias("annualized_carry"))


def futures_curve(spark: SparkSession, base: str, as_of="2025-03-14", max_contracts: int | None = None) -> DataFrame:
    prepare(spark)
    d = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    h = history_table(spark, base).filter((F.col("date") == F.lit(d)) & F.col("field").isin("PX_BID", "PX_ASK"))
    q = (h.groupBy(F.col("ticker").alias("contract_ticker"))
         .agg(F.max(F.when(F.col("field") == "PX_BID", F.col("value_num"))).alias("px_bid"),
              F.max(F.when(F.col("field") == "PX_ASK", F.col("value_num"))).alias("px_ask")))
    return curve(read_table(spark, base, "futures_chain"), q, max_contracts)


def contract_mids(history: DataFrame) -> DataFrame:
    """(contract_ticker, date, mid) of the days on which a contract has a bid, an ask and a mid above 0."""
    side = lambda field: F.max(F.when(F.col("field") == field, F.col("value_num")))
    quotes = (history.filter(F.col("field").isin("PX_BID", "PX_ASK")).groupBy(F.col("ticker").alias("contract_ticker"), "date")
              .agg(((side("PX_BID") + side("PX_ASK")) / 2).alias("mid")))
    return quotes.filter(F.col("mid") > 0)


def roll_factors(rolls: DataFrame, mids: DataFrame) -> DataFrame:
    """``rolls`` (generic_ticker, date, old, new) with ``factor``: new over old mid on the last earlier day that has both.

    Each pair of contracts is compared once, however many generics roll over it. Rolls without such a day are left out.
    """
    pairs = rolls.select("old", "new").distinct()
    price = lambda name: mids.select(F.col("contract_ticker").alias(name), "date", F.col("mid").alias(f"{name}_mid"))
    both = pairs.join(price("new"), "new").join(price("old"), ["old", "date"])
    ratios = both.select("old", "new", F.col("date").alias("day"), (F.col("new_mid") / F.col("old_mid")).alias("ratio"))
    return (rolls.join(ratios, ["old", "new"]).filter(F.col("day") < F.col("date"))
            .groupBy("generic_ticker", "date").agg(F.max_by("ratio", "day").alias("factor")))


def continuous_series(history: DataFrame) -> DataFrame:
    """Prices of each generic's current contracts in one series, earlier ones scaled by the price ratio at every later roll."""
    mids = contract_mids(history)
    current = history.filter(F.col("field") == "FUT_CUR_GEN_TICKER").select(
        F.col("ticker").alias("generic_ticker"), "date", F.col("value_text").alias("contract_ticker"))
    in_time = Window.partitionBy("generic_ticker").orderBy("date")
    rows = current.join(mids, ["contract_ticker", "date"]).withColumn("old", F.lag("contract_ticker").over(in_time))
    rows = rows.withColumn("rolled", F.coalesce(F.col("old") != F.col("contract_ticker"), F.lit(False)))
    rolls = rows.filter("rolled").select("generic_ticker", "date", "old", F.col("contract_ticker").alias("new"))
    rows = rows.join(roll_factors(rolls, mids), ["generic_ticker", "date"], "left").withColumn("roll_factor", F.coalesce("factor", F.lit(1.0)))
    later = Window.partitionBy("generic_ticker").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    scale = F.exp(F.coalesce(F.sum(F.log("roll_factor")).over(later), F.lit(0.0)))
    return rows.select("generic_ticker", "date", "contract_ticker", "mid", "rolled", "roll_factor", (F.col("mid") * scale).alias("adjusted"))


def futures_continuous_series(spark: SparkSession, base: str) -> DataFrame:
    """Continuous price series of every generic future, for returns that don't jump when the contract changes."""
    prepare(spark)
    return continuous_series(history_table(spark, base))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

FUTURES_NTH_CONTRACT_SQL = """
WITH c AS (SELECT generic_ticker, contract_ticker, min(last_tradeable_dt) AS ltd FROM futures_chain
           WHERE last_tradeable_dt IS NOT NULL GROUP BY ALL),
d AS (SELECT CAST(unnest(generate_series(DATE '2024-02-01', DATE '2025-07-01', INTERVAL 1 MONTH)) AS DATE) - 1 AS as_of_date),
r AS (SELECT DISTINCT generic_ticker, as_of_date, n FROM futures_chain, d, (VALUES (1), (2), (3)) v(n)),
k AS (SELECT r.generic_ticker, r.as_of_date, r.n, c.contract_ticker, c.ltd,
             row_number() OVER (PARTITION BY r.generic_ticker, r.as_of_date, r.n ORDER BY c.ltd, c.contract_ticker) AS k
      FROM r LEFT JOIN c ON c.generic_ticker = r.generic_ticker AND c.ltd > r.as_of_date)
SELECT r.generic_ticker, r.as_of_date, r.n, k.contract_ticker, k.ltd AS last_tradeable_dt
FROM r LEFT JOIN k ON k.generic_ticker = r.generic_ticker AND k.as_of_date = r.as_of_date AND k.n = r.n AND k.k = r.n
"""

_MONTH_END_REQUESTS_SQL = """
SELECT DISTINCT generic_ticker, as_of_date FROM futures_chain,
  (SELECT CAST(unnest(generate_series(DATE '2024-02-01', DATE '2025-07-01', INTERVAL 1 MONTH)) AS DATE) - 1
   AS as_of_date) d
"""

_CONTRACTS_AFTER_SQL = """
SELECT r.generic_ticker, r.as_of_date, c.contract_ticker, c.ltd,
       row_number() OVER (PARTITION BY r.generic_ticker, r.as_of_date ORDER BY c.ltd, c.contract_ticker) AS k
FROM r JOIN (SELECT generic_ticker, contract_ticker, min(last_tradeable_dt) AS ltd FROM futures_chain
             WHERE last_tradeable_dt IS NOT NULL GROUP BY ALL) c
  ON c.generic_ticker = r.generic_ticker AND c.ltd > r.as_of_date
"""


def active_futures_contract_sql(history_sql: str) -> str:
    return f"""
WITH h AS ({history_sql}),
r AS ({_MONTH_END_REQUESTS_SQL}),
k AS ({_CONTRACTS_AFTER_SQL}),
m AS (SELECT r.generic_ticker, r.as_of_date, arg_max(h.value_text, h.date) AS mapped
      FROM r JOIN h ON h.ticker = r.generic_ticker AND h.field = 'FUT_CUR_GEN_TICKER'
                   AND h.date BETWEEN r.as_of_date - 10 AND r.as_of_date GROUP BY ALL),
v AS (SELECT ticker, date, value_num FROM h WHERE field = 'PX_VOLUME' AND value_num IS NOT NULL),
x AS (SELECT r.generic_ticker, r.as_of_date, m.mapped, f.contract_ticker AS front, f.ltd AS front_ltd,
             s.contract_ticker AS second
      FROM r LEFT JOIN m ON m.generic_ticker = r.generic_ticker AND m.as_of_date = r.as_of_date
             LEFT JOIN k f ON f.generic_ticker = r.generic_ticker AND f.as_of_date = r.as_of_date AND f.k = 1
             LEFT JOIN k s ON s.generic_ticker = r.generic_ticker AND s.as_of_date = r.as_of_date AND s.k = 2),
y AS (SELECT x.*,
             (SELECT arg_max(value_num, date) FROM v WHERE v.ticker = x.front
                AND v.date BETWEEN x.as_of_date - 10 AND x.as_of_date) AS fv,
             (SELECT arg_max(value_num, date) FROM v WHERE v.ticker = x.second
                AND v.date BETWEEN x.as_of_date - 10 AND x.as_of_date) AS sv
      FROM x)
SELECT generic_ticker, as_of_date,
       coalesce(mapped, CASE WHEN sv IS NOT NULL AND (fv IS NULL OR sv > fv) THEN second
                             WHEN front_ltd IS NOT NULL AND year(as_of_date) * 12 + month(as_of_date)
                                  >= year(front_ltd) * 12 + month(front_ltd) THEN second
                             ELSE front END) AS contract_ticker,
       CASE WHEN mapped IS NOT NULL THEN 'mapped' ELSE 'rule' END AS source
FROM y
"""


def futures_curve_sql(history_sql: str, as_of: str = "2025-03-14") -> str:
    return f"""
WITH h AS ({history_sql}),
c0 AS (SELECT generic_ticker, contract_ticker, min(chain_position) AS pos, min(last_tradeable_dt) AS ltd
       FROM futures_chain GROUP BY ALL),
c AS (SELECT *, row_number() OVER (PARTITION BY generic_ticker ORDER BY ltd ASC NULLS FIRST, pos, contract_ticker) AS gn
      FROM c0),
q AS (SELECT ticker AS contract_ticker, max(CASE WHEN field = 'PX_BID' THEN value_num END) AS px_bid,
             max(CASE WHEN field = 'PX_ASK' THEN value_num END) AS px_ask
      FROM h WHERE date = DATE '{as_of}' AND field IN ('PX_BID', 'PX_ASK') GROUP BY 1),
j AS (SELECT c.*, q.px_bid, q.px_ask,
             CASE WHEN q.px_bid IS NOT NULL AND q.px_ask IS NOT NULL THEN (q.px_bid + q.px_ask) / 2 END AS mid
      FROM c LEFT JOIN q USING (contract_ticker)),
p AS (SELECT *,
             last_value(mid IGNORE NULLS) OVER (PARTITION BY generic_ticker ORDER BY gn
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm,
             last_value(ltd IGNORE NULLS) OVER (PARTITION BY generic_ticker ORDER BY gn
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
      FROM j)
SELECT generic_ticker AS source_ticker, contract_ticker, gn AS generic_number, px_bid, px_ask,
       ltd AS last_tradeable_dt, mid,
       CASE WHEN mid IS NOT NULL AND pm IS NOT NULL AND pm <> 0 AND (ltd - pe) > 0
            THEN (mid / pm - 1) / ((ltd - pe) / 365.25) END AS annualized_carry
FROM p
"""


CONTRACT_TICKER_PARSE_SQL = r"""
WITH t AS (SELECT DISTINCT trim(x) AS ticker FROM
             (SELECT generic_ticker AS x FROM futures_chain UNION ALL SELECT contract_ticker FROM futures_chain)
           WHERE x IS NOT NULL),
p AS (SELECT ticker, string_split_regex(trim(ticker), '\s+') AS toks FROM t),
q AS (SELECT ticker, toks[1] AS f, toks[len(toks)] AS asset,
             regexp_matches(toks[1], '^(.{2,}[FGHJKMNQUVXZ][0-9]|.+[FGHJKMNQUVXZ][0-9]{2})$') AS spec FROM p)
SELECT ticker, spec AS is_specific,
       CASE WHEN spec THEN regexp_extract(f, '^(.+)([FGHJKMNQUVXZ])([0-9]{1,2})$', 1) END AS root,
       CASE WHEN spec THEN regexp_extract(f, '^(.+)([FGHJKMNQUVXZ])([0-9]{1,2})$', 2) END AS month_code,
       CASE WHEN spec THEN strpos('FGHJKMNQUVXZ', regexp_extract(f, '^(.+)([FGHJKMNQUVXZ])([0-9]{1,2})$', 2)) END
         AS month,
       CASE WHEN spec THEN regexp_extract(f, '^(.+)([FGHJKMNQUVXZ])([0-9]{1,2})$', 3) END AS year_digits,
       CASE WHEN NOT spec AND regexp_extract(f, '^(.*[^0-9])([0-9])$', 2) <> ''
            THEN CAST(regexp_extract(f, '^(.*[^0-9])([0-9])$', 2) AS INTEGER) END AS generic_index,
       asset
FROM q
"""


def continuous_series_sql(history_sql: str) -> str:
    return f"""
WITH h AS ({history_sql}),
m AS (SELECT b.ticker, b.date, (b.value_num + a.value_num) / 2 AS mid FROM h b JOIN h a ON a.ticker = b.ticker AND a.date = b.date
      WHERE b.field = 'PX_BID' AND a.field = 'PX_ASK' AND b.value_num + a.value_num > 0),
r AS (SELECT h.ticker AS g, h.date, h.value_text AS c, m.mid, lag(h.value_text) OVER (PARTITION BY h.ticker ORDER BY h.date) AS old
      FROM h JOIN m ON m.ticker = h.value_text AND m.date = h.date WHERE h.field = 'FUT_CUR_GEN_TICKER'),
f AS (SELECT r.*, CASE WHEN old <> c THEN (SELECT arg_max(n.mid / o.mid, n.date) FROM m n JOIN m o ON o.date = n.date
                                           WHERE n.ticker = r.c AND o.ticker = r.old AND n.date < r.date) END AS factor FROM r)
SELECT g AS generic_ticker, date, c AS contract_ticker, mid, coalesce(old <> c, false) AS rolled, coalesce(factor, 1.0) AS roll_factor,
       mid * coalesce(product(coalesce(factor, 1.0)) OVER (PARTITION BY g ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1.0)
         AS adjusted
FROM f
"""
