"""Implied volatility surfaces from dated history.

A surface is a set of field specs: each names a history field and says which
metric, tenor, point type and point it carries.  Specs come from presets
(moneyness ladders per tenor, 25-delta puts and calls) or from spec strings
``field|metric|tenor|point_type|point`` whose blank parts are inferred from
the field name.  The history rows of the spec fields are joined to the spec
table (small, one row per requested field) and scaled from percent;
derived rows add spot, dividend yield, the rate and, per tenor, the forward
S*exp((r-q)T) and discount exp(-rT), with q = 0 where no yield is loaded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.plans.ingest import clean_history
from tickweave.session import prepare
from tickweave.sources import read_table

SPOT_FIELD = "PX_LAST"
DEFAULT_DIVIDEND_YIELD_FIELD = "EQY_DVD_YLD_12M"
DEFAULT_PRESET = "MONEYNESS_30D"

# Fields of each preset: a ladder of moneyness points (percent of spot) for one tenor, or 25-delta puts and calls.
MONEYNESS_POINTS = [80.0, 90.0, 95.0, 100.0, 105.0, 110.0, 120.0]
PRESETS = {f"MONEYNESS_{tenor}": [f"{prefix}_IMPVOL_{p:.1f}%MNY_DF" for p in MONEYNESS_POINTS]
           for tenor, prefix in [("30D", "30DAY"), ("60D", "60DAY"), ("3M", "3MTH"), ("6M", "6MTH"), ("12M", "12MTH")]}
PRESETS["DELTA_1M_2M"] = ["1MTH_PUT_IMPVOL_25DELTA_DF", "1MTH_CALL_IMPVOL_25DELTA_DF",
                          "2MTH_PUT_IMPVOL_25DELTA_DF", "2MTH_CALL_IMPVOL_25DELTA_DF"]

# Parts of a volatility field's name. Names are tokens joined by '_'; a tenor and a side are whole tokens.
TENOR = r"(?:^|_)([0-9]+)(DAY|MTH|YR)(?:_|$)"
SIDE = r"(?:^|_)(PUT|CALL)(?:_|$)"
POINT = r"([0-9]+(?:\.[0-9]+)?)(%MNY|DELTA)"

# Metrics quoted in percent; they are divided by 100 for decimal output.
PERCENT_METRICS = ("implied_volatility", "risk_free_rate", "dividend_yield")

SURFACE_COLUMNS = ["ticker", "date", "metric", "tenor", "point_type", "point", "field", "value"]


def described(field: Column) -> dict[str, Column]:
    """What a field's name says of its metric, tenor, point type and point; null where it says nothing."""
    name = F.upper(field)

    def part(pattern: str, group: int) -> Column:
        return F.nullif(F.regexp_extract(name, pattern, group), F.lit(""))

    size, kind, side = part(POINT, 1).cast("double"), part(POINT, 2), F.lower(part(SIDE, 1))
    return {
        "metric": F.when(name.contains("VOL"), "implied_volatility").when(name.rlike("YLD|RATE"), "rate").otherwise("value"),
        "tenor": F.concat(part(TENOR, 1), F.left(part(TENOR, 2), F.lit(1))),
        "point_type": F.when(kind == "%MNY", "moneyness").when(kind == "DELTA", F.concat_ws("_", F.lit("delta"), side)),
        "point": F.when((kind == "DELTA") & (side == "put"), -size).otherwise(size),
    }


def tenor_years(tenor: Column) -> Column:
    """Year fraction of a tenor such as 30D, 6M or 1Y: days / 365.25, months / 12, years."""
    amount = F.regexp_extract(tenor, r"^\s*([0-9.]+)\s*[DdMmYy]\s*$", 1).try_cast("double")
    unit = F.upper(F.right(F.trim(tenor), F.lit(1)))
    return amount / F.when(unit == "D", 365.25).when(unit == "M", 12.0).when(unit == "Y", 1.0)


def requested(spark: SparkSession, presets: Sequence[str] = (), specs: Sequence[str] = ()) -> DataFrame:
    """One row per requested field: field, metric, tenor, point_type, point.

    A spec is ``field|metric|tenor|point_type|point``; parts left blank follow
    from the field's name.  Each field counts once, whatever its case, and the
    first request wins.  Without any request the default preset is taken.
    """
    unknown = [p for p in presets if p.strip().upper() not in PRESETS]
    if unknown:
        raise ValueError(f"unknown surface presets {unknown}; use {sorted(PRESETS)}")
    asked = [f for p in presets for f in PRESETS[p.strip().upper()]] + list(specs) or PRESETS[DEFAULT_PRESET]
    by_field = {a.split("|")[0].strip().upper(): a for a in reversed(asked)}
    parts = F.split("spec", r"\|")
    given = {c: F.nullif(F.trim(F.get(parts, F.lit(i))), F.lit("")) for i, c in enumerate(["field", "metric", "tenor", "point_type", "point"])}
    given["point"] = F.rtrim(given["point"], F.lit("%")).try_cast("double")
    inferred = described(given["field"])
    return spark.createDataFrame([(a,) for a in by_field.values()], "spec string").select(
        given["field"].alias("field"), *[F.coalesce(given[c], x).alias(c) for c, x in inferred.items()])


def surface(history: DataFrame, requests: DataFrame, start=None, end=None, as_decimal: bool = True,
            include_derived: bool = False, risk_free_rate: float | None = None,
            dividend_yield_field: str = DEFAULT_DIVIDEND_YIELD_FIELD) -> DataFrame:
    """Surface rows (ticker, date, metric, tenor, point_type, point, field, value) from clean history.

    ``history`` has (ticker, date, field, value_num) with upper-case fields;
    ``requests`` comes from :func:`requested`.  Without ``start`` or ``end`` the
    history is taken from its first or to its last day.  A rate above 1 in
    magnitude is in percent.
    """
    h = history.filter(F.col("value_num").isNotNull())
    if start is not None:
        h = h.filter(F.col("date") >= F.lit(_date(start)))
    if end is not None:
        h = h.filter(F.col("date") <= F.lit(_date(end)))
    scale = F.lit(100.0) if as_decimal else F.lit(1.0)
    # One row per requested field: a request list, broadcast to the history scan.
    pts = h.join(F.broadcast(requests.withColumnRenamed("field", "spec_field")), F.col("field") == F.upper("spec_field"))
    pts = pts.withColumn("_percent", F.col("metric").isin(*PERCENT_METRICS))
    value = F.when(F.col("_percent"), F.col("value_num") / scale).otherwise(F.col("value_num"))
    rows = pts.select("ticker", "date", "metric", "tenor", "point_type", "point",
                      F.col("spec_field").alias("field"), value.alias("value"))
    if not include_derived:
        return rows
    dy_key = dividend_yield_field.upper()
    spot = h.filter(F.col("field") == SPOT_FIELD).select("ticker", "date", F.col("value_num").alias("_s"))
    dy = h.filter(F.col("field") == dy_key).select("ticker", "date", (F.col("value_num") / scale).alias("_q"))
    base = spot.join(dy, ["ticker", "date"], "left")
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("double")

    def derived(metric, field, val, tenor=null_s):
        return base.select("ticker", "date", F.lit(metric).alias("metric"), tenor.alias("tenor"),
                           null_s.alias("point_type"), null_d.alias("point"), F.lit(field).alias("field"),
                           val.alias("value"))

    parts = [rows, derived("spot", SPOT_FIELD, F.col("_s")),
             derived("dividend_yield", dividend_yield_field, F.col("_q")).filter(F.col("value").isNotNull())]
    r = risk_free_rate
    if r is not None:
        r = r / (100 if abs(r) > 1 else 1)
        # As many tenors as were asked for.
        tenors = requests.select("tenor", tenor_years(F.col("tenor")).alias("y")).filter("y is not null").distinct().collect()
        parts.append(derived("risk_free_rate", "risk_free_rate", F.lit(float(r))))
        if tenors:
            per = base.select("ticker", "date", "_s", "_q", F.inline(F.array(*[
                F.struct(F.lit(t).alias("_t"), F.lit(float(y)).alias("_y")) for t, y in tenors])))
            q = F.coalesce(F.col("_q"), F.lit(0.0))
            fwd = F.col("_s") * F.exp((F.lit(float(r)) - q) * F.col("_y"))
            disc = F.exp(F.lit(-float(r)) * F.col("_y"))
            for metric, val in (("forward", fwd), ("discount", disc)):
                parts.append(per.select("ticker", "date", F.lit(metric).alias("metric"), F.col("_t").alias("tenor"),
                                        null_s.alias("point_type"), null_d.alias("point"),
                                        F.lit(metric).alias("field"), val.alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*SURFACE_COLUMNS)


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def volatility_history(spark: SparkSession, base: str) -> DataFrame:
    """Clean history of prices, implied volatilities and dividend yields."""
    raw = read_table(spark, base, "field_history").unionByName(read_table(spark, base, "vol_history"))
    return clean_history(raw)[0]


def vol_surface(spark: SparkSession, base: str, presets: Sequence[str] = ("MONEYNESS_30D", "DELTA_1M_2M"),
                specs: Sequence[str] = (), start=None, end=None, as_decimal: bool = True,
                include_derived: bool = True, risk_free_rate: float | None = 4.25,
                dividend_yield_field: str = DEFAULT_DIVIDEND_YIELD_FIELD) -> DataFrame:
    """Surface rows of every ticker over the whole history, or over [start, end], derived rows included."""
    prepare(spark)
    return surface(volatility_history(spark, base), requested(spark, presets, specs), start, end, as_decimal,
                   include_derived, risk_free_rate, dividend_yield_field)
