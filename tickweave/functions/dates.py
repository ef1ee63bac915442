"""Date, period and time-of-day expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = ("D", "W", "M", "Q", "S", "Y")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def period_start(date, periodicity: str) -> Column:
    """First day of the calendar period holding ``date`` (ISO weeks start Monday)."""
    d = _c(date)
    p = periodicity.upper()
    if p == "D":
        return d
    if p == "W":
        return F.date_trunc("week", d).cast("date")
    if p == "M":
        return F.trunc(d, "month")
    if p == "Q":
        return F.trunc(d, "quarter")
    if p == "S":
        return F.make_date(F.year(d), F.when(F.month(d) <= 6, 1).otherwise(7), F.lit(1))
    if p == "Y":
        return F.trunc(d, "year")
    raise ValueError(f"unknown periodicity {periodicity!r}; use one of {PERIODS}")


def period_end(date, periodicity: str) -> Column:
    """Last calendar day of the period holding ``date`` (Sunday for weeks)."""
    p = periodicity.upper()
    start = period_start(date, p)
    months = {"M": 1, "Q": 3, "S": 6, "Y": 12}
    if p == "D":
        return start
    if p == "W":
        return F.date_add(start, 6)
    return F.date_sub(F.add_months(start, months[p]), 1)


def period_label(date, periodicity: str) -> Column:
    """yyyy, yyyyH1/H2, yyyyQn, yyyy-MM, ISO yyyy-Www, or yyyy-MM-dd."""
    d = _c(date)
    p = periodicity.upper()
    if p == "Y":
        return F.date_format(d, "yyyy")
    if p == "S":
        return F.concat(F.date_format(d, "yyyy"), F.when(F.month(d) <= 6, "H1").otherwise("H2"))
    if p == "Q":
        return F.concat(F.date_format(d, "yyyy"), F.lit("Q"), F.quarter(d).cast("string"))
    if p == "M":
        return F.date_format(d, "yyyy-MM")
    if p == "W":
        week_year = F.year(F.date_add(F.date_trunc("week", d).cast("date"), 3))
        return F.concat(week_year.cast("string"), F.lit("-W"), F.lpad(F.weekofyear(d).cast("string"), 2, "0"))
    if p == "D":
        return F.date_format(d, "yyyy-MM-dd")
    raise ValueError(f"unknown periodicity {periodicity!r}; use one of {PERIODS}")


def minutes_of_day(text) -> Column:
    """Minutes after midnight from 'HH:MM' or 'HHMM' text; null when malformed."""
    t = F.regexp_replace(F.trim(_c(text)), ":", "")
    ok = t.rlike(r"^[0-9]{3,4}$")
    t = F.lpad(t, 4, "0")
    h = F.substring(t, 1, 2).cast("int")
    m = F.substring(t, 3, 2).cast("int")
    return F.when(ok & (h < 24) & (m < 60), h * 60 + m)


def hhmm(minutes) -> Column:
    """'HH:MM' text of minutes after midnight, taken modulo 24 hours."""
    m = F.pmod(_c(minutes), F.lit(1440))
    return F.concat(F.lpad(F.floor(m / 60).cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(F.pmod(m, F.lit(60)).cast("string"), 2, "0"))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), _c(ts)))


def relative_offset_seconds(offset: str) -> int:
    """Seconds in a relative offset such as -3h, -2d, -1w or -1m (a month is 30 days)."""
    import re

    m = re.fullmatch(r"\s*([+-]?\d+)\s*([smhdwM]|m)\s*", offset)
    if not m:
        raise ValueError(f"bad relative offset {offset!r}")
    n, unit = int(m.group(1)), m.group(2)
    scale = {"s": 1, "h": 3600, "d": 86400, "w": 7 * 86400, "m": 30 * 86400, "M": 30 * 86400}[unit]
    return n * scale
