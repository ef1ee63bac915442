"""Ticker grammar: futures month codes, specific contracts, FX pairs, index and equity tickers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Futures month codes, January to December.
MONTH_CODES = "FGHJKMNQUVXZ"

# A specific contract's first token: a root of at least two characters, a month
# code and one year digit, or any root, a month code and two year digits.
SPECIFIC_CONTRACT = r"^(.{2,}[FGHJKMNQUVXZ][0-9]|.+[FGHJKMNQUVXZ][0-9]{2})$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def first_token(col) -> Column:
    return F.split(F.trim(_c(col)), r"\s+").getItem(0)


def last_token(col) -> Column:
    return F.element_at(F.split(F.trim(_c(col)), r"\s+"), -1)


def month_of_code(code) -> Column:
    """1..12 for a month code letter, null otherwise."""
    c = _c(code)
    pos = F.instr(F.lit(MONTH_CODES), c)
    return F.when((F.length(c) == 1) & (pos > 0), pos)


def code_of_month(month) -> Column:
    """Month code letter for a month number 1..12."""
    return F.substring(F.lit(MONTH_CODES), _c(month), 1)


def fx_pair(from_ccy, to_ccy) -> Column:
    """'<TO><FROM> Curncy': units of FROM per one TO, both upper-cased."""
    return F.concat(F.upper(_c(to_ccy)), F.upper(_c(from_ccy)), F.lit(" Curncy"))


def minor_unit_factor(ccy) -> Column:
    """100 for a minor-unit code such as GBp (last letter lower-case), else 1."""
    return F.when(_c(ccy).rlike(r"[a-z]$"), F.lit(100.0)).otherwise(F.lit(1.0))


def index_ticker(col) -> Column:
    """Strip every trailing 'Index' token (any case) and append one ' Index'; empty gives null."""
    base = F.regexp_replace(F.trim(_c(col)), r"(?i)(^|\s+)index(\s+index)*$", "")
    base = F.trim(base)
    return F.when(F.length(base) > 0, F.concat(base, F.lit(" Index")))


def equity_ticker(parsed, exchange) -> Column:
    """Tradable equity ticker from a parsekyable description.

    Text that has a token 'Equity' is kept; a single token gets the exchange
    and ' Equity' (null without exchange); anything else gets ' Equity'.
    """
    t = F.trim(_c(parsed))
    tokens = F.split(t, r"\s+")
    return (F.when(t.isNull() | (t == ""), F.lit(None).cast("string"))
            .when(F.array_contains(tokens, "Equity"), t)
            .when(F.size(tokens) == 1,
                  F.when(_c(exchange).isNotNull(), F.concat_ws(" ", t, _c(exchange), F.lit("Equity"))))
            .otherwise(F.concat(t, F.lit(" Equity"))))


def is_equity(ticker) -> Column:
    """Whether a ticker names an equity and not an expression over one."""
    return _c(ticker).contains("Equity") & ~_c(ticker).contains("=")


def tenor_years(tenor) -> Column:
    """Years in a tenor text such as 5Y, 6M or 30D."""
    t = F.upper(F.trim(_c(tenor)))
    n = F.regexp_extract(t, r"^([0-9.]+)", 1).try_cast("double")
    unit = F.regexp_extract(t, r"([DMWY])$", 1)
    return (F.when(unit == "Y", n).when(unit == "M", n / 12.0)
            .when(unit == "W", n * 7.0 / 365.25).when(unit == "D", n / 365.25))
