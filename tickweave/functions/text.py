"""Text cleaning and parsing as Spark Column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that stand for "no value" in vendor feeds, compared after trim and lower-casing.
NULL_TOKENS = ["", "nan", "n/a", "#n/a", "null"]

# A plain finite decimal number, optionally signed, optionally with an exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_text(col) -> Column:
    """Trimmed text, or null when it is blank or a null token in any case."""
    t = F.trim(_c(col))
    return F.when(F.lower(t).isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(t)


def canonical_name(col) -> Column:
    """Lower-case, runs of non-alphanumeric characters to one '_', ends trimmed."""
    s = F.regexp_replace(F.lower(_c(col)), r"[^a-z0-9]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def parse_number(col) -> Column:
    """Finite double from text: trimmed, thousands separators removed; else null."""
    s = F.regexp_replace(F.trim(_c(col)), ",", "")
    v = F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def decimal_text(col) -> Column:
    """A double as the shortest plain decimal text: 150.0 -> '150', 0.25 -> '0.25'.

    The shortest round-trip digits of the double are re-read as a decimal so
    that no exponent appears, then trailing zeros are dropped.  Magnitudes a
    38-digit decimal cannot hold keep Spark's own text.
    """
    x = _c(col)
    dec = x.cast("string").try_cast("decimal(38,18)").cast("string")
    plain = F.regexp_replace(F.regexp_replace(dec, r"0+$", ""), r"\.$", "")
    plain = F.when(plain == "-0", F.lit("0")).otherwise(plain)
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(plain, x.cast("string")))


def parse_any_date(col) -> Column:
    """Date from text trying yyyyMMdd, yyyy-MM-dd, MM/dd/yyyy, dd/MM/yyyy, then a 10-char ISO prefix."""
    s = F.trim(_c(col))
    return F.coalesce(
        F.try_to_timestamp(s, F.lit("yyyyMMdd")).cast("date"),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd")).cast("date"),
        F.try_to_timestamp(s, F.lit("MM/dd/yyyy")).cast("date"),
        F.try_to_timestamp(s, F.lit("dd/MM/yyyy")).cast("date"),
        F.try_to_timestamp(F.substring(s, 1, 10), F.lit("yyyy-MM-dd")).cast("date"),
    )


# Shapes of a date text and the format that each one means: with the year last, the day comes first.
DATE_SHAPES = {
    r"^[0-9]{8}$": "yyyyMMdd",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$": "yyyy-MM-dd",
    r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$": "yyyy/MM/dd",
    r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$": "dd-MM-yyyy",
    r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$": "dd/MM/yyyy",
}


def parse_date(col) -> Column:
    """Date from text of one of the ``DATE_SHAPES``; any other text stops the job with an error. Null stays null."""
    s = F.trim(_c(col))
    parsed = F.coalesce(*[F.when(s.rlike(shape), F.try_to_timestamp(s, F.lit(fmt))).cast("date") for shape, fmt in DATE_SHAPES.items()])
    return F.when(s.isNotNull(), F.coalesce(parsed, F.raise_error(F.concat(F.lit("not a date: "), s)).cast("date")))


def header_name(col) -> Column:
    """Column name from a period header: 'FY 2023' -> 'fy2023'.

    Lower-case; space, '-', '/' and '.' to '_'; runs of '_' collapsed; '_20' to '20'.
    """
    s = F.regexp_replace(F.lower(F.trim(_c(col))), r"[ \-/.]", "_")
    s = F.regexp_replace(s, r"_+", "_")
    return F.regexp_replace(s, r"_20", "20")
