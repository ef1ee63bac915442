"""Long, wide and typed shapes of reference data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.functions.text import decimal_text, parse_number
from tickweave.session import run_path
from tickweave.sources.sinks import write_table


def pivot_last(long: DataFrame, fields: Sequence[str], order_cols: Sequence[str], key: str = "ticker",
               field_col: str = "field", value_col: str = "value") -> DataFrame:
    """Long rows to one row per ``key`` with one column per field.

    Each field column holds the value of the last row in ``order_cols`` order,
    even when that value is null; null when the key has no row for the field.
    Field values are passed explicitly, so there is no extra job to find them,
    and the pivot is one hash aggregate with map-side combine.
    """
    order = [F.col(c) for c in order_cols]
    aggs = []
    for f in fields:
        hit = F.col(field_col) == F.lit(f)
        aggs.append(F.max(F.when(hit, F.struct(*order, F.col(value_col).alias("_v")))).alias(f))
    wide = long.groupBy(key).agg(*aggs)
    return wide.select(key, *[F.col(f"`{f}`._v").alias(f) for f in fields])


def latest_dated(value: str = "value_num", date: str = "date") -> F.Column:
    """Aggregate: struct(date, value) of the row with the greatest ``date`` in the group.

    For groups where ``date`` is unique (one history row per ticker, field and
    date).  ``max`` and ``max_by`` keep fixed-width buffers, so Spark plans a
    hash aggregate with map-side combine, where ``max(struct(...))`` would
    force a sort-based one.
    """
    return F.struct(F.max(date).alias(date), F.max_by(value, date).alias(value))


def wide_to_long(wide: DataFrame, fields: Sequence[str], key: str = "ticker") -> DataFrame:
    """Every field column of each row as a (key, field, value) row, null cells included."""
    return wide.unpivot([key], list(fields), "field", "value")


def typed_value_columns(field_type, value) -> list:
    """Six typed columns from a text value and a declared type name.

    float64 fills value_f64; int64 fills value_i64 when the number is integral;
    string fills value_str; bool, date and timestamp parse their own kinds.
    """
    num = parse_number(value)
    integral = num.isNotNull() & (num == F.floor(num))
    t = field_type
    return [
        F.when(t == "float64", num).alias("value_f64"),
        F.when((t == "int64") & integral, num.try_cast("long")).alias("value_i64"),
        F.when(t == "string", value).alias("value_str"),
        F.when(t == "bool", F.lower(value).try_cast("boolean")).alias("value_bool"),
        F.when(t == "date32", F.try_to_timestamp(value).cast("date")).alias("value_date"),
        F.when(t == "timestamp", F.try_to_timestamp(value)).alias("value_ts"),
    ]


def value_text(value_num, value_str) -> F.Column:
    """Text of a value: the string when set, else the number in shortest decimal form."""
    return F.coalesce(value_str, decimal_text(value_num))


def ordered_index(df: DataFrame, order: Sequence[str], name: str = "input_order", start: int = 0) -> DataFrame:
    """Add a contiguous index ``start..`` in ``order`` without a single-task window.

    Rows are range-partitioned by ``order`` and stored with their partition's
    number: range bounds come from a sample and differ between evaluations, so
    one stored partitioning serves both steps.  Each partition numbers its own
    rows, and a table of one row per partition gives the offsets.  No task
    holds more than one range partition.  ``order`` must be unique per row.
    """
    order = list(order)
    ranged = write_table(df.repartitionByRange(*order).withColumn("_p", F.spark_partition_id()),
                         run_path(df.sparkSession, "ordered_index"))
    counts = ranged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_p", (F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)))
                            .alias("_off"))
    w = Window.partitionBy("_p").orderBy(*order)
    out = ranged.withColumn("_rn", F.row_number().over(w)).join(F.broadcast(offsets), "_p")
    idx = (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rn") - 1 + F.lit(start)).cast("long")
    return out.withColumn(name, idx).drop("_p", "_rn", "_off")


# Output formats of reference rows, by the names requests use for them.
FORMATS = {"long": "long", "long_typed": "typed", "typed": "typed", "long_metadata": "metadata",
           "metadata": "metadata", "semi_long": "wide", "wide": "wide"}


class ShapeError(ValueError):
    """An unknown format, or tables that cannot be concatenated."""


def reshape(long: DataFrame, fmt: str, fields: Sequence[str], field_types=None, order_cols: Sequence[str] = (),
            key: str = "ticker") -> DataFrame:
    """Long (key, [date,] field, value) rows in the requested format.

    ``long`` keeps the rows; ``long_typed`` spreads the text value over typed
    columns and ``long_metadata`` adds its type name, both by ``field_types``
    (a Column giving each field's declared type, default float64); ``wide``
    pivots to one column per field, the last row in ``order_cols`` winning.
    Any other name is an error.
    """
    kind = FORMATS.get((fmt or "").strip().lower())
    if kind is None:
        raise ShapeError(f"unknown format {fmt!r}; expected one of {', '.join(sorted(FORMATS))}")
    ftype = field_types if field_types is not None else F.lit("float64")
    keep = [c for c in long.columns if c not in ("field", "value")]
    if kind == "long":
        return long
    if kind == "typed":
        return long.select(*keep, "field", *typed_value_columns(ftype, F.col("value").cast("string")))
    if kind == "metadata":
        return long.select(*keep, "field", F.col("value").cast("string").alias("value"), ftype.alias("dtype"))
    order = list(order_cols) or [c for c in keep if c != key]
    return pivot_last(long, fields, order, key)


def concat(frames: Sequence[DataFrame]) -> DataFrame:
    """Rows of all frames; every frame must have the same column names and types."""
    first = frames[0]
    for f in frames[1:]:
        if [(x.name, x.dataType) for x in f.schema.fields] != [(x.name, x.dataType) for x in first.schema.fields]:
            raise ShapeError(f"schemas differ: {first.schema.simpleString()} vs {f.schema.simpleString()}")
    out = first
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def concat_normalized(frames: Sequence[DataFrame], all_null: dict[str, set[str]] | None = None) -> DataFrame:
    """Rows of all frames by column name, where a column that holds only nulls adopts the other type.

    ``all_null`` names, per frame index, the columns known to hold only nulls
    (for example a field no security returned); such a column is cast to the
    type the other frames give it.  Any other type mismatch is an error.
    Missing columns are filled with nulls.
    """
    all_null = all_null or {}
    types: dict[str, object] = {}
    for i, f in enumerate(frames):
        for fld in f.schema.fields:
            if fld.name in all_null.get(i, set()):
                continue
            seen = types.setdefault(fld.name, fld.dataType)
            if seen != fld.dataType:
                raise ShapeError(f"column {fld.name}: {seen.simpleString()} vs {fld.dataType.simpleString()}")
    names = []
    for f in frames:
        names += [c for c in f.columns if c not in names]
    out = None
    for i, f in enumerate(frames):
        cols = []
        for n in names:
            t = types.get(n)
            c = F.col(n) if n in f.columns else F.lit(None)
            cols.append(c.cast(t).alias(n) if t is not None else c.alias(n))
        part = f.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def bulk_rows(df: DataFrame, array_col: str, key: str = "ticker", field: str | None = None) -> DataFrame:
    """One row per element of an array-of-structs (or array) column, with the key and the field name.

    Rows whose array is null or empty give no rows; struct elements are
    spread into their own columns.
    """
    name = field or array_col
    ex = df.select(key, F.lit(name).alias("field"), F.explode(array_col).alias("_e"))
    elem = ex.schema["_e"].dataType
    if elem.typeName() == "struct":
        return ex.select(key, "field", "_e.*")
    return ex.select(key, "field", F.col("_e").alias("value"))


def explode_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per combination of the elements of several list columns; a null or empty list keeps its row with a null."""
    for c in columns:
        df = df.withColumn(c, F.explode_outer(c))
    return df


def distinct_stable(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row in ``order`` of each combination of ``keys``."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    return df.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("first_row")).select(*keys, "first_row.*")


def stable_union(first: DataFrame, second: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """All distinct ``keys`` of the first table in ``order``, then those that only the second one has.

    ``position`` counts from 0 and ``in_first`` tells where a row is from. Both tables have the same columns.
    """
    rows = first.withColumn("part", F.lit(0)).unionByName(second.withColumn("part", F.lit(1)))
    rows = distinct_stable(rows, keys, ["part", *order])
    return ordered_index(rows, ["part", *order, *keys], "position").withColumn("in_first", F.col("part") == 0).drop("part")


def date_span(date: str, first_fallback=None, last_fallback=None) -> list:
    """Aggregates ``first_date`` and ``last_date`` of a date column, or the fallbacks where it holds no date."""
    return [F.coalesce(F.min(date), F.lit(first_fallback).cast("date")).alias("first_date"),
            F.coalesce(F.max(date), F.lit(last_fallback).cast("date")).alias("last_date")]
