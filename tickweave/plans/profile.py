"""Table profiles, reader previews and rebuilding records from flattened paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.session import prepare
from tickweave.sources import read_table

# Relative standard deviation of the distinct-count sketch: 0.02 keeps the
# error within 5% at 95% confidence (about 2.5 standard deviations of room).
DISTINCT_RSD = 0.02

PROFILED_TABLES = ("ticks", "field_history", "securities")


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """(table_name, column_name, rows, nulls, distinct_approx) per column, in one aggregate pass."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append((F.count(F.lit(1)) - F.count(F.col(f"`{c}`"))).alias(f"_n{i}"))
        aggs.append(F.approx_count_distinct(F.col(f"`{c}`"), DISTINCT_RSD).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    per_col = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"),
                                           F.col(f"_d{i}").alias("distinct_approx")) for i, c in enumerate(cols)]))
    return wide.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), per_col.alias("p")).select(
        "table_name", "p.column_name", "rows", F.col("p.nulls").cast("long").alias("nulls"),
        F.col("p.distinct_approx").cast("long").alias("distinct_approx"))


def column_profile(spark: SparkSession, base: str, tables: Sequence[str] = PROFILED_TABLES) -> DataFrame:
    prepare(spark)
    out = None
    for t in tables:
        p = profile_table(read_table(spark, base, t), t)
        out = p if out is None else out.unionByName(p)
    return out


def preview(df: DataFrame, order: Sequence[str], max_rows: int = 50, max_chars: int = 80) -> DataFrame:
    """The first ``max_rows`` rows in ``order`` with every string cut to ``max_chars`` code points.

    ``truncated`` marks rows whose name was cut; ``rows_truncated`` is true on
    every row when the table holds more rows than shown.  Only ``max_rows + 1``
    rows ever leave the sort.
    """
    head = df.orderBy(*order).limit(max_rows + 1)
    w = Window.orderBy(*order)
    head = head.withColumn("_rn", F.row_number().over(w)).withColumn(
        "rows_truncated", F.count(F.lit(1)).over(Window.partitionBy()) > max_rows)
    cut = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cut[f.name] = F.when(F.char_length(f.name) > max_chars, F.substring(f.name, 1, max_chars)).otherwise(
                F.col(f.name))
    flag = F.coalesce(F.char_length("name") > max_chars, F.lit(False)) if "name" in df.columns else F.lit(False)
    return head.filter(F.col("_rn") <= max_rows).withColumn("truncated", flag).withColumns(cut).drop("_rn")


def preview_rows(spark: SparkSession, base: str, max_rows: int = 50, max_chars: int = 80) -> DataFrame:
    prepare(spark)
    sec = read_table(spark, base, "securities").select("security_id", "ticker", "name")
    return preview(sec, ["security_id"], max_rows, max_chars).select(
        "security_id", "ticker", "name", "truncated", "rows_truncated")


# --------------------------------------------------------------------------- path rows back to records

TICK_DATA = ".tickData["
# A path may end with one line end, which is no part of the field's name.
LINE_ENDS = "\r\n\u0085\u2028\u2029"
TICK_PATH = r"^(.*)\.tickData\[([0-9]+)\]\.([A-Za-z_][A-Za-z0-9_]*)$"


def unflatten_paths(paths: DataFrame, fields: Sequence[str], path_col: str = "path",
                    value_col: str = "value") -> DataFrame:
    """Rows of (path, value) with paths '<prefix>.tickData[i].<field>' back to one record per (prefix, i).

    Field names are passed explicitly, so the pivot is one hash aggregate on
    (prefix, i) with no extra pass to discover them.  Paths of another form are
    ignored; a field given twice for one record keeps its greatest text.
    """
    path = F.col(path_col)
    tail = F.substring_index(path, TICK_DATA, -1)
    p = paths.filter(path.rlike(TICK_PATH)).select(
        F.left(path, F.length(path) - F.length(tail) - len(TICK_DATA)).alias("prefix"), F.substring_index(tail, "].", 1).cast("long").alias("position"),
        F.rtrim(F.substring_index(tail, "].", -1), F.lit(LINE_ENDS)).alias("_f"), F.col(value_col).alias("_v"))
    aggs = [F.max(F.when(F.col("_f") == f, F.col("_v"))).alias(f) for f in fields]
    # Text can't be aggregated by hashing, so rows are sorted by their keys: numbers first, which compare fastest.
    return p.groupBy("position", "prefix").agg(*aggs).select("prefix", "position", *fields)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

PREVIEW_ROWS_SQL = """
SELECT security_id, CASE WHEN length(ticker) > 80 THEN left(ticker, 80) ELSE ticker END AS ticker,
       CASE WHEN length(name) > 80 THEN left(name, 80) ELSE name END AS name,
       coalesce(length(name) > 80, false) AS truncated, (SELECT count(*) FROM securities) > 50 AS rows_truncated
FROM securities ORDER BY security_id LIMIT 50
"""
