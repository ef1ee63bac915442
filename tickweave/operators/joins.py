"""Join helpers: broadcast only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A lookup side is shipped whole to every task only under both bounds.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# Bytes of one value of each fixed-width type, as Spark stores it in a row.
FIXED_WIDTHS = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8, T.FloatType: 4, T.DoubleType: 8,
                T.DecimalType: 16, T.BooleanType: 1, T.DateType: 4, T.TimestampType: 8, T.TimestampNTZType: 8}


def _cell_bytes(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    t = field.dataType
    if type(t) in FIXED_WIDTHS:
        return F.lit(FIXED_WIDTHS[type(t)])
    if isinstance(t, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0))
    return F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0))


def measure(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[int, int]:
    """(rows, bytes) of at most ``max_rows + 1`` rows of ``df``, in one pass.

    Bytes are the sum of each cell's data size: text and binary by their
    length, fixed-width types by their width, nested values by their JSON text.
    """
    width = sum((_cell_bytes(f) for f in df.schema.fields), F.lit(0))
    row = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("b")).first()
    return int(row.n), int(row.b or 0)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows and ``max_bytes`` bytes.

    Both are measured on at most ``max_rows + 1`` rows.  A larger side is left
    to a shuffled join, where adaptive execution splits skewed keys of the big
    side (and may still broadcast it if its measured runtime size is small).
    """
    n, b = measure(df, max_rows)
    return F.broadcast(df) if n <= max_rows and b <= max_bytes else df
