"""Recursive per-series computations that no bounded window frame can express.

Exponential averages, Wilder smoothing and stop-and-reverse each depend on
their own previous output.  They run with ``applyInPandas`` per series key:
Spark shuffles rows by key, and one task then walks one series in order.  A
series here is a daily series of one ticker, so its length is bounded by the
calendar, not by the volume of the underlying data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def ema_values(x: np.ndarray, period: int) -> np.ndarray:
    """EMA with a = 2/(period+1), seeded with the first value."""
    return pd.Series(x, dtype="float64").ewm(alpha=2.0 / (period + 1), adjust=False).mean().to_numpy()


def wilder_values(x: np.ndarray, period: int) -> np.ndarray:
    """Wilder smoothing: the first value is the mean of the first ``period`` values, then
    s = s_prev + (x - s_prev)/period.  Null before ``period`` values exist."""
    out = np.full(len(x), np.nan)
    if len(x) < period:
        return out
    s = float(np.mean(x[:period]))
    out[period - 1] = s
    for i in range(period, len(x)):
        s = s + (x[i] - s) / period
        out[i] = s
    return out


def per_series(df: DataFrame, keys: Sequence[str], order: str, out_schema: T.StructType,
               fn: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Run ``fn`` on each series (rows of one key, sorted by ``order``)."""
    keys = list(keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        return fn(pdf)[[f.name for f in out_schema.fields]]

    return df.groupBy(*keys).applyInPandas(run, schema=out_schema)
