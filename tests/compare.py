"""Row comparison of a Spark result with a DuckDB result, order-insensitive, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _canon(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.isoformat() if (v.hour, v.minute, v.second, v.microsecond) != (0, 0, 0, 0) else v.date().isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def _key(row):
    return tuple((x is None, f"{x:.6e}" if isinstance(x, float) else str(x)) for x in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_canon(x) for x in r) for r in df.astype(object).itertuples(index=False)]
    return sorted(rows, key=_key)


def _close(x, y) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, float) or isinstance(y, float):
        return abs(float(x) - float(y)) <= 1e-7 * max(1.0, abs(float(x)))
    return x == y


def assert_same_rows(spark_df: pd.DataFrame, duck_df: pd.DataFrame) -> None:
    assert list(spark_df.columns) == list(duck_df.columns)
    a, b = rows_of(spark_df), rows_of(duck_df)
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        assert all(_close(x, y) for x, y in zip(ra, rb)), (ra, rb)
