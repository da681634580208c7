"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def _cell(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_cell(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _cell(x, digits)) for k, x in v.items()))
    if isinstance(v, (decimal.Decimal, np.floating, float)):
        f = float(v)
        return 0.0 if f == 0 else float(f"{f:.{digits}g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(pdf: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_cell(v, digits) for v in rec))
    return out


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same_rows(spark_df, duck_rel, columns: list[str] | None = None):
    """Spark and DuckDB give the same multiset of rows (floats to a relative 1e-9)."""
    left = spark_df.toPandas()
    right = duck_rel.df()
    cols = columns or list(left.columns)
    assert list(left.columns) == list(right.columns) or columns, (list(left.columns), list(right.columns))
    left, right = left[cols], right[cols]
    full_a, full_b = rows_of(left, 17), rows_of(right, 17)
    order_a = sorted(range(len(full_a)), key=lambda i: _key(_cell(full_a[i], 6)))
    order_b = sorted(range(len(full_b)), key=lambda i: _key(_cell(full_b[i], 6)))
    assert len(full_a) == len(full_b), f"row counts differ: spark {len(full_a)} vs sql {len(full_b)}"
    for i, j in zip(order_a, order_b):
        x, y = full_a[i], full_b[j]
        assert _close(x, y), f"first differing row:\n spark {x}\n sql   {y}"
