"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        return v.isoformat().removesuffix("T00:00:00")
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalized_rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(x) for x in r) for r in df.itertuples(index=False)]
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, duck_df: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns)
    a, b = normalized_rows(got), normalized_rows(duck_df)
    assert len(a) == len(b)
    sa, sb = set(a), set(b)
    assert a == b, f"spark-only {[x for x in a if x not in sb][:3]} duck-only {[x for x in b if x not in sa][:3]}"
