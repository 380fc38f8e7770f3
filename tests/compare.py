"""Comparison of a Spark result with rows computed another way."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, np.ndarray):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, np.generic):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def rows_of_spark(df: DataFrame, digits: int) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def rows_of_pandas(pdf: pd.DataFrame, digits: int) -> list[tuple]:
    def scalar_missing(v) -> bool:
        # pandas shows SQL nulls of numeric columns as NaN
        return not isinstance(v, (list, tuple, np.ndarray)) and v is not None and pd.isna(v)

    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm(None if scalar_missing(v) else v, digits) for v in rec))
    return sorted(out, key=_key)


def assert_same_rows(df: DataFrame, expected: pd.DataFrame, digits: int = 6) -> None:
    assert list(df.columns) == list(expected.columns), (df.columns, list(expected.columns))
    got = rows_of_spark(df, digits)
    want = rows_of_pandas(expected, digits)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs expected {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
