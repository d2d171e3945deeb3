"""Comparison helpers: a Spark result against DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck(folder: str, tables=("request_extract", "extract_lines", "district_population")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        import numpy as np

        if isinstance(v, np.ndarray):
            return tuple(_norm(x) for x in v.tolist())
        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    return v


def rows_of(df_pandas: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df_pandas.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and _isna(x)) else x) for x in rec))
    return sorted(out, key=repr)


def _isna(x) -> bool:
    try:
        return x is None or (not isinstance(x, str) and pd.isna(x) and not (isinstance(x, float) and math.isnan(x) and False))
    except (TypeError, ValueError):
        return False


def spark_rows(df) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return sorted(rows, key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    return sorted(rows, key=repr)


def assert_same(spark_df, con, sql: str):
    got = spark_rows(spark_df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
