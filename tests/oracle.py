"""Compare a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}{"/*.parquet" if os.path.isdir(path) else ""}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}" if math.isfinite(v) else str(v)))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b, rel=1e-7, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _names(cols) -> list[str]:
    """Column names as DuckDB reports them: a name equal to an earlier one up to case gets _1."""
    seen, out = set(), []
    for c in cols:
        base = c[:-2] if c.endswith("_1") and c[:-2].lower() in seen else c
        out.append(base.lower() if base.lower() in seen else base)
        seen.add(base.lower())
    return [c.lower() for c in out]


def assert_same(spark_df, data_dir: str, sql: str, keys: list[str] | None = None) -> None:
    """Same columns, same row count and the same rows, in any order."""
    got = spark_df.toPandas()
    want = duck(data_dir, sql)
    assert _names(got.columns) == _names(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    if keys:
        got = got.sort_values(keys, kind="stable")
        want = want.sort_values(keys, kind="stable")
        g, w = _rows(got), _rows(want)
    else:
        g = sorted(_rows(got), key=_sort_key)
        w = sorted(_rows(want), key=_sort_key)
    bad = [(x, y) for x, y in zip(g, w) if not all(_close(a, b) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
