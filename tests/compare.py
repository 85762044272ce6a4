"""Compare a Spark result with a DuckDB reference result, row for row."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = ["ad_events", "apps", "geo_devices", "advertisers"]


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype(str)
        elif s.dtype == object and len(s.dropna()) and isinstance(s.dropna().iloc[0], (dt.date, dt.datetime)):
            s = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v)[:26])
        elif pd.api.types.is_bool_dtype(s):
            s = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            s = s.astype("float64")
        out[c] = s
    return out


def _is_num(s: pd.Series) -> bool:
    return pd.api.types.is_float_dtype(s)


def assert_same(spark_df, expected: pd.DataFrame, rounding_slack: float = 0.0, max_slack_rows: float = 0.002) -> None:
    """Same columns, same number of rows, same values (floats within 1e-6
    relative; a rounded value may differ by ``rounding_slack`` on a few rows
    where float summation order crosses a rounding boundary)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = _norm(got), _norm(expected[got.columns])
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    keys = [c for c in a.columns if not _is_num(a[c])]
    nums = [c for c in a.columns if _is_num(a[c])]
    order = keys + nums
    a = a.sort_values(order, na_position="first").reset_index(drop=True)
    b = b.sort_values(order, na_position="first").reset_index(drop=True)
    for c in keys:
        mism = ~((a[c] == b[c]) | (a[c].isna() & b[c].isna()))
        assert not mism.any(), f"{c}: {a[c][mism].head(5).tolist()} vs {b[c][mism].head(5).tolist()}"
    for c in nums:
        x, y = a[c].to_numpy(), b[c].to_numpy()
        both_nan = np.isnan(x) & np.isnan(y)
        close = np.isclose(x, y, rtol=1e-6, atol=1e-9) | both_nan
        if not close.all():
            slack = (~close) & (np.abs(x - y) <= rounding_slack + 1e-9)
            bad = ~close & ~slack
            assert not bad.any(), f"{c}: {x[bad][:5]} vs {y[bad][:5]}"
            assert slack.sum() <= max(1, max_slack_rows * len(x)), f"{c}: {slack.sum()} rounding flips"
