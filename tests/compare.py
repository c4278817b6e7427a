"""Compare a Spark result with DuckDB over the same Parquet tables, as multisets of rows."""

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
    con.execute("SET TimeZone='UTC'")
    con.execute("SET enable_progress_bar = false")
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).df()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return round(float(v), 9)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if v is pd.NaT or (not isinstance(v, (str, bytes)) and pd.isna(v)):
        return None
    return v


def rows_of(pdf: pd.DataFrame, cols) -> list:
    out = []
    for rec in pdf[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_canon(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=False) for r in rows], columns=df.columns)


def assert_same(spark_df, duck_pdf: pd.DataFrame, float_tol: float = 1e-6) -> None:
    cols = list(spark_df.columns)
    assert list(duck_pdf.columns) == cols, (list(duck_pdf.columns), cols)
    got = rows_of(spark_rows(spark_df), cols)
    want = rows_of(duck_pdf, cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= float_tol * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
