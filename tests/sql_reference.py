"""Compare a Spark result with a reference query run by DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, digits)
    if isinstance(v, np.datetime64):
        return None if np.isnat(v) else v.astype("datetime64[us]")
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]")
    if hasattr(v, "isoformat") and getattr(v, "tzinfo", None) is not None:
        ts = pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
        return ts.to_datetime64().astype("datetime64[us]")
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).to_datetime64().astype("datetime64[us]")
    return v


def normalise(rows: list[tuple], digits: int) -> list[tuple]:
    out = [tuple(_norm_value(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    rows = [tuple(r) for r in pdf.itertuples(index=False, name=None)]
    return list(pdf.columns), rows


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    return cols, rows


def assert_matches(df, tables_dir: str, sql: str, digits: int = 6) -> int:
    """Assert the Spark result equals the reference query's, as multisets."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(tables_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalise(s_rows, digits), normalise(d_rows, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
    return len(a)
