"""Compare a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ("products", "product_returns", "return_statuses", "status_updates", "calendar_days",
          "orders", "lineitem")


def duckdb_over(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = folder / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, (list, np.ndarray)):
        return str([_cell(x) for x in v])
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        return str(v.date()) if v.time() == datetime.time(0) else str(v)
    if isinstance(v, float) and v.is_integer() and abs(v) < 2 ** 53:
        return str(int(v))
    if isinstance(v, (np.integer,)):
        return str(int(v))
    return str(v)


def _integral(col: pd.Series) -> bool:
    kind = str(col.dtype)
    if kind.lower().startswith(("int", "uint")):
        return True
    if kind.startswith("float"):
        values = col.dropna().to_numpy(float)
        return bool(np.all(np.isfinite(values) & (values == np.round(values))))
    return False


def _normalise_pair(got: pd.DataFrame, want: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Both sides of each column as floats, or both as text cells when either side
    holds text or both hold whole numbers (nullable integers arrive as floats
    from one engine and as integers from the other)."""
    a_out, b_out = pd.DataFrame(index=got.index), pd.DataFrame(index=want.index)
    for c in got.columns:
        a, b = got[c], want[c]
        numeric = all(str(x.dtype).lower().startswith(("float", "int", "uint")) for x in (a, b))
        if numeric and not (_integral(a) and _integral(b)):
            a_out[c], b_out[c] = a.astype(float), b.astype(float)
        else:
            a_out[c], b_out[c] = a.astype(object).map(_cell), b.astype(object).map(_cell)
    return a_out, b_out


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rtol: float = 1e-9) -> int:
    """Spark rows equal the SQL rows as a multiset (floats within ``rtol``)."""
    got = spark_df.toPandas()
    want = con.sql(sql).df()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want), (len(got), len(want))
    got, want = _normalise_pair(got, want)
    keys = [c for c in got.columns if got[c].dtype == object]
    if keys:
        got = got.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
        want = want.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], want[c]
        if a.dtype == object and b.dtype == object:
            bad = (a.fillna("<null>") != b.fillna("<null>")).to_numpy()
        else:
            x = pd.to_numeric(a, errors="coerce").astype(float).to_numpy()
            y = pd.to_numeric(b, errors="coerce").astype(float).to_numpy()
            bad = ~(np.isclose(x, y, rtol=rtol, atol=1e-12, equal_nan=True) | (x == y))
        assert not bad.any(), f"column {c}: {a[bad].head(3).tolist()} != {b[bad].head(3).tolist()}"
    return len(got)
