"""Compare a Spark result with a DuckDB query of the expected result over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("trip_records", "trip_records_v1", "bronze_trips", "zone_lookup", "run_requests")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, folder: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (1, f"{v:.6g}")
                 for v in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(df, sql: str, folder: str, drop: tuple[str, ...] = (), rel: float = 1e-6) -> int:
    """Assert the Spark DataFrame and the DuckDB query return the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    assert list(s_cols) == list(d_cols), (s_cols, d_cols)
    keep = [i for i, c in enumerate(s_cols) if c not in drop]
    s = sorted((tuple(_norm(r[i]) for i in keep) for r in s_rows), key=_key)
    d = sorted((tuple(_norm(r[i]) for i in keep) for r in d_rows), key=_key)
    assert len(s) == len(d), f"row counts differ: spark {len(s)} duckdb {len(d)}"
    for a, b in zip(s, d):
        ok = all(close(x, y, rel=rel) for x, y in zip(a, b))
        assert ok, f"rows differ:\n spark  {a}\n duckdb {b}"
    return len(s)


def normalized_rows(df, drop: tuple[str, ...] = ()) -> list[tuple]:
    """Rows of ``df`` with NaN, decimals and zones normalised, sorted, for multiset comparison."""
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=_key)
