"""Test helpers: run reference SQL in DuckDB and compare row multisets with Spark results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["gateway_log", "gateway_log_json", "prompt_catalog", "model_prices"]


def data_dir(scale: str) -> str:
    """The folder of one scale, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the folder's tables, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def spark_result(df) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a Spark frame, as plain Python values."""
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, (np.floating,)):
        return _norm(float(value))
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, pd.Timestamp):
        if pd.isna(value):
            return None
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in value)
    if value is pd.NaT:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif v == "NaN":
            out.append((1, ""))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, (int, float)):
            out.append((3, round(float(v), 6)))
        else:
            out.append((4, str(v)))
    return out


def rows_of(rows: list[tuple]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]],
                     rel: float = 1e-9, abs_tol: float = 1e-9, columns: list[str] | None = None) -> None:
    """Same multiset of rows over ``columns`` (default: the expected ones); floats within tolerance."""
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    columns = columns or list(e_cols)
    missing = [c for c in columns if c not in a_cols]
    assert not missing, f"missing columns {missing}"
    a_idx = [a_cols.index(c) for c in columns]
    e_idx = [e_cols.index(c) for c in columns]
    a = sorted(rows_of([tuple(r[i] for i in a_idx) for r in a_rows]), key=_sort_key)
    e = sorted(rows_of([tuple(r[i] for i in e_idx) for r in e_rows]), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for i, (ra, re) in enumerate(zip(a, e)):
        for name, x, y in zip(columns, ra, re):
            assert _close(x, y, rel, abs_tol), f"row {i} column {name}: {x!r} != {y!r}\n{ra}\n{re}"
