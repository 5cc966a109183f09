"""Comparing a Spark result with a reference result, row by row."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

from tillroll.operators import sql as reference_sql
from tillroll.sources.tables import table_path

TABLES = ["order_lines", "landed_lines", "site_events", "customer_ledger"]


def duckdb_result(data_dir: str, name: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(data_dir, t)}')")
    return con.sql(reference_sql.load(name)).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        # A date read through pandas arrives as midnight; compare it as a date.
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6))
                                           for x in r))


def same_value(a, b, rel: float = 1e-9, abs_tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def differences(got: pd.DataFrame, expected: pd.DataFrame, limit: int = 5) -> list[str]:
    cols = list(got.columns)
    if list(expected.columns) != cols:
        return [f"columns differ: {cols} vs {list(expected.columns)}"]
    g, e = rows(got, cols), rows(expected, cols)
    if len(g) != len(e):
        return [f"row counts differ: {len(g)} vs {len(e)}"]
    out = []
    for a, b in zip(g, e):
        if not all(same_value(x, y) for x, y in zip(a, b)):
            out.append(f"{a} != {b}")
            if len(out) >= limit:
                break
    return out
