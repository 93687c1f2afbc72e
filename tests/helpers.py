"""Comparing Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from larder.sources.tables import TABLE_NAMES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("num", v.normalize() if v == v else v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", Decimal(v))
    if isinstance(v, float):
        return ("float", v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("val", v)


def _sort_key(row):
    return tuple("" if t == "float" else repr((t, v)) for t, v in row)


def _close(a, b, tol):
    (ta, va), (tb, vb) = a, b
    if va is None or vb is None:
        return va is None and vb is None
    if ta == "float" or tb == "float":
        fa, fb = float(va), float(vb)
        if math.isinf(fa) or math.isinf(fb) or math.isnan(fa) or math.isnan(fb):
            return (fa == fb) or (math.isnan(fa) and math.isnan(fb))
        return math.isclose(fa, fb, rel_tol=tol, abs_tol=tol)
    return (ta, va) == (tb, vb)


def assert_matches_sql(df, sql: str, folder: str, tol: float = 1e-9, ordered: bool = False) -> int:
    """Assert a Spark result equals the DuckDB result of ``sql`` (as a multiset)."""
    con = duck(folder)
    rel = con.sql(sql)
    expected_cols = [c.lower() for c in rel.columns]
    actual_cols = [c.lower() for c in df.columns]
    assert actual_cols == expected_cols, f"columns differ: {actual_cols} vs {expected_cols}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        if not all(_close(a, b, tol) for a, b in zip(g, w)):
            raise AssertionError(f"row {i} differs:\n spark {g}\n sql   {w}")
    return len(got)
