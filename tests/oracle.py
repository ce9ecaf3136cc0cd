"""Compare a Spark result with an independent DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

ABS_TOL = 1e-6


def duck_rows(location: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(location, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (2, v)
                 for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= ABS_TOL * max(1.0, abs(float(a)))
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same(df, location: str, sql: str, columns: list[str] | None = None):
    """Rows of ``df`` equal the statement's rows as multisets, in the statement's column order."""
    cols, expected = duck_rows(location, sql)
    cols = columns or cols
    got = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    got.sort(key=_key)
    expected.sort(key=_key)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    for g, e in zip(got, expected):
        assert all(_close(a, b) for a, b in zip(g, e)), f"{g} != {e}"
