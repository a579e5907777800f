"""Compare a Spark result with DuckDB running a job's reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from staffline.plans import reference_sql

TABLES = ["employee_roster", "employee_extract", "load_manifest", "pay_scenarios"]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, float) else (False, "num", round(x, 6))
                 for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_matches(spark_df, folder: str, name: str, tol: float = 1e-9, ordered: bool = False):
    """The Spark rows equal the reference SQL rows as multisets (or in order)."""
    cols, expected = duck_rows(folder, reference_sql(name))
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (name, len(got), len(exp))
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        for i, (a, b) in enumerate(zip(g, e)):
            assert _close(a, b, tol), (name, cols[i], g, e)
