"""Compare a Spark DataFrame with rows from DuckDB or Python, ignoring row order."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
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
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", repr(x) if not isinstance(x, float) else "") for x in row)


def rows_of(df, columns=None):
    columns = columns or df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def assert_rows_equal(actual, expected, columns, rel=1e-9, abs_tol=0.0, keys=None):
    """Multiset equality of row tuples; floats within rel/abs tolerance."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    key_idx = [columns.index(k) for k in keys] if keys else [
        i for i, c in enumerate(columns) if not any(isinstance(r[i], float) for r in expected[:50] + actual[:50])
    ]

    def k(row):
        return tuple(repr(row[i]) for i in key_idx)

    a = sorted(actual, key=k)
    e = sorted(expected, key=k)
    for ra, re_ in zip(a, e):
        for i, (x, y) in enumerate(zip(ra, re_)):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, f"{columns[i]}: {x} vs {y} in {ra} / {re_}"
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), f"{columns[i]}: {x} vs {y} in {ra} / {re_}"
            else:
                assert x == y, f"{columns[i]}: {x!r} vs {y!r}\n  actual  {ra}\n  expected {re_}"


def assert_matches_sql(df, sql, tables_dir, rel=1e-9, abs_tol=0.0, keys=None):
    con = duck(tables_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = [tuple(_norm(v) for v in row) for row in res.fetchall()]
    assert sorted(names) == sorted(df.columns), f"columns {df.columns} vs {names}"
    actual = rows_of(df, names)
    assert_rows_equal(actual, expected, names, rel=rel, abs_tol=abs_tol, keys=keys)
