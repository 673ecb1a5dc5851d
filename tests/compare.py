"""Row-set comparison of a Spark result with DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

from epipanel.plans.reference_sql import reference_sql


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        r = round(f, places)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def normalise(rows, places: int = 6) -> list[tuple]:
    return sorted((tuple(norm(v, places) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(got: list[tuple], want: list[tuple], label: str, places: int = 6) -> int:
    a, b = normalise(got, places), normalise(want, places)
    assert len(a) == len(b), f"{label}: {len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{label}: {x} != {y}"
    return len(a)


def assert_matches_sql(df, data_dir: str, job: str, places: int = 6, sql: str | None = None) -> int:
    """Assert that Spark DataFrame ``df`` holds the same rows as the job's reference SQL."""
    columns, want = duck(data_dir, sql or reference_sql(job))
    assert columns == list(df.columns), (columns, list(df.columns))
    got = [tuple(r) for r in df.collect()]
    return assert_same_rows(got, want, job, places)
