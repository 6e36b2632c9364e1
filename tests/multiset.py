"""Comparing a Spark result with a DuckDB statement over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "event_log", "experiment_registry", "registry_changes", "job_logs", "timing_report", "variant_assignments", "experiment_allocations"
)


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in records)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], rows_of(cur.fetchall())


def nearly_equal(some: Counter, others: Counter) -> bool:
    """Whether rows that rounding made different pair up with equal values, numbers at most one apart in their ninth digit."""

    def close(a, b):
        return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1.1e-8))

    left, right = (sorted(c.elements(), key=repr) for c in (some - others, others - some))
    return len(left) == len(right) and all(all(map(close, a, b)) for a, b in zip(left, right))


def assert_same(df, source_dir: str, sql: str) -> None:
    cols, want = duckdb_rows(source_dir, sql)
    assert df.columns == cols
    got = rows_of(df.collect())
    assert nearly_equal(got, want), f"spark only {list((got - want).elements())[:3]}; sql only {list((want - got).elements())[:3]}"
