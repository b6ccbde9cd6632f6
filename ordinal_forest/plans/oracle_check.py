"""Run a reference SQL statement with DuckDB over a folder of Parquet tables.

Used by the test suite to compare every job that has an exact answer with an
independent statement of that answer.
"""

from __future__ import annotations

import datetime as _dt
import math
import os


def run_sql(base_dir: str, sql: str):
    """Rows of ``sql`` with every ``{name}.parquet`` in base_dir registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(base_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base_dir}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(v):
    """Make Spark and DuckDB values comparable: UTC-naive times, lists, rounded floats."""
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def compare(spark_rows, spark_cols, sql_rows, sql_cols):
    """Return a list of differences (empty when the results agree as multisets)."""
    if list(spark_cols) != list(sql_cols):
        return [f"columns differ: {list(spark_cols)} vs {list(sql_cols)}"]
    a = sorted((tuple(normalize(x) for x in r) for r in spark_rows), key=sort_key)
    b = sorted((tuple(normalize(x) for x in r) for r in sql_rows), key=sort_key)
    diffs = []
    if len(a) != len(b):
        diffs.append(f"row counts differ: {len(a)} vs {len(b)}")
    for x, y in zip(a, b):
        if x != y and not _close(x, y):
            diffs.append(f"{x} != {y}")
            if len(diffs) > 5:
                break
    return diffs


def _close(x, y):
    if len(x) != len(y):
        return False
    for p, q in zip(x, y):
        if isinstance(p, float) and isinstance(q, float):
            if abs(p - q) > 1e-6 * max(1.0, abs(p), abs(q)):
                return False
        elif isinstance(p, tuple) and isinstance(q, tuple):
            if not _close(p, q):
                return False
        elif p != q:
            return False
    return True
