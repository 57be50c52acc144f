"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["transactions", "web_events", "event_payloads", "customer_profiles", "scoring_requests",
          "prediction_log", "regression_cases", "job_runs"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _close(a, b, rel=1e-9) -> bool:
    if a[0] == "f" or b[0] == "f":
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is None and y is None
        if isinstance(x, (int, float)) and isinstance(y, (int, float)):
            return abs(float(x) - float(y)) <= rel * max(1.0, abs(float(y)))
        return False
    return a == b


def _key(row):
    return tuple(repr(v) for v in row)


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-9) -> None:
    """Multiset equality of rows, doubles compared with a relative tolerance."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            # Sorting can interleave rows that differ only in float noise;
            # fall back to a greedy match before failing.
            return _greedy(left, right, rel)
    return None


def _greedy(left, right, rel):
    remaining = list(right)
    for a in left:
        for i, b in enumerate(remaining):
            if len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)):
                del remaining[i]
                break
        else:
            raise AssertionError(f"no match for row {a}")


def compare(df, con, sql: str, rel: float = 1e-9) -> int:
    rows = df.collect()
    expected = con.sql(sql).fetchall()
    assert list(df.columns) == [d[0] for d in con.sql(sql).description], (
        f"columns {df.columns} != {[d[0] for d in con.sql(sql).description]}")
    assert_same_rows(rows, expected, rel)
    return len(rows)
