"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb
import numpy as np
import pandas as pd

STORED = ("sensor_messages", "sensor_raw", "sensor_clean", "sensor_metrics", "dead_letters")


class DuckResult:
    """Rows and column names of a DuckDB query (NULL stays None, NaN stays NaN)."""

    def __init__(self, columns, data):
        self.columns = columns
        self.data = data


def duck(base: str, sql: str) -> DuckResult:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STORED:
        path = os.path.join(base, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return DuckResult(columns, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows(result: DuckResult) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in result.data), key=repr)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def assert_same(spark_df, duck_df: DuckResult) -> None:
    assert list(spark_df.columns) == list(duck_df.columns)
    left, right = spark_rows(spark_df), rows(duck_df)
    assert len(left) == len(right)
    mismatched = [(a, b) for a, b in zip(left, right) if a != b]
    assert not mismatched, mismatched[:5]
