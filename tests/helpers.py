"""Shared test helpers: DuckDB views over a tables folder and multiset comparison."""

import decimal
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("messages", "requests", "access_log", "sensor_data", "sensor_location", "sensors",
          "aggregation", "stamped_csv", "replay_csv")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return str(ts.tz_convert(None) if ts.tzinfo else ts)
    return v


def multiset(rows, places: int = 6) -> Counter:
    return Counter(tuple(norm(x, places) for x in r) for r in rows)


def assert_same_rows(actual, expected, places: int = 6):
    a, b = multiset(actual, places), multiset(expected, places)
    missing, extra = b - a, a - b
    assert not missing and not extra, f"missing {list(missing.elements())[:5]} extra {list(extra.elements())[:5]}"


def rows(df):
    return [tuple(r) for r in df.collect()]
