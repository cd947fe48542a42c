"""Helpers for comparing query results as multisets."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime, timezone

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("detections", "locations", "location_updates")


def _norm(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    rows = [tuple(_norm(v) for v in row) for row in result.fetchall()]
    con.close()
    return columns, rows


def multiset(rows: list[tuple]) -> Counter:
    return Counter(rows)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a, e = multiset(actual), multiset(expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{len(actual)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )
