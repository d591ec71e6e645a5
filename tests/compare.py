"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("bike_trips", "city_weather", "calendar_loaded", "station_loaded", "station_counts")


def duck_rows(source_dir: str, sql: str, run_ts: str | None = None):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    if run_ts is not None:
        sql = sql.replace("{run_ts}", run_ts)
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, source_dir: str, sql: str, run_ts: str | None = None):
    """Assert that ``df`` and the reference SQL hold the same columns and rows."""
    cols, expected = duck_rows(source_dir, sql, run_ts)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = normalise(tuple(r) for r in df.collect())
    want = normalise(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
