"""Compare Spark results with DuckDB statements over the test tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["municipalities", "weather_stations", "station_readings", "admissions", "air_monitors",
          "qualar_pages", "reanalysis_hourly", "swath_pixels", "oni_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, sql: str, tables_dir: str, columns: list[str] | None = None):
    """The Spark result equals the SQL result as a multiset of rows, with a
    relative tolerance on floating-point values."""
    columns = columns or spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.select(*columns).collect()]
    res = duck(tables_dir).execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    want = [tuple(_norm(v) for v in r) for r in res]
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
    got.sort(key=key)
    want.sort(key=key)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w)), f"{g} != {w}"
