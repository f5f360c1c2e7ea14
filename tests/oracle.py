"""Comparing a Spark job with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "flight_records", "flight_csv_lines", "airports", "airlines",
    "temperature_sensors", "temperature_readings", "temperature_deltas",
    "site_sensors", "site_readings", "site_deltas",
)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same(df, tables_dir: str, sql: str):
    names, expected = duckdb_rows(tables_dir, sql)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names]
    got = normalise(df.collect())
    want = normalise(expected)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w, (g, w)
