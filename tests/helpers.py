"""Comparison helpers: rows of Spark and DuckDB as plain, sortable Python values."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Row


def plain(value):
    if isinstance(value, Row):
        return tuple(plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(plain(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _key(row):
    return tuple((v is None, repr(type(v)), v if not isinstance(v, tuple) else repr(v)) for v in row)


def sorted_rows(rows):
    return sorted((plain(r) for r in rows), key=_key)


def spark_rows(df):
    return sorted_rows(df.collect())


def duckdb_rows(con, sql):
    return sorted_rows(con.execute(sql).fetchall())


def duckdb_with_tables(folder, names=("health_records", "record_lines", "record_arrivals", "saved_results")):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
