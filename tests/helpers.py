"""Comparison helpers: Spark results against DuckDB results as multisets."""

from __future__ import annotations

import datetime
import decimal

import duckdb
from pyspark.sql import Row

from picsift.schemas import TABLES


def normalise(value):
    if isinstance(value, Row):
        return tuple(sorted((k, normalise(v)) for k, v in value.asDict().items()))
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if isinstance(value, list):
        return tuple(normalise(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    return [d[0] for d in res.description], rows_of(res.fetchall())
