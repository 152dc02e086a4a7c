"""Comparison helpers: Spark rows against DuckDB rows, order-insensitive."""

from __future__ import annotations

import datetime as dt
import decimal
import json

import duckdb

TABLES = ["customers", "accounts", "merchants", "txns", "fraud_flags", "account_updates",
          "flag_reviews"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, str) and v.startswith("{"):
        try:
            return tuple(sorted((k, str(x)) for k, x in json.loads(v).items()))
        except ValueError:
            return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def canon(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def rows_of(df, columns=None):
    cols = columns or df.columns
    return canon(df.select(*cols).collect())
