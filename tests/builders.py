"""Small hand-made tables for rule and report cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from payrisk.sources.schema import FRAUD_FLAGS, MERCHANTS, TXNS

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def at(minutes: float = 0, *, days: float = 0, hours: float = 0, micros: int = 0) -> dt.datetime:
    return T0 + dt.timedelta(days=days, hours=hours, minutes=minutes, microseconds=micros)


def txn(tid: str, when: dt.datetime, amount: str = "10.00", *, account: int = 1,
        merchant: int | None = 100, city: str | None = "Mumbai", status: str = "success",
        received: dt.datetime | None = None) -> tuple:
    return (tid, account, merchant, Decimal(amount), "INR", when, "debit", None, None, city,
            "India", status, received or when)


def txns(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TXNS)


def merchants(spark: SparkSession, flagged: tuple[int, ...] = (2, 4)) -> DataFrame:
    rows = [(m, f"Merchant {m}", "food", "Mumbai", "India", m in flagged)
            for m in (1, 2, 3, 4, 100)]
    return spark.createDataFrame(rows, MERCHANTS)


def flags(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, FRAUD_FLAGS)


def ids(df: DataFrame) -> list[str]:
    return sorted(r["transaction_id"] for r in df.collect())
