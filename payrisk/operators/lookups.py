"""Point and range lookups: alerts of transactions, review queue, time slices.

These replace index scans.  On a store clustered by date and account
(see :func:`payrisk.plans.store_jobs.cluster_transactions`) the time and
account predicates prune partitions and Parquet row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.feed import first_deliveries_where
from payrisk.functions.columns import is_admitted


def flags_for_transactions(flags: DataFrame, ids: DataFrame | list[str]) -> DataFrame:
    """Every alert whose ``transaction_id`` is one of ``ids`` (exact text), once each."""
    if isinstance(ids, list):
        ids = flags.sparkSession.createDataFrame([(i,) for i in ids], "transaction_id string")
    wanted = ids.select("transaction_id").distinct()
    return flags.join(wanted, "transaction_id", "left_semi").select(*flags.columns)


def unreviewed_flags(flags: DataFrame) -> DataFrame:
    """Alerts with ``reviewed`` exactly false (null and true are left out)."""
    return flags.where(F.col("reviewed") == F.lit(False))


def _in_range(start, end):
    return (F.col("txn_time") >= F.lit(start)) & (F.col("txn_time") < F.lit(end))


def transactions_between(txns: DataFrame, start: dt.datetime, end: dt.datetime,
                         limit: int | None = None) -> DataFrame:
    """Transactions (first deliveries, any status) with ``start <= txn_time < end``, newest first."""
    rows = (first_deliveries_where(txns, _in_range(start, end))
            .orderBy(F.col("txn_time").desc(), F.col("transaction_id").asc()))
    return rows.limit(limit) if limit is not None else rows


def account_history(txns: DataFrame, account_id: int, start: dt.datetime,
                    end: dt.datetime) -> DataFrame:
    """One account's admitted transactions with ``start <= txn_time < end``, in time order."""
    cond = (F.col("account_id") == F.lit(account_id)) & _in_range(start, end)
    return (first_deliveries_where(txns, cond).where(is_admitted())
            .orderBy("txn_time", "transaction_id"))
