"""Streams end with exactly their batch counterparts' rows, across batches and restarts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payrisk.operators.accounts import audit_account_changes, update_accounts
from payrisk.operators.feed import admitted_transactions
from payrisk.sources.schema import ACCOUNT_UPDATES, ACCOUNTS, CUSTOMERS
from tests.builders import at, merchants, txn, txns
from tests.helpers import canon


def _feed(spark):
    rows = []
    for acct in (1, 2):
        for k in range(8):
            amount = "500.00" if k == 7 else "10.00"
            rows.append(txn(f"a{acct}-{k}", at(k), amount, account=acct, received=at(k, micros=5)))
    # A late row: its event is early but it arrives after the burst.
    rows.append(txn("late", at(0.5), "10.00", account=1, received=at(40)))
    # A repeated delivery of an early row, landing in a later file.
    rows.append(txn("a2-3", at(3), "10.00", account=2, received=at(50)))
    return txns(spark, rows)


def _land(df, order_col, folder, cuts):
    bounds = [None] + cuts + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order_col) >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(order_col) < F.lit(hi))
        df.where(cond).coalesce(1).write.mode("append").parquet(folder)


def _accounts(spark):
    return spark.createDataFrame(
        [(1, "c1", "savings", Decimal("10.00"), "INR", True, dt.datetime(2025, 1, 1)),
         (2, "c1", "wallet", Decimal("20.00"), None, None, None)], ACCOUNTS)


def _customers(spark):
    return spark.createDataFrame([("c1", "A", "a@x", None, None, None, None),
                                  ("c2", "B", "b@x", None, None, None, None)], CUSTOMERS)


def test_account_audit_stream_equals_batch_audit(spark, scratch):
    rows = [(1, 1, "c2", "current", Decimal("11.00"), "INR", True, None, at(1), "u"),
            (2, 1, "c2", "current", Decimal("11.00"), "INR", True, None, at(2), None),
            (2, 1, "c2", "current", Decimal("11.00"), "INR", True, None, at(2), None),
            (3, 2, "c1", "joint", Decimal("5.00"), "INR", True, None, at(3), "u"),
            (4, 9, "c1", "savings", Decimal("5.00"), "INR", True, None, at(4), "u"),
            (5, 2, "c1", "savings", Decimal("7.50"), "USD", False, None, at(5), "u"),
            (6, 1, "c1", "savings", Decimal("1.00"), "INR", True, None, at(6), "v")]
    updates = spark.createDataFrame(rows, ACCOUNT_UPDATES)
    expected = canon(audit_account_changes(_accounts(spark), updates, _customers(spark)).collect())
    assert len(expected) == 4
    landing = f"{scratch}/updates"
    (updates.where(F.col("changed_at") < F.lit(at(2.5))).coalesce(1)
     .write.mode("append").parquet(landing))
    (updates.where(F.col("changed_at") >= F.lit(at(2.5))).coalesce(1)
     .write.mode("append").parquet(landing))
    customers = _customers(spark)
    from payrisk.streaming import audit
    audit.start_account_audit(spark, landing, f"{scratch}/job", _accounts(spark),
                              customers).awaitTermination()
    assert canon(audit.read_audit(spark, f"{scratch}/job").collect()) == expected
    final = audit.read_accounts(spark, f"{scratch}/job", _accounts(spark))
    assert {r["account_id"]: str(r["balance"]) for r in final.collect()} == {1: "1.00", 2: "7.50"}


def test_an_old_account_change_that_arrives_late_corrects_audit_and_leaves_the_newer_state(spark, scratch):
    def change(key, minute, balance):
        return (key, 1, "c1", "savings", Decimal(balance), "INR", True, None, at(minute), "u")
    changes = [change(1, 2, "20.00"), change(2, 10, "99.00"), change(3, 5, "50.00"), change(4, 5, "51.00"), change(5, 12, "7.00")]
    accounts, customers = _accounts(spark), _customers(spark)
    landing, root = f"{scratch}/updates", f"{scratch}/job"
    from payrisk.streaming import audit
    for k in (1, 2, 4, 5):
        spark.createDataFrame(changes[:k] if k != 4 else changes[2:4], ACCOUNT_UPDATES).coalesce(1).write.mode("append").parquet(landing)
        audit.start_account_audit(spark, landing, root, accounts, customers).awaitTermination()
        seen = spark.createDataFrame(changes[:k], ACCOUNT_UPDATES)
        assert canon(audit.read_audit(spark, root).collect()) == canon(audit_account_changes(accounts, seen, customers).collect())
        assert canon(audit.read_accounts(spark, root, accounts).collect()) == canon(update_accounts(accounts, seen, customers).collect())
    audit.audit_batch(spark.createDataFrame(changes, ACCOUNT_UPDATES), 0, root, accounts, customers)
    assert audit.read_audit(spark, root).count() == 5
