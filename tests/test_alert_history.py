"""Account states at transactions, monthly backfill and repeated checks on small made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest
from payrisk.operators.history import account_state_at_transaction
from payrisk.plans import store_jobs
from payrisk.sources.schema import ACCOUNT_UPDATES, ACCOUNTS, CUSTOMERS
from payrisk.sources.store import Store
from tests.builders import at, flags, merchants, txn, txns


def test_state_is_the_last_valid_update_up_to_the_transaction(spark):
    accounts = spark.createDataFrame([(1, "c", "savings", Decimal("1.00"), "INR", True, None)], ACCOUNTS)
    customers = spark.createDataFrame([("c", "A", "a@x", None, None, None, None)], CUSTOMERS)

    def update(number, when, balance, currency="INR"):
        return (number, 1, "c", "savings", Decimal(balance), currency, True, None, when, "u")

    updates = spark.createDataFrame([
        update(5, at(0), "5.00"), update(7, at(0), "7.00"), update(6, at(0), "6.00"),
        update(8, at(days=3), "8.00", None), update(9, at(days=4), "-9.00"), update(8, at(days=3), "8.00", None)],
        ACCOUNT_UPDATES)
    feed = txns(spark, [
        txn("before", at(-1)), txn("tie", at(0)), txn("next day", at(days=1)), txn("null currency", at(days=3)),
        txn("after invalid", at(days=9)), txn("no time", None, received=at(0)), txn("unknown", at(1), account=2),
        txn("no account", at(1), account=None), txn("tie", at(days=9), received=at(days=9))])
    got = {r["transaction_id"]: (r["update_id"], r["balance"] and str(r["balance"]), r["currency"])
           for r in account_state_at_transaction(feed, accounts, updates, customers).collect()}
    assert got == {
        "before": (None, "1.00", "INR"), "tie": (7, "7.00", "INR"), "next day": (7, "7.00", "INR"),
        "null currency": (8, "8.00", None), "after invalid": (8, "8.00", None), "no time": (None, "1.00", "INR"),
        "unknown": (None, None, None), "no account": (None, None, None)}


def _burst(start, name, **more):
    """Seven transactions within minutes, the last one large: it scores 45."""
    return [txn(f"{name}{k}", start + dt.timedelta(minutes=k), "500.00" if k == 6 else "10.00", **more) for k in range(7)]


def test_backfill_goes_on_after_a_stop_and_adds_nothing_twice(spark, monkeypatch):
    store = Store.fresh(spark, "backfill")
    store.append("merchants", merchants(spark))
    store.append("txns", txns(spark, _burst(at(0), "a") + _burst(at(days=31), "b", account=2) + _burst(at(days=62), "c")))
    publish = Store.publish_together

    def stop_in_second_month(self, changes, *, step=None, **more):
        if step and step[1] == 2026 * 12 + 2:
            raise RuntimeError("stopped")
        publish(self, changes, step=step, **more)

    monkeypatch.setattr(Store, "publish_together", stop_in_second_month)
    with pytest.raises(RuntimeError, match="stopped"):
        store_jobs.backfill_alerts(store)
    assert [r["transaction_id"] for r in store.read("fraud_flags").collect()] == ["a6"]
    monkeypatch.setattr(Store, "publish_together", publish)
    for _ in range(2):
        found = store_jobs.backfill_alerts(Store(spark, store.root)).collect()
        assert sorted((r["transaction_id"], r["flagged_at"]) for r in found) == [
            ("a6", dt.datetime(2026, 2, 1)), ("b6", dt.datetime(2026, 3, 1)), ("c6", dt.datetime(2026, 4, 1))]
        assert len({r["flag_id"] for r in found}) == 3
        assert sorted(r["scan_id"] for r in store.read("scan_log").collect()) == [1, 2, 3]


def test_rechecks_of_adjoining_windows_add_each_alert_once(spark):
    store = Store.fresh(spark, "recheck")
    store.append("txns", txns(spark, _burst(at(0), "a") + _burst(at(days=1), "b", account=2)))
    store.append("fraud_flags", flags(spark, [(4, "a6", "X", 10, at(0), True, None)]))

    def run(start, end):
        found = store_jobs.recheck_arrivals(store, at(days=5), start=start, end=end)
        return sorted((r["transaction_id"], r["already_alerted"]) for r in found.collect())

    cut = at(days=1, minutes=3)
    assert run(None, cut) == [("a6", True)]
    assert run(cut, None) == [("b6", False)]
    assert run(None, None) == [("a6", True), ("b6", True)]
    assert run(at(days=9), None) == []
    assert sorted((r["flag_id"], r["transaction_id"]) for r in store.read("fraud_flags").collect()) == [(4, "a6"), (5, "b6")]
