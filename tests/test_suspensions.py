"""Suspending the accounts of high-risk customers, on small made-up rows."""

import json
from decimal import Decimal

import pytest

from payrisk.plans import store_jobs
from payrisk.sources.schema import ACCOUNT_UPDATES, ACCOUNTS, CUSTOMERS
from payrisk.sources.store import Store
from payrisk.streaming.audit import audit_batch
from tests.builders import at, flags, txn, txns


@pytest.fixture()
def store(spark):
    """Customer h is at HIGH risk through account 1; customer l is not."""
    store = Store.fresh(spark, "suspend")
    store.append("customers", spark.createDataFrame(
        [(c, c, f"{c}@x", None, None, None, None) for c in ("h", "l")], CUSTOMERS))
    store.append("accounts", spark.createDataFrame([
        (1, "h", "savings", Decimal("1.00"), "INR", True, None), (2, "h", "odd type", Decimal("-2.00"), None, None, at(0)),
        (3, "h", "savings", Decimal("3.00"), "INR", False, None), (4, "l", "savings", Decimal("4.00"), "INR", True, None),
        (5, "nobody", "savings", Decimal("5.00"), "INR", True, None)], ACCOUNTS))
    store.append("txns", txns(spark, [txn("a", at(0)), txn("b", at(0), account=4)]))
    store.append("fraud_flags", flags(spark, [(1, "a", "x", 90, at(0), False, None)]))
    return store


def active(store):
    return {r.account_id: r.is_active for r in store.read("accounts").collect()}


def test_only_active_accounts_of_high_risk_customers_change(store):
    rows = store_jobs.suspend_high_risk_accounts(store, at(5)).collect()
    assert active(store) == {1: False, 2: False, 3: False, 4: True, 5: True}
    assert {r.record_id: json.loads(r.old_data)["is_active"] for r in rows} == {"1": True, "2": None}
    for r in rows:
        old, new = json.loads(r.old_data), json.loads(r.new_data)
        assert new == old | {"is_active": False}
        assert (r.table_name, r.operation, r.changed_at) == ("accounts", "UPDATE", at(5)) and r.changed_by
    assert len({r.log_id for r in rows}) == 2
    assert store_jobs.suspend_high_risk_accounts(store, at(6)).isEmpty()
    assert store.read("audit_log").count() == 2


def test_a_failed_publish_changes_nothing(store, monkeypatch):
    def fail(*_, **__):
        raise RuntimeError("stopped")

    monkeypatch.setattr(Store, "publish_together", fail)
    with pytest.raises(RuntimeError, match="stopped"):
        store_jobs.suspend_high_risk_accounts(store, at(5))
    assert active(store) == {1: True, 2: None, 3: False, 4: True, 5: True}
    assert store.read("audit_log").isEmpty()


def test_an_older_update_that_arrives_late_does_not_undo_it(spark, store):
    before = store.read("accounts")
    store_jobs.suspend_high_risk_accounts(store, at(5))
    late = spark.createDataFrame([(7, 1, "h", "savings", Decimal("9.00"), "INR", True, None, at(1), "u")], ACCOUNT_UPDATES)
    audit_batch(late, 0, store.root, before, store.read("customers"))
    assert active(store)[1] is False
