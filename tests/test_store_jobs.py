"""Jobs that write: all-or-nothing publication, reruns, logging and deletes."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payrisk.plans import store_jobs
from payrisk.sources.store import Store
from tests.builders import at, flags, merchants, txn, txns

AS_OF = dt.datetime(2026, 2, 1)


def _store(spark, rows, flag_rows=()):
    store = Store.fresh(spark, "test")
    store.append("txns", txns(spark, rows))
    store.append("merchants", merchants(spark))
    store.append("fraud_flags", flags(spark, list(flag_rows)))
    return store


def _burst():
    rows = [txn(f"t{k}", at(k), "10.00") for k in range(5)]
    return rows + [txn("t5", at(5), "100.00", city="Delhi")]


def test_scan_appends_once_and_logs_each_run(spark):
    store = _store(spark, _burst())
    first, log1 = store_jobs.fraud_scan(store, AS_OF)
    assert [r["transaction_id"] for r in first.collect()] == ["t5"]
    second, log2 = store_jobs.fraud_scan(store, AS_OF)
    assert second.count() == 0
    assert (log1["status"], log1["rows_inserted"]) == ("SUCCESS", 1)
    assert (log2["status"], log2["rows_inserted"]) == ("SUCCESS", 0)
    assert store.read("fraud_flags").count() == 1
    logs = store.read("scan_log").orderBy("scan_id").collect()
    assert [r["scan_id"] for r in logs] == [1, 2]
    assert all(r["scan_start"] <= r["scan_end"] for r in logs)


def test_failed_scan_leaves_no_alerts_and_does_not_raise(spark):
    store = _store(spark, _burst())
    appended, log = store_jobs.fraud_scan(store, AS_OF, fail_with=RuntimeError("disk full"))
    assert appended.count() == 0
    assert store.read("fraud_flags").count() == 0
    assert (log["status"], log["rows_inserted"]) == ("FAILED", 0)
    assert "disk full" in log["error_message"]


def test_new_alert_ids_are_above_existing_ones(spark):
    store = _store(spark, _burst(), [(7, "other", "X", 10, at(0), False, None)])
    appended = store_jobs.risk_engine_flags(store, AS_OF).collect()
    assert [r["flag_id"] > 7 for r in appended] == [True]
    assert appended[0]["flagged_at"] == AS_OF and appended[0]["reviewed"] is False


def test_flagged_transactions_are_skipped_whatever_their_review_state(spark):
    store = _store(spark, _burst(), [(1, "t5", "X", 10, at(0), None, None)])
    assert store_jobs.risk_engine_flags(store, AS_OF).count() == 0


def test_append_rows_is_all_or_nothing(spark):
    store = Store.fresh(spark, "append")
    store.append("accounts", spark.createDataFrame(
        [(1, "c", "savings", Decimal("1.00"), "INR", True, None)],
        "account_id long, customer_id string, account_type string, balance decimal(15,2), "
        "currency string, is_active boolean, opened_at timestamp"))
    store.append("merchants", merchants(spark))
    good = txns(spark, [txn("00000000-0000-0000-0000-00000000000a", at(0))])
    assert store_jobs.append_rows(store, "txns", good).count() == 0
    assert store.read("txns").count() == 1
    bad = txns(spark, [txn("00000000-0000-0000-0000-00000000000b", at(1)),
                       txn("00000000-0000-0000-0000-00000000000a", at(2), account=99)])
    problems = {(r["record_key"][-1], r["column_name"], r["violation"])
                for r in store_jobs.append_rows(store, "txns", bad).collect()}
    assert problems == {("a", "transaction_id", "unique"), ("a", "account_id", "reference")}
    assert store.read("txns").count() == 1


def test_delete_customers_refuses_when_an_account_has_transactions(spark):
    from decimal import Decimal
    store = Store.fresh(spark, "delete")
    store.append("customers", spark.createDataFrame(
        [("c1", "A", "a@x", None, None, None, None), ("c2", "B", "b@x", None, None, None, None)],
        "customer_id string, full_name string, email string, phone string, "
        "date_of_birth date, kyc_verified boolean, created_at timestamp"))
    store.append("accounts", spark.createDataFrame(
        [(1, "c1", "savings", Decimal("1.00"), "INR", True, None),
         (2, "c2", "savings", Decimal("1.00"), "INR", True, None)],
        "account_id long, customer_id string, account_type string, balance decimal(15,2), "
        "currency string, is_active boolean, opened_at timestamp"))
    store.append("txns", txns(spark, [txn("t1", at(0), account=1)]))
    blocked = store_jobs.delete_customers(store, ["c1", "c2"]).collect()
    assert [(r["customer_id"], r["account_id"]) for r in blocked] == [("c1", 1)]
    assert store.read("customers").count() == 2
    assert store_jobs.delete_customers(store, ["c2"]).count() == 0
    assert [r["customer_id"] for r in store.read("customers").collect()] == ["c1"]
    assert [r["account_id"] for r in store.read("accounts").collect()] == [1]


def test_delete_transactions_removes_their_alerts(spark):
    rows = [txn("t1", at(0), account=1), txn("t2", at(days=2), account=1),
            txn("t3", at(days=2), account=2)]
    store = _store(spark, rows, [(1, "t2", "X", 40, at(0), False, None),
                                 (2, "t3", "X", 40, at(0), False, None)])
    left = store_jobs.delete_transactions(store, [1], at(days=1))
    assert sorted(r["transaction_id"] for r in left.collect()) == ["t1", "t3"]
    assert [r["flag_id"] for r in store.read("fraud_flags").collect()] == [2]


def test_summary_refresh_replaces_the_old_copy(spark):
    rows = [txn("t1", at(0), merchant=1)]
    store = _store(spark, rows, [(1, "t1", "X", 40, at(1), False, None)])
    first = store_jobs.refresh_fraud_summary(store).collect()
    store.append("fraud_flags", flags(spark, [(2, "t1", "Y", 60, at(2), False, None)]))
    second = store_jobs.refresh_fraud_summary(store).collect()
    assert first[0]["total_flags"] == 1 and second[0]["total_flags"] == 2
    assert str(second[0]["average_risk_score"]) == "50.00"
    assert store.version(store_jobs.SUMMARY_TABLE) == 2


def test_ingest_refuses_bad_rows_and_a_rerun_adds_nothing(spark):
    from decimal import Decimal
    store = Store.fresh(spark, "ingest")
    store.append("accounts", spark.createDataFrame(
        [(1, "c", "savings", Decimal("1.00"), "INR", True, None)],
        "account_id long, customer_id string, account_type string, balance decimal(15,2), "
        "currency string, is_active boolean, opened_at timestamp"))
    store.append("merchants", merchants(spark))
    good = "00000000-0000-0000-0000-0000000000a1"
    landed = txns(spark, [txn(good, at(0)), txn(good, at(0), received=at(5)),
                          txn("00000000-0000-0000-0000-0000000000a2", at(0), "-1.00"),
                          txn("00000000-0000-0000-0000-0000000000a3", at(0), merchant=555)])
    stored = store_jobs.ingest_transactions(store, landed).collect()
    assert [r["transaction_id"] for r in stored] == [good]
    reasons = {(r["record_key"][-2:], r["violation"])
               for r in store.read(store_jobs.QUARANTINE).collect()}
    assert reasons == {("a2", "range"), ("a3", "reference")}
    again = store_jobs.ingest_transactions(store, landed)
    assert again.count() == 1 and store.read(store_jobs.QUARANTINE).count() == 2


def test_clustered_copy_keeps_every_row(spark, scratch):
    rows = [txn(f"t{k}", at(hours=k * 5), account=k % 3) for k in range(50)]
    rows.append(rows[0])
    df = txns(spark, rows)
    out = store_jobs.cluster_transactions(df, f"{scratch}/clustered", partitions=4)
    assert sorted(out.collect()) == sorted(df.collect())
    dates = spark.read.parquet(f"{scratch}/clustered").select("txn_date").distinct().count()
    assert dates == 11
