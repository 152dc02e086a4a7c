"""Jobs over a folder of store tables, one per supported query.

Each function takes a session and the folder holding the Parquet tables
(``txns.parquet``, ``merchants.parquet``, ...) and returns a DataFrame.
Parameters that the underlying operators take (thresholds, time ranges,
``as_of``) get defaults here; time defaults are derived from the data
(the feed's latest ``received_at``) so a job's result is repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import uuid

from payrisk.operators import accounts, alerts, arrival, feed, history, integrity, lookups, reports, rules
from payrisk.plans import store_jobs
from payrisk.sources.store import Store, shared_work_root
from payrisk.sources.tables import Tables, load_table as read_table, table_path, use_utc


def velocity_abuse(spark: SparkSession, folder: str) -> DataFrame:
    return rules.velocity_abuse(Tables(spark, folder).txns)


def amount_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    return rules.amount_anomaly(Tables(spark, folder).txns)


def geographic_impossibility(spark: SparkSession, folder: str) -> DataFrame:
    return rules.geographic_impossibility(Tables(spark, folder).txns)


def flagged_merchant_repeat(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rules.flagged_merchant_repeat(t.txns, t.merchants)


def dormant_account_spike(spark: SparkSession, folder: str) -> DataFrame:
    return rules.dormant_account_spike(Tables(spark, folder).txns)


def round_amount_clustering(spark: SparkSession, folder: str) -> DataFrame:
    return rules.round_amount_clustering(Tables(spark, folder).txns)


def amount_anomaly_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return rules.amount_anomaly_by_time(Tables(spark, folder).txns)


def all_rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rules.all_rule_hits(t.txns, t.merchants)


def risk_features(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rules.risk_features(t.txns, t.merchants)


def rule_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rules.rule_scores(t.txns, t.merchants)


def score_transactions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rules.score_transactions(t.txns, t.merchants)


def dedupe_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return feed.dedupe_transactions(Tables(spark, folder).txns)


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txns")


# --- defaults derived from the data ---------------------------------------------------

def feed_as_of(txns: DataFrame):
    """The feed's latest arrival: the instant a job over the whole feed runs "as of"."""
    return txns.agg(F.max("received_at").alias("m")).first()["m"]


def feed_time_span(txns: DataFrame):
    """``(earliest txn_time, latest txn_time + 1 µs)``: a range holding every transaction."""
    row = txns.agg(F.min("txn_time").alias("lo"), F.max("txn_time").alias("hi")).first()
    return row["lo"], row["hi"] + dt.timedelta(microseconds=1)


def busiest_account(txns: DataFrame) -> int:
    """The account with the most feed rows (lowest id on ties)."""
    row = (txns.groupBy("account_id").count()
           .orderBy(F.col("count").desc(), F.col("account_id").asc()).first())
    return int(row["account_id"])


# --- alerts ---------------------------------------------------------------------------

def exclude_reviewed(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return alerts.exclude_reviewed(t.txns, t.fraud_flags)


def new_fraud_flags(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    scored = rules.score_transactions(t.txns, t.merchants)
    return alerts.new_fraud_flags(scored, t.fraud_flags, feed_as_of(t.txns))


def reconcile_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored alert against what scoring says now: understated, outdated or unfounded ones show."""
    t = Tables(spark, folder)
    return alerts.reconcile_alerts(t.fraud_flags, rules.score_transactions(t.txns, t.merchants))


def threshold_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rules.threshold_sensitivity(rules.score_transactions(t.txns, t.merchants),
                                       t.fraud_flags)


def rule_hit_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rules.rule_hit_daily_counts(t.txns, t.merchants)


def arrival_check(spark: SparkSession, folder: str) -> DataFrame:
    return arrival.arrival_check(feed.admitted_transactions(Tables(spark, folder).txns))


# --- reports and lookups --------------------------------------------------------------

def high_risk_transactions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.high_risk_transactions(t.fraud_flags, t.txns, t.accounts, t.customers,
                                          t.merchants)


def fraud_by_merchant_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.fraud_by_merchant_category(t.fraud_flags, t.txns, t.merchants)


def customer_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.customer_risk_profile(t.customers, t.accounts, t.txns, t.fraud_flags)


def daily_fraud_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_fraud_trend(Tables(spark, folder).fraud_flags)


def monthly_fraud_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.monthly_fraud_summary(t.fraud_flags, t.txns, t.merchants)


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.review_queue(t.fraud_flags, t.txns, t.accounts, t.customers, t.merchants)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.approx_amount_quantiles(feed.admitted_transactions(t.txns), t.merchants)


def flags_for_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of every transaction in the feed."""
    t = Tables(spark, folder)
    return lookups.flags_for_transactions(t.fraud_flags, t.txns.select("transaction_id"))


def unreviewed_flags(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.unreviewed_flags(Tables(spark, folder).fraud_flags)


def transactions_between(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction of the feed's time span, newest first."""
    t = Tables(spark, folder)
    start, end = feed_time_span(t.txns)
    return lookups.transactions_between(t.txns, start, end)


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest account's whole admitted history, in time order."""
    t = Tables(spark, folder)
    start, end = feed_time_span(t.txns)
    return lookups.account_history(t.txns, busiest_account(t.txns), start, end)


# --- validation -----------------------------------------------------------------------

CHECKED_TABLES = ["customers", "accounts", "merchants", "txns", "fraud_flags"]


def _checked(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = Tables(spark, folder)
    return {name: getattr(t, name) for name in CHECKED_TABLES}


def check_rows(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_rows(_checked(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_unique(_checked(spark, folder))


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_references(_checked(spark, folder))


# --- accounts -------------------------------------------------------------------------

def update_accounts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return accounts.update_accounts(t.accounts, t.account_updates, t.customers)


def audit_account_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return accounts.audit_account_changes(t.accounts, t.account_updates, t.customers)


def account_state_at_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction with its account as it was at that time, for investigations."""
    t = Tables(spark, folder)
    return history.account_state_at_transaction(t.txns, t.accounts, t.account_updates, t.customers)


# --- jobs that write: each runs on a fresh store started from the folder ---------------

def _store(spark: SparkSession, folder: str, tables: list[str], name: str) -> Store:
    use_utc(spark)
    store = Store.fresh(spark, name)
    for t in tables:
        store.seed(t, table_path(folder, t))
    return store


SCAN_TABLES = ["txns", "merchants", "fraud_flags"]
REPORT_TABLES = ["txns", "merchants", "fraud_flags", "accounts", "customers"]


def risk_engine_flags(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder, SCAN_TABLES, "risk-engine")
    return store_jobs.risk_engine_flags(store, feed_as_of(store.read("txns")))


def flag_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score the feed, append new alerts, then list high-risk alerts with context."""
    store = _store(spark, folder, REPORT_TABLES, "flag-and-report")
    store_jobs.risk_engine_flags(store, feed_as_of(store.read("txns")))
    return reports.high_risk_transactions(store.read("fraud_flags"), store.read("txns"),
                                          store.read("accounts"), store.read("customers"),
                                          store.read("merchants"))


def fraud_scan(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder, SCAN_TABLES, "fraud-scan")
    appended, _ = store_jobs.fraud_scan(store, feed_as_of(store.read("txns")))
    return appended


def backfill_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's alert history, built month by month in a store that has no alerts yet."""
    return store_jobs.backfill_alerts(_store(spark, folder, ["txns", "merchants"], "backfill"))


def alert_cases(spark: SparkSession, folder: str) -> DataFrame:
    return store_jobs.group_alerts_into_cases(_store(spark, folder, ["txns", "fraud_flags"], "cases"))


def suspend_high_risk_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Suspend as of the feed's end."""
    store = _store(spark, folder, ["customers", "accounts", "txns", "fraud_flags"], "suspend")
    return store_jobs.suspend_high_risk_accounts(store, feed_as_of(store.read("txns")))


def recheck_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Check all arrivals again and add the alerts that were missed."""
    store = _store(spark, folder, ["txns", "fraud_flags"], "recheck")
    return store_jobs.recheck_arrivals(store, feed_as_of(store.read("txns")))


def scan_log_entry(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder, SCAN_TABLES, "scan-log")
    store_jobs.fraud_scan(store, feed_as_of(store.read("txns")))
    return store.read("scan_log")


def rescan_after_review(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder, SCAN_TABLES + ["flag_reviews"], "rescan")
    appended, _ = store_jobs.rescan_after_review(store, feed_as_of(store.read("txns")))
    return appended


def apply_flag_reviews(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder, ["fraud_flags", "flag_reviews"], "reviews")
    return store_jobs.apply_flag_reviews(store)


def refresh_fraud_summary(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder, SCAN_TABLES, "summary")
    return store_jobs.refresh_fraud_summary(store)


def nightly_scan_and_refresh(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder, SCAN_TABLES, "nightly")
    return store_jobs.nightly_scan_and_refresh(store, feed_as_of(store.read("txns")))


def ingest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder, ["accounts", "merchants"], "ingest")
    return store_jobs.ingest_transactions(store, read_table(spark, folder, "txns"))


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Try to insert the whole feed into an empty transaction store."""
    store = _store(spark, folder, ["accounts", "merchants"], "append")
    return store_jobs.append_rows(store, "txns", Tables(spark, folder).txns)


def delete_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the busiest account's last 30 days of transactions, with their alerts."""
    store = _store(spark, folder, ["txns", "fraud_flags"], "delete-txns")
    txns = store.read("txns")
    _, end = feed_time_span(txns)
    after = end - dt.timedelta(days=30)
    return store_jobs.delete_transactions(store, [busiest_account(txns)], after)


def delete_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Request deletion of every customer; returns the accounts that block it."""
    store = _store(spark, folder, ["customers", "accounts", "txns"], "delete-customers")
    return store_jobs.delete_customers(store, store.read("customers").select("customer_id"))


def cluster_transactions(spark: SparkSession, folder: str) -> DataFrame:
    target = f"{shared_work_root(spark)}/payrisk/clustered-{uuid.uuid4().hex[:12]}"
    return store_jobs.cluster_transactions(read_table(spark, folder, "txns"), target)


def validate_store(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder, CHECKED_TABLES, "validate")
    return store_jobs.validate_store(store, CHECKED_TABLES)


def rule_hits_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat offenders: each account's standalone rule hits per rule."""
    t = Tables(spark, folder)
    return reports.rule_hits_by_account(rules.all_rule_hits(t.txns, t.merchants))


def merchant_alert_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each merchant's admitted transactions that carry an alert."""
    t = Tables(spark, folder)
    return reports.merchant_alert_rates(feed.admitted_transactions(t.txns), t.fraud_flags,
                                        t.merchants)
