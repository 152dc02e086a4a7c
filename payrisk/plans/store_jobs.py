"""Jobs that change the store: scans, alerting, refreshes, ingest and deletes.

Every job writes new rows into fresh part folders and publishes them in one
step (see :class:`payrisk.sources.store.Store`), so a job that fails part way
leaves the tables as they were.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.operators import accounts, alerts, arrival, cases, feed, integrity, reports, rules
from payrisk.operators.keys import assign_keys, max_key, sequence_numbers
from payrisk.sources.schema import SCAN_LOG, columns
from payrisk.sources.store import Change, Store

SUMMARY_TABLE = "fraud_summary"
VIOLATION_REPORT = "violation_report"
QUARANTINE = "txns_quarantine"
ALERT_THRESHOLD = 40
BACKFILL = "backfill_alerts"
CASES = "alert_cases"
CASE_MEMBERS = "alert_case_members"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# --- alerting ---------------------------------------------------------------------------

def _append_flags(store: Store, new_flags: DataFrame) -> tuple[str | None, int]:
    """Append alert rows as one part; returns the part and the number of rows written."""
    m = store.manifest("fraud_flags")
    seen = Observation("new_flags")
    part = store.write_part("fraud_flags", new_flags.observe(seen, F.count(F.lit(1)).alias("n")))
    n = int(seen.get["n"])
    if n:
        store.publish("fraud_flags", m["parts"] + [part], expected_version=m["version"])
        return part, n
    return None, 0


def _new_flags(store: Store, scored: DataFrame, flags: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Alert rows for scored transactions that lack one.

    The few risky ones are written first: numbering the alerts reads them
    twice, which would otherwise score the whole feed twice.
    """
    part = store.write_part("risky_txns", scored.where(F.col("total_risk_score") >= ALERT_THRESHOLD))
    return alerts.new_fraud_flags(store.read_part("risky_txns", part), flags, as_of, threshold=ALERT_THRESHOLD)


def risk_engine_flags(store: Store, as_of: dt.datetime,
                      params: rules.RuleParams = rules.DEFAULTS) -> DataFrame:
    """Score every admitted transaction and append alerts for new ones at 40 or more.

    Reviewed alerts remove nothing here; transactions with any alert are skipped.
    Returns the appended alerts.
    """
    txns, flags = store.read("txns"), store.read("fraud_flags")
    scored = rules.score_transactions(txns, store.read("merchants"), params)
    part, _ = _append_flags(store, _new_flags(store, scored, flags, as_of))
    return store.read_part("fraud_flags", part) if part else _empty(store, "fraud_flags")


def scan_candidates_scores(store: Store, params: rules.RuleParams = rules.DEFAULTS) -> DataFrame:
    txns, flags = store.read("txns"), store.read("fraud_flags")
    candidates = alerts.exclude_reviewed(txns, flags)
    return rules.score_transactions(candidates, store.read("merchants"), params)


def fraud_scan(store: Store, as_of: dt.datetime,
               params: rules.RuleParams = rules.DEFAULTS, *, fail_with: Exception | None = None
               ) -> tuple[DataFrame, dict]:
    """Batch scan: score unreviewed admitted transactions and append new alerts at 40+.

    Transactions with a reviewed alert leave every rule window before
    scoring.  The run is logged in ``scan_log``: ``SUCCESS`` with the number
    of alerts appended, or ``FAILED`` with 0 and the error text, in which case
    no alert of the run is visible and nothing is raised.  Returns the
    appended alerts and the log row.  ``fail_with`` injects a failure after
    the alerts are written but before they are published.
    """
    start = _now()
    try:
        flags = store.read("fraud_flags")
        new_flags = _new_flags(store, scan_candidates_scores(store, params), flags, as_of)
        m = store.manifest("fraud_flags")
        seen = Observation("scan")
        part = store.write_part("fraud_flags",
                                new_flags.observe(seen, F.count(F.lit(1)).alias("n")))
        n = int(seen.get["n"])
        appended = store.read_part("fraud_flags", part) if n else _empty(store, "fraud_flags")
        log = {"rows_inserted": n, "status": "SUCCESS", "error_message": None}
        if fail_with is not None:
            raise fail_with
        # Publishing comes last: whatever fails before it leaves no alert behind.
        if n:
            store.publish("fraud_flags", m["parts"] + [part], expected_version=m["version"])
    except Exception as err:
        log = {"rows_inserted": 0, "status": "FAILED",
               "error_message": f"{type(err).__name__}: {err}"}
        appended = _empty(store, "fraud_flags")
    log.update(scan_start=start, scan_end=_now())
    log["scan_id"] = _append_scan_log(store, log)
    return appended, log


def _scan_log_row(store: Store, log: dict) -> tuple[int, DataFrame]:
    """The next free ``scan_id`` and the log row that has it."""
    scan_id = max_key(store.read("scan_log"), "scan_id") + 1
    row = [(scan_id, log["scan_start"], log["scan_end"], log["rows_inserted"], log["status"],
            log["error_message"])]
    return scan_id, store.spark.createDataFrame(row, SCAN_LOG).coalesce(1)


def _append_scan_log(store: Store, log: dict) -> int:
    scan_id, row = _scan_log_row(store, log)
    store.append("scan_log", row)
    return scan_id


def _month_after(month: dt.datetime) -> dt.datetime:
    return month.replace(year=month.year + month.month // 12, month=month.month % 12 + 1)


def backfill_alerts(store: Store, *, last_month: dt.datetime | None = None) -> DataFrame:
    """Build the alert history of the stored feed as monthly scans would have raised it.

    For each UTC month with arrivals, in order, one scan scores what had arrived
    by its end and alerts transactions at 40 or more that have no alert yet.
    A row changes only later scores of its account, so a scan leaves out the
    others: they are those of the month before.

    A month's alerts, its log row and the fact that it is done are published
    together.  Run again, after a stop or later, the job goes on with the first
    month that isn't done; ``last_month`` ends it early.  Returns the alert table.
    """
    part = store.write_part("admitted_txns", feed.admitted_transactions(store.read("txns")).select(*columns("txns")))
    admitted = store.read_part("admitted_txns", part)
    # One row for each calendar month of the feed.
    months = [r["month"] for r in admitted.select(F.date_trunc("month", "received_at").alias("month"))
              .where("month is not null").distinct().orderBy("month").collect()]
    for month in months:
        number = month.year * 12 + month.month
        if store.progress(BACKFILL) >= number:
            continue
        if last_month is not None and month > last_month:
            break
        start, end, now = _now(), _month_after(month), store.snapshot()
        arrived = admitted.where(F.col("received_at") < F.lit(end))
        new_rows = arrived.where(F.col("received_at") >= F.lit(month))
        scored = rules.score_changed(arrived, new_rows, now.read("merchants"), ALERT_THRESHOLD)
        seen = Observation(f"alerts-{number}")
        raised = _new_flags(store, scored, now.read("fraud_flags"), end).observe(seen, F.count(F.lit(1)).alias("n"))
        new = {"fraud_flags": store.write_part("fraud_flags", raised)}
        log = {"scan_start": start, "scan_end": _now(), "rows_inserted": int(seen.get["n"]), "status": "SUCCESS",
               "error_message": None}
        new["scan_log"] = store.write_part("scan_log", _scan_log_row(now, log)[1])
        store.publish_together({t: Change(now.manifest(t)["parts"] + [p], None, now.version(t)) for t, p in new.items()},
                               step=(BACKFILL, number))
    return store.read("fraud_flags")


def recheck_arrivals(store: Store, as_of: dt.datetime, *, start: dt.datetime | None = None,
                     end: dt.datetime | None = None) -> DataFrame:
    """Repeat the on-arrival check for rows that arrived in ``[start, end)`` and add missing alerts.

    All earlier arrivals are history, so adjoining windows find what one check
    over both would.  Returns every alert found; ``already_alerted`` tells
    whether its transaction had an alert before this run.
    """
    now = store.snapshot()
    flags = now.read("fraud_flags")
    had = flags.select("transaction_id", F.lit(True).alias("had")).distinct()
    found = (arrival.arrival_check(feed.admitted_transactions(now.read("txns")), checked_from=start, checked_to=end)
             .join(had, "transaction_id", "left")
             .withColumn("already_alerted", F.coalesce("had", F.lit(False))))
    part = store.write_part("rechecked_arrivals", found.select(*columns("rechecked_arrivals")))
    found = store.read_part("rechecked_arrivals", part)
    missing = found.where("not already_alerted").drop("already_alerted").withColumns(
        {"flagged_at": F.lit(as_of), "reviewed": F.lit(False), "reviewer_notes": F.lit(None).cast("string")})
    if not missing.isEmpty():
        added = store.write_part("fraud_flags", assign_keys(missing, "fraud_flags", flags))
        m = now.manifest("fraud_flags")
        store.publish("fraud_flags", m["parts"] + [added], m["partitioned_by"], expected_version=m["version"])
    return found


def _empty(store: Store, table: str) -> DataFrame:
    from payrisk.sources.schema import SCHEMAS
    return store.spark.createDataFrame([], SCHEMAS[table])


def apply_flag_reviews(store: Store) -> DataFrame:
    """Apply review decisions to the alert table and publish the new version at once."""
    reviewed = alerts.apply_flag_reviews(store.read("fraud_flags"), store.read("flag_reviews"))
    part = store.replace("fraud_flags", reviewed)
    return store.read_part("fraud_flags", part)


def rescan_after_review(store: Store, as_of: dt.datetime) -> tuple[DataFrame, dict]:
    """Publish reviewed alerts, then run the batch scan over them."""
    apply_flag_reviews(store)
    return fraud_scan(store, as_of)


def group_alerts_into_cases(store: Store) -> DataFrame:
    """Write which case each alert belongs to, and the cases; readers see both new or both old.

    Returns the cases.
    """
    now = store.snapshot()
    members = store.write_part(CASE_MEMBERS, cases.alerts_with_case(now.read("fraud_flags"), now.read("txns")))
    found = store.write_part(CASES, cases.alert_cases(store.read_part(CASE_MEMBERS, members)))
    store.publish_together({CASE_MEMBERS: Change([members]), CASES: Change([found])},
                           unchanged={t: now.version(t) for t in ("fraud_flags", "txns")})
    return store.read_part(CASES, found)


# --- accounts ------------------------------------------------------------------------------

def suspend_high_risk_accounts(store: Store, as_of: dt.datetime) -> DataFrame:
    """Deactivate the accounts of customers profiled as HIGH risk, with an audit row for each.

    Each change is also stored as an account update, so that an older update
    that arrives late does not undo it.  Changes made here are numbered
    downwards from -1, apart from the ids of arriving updates.  Accounts,
    updates and audit rows are published together.  Returns the new audit
    rows; a second run finds nothing to change.
    """
    now = store.snapshot()
    profile = reports.customer_risk_profile(*(now.read(t) for t in ("customers", "accounts", "txns", "fraud_flags")))
    found = store.write_part("suspended_accounts", accounts.suspensions(now.read("accounts"), profile))
    suspended = store.read_part("suspended_accounts", found)
    used = now.read("audit_log").select("update_id").unionAll(now.read("account_updates").select("update_id"))
    lowest = min(0, used.agg(F.min("update_id")).first()[0] or 0)
    changes = (sequence_numbers(suspended, "number")
               .withColumn("old_data", accounts.account_image()).withColumn("is_active", F.lit(False))
               .withColumns({"new_data": accounts.account_image(), "update_id": F.lit(lowest) - F.col("number"),
                             "table_name": F.lit("accounts"), "operation": F.lit("UPDATE"),
                             "record_id": F.col("account_id").cast("string"),
                             "changed_at": F.lit(as_of).cast("timestamp"), "changed_by": F.current_user()}))
    parts = {t: store.write_part(t, changes.select(*columns(t))) for t in ("accounts", "account_updates", "audit_log")}
    logged = store.read_part("audit_log", parts["audit_log"])
    if not logged.isEmpty():
        kept = {t: now.manifest(t)["parts"] for t in ("account_updates", "audit_log")}
        kept["accounts"] = now.parts_without("accounts", suspended, "account_id")
        store.publish_together({t: Change(kept[t] + [p], None, now.version(t)) for t, p in parts.items()},
                               unchanged={t: now.version(t) for t in ("customers", "txns", "fraud_flags")})
    return logged.withColumnRenamed("update_id", "log_id")


# --- summary table -----------------------------------------------------------------------

def refresh_fraud_summary(store: Store) -> DataFrame:
    """Rebuild the monthly summary; publish only a complete copy with unique keys.

    Readers keep seeing the previous copy until the new one is published.
    """
    summary = reports.monthly_fraud_summary(store.read("fraud_flags"), store.read("txns"),
                                            store.read("merchants"))
    m = store.manifest(SUMMARY_TABLE)
    part = store.write_part(SUMMARY_TABLE, summary.coalesce(1))
    written = store.read_part(SUMMARY_TABLE, part)
    dupes = written.groupBy("month", "merchant_category").count().where(F.col("count") > 1)
    if dupes.limit(1).count():
        raise RuntimeError("summary keys (month, merchant_category) are not unique; not published")
    store.publish(SUMMARY_TABLE, [part], expected_version=m["version"])
    return store.read_part(SUMMARY_TABLE, part)


def nightly_scan_and_refresh(store: Store, as_of: dt.datetime) -> DataFrame:
    """Run the batch scan, then rebuild the summary over old and new alerts."""
    fraud_scan(store, as_of)
    return refresh_fraud_summary(store)


# --- ingest and inserts -------------------------------------------------------------------

def _txn_violations(rows: DataFrame, accounts: DataFrame, merchants: DataFrame) -> DataFrame:
    checks = integrity.row_violations(rows, "txns")
    refs = [integrity.orphans(rows, "txns", "account_id", accounts, "account_id"),
            integrity.orphans(rows, "txns", "merchant_id", merchants, "merchant_id")]
    refs = [r.select("table_name", "record_key", "column_name",
                     F.lit("reference").alias("violation")) for r in refs]
    return reduce(DataFrame.unionByName, [checks] + refs)


def ingest_transactions(store: Store, landed: DataFrame) -> DataFrame:
    """Load the landed feed into the transaction store, one copy per transaction.

    Each transaction is considered once, in its earliest delivery; ids already
    stored or quarantined are skipped, so a rerun adds nothing.  Rows breaking
    a table rule or naming an unknown account or merchant go to the
    quarantine table with their reasons.  The store is partitioned by UTC
    date of ``txn_time``.  Returns the stored transactions.
    """
    first = feed.dedupe_transactions(landed)
    known = []
    if store.has("txns"):
        known.append(store.read("txns").select("transaction_id"))
    if store.has(QUARANTINE):
        known.append(store.read(QUARANTINE).select(F.col("record_key").alias("transaction_id")))
    for k in known:
        first = first.join(k, "transaction_id", "left_anti")
    new = first.select(*columns("txns"))
    bad = _txn_violations(new, store.read("accounts"), store.read("merchants"))
    quarantined = store.read_part(QUARANTINE, store.append(QUARANTINE, bad))
    refused_ids = quarantined.select(F.col("record_key").alias("transaction_id")).distinct()
    accepted = (new.join(refused_ids, "transaction_id", "left_anti")
                .select(*columns("txns"))
                .withColumn("txn_date", F.to_date("txn_time")))
    store.append("txns", accepted, partition_by="txn_date")
    return store.read("txns")


def append_rows(store: Store, table: str, rows: DataFrame) -> DataFrame:
    """Insert ``rows`` into ``table`` only if none breaks a rule; else insert nothing.

    Returns the violations: row rules, keys repeated among the new rows or
    already stored (``unique``) and unknown parents (``reference``).  An empty
    result means every row was appended.
    """
    if table != "txns":
        raise ValueError("append_rows supports the txns table")
    existing = store.read("txns").select("transaction_id")
    rows = rows.select(*columns("txns"))
    dup_new = (rows.groupBy("transaction_id").count().where(F.col("count") > 1)
               .select("transaction_id"))
    dup_old = rows.select("transaction_id").join(existing, "transaction_id", "left_semi")
    uniq = (dup_new.unionByName(dup_old).distinct()
            .select(F.lit("txns").alias("table_name"),
                    F.col("transaction_id").cast("string").alias("record_key"),
                    F.lit("transaction_id").alias("column_name"),
                    F.lit("unique").alias("violation")))
    problems = (_txn_violations(rows, store.read("accounts"), store.read("merchants"))
                .unionByName(uniq).distinct())
    problem_rows = store.write_part("append_problems", problems)
    found = store.read_part("append_problems", problem_rows)
    if found.limit(1).count() == 0:
        store.append("txns", rows.withColumn("txn_date", F.to_date("txn_time")),
                     partition_by="txn_date")
    return found


# --- deletes --------------------------------------------------------------------------------

def delete_transactions_where(store: Store, predicate: Column) -> DataFrame:
    """Delete transactions where ``predicate`` is true, with their alerts.

    A null predicate counts as false.  Both tables are rewritten and published
    together; returns the remaining transactions.
    """
    before = {t: store.version(t) for t in ("txns", "fraud_flags")}
    txns = store.read("txns")
    doomed = F.coalesce(predicate, F.lit(False))
    deleted_ids = txns.where(doomed).select("transaction_id").distinct()
    kept_flags = store.read("fraud_flags").join(deleted_ids, "transaction_id", "left_anti")
    kept = txns.where(~doomed)
    t_part = store.write_part("txns", kept.withColumn("txn_date", F.to_date("txn_time")),
                              partition_by="txn_date")
    f_part = store.write_part("fraud_flags", kept_flags.select(*columns("fraud_flags")))
    store.publish_together({"txns": Change([t_part], "txn_date"), "fraud_flags": Change([f_part])}, unchanged=before)
    return store.read("txns")


def delete_transactions(store: Store, account_ids: list[int], after: dt.datetime) -> DataFrame:
    """Delete the given accounts' transactions after ``after``, and their alerts."""
    return delete_transactions_where(
        store, F.col("account_id").isin(*account_ids) & (F.col("txn_time") > F.lit(after)))


def delete_customers(store: Store, customer_ids: list[str] | DataFrame) -> DataFrame:
    """Delete customers and their accounts, unless any of those accounts has transactions.

    Returns the blocking ``(customer_id, account_id)`` pairs; when there are
    none, both tables are rewritten without the deleted rows.
    """
    if isinstance(customer_ids, list):
        ids = store.spark.createDataFrame([(i,) for i in customer_ids], "customer_id string")
    else:
        ids = customer_ids.select("customer_id")
    ids = ids.distinct()
    before = {t: store.version(t) for t in ("customers", "accounts", "txns")}
    accounts = store.read("accounts")
    theirs = accounts.join(ids, "customer_id", "left_semi")
    used = store.read("txns").select("account_id").distinct()
    blockers = (theirs.join(used, "account_id", "left_semi")
                .select("customer_id", "account_id"))
    found_part = store.write_part("delete_blockers", blockers)
    found = store.read_part("delete_blockers", found_part)
    if found.limit(1).count() == 0:
        c_part = store.write_part("customers",
                                  store.read("customers").join(ids, "customer_id", "left_anti"))
        a_part = store.write_part("accounts", accounts.join(ids, "customer_id", "left_anti")
                                  .select(*columns("accounts")))
        store.publish_together({"customers": Change([c_part]), "accounts": Change([a_part])}, unchanged=before)
    return found


# --- layout and validation ---------------------------------------------------------------------

def cluster_transactions(txns: DataFrame, path: str, *, partitions: int | None = None) -> DataFrame:
    """Rewrite transactions partitioned by UTC date, clustered by account and time.

    Rows are range-partitioned on ``(txn_date, account_id, txn_time)``, so a
    busy date or account is split across tasks by sampled boundaries, and each
    file holds a contiguous run of accounts and times.  Parquet min/max
    statistics then prune row groups for account and time-range reads.
    """
    spark = txns.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (txns.withColumn("txn_date", F.to_date("txn_time"))
                .repartitionByRange(n, "txn_date", "account_id", "txn_time")
                .sortWithinPartitions("txn_date", "account_id", "txn_time"))
    laid_out.write.mode("errorifexists").partitionBy("txn_date").parquet(path)
    return spark.read.parquet(path).select(*columns("txns"))


def validate_store(store: Store, tables: list[str]) -> DataFrame:
    """Write every violation of the given tables as a report table; return counts per kind."""
    found = integrity.all_violations({t: store.read(t) for t in tables})
    part = store.replace(VIOLATION_REPORT, found)
    return integrity.violation_summary(store.read_part(VIOLATION_REPORT, part))
