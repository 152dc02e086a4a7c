"""Streaming account-change capture.

Each micro-batch of account updates, in ``foreachBatch``:

1. keeps the valid updates that no earlier batch applied;
2. works out the changed accounts again from their first state and all of
   their updates, in ``changed_at`` order, whatever order they arrived in;
3. writes one audit row for each new update, and a new one for the update
   after it if that one arrived earlier, since its old image has changed;
4. replaces the changed accounts.

Applied updates, audit rows, accounts and the batch's number are published
together, so a batch that is run again after a stop loses and doubles nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from payrisk.operators.accounts import audit_account_changes, update_accounts, valid_updates
from payrisk.sources.schema import ACCOUNT_UPDATES, columns
from payrisk.sources.store import Change, Store
from payrisk.sources.tables import use_utc

JOB = "account_audit"


def audit_batch(batch: DataFrame, batch_id: int, root: str, initial_accounts: DataFrame,
                customers: DataFrame) -> None:
    """Apply and audit one batch of updates, all or nothing."""
    spark = batch.sparkSession
    live = Store(spark, root)
    if live.progress(JOB) >= batch_id:
        return
    store = live.snapshot()
    known = store.read("account_updates")
    fresh = (valid_updates(batch.select(*columns("account_updates")), initial_accounts, customers)
             .join(known.select("update_id"), "update_id", "left_anti"))
    part = store.write_part("account_updates", fresh.select(*columns("account_updates")))
    new = store.read_part("account_updates", part)
    touched = new.select("account_id").distinct()
    before = initial_accounts.join(touched, "account_id", "left_semi")
    updates = known.join(touched, "account_id", "left_semi").unionByName(new)

    audit = audit_account_changes(before, updates, customers)
    stored = store.read("audit_log").select("update_id", "old_data")
    changed = store.write_part("audit_log", audit.join(stored, ["update_id", "old_data"], "left_anti")
                               .select(*columns("audit_log")))
    after = store.write_part("accounts", update_accounts(before, updates, customers).select(*columns("accounts")))
    if store.has("accounts"):
        others = store.parts_without("accounts", touched, "account_id")
    else:
        others = [store.write_part("accounts", initial_accounts.join(touched, "account_id", "left_anti")
                                   .select(*columns("accounts")))]
    parts = {"account_updates": store.manifest("account_updates")["parts"] + [part], "accounts": others + [after],
             "audit_log": store.parts_without("audit_log", store.read_part("audit_log", changed), "update_id") + [changed]}
    live.publish_together({t: Change(p, None, store.version(t)) for t, p in parts.items()}, step=(JOB, batch_id))


def start_account_audit(spark: SparkSession, landing: str, root: str, accounts: DataFrame,
                        customers: DataFrame, *, files_per_batch: int | None = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Start capturing account changes from update files landing in ``landing``.

    ``accounts`` holds the accounts before all updates; ``root`` is the store
    for the applied updates, the audit log and the accounts after them.
    """
    use_utc(spark)
    reader = spark.readStream.schema(ACCOUNT_UPDATES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(landing).writeStream
              .foreachBatch(lambda df, bid: audit_batch(df, bid, root, accounts, customers))
              .option("checkpointLocation", f"{root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    return Store(spark, root).read("audit_log")


def read_accounts(spark: SparkSession, root: str, initial: DataFrame) -> DataFrame:
    store = Store(spark, root)
    return store.read("accounts") if store.has("accounts") else initial
