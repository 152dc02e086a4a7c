"""Streaming on-arrival fraud check over the transaction feed.

Each micro-batch of landed rows is handled in ``foreachBatch``:

1. keep each transaction's earliest delivery, dropping ids stored by earlier
   batches (repeated deliveries add nothing);
2. score the batch's admitted rows with the on-arrival rules against the
   stored history of the same accounts (pruned to the 30-day look-back) plus
   the batch itself, each row seeing only rows that arrived no later than it;
3. put the alerts into the alert table, where the batch scan finds them.

Rows that arrive at one instant see each other.  If a batch brings rows that
arrived no later than stored ones of the same accounts, those stored rows are
scored again: alerts that they lacked are added and alerts that no longer hold
are taken back.  So the alerts do not depend on where the feed is cut.

New transactions, alerts and the batch's number are published together.  A
batch that is run again after a stop finds its number and does nothing, or
finds nothing of itself and starts afresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from payrisk.functions.columns import is_admitted
from payrisk.operators.arrival import AMOUNT_WINDOW, alerts_from_scores, arrival_scores
from payrisk.operators.feed import dedupe_transactions
from payrisk.operators.keys import assign_keys
from payrisk.sources.schema import ARRIVAL_ALERTS, TXNS, columns
from payrisk.sources.store import Change, Store
from payrisk.sources.tables import use_utc

JOB = "arrival_check"
ALERTS = T.StructType([f for f in ARRIVAL_ALERTS.fields if f.name != "flag_id"])


def _scored(store: Store, new: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """Alerts of the new rows and of the stored ones that they may change, and the arrivals of the latter.

    None if no new row is admitted.
    """
    fresh = new.where(is_admitted())
    accounts = fresh.select("account_id").distinct()
    first = fresh.agg(F.min("received_at").alias("arrival"), F.min("txn_time").alias("event")).first()
    if first["arrival"] is None:
        return None
    known = store.read("txns").where(is_admitted())
    again = known.where(F.col("received_at") >= F.lit(first["arrival"])).join(accounts, "account_id", "left_semi")
    event = again.agg(F.min("txn_time").alias("event")).first()["event"]
    horizon = min(first["event"], event or first["event"]) - dt.timedelta(microseconds=AMOUNT_WINDOW)
    past = (known.where(F.col("txn_time") >= F.lit(horizon)).join(accounts, "account_id", "left_semi")
            .withColumn("target", F.col("received_at") >= F.lit(first["arrival"])))
    points = past.unionByName(fresh.withColumn("target", F.lit(True))).withColumn("arrival", F.col("received_at"))
    return alerts_from_scores(arrival_scores(points, checkpoint=False)), again.select("transaction_id", "received_at")


def fraud_check_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store and check one batch, all or nothing."""
    spark = batch.sparkSession
    store = Store(spark, root)
    if store.progress(JOB) >= batch_id:
        return
    store = store.snapshot()
    first = (dedupe_transactions(batch.select(*columns("txns")))
             .join(store.read("txns").select("transaction_id"), "transaction_id", "left_anti"))
    txns, raised, flags = (store.manifest(t) for t in ("txns", "arrival_alerts", "fraud_flags"))
    part = store.write_part("txns", first.select(*columns("txns")))
    changes = {"txns": Change(txns["parts"] + [part], txns["partitioned_by"], txns["version"])}
    scored = _scored(store, store.read_part("txns", part))
    if scored is not None:
        found, again = scored
        found = store.read_part("found_alerts", store.write_part("found_alerts", found))
        old = store.read("arrival_alerts")
        withdrawn = (old.join(again, "transaction_id", "left_semi").join(found, "transaction_id", "left_anti"))
        alerts = (found.join(old, "transaction_id", "left_anti")
                  .join(again.unionByName(store.read_part("txns", part).select("transaction_id", "received_at")), "transaction_id")
                  .withColumnRenamed("received_at", "flagged_at")
                  .withColumns({"reviewed": F.lit(False), "reviewer_notes": F.lit(None).cast("string")}))
        added = store.write_part("fraud_flags", assign_keys(alerts, "fraud_flags", store.read("fraud_flags")))
        copy = store.write_part("arrival_alerts", store.read_part("fraud_flags", added).select(*columns("arrival_alerts")))
        changes["fraud_flags"] = Change(store.parts_without("fraud_flags", withdrawn, "flag_id") + [added],
                                        flags["partitioned_by"], flags["version"])
        changes["arrival_alerts"] = Change(store.parts_without("arrival_alerts", withdrawn, "flag_id") + [copy],
                                           None, raised["version"])
    Store(spark, root).publish_together(changes, step=(JOB, batch_id))


def start_fraud_check(spark: SparkSession, landing: str, root: str, *,
                      files_per_batch: int | None = 1, available_now: bool = True
                      ) -> StreamingQuery:
    """Start the on-arrival check reading Parquet files landing in ``landing``.

    ``root`` is the store that holds the transactions and the alert table.
    """
    use_utc(spark)
    reader = spark.readStream.schema(TXNS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(landing).writeStream
              .foreachBatch(lambda df, bid: fraud_check_batch(df, bid, root))
              .option("checkpointLocation", f"{root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts raised on arrival, as the check describes them."""
    return Store(spark, root).read("arrival_alerts").select(*ALERTS.fieldNames())


def read_stored_transactions(spark: SparkSession, root: str) -> DataFrame:
    return Store(spark, root).read("txns")
