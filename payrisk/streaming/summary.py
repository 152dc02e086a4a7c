"""Live monthly alert summary from a stream of alerts.

Each micro-batch of alerts is joined to its transactions (only the batch's
transaction ids are looked up) and merchants, reduced to per
(month, category) partial sums, and merged into the published summary,
which is replaced in one step.  The summary keeps its running sums so a
month's row is revised whenever more of its alerts arrive, however late.
The version records the batch that made it: a retried batch that was
already merged is skipped, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payrisk.functions.columns import rounded_mean
from payrisk.operators.feed import first_deliveries_of
from payrisk.sources.schema import FRAUD_FLAGS
from payrisk.sources.store import Store
from payrisk.sources.tables import use_utc

LIVE_SUMMARY = "live_fraud_summary"
KEYS = ["month", "merchant_category"]


def _partials(flags: DataFrame, txns: DataFrame, merchants: DataFrame) -> DataFrame:
    t = first_deliveries_of(txns, flags).select("transaction_id", "merchant_id", "amount")
    return (flags.select("flag_id", "transaction_id", "risk_score", "flagged_at")
            .join(t, "transaction_id")
            .join(merchants.select("merchant_id", "category"), "merchant_id")
            .groupBy(F.date_trunc("month", "flagged_at").alias("month"),
                     F.col("category").alias("merchant_category"))
            .agg(F.count("flag_id").alias("total_flags"),
                 F.sum("amount").cast("decimal(25,2)").alias("total_flagged_amount"),
                 F.sum("risk_score").cast("long").alias("score_sum"),
                 F.count("risk_score").alias("score_n")))


def summary_batch(batch: DataFrame, batch_id: int, store: Store, txns: DataFrame,
                  merchants: DataFrame) -> None:
    m = store.manifest(LIVE_SUMMARY)
    if m["version"] and m.get("meta", {}).get("batch_id", -1) >= batch_id:
        return
    fresh = _partials(batch.select(*FRAUD_FLAGS.fieldNames()), txns, merchants)
    merged = fresh
    if m["version"]:
        merged = store.spark.read.parquet(*m["parts"]).unionByName(fresh)
    merged = (merged.groupBy(*KEYS)
              .agg(F.sum("total_flags").alias("total_flags"),
                   F.sum("total_flagged_amount").cast("decimal(25,2)")
                   .alias("total_flagged_amount"),
                   F.sum("score_sum").alias("score_sum"),
                   F.sum("score_n").alias("score_n"))
              .coalesce(1))
    store.replace(LIVE_SUMMARY, merged, meta={"batch_id": batch_id})


def start_monthly_summary(spark: SparkSession, landing: str, store: Store, txns: DataFrame,
                          merchants: DataFrame, checkpoint: str, *,
                          files_per_batch: int | None = 1,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the monthly summary current from alert files landing in ``landing``."""
    use_utc(spark)
    reader = spark.readStream.schema(FRAUD_FLAGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(landing).writeStream
              .foreachBatch(lambda df, bid: summary_batch(df, bid, store, txns, merchants))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_summary(store: Store) -> DataFrame:
    """The published summary with the report's columns."""
    m = store.manifest(LIVE_SUMMARY)
    spark = store.spark
    if not m["version"]:
        return spark.createDataFrame(
            [], "month timestamp, merchant_category string, total_flags bigint, "
                "total_flagged_amount decimal(25,2), average_risk_score decimal(16,2)")
    return (spark.read.parquet(*m["parts"])
            .select("month", "merchant_category", F.col("total_flags").cast("long"),
                    "total_flagged_amount",
                    rounded_mean(F.col("score_sum"), F.col("score_n"))
                    .alias("average_risk_score")))
