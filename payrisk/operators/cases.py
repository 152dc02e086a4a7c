"""Cases: an account's alerts that follow closely on one another, to be decided together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.operators.feed import first_deliveries_of
from payrisk.operators.reports import MONEY_SUM

GAP = dt.timedelta(hours=24)


def alerts_with_case(flags: DataFrame, txns: DataFrame, *, gap: dt.timedelta = GAP) -> DataFrame:
    """Each alert with its transaction and ``first_time``, the start of its case.

    A case goes on as long as each alerted transaction is at most ``gap`` later
    than the one before.  Alerts without a stored transaction are left out;
    those of an account's transactions without a time form one case.

    Transactions in one time slot as long as the gap always share a case.  So
    only the slots of an account are put in order, not its alerts, which
    keeps the work for a busy account small.
    """
    micros = gap // dt.timedelta(microseconds=1)
    made = first_deliveries_of(txns, flags).select(
        "transaction_id", "account_id", "txn_time", "amount",
        F.floor(F.unix_micros("txn_time") / F.lit(micros)).alias("slot"))
    alerted = flags.join(made, "transaction_id")

    slots = made.groupBy("account_id", "slot").agg(F.min("txn_time").alias("first"), F.max("txn_time").alias("last"))
    earlier = Window.partitionBy("account_id").orderBy("slot")
    goes_on = F.unix_micros("first") - F.unix_micros(F.lag("last").over(earlier)) <= micros
    starts = (slots.withColumn("start", F.when(F.coalesce(goes_on, F.lit(False)), None).otherwise(F.col("first")))
              .select(F.col("account_id").alias("case_account"), F.col("slot").alias("case_slot"),
                      F.last("start", ignorenulls=True).over(earlier).alias("first_time")))
    return (alerted.join(starts, F.col("account_id").eqNullSafe(F.col("case_account"))
                         & F.col("slot").eqNullSafe(F.col("case_slot")))
            .select("flag_id", "account_id", "first_time", "transaction_id", "txn_time", "amount",
                    "risk_score", "reviewed", "rule_triggered"))


def alert_cases(members: DataFrame) -> DataFrame:
    """Sum up the alerts of each case, as :func:`alerts_with_case` gives them.

    ``open_alerts`` counts those not reviewed, ``total_amount`` takes each
    transaction once, and ``rules`` lists the distinct labels in order.
    """
    labels = F.flatten(F.collect_set(F.split("rule_triggered", ", ")))
    per_transaction = members.groupBy("account_id", "first_time", "transaction_id").agg(
        F.first("txn_time").alias("txn_time"), F.first("amount").alias("amount"), F.count("*").alias("alerts"),
        F.count_if(~F.col("reviewed")).alias("open_alerts"), F.max("risk_score").alias("highest_score"),
        F.array_sort(F.array_distinct(labels)).alias("labels"))
    rules = F.array_sort(F.array_distinct(F.flatten(F.collect_set("labels"))))
    return per_transaction.groupBy("account_id", "first_time").agg(
        F.max("txn_time").alias("last_time"), F.count("*").alias("transactions"), F.sum("alerts").alias("alerts"),
        F.sum("open_alerts").alias("open_alerts"), F.max("highest_score").alias("highest_score"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        F.array_join(F.filter(rules, lambda label: label != ""), ", ").alias("rules"))
