"""Account states over time: what an account looked like when a transaction was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.operators.accounts import valid_updates
from payrisk.operators.feed import dedupe_transactions

STATE_COLUMNS = ["customer_id", "account_type", "balance", "currency", "is_active"]


def account_state_at_transaction(txns: DataFrame, accounts: DataFrame, updates: DataFrame,
                                 customers: DataFrame) -> DataFrame:
    """Give each transaction the state of its account in force at ``txn_time``.

    The state is that of the last valid update up to then (at equal times the
    largest ``update_id``), or the ``accounts`` row if there is none, also for a
    transaction without a time.  Nulls in a state stay null.  A transaction of an
    unknown account is kept, with a null state.

    An account is handled day by day, so that a busy one is spread over many
    tasks.  Each day starts from the state that the days before it end with;
    finding that takes one row for each account and day.
    """
    state = F.struct(F.col("update_id"), *STATE_COLUMNS).alias("state")
    first = accounts.withColumns({"at": F.lit(None).cast("timestamp"), "update_id": F.lit(None).cast("long")})
    changes = valid_updates(updates, accounts, customers).where("changed_at is not null").withColumn("at", F.col("changed_at"))
    states = (first.select("account_id", "at", state).unionByName(changes.select("account_id", "at", state))
              .where("account_id is not null").withColumn("day", F.to_date("at")))

    used_days = txns.select("account_id", F.to_date("txn_time").alias("day")).distinct()
    ends = (states.select("account_id", "day", F.struct("at", "state").alias("end"))
            .unionByName(used_days, allowMissingColumns=True)
            .groupBy("account_id", "day").agg(F.max("end").alias("end")))
    before = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    openings = (ends.withColumn("opening", F.last("end", ignorenulls=True).over(before))
                .where("opening is not null").select("account_id", "day", "opening.at", "opening.state"))

    made = dedupe_transactions(txns).select("account_id", F.col("txn_time").alias("at"), F.to_date("txn_time").alias("day"),
                                            F.struct("transaction_id", "amount").alias("txn"))
    # At one instant a transaction comes after all changes.
    so_far = (Window.partitionBy("account_id", "day")
              .orderBy("at", F.col("txn").isNotNull(), "state.update_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (states.unionByName(openings).unionByName(made, allowMissingColumns=True)
            .withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where("txn is not null")
            .select("txn.transaction_id", "account_id", F.col("at").alias("txn_time"), "txn.amount",
                    "state.update_id", *(f"state.{c}" for c in STATE_COLUMNS)))
