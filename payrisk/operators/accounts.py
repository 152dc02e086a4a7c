"""Account changes: applying whole-row updates and the audit trail.

An update carries a full new image of an account row.  Only valid updates
apply: known account, known customer, non-negative balance, allowed type and
a currency of at most three characters.  Per account they apply in order of
``changed_at``, then ``update_id``; each applied update, including one that
changes nothing, gets one audit row with the row image before and after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCOUNT_COLUMNS = ["account_id", "customer_id", "account_type", "balance", "currency",
                   "is_active", "opened_at"]
IMAGE_COLUMNS = ACCOUNT_COLUMNS[1:]
ACCOUNT_TYPES = ["savings", "current", "wallet"]

# JSON images: every key written (nulls as null), times as ISO-8601 UTC with microseconds.
JSON_OPTIONS = {"ignoreNullFields": "false",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def valid_updates(updates: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Updates counted once per ``update_id`` that pass the account table's rules."""
    once = updates.dropDuplicates(["update_id"])
    ok = ((F.col("balance") >= 0) & F.col("account_type").isin(*ACCOUNT_TYPES)
          & (F.col("currency").isNull() | (F.length("currency") <= 3)))
    return (once.where(ok)
            .join(accounts.select("account_id"), "account_id", "left_semi")
            .join(customers.select("customer_id"), "customer_id", "left_semi"))


def update_accounts(accounts: DataFrame, updates: DataFrame, customers: DataFrame) -> DataFrame:
    """Accounts after applying every valid update; accounts without one are unchanged."""
    last = (valid_updates(updates, accounts, customers)
            .groupBy("account_id")
            .agg(F.max_by(F.struct(*IMAGE_COLUMNS), F.struct("changed_at", "update_id"))
                 .alias("_new")))
    joined = accounts.join(last, "account_id", "left")
    changed = F.col("_new").isNotNull()
    return joined.select(
        "account_id",
        *[F.when(changed, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in IMAGE_COLUMNS])


def account_image(prefix: str = "") -> Column:
    return F.to_json(F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in ACCOUNT_COLUMNS]),
                     JSON_OPTIONS)


def audit_account_changes(accounts: DataFrame, updates: DataFrame,
                          customers: DataFrame) -> DataFrame:
    """One audit row per valid update: old and new account images as JSON.

    The account's stored row is placed before its updates, so the previous
    image of each update is one ``lag`` away in ``(changed_at, update_id)``
    order.
    """
    valid = valid_updates(updates, accounts, customers)
    snapshot = (accounts.join(valid.select("account_id").distinct(), "account_id", "left_semi")
                .select(*ACCOUNT_COLUMNS, F.lit(0).alias("_stage"),
                        F.lit(None).cast("timestamp").alias("changed_at"),
                        F.lit(None).cast("long").alias("update_id"),
                        F.lit(None).cast("string").alias("changed_by")))
    changes = valid.select(*ACCOUNT_COLUMNS, F.lit(1).alias("_stage"), "changed_at",
                           "update_id", "changed_by")
    seq = Window.partitionBy("account_id").orderBy("_stage", "changed_at", "update_id")
    image = account_image()
    return (snapshot.unionByName(changes)
            .withColumn("new_data", image)
            .withColumn("old_data", F.lag("new_data").over(seq))
            .where(F.col("_stage") == 1)
            .select("update_id", F.lit("accounts").alias("table_name"),
                    F.lit("UPDATE").alias("operation"),
                    F.col("account_id").cast("string").alias("record_id"),
                    "changed_at", "changed_by", "old_data", "new_data"))


def suspensions(accounts: DataFrame, profile: DataFrame) -> DataFrame:
    """Accounts of customers profiled as HIGH risk that are not inactive yet, as they are now."""
    risky = profile.where(F.col("risk_level") == "HIGH").select("customer_id")
    return (accounts.where(F.coalesce("is_active", F.lit(True))).join(risky, "customer_id", "left_semi")
            .select(*ACCOUNT_COLUMNS))
