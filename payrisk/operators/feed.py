"""The landed transaction feed: one copy per transaction, admitted rows.

The feed may deliver a transaction more than once.  The first delivery (the
earliest ``received_at``) is the transaction; later ones add nothing.  Rules
read only *admitted* rows: first deliveries whose status is exactly
``success`` and whose amount is positive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.columns import is_admitted


def dedupe_transactions(txns: DataFrame) -> DataFrame:
    """One row per ``transaction_id``: the delivery with the earliest ``received_at``.

    Planned as a hash shuffle on ``transaction_id`` with a map-side group
    limit, so repeats are dropped before they cross the network.
    """
    first = Window.partitionBy("transaction_id").orderBy("received_at")
    return (txns.withColumn("_delivery", F.row_number().over(first))
            .where(F.col("_delivery") == 1)
            .drop("_delivery"))


def admitted_transactions(txns: DataFrame) -> DataFrame:
    """First deliveries with status ``success`` and amount above zero."""
    return dedupe_transactions(txns).where(is_admitted())


def first_deliveries_where(txns: DataFrame, cond) -> DataFrame:
    """First deliveries satisfying ``cond``, without deduplicating the whole feed.

    The ids of deliveries matching ``cond`` are found first (a pushed-down
    scan), the feed is reduced to those ids with a semi join, and only then
    deduplicated; the condition is re-applied to the chosen delivery, so a
    transaction whose first delivery fails ``cond`` stays out.
    """
    ids = txns.where(cond).select("transaction_id").distinct()
    reduced = txns.join(ids, "transaction_id", "left_semi").select(*txns.columns)
    return dedupe_transactions(reduced).where(cond)


def first_deliveries_of(txns: DataFrame, ids: DataFrame) -> DataFrame:
    """First deliveries of the transactions named in ``ids.transaction_id``."""
    wanted = ids.select("transaction_id").distinct()
    return dedupe_transactions(txns.join(wanted, "transaction_id", "left_semi")
                               .select(*txns.columns))
