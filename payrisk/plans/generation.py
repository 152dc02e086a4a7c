"""Generation jobs sized from an existing store folder.

The generated tables have as many rows as the folder's tables, so the work
grows with them; the seed and ``as_of`` make the output repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import synthetic
from payrisk.plans.folder import feed_as_of
from payrisk.sources.tables import Tables

SEED = 42


def generate_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, accounts and merchants as many as the folder has, as one JSON row each."""
    t = Tables(spark, folder)
    tables = synthetic.generate_dimensions(
        spark, t.customers.count(), t.accounts.count(), t.merchants.count(), seed=SEED,
        as_of=feed_as_of(t.txns))
    parts = [df.select(F.lit(name).alias("table_name"),
                       F.col(df.columns[0]).cast("string").alias("record_key"),
                       F.to_json(F.struct(*df.columns)).alias("row"))
             for name, df in tables.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def generate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """As many background transactions as the feed has, over its accounts and merchants."""
    t = Tables(spark, folder)
    return synthetic.generate_transactions(t.accounts, t.merchants, t.txns.count(), seed=SEED,
                                           as_of=feed_as_of(t.txns))


def _planted(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, folder)
    patterns = F.array(*[F.lit(p) for p in synthetic.PATTERNS])
    pick = F.pmod(F.xxhash64("account_id", F.lit(SEED)), F.lit(len(synthetic.PATTERNS))) + 1
    assignments = t.accounts.select("account_id", F.element_at(patterns, pick.cast("int"))
                                    .alias("pattern"))
    return synthetic.inject_anomalies(t.txns, assignments, feed_as_of(t.txns))


def inject_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Plant one of the six patterns on every account, chosen by a hash of its id."""
    return _planted(spark, folder)[0]


def planted_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that ``inject_anomalies`` plants, each with the name of its pattern."""
    return _planted(spark, folder)[1]
