"""Typed reads of the store's tables.

Every table is read with its declared schema (no inference), so a Parquet
file whose physical types drift fails loudly instead of silently changing the
meaning of money or time columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.sources.schema import SCHEMAS


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: day and month buckets are UTC calendar units."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def load_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``table`` from ``folder`` exactly as stored, with its declared types."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))


def stream_table(spark: SparkSession, folder: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(folder, table))


class Tables:
    """Lazily loaded tables of one folder, e.g. ``Tables(spark, path).txns``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in SCHEMAS:
            raise AttributeError(table)
        if table not in self._cache:
            self._cache[table] = load_table(self.spark, self.folder, table)
        return self._cache[table]
