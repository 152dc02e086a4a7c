"""Intermediate tables of one job, in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from payrisk.sources.store import HadoopFiles


class Scratch:
    """Writes intermediate tables as Parquet and removes those it wrote.

    The tables go under ``spark.checkpoint.dir`` (or the session's checkpoint
    folder), so they outlive a lost executor and cut the lineage.
    """

    def __init__(self, spark: SparkSession):
        shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not shared:
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors can reach")
        self.spark = spark
        self.root = f"{shared.rstrip('/')}/corpus-{uuid.uuid4().hex}"
        self.tables: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.tables.append((table, path))
        return table

    def drop(self, *done: DataFrame) -> None:
        """Remove tables that this object wrote and that no later step reads."""
        files = HadoopFiles(self.spark)
        for table, path in self.tables:
            if any(table is x for x in done):
                files.fs(path).delete(files.path(path), True)
        self.tables = [x for x in self.tables if not any(x[0] is y for y in done)]

    def finish(self, result: DataFrame) -> DataFrame:
        """Checkpoint the result, then remove every table written on the way."""
        result = result.checkpoint()
        self.drop(*(table for table, _ in self.tables))
        return result
