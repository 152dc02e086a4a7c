"""Place rows on shards with a lookup table that shards fill in turn.

Every shard has its own order of preference over the slots of a table whose
size is prime.  The shards take turns, each claiming its next free slot, so
all hold equally many slots (give or take one), and adding or removing a shard
moves few of them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def _number(text: str, below: int) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "big") % below


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the index of the shard that holds it; ``slots`` must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one and at most as many as slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    nexts = [_number(f"offset {s}", slots) for s in shards]
    skips = [1 + _number(f"skip {s}", slots - 1) for s in shards]
    table = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while table[nexts[shard]] >= 0:
            nexts[shard] = (nexts[shard] + skips[shard]) % slots
        table[nexts[shard]] = shard
    return table


def assign_shards(rows: DataFrame, key: str, shards: list[str], *, slots: int = SLOTS) -> DataFrame:
    """The rows with their columns and ``shard``, the name of the shard that holds the slot of ``key``.

    Equal keys share a shard; null keys share one too.  A column ``shard`` that
    the rows have already is replaced.  The broadcast table has ``slots`` rows,
    whatever the number of rows to place.
    """
    spark = rows.sparkSession
    filled = ",".join(map(str, lookup_table(shards, slots)))
    table = spark.range(1).select(F.posexplode(F.split(F.lit(filled), ",")).alias("__slot", "number"))
    names = F.array(*map(F.lit, shards))
    table = table.select("__slot", F.element_at(names, F.col("number").cast("int") + 1).alias("__shard"))
    placed = rows.withColumn("__slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    kept = [c for c in rows.columns if c != "shard"]
    return placed.join(F.broadcast(table), "__slot").select(*kept, F.col("__shard").alias("shard"))
