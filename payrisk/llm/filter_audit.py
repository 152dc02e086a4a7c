"""How text filters interact: what each one removes, in every order they could run in.

A document's failures are a bit mask.  Each mask has one big integer whose
64-bit fields say what happens to such a document at every step of every
order; the integers of a part of the corpus are added up and unpacked once.
Each document adds at most 1 to a field, so no field runs over into the next.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.shipping import ship_package

FIELD_BYTES = 8
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
SPACE = r"[\x20\x09-\x0D]+"

#: Filters of single texts, by letter; the last one, for copies, looks at the whole table.
TEXT_FILTERS = "ABCD"
COPY_FILTER = "E"
FILTERS = TEXT_FILTERS + COPY_FILTER

RESULT = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
          "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def failed_text_filters(text: Column) -> Column:
    """Bit mask of the filters that a text fails, bit 0 for the first.

    A: fewer than 200 words.  B: fewer than half of the words are distinct.
    C: more than 3 % of the characters are A-Z.  D: holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, SPACE), "")
    n = F.size(words)
    failures = [n < 200, 100 * F.size(F.array_distinct(words)) < 50 * n,
                100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text), text.rlike(r"[#$%&*|]")]
    return sum((f.cast("int") * (1 << k) for k, f in enumerate(failures)), F.lit(0))


def filter_orders(filters: int) -> np.ndarray:
    """Every order of the filters, a row each, by the alphabet."""
    return np.array(list(permutations(range(filters))))


def packed_outcomes(filters: int) -> list[int]:
    """For each mask of failed filters, the big integer with the outcomes of all steps of all orders."""
    orders = filter_orders(filters)
    packed = []
    for mask in range(1 << filters):
        fails = (mask >> orders) & 1 == 1
        before = np.cumsum(fails, axis=1) - fails > 0
        fields = np.stack([~fails & ~before, fails & ~before, fails & before, fails & (mask == 1 << orders)], axis=-1)
        packed.append(int.from_bytes(fields.astype(f"<u{FIELD_BYTES}").tobytes(), "little"))
    return packed


def unpack(total: int, filters: int) -> np.ndarray:
    """The fields of a sum of packed outcomes, by order, step and outcome."""
    orders = filter_orders(filters)
    size = orders.size * len(OUTCOMES) * FIELD_BYTES
    return np.frombuffer(total.to_bytes(size, "little"), f"<u{FIELD_BYTES}").reshape(*orders.shape, len(OUTCOMES)).astype(np.int64)


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """All steps of all orders for one part, from its number of documents for each mask."""
    packed, orders = packed_outcomes(len(FILTERS)), filter_orders(len(FILTERS))
    masks = counts["mask"].tolist()
    everyone, good, toxic = (unpack(sum(packed[m] * n for m, n in zip(masks, counts[c].tolist())), len(FILTERS))
                             for c in ("documents", "good", "toxic"))
    removed = OUTCOMES.index("removed")
    credit = np.bincount(orders.ravel(), everyone[..., removed].ravel()).astype(np.int64)
    steps = orders.shape[1]
    return pd.DataFrame({
        "part": counts["part"].iloc[0],
        "filter_order": np.repeat(["".join(FILTERS[f] for f in order) for order in orders], steps),
        "step": np.tile(np.arange(1, steps + 1, dtype=np.int32), len(orders)),
        **{name: everyone[..., k].ravel() for k, name in enumerate(OUTCOMES)},
        "good_lost": good[..., removed].ravel(), "toxic_lost": toxic[..., removed].ravel(),
        "shapley": credit[orders.ravel()]})


def failure_counts(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Documents, good ones and toxic ones for each part and mask of failed filters."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                            failed_text_filters(text).alias("mask"), F.sha2(text, 256).alias("digest"))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    # Copies are counted together before any of them meet, so a text that fills a third of the table is a few rows.
    texts = (rows.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
             .groupBy("digest", "part", "mask", "good", "toxic")
             .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("least")))
    order = Window.partitionBy("digest").orderBy(F.col("least").asc_nulls_last())
    texts = texts.withColumn("first", (F.row_number().over(order) == 1).cast("bigint"))
    copy_bit = F.lit(1 << FILTERS.index(COPY_FILTER))
    split = texts.select("part", "good", "toxic", F.explode(F.array(
        F.struct(F.col("mask").alias("mask"), F.col("first").alias("n")),
        F.struct(F.col("mask").bitwiseOR(copy_bit).alias("mask"), (F.col("n") - F.col("first")).alias("n")))).alias("x"))
    return (split.groupBy("part", F.col("x.mask").alias("mask"))
            .agg(F.sum("x.n").alias("documents"), F.sum(F.col("x.n") * F.col("good")).alias("good"),
                 F.sum(F.col("x.n") * F.col("toxic")).alias("toxic")))


def audit_filters(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What five filters do to each part of the corpus at each step of all 120 orders.

    Filter E fails texts that a smaller ``doc_id`` also has, anywhere in the
    table and whether or not that one was removed; the others are described at
    :func:`failed_text_filters`.  A row gives, for its part, order and step, the
    documents kept after the step, removed by it, failing it but removed before
    (``redundant``), and failing no other filter (``unique_fails``); the good and
    toxic ones that it removes; and what its filter removes in all orders
    together (``shapley``).

    A null text is an empty one, a null part the part ``''``.  Of rows with the
    same ``doc_id`` and text, all but one are copies.  Labels that repeat a
    document count as good or toxic if one of them is.  No documents, no rows;
    other columns are ignored.
    """
    ship_package(documents.sparkSession)
    return failure_counts(documents, labels, part).groupBy("part").applyInPandas(audit_part, RESULT)
