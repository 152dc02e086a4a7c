"""Rank all documents for each of a set of queries by the terms they share.

Documents are indexed once: how often each one has each term of the queries.
The index is then searched a block of documents at a time.  A bit mask says
which terms of a query a document has.  Documents with one mask form a group
whose score has a common upper bound; groups are scored from the highest bound
down, until no further one can reach the best documents found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.shipping import ship_package
from payrisk.llm.decontamination import split_words
from payrisk.llm.scratch import Scratch
from payrisk.llm.words import blocks

TOP = 10
QUERY_BLOCK_CHARS = 4 << 20
FIRST_GROUPS = 16
INDEX = "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"
FOUND = "item_id bigint, doc_id bigint, score bigint"


@dataclass
class Queries:
    """The distinct terms of a block of queries, numbered from 0, and the terms of each query."""

    numbers: dict[bytes, int]
    items: dict[int, np.ndarray]

    @classmethod
    def of(cls, rows: Iterable[tuple[int, bytes | None]]) -> Queries:
        numbers: dict[bytes, int] = {}
        items: dict[int, set[int]] = {}
        for item, text in rows:
            items.setdefault(item, set()).update(numbers.setdefault(w, len(numbers)) for w in split_words(text))
        return cls(numbers, {item: np.array(sorted(terms), np.int64) for item, terms in items.items() if terms})


def index_block(queries: Queries, texts: list[bytes | None]) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
    """Terms in all of each text, and its query terms with their counts."""
    docs = [split_words(t) for t in texts]
    lengths = np.fromiter(map(len, docs), np.int64, len(docs))
    numbers = np.fromiter(map(queries.numbers.get, chain.from_iterable(docs), repeat(-1)), np.int64, lengths.sum())
    owner = np.repeat(np.arange(len(docs)), lengths)
    width = max(1, len(queries.numbers))
    pairs, counts = np.unique((owner * width + numbers)[numbers >= 0], return_counts=True)
    offsets = pa.array(np.searchsorted(pairs, np.arange(len(docs) + 1) * width), pa.int32())
    return (lengths, pa.ListArray.from_arrays(offsets, pa.array(pairs % width, pa.int32())),
            pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())))


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Block:
    """A block of indexed documents, with its term counts by document and by term."""

    def __init__(self, rows: pa.RecordBatch, weights: np.ndarray, documents: int, all_terms: int):
        self.doc_ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
        terms, counts = rows.column("terms"), rows.column("counts")
        self.starts = np.concatenate(([0], np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
        self.terms = terms.flatten().to_numpy().astype(np.int64)
        tf = counts.flatten().to_numpy().astype(np.int64)
        length = 10 + 90 * rows.column("n_terms").to_numpy(zero_copy_only=False) * documents // all_terms
        owner = np.repeat(np.arange(len(self.doc_ids)), np.diff(self.starts))
        self.parts = weights[self.terms] * (1_000_000_000 * tf // (1000 * tf + 8 * length[owner]))
        order = np.argsort(self.terms, kind="stable")
        self.holders = owner[order]
        self.bounds = np.searchsorted(self.terms[order], np.arange(len(weights) + 1))
        self.highest = np.zeros(len(weights), np.int64)
        np.maximum.at(self.highest, self.terms, self.parts)

    def groups(self, terms: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Upper bounds of the distinct masks of matched terms, highest first, and each mask's documents."""
        masks = np.zeros((-(-len(terms) // 64), len(self.doc_ids)), np.uint64)
        for k, term in enumerate(terms):
            masks[k // 64, self.holders[self.bounds[term]:self.bounds[term + 1]]] |= np.uint64(1 << k % 64)
        matched = np.flatnonzero(masks.any(axis=0))
        if not len(matched):
            return np.empty(0, np.int64), []
        matched = matched[np.lexsort(masks[:, matched])]
        sorted_masks = masks[:, matched]
        first = np.flatnonzero(np.concatenate(([True], (np.diff(sorted_masks) != 0).any(axis=0))))
        distinct = sorted_masks[:, first]
        bound = np.zeros(len(first), np.int64)
        for k, term in enumerate(terms):
            bound += (distinct[k // 64] >> np.uint64(k % 64) & np.uint64(1)).astype(np.int64) * self.highest[term]
        order = np.argsort(-bound, kind="stable")
        members = np.split(matched, first[1:])
        return bound[order], [members[g] for g in order]

    def scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; ``wanted`` marks the terms of the query."""
        sizes = self.starts[docs + 1] - self.starts[docs]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(self.starts[docs] - (ends - sizes), sizes)
        return np.add.reduceat(self.parts[places] * wanted[self.terms[places]], ends - sizes)


class Best:
    """The best documents for one query so far: higher scores first, then smaller ids."""

    def __init__(self, top: int):
        self.top = top
        self.scores = self.doc_ids = np.empty(0, np.int64)

    @property
    def needed(self) -> int:
        """A document with a lower score cannot get in."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        scores, doc_ids = np.concatenate((self.scores, scores)), np.concatenate((self.doc_ids, doc_ids))
        order = np.lexsort((doc_ids, -scores))[:self.top]
        order = order[scores[order] > 0]
        self.scores, self.doc_ids = scores[order], doc_ids[order]


def search_block(block: Block, terms: np.ndarray, best: Best) -> None:
    """Score the groups of a block from the highest bound down, until the rest cannot get in."""
    bounds, members = block.groups(terms)
    wanted = np.zeros(len(block.highest), np.int64)
    wanted[terms] = 1
    at, size = 0, FIRST_GROUPS
    while at < len(bounds) and bounds[at] >= best.needed:
        stop = min(at + size, int(np.searchsorted(-bounds, -best.needed, "right")))
        docs = np.concatenate(members[at:stop])
        best.add(block.scores(docs, wanted), block.doc_ids[docs])
        at, size = stop, 2 * size


def search(batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray, documents: int, all_terms: int,
           top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of one partition of the index for each query."""
    best = {item: Best(top) for item in queries.items}
    for rows in batches:
        block = Block(rows, weights, documents, all_terms)
        for item, terms in queries.items.items():
            search_block(block, terms, best[item])
    for item, found in best.items():
        if len(found.scores):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found.scores), item), pa.int64()),
                                              pa.array(found.doc_ids, pa.int64()), pa.array(found.scores, pa.int64())],
                                             names=["item_id", "doc_id", "score"])


def rank_documents(documents: DataFrame, queries: DataFrame, *, top: int = TOP,
                   block_chars: int = QUERY_BLOCK_CHARS) -> DataFrame:
    """The ``top`` documents with a score above 0 for each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z in
    lower case.  A term weighs more the fewer documents have it; its further
    occurrences in a document add less and less, and less in longer documents.
    Equal scores rank by ``doc_id``.

    Queries go to every task, at most about ``block_chars`` characters (or one
    text) at a time, and each task returns at most ``top`` documents for a
    query.  Null and empty texts have no terms and are never found.  Rows without
    an id are left out; queries that repeat an id are one with the terms of all,
    documents that repeat one are ranked each for itself.  Other columns are
    ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    scratch = Scratch(spark)
    texts = queries.select(F.col("item_id").cast("bigint").alias("item"), F.col("text").cast("binary").alias("text")).where("item is not null")
    n_blocks = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_chars
    parts = [search_queries(documents, texts.where(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == k), scratch, top)
             for k in range(n_blocks)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return scratch.finish(ranked.select("item_id", "rank", "doc_id", "score"))


def search_queries(documents: DataFrame, texts: DataFrame, scratch: Scratch, top: int) -> DataFrame:
    """Candidates for one block of queries, at most ``top`` for each query and partition."""
    spark = documents.sparkSession
    queries = Queries.of(map(tuple, texts.collect()))
    sent = spark.sparkContext.broadcast(queries)

    def indexed(batches):
        for rows in blocks(batches):
            columns = index_block(sent.value, rows.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(columns[0], pa.int64()), *columns[1:]],
                                             names=["doc_id", "n_terms", "terms", "counts"])

    index = scratch.write(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
                          .where("doc_id is not null").mapInArrow(indexed, INDEX).where("n_terms > 0"))
    n, total = index.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    weights = np.zeros(len(queries.numbers), np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row["term"]] = term_weight(n, row["count"])
    return index.mapInArrow(lambda batches: search(batches, sent.value, weights, n, total, top), FOUND)
