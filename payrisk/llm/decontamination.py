"""Find and remove passages of evaluation benchmarks in training documents.

The windows of the benchmark texts (runs of ``window`` words; a shorter text
is one window) are searched in an FM-index of each shard of documents.  Words
that no benchmark text holds cannot be part of a match, so the index holds
only the runs between them that are long enough for the shortest window.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.shipping import ship_package
from payrisk.llm.fmindex import FmIndex
from payrisk.llm.words import blocks

WINDOW = 10
BENCHMARK_BLOCK_CHARS = 32 << 20
SPAN = "struct<first_word:bigint,end_word:bigint,first_char:bigint,end_char:bigint>"
RESULT = f"doc_id bigint, n_words bigint, spans array<{SPAN}>, items array<string>"

#: A word is a run of digits, ASCII letters (any case) and characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                 for b in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TO_WORDS).split()


@dataclass
class Phrases:
    """The distinct windows of benchmark texts, with words numbered from 1."""

    numbers: dict[bytes, int]
    windows: np.ndarray  # a row for each window, filled up with -1 on the left
    lengths: np.ndarray
    items: list[list[str]]  # for each window, the benchmark items that hold it

    @classmethod
    def of(cls, benchmark: Iterable[tuple[str, bytes | None]], window: int) -> Phrases:
        numbers: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set[str]] = {}
        for item, text in benchmark:
            words = [numbers.setdefault(w, len(numbers) + 1) for w in split_words(text)]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                holders.setdefault(tuple(words[start:start + window]), set()).add(item)
        padded = np.full((len(holders), window), -1, np.int64)
        for row, words in enumerate(holders):
            padded[row, window - len(words):] = words
        return cls(numbers, padded, (padded >= 0).sum(axis=1), [sorted(x) for x in holders.values()])


def occurrences(phrases: Phrases, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of a window as (window, index of its first word).

    ``symbols`` has the word numbers of all documents of a shard, 0 for words
    of no benchmark; ``starts`` says where each document starts.
    """
    none = np.empty(0, np.int64)
    if not len(phrases.windows) or not len(symbols):
        return none, none
    cut = symbols == 0
    cut[starts[starts < len(symbols)]] = True
    breaks = np.flatnonzero(cut)
    first = breaks + (symbols[breaks] == 0)
    length = np.concatenate((breaks[1:], [len(symbols)])) - first
    long_enough = length >= phrases.lengths.min()
    first, length = first[long_enough], length[long_enough]
    if not len(first):
        return none, none
    ends = np.cumsum(length + 1)
    origin = np.arange(ends[-1]) + np.repeat(first - (ends - length - 1), length + 1)
    text = symbols[np.minimum(origin, len(symbols) - 1)]
    text[ends - 1] = 0
    index = FmIndex(text, len(phrases.numbers) + 1)
    low, high = index.search(phrases.windows)
    count = high - low
    window = np.repeat(np.arange(len(count)), count)
    rows = np.arange(len(window)) + np.repeat(low - (np.cumsum(count) - count), count)
    return window, origin[index.locate(rows)]


def char_spans(text: bytes, spans: np.ndarray) -> list[dict]:
    """Add to spans of words where they begin and end in the text, in code points."""
    places = [m.span() for m in WORD.finditer(text.decode("utf-8", "replace"))]
    return [{"first_word": a, "end_word": b, "first_char": places[a][0], "end_char": places[b - 1][1]}
            for a, b in spans.tolist()]


def find_in_shard(phrases: Phrases, texts: list[bytes | None]) -> Iterator[tuple[int, list[dict], list[str]]]:
    """Word count, merged spans of matched words and matched items of each text."""
    docs = [split_words(t) for t in texts]
    counts = np.fromiter(map(len, docs), np.int64, len(docs))
    starts = np.concatenate(([0], np.cumsum(counts)))
    symbols = np.fromiter(map(phrases.numbers.get, chain.from_iterable(docs), repeat(0)),
                          np.int64, starts[-1])
    window, at = occurrences(phrases, symbols, starts[:-1])
    doc = np.searchsorted(starts, at, "right") - 1
    order = np.argsort(doc, kind="stable")
    cuts = np.searchsorted(doc[order], np.arange(len(docs) + 1))
    for d, text in enumerate(texts):
        found = order[cuts[d]:cuts[d + 1]]
        if not len(found):
            yield int(counts[d]), [], []
            continue
        edges = np.zeros(counts[d] + 1, np.int64)
        np.add.at(edges, at[found] - starts[d], 1)
        np.add.at(edges, at[found] - starts[d] + phrases.lengths[window[found]], -1)
        hit = np.diff(np.concatenate(([0], np.cumsum(edges) > 0)).astype(np.int8))
        spans = np.stack((np.flatnonzero(hit == 1), np.flatnonzero(hit == -1)), axis=1)
        items = set(chain.from_iterable(phrases.items[w] for w in np.unique(window[found])))
        yield int(counts[d]), char_spans(text, spans), sorted(items)


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, *, window: int = WINDOW,
                        block_chars: int = BENCHMARK_BLOCK_CHARS) -> DataFrame:
    """Locate benchmark windows in whole documents.

    Returns a row for each document: ``doc_id``, ``n_words``, ``spans`` (matched
    words as merged spans, in words and in characters) and ``items`` (ids of the
    benchmark items with a match, as sorted strings).

    Benchmark texts are sent to every task, at most about ``block_chars``
    characters (or one text) at a time; a larger benchmark is searched block by
    block and the results are merged.  Null or empty texts have no words and
    match nothing; benchmark rows without an id are left out; ids that repeat
    count once; other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = benchmark.select(F.col("item_id").cast("string").alias("item"),
                             F.col("text").cast("binary").alias("text")).where("item is not null")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + total // block_chars
    parts = []
    for k in range(n_blocks):
        block = texts.where(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == k) if n_blocks > 1 else texts
        phrases = spark.sparkContext.broadcast(Phrases.of(map(tuple, block.collect()), window))

        def search(batches, phrases=phrases):
            for rows in blocks(batches):
                found = list(find_in_shard(phrases.value, rows.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *(pa.array(x, t) for x, t in zip(zip(*found), ARROW))],
                    names=["doc_id", "n_words", "spans", "items"])

        parts.append(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                                      F.col("text").cast("binary").alias("text"))
                     .mapInArrow(search, RESULT))
    return parts[0] if len(parts) == 1 else merge_parts(parts)


ARROW = [pa.int64(), pa.list_(pa.struct([(k, pa.int64()) for k in
                                         ("first_word", "end_word", "first_char", "end_char")])),
         pa.list_(pa.string())]


def merge_parts(parts: list[DataFrame]) -> DataFrame:
    """Join the findings of several benchmark blocks, uniting spans that overlap or touch."""
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)

    def unite(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last.first_word.alias("first_word"),
                          F.greatest(last.end_word, span.end_word).alias("end_word"),
                          last.first_char.alias("first_char"),
                          F.greatest(last.end_char, span.end_char).alias("end_char"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1)).end_word >= span.first_word),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))

    grouped = found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"),
                                          F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
                                          F.flatten(F.collect_list("items")).alias("items"))
    return grouped.select("doc_id", "n_words",
                          F.aggregate("spans", F.expr(f"cast(array() as array<{SPAN}>)"), unite).alias("spans"),
                          F.sort_array(F.array_distinct("items")).alias("items"))


def remove_benchmark_text(documents: DataFrame, benchmark: DataFrame, *, window: int = WINDOW) -> DataFrame:
    """The documents with every matched span cut out; the text around a cut is joined by a line break.

    Documents without a match stay as they are.  Columns are kept; ``n_chars``
    is brought up to date where a text changed.
    """
    hits = (find_benchmark_text(documents, benchmark, window=window).where(F.size("spans") > 0)
            .groupBy("doc_id").agg(F.first("spans").alias("__spans")))
    joined = documents.join(hits, "doc_id", "left")
    text, spans = F.col("text"), F.col("__spans")
    begins = F.concat(F.array(F.lit(0).cast("bigint")), F.transform(spans, lambda s: s.end_char))
    ends = F.concat(F.transform(spans, lambda s: s.first_char), F.array(F.length(text).cast("bigint")))
    pieces = F.zip_with(begins, ends, lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int")))
    cut = F.array_join(F.filter(pieces, lambda p: F.trim(p) != ""), "\n")
    new = {"text": F.when(spans.isNull(), text).otherwise(cut)}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.when(spans.isNull(), F.col("n_chars")).otherwise(F.length(cut).cast("bigint"))
    return joined.withColumns(new).select(*documents.columns)
