"""Find passages that documents share nearly word for word.

A passage is a run of word shingles.  For one hash function, all passages
that contain a position and have their smallest hash there form a *compact
window*; the windows of a text come from the Cartesian tree over its hashes,
and only those as long as the shortest passage matter.  Windows of different
texts with the same smallest hash are collisions.  The collisions of several
hash functions tell which documents may share a passage, and these are
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.shipping import ship_package
from payrisk.llm.membership import bit_map, may_hold
from payrisk.llm.scratch import Scratch
from payrisk.llm.words import WordHashes, blocks, hash_words, mix, shingles

MIN_WORDS = 50
WIDTH = 5
HASHES = 4
SIMILAR = 0.75
PASSAGES = "doc_id bigint, first_word bigint, end_word bigint, other_doc bigint"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every ``size`` successive values."""
    step = 1
    while 2 * step <= size:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - (size - step)], values[size - step:])


def compact_windows(values: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """(first, centre, last) of the compact windows with at least ``shortest`` positions.

    The centre is the smallest value of its window, the first of equal ones.
    Such a centre is the smallest of half a window on one side, and so are the
    smaller values that bound it; the tree is built over these positions only.
    """
    if len(values) < shortest:
        return []
    half = shortest // 2 + 1
    low = sliding_min(values, half)
    centre = np.zeros(len(values), bool)
    centre[:len(low)] |= values[:len(low)] == low
    centre[half - 1:] |= values[half - 1:] == low
    places = np.flatnonzero(centre).tolist()
    found, open_ = [], []
    for place, value in zip([*places, len(values)], [*values[centre].tolist(), -1]):
        while open_ and open_[-1][1] > value:
            at, _, first = open_.pop()
            if place - first >= shortest:
                found.append((first, at, place - 1))
        open_.append((place, value, open_[-1][0] + 1 if open_ else 0))
    return found


def text_windows(batch: pa.RecordBatch, cache: WordHashes, hashes: int,
                 shortest: int) -> Iterator[tuple[int, int, list[tuple[int, int, int]], np.ndarray]]:
    """For each text and hash function: row, function, compact windows and their smallest hashes."""
    flat, starts = hash_words([words_of(t) for t in batch.column("text").to_pylist()], cache)
    for row, (a, b) in enumerate(zip(starts, starts[1:])):
        if b - a < shortest + WIDTH - 1:
            continue
        runs = shingles(flat[a:b], WIDTH)
        for k in range(hashes):
            values = mix(runs + np.uint64(k + 1)) >> np.uint64(1)
            windows = compact_windows(values, shortest)
            yield row, k, windows, values[[c for _, c, _ in windows]].view(np.int64)


class Places:
    """Where each shingle of a text stands."""

    def __init__(self, text: np.ndarray):
        self.text = text
        self.order = np.argsort(text, kind="stable")
        self.values, self.starts, self.counts = np.unique(text[self.order], return_index=True, return_counts=True)
        self.keys = np.repeat(np.arange(len(self.values)), self.counts) * len(text) + self.order

    def groups(self, shingles: np.ndarray) -> np.ndarray:
        """The number of each shingle among the distinct ones of the text, or -1."""
        at = np.minimum(np.searchsorted(self.values, shingles), len(self.values) - 1)
        return np.where(self.values[at] == shingles, at, -1)

    def offsets(self, groups: np.ndarray, block: int) -> np.ndarray:
        """How far the text may be shifted against a stretch, the shift that most shingles agree on first.

        In each block of the stretch only the first of equal shingles counts.
        """
        held = np.flatnonzero(groups >= 0)
        first = held[np.unique(held // block * len(self.values) + groups[held], return_index=True)[1]]
        found = groups[first]
        counts = self.counts[found]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        shifts, votes = np.unique(self.order[np.repeat(self.starts[found], counts) + within] - np.repeat(first, counts),
                                  return_counts=True)
        return shifts[np.argsort(-votes, kind="stable")]

    def nearest(self, groups: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The place of each shingle that is nearest to the wanted one; far away for shingles that the text lacks."""
        size = len(self.text)
        at = np.searchsorted(self.keys, groups * size + np.clip(wanted, 0, size - 1))
        best = np.full(len(groups), 4 * size + 4 * len(groups))
        for k in (np.maximum(at - 1, 0), np.minimum(at, size - 1)):
            place = self.order[k]
            better = (self.keys[k] // size == groups) & (np.abs(place - wanted) < np.abs(best - wanted))
            best = np.where(better, place, best)
        return best


def within_passage(foreign: np.ndarray, shortest: int, similar: float) -> np.ndarray:
    """For each position, whether a stretch around it has few enough foreign shingles to be a passage."""
    size = len(foreign)
    if size < shortest:
        return np.zeros(size, bool)
    total = np.concatenate(([0.0], np.cumsum(1.0 - similar - foreign)))
    lowest = np.minimum.accumulate(total)
    highest = np.maximum.accumulate(total[::-1])[::-1]
    good = np.zeros(size, bool)
    good[:size - shortest + 1] = highest[shortest:] - lowest[:size - shortest + 1] >= -1e-6
    ends = np.flatnonzero(total[shortest:] - lowest[:size - shortest + 1] >= -1e-6) + shortest
    marks = np.zeros(size + 1, np.int64)
    np.add.at(marks, ends - shortest, 1)
    np.add.at(marks, ends, -1)
    return good | (np.cumsum(marks)[:size] > 0)


def foreign_shingles(text: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Mark the first of each shingle that is not known."""
    first = np.zeros(len(text), bool)
    first[np.unique(text, return_index=True)[1]] = True
    return first & ~known


def shared_segments(a: np.ndarray, b: np.ndarray, shortest: int, similar: float) -> list[tuple[int, int]]:
    """Stretches [first, end) of the shingles ``a`` that ``b`` holds nearly unchanged in one place.

    The texts are laid side by side at each shift that gives common shingles.
    The best stretch there has the most shared shingles beyond a share of its
    length.  If it is not similar as a whole, parts of it are tried with higher
    shares.
    """
    if min(len(a), len(b)) == 0:
        return []
    places = Places(b)
    groups = places.groups(a)
    slack = int(shortest * (1 - similar) / similar)
    found = []

    def alike(x: int, y: int, start: int, stop: int) -> bool:
        own, other = set(a[x:y].tolist()), set(b[max(start, 0):max(stop, 0)].tolist())
        return len(own & other) >= similar * len(own | other)

    def along(shift: int, first: int, end: int) -> list[tuple[int, int]]:
        wanted = np.arange(first, end) + shift
        place = places.nearest(groups[first:end], wanted)
        common, hits = np.abs(place - wanted) <= slack, []
        todo = [(0, end - first, 2 * similar / (1 + similar))]
        while todo:
            low, high, share = todo.pop()
            if high - low < shortest:
                continue
            total = np.concatenate(([0.0], np.cumsum(np.where(common[low:high], 1.0 - share, -share))))
            stop = int((total - np.minimum.accumulate(total)).argmax())
            start = int(total[:stop + 1].argmin())
            if stop == start:
                continue
            x, y = low + start, low + stop
            if y - x >= shortest:
                near = place[x:y][common[x:y]]
                if (alike(first + x, first + y, near.min(), near.max() + 1)
                        or alike(first + x, first + y, first + x + shift, first + y + shift)):
                    hits.append((first + x, first + y))
                elif share < 0.99:
                    todo.append((x, y, (1 + share) / 2))
            todo += [(low, x, share), (y, high, share)]
        return sorted(hits)

    regions = [(0, len(a))]
    while regions:
        first, end = regions.pop()
        if not within_passage(foreign_shingles(a[first:end], groups[first:end] >= 0), shortest, similar).any():
            continue
        for shift in places.offsets(groups[first:end], max(1, shortest // 2)).tolist():
            hits = along(shift - first, first, end)
            if hits:
                found += hits
                regions += zip([first, *(y for _, y in hits)], [*(x for x, _ in hits), end])
                break
    return sorted(found)


def runs_of(text: bytes | None, cache: WordHashes) -> np.ndarray:
    return shingles(hash_words([words_of(text)], cache)[0], WIDTH)


def compare_texts(pairs: DataFrame, texts: DataFrame, shortest: int, similar: float) -> DataFrame:
    """The passages of ``doc_id`` that ``other`` shares, for each pair."""
    def verify(batches):
        cache, last = WordHashes(), (None, None)
        for batch in batches:
            rows = []
            for doc, other, text, other_text in zip(*(c.to_pylist() for c in batch.columns)):
                if last[0] != other:
                    last = other, runs_of(other_text, cache)
                rows += [(doc, x, y + WIDTH - 1, other)
                         for x, y in shared_segments(runs_of(text, cache), last[1], shortest, similar)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)],
                                                 names=["doc_id", "first_word", "end_word", "other_doc"])

    partners = texts.select(F.col("doc_id").alias("other"), F.col("text").alias("other_text"))
    return (pairs.join(texts, "doc_id").join(partners, "other").select("doc_id", "other", "text", "other_text")
            .mapInArrow(verify, PASSAGES))


def possible(members: DataFrame, texts: DataFrame, shortest: int, similar: float) -> DataFrame:
    """Members around whose centre enough shingles also stand in other texts for a passage."""
    def runs(batches):
        cache = WordHashes()
        for batch in batches:
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = np.unique(runs_of(text, cache)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), doc)), pa.array(own)], names=["doc_id", "run"])

    held = (texts.select("doc_id", "text").mapInArrow(runs, "doc_id bigint, run bigint").groupBy("run")
            .agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("tail")).where("head < tail"))
    marks = bit_map(held, "run")

    def judge(batches):
        cache = WordHashes()
        for batch in batches:
            good = []
            for text, centres in zip(batch.column("text").to_pylist(), batch.column("centres")):
                own, centres = runs_of(text, cache).view(np.int64), centres.values.to_numpy()
                fits = within_passage(foreign_shingles(own, may_hold(marks.value, own)), shortest, similar)
                good.append(centres[fits[centres]])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(good, pa.list_(pa.int64()))],
                                             names=["doc_id", "centres"])

    centres = members.groupBy("doc_id").agg(F.collect_set("centre").alias("centres"))
    good = (texts.join(centres, "doc_id").select("doc_id", "text", "centres")
            .mapInArrow(judge, "doc_id bigint, centres array<bigint>").select("doc_id", F.explode("centres").alias("centre")))
    return members.join(good, ["doc_id", "centre"])


def passages_within(members: DataFrame, texts: DataFrame, shortest: int, similar: float, scratch: Scratch) -> DataFrame:
    """Passages that texts with the same smallest hash share, for every two such texts.

    ``members`` has ``low``, ``doc_id`` and ``centre``.  Equal texts are not compared
    with one another's partners again: the first stands for all, and is itself
    compared with the last.
    """
    hashed = texts.select("doc_id", F.sha2("text", 256).alias("hash"))
    ends = hashed.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = scratch.write(hashed.join(ends, "hash").select(F.col("doc_id").alias("copy"), "first", "last"))
    firsts = copies.where("copy = first").select(F.col("first").alias("doc_id"))
    fitting = scratch.write(possible(members.join(firsts, "doc_id", "left_semi"), texts.join(firsts, "doc_id", "left_semi"),
                                     shortest, similar).select("low", "doc_id").distinct())
    pairs = (fitting.join(fitting.withColumnRenamed("doc_id", "other"), "low").where("doc_id <> other")
             .select("doc_id", "other").distinct())
    equal = copies.where("copy = first and first < last").select("first", "last")
    found = scratch.write(compare_texts(scratch.write(pairs.unionAll(equal)), texts, shortest, similar))
    other = F.when(F.col("other_doc") == F.col("copy"), F.col("first")).otherwise(F.col("other_doc"))
    return (copies.join(found, F.col("first") == F.col("doc_id"))
            .select(F.col("copy").alias("doc_id"), "first_word", "end_word", other.alias("other_doc")))


def shared_passages(documents: DataFrame, *, min_words: int = MIN_WORDS, hashes: int = HASHES,
                    similar: float = SIMILAR) -> DataFrame:
    """Passages of at least ``min_words`` words that two documents hold nearly word for word.

    Returns ``doc_id``, ``first_word``, ``end_word`` and ``other_doc``, a row for each
    passage and partner.  Every two different texts that may share a passage are
    compared.  Of partners with equal texts only one has rows, the first wherever
    possible.  Passages are similar if their sets of five-word shingles share
    ``similar`` of their union; case of ASCII letters is ignored.
    Null and shorter texts have no passages.  Rows without a ``doc_id`` are left
    out; of rows that repeat one, any text counts.
    """
    spark = documents.sparkSession
    ship_package(spark)
    scratch = Scratch(spark)
    shortest = min_words - WIDTH + 1
    texts = (documents.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"),
                                                          F.col("text").cast("binary").alias("text")))

    def smallest(batches):
        cache = WordHashes()
        for batch in blocks(batches):
            ids = batch.column("doc_id").to_numpy()
            found = [(np.full(len(v), ids[row]), v) for row, _, _, v in text_windows(batch, cache, hashes, shortest)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["doc_id", "low"])

    ends = scratch.write(texts.mapInArrow(smallest, "doc_id bigint, low bigint").groupBy("low")
                         .agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("tail")).where("head < tail"))
    marks = bit_map(ends, "low")

    def colliding(batches):
        cache = WordHashes()
        for batch in blocks(batches):
            ids, rows = batch.column("doc_id").to_pylist(), []
            for row, _, windows, values in text_windows(batch, cache, hashes, shortest):
                rows += [(ids[row], v, w[1]) for w, v, hit in
                         zip(windows, values.tolist(), may_hold(marks.value, values).tolist()) if hit]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)],
                                                 names=["doc_id", "low", "centre"])

    windows = texts.mapInArrow(colliding, "doc_id bigint, low bigint, centre bigint")
    members = scratch.write(windows.join(ends, "low", "left_semi").distinct())
    needed = bit_map(members, "doc_id")

    def wanted(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_hold(needed.value, batch.column("doc_id").to_numpy())))

    involved = scratch.write(texts.mapInArrow(wanted, "doc_id bigint, text binary").dropDuplicates(["doc_id"]))
    return scratch.finish(passages_within(members, involved, shortest, similar, scratch))
