"""Pack tokenized documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut into full sequences; only the rest
of each document has to share one.  The rests are dealt to groups of about
``group_size`` and each group is packed by bin completion: branch and bound
over the ways to fill up the sequence of the longest open piece, with a
best-fit packing as the first solution.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.shipping import ship_package
from payrisk.llm.words import blocks

SEQUENCE_LENGTH = 1024
END_OF_TEXT = 2
GROUP_SIZE = 4000
SEARCH_LOOKS = 5_000_000
LOOKS_PER_FILL = 3_000
LOOKS_PER_BIN = 100

#: How byte-level BPE splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")
PLACED = PIECES + ", sequence_id bigint, offset bigint"


@lru_cache(maxsize=1)
def encoder(path: str) -> tiktoken.Encoding:
    """Byte-level BPE from a rank file: a base64 token and its id on each line.

    A rank file has no added tokens such as ``<|endoftext|>``; those stand in the
    JSON file of the same name, if the tokenizer has one.
    """
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    added, described = {}, os.path.splitext(path)[0] + ".json"
    if os.path.exists(described):
        with open(described, encoding="utf-8") as f:
            added = {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def token_pieces(documents: DataFrame, rank_file: str, *, length: int = SEQUENCE_LENGTH,
                 end_id: int = END_OF_TEXT) -> DataFrame:
    """Tokenize whole texts and cut them into pieces of at most ``length`` ids.

    Every document ends with ``end_id``, so a null or empty text has one id.
    Added tokens that a text spells out are encoded as such.
    Only the first piece of a document is shorter than ``length``.
    """
    def pieces(batches):
        encoding = encoder(rank_file)
        for rows in blocks(batches):
            out = []
            for doc, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                ids = np.array(encoding.encode(text or "", allowed_special="all") + [end_id], "<u4")
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                out += [(doc, k, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                        for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), types)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(pieces, PIECES))


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Put each size, largest first, into the fullest bin that still has room for it."""
    by_room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    bins = []
    for size in sizes:
        room = next((r for r in range(size, capacity + 1) if by_room[r]), None)
        if room is None:
            bins.append([])
            chosen, room = bins[-1], capacity
        else:
            chosen = by_room[room].pop()
        chosen.append(size)
        by_room[room - size].append(chosen)
    return bins


@dataclass
class Frame:
    """One bin of the branch being searched."""

    largest: int
    options: Iterator[tuple[int, ...]]
    filling: tuple[int, ...] | None = None

    @property
    def used(self) -> int:
        return self.largest + sum(self.filling)


class Effort:
    """Sizes that the search may still look at."""

    def __init__(self, left: int):
        self.left = left

    def spend(self, looks: int) -> bool:
        self.left -= looks
        return self.left >= 0


def reaching(counts: list[int], total: int, top: int, effort: Effort) -> tuple[int, ...] | None:
    """Sizes at hand, none above ``top``, that add up to ``total``: the way with the largest sizes first."""
    if total == 0:
        return ()
    top = min(total, top)
    for size in range(top, 0, -1):
        if not counts[size]:
            continue
        if not effort.spend(1 + top - size):
            return None
        top = size
        counts[size] -= 1
        rest = reaching(counts, total - size, size, effort)
        counts[size] += 1
        if rest is not None:
            return (size, *rest)
    effort.spend(top)
    return None


def fillings(counts: list[int], room: int, waste: int, effort: Effort) -> Iterator[tuple[int, ...]]:
    """Undominated ways to fill ``room`` leaving at most ``waste`` of it, the fullest first.

    The largest single size that fits dominates every filling that is not
    fuller, since whatever such a filling holds could take that piece's place.
    For each fill only the way with the largest sizes is tried.
    """
    single = next((s for s in range(room, 0, -1) if counts[s]), 0)
    for total in range(room, max(single, room - waste - 1), -1):
        share = Effort(min(effort.left, LOOKS_PER_FILL))
        found = reaching(counts, total, single, share)
        if not effort.spend(LOOKS_PER_FILL - max(share.left, 0)):
            return
        if found is not None:
            yield found
    if room - single <= waste:
        yield (single,) if single else ()


def pack(sizes: list[int], capacity: int, search_looks: int = SEARCH_LOOKS) -> list[list[int]]:
    """Bins for the sizes by bin completion.

    The best-fit packing stands until the search finds one with fewer bins.  The
    first branch is followed to its end; a later one ends when its bins waste
    more than a better packing could.  The search
    ends at the lower bound, or after looking at ``search_looks`` sizes with the
    best packing so far.
    """
    best = best_fit(sorted(sizes, reverse=True), capacity)
    left = total = sum(sizes)
    bound = -(-total // capacity)
    counts = [0] * (capacity + 1)
    for size in sizes:
        counts[size] += 1
    wasted = 0
    frames: list[Frame] = []
    dived = False
    effort = Effort(search_looks)
    while len(best) > bound and effort.spend(LOOKS_PER_BIN):
        allowed = (len(best) - 1) * capacity - total - wasted if dived else capacity
        if not frames or frames[-1].filling is not None and left and allowed >= 0:
            largest = next(s for s in range(frames[-1].largest if frames else capacity, 0, -1) if counts[s])
            counts[largest] -= 1
            frames.append(Frame(largest, fillings(counts, capacity - largest, allowed, effort)))
        frame = frames[-1]
        if frame.filling is not None:
            wasted -= capacity - frame.used
            left += frame.used
            for size in frame.filling:
                counts[size] += 1
        frame.filling = next(frame.options, None)
        if frame.filling is None:
            counts[frame.largest] += 1
            frames.pop()
            if not frames:
                break
            continue
        wasted += capacity - frame.used
        left -= frame.used
        for size in frame.filling:
            counts[size] -= 1
        if not left:
            dived = True
            if len(frames) < len(best):
                best = [[f.largest, *f.filling] for f in frames]
    return best


def pack_documents(documents: DataFrame, rank_file: str, *, length: int = SEQUENCE_LENGTH, end_id: int = END_OF_TEXT,
                   group_size: int = GROUP_SIZE, search_looks: int = SEARCH_LOOKS) -> DataFrame:
    """Tokenize whole documents and place every piece in a sequence of ``length`` ids.

    Returns a row for each piece: ``doc_id``, ``piece``, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    32-bit numbers), ``sequence_id`` and ``offset``.  Null and empty texts take
    one id.  Rows that repeat a ``doc_id`` are packed as further documents;
    other columns are ignored.
    """
    ship_package(documents.sparkSession)
    groups = 1 + documents.count() // group_size

    def place(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "piece"], ascending=False, ignore_index=True)
        waiting: dict[int, list[int]] = {}
        for row, size in zip(reversed(pieces.index), reversed(pieces["length"].tolist())):
            waiting.setdefault(size, []).append(row)
        full = waiting.pop(length, [])
        shared = [size for size, rows in waiting.items() for _ in rows]
        sequence, offset = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        for number, sizes in enumerate([*([length] for _ in full), *pack(shared, length, search_looks)]):
            at = 0
            for size in sizes:
                row = (full if size == length else waiting[size]).pop()
                sequence[row], offset[row] = number, at
                at += size
        group = int(pieces["group"].iloc[0])
        return pieces.drop(columns="group").assign(sequence_id=(group << 32) + sequence, offset=offset)

    pieces = token_pieces(documents, rank_file, length=length, end_id=end_id)
    return (pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
            .groupBy("group").applyInPandas(place, PLACED))
