"""Pack tokenized documents into full sequences that cost about the same to train on.

The cost of a piece grows with its length (projections) and with the square
of it (attention among its own tokens).  Documents are dealt to groups; in
each, the longest come first and go to the sequence that costs least so far
and still has room.  What fits nowhere whole is cut to fill the remaining
gaps, and the tokens left at the end form sequences whose lengths are powers
of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payrisk.functions.shipping import ship_package
from payrisk.llm.words import blocks

SEQUENCE_LENGTH = 4096
END_OF_TEXT = 2
HIDDEN_SIZE = 1024
GROUP_BYTES = 16 << 20
ROW_BYTES = 256  # what a document counts for besides its text, so that short ones do not crowd a group
MAX_CACHED_WORDS = 1 << 21
LONGEST_CACHED_WORD = 64
MARKS = b".,;:!?"

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
PLACED = PIECES + ", sequence_id bigint, offset bigint"


class WordIds(dict):
    """Token ids of words between blanks, as bytes, for tokenizers that drop white space; known words are looked up.

    A word that ends in a letter or digit and a mark such as a comma is the
    word and the mark, and capitals are small letters, if the tokenizer treats
    them so.
    """

    def __init__(self, encode: Callable[[bytes], bytes]):
        super().__init__()
        self.encode = encode
        self.marks = MARKS if all(encode(b"ab" + MARKS[k:k + 1]) == encode(b"ab") + encode(MARKS[k:k + 1])
                                  for k in range(len(MARKS))) else b""
        self.small = encode(b"ABC") == encode(b"abc")

    def __missing__(self, word: bytes) -> bytes:
        stem, small = word.rstrip(self.marks), word.lower()
        if stem != word and stem[-1:].isalnum():
            ids = self[stem] + self[word[len(stem):]]
        elif self.small and small != word and b"<" not in word:  # added tokens are told by their exact spelling
            ids = self[small]
        else:
            ids = self.encode(word)
        if len(word) <= LONGEST_CACHED_WORD:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class Encoder:
    """Token ids of whole texts by a tokenizer file, as little-endian numbers of ``width`` bytes."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.words = WordIds(self.encode_whole)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.by_word = (self.encode_whole(b" a \n b ") == self.encode_whole(b"a") + self.encode_whole(b"b")
                        and not any(t.lstrip or t.rstrip or t.content.split() != [t.content] for t in added))

    def encode_whole(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
        return np.array(ids, f"<u{self.width}").tobytes()

    def encode(self, text: bytes | None, end_id: int) -> bytes:
        """Ids of a text and of its end."""
        text = text or b""
        ids = b"".join(map(self.words.__getitem__, text.split())) if self.by_word else self.encode_whole(text)
        return ids + end_id.to_bytes(self.width, "little")


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def token_pieces(documents: DataFrame, tokenizer_file: str, length: int, end_id: int) -> DataFrame:
    """Tokenize whole texts, each ended by ``end_id``, and cut those longer than ``length`` into pieces."""
    def pieces(batches):
        own = encoder(tokenizer_file)
        for rows in blocks(batches):
            out = []
            for doc, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                ids = own.encode(text, end_id)
                total = len(ids) // own.width
                out += [(doc, a, min(length, total - a), total, ids[a * own.width:(a + length) * own.width])
                        for a in range(0, total, length)]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), types)],
                                             names=["doc_id", "start", "length", "doc_tokens", "ids"])

    return (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(pieces, PIECES))


def training_cost(tokens: int, hidden_size: int) -> float:
    """Work of a transformer layer on a piece, in units of its projections for one token."""
    return tokens + tokens * tokens / (6 * hidden_size)


def powers_of_two(total: int) -> list[int]:
    return [1 << k for k in reversed(range(total.bit_length())) if total >> k & 1]


def balance(sizes: list[int], capacity: int, hidden_size: int = HIDDEN_SIZE) -> Iterator[tuple[int, int, int, int, int]]:
    """Places for pieces of the given sizes, the largest first and none above ``capacity``.

    Yields (piece, start in it, length, sequence, offset).  Every sequence is
    full, up to at most one for each power of two below ``capacity``.
    """
    total = sum(sizes)
    full = total // capacity
    room, cost = np.full(full, capacity), np.zeros(full)
    waiting = []
    for piece, size in enumerate(sizes):
        open_cost = np.where(room >= size, cost, np.inf)
        best = int(open_cost.argmin()) if full else 0
        if not full or open_cost[best] == np.inf:
            waiting.append(piece)
            continue
        yield piece, 0, size, best, capacity - int(room[best])
        room[best] -= size
        cost[best] += training_cost(size, hidden_size)
    gaps = [(int(s), capacity - int(room[s]), int(room[s])) for s in np.argsort(cost, kind="stable") if room[s]]
    gaps += [(full + k, 0, size) for k, size in enumerate(powers_of_two(total - full * capacity))]
    gap = iter(gaps)
    left = 0
    for piece in waiting:
        start = 0
        while start < sizes[piece]:
            if not left:
                sequence, offset, left = next(gap)
            part = min(left, sizes[piece] - start)
            yield piece, start, part, sequence, offset
            start, offset, left = start + part, offset + part, left - part


def pack_balanced(documents: DataFrame, tokenizer_file: str, *, length: int = SEQUENCE_LENGTH, end_id: int = END_OF_TEXT,
                  hidden_size: int = HIDDEN_SIZE, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Tokenize whole documents and place all their tokens in sequences of ``length``.

    Returns a row for each piece: ``doc_id``, ``start`` (ids of the document
    before it), ``length``, ``doc_tokens`` (of the whole document), ``ids``
    (little-endian 32-bit numbers), ``sequence_id`` and ``offset``.  A group of
    documents has about ``group_bytes`` of text, and besides full sequences at
    most one for each smaller power of two.

    Null and empty texts have only ``end_id``.  Rows that repeat a ``doc_id`` are
    further documents; no documents, no pieces; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    size = documents.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_BYTES)).first()[0] or 0
    groups = 1 + size // group_bytes

    def place(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        first_id = int(pieces["group"].iloc[0]) << 32
        sizes, starts = pieces["length"].tolist(), pieces["start"].tolist()
        docs, totals, ids = pieces["doc_id"].tolist(), pieces["doc_tokens"].tolist(), pieces["ids"].tolist()
        out = []
        for piece, start, part, sequence, offset in balance(sizes, length, hidden_size):
            own = np.frombuffer(ids[piece], f"<u{len(ids[piece]) // sizes[piece]}")[start:start + part]
            out.append((docs[piece], starts[piece] + start, part, totals[piece], own.astype("<u4").tobytes(),
                        first_id + sequence, offset))
        return pd.DataFrame(out, columns=["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"])

    pieces = token_pieces(documents, tokenizer_file, length, end_id)
    return (pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
            .groupBy("group").applyInPandas(place, PLACED))
