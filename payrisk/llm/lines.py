"""Remove lines that many documents share, with an index of sorted runs of line hashes.

Batches of documents are indexed one after the other.  A batch becomes a
*run*: its distinct lines with the number of documents and the largest
document id, sorted by hash.  A new run first merge-anti-joins the runs
before it: a line that they already hold as repeated, in a later document,
is not added again.  When a level holds ``fanout`` runs they are compacted
into one run of the next level, so a line lies in few runs however many
batches came before.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.shipping import ship_package
from payrisk.llm.scratch import Scratch
from payrisk.llm.words import blocks

MIN_CHARS = 20
MIN_DOCUMENTS = 3
FANOUT = 4
BATCHES = 4


def line_hash(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line without blanks at its ends and in lower case (ASCII); None if it is too short."""
    key = line.strip().lower()
    if len(key) < min_chars or (not key.isascii() and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def line_hashes(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, line) for the distinct lines of each document that are long enough to count."""
    def hashes(batches):
        for rows in blocks(batches):
            ids, lines = [], []
            for doc, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                found = {line_hash(x, min_chars) for x in (text or b"").split(b"\n")} - {None}
                ids += [doc] * len(found)
                lines += found
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lines, pa.binary())],
                                             names=["doc_id", "line"])

    return (documents.where("doc_id is not null")
            .select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(hashes, "doc_id bigint, line binary"))


class LineRuns:
    """Levelled runs; each row has a ``line``, its ``n_docs`` and the ``last_doc`` that holds it."""

    def __init__(self, scratch: Scratch, *, min_documents: int = MIN_DOCUMENTS, fanout: int = FANOUT):
        self.scratch, self.min_documents, self.fanout = scratch, min_documents, fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Index the lines of a batch of new documents."""
        run = lines.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        for older in self._runs():
            settled = older.where(F.col("n_docs") >= self.min_documents).select(
                F.col("line").alias("known"), F.col("last_doc").alias("known_doc"))
            run = run.join(settled, (F.col("line") == F.col("known")) & (F.col("last_doc") < F.col("known_doc")),
                           "left_anti")
        self._put(run, 0)

    def repeated(self) -> DataFrame:
        """Lines that at least ``min_documents`` of the indexed documents hold."""
        return self._merged(self._runs()).where(F.col("n_docs") >= self.min_documents)

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionAll(run)
        return rows.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(self.scratch.write(run.sortWithinPartitions("line")))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(self._merged(full), level + 1)
            self.scratch.drop(*full)


def drop_repeated_lines(documents: DataFrame, *, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                        batches: int = BATCHES, fanout: int = FANOUT) -> DataFrame:
    """Take lines that ``min_documents`` or more documents share out of all but the last of them.

    Two lines are the same if they agree without blanks at either end and with
    ASCII letters in lower case; only lines of at least ``min_chars``
    characters count.  The document with the largest ``doc_id`` keeps the line
    wherever it has it.  Other lines stay, in order.

    Returns the documents with their columns, the new ``text`` and a struct
    ``line_counts`` (``total`` before dropping, ``dropped``).  A null or empty
    text is one empty line and becomes an empty text.  Rows without a
    ``doc_id`` keep their lines and count for no other document; rows that
    repeat a ``doc_id`` count as one document.
    """
    spark = documents.sparkSession
    ship_package(spark)
    scratch = Scratch(spark)
    lines = scratch.write(line_hashes(documents, min_chars))
    runs = LineRuns(scratch, min_documents=min_documents, fanout=fanout)
    for k in range(batches):
        runs.add(lines.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == k).distinct())
    repeated = runs.repeated().select("line", "last_doc")
    drops = scratch.finish(lines.join(repeated, "line").where(F.col("doc_id") < F.col("last_doc"))
                           .groupBy("doc_id").agg(F.collect_set("line").alias("__drops")))

    @F.arrow_udf("struct<text:string,total:bigint,dropped:bigint>")
    def without(texts: pa.Array, drops: pa.Array) -> pa.Array:
        out = []
        for text, drop in zip(texts, drops):
            all_lines = (text.as_py() or b"").split(b"\n")
            gone = set(drop.as_py() or ())
            kept = [x for x in all_lines if line_hash(x, min_chars) not in gone] if gone else all_lines
            out.append((b"\n".join(kept).decode("utf-8", "replace"), len(all_lines), len(all_lines) - len(kept)))
        text, total, dropped = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(text, pa.string()), pa.array(total, pa.int64()),
                                           pa.array(dropped, pa.int64())], ["text", "total", "dropped"])

    kept = documents.join(drops, "doc_id", "left").withColumn(
        "__kept", without(F.col("text").cast("binary"), F.col("__drops")))
    columns = [F.col("__kept.text").alias("text") if c == "text" else F.col(c) for c in documents.columns]
    return kept.select(*columns, F.struct("__kept.total", "__kept.dropped").alias("line_counts"))
