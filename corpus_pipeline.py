"""Turn raw documents into packed training sequences.

Every stage takes the documents that its predecessor kept and returns those
that go on, with the columns of ``documents``; the last one returns the place
of every piece of text in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import decontamination, lines, near_duplicates, packing, quality, queries
from payrisk.llm.scratch import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    scores = quality.score_quality(docs, queries.table(spark, sf_dir, "labels"))
    rejected = scores.where(F.col("score") < queries.GOOD_FROM).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that several documents share out of all but one of them."""
    kept = lines.drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast("bigint"))
    return kept.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark texts out of the documents."""
    return decontamination.remove_benchmark_text(docs, queries.table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.pack_documents(docs, queries.rank_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    scratch = Scratch(spark)
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        before, docs = docs, scratch.write(stage(spark, docs, sf_dir))
        scratch.drop(before)
    return scratch.finish(STAGES[-1][1](spark, docs, sf_dir))
