"""Corpus jobs over a folder of tables (documents, benchmark, labels, pages, conversations)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import (balanced_packing, chats, decontamination, filter_audit, fingerprints, lines, near_duplicates, packing,
                         passages, quality, ranked_search, sharding, url_rules)

GOOD_FROM = 0.3
SHARDS = [f"shard-{k:03d}" for k in range(64)]

#: Verdicts on hosts with their subdomains and the beginning of the path.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def word_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document's text also stands in benchmark texts, and in which items."""
    found = decontamination.find_benchmark_text(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s.end_word - s.first_word)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def is_held_out(doc_id: str = "doc_id"):
    """One document in five is never learnt from, to measure accuracy on."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document's text, learnt from the labels of documents that are not held out."""
    scores = quality.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels").where(~is_held_out()))
    return scores.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def fingerprinted(texts: DataFrame) -> DataFrame:
    """Add ``own``, the winnowed fingerprint of each ``text``."""
    return texts.withColumn("own", fingerprints.winnow(F.col("text")))


def fingerprint_likeness(texts: DataFrame) -> DataFrame:
    """Compare the fingerprint of each text with that of its edited text and of the next text.

    ``texts`` has ``doc_id``, ``n_chars``, ``edited`` and the winnowed
    fingerprints ``own`` of the text and ``next`` of the next one.
    """
    found = texts.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", "next",
                         fingerprints.winnow(F.col("edited")).alias("changed"))
    own, changed, after = (fingerprints.selected_hashes(F.col(c)) for c in ("own", "changed", "next"))
    return found.select("doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("own")).alias("fingerprint"),
                        fingerprints.as_text(F.col("changed")).alias("edited_fingerprint"),
                        fingerprints.likeness(own, changed).alias("near_edited"),
                        fingerprints.likeness(own, after).alias("near_next"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to allow or block by their url; documents of poor quality and toxic ones are bad."""
    labels = table(spark, folder, "labels").select("doc_id", F.expr("quality = 0 or toxic = 1").alias("bad"))
    return url_rules.judge_urls(table(spark, folder, "pages"), labels, URL_RULES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard that each document belongs to."""
    return sharding.assign_shards(table(spark, folder, "documents").select("doc_id", "n_chars"), "doc_id", SHARDS)


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate documents that each document is in; the first of each group is kept."""
    groups = near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in sequences of 1024."""
    return packing.pack_documents(table(spark, folder, "documents"), rank_file())


def chat_check(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and sum up what reading them back gives."""
    formatted = chats.format_chats(chats.linear_threads(conversations))
    turns = chats.read_turns(F.col("formatted"))
    written = F.array_join(F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    masked = chats.read_loss_text(F.col("formatted"), F.col("loss"))
    return formatted.select(F.col("tree_id").alias("conv_id"), F.size(turns).cast("bigint").alias("n_turns"),
                            F.sha2(written, 256).alias("turns_sha256"), F.length(masked).cast("bigint").alias("loss_chars"),
                            F.sha2(masked, 256).alias("loss_sha256"), F.length("formatted").cast("bigint").alias("formatted_chars"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because other documents repeat them, and what is left."""
    kept = lines.drop_repeated_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", F.col("line_counts.total").alias("n_lines"), F.col("line_counts.dropped").alias("n_dropped"),
                       F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages of 50 words or more that other documents repeat, and one such document."""
    found = passages.shared_passages(table(spark, folder, "documents"))
    return found.groupBy("doc_id").agg(F.countDistinct("first_word", "end_word").alias("n_passages"),
                                       F.max(F.col("end_word") - F.col("first_word")).alias("longest"),
                                       F.min("other_doc").alias("other_doc"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return ranked_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each text filter removes from each language, in every order of the filters."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def balanced_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in full sequences of 4096 that cost about the same."""
    placed = balanced_packing.pack_balanced(table(spark, folder, "documents"), word_tokenizer_file())
    return placed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
