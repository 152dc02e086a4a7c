"""Allow or block urls by stated rules and by rules mined from labelled documents.

A page's url ends with the number of its document.  FP-growth finds
combinations of url tokens that go with documents labelled as bad.  Rules
with enough support and confidence are filed under their rarest token, and a
url is checked only against the rules filed under tokens that it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.scratch import Scratch

MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.9
#: Fewer pages than this can agree by chance.
MIN_PAGES = 20
BLOCKED = "verdict=block"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty without a ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def document_of(path: Column) -> Column:
    """The number that the last path segment consists of, but for a file ending; null without one."""
    return F.regexp_extract(path, r"/(\d+)(?:\.\w+)?/?$", 1).try_cast("bigint")


def stated_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null.

    A rule is a host and the beginning of a path, such as ``example.com/en/``.
    It fits its host and all subdomains.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        on_host = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(on_host & path.startswith(slash + rest),
                           F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels, host endings and path segments; digits count as 0."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host="), x))
    segments = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path="), F.regexp_replace(x, r"\d+", "0")))
    return F.filter(F.array_distinct(F.concat(labels, segments)), lambda t: ~t.isin("host=", "path="))


def mine_rules(labelled: DataFrame, *, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
               min_pages: int = MIN_PAGES) -> DataFrame:
    """(token, tokens): combinations that go with bad pages, filed under their rarest token.

    ``labelled`` has ``tokens`` and ``bad``.  A combination counts if at least
    ``min_pages`` bad pages and a share of ``min_support`` of all have it.  A combination that holds a
    smaller mined one adds nothing and is not searched for by FP-growth's
    confidence, so it is harmless to keep.
    """
    min_support = max(min_support, min(1.0, min_pages / max(1, labelled.count())))
    items = labelled.select(F.when(F.col("bad"), F.array_append("tokens", F.lit(BLOCKED)))
                            .otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rules = (model.associationRules.where(F.col("consequent")[0] == BLOCKED)
             .select(F.sort_array("antecedent").alias("tokens")).distinct())
    filed = rules.select("tokens", F.explode("tokens").alias("token")).join(single, "token")
    return filed.groupBy("tokens").agg(F.min_by("token", F.struct("freq", "token")).alias("token"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str], *, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE, min_pages: int = MIN_PAGES) -> DataFrame:
    """The verdict on every url: the longest stated rule's, else ``block`` if a mined rule matches, else ``allow``.

    ``rules`` maps a host and path beginning to ``allow`` or ``block``.  ``labels``
    has ``doc_id`` and ``bad``; rules are mined from the pages of these documents,
    and without a rule of enough confidence no further url is blocked.  Null
    labels are ignored, and a document with several is bad if one says so.  Returns
    the pages' ``page_id`` with ``host``, ``path``, ``rule`` (null if none fits)
    and ``verdict``.  Null urls and urls without ``://`` have no host, path or
    tokens and are allowed.
    """
    scratch = Scratch(pages.sparkSession)
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = scratch.write(parts.withColumn("stated", stated_rule(F.col("host"), F.col("path"), rules))
                           .withColumn("tokens", url_tokens(F.col("host"), F.col("path"))))
    known = (labels.where("doc_id is not null and bad is not null").groupBy(F.col("doc_id").cast("bigint").alias("document"))
             .agg(F.max("bad").alias("bad")))
    labelled = scratch.write(judged.where("size(tokens) > 0").select("tokens", document_of(F.col("path")).alias("document"))
                             .join(known, "document").select("tokens", "bad"))
    index = scratch.write(mine_rules(labelled, min_support=min_support, min_confidence=min_confidence, min_pages=min_pages)
                          .select("token", F.col("tokens").alias("needed")))
    undecided = judged.where("stated is null").select("tokens").distinct()
    matched = (undecided.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
               .where(F.size(F.array_except("needed", "tokens")) == 0)
               .select("tokens", F.lit("block").alias("mined")).distinct())
    verdict = reduce(F.coalesce, (F.col("stated.verdict"), F.col("mined"), F.lit("allow")))
    return scratch.finish(judged.join(matched, "tokens", "left").select(
        "page_id", "host", "path", F.col("stated.rule").alias("rule"), verdict.alias("verdict")))
