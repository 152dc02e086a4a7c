"""Score text quality with a sparse ensemble of rules learnt from labelled documents.

Trees grown on text statistics supply the rules: every path from a root to a
node is a conjunction of conditions.  A lasso logistic regression weighs the
rules and leaves most of them out.  The rest become one Spark column
expression over the statistics.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce
from operator import add, and_, eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.shipping import ship_package
from payrisk.llm.scratch import Scratch
from payrisk.llm.words import blocks

TREES = 20
DEPTH = 3
LASSO = 0.002

STATISTICS = ["log_words", "word_length", "upper_share", "digit_share", "mark_share", "stop_share",
              "beyond_ascii_share", "distinct_share", "doubled_share", "line_words", "distinct_line_share"]

#: For each byte value: 1 upper case, 2 digit, 3 mark (printable, neither letter nor digit), 4 sentence stop, 5 beyond ASCII.
KIND = np.array([5 if b >= 128 else 0 if b <= 32 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else
                 4 if chr(b) in ".,\n" else 0 if chr(b).isalpha() else 3 for b in range(256)], np.uint8)


def statistics(text: bytes) -> tuple[float, ...]:
    """Numbers that describe a whole text, in the order of STATISTICS; an empty text has zeros."""
    kinds = np.bincount(KIND[np.frombuffer(text, np.uint8)], minlength=6) / max(len(text), 1)
    words, lines = text.lower().split(), text.split(b"\n")
    n = max(len(words), 1)
    return (math.log1p(len(words)), (len(text) - text.count(b" ")) / n, *kinds[1:].tolist(),
            len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
            len(words) / len(lines), len(set(lines)) / len(lines))


def text_statistics(documents: DataFrame) -> DataFrame:
    """(doc_id, one double for each of STATISTICS) over whole texts; a null text counts as empty."""
    def describe(batches):
        for rows in blocks(batches):
            found = np.array([statistics(t or b"") for t in rows.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, found.T.copy())],
                                             names=["doc_id", *STATISTICS])

    return (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(describe, ", ".join(["doc_id bigint", *(f"{s} double" for s in STATISTICS)])))


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    limit: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.limit if self.above else value <= self.limit


Rule = frozenset  # of conditions that must all hold

BRANCH = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)$")


def tree_rules(description: str) -> list[Rule]:
    """Every path of the trees in a forest's printed form, once each."""
    path: list[tuple[int, Condition]] = []
    rules: dict[Rule, None] = {}
    for line in description.splitlines():
        branch = BRANCH.match(line)
        if not branch:
            continue
        indent = len(branch[1])
        while path and path[-1][0] >= indent:
            path.pop()
        path.append((indent, Condition(STATISTICS[int(branch[2])], branch[3] == ">", float(branch[4]))))
        rules[frozenset(c for _, c in path)] = None
    return list(rules)


def rule_column(rule: Rule) -> Column:
    conditions = sorted(rule, key=lambda c: (c.statistic, c.above, c.limit))
    return reduce(and_, (c.column() for c in conditions)).cast("double")


@dataclass
class RuleEnsemble:
    """Weighted rules; ``score`` is the probability of good quality as a column over the statistics."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(cls, labelled: DataFrame, *, trees: int = TREES, depth: int = DEPTH, lasso: float = LASSO) -> RuleEnsemble:
        """Learn from rows with the STATISTICS and a ``label`` of 0 or 1.

        With labels of one kind only, or none, there are no rules and every
        text scores near that kind's share (one half without labels).
        """
        kinds = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
        good, bad = kinds.get(1.0, 0), kinds.get(0.0, 0)
        if not good or not bad:
            return cls(math.log((good + 1) / (bad + 1)), {})
        data = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(labelled)
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt",
                                        minInstancesPerNode=5, seed=7).fit(data)
        rules = tree_rules(forest.toDebugString)
        if not rules:
            return cls(math.log(good / bad), {})
        names = [f"rule_{i}" for i in range(len(rules))]
        matched = labelled.select("label", *(rule_column(r).alias(n) for r, n in zip(rules, names)))
        weighed = LogisticRegression(elasticNetParam=1.0, regParam=lasso, standardization=False, maxIter=60).fit(
            VectorAssembler(inputCols=names, outputCol="features").transform(matched).select("features", "label"))
        return cls(weighed.intercept, {r: float(w) for r, w in zip(rules, weighed.coefficients.toArray()) if w})

    def score(self) -> Column:
        total = reduce(add, (rule_column(r) * w for r, w in self.weights.items()), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def score_quality(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Score every document from 0 (poor) to 1 (good), learning from ``labels`` (doc_id, quality 0 or 1).

    Returns ``doc_id`` and ``score``.  All labelled documents are learnt from;
    labels that are null, other than 0 and 1 or without a document are left
    out.  Null texts score as empty ones.  Only the text decides a score.
    """
    ship_package(documents.sparkSession)
    scratch = Scratch(documents.sparkSession)
    described = scratch.write(text_statistics(documents))
    known = (labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
             .agg(F.min("quality").cast("double").alias("label")))
    labelled = scratch.write(described.join(known, "doc_id").select("label", *STATISTICS))
    model = RuleEnsemble.fit(labelled, **options)
    return scratch.finish(described.select("doc_id", model.score().alias("score")))
