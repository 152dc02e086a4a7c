"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root): for every linked node, the smallest node that links (a, b) connect it to.

    Each round merges nodes into their best neighbour and goes on with the
    links between the merged nodes.  The best is the smallest id or, every
    fourth round, the smallest scattered id, which shortens long chains by a
    constant factor.  Nodes with very many links are only pre-aggregated and
    joined, and nothing is collected.  Only the links are written: what a
    round merged follows from them.
    """
    edges = links.where("a <> b").select("a", "b")
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        turn = len(merges)

        def order(node: str, scatter: int = turn if turn % 4 == 3 else 0) -> Column:
            return F.struct((F.xxhash64(node, F.lit(scatter)) if scatter else F.lit(0)).alias("rank"),
                            F.col(node).alias("id"))

        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = (both.groupBy("a").agg(F.min(order("b")).alias("best"))
                  .select(F.col("a").alias("old"), F.least("best", order("a")).id.alias("new")))
        left = merged.select(F.col("old").alias("a"), F.col("new").alias("new_a"))
        right = merged.select(F.col("old").alias("b"), F.col("new").alias("new_b"))
        edges = scratch.write(edges.join(left, "a").join(right, "b").where("new_a <> new_b")
                              .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct())
        merges.append(merged)
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    members = merges[0].select(F.col("old").alias("node"), F.col("new").alias("into"))
    for merged in merges[1:]:
        members = (members.join(merged, F.col("into") == F.col("old"), "left")
                   .select("node", F.coalesce("new", "into").alias("into")))
    roots = members.groupBy("into").agg(F.min("node").alias("root"))
    return members.join(roots, "into").select("node", "root")
