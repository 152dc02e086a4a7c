"""Format the branches of reply trees as training conversations.

A turn is written as ``<turn>role``, a line break, the text and ``</turn>``
with a line break.  Where a text holds one of these marks itself, a backslash
goes behind its ``<`` (one more if backslashes stand there already), which
reading back undoes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.scratch import Scratch

OPEN, CLOSE = "<turn>", "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn>)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn>)", "<$1$2")


def linear_threads(conversations: DataFrame) -> DataFrame:
    """Messages in which every turn replies to the one before it.

    Rows are ordered by ``turn`` (null turns first), then role and text, so ties
    and repeated rows have a fixed order.  Null roles and texts become empty.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    return (conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
            .select(F.col("conv_id").alias("tree_id"), place.cast("bigint").alias("message_id"), "role", "text")
            .withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1))
            .withColumn("score", F.lit(0.0)))


def branches(messages: DataFrame, scratch: Scratch) -> DataFrame:
    """(tree_id, leaf_id, message_id, above): the messages on the path to each leaf, ``above`` steps over it.

    Self-joins double the step from round to round, so a path of n messages
    takes log n rounds.  A message whose parent is missing is a root; messages
    that lead into a circle of replies belong to no branch.
    """
    ids = messages.select("tree_id", "message_id").distinct()
    replies = messages.select("tree_id", "message_id", "parent_id").where("parent_id is not null").distinct()
    parents = ids.withColumnRenamed("message_id", "parent_id")
    jumps = [scratch.write(replies.join(parents, ["tree_id", "parent_id"]).select("tree_id", "message_id", "parent_id"))]
    rounds = ids.count().bit_length()
    while len(jumps) <= rounds and not jumps[-1].isEmpty():
        far = jumps[-1].select("tree_id", F.col("message_id").alias("parent_id"), F.col("parent_id").alias("next"))
        jumps.append(scratch.write(jumps[-1].join(far, ["tree_id", "parent_id"])
                                   .select("tree_id", "message_id", F.col("next").alias("parent_id"))))
    circling = jumps[-1].select("tree_id", "message_id")
    leaves = (ids.join(jumps[0].select("tree_id", F.col("parent_id").alias("message_id")).distinct(),
                       ["tree_id", "message_id"], "left_anti").join(circling, ["tree_id", "message_id"], "left_anti"))
    paths = scratch.write(leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id",
                                        F.lit(0).cast("bigint").alias("above")))
    for k, jump in enumerate(jumps[:-1]):
        higher = paths.join(jump, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("parent_id").alias("message_id"), (F.col("above") + (1 << k)).alias("above"))
        paths = scratch.write(paths.unionAll(higher))
    return paths


def format_chats(messages: DataFrame, *, keep: int = 1, trained_role: str = "assistant") -> DataFrame:
    """Write the ``keep`` best branches of every reply tree as one conversation each.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id`` (null for a root),
    ``role``, ``text`` and ``score``.  Branches are ranked by their summed score,
    then by length, then by the smallest leaf.  Returns ``tree_id``, ``branch``
    (its rank, from 1), ``formatted`` and ``loss``: start and length, in code
    points, of every text of ``trained_role``.
    """
    scratch = Scratch(messages.sparkSession)
    paths = branches(messages, scratch)
    scores = messages.select("tree_id", "message_id", "score").dropDuplicates(["tree_id", "message_id"])
    rank = Window.partitionBy("tree_id").orderBy(F.desc("total"), F.desc("turns"), "leaf_id")
    chosen = (paths.join(scores, ["tree_id", "message_id"]).groupBy("tree_id", "leaf_id")
              .agg(F.sum(F.coalesce("score", F.lit(0.0))).alias("total"), F.count("*").alias("turns"))
              .withColumn("branch", F.row_number().over(rank)).where(F.col("branch") <= keep)
              .select("tree_id", "leaf_id", "branch"))
    texts = messages.select("tree_id", "message_id", "role", "text").dropDuplicates(["tree_id", "message_id"])
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(OPEN), F.url_encode(role), F.lit("\n"))
    before = Window.partitionBy("tree_id", "branch").orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)
    turns = (paths.join(chosen, ["tree_id", "leaf_id"]).join(texts, ["tree_id", "message_id"])
             .select("tree_id", "branch", "above", (role == trained_role).alias("trained"), head.alias("head"),
                     escape(text).alias("body"))
             .withColumn("written", F.concat("head", "body", F.lit(CLOSE)))
             .withColumn("start", F.coalesce(F.sum(F.length("written")).over(before), F.lit(0)) + F.length("head")))
    span = F.when(F.col("trained"), F.struct("start", F.length("body").cast("bigint").alias("length")))
    rows = turns.groupBy("tree_id", "branch").agg(
        F.sort_array(F.collect_list(F.struct(-F.col("above"), "written"))).alias("parts"),
        F.sort_array(F.collect_list(span)).alias("loss"))
    return scratch.finish(rows.select("tree_id", "branch", F.array_join("parts.written", "").alias("formatted"), "loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    parts = F.split(formatted, CLOSE)
    lines = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.split(p, "\n", 2))
    return F.transform(lines, lambda x: F.struct(
        F.url_decode(F.substr(x[0], F.lit(len(OPEN) + 1))).alias("role"), unescape(x[1]).alias("text")))


def read_loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, in order, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substr(formatted, (s.start + 1).cast("int"), s.length.cast("int")))), "")
