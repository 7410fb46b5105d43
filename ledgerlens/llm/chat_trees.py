"""Format the best branch of every reply tree as one training conversation.

Messages form trees through their parents.  Repeated self-joins, each doubling
the distance they reach, find the root and the total score of every
root-to-leaf path; the path with the highest score of each tree is kept (ties:
the leaf with the smallest message number) and formatted.

The template is ``<|im_start|>role``, a line break, the text and ``<|im_end|>``
with a line break.  Inside roles and texts ``<|`` is written ``<||``, so no
message can imitate a mark, and the text can be read back exactly.  The loss
mask covers what assistants say and nothing else.

Everything is built-in column functions.  Defined results: null texts and roles
are empty; a conversation's turns follow by number, null numbers first, equal
numbers by role and text; a null conv_id is one conversation; an empty table
gives an empty result.  A message whose parent is missing starts a tree's path.
Messages that answer each other in a circle, and replies to them, have no first
turn and are on no path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.session import stored

START, END = "<|im_start|>", "<|im_end|>"
LINE_BREAK = "<|n|>"  # a line break within a role
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def replies(conversations: DataFrame) -> DataFrame:
    """Linear conversations as trees: each turn answers the one before it."""
    turns = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        "conv_id", "role", "text", F.row_number().over(turns).cast("bigint").alias("message"),
    ).withColumn("parent", F.when(F.col("message") > 1, F.col("message") - 1)).withColumn("score", F.lit(0.0))


def _key(column: str) -> Column:
    return F.struct(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("tree"),
                    F.col(column).alias("message"))


def best_paths(messages: DataFrame) -> DataFrame:
    """Messages on each tree's best path: node and depth (0 at the root).

    ``messages`` has conv_id, message (unique within its tree), parent and
    score.  A step joins every message with the ancestor it has reached, so
    the steps grow with the logarithm of the longest path.
    """
    known = messages.select(_key("message").alias("node"), _key("parent").alias("up"),
                            F.coalesce("score", F.lit(0.0)).alias("score"))
    parents = known.select(F.col("node").alias("up"), F.lit(True).alias("there"))
    step = known.join(parents, "up", "left").select(
        "node", F.when(F.col("there"), F.col("up")).alias("up"), F.col("there").isNotNull().cast("int").alias("depth"),
        "score")
    steps = [stored(step, "reply-steps")]
    below, open_before = steps[0].filter("up is not null").count(), None
    # Every step completes some paths, unless all that are left run in circles.
    while below and below != open_before:
        now, open_before = steps[-1], below
        above = now.select(F.col("node").alias("up"), F.col("up").alias("next"),
                           F.col("depth").alias("more"), F.col("score").alias("gained"))
        steps.append(stored(now.join(above, "up", "left").select(
            "node", F.col("next").alias("up"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            (F.col("score") + F.coalesce("gained", F.lit(0.0))).alias("score")), "reply-steps"))
        below = steps[-1].filter("up is not null").count()

    inner = steps[0].select(F.col("up").alias("node")).filter("node is not null").distinct()
    leaves = steps[-1].filter("up is null").join(inner, "node", "left_anti")
    best = leaves.groupBy("node.tree").agg(F.min(F.struct(
        (-F.col("score")).alias("s"), F.col("node.message").alias("message"), F.col("node"))).alias("best"))
    path = best.select("best.node")
    for step in reversed(steps[:-1]):  # ancestors 2^k above what is known so far
        path = stored(path.union(path.join(step, "node").filter("up is not null").select("up")), "reply-paths")
    return path.distinct().join(steps[-1].select("node", "depth"), "node")


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per tree: conv_id, formatted and loss_spans (start from 0, and
    length, in characters of the formatted text)."""
    piece = F.concat(F.lit(START), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(LINE_BREAK)),
                     F.lit("\n"))
    order = Window.partitionBy("tree").orderBy("depth")
    rows = (
        messages.withColumn("node", _key("message")).join(best_paths(messages), "node")
        .select("conv_id", "role", F.col("node.tree").alias("tree"), "depth",
                piece.alias("head"), escaped(F.col("text")).alias("body"))
        .withColumn("size", (F.length("head") + F.length("body") + len(END) + 1).cast("bigint"))
        .withColumn("begin", F.sum("size").over(order) - F.col("size") + F.length("head"))
    )
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct(
        F.col("begin").alias("start"), F.length("body").cast("bigint").alias("length")))
    turn = F.struct("depth", F.concat("head", "body", F.lit(END + "\n")).alias("text"), span.alias("span"))
    return rows.groupBy("tree").agg(
        F.first("conv_id").alias("conv_id"), F.sort_array(F.collect_list(turn)).alias("turns"),
    ).select("conv_id", F.array_join("turns.text", "").alias("formatted"),
             F.array_compact("turns.span").alias("loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Figures and digests of turns and learned text, read from the output."""
    turns = F.slice(F.split("formatted", r"<\|im_start\|>", -1), F.lit(2), F.lit(2**31 - 1))
    role = lambda t: unescaped(F.replace(F.substring_index(t, "\n", 1), F.lit(LINE_BREAK), F.lit("\n")))
    text = lambda t: unescaped(F.substring_index(
        F.substring(t, F.locate("\n", t) + 1, F.length(t)), END, 1))
    said = F.array_join(F.transform("turns", lambda t: F.concat(role(t), F.lit("\n"), text(t), F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss_spans", lambda s: unescaped(F.substring(
        F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    return (
        formatted.withColumn("turns", turns).withColumn("learned", learned)
        .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                F.sha2(said, 256).alias("turns_sha256"),
                F.length("learned").cast("bigint").alias("loss_chars"),
                F.sha2("learned", 256).alias("loss_sha256"),
                F.length("formatted").cast("bigint").alias("formatted_chars"))
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format linear conversations and describe each by what its output holds."""
    return read_back(format_conversations(replies(conversations)))
