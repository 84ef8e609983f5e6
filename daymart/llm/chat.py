"""Conversations for training, made from reply trees with built-in Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymart.sinks.staging import materialize

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Text in which no control string can occur: every ``<|``, also with backslashes
    between, gets one backslash more. `unescape` takes it away again."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every path from a leaf of a reply tree up to its root.

    ``messages`` has ``tree``, ``node`` and ``parent``, each node once. Returns ``tree``,
    ``leaf``, ``node`` and ``up``, the node's distance from the leaf. Every join doubles the
    length of the paths, so long threads take few joins. A message whose parent is missing
    starts a tree of its own; a path that runs in a circle has no root and is left out.
    """
    nodes = messages.select("tree", "node")
    jumps = messages.select("tree", "node", F.col("parent").alias("over")).join(
        nodes.withColumnRenamed("node", "over"), ["tree", "over"], "left_semi"
    )
    jumps = materialize(jumps.select("tree", "node", "over"))
    leaves = nodes.join(jumps.select("tree", F.col("over").alias("node")), ["tree", "node"], "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up"))
    length, longest = 1, None
    while not jumps.isEmpty():
        longest = longest or messages.groupBy("tree").count().agg(F.max("count")).first()[0]
        if length > longest:
            endless = paths.join(jumps, ["tree", "node"], "left_semi").select("tree", "leaf").distinct()
            return paths.join(endless, ["tree", "leaf"], "left_anti")
        further = paths.join(jumps, ["tree", "node"]).select("tree", "leaf", F.col("over").alias("node"), F.col("up") + length)
        paths = materialize(paths.union(further))
        onward = jumps.select("tree", F.col("node").alias("over"), F.col("over").alias("next"))
        jumps = materialize(jumps.join(onward, ["tree", "over"]).select("tree", "node", F.col("next").alias("over")))
        length *= 2
    return paths


def format_reply_trees(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Format the branches of reply trees as conversations.

    ``messages`` has ``tree``, ``node``, ``parent``, ``role``, ``text`` and ``score``; other
    columns are ignored. Branches are ranked within their tree by their messages' mean score
    (null counts as 0), equal ones by leaf; ``best`` keeps so many of each tree, None all.

    Returns ``tree``, ``leaf``, ``rank``, ``formatted`` and ``segments``: the pieces that
    ``formatted`` consists of, in order, with ``loss`` true for the assistant texts a model
    should learn to write. Null roles and texts are empty. Rows without tree or node are left
    out; of rows with the same tree and node one stays, the smallest by its other values.
    """
    messages = (
        messages.where("tree is not null and node is not null")
        .groupBy("tree", "node")
        .agg(F.min(F.struct("parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))).alias("m"))
        .select("tree", "node", "m.*")
    )
    messages = materialize(messages)
    paths = reply_paths(messages.select("tree", "node", "parent"))
    scores = paths.join(messages.select("tree", "node", "score"), ["tree", "node"]).groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    ranked = scores.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")))
    if best is not None:
        ranked = ranked.where(F.col("rank") <= best)

    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(START), F.url_encode(turn["role"]), F.lit("\n"))
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(piece(head, F.lit(False)), piece(escape(turn["text"]), turn["role"] == "assistant"), piece(F.lit(END + "\n"), F.lit(False)))

    turns = F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("at"), "role", "text")))
    return (
        paths.join(ranked.select("tree", "leaf", "rank"), ["tree", "leaf"])
        .join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
        .groupBy("tree", "leaf", "rank")
        .agg(turns.alias("turns"))
        .withColumn("segments", F.flatten(F.transform("turns", pieces)))
        .select("tree", "leaf", "rank", F.array_join("segments.text", "").alias("formatted"), "segments")
    )


def read_turns(formatted: Column) -> Column:
    """The roles and texts of a formatted conversation, as an array of structs."""
    parts = F.split(formatted, END.replace("|", r"\|") + "\n")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.char_length(role) + 2, F.char_length(part))
        return F.struct(F.url_decode(F.substring(role, F.lit(len(START) + 1), F.char_length(role))).alias("role"), unescape(body).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def threads(turns: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as reply trees without
    branches: each turn answers the one before. Equal turn numbers go by role, then text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(
        F.col("conv_id").alias("tree"), F.row_number().over(order).alias("node"), "role", "text", F.lit(None).cast("double").alias("score")
    ).withColumn("parent", F.col("node") - 1)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and report, read back from the formatted text, what each holds:
    turns, a digest of them, and length and digest of what is trained on."""
    made = format_reply_trees(threads(conversations))
    made = made.withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "loss", F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return made.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
