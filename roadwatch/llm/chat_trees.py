"""Conversations from reply trees, as formatted training text.

Every path from a first message to one without a reply is a branch. Iterative
self-joins double the reach of each message's link to its ancestors, so the
number of joins grows with the logarithm of the longest branch. Branches are
ranked by the mean score of their messages, and each chosen one becomes one
text with the places of the assistant's words, which training learns from.

A turn is written as ``<s>role``, a line break, the text and ``</s>``. A
backslash follows every ``<`` and ``[`` of a text and doubles every backslash,
so no text can hold a control string, neither these nor ``[INST]`` and its
like, and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.scratch import materialize

BEGIN, END, LEARNT_ROLE = "<s>", "</s>", "assistant"


def escape(text: Column) -> Column:
    """Break up whatever could read as a control string."""
    return F.regexp_replace(text, r"([<\[\\])", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text``."""
    turns = F.split(formatted, END)
    turns = F.slice(turns, 1, F.size(turns) - 1)

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substr(turn, F.length(role) + 2)
        role = F.substr(role, F.lit(len(BEGIN) + 1))
        return F.struct(unescape(F.replace(role, F.lit("<n"), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, read)


def read_learnt(formatted: Column, learnt: Column) -> Column:
    """The texts at the places that training learns from."""
    return F.transform(learnt, lambda place: unescape(F.substr(formatted, place["start"] + 1, place["length"])))


def _jumps(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Links to ancestors 1, 2, 4 ... replies up, and each message's depth and sum of scores from the first message."""
    known = messages.select("tree_id", F.col("message_id").alias("up"))
    links = messages.select("tree_id", "message_id", F.col("parent_id").alias("up"), "score")
    rooted = links.join(known.distinct(), ["tree_id", "up"], "left_semi")
    roots = links.join(known.distinct(), ["tree_id", "up"], "left_anti").withColumn("up", F.lit(None).cast(links.schema["up"].dataType))
    state = roots.unionByName(rooted).select("tree_id", "message_id", "up", F.lit(1).cast("long").alias("depth"), F.col("score").alias("total"))
    state = materialize(state, "replies")
    jumps, settled, left = [], state.where("up is null"), state.where("up is not null")
    for _ in range(state.count().bit_length()):
        if left.isEmpty():
            break
        jumps.append(left.select("tree_id", "message_id", "up"))
        above = settled.union(left).select(
            "tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("total").alias("rest")
        )
        moved = left.join(above, ["tree_id", "up"]).select(
            "tree_id",
            "message_id",
            F.col("next").alias("up"),
            (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total") + F.col("rest")).alias("total"),
        )
        moved = materialize(moved, "replies")
        settled, left = settled.union(moved.where("up is null")), moved.where("up is not null")
    return jumps, settled.drop("up")


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` conversations of every reply tree.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``, no
    ``message_id`` null and each only once in a tree. Messages whose ``tree_id``
    is null are one tree, returned with a null ``tree_id``. A message whose
    parent is missing begins a conversation; messages whose parents form a circle
    are in none. Branches rank by mean score, null counting as zero, ties by
    ``message_id`` of the last message. Null roles and texts count as empty.

    Returns ``tree_id, rank, score, n_turns, formatted`` and ``learnt``, the
    ``start`` and ``length`` of each assistant text in ``formatted``.
    """
    # Joins match a null within a struct, but not a null by itself.
    messages = messages.select(
        F.struct("tree_id").alias("tree_id"), "message_id", "parent_id", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
    )
    jumps, placed = _jumps(messages)
    replied = messages.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    leaves = placed.join(replied, ["tree_id", "message_id"], "left_anti").withColumn("score", F.col("total") / F.col("depth"))
    best = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "message_id"))
    chosen = leaves.withColumn("rank", best).where(F.col("rank") <= branches)
    path = materialize(chosen.select("tree_id", "rank", "score", "message_id", "depth"), "branches")
    for back, jump in reversed(list(enumerate(jumps))):
        above = path.join(jump, ["tree_id", "message_id"]).select(
            "tree_id", "rank", "score", F.col("up").alias("message_id"), (F.col("depth") - 2**back).alias("depth")
        )
        path = materialize(path.union(above), "branches")

    head = F.concat(F.lit(BEGIN), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("<n")), F.lit("\n"))
    turns = path.join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
    turns = turns.withColumn("head", head).withColumn("body", escape(F.col("text")))
    size = F.length("head") + F.length("body") + len(END)
    before = F.sum(size).over(Window.partitionBy("tree_id", "rank").orderBy("depth")) - size + F.length("head")
    place = F.when(F.col("role") == LEARNT_ROLE, F.struct(before.cast("int").alias("start"), F.length("body").alias("length")))
    turn = F.struct("depth", F.concat("head", "body", F.lit(END)).alias("written"), place.alias("learnt"))
    whole = turns.select("tree_id", "rank", "score", turn.alias("turn")).groupBy("tree_id", "rank").agg(
        F.first("score").alias("score"), F.array_sort(F.collect_list("turn")).alias("turns")
    )
    return whole.select(
        F.col("tree_id.tree_id").alias("tree_id"),
        "rank",
        "score",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.written", "").alias("formatted"),
        F.array_compact("turns.learnt").alias("learnt"),
    )
