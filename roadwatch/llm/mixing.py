"""Mix sources of documents to target weights that change over the course of training.

Every source has a schedule: its weight at evenly spaced points of training,
linear in between. The integral of a schedule is the source's overall weight
and sets how many words it gives. The words of a source lie in a row, in an
order that only depends on the documents, and are taken from the start, round
after round, until the target is met. The point of training at which a source's
demand reaches a document is the document's position.

All of it is built-in SQL. A running sum over a source is put together from
``SLICES`` slices, so that a source with most of the rows goes to many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.scratch import free_name

#: Overall weights 5, 2 and 1: a heavy source fades out while a light one gains.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
WORD = r"[^\x20\x09-\x0D]+"
SLICES = 4096


def _mean(schedule: Sequence[float]) -> float:
    """The integral of a schedule over training, which lasts from 0 to 1."""
    return sum((a + b) / 2 for a, b in zip(schedule, schedule[1:])) / (len(schedule) - 1)


def _stretches(schedule: Sequence[float]) -> Column:
    """The linear stretches of a schedule, each with the share of the demand that lies before it."""
    length, before, out = 1 / (len(schedule) - 1), 0.0, []
    for i, (a, b) in enumerate(zip(schedule, schedule[1:])):
        values = {"begin": i * length, "before": before, "weight": a / _mean(schedule), "slope": (b - a) / length / _mean(schedule)}
        out.append(F.struct(*(F.lit(float(v)).alias(k) for k, v in values.items())))
        before += length * (a + b) / 2 / _mean(schedule)
    return F.array(*out)


def _when_demanded(stretches: Column, share: Column) -> Column:
    """The point of training at which a source has given ``share`` of its words."""
    reached = F.element_at(F.filter(stretches, lambda s: (s["before"] <= share) | (s["before"] == 0)), -1)

    def within(s: Column) -> Column:
        left = share - s["before"]
        root = F.sqrt(F.greatest(s["weight"] ** 2 + 2 * s["slope"] * left, F.lit(0.0)))
        return s["begin"] + F.when(left > 0, 2 * left / (s["weight"] + root)).otherwise(0.0)

    return F.least(F.element_at(F.transform(F.array(reached), within), 1), F.lit(1.0))


def source_targets(sizes: DataFrame, schedules: Sequence[Sequence[float]], total_share: float, most_rounds: float) -> DataFrame:
    """``source, source_size, target, stretches``: how many words every source is to give.

    ``sizes`` has one row per source. Sources in code-point order, null last,
    take the schedules in turn. Together they give ``total_share`` of all words,
    by weight; no source gives more than ``most_rounds`` times its size, and
    what it can't give is shared among the others by weight. Sources are few
    against documents, so one task orders them.
    """
    everything = Window.partitionBy()
    turn = (F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1) % len(schedules) + 1
    rows = sizes.withColumn("turn", turn).select(
        "source",
        "source_size",
        F.element_at(F.array(*(F.lit(float(_mean(s))) for s in schedules)), F.col("turn")).alias("weight"),
        F.element_at(F.array(*map(_stretches, schedules)), F.col("turn")).alias("stretches"),
        (F.col("source_size") * float(most_rounds)).alias("most"),
        (F.sum("source_size").over(everything) * float(total_share)).alias("wanted"),
    )
    # Sources that fill up first come first. The level of words per weight is
    # highest where the sources before are full and the rest are not.
    filling = everything.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.col("wanted") - full) / open_weight)
    target = F.least("most", F.col("weight") * F.max("level").over(everything))
    return rows.select("source", "source_size", target.alias("target"), "stretches")


def mix_sources(
    documents: DataFrame,
    schedules: Sequence[Sequence[float]] = SCHEDULES,
    total_share: float = 1.5,
    most_rounds: float = 2.0,
) -> DataFrame:
    """Order documents for training so that sources keep to their schedules.

    Returns the rows of ``documents`` (``doc_id, text, source`` and any other
    columns), sorted by position, each with

    * ``size``: words of the text, ``source_size``: words of its source,
      ``target``: words that its source is to give;
    * ``round``: 0 for the first time that the mix uses the document, 1 for the second and so on;
    * ``position``: the point of training, from 0 to 1, at which its turn comes;
    * ``words``: how many of its words this round takes, from the start of the
      text. Only a source's last document of all is cut, where the target is met;
    * ``taken``: words taken over all rounds.

    No document is lost: one that the mix leaves out has one row of round 0
    with no position and no words, after all others. So do null, empty and blank
    texts. A null source is a source of its own. Rows with equal ids stay apart.
    Columns of the input that have one of these names are replaced.
    """
    made = ("size", "source_size", "target", "round", "position", "words", "taken")
    documents = documents.drop(*made)
    known, name, part, order, start, rounds, info = (
        free_name(documents, n) for n in ("known", "name", "slice", "order", "start", "rounds", "info")
    )
    rows = documents.select(
        "*",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.col("source").isNotNull().alias(known),
        F.coalesce("source", F.lit("")).alias(name),
        F.xxhash64("doc_id", "text").alias(order),
    ).withColumn(part, F.pmod(order, F.lit(SLICES)))
    slices = rows.groupBy(known, name, part).agg(F.sum("size").alias("slice_size"))
    sizes = slices.groupBy(known, name).agg(F.sum("slice_size").alias("source_size"))
    sizes = sizes.select(F.when(F.col(known), F.col(name)).alias("source"), "source_size")
    targets = source_targets(sizes, schedules, total_share, most_rounds).select(
        F.col("source").isNotNull().alias(known),
        F.coalesce("source", F.lit("")).alias(name),
        F.struct("source_size", "target", "stretches").alias(info),
    )
    earlier = Window.partitionBy(known, name).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(known, name, part, F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("slice_start"))
    slices = slices.join(targets, [known, name])

    inside = Window.partitionBy(known, name, part).orderBy(order, "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(slices, [known, name, part]).withColumn(start, F.col("slice_start") + F.sum("size").over(inside) - F.col("size"))
    size, wanted = F.col(info)["source_size"], F.round(F.col(info)["target"]).cast("long")

    def use(number: Column) -> Column:
        begin = F.col(start) + number * size
        words = F.greatest(F.least("size", wanted - begin), F.lit(0).cast("long"))
        position = F.when(words > 0, _when_demanded(F.col(info)["stretches"], begin / wanted))
        return F.struct(number.cast("int").alias("round"), position.alias("position"), words.alias("words"))

    numbers = F.sequence(F.lit(0), F.lit(max(0, int(-(-most_rounds // 1)) - 1)))
    uses = F.filter(F.transform(numbers, use), lambda u: (u["round"] == 0) | (u["words"] > 0))
    taken = F.aggregate(F.col(rounds), F.lit(0).cast("long"), lambda total, u: total + u["words"])
    of_source = [F.col(info)[column].alias(column) for column in ("source_size", "target")]
    mixed = placed.withColumn(rounds, uses).select(*documents.columns, "size", *of_source, taken.alias("taken"), order, F.inline(rounds))
    return mixed.orderBy(F.asc_nulls_last("position"), order).select(*documents.columns, *made)
