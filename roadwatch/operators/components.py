"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.sinks.work import materialize


def _least_neighbours(links: DataFrame) -> DataFrame:
    """The least neighbour of every node.

    Written out so that joins against it shuffle both sides plainly, which lets
    Spark split the links of a hub that many nodes share.
    """
    return materialize(links.groupBy("node").agg(F.min("other").alias("least")), "least")


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node around it."""
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    joined = both.join(_least_neighbours(both), "node").where(F.col("other") > F.col("node"))
    return joined.select(F.col("other").alias("node"), F.least("least", "node").alias("other"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    down = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    least = _least_neighbours(down)
    moved = down.join(least, "node").where(F.col("other") > F.col("least"))
    return moved.select(F.col("other").alias("node"), F.col("least").alias("other")).union(
        least.select("node", F.col("least").alias("other"))
    )


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that every linked node can reach.

    ``links`` has two columns of one orderable type, in any direction, repeats
    and self-links allowed. Returns ``node, root`` for each node that some link
    joins to another, its root excepted. Two star contractions a round bring
    every node next to its root in a number of rounds that grows with the
    logarithm of the graph; each round is written to the shared folder.
    """
    links = links.toDF("node", "other").where("node <> other").distinct()
    state = None
    while True:
        links = materialize(links, "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == state or not now[0]:
            return links.withColumnRenamed("other", "root")
        state = now
        links = _small_star(_large_star(links)).distinct()
