"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.tables import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b): ``node`` and ``component``, the smallest node it reaches.

    Every round moves each node to the one with the smallest hash among itself and its
    neighbours, and redraws the links between the nodes that are left.  Hashes are seeded anew
    each round, so that the nodes about halve in chains too, whatever the order of their ids.
    Each round is written; the moves are then followed from the last round back to the first.
    """
    links = materialize(links.filter("a != b").select("a", "b").distinct())
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        rank = lambda node: F.struct(F.xxhash64(F.lit(len(rounds)), node).alias("hash"), F.col(node).alias("to"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = materialize(both.groupBy("a").agg(F.min(rank("b")).alias("best")).select("a", F.least("best", rank("a"))["to"].alias("to")))
        rounds.append(moves)
        links = links.join(moves, "a").select(F.col("to").alias("x"), F.col("b").alias("a")).join(moves, "a")
        links = materialize(links.select(F.least("x", "to").alias("a"), F.greatest("x", "to").alias("b")).filter("a != b").distinct())
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    last = rounds[-1]
    for moves in reversed(rounds[:-1]):
        later = last.select(F.col("a").alias("to"), F.col("to").alias("end"))
        last = moves.join(later, "to", "left").select("a", F.coalesce("end", "to").alias("to"))
    last = materialize(last)
    return last.join(last.groupBy("to").agg(F.min("a").alias("component")), "to").select(F.col("a").alias("node"), "component")
