"""Connected groups of an undirected graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.storage import written


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return written(links.groupBy("a").agg(F.min("b").alias("low")), "lowest")


def connected_groups(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two columns ``a`` and ``b`` of one orderable type. Every
    round hangs all larger neighbours of a node, then all its smaller ones, on
    the smallest node among them; the number of rounds grows with the
    logarithm of the longest chain. Nulls, links of a node to itself and
    repeated links change nothing. Returns ``node, root`` without the roots
    themselves; raises ``RuntimeError`` if ``max_rounds`` don't suffice.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = written(links.where("a > b").distinct(), "links")
    before = None
    for _ in range(max_rounds):
        both = links.union(links.select("b", "a"))
        low = _smallest_neighbour(both).withColumn("low", F.least("a", "low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = written(larger.distinct(), "links")
        low = _smallest_neighbour(larger)
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
        links = written(smaller.union(low.select("a", "low")).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
    raise RuntimeError(f"links still change after {max_rounds} rounds")
