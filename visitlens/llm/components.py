"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.common import durable


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (long columns a, b) to the smallest node that it reaches.

    Alternates two steps that hang neighbours under the smallest one they know (large star
    and small star). Each step is an aggregation and a join, and every round is written
    to the shared folder. Returns ``node`` and ``component`` for nodes that aren't the smallest of
    theirs. Loops, repeated links and an empty table are fine; links with a null end are ignored.
    """
    links = durable(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    state = _state(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(low, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = durable(moved.union(low.select("a", "low")).distinct())
        before, state = state, _state(links)
        if before == state:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(links: DataFrame) -> tuple:
    """What tells one set of links from another."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
