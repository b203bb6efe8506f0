"""Helpers that several of the training-data operators use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlake.session import stored

# White space as the word-based operators see it: space and the ASCII controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge: the smallest node it can reach.

    ``edges`` has two long columns, in any direction; self-links and null ends are ignored.
    Alternates two steps until nothing changes: every node points its larger neighbours
    to the smallest node it knows, then its smaller ones. Each step is one partially
    aggregated minimum and one equi-join, so a node with very many links is spread.
    """
    one, two = (F.col(c) for c in edges.columns[:2])
    links = edges.where(one != two).select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = up.groupBy("a").agg(F.min("b").alias("low"))
        ends = up.join(least, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))))
        links = stored(ends.select("col.a", F.col("col.low").alias("b")).where("a != b").distinct(), "links")
