"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in links (a, b): the smallest id that links lead to.

    Two kinds of steps alternate until nothing changes: each node's larger,
    then its smaller neighbours are tied to the smallest around it. Each needs
    only minima by node, so a node with very many links stays spread out.
    """
    ties = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "ties")
    before = None
    while True:
        state = ties.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return ties.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                ties.select("b", "b").distinct())
        before = state
        both = ties.union(ties.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(low, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        ties = stored(small.union(low).distinct(), "ties")
