"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscreen.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's smallest node, for all nodes in ``a`` and ``b``.

    Links are turned towards smaller neighbours, those of larger nodes and of smaller ones by turns,
    until every component is a star around its smallest node. Neighbours are never gathered: each
    step is a minimum per node and a join.
    """
    ordered = lambda df: df.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
    state = staged(ordered(links), "components")
    mark = None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = staged(ordered(large), "components")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        state = staged(ordered(small.unionByName(least.select("a", F.col("m").alias("b")))), "components")
    roots = state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
