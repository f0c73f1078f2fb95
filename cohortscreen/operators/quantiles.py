"""Exact lower quantiles of integer values per group, without gathering a group.

A percentile aggregate keeps every distinct value of a group in one buffer, and a rank
window sorts a whole group in one task; both break when one group holds a large share of
the rows. Here the rank is found in two aggregation passes that combine on the map side:

1. count values per ``(group, value >> shift)`` bucket, and find by a running sum over the
   buckets the one that holds the wanted rank;
2. count the distinct values of only that bucket and find the value by a running sum.

A group then never has more than ``range >> shift`` bucket rows, nor more than
``2**shift`` value rows, in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lower_quantile(df: DataFrame, group_cols: list[str], value: Column, q: float, shift: int = 16) -> DataFrame:
    """Per group, the smallest v such that at least ``q`` of the non-null values are <= v.

    Returns ``group_cols`` and ``value``; groups without values are absent.
    """
    vals = df.where(value.isNotNull()).select(*group_cols, value.cast("long").alias("_v"))
    vals = vals.withColumn("_b", F.shiftright(F.col("_v"), shift))
    buckets = vals.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group_cols)
    buckets = (
        buckets.withColumn("_cum", F.sum("_n").over(running))
        .withColumn("_total", F.sum("_n").over(whole))
        .withColumn("_rank", F.ceil(F.col("_total") * F.lit(q)).cast("long"))
        .withColumn("_rank", F.greatest(F.col("_rank"), F.lit(1)))
    )
    target = buckets.where((F.col("_cum") >= F.col("_rank")) & (F.col("_cum") - F.col("_n") < F.col("_rank"))).select(
        *group_cols, "_b", (F.col("_cum") - F.col("_n")).alias("_before"), "_rank"
    )
    in_bucket = vals.join(target, [*group_cols, "_b"], "inner")
    fine = in_bucket.groupBy(*group_cols, "_v", "_before", "_rank").agg(F.count(F.lit(1)).alias("_n"))
    running_v = Window.partitionBy(*group_cols).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fine = fine.withColumn("_cum", F.col("_before") + F.sum("_n").over(running_v))
    return fine.where(F.col("_cum") >= F.col("_rank")).groupBy(*group_cols).agg(F.min("_v").alias("value"))
