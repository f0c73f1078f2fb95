"""The previous row of each row in a per-key order, without sorting a hot key in one task.

A plain ``lag`` window puts every row of a key into one task. Here the rows are dealt into ranges
of about equal row counts by key and order, so a key with very many rows spans several ranges,
however its rows bunch together. The window runs per key and range, and the first row of each
range takes the last value of the same key's range before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscreen.session import new_work_path


def with_previous(df: DataFrame, key: str, order_cols: list[str], value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the previous row of the same key in ``order_cols`` order.

    Rows that tie on all of ``order_cols`` keep an arbitrary order among themselves. The ranges come
    from a sample, so the rows are written once with their range, and every later pass sees the same.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(key, *order_cols).withColumn("_range", F.spark_partition_id())
    path = new_work_path(spark, "ordered-ranges")
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)

    within = Window.partitionBy(key, "_range").orderBy(*order_cols)
    ordered = ranged.withColumn(out_col, F.lag(value_col).over(within)).withColumn("_row", F.row_number().over(within))

    # At most one row for each range: only the first key of a range can have begun in an earlier one.
    ends = ranged.groupBy(F.col(key).alias("_key"), F.col("_range").alias("_at")).agg(
        F.max_by(value_col, F.struct(*order_cols)).alias("_last")
    )
    before = F.lag("_last").over(Window.partitionBy("_key").orderBy("_at"))
    carried = ends.withColumn("_carried", before).where(F.col("_carried").isNotNull()).drop("_last")

    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_range") == F.col("_at")) & (F.col("_row") == 1)
    joined = ordered.join(carried, same, "left")
    return joined.withColumn(out_col, F.coalesce(out_col, "_carried")).select(*df.columns, out_col)


def with_latest_before(events: DataFrame, history: DataFrame, key: str, time: str, tie: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the last ``history`` row of the same key whose ``time`` is smaller, as a struct.

    Of history rows with the same time, that with the greatest ``tie`` counts. Null where there is none.
    Both tables are sorted together into ranges of about equal row counts, so a key with very many rows
    in either spans several ranges, and no event is paired with more than one history row.
    """
    spark = events.sparkSession
    past = history.select(
        key, time, F.struct(*history.columns).alias("_past"), F.col(tie).alias("_tie"), F.lit(1).alias("_kind")
    )
    rows = events.withColumn("_kind", F.lit(0)).unionByName(past, allowMissingColumns=True)
    order = [time, "_kind", "_tie"]  # an event comes before history rows of its own time
    ranged = rows.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id())
    path = new_work_path(spark, "ordered-ranges")
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)

    within = Window.partitionBy(key, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = ranged.withColumn("_found", F.last("_past", ignorenulls=True).over(within)).where("_kind = 0")

    # At most one row for each key and range.
    ends = ranged.groupBy(F.col(key).alias("_key"), F.col("_range").alias("_at")).agg(
        F.max_by("_past", F.when(F.col("_kind") == 1, F.struct(time, "_tie"))).alias("_last")
    )
    earlier = Window.partitionBy("_key").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier)).where("_carried is not null")
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_range") == F.col("_at")) & F.col("_found").isNull()
    joined = found.join(carried.drop("_last"), same, "left")
    return joined.withColumn(out_col, F.coalesce("_found", "_carried")).select(*events.columns, out_col)
