"""Intermediate tables and running totals shared by the corpus operators."""

from __future__ import annotations

import ctypes
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from inspect import isgeneratorfunction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscreen.session import new_work_path, remove_own_folder

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"

_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


@contextmanager
def noting(paths: list[str]) -> Iterator[None]:
    """Note in ``paths`` where ``staged`` writes meanwhile."""
    token = _noted.set(paths)
    try:
        yield
    finally:
        _noted.reset(token)


def remove_noted(spark: SparkSession, paths: list[str]) -> None:
    """Remove noted tables, once all results that read them are written, and empty the list."""
    while paths:
        remove_own_folder(spark, paths.pop())


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later passes then neither repeat the work nor depend on the executors that did it.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    if _noted.get() is not None:
        _noted.get().append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def frees_memory(function: Callable) -> Callable:
    """For functions that Spark calls with a task's rows: hand free memory back to the system at the end.

    Spark keeps its Python workers for later tasks, and the C library keeps what large arrays leave
    free in each of them, on top of what the tasks of other workers and the JVM need.
    """

    def trim() -> None:
        free = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
        if free:
            free(0)

    @wraps(function)
    def all_at_once(rows):
        try:
            return function(rows)
        finally:
            trim()

    @wraps(function)
    def bit_by_bit(rows):
        yield from function(rows)
        trim()

    return bit_by_bit if isgeneratorfunction(function) else all_at_once


def source_key(column: str = "source") -> Column:
    """A never-null text that orders like the source name, with a missing source last."""
    return F.coalesce(F.concat(F.lit("0"), F.col(column)), F.lit("1"))


def running_total(
    rows: DataFrame, by: list[str], key: str, value: Column, name: str, rows_per_block: int = 100_000
) -> DataFrame:
    """Add ``name``: the total of ``value`` over the rows before this one in its ``by`` group.

    Each group is ordered by a hash of ``key`` that cuts it into blocks of about
    ``rows_per_block`` rows, so no task sorts more than a block, however large a group is.
    ``rows`` is read three times: pass a staged table or a cheap projection of one. The ``by``
    columns must not be null.
    """
    blocks = max(1, math.ceil(rows.count() / rows_per_block))
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(blocks))).withColumn("_value", value)
    groups = [*by, "_block"]
    before = Window.partitionBy(*groups).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*groups).agg(F.sum("_value").alias("_start"))
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_start", F.coalesce(F.sum("_start").over(earlier), F.lit(0)))
    within = rows.withColumn("_within", F.coalesce(F.sum("_value").over(before), F.lit(0)))
    return (
        within.join(starts, groups)
        .withColumn(name, F.col("_start") + F.col("_within"))
        .drop("_block", "_value", "_start", "_within")
    )
