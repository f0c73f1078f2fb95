"""Parquet tables of the screening service, one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscreen.schemas import ARRIVAL_COLUMNS, LINE_SCHEMA, RECORD_COLUMNS, RESULT_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def health_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "health_records").select(*RECORD_COLUMNS)


def record_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "record_lines").select(*[f.name for f in LINE_SCHEMA.fields])


def record_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "record_arrivals").select(*ARRIVAL_COLUMNS)


def saved_results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_results").select(*RESULT_COLUMNS)
