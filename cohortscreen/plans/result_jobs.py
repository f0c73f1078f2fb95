"""Jobs over the ``saved_results`` table of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscreen.operators import histories, population, quality
from cohortscreen.session import new_work_path
from cohortscreen.sources import results_io, tables


def _results(spark: SparkSession, folder: str) -> DataFrame:
    return tables.saved_results(spark, folder)


def high_blood_pressure(spark: SparkSession, folder: str) -> DataFrame:
    return population.high_blood_pressure(_results(spark, folder))


def high_cholesterol(spark: SparkSession, folder: str) -> DataFrame:
    return population.high_cholesterol(_results(spark, folder))


def healthy(spark: SparkSession, folder: str) -> DataFrame:
    return population.healthy(_results(spark, folder))


def diabetes_positive(spark: SparkSession, folder: str) -> DataFrame:
    return population.diabetes_positive(_results(spark, folder))


def patient_count(spark: SparkSession, folder: str) -> DataFrame:
    return population.patient_count(_results(spark, folder))


def confirmed_diabetes(spark: SparkSession, folder: str) -> DataFrame:
    return population.confirmed_diabetes(_results(spark, folder))


def diabetes_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return population.diabetes_ratio(_results(spark, folder))


def latest_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return population.latest_ratio(_results(spark, folder))


def high_blood_pressure_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return population.high_blood_pressure_ratio(_results(spark, folder))


def high_cholesterol_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return population.high_cholesterol_ratio(_results(spark, folder))


def healthy_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return population.healthy_ratio(_results(spark, folder))


def population_summary(spark: SparkSession, folder: str) -> DataFrame:
    return population.population_summary(_results(spark, folder))


def latest_result(spark: SparkSession, folder: str) -> DataFrame:
    return histories.latest_result(_results(spark, folder))


def validate_saved_results(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_saved_results(_results(spark, folder))


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """Save the results as JSON Lines in a new folder and read them back with the fixed schema."""
    out = new_work_path(spark, "saved-results")
    results_io.write_results(_results(spark, folder), out, inputs=[folder])
    return results_io.read_results(spark, out)
