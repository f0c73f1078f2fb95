"""Jobs over the ``record_arrivals`` feed, in batch and as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscreen.operators import arrivals, grading
from cohortscreen.session import new_work_path
from cohortscreen.schemas import RESULT_SCHEMA
from cohortscreen.sources import tables
from cohortscreen.streaming import alerts
from cohortscreen.streaming import arrivals as stream


def _arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return tables.record_arrivals(spark, folder)


def current_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of each record; invalid messages are written to a quarantine table with their reason."""
    feed = _arrivals(spark, folder)
    arrivals.arrival_quarantine(feed).write.parquet(new_work_path(spark, "arrival-quarantine"))
    return arrivals.current_arrivals(feed)


def arrival_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals.arrival_quarantine(_arrivals(spark, folder))


def merge_arrivals_into_results(spark: SparkSession, folder: str) -> DataFrame:
    """Store the results of health_records, then upsert the current arrivals into them.

    The stored table is Parquet with the results schema. The merge writes a new version
    next to it, since a folder cannot be overwritten while it is being read; merging the
    same arrivals into that version again gives the same table.
    """
    stored = new_work_path(spark, "results-table")
    records = tables.health_records(spark, folder)
    grading.patient_results(records).write.parquet(stored)
    merged = new_work_path(spark, "results-table")
    current = arrivals.current_arrivals(_arrivals(spark, folder))
    arrivals.merge_into_results(spark.read.schema(RESULT_SCHEMA).parquet(stored), current).write.parquet(merged)
    return spark.read.schema(RESULT_SCHEMA).parquet(merged)


def arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals.arrival_lateness(_arrivals(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals.late_arrivals(_arrivals(spark, folder))


def _streamed(spark: SparkSession, folder: str, state: str | None) -> str:
    """Read the whole arrivals table as a stream; returns the state folder.

    Without a ``state`` folder the stream starts afresh. With one that an earlier call was given,
    it resumes there and reads only new files. The pattern in the path makes the table a set of
    files to watch, whether it is one file or a folder of them.
    """
    state = state or new_work_path(spark, "arrivals-stream")
    stream.run_to_end(spark, f"{folder}/record_arrivals.parque[t]", state)
    return state


def stream_screen_arrivals(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Read the feed as a stream; one current graded result per record id."""
    return stream.screened_arrivals(spark, _streamed(spark, folder, state))


def stream_population_summary(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return stream.arrivals_population_summary(spark, _streamed(spark, folder, state))


def stream_daily_crisis_counts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return stream.daily_crisis_counts(spark, _streamed(spark, folder, state))


def stream_confirmed_diabetes(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return stream.arrivals_confirmed_diabetes(spark, _streamed(spark, folder, state))


def stream_latest_per_patient(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return stream.arrivals_latest_per_patient(spark, _streamed(spark, folder, state))


def stream_crisis_alerts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Read the feed as a stream; one alert per crisis, with the patient's visit before it."""
    state = state or new_work_path(spark, "crisis-alerts")
    messages = stream.arrivals_stream(spark, f"{folder}/record_arrivals.parque[t]")
    alerts.raise_crisis_alerts(messages, tables.health_records(spark, folder), state)
    return alerts.crisis_alerts(spark, state)
