"""Population measures computed straight from records, overall and by group.

On valid records the screening predicates reduce to band tests on the measurements, so
these jobs never build finding lists. Each patient is reduced to one row in a single
aggregation (``max_by`` over ``(timestamp, id)`` for the newest record, ``count_if`` for
positive glucose results), which Spark combines on the map side; the breakdowns then
group that small per-patient table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscreen.functions.screening import screening_flags
from cohortscreen.operators.validation import checked


def patient_flags(records: DataFrame, attributes: tuple[str, ...] = ("region", "gender", "age")) -> DataFrame:
    """Per patient: the newest record's id, ``attributes`` and outcomes, and the positives.

    Only the attributes asked for are carried through the aggregation, so the scan reads
    no text column that the result does not use.
    """
    df = checked(records)
    flags = screening_flags(F.col("systolic"), F.col("diastolic"), F.col("cholesterol"), F.col("glucoseLvl"))
    latest = F.struct(
        F.col("id").alias("latest_id"),
        *attributes,
        flags["high_blood_pressure"].alias("high_blood_pressure"),
        flags["high_cholesterol"].alias("high_cholesterol"),
        flags["healthy"].alias("healthy"),
    )
    tested = df.select(
        "patientId",
        F.struct("timestamp", "id").alias("_order"),
        latest.alias("_latest"),
        flags["diabetes_positive"].alias("_positive"),
    )
    per_patient = tested.groupBy("patientId").agg(
        F.max_by("_latest", "_order").alias("latest"), F.count_if("_positive").alias("positives")
    )
    return per_patient.select(
        "patientId", "latest.*", "positives", (F.col("positives") >= 2).alias("confirmed_diabetes")
    )


def patient_screening_flags(records: DataFrame) -> DataFrame:
    return patient_flags(records, attributes=()).select(
        "patientId", "latest_id", "high_blood_pressure", "high_cholesterol", "healthy", "positives", "confirmed_diabetes"
    )


def _counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("patients"),
        F.count_if("high_blood_pressure").alias("high_blood_pressure"),
        F.count_if("high_cholesterol").alias("high_cholesterol"),
        F.count_if("confirmed_diabetes").alias("diabetes"),
        F.count_if("healthy").alias("healthy"),
    ]


def population_summary_by(records: DataFrame, attribute: str, key: Column, name: str) -> DataFrame:
    """Screening counts grouped by ``key``, an expression of one attribute of the newest record."""
    return patient_flags(records, attributes=(attribute,)).groupBy(key.alias(name)).agg(*_counts())


def population_summary_by_region(records: DataFrame) -> DataFrame:
    return population_summary_by(records, "region", F.col("region"), "region")


def population_summary_by_gender(records: DataFrame) -> DataFrame:
    return population_summary_by(records, "gender", F.col("gender"), "gender")


def population_summary_by_age_band(records: DataFrame) -> DataFrame:
    band = (F.floor(F.col("age") / F.lit(10)) * F.lit(10)).cast("long")
    return population_summary_by(records, "age", band, "age_band")


def condition_counts_rollup(records: DataFrame) -> DataFrame:
    """Counts by (region, gender), region subtotals (gender NULL) and a grand total."""
    return patient_flags(records, attributes=("region", "gender")).rollup("region", "gender").agg(*_counts())


def _as_of_cutoff(records: DataFrame, interval_days: int, as_of: int | None):
    if as_of is None:
        as_of = records.agg(F.max("timestamp")).first()[0]
    return F.lit(int(as_of) - interval_days * 86400 if as_of is not None else 0)


def _newest_visits(records: DataFrame, *attributes: str) -> DataFrame:
    newest = F.max_by(F.struct(F.col("id").alias("latest_id"), *attributes), F.struct("timestamp", "id"))
    return records.groupBy("patientId").agg(newest.alias("_n"), F.max("timestamp").alias("last_visit")).select(
        "patientId", "_n.*", "last_visit"
    )


def rescreening_due(records: DataFrame, interval_days: int = 365, as_of: int | None = None) -> DataFrame:
    """Patients whose newest visit is more than ``interval_days`` before ``as_of``.

    ``as_of`` is in seconds; by default the newest visit in the table, found by one scalar
    aggregate. One row per due patient: the newest record's id and region, and its time.
    """
    cutoff = _as_of_cutoff(records, interval_days, as_of)
    return _newest_visits(records, "region").where(F.col("last_visit") < cutoff)


def _due_counts(records: DataFrame, attributes: list[str], keys: list, interval_days: int, as_of: int | None) -> DataFrame:
    cutoff = _as_of_cutoff(records, interval_days, as_of)
    return _newest_visits(records, *attributes).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("patients"), F.count_if(F.col("last_visit") < cutoff).alias("due")
    )


def rescreening_due_by_region(records: DataFrame, interval_days: int = 365, as_of: int | None = None) -> DataFrame:
    """Per region of each patient's newest record: patients, and those due for re-screening."""
    return _due_counts(records, ["region"], ["region"], interval_days, as_of)


def rescreening_due_by_gender_and_age_band(
    records: DataFrame, interval_days: int = 365, as_of: int | None = None
) -> DataFrame:
    """Per gender and ten-year age band of each patient's newest record: patients, and those due."""
    band = (F.floor(F.col("age") / F.lit(10)) * F.lit(10)).cast("long").alias("age_band")
    return _due_counts(records, ["gender", "age"], ["gender", band], interval_days, as_of)
