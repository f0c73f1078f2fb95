"""Views along each patient's visits: crises, diabetes onset, retests and grade changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscreen.functions.grades import pressure_severity, pressure_status
from cohortscreen.functions.screening import is_crisis, is_diabetes_positive
from cohortscreen.operators.sequences import with_previous
from cohortscreen.operators.validation import checked


def crisis_readings(records: DataFrame) -> DataFrame:
    """Records graded Hypertensive Crisis, with their pressure values, for follow-up."""
    df = checked(records, cholesterol=False, glucose=False)
    return df.where(is_crisis(F.col("systolic"), F.col("diastolic"))).select(
        "id", "patientId", "timestamp", "systolic", "diastolic"
    )


def confirmed_diabetes_onset(records: DataFrame) -> DataFrame:
    """First positive glucose result and the confirming second one of each patient.

    The first two positives come from a top-2 window, which Spark limits per partition
    before the shuffle; the count of positives is a separate partial aggregation. Both
    outputs are partitioned by patient, so their join adds no exchange.
    """
    positives = records.where(is_diabetes_positive(F.col("glucoseLvl"))).select("patientId", "timestamp", "id")
    w = Window.partitionBy("patientId").orderBy("timestamp", "id")
    first_two = (
        positives.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") <= 2)
        .groupBy("patientId")
        .agg(
            F.max(F.when(F.col("_n") == 1, F.col("timestamp"))).alias("first_positive_at"),
            F.max(F.when(F.col("_n") == 2, F.col("timestamp"))).alias("confirmed_at"),
        )
    )
    counts = positives.groupBy("patientId").agg(F.count(F.lit(1)).alias("positives")).where(F.col("positives") >= 2)
    return counts.join(first_two, "patientId").select("patientId", "first_positive_at", "confirmed_at", "positives")


def diabetes_retest_needed(records: DataFrame) -> DataFrame:
    """Patients with exactly one positive glucose result, in one partial aggregation."""
    pos = is_diabetes_positive(F.col("glucoseLvl"))
    per_patient = records.groupBy("patientId").agg(
        F.count_if(pos).alias("_positives"),
        F.max(F.when(pos, F.col("id"))).alias("positive_id"),
        F.max(F.when(pos, F.col("timestamp"))).alias("positive_at"),
        F.max("timestamp").alias("last_visit_at"),
    )
    return per_patient.where(F.col("_positives") == 1).select("patientId", "positive_id", "positive_at", "last_visit_at")


def pressure_grades(records: DataFrame) -> DataFrame:
    df = checked(records, cholesterol=False, glucose=False)
    return df.select("id", "patientId", "timestamp", pressure_status(F.col("systolic"), F.col("diastolic")).alias("status"))


def pressure_grade_changes(records: DataFrame) -> DataFrame:
    """Each record with the pressure grade of the patient's previous record.

    No task sorts a whole large history (see :func:`cohortscreen.operators.sequences.with_previous`).
    """
    graded = with_previous(pressure_grades(records), "patientId", ["timestamp", "id"], "status", "previous_status")
    return graded.where(F.col("previous_status").isNotNull()).select(
        "id", "patientId", "timestamp", "previous_status", "status"
    )


def worsening_patients(records: DataFrame) -> DataFrame:
    """Patients whose newest pressure grade is more severe than the one before it.

    Only the two newest records per patient matter, so a top-2 window (limited per
    partition before the shuffle) replaces a scan of the whole history.
    """
    w = Window.partitionBy("patientId").orderBy(F.col("timestamp").desc(), F.col("id").desc())
    last_two = pressure_grades(records).withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= 2)
    per_patient = last_two.groupBy("patientId").agg(
        F.max(F.when(F.col("_n") == 1, F.col("status"))).alias("latest_status"),
        F.max(F.when(F.col("_n") == 2, F.col("status"))).alias("previous_status"),
        F.max(F.when(F.col("_n") == 1, F.col("id"))).alias("latest_id"),
    )
    worse = pressure_severity(F.col("latest_status")) > pressure_severity(F.col("previous_status"))
    return per_patient.where(F.col("previous_status").isNotNull() & worse).select(
        "patientId", "previous_status", "latest_status", "latest_id"
    )


def pressure_grade_transitions(records: DataFrame) -> DataFrame:
    """How often patients move from one pressure grade to another between consecutive visits."""
    return (
        pressure_grade_changes(records)
        .groupBy("previous_status", "status")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )
