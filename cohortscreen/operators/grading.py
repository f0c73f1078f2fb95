"""Graders: each record becomes findings, with no shuffle.

A finding is ``struct<name, status, interpretation>``. The graders are projections and
generators over one scan, so a record is decoded once however many findings it yields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscreen.functions import grades
from cohortscreen.operators.validation import checked


def _single(records: DataFrame, finding, **checks) -> DataFrame:
    return checked(records, **checks).select(
        F.col("id").alias("recordId"), finding.alias("f")
    ).select("recordId", "f.name", "f.status", "f.interpretation")


def grade_blood_pressure(records: DataFrame) -> DataFrame:
    """Five grades; the worse of systolic and diastolic decides."""
    return _single(
        records,
        grades.grade_pressure(F.col("systolic"), F.col("diastolic")),
        cholesterol=False,
        glucose=False,
    )


def grade_total_cholesterol(records: DataFrame) -> DataFrame:
    return _single(records, grades.grade_total_cholesterol(F.col("cholesterol")), pressure=False, glucose=False)


def grade_ldl(records: DataFrame) -> DataFrame:
    return _single(records, grades.grade_ldl(F.col("cholesterol")), pressure=False, glucose=False)


def grade_hdl(records: DataFrame) -> DataFrame:
    return _single(records, grades.grade_hdl(F.col("cholesterol")), pressure=False, glucose=False)


def grade_triglycerides(records: DataFrame) -> DataFrame:
    return _single(records, grades.grade_triglycerides(F.col("cholesterol")), pressure=False, glucose=False)


def grade_glucose(records: DataFrame) -> DataFrame:
    return _single(records, grades.grade_glucose(F.col("glucoseLvl")), pressure=False, cholesterol=False)


def grade_lipid_panel(records: DataFrame) -> DataFrame:
    """Four findings per record: total, LDL, HDL and triglycerides."""
    return checked(records, pressure=False, glucose=False).select(
        F.col("id").alias("recordId"), F.inline(F.array(*grades.lipid_findings(F.col("cholesterol"))))
    )


def _six(df: DataFrame):
    return grades.all_findings(F.col("systolic"), F.col("diastolic"), F.col("cholesterol"), F.col("glucoseLvl"))


def all_findings(records: DataFrame) -> DataFrame:
    """Six findings per record, repeats kept: the union of the three graders in one scan."""
    df = checked(records)
    return df.select(F.col("id").alias("recordId"), F.inline(_six(df)))


def patient_results(records: DataFrame) -> DataFrame:
    """One result per record holding its own six findings in result order.

    A repeated record id does not merge findings across records; compare
    :func:`cohortscreen.operators.histories.attach_patient`, which does.
    """
    df = checked(records)
    return df.select(
        "patientId",
        F.col("id").alias("recordId"),
        "timestamp",
        _six(df).alias("healthResults"),
    )
