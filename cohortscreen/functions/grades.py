"""Grading expressions generated from the bands in :mod:`cohortscreen.rules`.

Each grader computes the position of the matching band with a small ``CASE WHEN`` chain
on integers and picks the finding from a constant array, which keeps the generated code
small and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortscreen import rules
from cohortscreen.functions.screening import BAND_FINDINGS, band_indexes
from cohortscreen.rules import Finding


def finding_literal(finding: Finding) -> Column:
    return F.struct(
        F.lit(finding.name).alias("name"),
        F.lit(finding.status).alias("status"),
        F.lit(finding.interpretation).alias("interpretation"),
    )


def findings_literal(findings) -> Column:
    return F.array(*[finding_literal(f) for f in findings])


def finding_of_band(measure: str, index: Column) -> Column:
    """The finding of band ``index`` of ``measure``: one constant array, one element lookup."""
    return F.element_at(findings_literal(BAND_FINDINGS[measure]), index + F.lit(1))


def grade_pressure(systolic_col: Column, diastolic_col: Column) -> Column:
    """The worse of systolic and diastolic decides; the most severe band is tried first."""
    return finding_of_band("blood_pressure", band_indexes(systolic_col, diastolic_col)["blood_pressure"])


def _lipid(cholesterol: Column, measure: str) -> Column:
    return finding_of_band(measure, band_indexes(cholesterol=cholesterol)[measure])


def grade_total_cholesterol(cholesterol: Column) -> Column:
    return _lipid(cholesterol, "total_cholesterol")


def grade_ldl(cholesterol: Column) -> Column:
    return _lipid(cholesterol, "ldl_cholesterol")


def grade_hdl(cholesterol: Column) -> Column:
    return _lipid(cholesterol, "hdl_cholesterol")


def grade_triglycerides(cholesterol: Column) -> Column:
    return _lipid(cholesterol, "triglycerides")


def grade_glucose(glucose: Column) -> Column:
    return finding_of_band("diabetes", band_indexes(glucose=glucose)["diabetes"])


def lipid_findings(cholesterol: Column) -> list[Column]:
    return [
        grade_total_cholesterol(cholesterol),
        grade_ldl(cholesterol),
        grade_hdl(cholesterol),
        grade_triglycerides(cholesterol),
    ]


def all_findings(systolic_col: Column, diastolic_col: Column, cholesterol: Column, glucose: Column) -> Column:
    """The six findings of one record, in result order."""
    return F.array(
        grade_pressure(systolic_col, diastolic_col),
        *lipid_findings(cholesterol),
        grade_glucose(glucose),
    )


def pressure_status(systolic_col: Column, diastolic_col: Column) -> Column:
    return grade_pressure(systolic_col, diastolic_col)["status"]


def pressure_severity(status: Column) -> Column:
    """1 for Normal up to 5 for Hypertensive Crisis."""
    expr = None
    for name, level in rules.PRESSURE_SEVERITY.items():
        expr = F.when(status == name, F.lit(level)) if expr is None else expr.when(status == name, F.lit(level))
    return expr
