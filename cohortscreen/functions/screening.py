"""Screening predicates evaluated directly on record measurements.

Grading a record and testing its list of findings gives the same answer as testing which
band each measurement falls in, which is much cheaper than building the findings. The
band tests below are generated from the same rule tables, so the two stay in step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortscreen import rules


def _index_chain(conditions) -> Column:
    expr = None
    for i, condition in enumerate(conditions):
        expr = F.when(condition, F.lit(i)) if expr is None else expr.when(condition, F.lit(i))
    return expr.otherwise(F.lit(len(conditions)))


def band_indexes(
    systolic: Column | None = None,
    diastolic: Column | None = None,
    cholesterol: Column | None = None,
    glucose: Column | None = None,
    *,
    pressure_bands=rules.PRESSURE_BANDS,
    hdl_bands=rules.HDL_BANDS,
) -> dict[str, Column]:
    """Position of the matching band of each measure given, keyed by finding name.

    The limits in ``pressure_bands`` and ``hdl_bands`` may be columns, for limits that differ by row.
    """
    ix: dict[str, Column] = {}
    if systolic is not None and diastolic is not None:
        ix["blood_pressure"] = _index_chain(
            [(systolic >= s) | (diastolic >= d) for s, d, _ in pressure_bands if s is not None]
        )
    if cholesterol is not None:
        ix["total_cholesterol"] = _index_chain(
            [cholesterol["total"] <= b for b, _ in rules.TOTAL_CHOLESTEROL_BANDS if b is not None]
        )
        ix["ldl_cholesterol"] = _index_chain([cholesterol["ldl"] <= b for b, _ in rules.LDL_BANDS if b is not None])
        ix["hdl_cholesterol"] = _index_chain([cholesterol["hdl"] >= b for b, _ in hdl_bands if b is not None])
        ix["triglycerides"] = _index_chain(
            [cholesterol["triglycerides"] <= b for b, _ in rules.TRIGLYCERIDE_BANDS if b is not None]
        )
    if glucose is not None:
        ix["diabetes"] = _index_chain([glucose <= b for b, _ in rules.GLUCOSE_BANDS if b is not None])
    return ix


BAND_FINDINGS = {
    "blood_pressure": [f for *_, f in rules.PRESSURE_BANDS],
    "total_cholesterol": [f for _, f in rules.TOTAL_CHOLESTEROL_BANDS],
    "ldl_cholesterol": [f for _, f in rules.LDL_BANDS],
    "hdl_cholesterol": [f for _, f in rules.HDL_BANDS],
    "triglycerides": [f for _, f in rules.TRIGLYCERIDE_BANDS],
    "diabetes": [f for _, f in rules.GLUCOSE_BANDS],
}


def record_meets(indexes: dict[str, Column], predicate) -> Column:
    """The predicate of :mod:`cohortscreen.rules` tested on band positions."""
    groups = []
    for group in predicate:
        by_name: dict[str, list[int]] = {}
        for finding in group:
            by_name.setdefault(finding.name, []).append(BAND_FINDINGS[finding.name].index(finding))
        groups.append(reduce(lambda a, b: a | b, [indexes[n].isin(ix) for n, ix in by_name.items()]))
    return reduce(lambda a, b: a & b, groups)


def is_crisis(systolic: Column, diastolic: Column) -> Column:
    """Pressure graded Hypertensive Crisis."""
    return record_meets(band_indexes(systolic, diastolic), ((rules.BP_CRISIS,),))


def is_high_pressure(systolic: Column, diastolic: Column) -> Column:
    return record_meets(band_indexes(systolic, diastolic), rules.HIGH_BLOOD_PRESSURE)


def is_diabetes_positive(glucose: Column) -> Column:
    return record_meets(band_indexes(glucose=glucose), rules.DIABETES_POSITIVE)


def screening_flags(systolic: Column, diastolic: Column, cholesterol: Column, glucose: Column) -> dict[str, Column]:
    """The four record-level screening outcomes as boolean columns."""
    ix = band_indexes(systolic, diastolic, cholesterol, glucose)
    return {
        "high_blood_pressure": record_meets(ix, rules.HIGH_BLOOD_PRESSURE),
        "high_cholesterol": record_meets(ix, rules.HIGH_CHOLESTEROL),
        "healthy": record_meets(ix, rules.HEALTHY),
        "diabetes_positive": record_meets(ix, rules.DIABETES_POSITIVE),
    }
