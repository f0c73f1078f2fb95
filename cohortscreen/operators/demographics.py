"""Grading with limits that depend on the patient's age and gender at the visit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscreen import rules
from cohortscreen.functions.grades import all_findings, finding_of_band
from cohortscreen.functions.screening import band_indexes
from cohortscreen.operators.validation import checked
from cohortscreen.rules import FINDING_ORDER

WOMEN = ("F", "f")


def demographic_results(
    records: DataFrame, hdl_risk_limit_women: int = 50, stage_1_systolic_older: int = 150, older_from: int = 60
) -> DataFrame:
    """One graded result per record with finer limits, and the names of the findings they change.

    For women, HDL up to ``hdl_risk_limit_women`` is a major risk (for others, up to 40). From the age
    of ``older_from``, stage 1 high pressure needs a systolic value of ``stage_1_systolic_older`` (before,
    140); its diastolic limit and all other limits stay. Age and gender are those of the record itself.
    """
    df = checked(records)
    women = F.coalesce(F.col("gender").isin(*WOMEN), F.lit(False))
    older = F.coalesce(F.col("age") >= older_from, F.lit(False))
    pressure_bands = [
        (F.when(older, stage_1_systolic_older).otherwise(s) if f == rules.BP_STAGE_1 else s, d, f)
        for s, d, f in rules.PRESSURE_BANDS
    ]
    hdl_bands = [
        (F.when(women, hdl_risk_limit_women + 1).otherwise(least) if f == rules.HDL_NORMAL else least, f)
        for least, f in rules.HDL_BANDS
    ]
    measures = [F.col(c) for c in ("systolic", "diastolic", "cholesterol")]
    plain, finer = band_indexes(*measures), band_indexes(*measures, pressure_bands=pressure_bands, hdl_bands=hdl_bands)

    findings = all_findings(*measures, F.col("glucoseLvl"))
    adjusted = ("blood_pressure", "hdl_cholesterol")
    graded = [
        finding_of_band(name, finer[name]) if name in adjusted else F.get(findings, F.lit(i))
        for i, name in enumerate(FINDING_ORDER)
    ]
    changed = [F.when(plain[name] != finer[name], F.lit(name)) for name in adjusted]
    return df.select(
        "patientId",
        F.col("id").alias("recordId"),
        "timestamp",
        F.array(*graded).alias("healthResults"),
        F.array_compact(F.array(*changed)).alias("changed"),
    )
