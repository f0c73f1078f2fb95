"""The grading rules as data.

Each measurement is graded by a list of bands, tried in order; the first band that
matches gives the finding. Ranges are inclusive integers. The status and interpretation
strings are output data and are kept exactly, including case and punctuation: saved
results are compared on all three fields of a finding.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Finding:
    """One graded measurement: the name of the measure, its status and a message."""

    name: str
    status: str
    interpretation: str


# Finding names in the order in which a result lists them.
FINDING_ORDER = (
    "blood_pressure",
    "total_cholesterol",
    "ldl_cholesterol",
    "hdl_cholesterol",
    "triglycerides",
    "diabetes",
)

# The 24 findings the graders can produce: (name, status, interpretation).
BP_CRISIS = Finding("blood_pressure", "Hypertensive Crisis", "5/5, from a scale of 1: Normal TO 5: See a doctor immediately")
BP_STAGE_2 = Finding("blood_pressure", "High Blood Pressure - stage 2", "4/5, from a scale of 1: Normal TO 5: See a doctor immediately")
BP_STAGE_1 = Finding("blood_pressure", "High Blood Pressure - stage 1", "3/5, from a scale of 1: Normal TO 5: See a doctor immediately")
BP_PREHYPERTENSION = Finding("blood_pressure", "Prehypertension", "Maintain or adopt a healthy lifestyle!")
BP_NORMAL = Finding("blood_pressure", "Normal", "Stay healthy!")

TOTAL_DESIRABLE = Finding("total_cholesterol", "desirable", "stay healthy!")
TOTAL_BORDERLINE = Finding("total_cholesterol", "borderline high", "Maintain or adopt a healthy lifestyle!")
TOTAL_HIGH = Finding("total_cholesterol", "high", "Cautious")

LDL_DESIRABLE = Finding("ldl_cholesterol", "desirable", "stay healthy!")
LDL_NEAR_DESIRABLE = Finding("ldl_cholesterol", "near desirable", "Maintain or adopt a healthy lifestyle!")
LDL_BORDERLINE = Finding("ldl_cholesterol", "borderline high", "Maintain or adopt a healthy lifestyle!")
LDL_HIGH = Finding("ldl_cholesterol", "high", "Cautious")
LDL_VERY_HIGH = Finding("ldl_cholesterol", "very high", "Dangerously high")

HDL_LESS_RISK = Finding("hdl_cholesterol", "less risk", "stay healthy!")
HDL_NORMAL = Finding("hdl_cholesterol", "normal", "stay healthy!")
# A low HDL value carries the message "very high"; the text is kept as it is in saved results.
HDL_MAJOR_RISK = Finding("hdl_cholesterol", "major risk", "hdl cholesterol is very high!")

TRI_DESIRABLE = Finding("triglycerides", "desirable", "stay healthy!")
TRI_BORDERLINE = Finding("triglycerides", "borderline high", "Maintain or adopt a healthy lifestyle!")
TRI_HIGH = Finding("triglycerides", "high", "Cautious")
TRI_VERY_HIGH = Finding(
    "triglycerides",
    "very high",
    "dangerous. Note that a high triglyceride level has been linked to higher risk of coronary artery disease.",
)

GLUCOSE_LOW = Finding("diabetes", "Abnormally low", "cautiously low")
GLUCOSE_NORMAL = Finding("diabetes", "Normal", "Stay healthy!")
GLUCOSE_PRE_DIABETES = Finding("diabetes", "Pre-Diabetes", "Borderline, maintain or adopt a healthy lifestyle!")
GLUCOSE_DIABETES = Finding("diabetes", "Diabetes", "In the case it is positive, one needs to test again to be sure")


# Blood pressure: (systolic at least, diastolic at least, finding), most severe first;
# either value reaching its threshold selects the band. The last row is the fallback.
PRESSURE_BANDS = (
    (180, 110, BP_CRISIS),
    (160, 100, BP_STAGE_2),
    (140, 90, BP_STAGE_1),
    (120, 80, BP_PREHYPERTENSION),
    (None, None, BP_NORMAL),
)

# Lipids and glucose where lower is better: (value at most, finding); None is the fallback.
TOTAL_CHOLESTEROL_BANDS = (
    (200, TOTAL_DESIRABLE),
    (239, TOTAL_BORDERLINE),
    (None, TOTAL_HIGH),
)
LDL_BANDS = (
    (100, LDL_DESIRABLE),
    (129, LDL_NEAR_DESIRABLE),
    (159, LDL_BORDERLINE),
    (189, LDL_HIGH),
    (None, LDL_VERY_HIGH),
)
TRIGLYCERIDE_BANDS = (
    (150, TRI_DESIRABLE),
    (199, TRI_BORDERLINE),
    (499, TRI_HIGH),
    (None, TRI_VERY_HIGH),
)
GLUCOSE_BANDS = (
    (44, GLUCOSE_LOW),
    (99, GLUCOSE_NORMAL),
    (125, GLUCOSE_PRE_DIABETES),
    (None, GLUCOSE_DIABETES),
)

# HDL, where higher is better: (value at least, finding); None is the fallback.
HDL_BANDS = (
    (60, HDL_LESS_RISK),
    (41, HDL_NORMAL),
    (None, HDL_MAJOR_RISK),
)

KNOWN_FINDINGS = tuple(f for *_, f in PRESSURE_BANDS) + tuple(
    f for bands in (TOTAL_CHOLESTEROL_BANDS, LDL_BANDS, HDL_BANDS, TRIGLYCERIDE_BANDS, GLUCOSE_BANDS) for _, f in bands
)

# Screening predicates over a list of findings. Each is a list of groups; a list meets the
# predicate when it holds at least one finding of every group.
HIGH_BLOOD_PRESSURE = ((BP_STAGE_1, BP_STAGE_2, BP_CRISIS),)
HIGH_CHOLESTEROL = (
    (TOTAL_HIGH,),
    (LDL_HIGH, LDL_VERY_HIGH),
    (HDL_MAJOR_RISK,),
    (TRI_HIGH, TRI_VERY_HIGH),
)
# Abnormally low glucose counts as healthy.
HEALTHY = (
    (BP_NORMAL,),
    (TOTAL_DESIRABLE,),
    (LDL_DESIRABLE,),
    (HDL_NORMAL, HDL_LESS_RISK),
    (TRI_DESIRABLE,),
    (GLUCOSE_NORMAL, GLUCOSE_LOW),
)
DIABETES_POSITIVE = ((GLUCOSE_DIABETES,),)

SCREENING_PREDICATES = {
    "high_blood_pressure": HIGH_BLOOD_PRESSURE,
    "high_cholesterol": HIGH_CHOLESTEROL,
    "healthy": HEALTHY,
}

# Prefixes of the errors raised by the record checks; the record id follows.
PRESSURE_ERROR = "incorrect blood pressure format"
CHOLESTEROL_ERROR = "incorrect value(s) cholesterol"
GLUCOSE_ERROR = "glucose lvl must be positive"

# Severity of the pressure statuses, from 1 (Normal) to 5 (Hypertensive Crisis).
PRESSURE_SEVERITY = {f.status: 5 - i for i, (_, _, f) in enumerate(PRESSURE_BANDS)}

# The printed population report: a rule of 42 asterisks around the four percentages.
REPORT_RULE = "*" * 42
