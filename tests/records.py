"""Small record tables built inside the tests. All measurements are made up."""

from __future__ import annotations

import json

from cohortscreen.schemas import RECORD_SCHEMA, RESULT_SCHEMA


def record(id, patient, ts, glucose=90, lipids=(180, 90, 50, 120), bp="110/70", age=40, gender="F", region="North"):
    total, ldl, hdl, tri = lipids
    return (id, patient, age, gender, region, ts, glucose, (total, ldl, hdl, tri), 70, bp)


def records_df(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def results_df(spark, rows):
    """rows: (patientId, recordId, timestamp, [Finding, ...])"""
    data = [(p, r, t, [(f.name, f.status, f.interpretation) for f in fs]) for p, r, t, fs in rows]
    return spark.createDataFrame(data, RESULT_SCHEMA)


# Fourteen made-up visits of ten patients:
# (id, patient, age, gender, region, ts, glucose, total, ldl, hdl, tri, heartRate, pressure).
SAMPLE = [
    (301, 21, 33, "F", "Harbor", 5000, 88, 170, 95, 62, 110, 71, "112/74"),
    (302, 22, 58, "M", "Harbor", 5100, 131, 252, 172, 36, 260, 80, "148/88"),
    (303, 22, 58, "M", "Harbor", 5900, 140, 260, 195, 38, 505, 77, "162/96"),
    (304, 23, 47, "F", "Valley", 5200, 104, 212, 118, 55, 155, 66, "126/78"),
    (305, 24, 64, "M", "Valley", 5300, 43, 188, 99, 48, 140, 59, "184/102"),
    (306, 25, 29, "F", "Hills", 5400, 92, 199, 133, 61, 149, 64, "117/73"),
    (307, 25, 30, "F", "Hills", 5950, 90, 182, 88, 57, 133, 63, "115/72"),
    (308, 26, 71, "M", "Hills", 5500, 128, 233, 164, 39, 210, 88, "155/93"),
    (309, 27, 52, "F", "Harbor", 5600, 97, 245, 191, 33, 520, 73, "134/84"),
    (310, 28, 38, "M", "Valley", 5700, 118, 205, 107, 44, 176, 69, "138/91"),
    (311, 29, 45, "F", "Valley", 5800, 77, 176, 90, 66, 97, 62, "109/68"),
    (312, 30, 60, "M", "Hills", 5810, 125, 240, 155, 52, 188, 75, "171/89"),
    (313, 21, 34, "F", "Harbor", 5990, 86, 173, 97, 63, 121, 70, "114/76"),
    (314, 24, 65, "M", "Valley", 5995, 52, 190, 100, 50, 145, 61, "122/77"),
]


def sample_rows():
    return [(i, p, a, g, r, t, gl, (to, l, h, tr), hr, bp) for i, p, a, g, r, t, gl, to, l, h, tr, hr, bp in SAMPLE]


def sample_json_lines(missing_colon: bool = False):
    """The sample as JSON lines; ``missing_colon`` drops one behind a key of the first line."""
    names = ("id", "patientId", "age", "gender", "region", "timestamp", "glucoseLvl", "cholesterol", "heartRate", "bloodPressure")
    lines = []
    for *head, lipids, rate, pressure in sample_rows():
        panel = dict(zip(("total", "ldl", "hdl", "triglycerides"), lipids))
        lines.append(json.dumps(dict(zip(names, (*head, panel, rate, pressure)))))
    if missing_colon:
        lines[0] = lines[0].replace('"hdl": ', '"hdl"')
    return lines
