"""Trends, corrections, demographic limits and learned risk on small made-up tables with known answers."""

import datetime as dt

import pytest

from cohortscreen.operators import breakdowns, demographics, grading, risk, trends
from cohortscreen.schemas import ARRIVAL_SCHEMA
from tests.records import record, records_df

DAY = 86400
HIGH, SICK = "150/95", (250, 170, 35, 210)


def seconds(text):
    return int(dt.datetime.fromisoformat(text + "+00:00").timestamp())


def test_population_trend_counts_state_changes(spark):
    rows = [
        record(1, 1, seconds("2020-11-30T23:59:59"), bp=HIGH),
        record(2, 1, seconds("2020-12-01T00:00:00")),  # healthy from December on
        record(3, 2, seconds("2020-12-05T10:00:00"), glucose=130),
        record(3, 2, seconds("2020-12-05T10:00:00"), glucose=130),  # a repeat confirms, too
        record(4, 1, seconds("2021-03-01T00:00:00"), lipids=SICK),
        record(5, 1, seconds("2021-03-01T00:00:00"), bp=HIGH),  # same time, greater id
    ]
    found = trends.population_trend(records_df(spark, rows)).collect()
    assert sorted(tuple(r) for r in found) == [
        ("2020-11", 1, 1, 0, 0, 0),
        ("2020-12", 2, 0, 0, 1, 1),
        ("2021-01", 2, 0, 0, 1, 1),
        ("2021-02", 2, 0, 0, 1, 1),
        ("2021-03", 2, 1, 0, 1, 0),
    ]
    assert trends.population_trend(records_df(spark, [])).count() == 0


def test_correction_that_names_another_patient(spark):
    at = lambda minute: dt.datetime(2026, 1, 1, 0, minute)
    stored = [record(1, 1, 100, bp=HIGH), record(2, 2, 100), record(3, 3, 100, bp=HIGH), record(4, 3, 50)]
    arrivals = [
        (at(1), *record(1, 9, 100)),  # belongs to patient 9, not 1
        (at(1), *record(2, 2, 100)),  # changes nothing
        (at(2), *record(3, 3, 100)), (at(2), *record(3, 3, 100)), (at(1), *record(3, 3, 100, bp="190/120")),
        (at(3), *record(3, 3, 100, bp="bad")),  # made up to be invalid
        (at(1), *record(77, 2, 900, bp=HIGH)),  # a new id
    ]
    found = trends.correction_impact(records_df(spark, stored), spark.createDataFrame(arrivals, ARRIVAL_SCHEMA)).collect()
    flags = {"high_blood_pressure": True, "high_cholesterol": False, "healthy": False, "confirmed_diabetes": False}
    expected = {(1, name, flag, None) for name, flag in flags.items()}
    expected |= {(9, name, None, flag) for name, flag in {**flags, "high_blood_pressure": False, "healthy": True}.items()}
    expected |= {(3, "high_blood_pressure", True, False), (3, "healthy", False, True)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_demographic_limits(spark):
    rows = [
        record(1, 1, 1, lipids=(180, 90, 50, 120), gender="f"),
        record(2, 1, 1, lipids=(180, 90, 51, 120), gender="F"),
        record(3, 1, 1, lipids=(180, 90, 41, 120), gender="U"),
        record(4, 1, 1, bp="145/85", age=60, gender="M"),
        record(5, 1, 1, bp="145/90", age=60, gender="M"),
        record(6, 1, 1, bp="145/85", age=59, gender="M"),
        record(7, 1, 1, bp="149/70", age=80, lipids=(180, 90, 45, 120)),
        record(8, 1, 1, bp="165/70", age=80, gender="M"),
    ]
    df = records_df(spark, rows)
    found = {r.recordId: r for r in demographics.demographic_results(df).collect()}
    assert {i: r.changed for i, r in found.items() if r.changed} == {
        1: ["hdl_cholesterol"], 4: ["blood_pressure"], 7: ["blood_pressure", "hdl_cholesterol"]
    }
    assert found[4].healthResults[0].status == "Prehypertension"
    assert found[4].healthResults[0].interpretation == "Maintain or adopt a healthy lifestyle!"
    assert found[1].healthResults[3].status == "major risk"
    same = demographics.demographic_results(df, 40, 140)
    assert same.where("size(changed) > 0").count() == 0
    assert sorted(same.drop("changed").collect()) == sorted(grading.patient_results(df).collect())


def test_due_by_gender_and_age_band(spark):
    last = 1000 * DAY
    rows = [
        record(1, 1, last, age=39), record(2, 2, last - 365 * DAY, age=30), record(3, 3, last - 365 * DAY - 1, age=31),
        record(4, 4, 5, age=9, gender=""), record(5, 4, 4, age=70), record(6, 3, 9, gender="M"),
    ]
    found = breakdowns.rescreening_due_by_gender_and_age_band(records_df(spark, rows)).collect()
    assert {tuple(r) for r in found} == {("F", 30, 3, 1), ("", 0, 1, 1)}


def risk_records(later_glucose=130):
    """Made-up patients, every third with high glucose all along; all later results are the same."""
    rows, cutoff = [], (7 * 180 - 365) * DAY + 239 * 3600
    for patient in range(240):
        for visit in range(8):
            glucose = 150 - patient % 20 if patient % 3 == 0 else 85 + patient % 20
            at = visit * 180 * DAY + patient * 3600
            rows.append(record(len(rows), patient, at, glucose=glucose if at < cutoff else later_glucose))
    return rows


def test_risk_ranks_and_rests_on_the_past_only(spark):
    found = {r.patientId: r for r in risk.diabetes_risk(records_df(spark, risk_records())).collect()}
    assert len(found) == 240 and all(0 <= r.risk <= 1 for r in found.values())
    assert min(r.risk for p, r in found.items() if p % 3 == 0) > max(r.risk for p, r in found.items() if p % 3)
    assert sum(r.risk for r in found.values()) / 240 == pytest.approx(1 / 3, abs=0.1)
    assert all(r.outcome for r in found.values())
    other = {r.patientId: r for r in risk.diabetes_risk(records_df(spark, risk_records(80))).collect()}
    assert {p: r.risk for p, r in other.items()} == {p: r.risk for p, r in found.items()}
    assert not any(r.outcome for r in other.values())


def test_risk_without_anything_to_learn_from(spark):
    rows = [record(1, 1, 0, glucose=130), record(2, 2, 0), record(3, 3, 400 * DAY)]
    found = {r.patientId: (r.risk, r.outcome) for r in risk.diabetes_risk(records_df(spark, rows)).collect()}
    assert found == {1: (2 / 3, None), 2: (1 / 3, None)}
    assert risk.diabetes_risk(records_df(spark, [])).count() == 0


def test_risk_of_the_given_records(spark, data_dir):
    rows = risk.diabetes_risk(spark.read.parquet(f"{data_dir}/sf0.01/health_records.parquet")).where("outcome is not null").collect()
    yes, no = ([r.risk for r in rows if r.outcome == o] for o in (True, False))
    better = sum((a > b) + (a == b) / 2 for a in yes for b in no)
    assert better / len(yes) / len(no) > 0.85
    assert abs(sum(yes + no) / len(rows) - len(yes) / len(rows)) < 0.1
