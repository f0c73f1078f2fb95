"""Ratios, percentages and the newest-row rules of the population measures."""

import pytest
from pyspark.sql import functions as F

from cohortscreen import rules as r
from cohortscreen.operators import histories, population
from tests.records import record, records_df, results_df

HEALTHY_LIST = [r.BP_NORMAL, r.TOTAL_DESIRABLE, r.LDL_DESIRABLE, r.HDL_NORMAL, r.TRI_DESIRABLE, r.GLUCOSE_NORMAL]
UNHEALTHY_LIST = [r.BP_STAGE_1, r.TOTAL_DESIRABLE, r.LDL_DESIRABLE, r.HDL_NORMAL, r.TRI_DESIRABLE, r.GLUCOSE_DIABETES]


def ratio(df):
    return df.first()["ratio"]


def test_empty_input_gives_zeros(spark):
    empty = results_df(spark, [])
    for fn in (population.diabetes_ratio, population.healthy_ratio, population.high_blood_pressure_ratio,
               population.high_cholesterol_ratio):
        assert ratio(fn(empty)) == 0.0
    s = population.population_summary(empty).first()
    assert (s.high_blood_pressure_pct, s.high_cholesterol_pct, s.diabetes_pct, s.healthy_pct) == (0, 0, 0, 0)
    assert population.patient_count(empty).first().patients == 0


def test_healthy_allows_either_good_hdl_and_low_glucose(spark):
    lists = [
        [r.BP_NORMAL, r.TOTAL_DESIRABLE, r.LDL_DESIRABLE, hdl, r.TRI_DESIRABLE, glucose]
        for hdl in (r.HDL_NORMAL, r.HDL_LESS_RISK, r.HDL_MAJOR_RISK)
        for glucose in (r.GLUCOSE_LOW, r.GLUCOSE_NORMAL, r.GLUCOSE_DIABETES)
    ]
    rows = [(i, i, 1, findings) for i, findings in enumerate(lists)]
    assert ratio(population.healthy_ratio(results_df(spark, rows))) == pytest.approx(4 / 9, abs=1e-4)


def test_a_patient_counts_by_the_newest_result(spark):
    """Patient 1 recovers, patient 2 falls ill, patient 3 has results out of order."""
    rows = [
        (1, 1, 10, UNHEALTHY_LIST), (1, 2, 20, HEALTHY_LIST),
        (2, 3, 10, HEALTHY_LIST), (2, 4, 30, UNHEALTHY_LIST),
        (3, 5, 40, HEALTHY_LIST), (3, 6, 15, UNHEALTHY_LIST),
    ]
    df = results_df(spark, rows)
    assert ratio(population.healthy_ratio(df)) == pytest.approx(2 / 3, abs=1e-4)
    assert ratio(population.high_blood_pressure_ratio(df)) == pytest.approx(1 / 3, abs=1e-4)


def test_each_high_grade_counts_as_high_pressure(spark):
    grades = (r.BP_NORMAL, r.BP_PREHYPERTENSION, r.BP_STAGE_1, r.BP_STAGE_2, r.BP_CRISIS)
    rows = [(i, i, 1, [g]) for i, g in enumerate(grades)]
    assert ratio(population.high_blood_pressure_ratio(results_df(spark, rows))) == pytest.approx(3 / 5, abs=1e-4)


def test_diabetes_needs_two_positives_anywhere(spark):
    """Patient 7 is positive twice with other results between, 8 once, 9 never."""
    rows = [
        (7, 1, 5, [r.GLUCOSE_DIABETES]), (7, 2, 6, [r.GLUCOSE_LOW]), (7, 3, 7, []), (7, 4, 8, [r.GLUCOSE_DIABETES]),
        (8, 5, 5, [r.GLUCOSE_DIABETES]), (9, 6, 5, [r.GLUCOSE_NORMAL]),
    ]
    out = population.diabetes_ratio(results_df(spark, rows)).first()
    assert (out.patients, out.confirmed) == (3, 1)
    assert out.ratio == pytest.approx(1 / 3, abs=1e-4)


def test_high_cholesterol_needs_all_four_in_any_order(spark):
    high = [r.TRI_HIGH, r.LDL_VERY_HIGH, r.TOTAL_HIGH, r.HDL_MAJOR_RISK]
    milder = [r.TRI_BORDERLINE, r.LDL_BORDERLINE, r.TOTAL_BORDERLINE, r.HDL_NORMAL]
    rows = [(0, 0, 1, high)] + [(i + 1, i + 1, 1, high[:i] + [milder[i]] + high[i + 1 :]) for i in range(4)]
    assert ratio(population.high_cholesterol_ratio(results_df(spark, rows))) == pytest.approx(1 / 5, abs=1e-4)


def test_list_tests_need_exact_text(spark):
    upper = r.Finding("diabetes", "DIABETES", r.GLUCOSE_DIABETES.interpretation)
    spaced = r.Finding("diabetes", "Diabetes", r.GLUCOSE_DIABETES.interpretation + " ")
    rows = [(1, 1, 1, [upper]), (2, 2, 1, [spaced]), (3, 3, 1, [r.GLUCOSE_DIABETES])]
    assert [x.recordId for x in population.diabetes_positive(results_df(spark, rows)).collect()] == [3]


def test_diabetic_and_healthy_at_once(spark):
    rows = [(1, 1, 1, UNHEALTHY_LIST), (1, 2, 2, UNHEALTHY_LIST), (1, 3, 3, HEALTHY_LIST)]
    s = population.population_summary(results_df(spark, rows)).first()
    assert (s.diabetes_pct, s.healthy_pct) == (100, 100)


@pytest.mark.parametrize("first", [1, 2])
def test_timestamp_tie_goes_to_greatest_id(spark, first):
    ids = [first, 3 - first]
    rows = [record(i, 1, 100, glucose=50 + i) for i in ids]
    latest = histories.latest_record(records_df(spark, rows)).collect()
    assert [x.id for x in latest] == [2]
    res = results_df(spark, [(1, i, 100, [r.BP_NORMAL if i == 2 else r.BP_CRISIS]) for i in ids])
    assert ratio(population.high_blood_pressure_ratio(res)) == 0.0


def test_latest_ratio_of_any_predicate(spark):
    rows = [(1, 1, 1, [r.TRI_VERY_HIGH]), (1, 2, 2, [r.TRI_DESIRABLE]), (2, 3, 1, [r.TRI_VERY_HIGH]), (3, 4, 1, [])]
    out = population.latest_ratio_of(results_df(spark, rows), ((r.TRI_VERY_HIGH,),)).first()
    assert (out.matching, out.patients) == (1, 3)
    assert out.ratio == pytest.approx(1 / 3, abs=1e-4)
    by_column = population.latest_ratio_of(results_df(spark, rows), F.size("healthResults") == 0).first()
    assert (by_column.matching, by_column.patients) == (1, 3)


def test_rescreening_due_uses_the_newest_visit(spark):
    from cohortscreen.operators import breakdowns

    day = 86400
    rows = [
        record(1, 1, 10 * day, region="North"), record(2, 1, 400 * day, region="South"),
        record(3, 2, 20 * day, region="North"),
        record(4, 3, 500 * day, region="North"), record(5, 3, 500 * day, region="East"),
    ]
    df = records_df(spark, rows)
    due = {r.patientId: r for r in breakdowns.rescreening_due(df, interval_days=365, as_of=500 * day).collect()}
    assert set(due) == {2}
    assert (due[2].latest_id, due[2].region, due[2].last_visit) == (3, "North", 20 * day)
    counts = {r.region: (r.patients, r.due) for r in breakdowns.rescreening_due_by_region(df, as_of=500 * day).collect()}
    # Patient 3's newest record is id 5 (the tie on timestamp goes to the greater id).
    assert counts == {"South": (1, 0), "North": (1, 1), "East": (1, 0)}


def test_late_arrivals_threshold(spark):
    import datetime as dt

    from cohortscreen.operators import arrivals
    from cohortscreen.schemas import ARRIVAL_SCHEMA

    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    visit = int(t.timestamp())
    feed = spark.createDataFrame(
        [
            (t, 1, 1, 40, "F", "N", visit - 86400, 90, (180, 90, 50, 120), 70, "110/70"),
            (t, 2, 1, 40, "F", "N", visit - 86401, 90, (180, 90, 50, 120), 70, "110/70"),
            (t, 3, None, None, None, None, None, None, None, None, None),
        ],
        ARRIVAL_SCHEMA,
    )
    assert [r.id for r in arrivals.late_arrivals(feed).collect()] == [2]
    assert sorted(r.id for r in arrivals.late_arrivals(feed, limit_seconds=0).collect()) == [1, 2]
