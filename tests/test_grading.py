"""Graders, checks and the sample end-to-end screening case."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortscreen import rules
from cohortscreen.operators import grading, histories, population, validation
from cohortscreen.plans import record_jobs
from tests.records import sample_rows, record, records_df

SAMPLE_STATUSES = {
    301: ["Normal", "desirable", "desirable", "less risk", "desirable", "Normal"],
    302: ["High Blood Pressure - stage 1", "high", "high", "major risk", "high", "Diabetes"],
    303: ["High Blood Pressure - stage 2", "high", "very high", "major risk", "very high", "Diabetes"],
    304: ["Prehypertension", "borderline high", "near desirable", "normal", "borderline high", "Pre-Diabetes"],
    305: ["Hypertensive Crisis", "desirable", "desirable", "normal", "desirable", "Abnormally low"],
    306: ["Normal", "desirable", "borderline high", "less risk", "desirable", "Normal"],
    307: ["Normal", "desirable", "desirable", "normal", "desirable", "Normal"],
    308: ["High Blood Pressure - stage 1", "borderline high", "high", "major risk", "high", "Diabetes"],
    309: ["Prehypertension", "high", "very high", "major risk", "very high", "Normal"],
    310: ["High Blood Pressure - stage 1", "borderline high", "near desirable", "normal", "borderline high", "Pre-Diabetes"],
    311: ["Normal", "desirable", "desirable", "less risk", "desirable", "Normal"],
    312: ["High Blood Pressure - stage 2", "high", "borderline high", "normal", "borderline high", "Pre-Diabetes"],
    313: ["Normal", "desirable", "desirable", "less risk", "desirable", "Normal"],
    314: ["Prehypertension", "desirable", "desirable", "normal", "desirable", "Normal"],
}

# Of ten patients, the newest visit of 22, 26, 28 and 30 shows high pressure, of 22 and 27 high
# cholesterol, and of 21, 25 and 29 a healthy patient; 22 has two positive glucose tests.
SAMPLE_REPORT = (
    "******************************************\n"
    "Patients with High Blood Pressure: 40%\n"
    "Patients with High Cholesterol: 20%\n"
    "Patients with Diabetes: 10%\n"
    "******************************************\n"
    "Healthy Patients: 30%\n"
    "******************************************\n"
)


def test_sample_findings_in_result_order(spark):
    results = grading.patient_results(records_df(spark, sample_rows())).collect()
    assert len(results) == 14
    for r in results:
        assert [f["name"] for f in r["healthResults"]] == list(rules.FINDING_ORDER)
        assert [f["status"] for f in r["healthResults"]] == SAMPLE_STATUSES[r["recordId"]]


def test_sample_summary_and_report(spark):
    summary = population.population_summary(grading.patient_results(records_df(spark, sample_rows()))).first()
    assert (summary.high_blood_pressure_pct, summary.high_cholesterol_pct, summary.diabetes_pct, summary.healthy_pct) == (
        40,
        20,
        10,
        30,
    )
    assert summary.report == SAMPLE_REPORT


def _status(spark, grader, **kw):
    return grader(records_df(spark, [record(1, 1, 1, **kw)])).first()["status"]


@pytest.mark.parametrize(
    "glucose,status",
    [(44, "Abnormally low"), (45, "Normal"), (99, "Normal"), (100, "Pre-Diabetes"), (125, "Pre-Diabetes"), (126, "Diabetes")],
)
def test_glucose_edges(spark, glucose, status):
    assert _status(spark, grading.grade_glucose, glucose=glucose) == status


@pytest.mark.parametrize(
    "grader,index,value,status",
    [
        (grading.grade_total_cholesterol, 0, 199, "desirable"),
        (grading.grade_total_cholesterol, 0, 200, "desirable"),
        (grading.grade_total_cholesterol, 0, 201, "borderline high"),
        (grading.grade_total_cholesterol, 0, 239, "borderline high"),
        (grading.grade_total_cholesterol, 0, 240, "high"),
        (grading.grade_ldl, 1, 100, "desirable"),
        (grading.grade_ldl, 1, 101, "near desirable"),
        (grading.grade_ldl, 1, 129, "near desirable"),
        (grading.grade_ldl, 1, 130, "borderline high"),
        (grading.grade_ldl, 1, 159, "borderline high"),
        (grading.grade_ldl, 1, 160, "high"),
        (grading.grade_ldl, 1, 189, "high"),
        (grading.grade_ldl, 1, 190, "very high"),
        (grading.grade_hdl, 2, 40, "major risk"),
        (grading.grade_hdl, 2, 41, "normal"),
        (grading.grade_hdl, 2, 59, "normal"),
        (grading.grade_hdl, 2, 60, "less risk"),
        (grading.grade_triglycerides, 3, 150, "desirable"),
        (grading.grade_triglycerides, 3, 151, "borderline high"),
        (grading.grade_triglycerides, 3, 199, "borderline high"),
        (grading.grade_triglycerides, 3, 200, "high"),
        (grading.grade_triglycerides, 3, 499, "high"),
        (grading.grade_triglycerides, 3, 500, "very high"),
    ],
)
def test_lipid_edges(spark, grader, index, value, status):
    lipids = [180, 90, 50, 120]
    lipids[index] = value
    assert _status(spark, grader, lipids=tuple(lipids)) == status


# Both sides of each threshold, alone and against a better other value.
PRESSURE_CASES = {
    "Normal": ["119/79", "90/50"],
    "Prehypertension": ["120/60", "100/80", "139/89"],
    "High Blood Pressure - stage 1": ["140/60", "100/90", "159/99"],
    "High Blood Pressure - stage 2": ["160/60", "100/100", "179/109"],
    "Hypertensive Crisis": ["180/60", "100/110", "230/140"],
}


@pytest.mark.parametrize("status,bp", [(s, bp) for s, bps in PRESSURE_CASES.items() for bp in bps])
def test_pressure_edges(spark, status, bp):
    assert _status(spark, grading.grade_blood_pressure, bp=bp) == status


@pytest.mark.parametrize("bp,s,d", [("120/80/", 120, 80), ("120/80//", 120, 80), ("+120/080", 120, 80), ("+2147483647/1", 2147483647, 1)])
def test_pressure_text_accepted(spark, bp, s, d):
    row = validation.validate_blood_pressure(records_df(spark, [record(1, 1, 1, bp=bp)])).first()
    assert (row.systolic, row.diastolic) == (s, d)


# Made-up malformed pressure texts, one per way a text can be wrong.
@pytest.mark.parametrize(
    "bp",
    ["/80", "120/-80", "1/2/3", "120//80", "120.0/80", "0/80", "2147483648/80", " 120/80",
     "120/80\n", "", None, "120 / 80", "１２０/80", "120/80x", "130-85", "130/85 mmHg"],
)
def test_bad_pressure_fails_the_job(spark, bp):
    df = grading.grade_blood_pressure(records_df(spark, [record(1, 1, 1), record(2, 1, 2, bp=bp)]))
    with pytest.raises(PySparkException, match="incorrect blood pressure format with record id: 2"):
        df.collect()


@pytest.mark.parametrize("lipids", [(-180, 90, 50, 120), (180, 0, 50, 120), (180, 90, -5, 120), (180, 90, 50, 0), (None, 90, 50, 120)])
def test_bad_lipids_fail_even_a_count(spark, lipids):
    df = validation.validate_cholesterol(records_df(spark, [record(7, 1, 1, lipids=lipids)]))
    with pytest.raises(PySparkException, match=r"incorrect value\(s\) cholesterol with record id: 7"):
        df.count()


@pytest.mark.parametrize("glucose", [0, -1, None])
def test_bad_glucose_fails_even_a_count(spark, glucose):
    df = validation.validate_glucose(records_df(spark, [record(9, 1, 1, glucose=glucose)]))
    with pytest.raises(PySparkException, match="glucose lvl must be positive"):
        df.count()


def test_lipid_panel_is_four_findings_per_record(spark):
    rows = grading.grade_lipid_panel(records_df(spark, sample_rows())).collect()
    assert len(rows) == 56
    assert {r["name"] for r in rows} == {"total_cholesterol", "ldl_cholesterol", "hdl_cholesterol", "triglycerides"}


def test_shared_id_merges_only_on_the_join_path(spark):
    # Two different records that share id 5.
    records = records_df(spark, [record(5, 1, 10, glucose=130), record(5, 2, 11, glucose=60)])
    own = grading.patient_results(records).collect()
    assert sorted(len(r.healthResults) for r in own) == [6, 6]
    merged = histories.attach_patient(histories.findings_by_record(grading.all_findings(records)), records).collect()
    assert sorted(len(r.healthResults) for r in merged) == [12, 12]
    names = [f["name"] for f in merged[0].healthResults]
    assert names == [n for n in rules.FINDING_ORDER for _ in range(2)]


def test_findings_order_restored_after_shuffle(spark):
    findings = grading.all_findings(records_df(spark, sample_rows())).repartition(7).orderBy(F.rand(3))
    for r in histories.findings_by_record(findings).collect():
        assert [f["name"] for f in r.healthResults] == list(rules.FINDING_ORDER)
        assert [f["status"] for f in r.healthResults] == SAMPLE_STATUSES[r.recordId]


def test_same_answer_after_repartitioning(spark):
    records = records_df(spark, sample_rows())
    a = population.population_summary(grading.patient_results(records)).first()
    b = population.population_summary(grading.patient_results(records.repartition(5).orderBy(F.rand(1)))).first()
    assert a == b


def test_findings_by_record_from_records_equals_the_generic_path(spark, data_dir):
    import os

    from cohortscreen.sources import tables

    records = tables.health_records(spark, os.path.join(data_dir, "odd"))
    shared = records.union(records.where(F.col("glucoseLvl") > 150).withColumn("glucoseLvl", F.lit(300)))
    a = histories.findings_by_record(grading.all_findings(shared))
    b = histories.findings_by_record_of_records(shared)
    assert sorted(a.collect()) == sorted(b.collect())


def test_attach_patient_builds_the_lists_after_the_join(spark, scratch):
    records = records_df(spark, [record(5, 1, 10, glucose=130), record(5, 2, 11, glucose=60), record(6, 1, 12), record(6, 1, 12)])
    records.write.parquet(f"{scratch}/health_records.parquet")
    attached = record_jobs.attach_patient(spark, scratch)
    generic = histories.attach_patient(histories.findings_by_record(grading.all_findings(records)), records)
    assert sorted(attached.collect()) == sorted(generic.collect())
    _, below_join = attached._jdf.queryExecution().optimizedPlan().toString().split("Join Inner", 1)
    assert "healthResults" not in below_join


def test_records_by_region_keeps_regions_together_without_losing_rows(spark):
    rows = [record(i, i % 5, i, region="North" if i < 20 else "South") for i in range(26)]
    df = records_df(spark, rows)
    got = [(r.region, r.id) for r in histories.records_by_region(df.repartition(4)).collect()]
    assert got == [("North", i) for i in range(20)] + [("South", i) for i in range(20, 26)]


def test_patient_history_is_ordered(spark):
    rows = [record(i, i % 3, 100 - i % 7, glucose=50 + i) for i in range(30)]
    got = [(r.patientId, r.timestamp, r.id) for r in histories.patient_history(records_df(spark, rows).repartition(4)).collect()]
    assert got == sorted(got)
