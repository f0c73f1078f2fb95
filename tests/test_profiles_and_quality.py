"""Counts, estimates and list checks on a few made-up rows with answers worked out by hand."""

from cohortscreen import rules
from cohortscreen.operators import population, profiles, quality
from cohortscreen.schemas import RESULT_SCHEMA
from tests.records import record, records_df


def test_small_regions_are_counted_within_five_percent(spark):
    pairs = spark.range(20_000).selectExpr("id AS patientId", "concat('r', id % 2000) AS region")
    assert profiles.approx_patients_by_region(pairs).where("patients <> 10").count() == 0


def test_statuses_are_counted_over_repeated_rows(spark):
    rows = [record(1, 1, 1, bp="110/70"), record(1, 1, 1, bp="110/70"), record(2, 1, 2, bp="190/125")]
    got = {(r.name, r.status): r.records for r in profiles.finding_status_counts(records_df(spark, rows)).collect()}
    assert got[("blood_pressure", "Normal")] == 2
    assert got[("blood_pressure", "Hypertensive Crisis")] == 1
    assert sum(got.values()) == 18


def test_any_repeated_name_is_a_problem(spark):
    six = [next((f.name, f.status, f.interpretation) for f in rules.KNOWN_FINDINGS if f.name == n) for n in rules.FINDING_ORDER]
    pulse = ("heart_rate", "70", "calm")
    rows = [(1, 1, 1, six), (1, 2, 1, [*six, pulse]), (1, 3, 1, [*six, pulse, pulse])]
    got = {r.recordId: r.problems for r in quality.validate_saved_results(spark.createDataFrame(rows, RESULT_SCHEMA)).collect()}
    assert got == {2: ["unknown_finding"], 3: ["repeated_name", "unknown_finding"]}


def test_no_shuffle_carries_finding_lists(spark, scratch):
    spark.createDataFrame([], RESULT_SCHEMA).write.parquet(f"{scratch}/results")
    results = spark.read.parquet(f"{scratch}/results")
    for job in (population.population_summary, population.latest_ratio, population.healthy_ratio):
        plan = job(results)._jdf.queryExecution().executedPlan().toString()
        assert "healthResults" not in plan.split("Exchange hashpartitioning(patientId")[0]
