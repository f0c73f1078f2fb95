"""Exact distributed quantiles, sketch accuracy, and the shape of the physical plans."""

import os

import pytest
from pyspark.sql import functions as F

from cohortscreen.operators import grading, profiles
from cohortscreen.operators.quantiles import lower_quantile
from cohortscreen.plans import arrival_jobs, record_jobs, result_jobs
from cohortscreen.sources import tables


def test_lower_quantile_matches_brute_force_with_a_hot_group(spark):
    import random

    rnd = random.Random(7)
    rows = [("hot", rnd.randint(-5, 400000)) for _ in range(5000)]
    rows += [(f"g{i % 13}", rnd.randint(0, 90000)) for i in range(700)] + [("one", 42), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v long")
    for q in (0.5, 0.9, 0.99, 0.01):
        got = {r.g: r.value for r in lower_quantile(df, ["g"], F.col("v"), q, shift=10).collect()}
        groups = {}
        for g, v in rows:
            if v is not None:
                groups.setdefault(g, []).append(v)
        for g, vs in groups.items():
            vs.sort()
            import math

            assert got[g] == vs[max(1, math.ceil(q * len(vs))) - 1], (g, q)
        assert "nulls" not in got


def test_sketches_are_within_their_bounds(spark, data_dir):
    records = tables.health_records(spark, os.path.join(data_dir, "sf0.01"))
    exact = records.select("patientId").distinct().count()
    approx = profiles.approx_patient_count(records).first().patients
    assert abs(approx - exact) <= 0.05 * exact
    by_region = {r.region: r for r in profiles.approx_patients_by_region(records).collect()}
    for r in records.groupBy("region").agg(F.count_distinct("patientId").alias("n"), F.count("*").alias("c")).collect():
        assert by_region[r.region].records == r.c
        assert abs(by_region[r.region].patients - r.n) <= 0.05 * r.n
    quantiles = {r.region: r for r in profiles.approx_glucose_quantiles_by_region(records).collect()}
    values = {}
    for r in records.select("region", "glucoseLvl").collect():
        values.setdefault(r.region, []).append(r.glucoseLvl)
    import math

    for region, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = quantiles[region][col]
            lo = vs.index(v) + 1
            hi = n - vs[::-1].index(v)
            target = math.ceil(q * n)
            # Some rank held by v is within 1% of the row count of the exact rank.
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (region, q)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_result_per_record_adds_no_shuffle(spark, data_dir):
    plan = _plan(grading.patient_results(tables.health_records(spark, os.path.join(data_dir, "sf0.001"))))
    assert "Exchange" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = record_jobs.crisis_readings(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<id:bigint,patientId:bigint,timestamp:bigint,bloodPressure:string>" in plan


@pytest.mark.parametrize("name", ["all_findings", "findings_by_record", "finding_status_counts", "patient_results"])
def test_scans_stay_pruned(spark, data_dir, name):
    plan = _plan(getattr(record_jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    read = plan.split("ReadSchema: ")[1].split(" ")[0]
    assert "region" not in read and "gender" not in read and "heartRate" not in read


@pytest.mark.parametrize(
    "job",
    [record_jobs.latest_record, record_jobs.worsening_patients, record_jobs.confirmed_diabetes_onset,
     result_jobs.latest_result, arrival_jobs.current_arrivals],
)
def test_top_rows_are_limited_before_the_shuffle(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_population_summary_shuffles_once_by_patient(spark, data_dir):
    plan = _plan(result_jobs.population_summary(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("Exchange hashpartitioning(patientId") == 1


@pytest.mark.parametrize(
    "job",
    [getattr(m, n) for m in (record_jobs, result_jobs, arrival_jobs)
     for n in ("crisis_readings", "population_summary", "current_arrivals",
               "patient_screening_flags", "findings_by_record", "validate_saved_results", "arrival_lateness")
     if hasattr(m, n)],
)
def test_no_python_udf_in_plans(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("coalesced", ["true", "false"])  # one range, or as many as there are shuffle partitions
def test_previous_row_over_ranges_matches_a_plain_window(spark, coalesced):
    import random

    from pyspark.sql import Window

    from cohortscreen.operators.sequences import with_previous

    rnd = random.Random(3)
    # Patient 0 holds most rows, including ties on timestamp; the others have a few.
    rows = [(0, rnd.randint(0, 500), i, f"s{rnd.randint(0, 4)}") for i in range(3000)]
    # Patient 99 has all of its rows at one timestamp.
    rows += [(99, 7, 50_000 + i, f"s{rnd.randint(0, 4)}") for i in range(400)]
    # Patient 98 has most of its rows at two timestamps.
    rows += [(98, 3 + i % 2 if i % 10 else i, 60_000 + i, f"s{rnd.randint(0, 4)}") for i in range(2000)]
    rows += [(p, rnd.randint(0, 500), 10_000 + 10 * p + j, f"s{j}") for p in range(1, 40) for j in range(rnd.randint(1, 6))]
    df = spark.createDataFrame(rows, "patientId long, timestamp long, id long, status string")
    w = Window.partitionBy("patientId").orderBy("timestamp", "id")
    expected = df.withColumn("previous_status", F.lag("status").over(w))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, coalesced)
    try:
        got = with_previous(df, "patientId", ["timestamp", "id"], "status", "previous_status")
    finally:
        spark.conf.unset(setting)
    key = ["patientId", "timestamp", "id", "status", "previous_status"]
    assert sorted(got.select(*key).collect()) == sorted(expected.select(*key).collect())
