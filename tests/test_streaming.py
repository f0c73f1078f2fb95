"""The arrivals stream gives the batch answer in any batching, across stops and restarts."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortscreen.operators import arrivals, grading, histories, population
from cohortscreen.schemas import ARRIVAL_COLUMNS
from cohortscreen.sources import tables
from cohortscreen.streaming import arrivals as stream
from tests.helpers import spark_rows


def _split_feed(spark, data_dir, folder, parts):
    feed = tables.record_arrivals(spark, os.path.join(data_dir, "sf0.01"))
    ordered = feed.withColumn("_part", F.ntile(parts).over(Window.orderBy("arrived_at", "id")))
    for i in range(1, parts + 1):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{i:02d}")
    return feed


def test_stream_matches_batch_across_restarts(spark, data_dir, scratch):
    source = f"{scratch}/source"
    os.makedirs(source)
    staged = f"{scratch}/staged"
    feed = _split_feed(spark, data_dir, staged, 4)
    state = f"{scratch}/state"

    def deliver(i):
        os.rename(f"{staged}/part-{i:02d}", f"{source}/part-{i:02d}")

    # First run sees two files, one per micro-batch; the stream then stops.
    deliver(1)
    deliver(2)
    stream.run_to_end(spark, f"{source}/*", state, max_files_per_trigger=1)
    # A batch replayed after a failure overwrites its own output.
    deliver(3)
    stream.run_to_end(spark, f"{source}/*", state)
    # Compaction folds the batches so far into a snapshot; later batches add to it.
    assert stream.compact(spark, state) >= 0
    deliver(4)
    stream.run_to_end(spark, f"{source}/*", state)
    stream.run_to_end(spark, f"{source}/*", state)

    current = arrivals.current_arrivals(feed)
    assert spark_rows(stream.current_versions(spark, state).select(*ARRIVAL_COLUMNS)) == spark_rows(current)
    assert spark_rows(stream.screened_arrivals(spark, state)) == spark_rows(grading.patient_results(current.drop("arrived_at")))
    assert spark_rows(stream.arrivals_population_summary(spark, state)) == spark_rows(
        population.population_summary(grading.patient_results(current.drop("arrived_at")))
    )
    latest = histories.newest_per_key(current, "patientId", ["timestamp", "id"])
    assert spark_rows(stream.arrivals_latest_per_patient(spark, state)) == spark_rows(latest.select(*ARRIVAL_COLUMNS))
    assert stream.stream_quarantine(spark, state).count() == arrivals.arrival_quarantine(feed).count()


def test_compaction_keeps_the_answer(spark, data_dir, scratch):
    feed = tables.record_arrivals(spark, os.path.join(data_dir, "odd"))
    state = f"{scratch}/state"
    parts = feed.randomSplit([1.0, 1.0, 1.0], seed=5)
    for i, part in enumerate(parts):
        stream.write_batch(part, i, state)
        if i == 1:
            stream.compact(spark, state)
    expected = spark_rows(arrivals.current_arrivals(feed))
    assert spark_rows(stream.current_versions(spark, state).select(*ARRIVAL_COLUMNS)) == expected
    stream.compact(spark, state)
    assert spark_rows(stream.current_versions(spark, state).select(*ARRIVAL_COLUMNS)) == expected
    assert stream.stream_quarantine(spark, state).count() == arrivals.arrival_quarantine(feed).count()


def test_replayed_batch_is_not_doubled(spark, data_dir, scratch):
    feed = tables.record_arrivals(spark, os.path.join(data_dir, "sf0.01")).limit(200)
    state = f"{scratch}/state"
    stream.write_batch(feed, 0, state)
    stream.write_batch(feed, 0, state)
    assert stream.message_log(spark, state).count() == 200


def test_stream_job_reads_a_table_of_old_files_and_resumes(spark, data_dir, scratch):
    from cohortscreen.plans import arrival_jobs

    table = f"{scratch}/record_arrivals.parquet"
    feed = tables.record_arrivals(spark, os.path.join(data_dir, "sf0.001"))
    feed.repartition(3).write.parquet(table)
    for name in os.listdir(table):
        os.utime(f"{table}/{name}", (1_500_000_000, 1_500_000_000))
    expected = arrivals.current_arrivals(feed).count()
    state = f"{scratch}/state"
    assert arrival_jobs.stream_screen_arrivals(spark, scratch, state).count() == expected > 0
    assert arrival_jobs.stream_screen_arrivals(spark, scratch, state).count() == expected
    assert arrival_jobs.stream_screen_arrivals(spark, scratch).count() == expected
