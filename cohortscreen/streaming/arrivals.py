"""Screening the arrivals feed as a stream, with one current result per record id.

Each micro-batch is checked and graded inside ``foreachBatch`` and written once, as the
folder ``messages/batch=<id>`` of a message log kept in the job's state folder. The write
overwrites exactly that folder, so a batch that Spark replays after a failure (the file
source re-reads the same files for the same batch id, from the checkpoint) replaces its
own output instead of adding to it: results are neither lost nor doubled, in any batching
and across stops and restarts.

The current version of a record id is resolved when the log is read: the valid message
with the greatest ``arrived_at`` wins (merge on read), so a later arrival replaces an
earlier one and repeated deliveries change nothing. Invalid messages stay in the log with
their reason, as the quarantine. All derived views (population summary, daily crisis
counts, confirmed diabetes, newest record per patient) are computed from the current
versions, because a correction can retract what an earlier version contributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortscreen.functions.screening import is_diabetes_positive
from cohortscreen.operators.arrivals import classify_arrivals, graded_findings, newest_version
from cohortscreen.operators.histories import newest_per_key
from cohortscreen.operators.population import population_summary
from cohortscreen.operators.profiles import utc_date_of_seconds
from cohortscreen.schemas import ARRIVAL_COLUMNS, ARRIVAL_SCHEMA, FINDING
from cohortscreen.session import path_exists
from cohortscreen.rules import BP_CRISIS


def _log_path(state_path: str) -> str:
    return f"{state_path}/messages"


def write_batch(batch: DataFrame, batch_id: int, state_path: str) -> None:
    """Check, grade and log one micro-batch; idempotent for a given batch id."""
    classified = classify_arrivals(batch)
    logged = classified.select(
        *ARRIVAL_COLUMNS,
        "reason",
        F.when(F.col("reason").isNull(), graded_findings()).alias("healthResults"),
    )
    logged.write.mode("overwrite").parquet(f"{_log_path(state_path)}/batch={batch_id}")


def arrivals_stream(
    spark: SparkSession, source_path: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The arrivals table folder as a streaming source of Parquet files.

    Files count however old they are: a delivery may keep the date of its making.
    """
    reader = spark.readStream.schema(ARRIVAL_SCHEMA).option("maxFileAge", "36500d")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_path)


def start_screening(
    stream: DataFrame, state_path: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start the stream; the checkpoint in ``state_path`` lets a restart resume where it stopped."""
    writer = stream.writeStream.foreachBatch(lambda df, i: write_batch(df, i, state_path)).option(
        "checkpointLocation", f"{state_path}/checkpoint"
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _log_schema() -> T.StructType:
    return T.StructType(
        ARRIVAL_SCHEMA.fields
        + [T.StructField("reason", T.StringType()), T.StructField("healthResults", T.ArrayType(FINDING))]
    )


def _snapshot_path(state_path: str) -> str:
    return f"{state_path}/snapshots"


def _latest_snapshot(spark: SparkSession, state_path: str) -> tuple[DataFrame | None, int]:
    """The newest complete snapshot and the last batch id it covers (-1 when there is none)."""
    path = _snapshot_path(state_path)
    if not path_exists(spark, path):
        return None, -1
    snapshots = spark.read.parquet(path)
    upto = snapshots.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return snapshots.where(F.col("upto") == F.lit(upto)).drop("upto"), int(upto)


def message_log(spark: SparkSession, state_path: str) -> DataFrame:
    """Every logged message still needed: the newest snapshot plus the batches after it."""
    path = _log_path(state_path)
    snapshot, upto = _latest_snapshot(spark, state_path)
    if path_exists(spark, path):
        batches = spark.read.parquet(path).where(F.col("batch") > F.lit(upto)).drop("batch")
    else:
        batches = spark.createDataFrame([], _log_schema())
    return batches if snapshot is None else snapshot.unionByName(batches)


def compact(spark: SparkSession, state_path: str) -> int:
    """Fold the logged batches into a snapshot of current versions and invalid messages.

    Readers then resolve current versions from the snapshot and the few batches after it,
    instead of from every message ever received. A snapshot is only read once its write
    has completed, so a compaction that stops part-way changes nothing, and the stream
    may keep running meanwhile. Returns the last batch id the snapshot covers.
    """
    path = _log_path(state_path)
    if not path_exists(spark, path):
        return -1
    newest_batch = spark.read.parquet(path).agg(F.max("batch")).first()[0]
    snapshot, upto = _latest_snapshot(spark, state_path)
    if newest_batch is None or newest_batch <= upto:
        return upto
    in_range = (F.col("batch") > F.lit(upto)) & (F.col("batch") <= F.lit(newest_batch))
    batches = spark.read.parquet(path).where(in_range).drop("batch")
    messages = batches if snapshot is None else snapshot.unionByName(batches)
    valid = newest_version(messages.where(F.col("reason").isNull()))
    invalid = messages.where(F.col("reason").isNotNull())
    valid.unionByName(invalid).write.parquet(f"{_snapshot_path(state_path)}/upto={newest_batch}")
    return int(newest_batch)


def stream_quarantine(spark: SparkSession, state_path: str) -> DataFrame:
    """Invalid messages with their reason."""
    return message_log(spark, state_path).where(F.col("reason").isNotNull()).select(*ARRIVAL_COLUMNS, "reason")


def current_versions(spark: SparkSession, state_path: str) -> DataFrame:
    """The current valid version of every record id seen so far, with its findings."""
    valid = message_log(spark, state_path).where(F.col("reason").isNull())
    return newest_version(valid).select(*ARRIVAL_COLUMNS, "healthResults")


def screened_arrivals(spark: SparkSession, state_path: str) -> DataFrame:
    """One graded result per record id, as saved results are laid out."""
    return current_versions(spark, state_path).select(
        "patientId", F.col("id").alias("recordId"), "timestamp", "healthResults"
    )


def arrivals_population_summary(spark: SparkSession, state_path: str) -> DataFrame:
    return population_summary(screened_arrivals(spark, state_path))


def daily_crisis_counts(spark: SparkSession, state_path: str) -> DataFrame:
    """Per UTC visit day: current records and those graded Hypertensive Crisis."""
    current = current_versions(spark, state_path)
    crisis = F.exists("healthResults", lambda f: f["status"] == F.lit(BP_CRISIS.status))
    return current.groupBy(utc_date_of_seconds(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(crisis).alias("crisis")
    )


def arrivals_confirmed_diabetes(spark: SparkSession, state_path: str) -> DataFrame:
    current = current_versions(spark, state_path)
    return (
        current.groupBy("patientId")
        .agg(F.count_if(is_diabetes_positive(F.col("glucoseLvl"))).alias("positives"))
        .where(F.col("positives") >= 2)
    )


def arrivals_latest_per_patient(spark: SparkSession, state_path: str) -> DataFrame:
    """Each patient's current record with the greatest visit timestamp, then id.

    A late arrival with an older visit time does not displace a newer visit.
    """
    current = current_versions(spark, state_path).select(*ARRIVAL_COLUMNS)
    return newest_per_key(current, "patientId", ["timestamp", "id"]).select(*ARRIVAL_COLUMNS)


def run_to_end(
    spark: SparkSession,
    source_path: str,
    state_path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process everything available in the source, then stop."""
    query = start_screening(arrivals_stream(spark, source_path, file_glob, max_files_per_trigger), state_path)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

