"""Alerts for hypertensive crises in the arrivals feed, each with the patient's preceding stored visit.

Each batch adds its alerts to a table in the job's state folder as soon as it is read. A repeated delivery
adds none. Messages can come out of order: if an earlier crisis message of the same record turns up
later, its alert is added too, and the one that arrived first counts when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscreen.functions.grades import pressure_status
from cohortscreen.functions.screening import is_crisis
from cohortscreen.operators.arrivals import classify_arrivals
from cohortscreen.operators.sequences import with_latest_before
from cohortscreen.operators.validation import checked
from cohortscreen.streaming.runs import batch_path, read_batches, take_up

ALERTS = "alerts"
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("patientId", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("systolic", T.IntegerType()),
        T.StructField("diastolic", T.IntegerType()),
        T.StructField("previous_at", T.LongType()),
        T.StructField("previous_status", T.StringType()),
    ]
)


def _first_per_id(messages: DataFrame) -> DataFrame:
    row = F.struct(*messages.columns)
    return messages.groupBy("id").agg(F.min_by(row, "arrived_at").alias("_first")).select("_first.*")


def crisis_messages(arrivals: DataFrame) -> DataFrame:
    """The first valid message of each record id whose pressure is graded a hypertensive crisis."""
    crisis = F.col("reason").isNull() & is_crisis(F.col("systolic"), F.col("diastolic"))
    valid = classify_arrivals(arrivals).where(crisis)
    return _first_per_id(valid.select("id", "patientId", "timestamp", "arrived_at", "systolic", "diastolic"))


def with_previous_visit(alerts: DataFrame, history: DataFrame) -> DataFrame:
    """Add the time and pressure status of each patient's newest ``history`` record before the alert's visit."""
    visits = history.select("id", "patientId", "timestamp", "bloodPressure")
    visits = visits.join(alerts.select("patientId").distinct(), "patientId", "left_semi")
    graded = checked(visits, cholesterol=False, glucose=False).select(
        "patientId", "timestamp", "id", pressure_status(F.col("systolic"), F.col("diastolic")).alias("status")
    )
    found = with_latest_before(alerts, graded, "patientId", "timestamp", "id", "_previous")
    return found.select(
        *alerts.columns, F.col("_previous.timestamp").alias("previous_at"), F.col("_previous.status").alias("previous_status")
    )


def crisis_alerts(spark: SparkSession, state_path: str) -> DataFrame:
    """One alert per record id, of all batches so far."""
    return _first_per_id(read_batches(spark, state_path, ALERTS, ALERT_SCHEMA).drop("batch"))


def raise_crisis_alerts(stream: DataFrame, history: DataFrame, state_path: str) -> None:
    """Add alerts for all new messages of ``stream``, then stop; a later run goes on from there."""
    spark = stream.sparkSession

    def add(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, state_path, ALERTS, ALERT_SCHEMA).where(F.col("batch") < batch_id)
        known = earlier.groupBy("id").agg(F.min("arrived_at").alias("_known"))
        new = crisis_messages(batch).join(known, "id", "left").where("_known is null or arrived_at < _known").drop("_known")
        with_previous_visit(new, history).write.mode("overwrite").parquet(batch_path(state_path, ALERTS, batch_id))

    take_up(stream, add, state_path)
