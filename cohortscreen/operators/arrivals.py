"""The feed of new and corrected records: checks, current versions, merges and lateness.

A message is valid when all ten record fields and the four lipid fields are present and
it passes the three record checks. Invalid messages are set aside with a reason and never
replace a version. The current version of a record id is its valid message with the
greatest ``arrived_at``; repeated deliveries change nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscreen.functions import grades
from cohortscreen.functions.pressure import diastolic, pressure_is_valid, systolic
from cohortscreen.operators.grading import patient_results
from cohortscreen.operators.histories import newest_per_key
from cohortscreen.operators.quantiles import lower_quantile
from cohortscreen.operators.validation import cholesterol_is_valid, glucose_is_valid
from cohortscreen.schemas import ARRIVAL_COLUMNS, LIPID_FIELDS, RECORD_COLUMNS, RESULT_COLUMNS

MISSING_FIELD = "missing_field"
BAD_BLOOD_PRESSURE = "bad_blood_pressure"
BAD_CHOLESTEROL = "bad_cholesterol"
BAD_GLUCOSE = "bad_glucose"


def _all_present() -> Column:
    leaves = [F.col(c) for c in RECORD_COLUMNS if c != "cholesterol"]
    leaves += [F.col("cholesterol")[f] for f in LIPID_FIELDS]
    return reduce(lambda a, b: a & b, [c.isNotNull() for c in leaves])


def classify_arrivals(arrivals: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for a valid message), ``systolic`` and ``diastolic``."""
    df = arrivals.withColumn("systolic", systolic(F.col("bloodPressure"))).withColumn(
        "diastolic", diastolic(F.col("bloodPressure"))
    )
    reason = (
        F.when(~_all_present(), F.lit(MISSING_FIELD))
        .when(~pressure_is_valid(F.col("systolic"), F.col("diastolic")), F.lit(BAD_BLOOD_PRESSURE))
        .when(~cholesterol_is_valid(F.col("cholesterol")), F.lit(BAD_CHOLESTEROL))
        .when(~glucose_is_valid(F.col("glucoseLvl")), F.lit(BAD_GLUCOSE))
    )
    return df.withColumn("reason", reason)


def graded_findings() -> Column:
    """The six findings of a classified message (meaningful for valid messages only)."""
    return grades.all_findings(F.col("systolic"), F.col("diastolic"), F.col("cholesterol"), F.col("glucoseLvl"))


def arrival_quarantine(arrivals: DataFrame) -> DataFrame:
    """Invalid messages, unchanged, with the reason they were set aside."""
    return classify_arrivals(arrivals).where(F.col("reason").isNotNull()).select(*ARRIVAL_COLUMNS, "reason")


def newest_version(messages: DataFrame) -> DataFrame:
    """The message with the greatest ``arrived_at`` per id (a top-1 window)."""
    return newest_per_key(messages, "id", ["arrived_at"])


def current_arrivals(arrivals: DataFrame) -> DataFrame:
    valid = classify_arrivals(arrivals).where(F.col("reason").isNull())
    return newest_version(valid).select(*ARRIVAL_COLUMNS)


def merge_into_results(results: DataFrame, current: DataFrame) -> DataFrame:
    """Replace all results of each record id in ``current`` by its graded current version.

    An anti join drops the replaced ids and a union adds the new rows. Applying the same
    current versions twice gives the same table. Spark's adaptive execution broadcasts the
    id side only when its measured size is under the broadcast threshold.
    """
    replaced = current.select(F.col("id").alias("recordId")).distinct()
    kept = results.join(replaced, "recordId", "left_anti").select(*RESULT_COLUMNS)
    return kept.unionByName(patient_results(current.select(*RECORD_COLUMNS)))


def merge_arrivals_into_results(records: DataFrame, arrivals: DataFrame) -> DataFrame:
    return merge_into_results(patient_results(records), current_arrivals(arrivals))


def _lateness(arrivals: DataFrame) -> DataFrame:
    seconds = F.unix_seconds(F.col("arrived_at"))
    return arrivals.withColumn("lateness", seconds - F.col("timestamp")).withColumn(
        "day", F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
    )


def late_arrivals(arrivals: DataFrame, limit_seconds: int = 86400) -> DataFrame:
    """Messages, valid or not, that arrived more than ``limit_seconds`` after the visit."""
    return (
        _lateness(arrivals)
        .where(F.col("lateness") > F.lit(limit_seconds))
        .select("arrived_at", "id", "patientId", "timestamp", "lateness")
    )


def arrival_lateness(arrivals: DataFrame) -> DataFrame:
    """Per UTC arrival day: messages, timed messages, exact lower median and maximum lateness."""
    df = _lateness(arrivals)
    per_day = df.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("timestamp").alias("timed"),
        F.max("lateness").alias("max_lateness"),
    )
    median = lower_quantile(df, ["day"], F.col("lateness"), 0.5).withColumnRenamed("value", "median_lateness")
    return per_day.join(median, "day", "left").select("day", "messages", "timed", "median_lateness", "max_lateness")
