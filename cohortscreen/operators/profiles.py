"""Descriptive profiles of the record table: counts, shares, top patients, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscreen.functions.grades import findings_literal
from cohortscreen.functions.screening import BAND_FINDINGS, band_indexes, is_high_pressure
from cohortscreen.operators.validation import checked
from cohortscreen.rules import FINDING_ORDER


def utc_date_of_seconds(seconds):
    """UTC calendar date of a count of seconds since 1970, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def finding_status_counts(records: DataFrame) -> DataFrame:
    """Number of records with each (name, status).

    Records are counted by the bands of their six measurements; only these few groups are named.
    """
    df = checked(records)
    bands = band_indexes(F.col("systolic"), F.col("diastolic"), F.col("cholesterol"), F.col("glucoseLvl"))
    counted = df.groupBy(*[bands[n].alias(n) for n in FINDING_ORDER]).agg(F.count(F.lit(1)).alias("_n"))
    found = [F.element_at(findings_literal(BAND_FINDINGS[n]), F.col(n) + F.lit(1)) for n in FINDING_ORDER]
    return counted.select("_n", F.inline(F.array(*found))).groupBy("name", "status").agg(F.sum("_n").alias("records"))


def monthly_high_pressure_share(records: DataFrame) -> DataFrame:
    df = checked(records, cholesterol=False, glucose=False)
    month = F.date_format(utc_date_of_seconds(F.col("timestamp")), "yyyy-MM")
    counts = df.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_high_pressure(F.col("systolic"), F.col("diastolic"))).alias("high_pressure"),
    )
    return counts.withColumn("share", F.col("high_pressure").cast("double") / F.col("records").cast("double"))


def visits_per_patient(records: DataFrame) -> DataFrame:
    return records.groupBy("patientId").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("timestamp").alias("first_visit"),
        F.max("timestamp").alias("last_visit"),
    )


def top_patients_by_visits(records: DataFrame, k: int = 100) -> DataFrame:
    """The k patients with most records; planned as a per-partition top-k, not a full sort."""
    return visits_per_patient(records).orderBy(F.col("visits").desc(), F.col("patientId").asc()).limit(k)


def records_per_patient_histogram(records: DataFrame) -> DataFrame:
    per_patient = records.groupBy("patientId").agg(F.count(F.lit(1)).alias("visits"))
    return per_patient.groupBy("visits").agg(F.count(F.lit(1)).alias("patients"))


def approx_patient_count(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate; at rsd 0.01 a 5% error is five standard errors away."""
    return records.agg(F.approx_count_distinct("patientId", rsd).cast("long").alias("patients"))


def approx_patients_by_region(records: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimated patients per region; the sketch counts small regions all but exactly."""
    return records.groupBy("region").agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_estimate(F.hll_sketch_agg("patientId", log2_buckets)).alias("patients"),
    )


def approx_glucose_quantiles_by_region(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of glucose per region; rank error about 1/accuracy."""
    q = F.percentile_approx("glucoseLvl", [0.5, 0.9, 0.99], accuracy)
    per_region = records.groupBy("region").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return per_region.select(
        "region",
        "rows",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def quarterly_high_pressure_share_by_region(records: DataFrame) -> DataFrame:
    """Per exact region text and UTC calendar quarter of the visit: records and high-pressure share."""
    df = checked(records, cholesterol=False, glucose=False)
    day = utc_date_of_seconds(F.col("timestamp"))
    quarter = F.concat(F.year(day).cast("string"), F.lit("-Q"), F.quarter(day).cast("string"))
    counts = df.groupBy("region", quarter.alias("quarter")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_high_pressure(F.col("systolic"), F.col("diastolic"))).alias("high_pressure"),
    )
    return counts.withColumn("share", F.col("high_pressure").cast("double") / F.col("records").cast("double"))
