"""How screening outcomes develop over time, and how corrections to stored records change them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscreen.functions.screening import screening_flags
from cohortscreen.operators.arrivals import current_arrivals
from cohortscreen.operators.breakdowns import patient_screening_flags
from cohortscreen.operators.profiles import utc_date_of_seconds
from cohortscreen.operators.validation import checked
from cohortscreen.schemas import RECORD_COLUMNS

LATEST_OUTCOMES = ("high_blood_pressure", "high_cholesterol", "healthy")


def population_trend(records: DataFrame) -> DataFrame:
    """Patients and their screening outcomes as they stood at the end of every UTC month.

    Each patient is reduced to one row per month with a visit. Where an outcome differs from the month
    before, it counts as a step of +1 or -1, and the running total of all steps gives every month, also
    those without visits. So the table is read once, whatever the number of months.
    """
    df = checked(records)
    flags = screening_flags(F.col("systolic"), F.col("diastolic"), F.col("cholesterol"), F.col("glucoseLvl"))
    day = utc_date_of_seconds(F.col("timestamp"))
    visits = df.select(
        "patientId",
        (F.year(day) * 12 + F.month(day) - 1).alias("_month"),
        F.struct("timestamp", "id").alias("_order"),
        F.struct(*[flags[name].cast("int").alias(name) for name in LATEST_OUTCOMES]).alias("_outcomes"),
        flags["diabetes_positive"].alias("_positive"),
    )
    monthly = visits.groupBy("patientId", "_month").agg(
        F.max_by("_outcomes", "_order").alias("_now"), F.count_if("_positive").alias("_positives")
    )

    own = Window.partitionBy("patientId").orderBy("_month")
    so_far = F.sum("_positives").over(own.rowsBetween(Window.unboundedPreceding, 0))
    known = monthly.withColumn("_before", F.lag("_now").over(own)).withColumn("_so_far", so_far)
    confirmed = (F.col("_so_far") >= 2) & (F.col("_so_far") - F.col("_positives") < 2)
    steps = {name: F.col("_now")[name] - F.coalesce(F.col("_before")[name], F.lit(0)) for name in LATEST_OUTCOMES}
    steps |= {"patients": F.col("_before").isNull().cast("int"), "diabetes": confirmed.cast("int")}
    by_month = known.groupBy("_month").agg(*[F.sum(step).alias(name) for name, step in steps.items()])

    # From here on there is one row for each month.
    months = by_month.agg(F.min("_month").alias("_first"), F.max("_month").alias("_last")).where("_first is not null")
    months = months.select(F.explode(F.sequence("_first", "_last")).alias("_month"))
    until = Window.orderBy("_month").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda name: F.sum(F.coalesce(name, F.lit(0))).over(until).cast("bigint").alias(name)
    text = F.format_string("%04d-%02d", F.floor(F.col("_month") / 12), F.col("_month") % 12 + 1)
    return months.join(by_month, "_month", "left").select(
        text.alias("month"), *[total(n) for n in ("patients", "high_blood_pressure", "high_cholesterol", "diabetes", "healthy")]
    )


def with_corrections(records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The records, where the current arrival with a stored id replaces all records with that id."""
    current = current_arrivals(arrivals).select(*RECORD_COLUMNS)
    corrected = current.join(records.select("id").distinct(), "id", "left_semi")
    kept = records.join(current.select("id"), "id", "left_anti")
    return kept.select(*RECORD_COLUMNS).unionByName(corrected.select(*RECORD_COLUMNS))


def correction_impact(records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row per patient and screening outcome that corrections change.

    A patient may have records on one side only, as when a correction names another patient; all
    outcomes are listed then, with null on the other side. Arrivals with new ids play no part.
    """
    names = (*LATEST_OUTCOMES, "confirmed_diabetes")
    side = lambda df, name: patient_screening_flags(df).select("patientId", F.struct(*names).alias(name))
    both = side(records, "_before").join(side(with_corrections(records, arrivals), "_after"), "patientId", "full")
    outcomes = F.array(*[
        F.struct(F.lit(n).alias("outcome"), F.col("_before")[n].alias("before"), F.col("_after")[n].alias("after"))
        for n in names
    ])
    return both.select("patientId", F.inline(outcomes)).where(~F.col("before").eqNullSafe(F.col("after")))
