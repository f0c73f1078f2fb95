"""Record checks that fail the whole job on one bad record.

The check is a filter, ``where(CASE WHEN ok THEN true ELSE raise_error(..) END)``, rather
than a projected column: Catalyst prunes unused projections, so a guard in a column would
let ``count()`` succeed on bad data, while a filter is always evaluated. A NULL check value
also fails, instead of falling into the last grade. Error messages name the rule and the
record id only, so that no patient data reaches cluster logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscreen import rules
from cohortscreen.functions.pressure import diastolic, pressure_is_valid, systolic
from cohortscreen.schemas import RECORD_COLUMNS


def cholesterol_is_valid(cholesterol: Column) -> Column:
    # Four ANDed comparisons rather than least(): least() skips NULL values.
    test = (
        (cholesterol["total"] > 0)
        & (cholesterol["ldl"] > 0)
        & (cholesterol["hdl"] > 0)
        & (cholesterol["triglycerides"] > 0)
    )
    return F.coalesce(test, F.lit(False))


def glucose_is_valid(glucose: Column) -> Column:
    return F.coalesce(glucose > 0, F.lit(False))


def _error(prefix: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"{prefix} with record id: "), F.coalesce(F.col("id").cast("string"), F.lit("null"))))


def checked(
    records: DataFrame, *, pressure: bool = True, cholesterol: bool = True, glucose: bool = True
) -> DataFrame:
    """Apply the chosen checks; with ``pressure`` also add ``systolic`` and ``diastolic``."""
    df = records
    tests: list[tuple[Column, str]] = []
    if pressure:
        df = df.withColumn("systolic", systolic(F.col("bloodPressure"))).withColumn(
            "diastolic", diastolic(F.col("bloodPressure"))
        )
        tests.append((pressure_is_valid(F.col("systolic"), F.col("diastolic")), rules.PRESSURE_ERROR))
    if cholesterol:
        tests.append((cholesterol_is_valid(F.col("cholesterol")), rules.CHOLESTEROL_ERROR))
    if glucose:
        tests.append((glucose_is_valid(F.col("glucoseLvl")), rules.GLUCOSE_ERROR))
    guard = None
    for ok, prefix in tests:
        guard = F.when(~ok, _error(prefix)) if guard is None else guard.when(~ok, _error(prefix))
    if guard is None:
        return df
    return df.where(guard.otherwise(F.lit(True)))


def validate_blood_pressure(records: DataFrame) -> DataFrame:
    """``id, systolic, diastolic`` of every record; fails on any invalid pressure text."""
    return checked(records, cholesterol=False, glucose=False).select("id", "systolic", "diastolic")


def validate_cholesterol(records: DataFrame) -> DataFrame:
    """Every record unchanged; fails if a lipid value is missing or not positive."""
    return checked(records, pressure=False, glucose=False).select(*RECORD_COLUMNS)


def validate_glucose(records: DataFrame) -> DataFrame:
    """Every record unchanged; fails if fasting glucose is missing or not positive."""
    return checked(records, pressure=False, cholesterol=False).select(*RECORD_COLUMNS)
