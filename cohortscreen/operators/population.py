"""Screening predicates and population measures over saved results.

Every ratio has distinct patients as its denominator and is a 32-bit float that is 0 on
empty input. Measures of the latest result take each patient's newest row first and only
then test it; filtering before choosing the newest row would change the answer. Diabetes
is confirmed by two or more positive results anywhere in the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscreen import rules
from cohortscreen.functions.lists import meets
from cohortscreen.functions.ratios import float_ratio, report_text, whole_percent



def _list():
    return F.col("healthResults")


def high_blood_pressure(results: DataFrame) -> DataFrame:
    return results.where(meets(_list(), rules.HIGH_BLOOD_PRESSURE))


def high_cholesterol(results: DataFrame) -> DataFrame:
    return results.where(meets(_list(), rules.HIGH_CHOLESTEROL))


def healthy(results: DataFrame) -> DataFrame:
    return results.where(meets(_list(), rules.HEALTHY))


def diabetes_positive(results: DataFrame) -> DataFrame:
    return results.where(meets(_list(), rules.DIABETES_POSITIVE))


def patient_count(results: DataFrame) -> DataFrame:
    return results.agg(F.count_distinct("patientId").alias("patients"))


def confirmed_diabetes(results: DataFrame) -> DataFrame:
    """Patients with two or more positive results; the filter runs before the shuffle."""
    return (
        diabetes_positive(results)
        .groupBy("patientId")
        .agg(F.count(F.lit(1)).alias("positives"))
        .where(F.col("positives") >= 2)
    )


def _tested(results: DataFrame) -> DataFrame:
    """Each result as its keys and outcomes, so that no later shuffle or sort carries finding lists."""
    return results.select(
        "patientId",
        F.struct("timestamp", "recordId").alias("_order"),
        F.struct(*[meets(_list(), p).alias(name) for name, p in rules.SCREENING_PREDICATES.items()]).alias("_outcomes"),
        meets(_list(), rules.DIABETES_POSITIVE).alias("_positive"),
    )


def patient_outcomes(results: DataFrame) -> DataFrame:
    """One row per patient: the screening outcomes of the newest result and the positives.

    ``max_by`` keeps the outcomes of the row with the greatest ``(timestamp, recordId)``.
    """
    return _tested(results).groupBy("patientId").agg(
        F.max_by("_outcomes", "_order").alias("latest"), F.count_if("_positive").alias("positives")
    )


def population_counts(results: DataFrame) -> DataFrame:
    """One row: patients, how many meet each screening predicate, and those with confirmed diabetes."""
    outcomes = patient_outcomes(results)
    return outcomes.agg(
        F.count(F.lit(1)).alias("patients"),
        *[F.count_if(F.col("latest")[name]).alias(name) for name in rules.SCREENING_PREDICATES],
        F.count_if(F.col("positives") >= 2).alias("confirmed"),
    )


def diabetes_ratio(results: DataFrame) -> DataFrame:
    per_patient = results.groupBy("patientId").agg(
        F.count_if(meets(_list(), rules.DIABETES_POSITIVE)).alias("positives")
    )
    counts = per_patient.agg(
        F.count(F.lit(1)).alias("patients"), F.count_if(F.col("positives") >= 2).alias("confirmed")
    )
    return counts.select("patients", "confirmed", float_ratio(F.col("confirmed"), F.col("patients")).alias("ratio"))


def latest_ratio(results: DataFrame) -> DataFrame:
    """Three rows, one per screening predicate, tested on each patient's newest result."""
    per_patient = _tested(results).groupBy("patientId").agg(F.max_by("_outcomes", "_order").alias("latest"))
    counts = per_patient.agg(
        F.count(F.lit(1)).alias("patients"),
        *[F.count_if(F.col("latest")[name]).alias(name) for name in rules.SCREENING_PREDICATES],
    )
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("predicate"), F.col(name).alias("matching"))
            for name in rules.SCREENING_PREDICATES
        ]
    )
    return counts.select("patients", F.inline(rows)).select(
        "predicate", "matching", "patients", float_ratio(F.col("matching"), F.col("patients")).alias("ratio")
    )


def latest_ratio_of(results: DataFrame, predicate) -> DataFrame:
    """Share of patients whose newest result meets ``predicate``.

    ``predicate`` is a list of finding groups as in :mod:`cohortscreen.rules`, or a boolean
    Column over ``healthResults``. One row: ``matching``, ``patients`` and the float ratio.
    """
    test = predicate if isinstance(predicate, Column) else meets(_list(), predicate)
    tested = results.select("patientId", F.struct("timestamp", "recordId").alias("_order"), test.alias("_test"))
    per_patient = tested.groupBy("patientId").agg(F.max_by("_test", "_order").alias("_meets"))
    counts = per_patient.agg(F.count_if("_meets").alias("matching"), F.count(F.lit(1)).alias("patients"))
    return counts.select("matching", "patients", float_ratio(F.col("matching"), F.col("patients")).alias("ratio"))


def _one_ratio(results: DataFrame, name: str) -> DataFrame:
    return latest_ratio_of(results, rules.SCREENING_PREDICATES[name]).select("ratio")


def high_blood_pressure_ratio(results: DataFrame) -> DataFrame:
    return _one_ratio(results, "high_blood_pressure")


def high_cholesterol_ratio(results: DataFrame) -> DataFrame:
    return _one_ratio(results, "high_cholesterol")


def healthy_ratio(results: DataFrame) -> DataFrame:
    return _one_ratio(results, "healthy")


def summarize_counts(counts: DataFrame, keep: bool = False) -> DataFrame:
    """Percentages and report from one row of ``patients``, the three counts and ``confirmed``.

    With ``keep``, the counts stay in the result.
    """
    pct = {
        "high_blood_pressure_pct": whole_percent(float_ratio(F.col("high_blood_pressure"), F.col("patients"))),
        "high_cholesterol_pct": whole_percent(float_ratio(F.col("high_cholesterol"), F.col("patients"))),
        "diabetes_pct": whole_percent(float_ratio(F.col("confirmed"), F.col("patients"))),
        "healthy_pct": whole_percent(float_ratio(F.col("healthy"), F.col("patients"))),
    }
    with_pct = counts.select(*(counts.columns if keep else []), *[c.alias(n) for n, c in pct.items()])
    return with_pct.withColumn(
        "report",
        report_text(
            F.col("high_blood_pressure_pct"), F.col("high_cholesterol_pct"), F.col("diabetes_pct"), F.col("healthy_pct")
        ),
    )


def population_summary(results: DataFrame) -> DataFrame:
    """Whole-percent shares and the printed report; one exchange on patientId."""
    return summarize_counts(population_counts(results))
