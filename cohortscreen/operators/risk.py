"""The learned risk that a patient's next glucose result is positive."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscreen.functions.screening import is_diabetes_positive
from cohortscreen.operators.validation import checked

YEAR = 365 * 86400
FEATURES = ("last_glucose", "mean_glucose", "last_positive", "share_positive", "ever_positive", "age")


def _as_known(records: DataFrame, at: int, until: int | None = None) -> DataFrame:
    """Per patient with a record before ``at``: features of those records, and the next result's outcome.

    The outcome is that of the first record from ``at`` on (and before ``until``), null without one.
    """
    before = F.col("timestamp") < at
    after = ~before if until is None else ~before & (F.col("timestamp") < until)
    past = lambda column: F.when(before, column)
    positive, order = F.col("_positive"), F.struct("timestamp", "id")
    share = F.avg(past(positive.cast("double")))
    per_patient = records.groupBy("patientId").agg(
        F.max_by(F.struct("glucoseLvl", "age", "_positive"), past(order)).alias("_last"),
        F.avg(past(F.col("glucoseLvl"))).alias("mean_glucose"),
        share.alias("share_positive"),
        F.min_by("_positive", F.when(after, order)).alias("outcome"),
    )
    return per_patient.where("mean_glucose is not null").select(
        "patientId",
        "outcome",
        F.col("_last.glucoseLvl").cast("double").alias("last_glucose"),
        "mean_glucose",
        F.col("_last._positive").cast("double").alias("last_positive"),
        "share_positive",
        (F.col("share_positive") > 0).cast("double").alias("ever_positive"),
        F.col("_last.age").cast("double").alias("age"),
    )


def diabetes_risk(records: DataFrame, horizon: int = YEAR) -> DataFrame:
    """Per patient: the ``risk`` that the next glucose result is positive, and the ``outcome`` if there is one.

    The risk is seen from ``horizon`` seconds before the newest visit. A logistic regression learns it one
    horizon earlier still, from patients whose next result was known by then, so later records have no
    say in it. With no two kinds of outcome to learn from, the risk is the share of a patient's positive
    results, drawn towards one in two as by two further results.
    """
    df = checked(records, pressure=False, cholesterol=False)
    df = df.select("patientId", "id", "timestamp", "glucoseLvl", "age", is_diabetes_positive(F.col("glucoseLvl")).alias("_positive"))
    cutoff = (df.agg(F.max("timestamp")).first()[0] or 0) - horizon
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    learn = assembler.transform(_as_known(df, cutoff - horizon, cutoff).where("outcome is not null").na.fill(0.0))
    learn = learn.select("features", F.col("outcome").cast("double").alias("label"))
    now = _as_known(df, cutoff)

    if learn.select("label").distinct().count() < 2:
        results = df.where(F.col("timestamp") < cutoff).groupBy("patientId").agg(
            ((F.count_if("_positive") + 1) / (F.count(F.lit(1)) + 2)).alias("risk")
        )
        return now.join(results, "patientId").select("patientId", "risk", "outcome")
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(learn)
    scored = model.transform(assembler.transform(now.na.fill(0.0, list(FEATURES))))
    return scored.select("patientId", vector_to_array("probability")[1].alias("risk"), "outcome")
