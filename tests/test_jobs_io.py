"""Whole jobs that write: saved results, exports, the screening job and the merge."""

import datetime as dt
import gzip
import json
import os

import pytest

from cohortscreen.operators import arrivals, grading
from cohortscreen.schemas import ARRIVAL_SCHEMA, LINE_SCHEMA
from tests.helpers import spark_rows
from tests.records import sample_rows, record, records_df


def test_merge_twice_gives_the_same_table(spark):
    records = records_df(spark, sample_rows())
    def arrival(t, rec):
        return (t,) + rec

    import datetime as dt

    t0 = dt.datetime(2026, 1, 1)
    feed = spark.createDataFrame(
        [
            arrival(t0, record(301, 21, 5000, glucose=300)),
            arrival(t0 + dt.timedelta(days=1), record(301, 21, 5000, glucose=50)),
            arrival(t0 + dt.timedelta(days=2), record(301, 21, 5000, bp="130-85")),
            arrival(t0, record(99, 5, 2000)),
            arrival(t0, record(99, 5, 2000)),
        ],
        ARRIVAL_SCHEMA,
    )
    current = arrivals.current_arrivals(feed)
    once = arrivals.merge_into_results(grading.patient_results(records), current)
    twice = arrivals.merge_into_results(once, current)
    assert spark_rows(once) == spark_rows(twice)
    assert once.count() == 15
    r1 = [x for x in once.collect() if x.recordId == 301][0]
    assert r1.healthResults[5].status == "Normal"


def feeds(spark, stored):
    """Made-up feeds: an intake line for patient 5, and arrivals that correct record 1 and add record 9."""
    line = '{"id":5,"patientId":5,"age":30,"gender":"F","region":"N","timestamp":9,"glucoseLvl":130,"cholesterol":{"total":180,"ldl":90,"hdl":50,"triglycerides":120},"heartRate":70,"bloodPressure":"150/70"}'
    lines = spark.createDataFrame([("f", 1, line), ("f", 2, line), ("f", 3, "{"), ("f", 4, "")], LINE_SCHEMA)
    t = dt.datetime(2026, 1, 1)
    messages = [(t, *record(1, 1, 5)), (t, *record(9, 2, 9, bp="150/70")), (t, *record(2, 2, 5, bp="wrong")), (t, *record(2, 2, 5, bp="wrong"))]
    return records_df(spark, stored), lines, spark.createDataFrame(messages, ARRIVAL_SCHEMA)
