"""Crisis alerts from made-up messages in any batching, and the join to the visit before them."""

import datetime as dt
import itertools

from cohortscreen.operators.sequences import with_latest_before
from cohortscreen.schemas import ARRIVAL_SCHEMA
from cohortscreen.streaming import alerts
from cohortscreen.streaming.arrivals import arrivals_stream
from tests.records import record, records_df

CRISIS = "185/95"


def at(minute):
    return dt.datetime(2026, 3, 1, 0, minute)


def test_latest_before_equals_looking_at_all(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    events = [(i, k, t) for i, (k, t) in enumerate(itertools.product([1, 2, None], range(0, 60, 7)))]
    history = [(1, t % 50, t) for t in range(90)] + [(3, 5, 1), (None, 2, 2)]
    found = with_latest_before(
        spark.createDataFrame(events, "e int, k int, t int"), spark.createDataFrame(history, "k int, t int, id int"), "k", "t", "id", "past"
    ).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = {e: max(((ht, i) for hk, ht, i in history if hk == k and ht < t), default=None) for e, k, t in events}
    assert {r.e: r.past and (r.past.t, r.past.id) for r in found} == expected and len(found) == len(events)


def test_one_alert_per_crisis_in_any_batching(spark, scratch):
    history = records_df(spark, [record(1, 7, 100, bp="150/70"), record(2, 7, 200), record(3, 7, 200, bp="170/70"), record(4, 8, 50)])
    messages = [
        [(at(5), *record(10, 7, 200, bp=CRISIS)), (at(5), *record(10, 7, 200, bp=CRISIS)), (at(1), *record(11, 8, 50, bp=CRISIS))],
        [(at(3), *record(10, 7, 201, bp="190/120")), (at(2), *record(10, 7, 300)), (at(2), *record(12, 9, 9, glucose=0, bp=CRISIS))],
        [(at(9), *record(11, 8, 50)), (at(9), *record(10, 7, 500, bp=CRISIS))],
    ]
    expected = {(10, 7, 201, at(3), 190, 120, 200, "High Blood Pressure - stage 2"), (11, 8, 50, at(1), 185, 95, None, None)}
    for n, order in enumerate([[0, 1, 2], [2, 1, 0]]):
        source, state = f"{scratch}/feed{n}", f"{scratch}/state{n}"
        for i in order:
            spark.createDataFrame(messages[i], ARRIVAL_SCHEMA).coalesce(1).write.parquet(f"{source}/part{i}")
            alerts.raise_crisis_alerts(arrivals_stream(spark, f"{source}/*"), history, state)
        assert {tuple(r) for r in alerts.crisis_alerts(spark, state).collect()} == expected
