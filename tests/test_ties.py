"""Totals that are equal must tie, in whatever order their parts are added."""

import datetime as dt

from tarmac.plans import metrics, reports, silver

USAGE = "device_id string, airline_id string, gate_id string, event_start_time timestamp_ntz, event_end_time timestamp_ntz, type_of_event string"


def session(gate, seconds, airline="A1"):
    start = dt.datetime(2026, 5, 1, 10)
    return ("d", airline, gate, start, start + dt.timedelta(seconds=seconds), "GPU")


def test_gates_with_equal_seconds_rank_by_id(spark):
    lengths = [301, 307, 311, 313, 317, 331, 337, 347]
    rows = [session("g2", s) for s in lengths] + [session("g1", s) for s in reversed(lengths)]
    for parts in (1, 5):
        top = metrics.busiest_gates(spark.createDataFrame(rows, USAGE).repartition(parts)).collect()
        assert [(r["rank"], r.gate_id) for r in top] == [(1, "g1"), (2, "g2")]
        assert top[0].total_mins == top[1].total_mins


def test_minutes_that_cancel_have_no_ratio(spark):
    usage = silver.usage_measures(spark.createDataFrame([session("g1", s) for s in (7, 11, -13, -5)], USAGE))
    flights = spark.createDataFrame([("A1", "g1")], "airline_id string, gate_id string")
    (row,) = reports.gold_usage_overcount(flights, usage).collect()
    assert row.usage_mins == 0 and row.ratio is None
