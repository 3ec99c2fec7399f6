"""Gate checks on hand-made rows: versions of a flight, usage without keys, aircraft still on block."""

import datetime as dt

from tarmac.plans import quality
from tarmac.sources.feeds import FLIGHT_COLUMNS


def at(hour, minute=0):
    return dt.datetime(2026, 5, 1, hour, minute)


def flights(spark, *rows):
    """Rows of (flight, on-block, off-block, take-off) of one airline at one gate."""
    types = {"flight_id": "bigint", "airline_id": "string", "gate_id": "string"}
    schema = ", ".join(f"{c} {types.get(c, 'timestamp_ntz')}" for c in FLIGHT_COLUMNS)
    made = [{"flight_id": k, "airline_id": "AAA", "gate_id": "G1", "on_block_time": on, "off_block_time": off, "take_off_time": up}
            for k, on, off, up in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in FLIGHT_COLUMNS) for r in made], schema)


def test_versions_of_a_flight_make_one_stay(spark):
    f = flights(spark, (1, at(8), at(9), None), (1, at(8, 5), at(9, 30), None), (1, at(10), at(10, 30), None),
                (2, at(9), at(9, 45), None), (3, at(12), at(13), None))
    pairs = quality.gate_double_occupancy(f).collect()
    assert [(r.first_flight, r.second_flight, r.overlap_mins) for r in pairs] == [(1, 2, 45.0)]
    gaps = quality.gate_idle_gaps(f).collect()
    assert [(r.flight_id, r.idle_mins) for r in gaps] == [(3, 90.0)]


def test_usage_that_no_turnaround_accounts_for(spark):
    f = flights(spark, (1, at(8), at(9), at(9, 10)), (2, at(20), None, None), (3, at(14), None, at(15)))
    sessions = [("on block", "AAA", "G1", at(8, 30)), ("between", "AAA", "G1", at(11)), ("no airline", None, "G1", at(8, 30)),
                ("no gate", "AAA", None, at(8, 30)), ("still on block", "AAA", "G1", at(21)), ("no start", "AAA", "G1", None)]
    usage = spark.createDataFrame([("GPU", d, a, g, s, at(23)) for d, a, g, s in sessions * 2],
                                  "type_of_event string, device_id string, airline_id string, gate_id string, "
                                  "event_start_time timestamp_ntz, event_end_time timestamp_ntz")
    outside = [r.device_id for r in quality.usage_outside_block(f, usage).collect()]
    assert sorted(outside) == ["between", "no airline", "no gate", "no start"]
