"""Options of the rules: the usage bucket silver reads, lenient time text, turnaround end."""

import datetime as dt

from tarmac.functions.temporal import shift_timezone
from tarmac.jobs.common import load
from tarmac.plans import silver
from tests.test_functions import FLIGHT_ROWS, FLIGHT_SCHEMA


def test_lenient_text_times_become_null(spark):
    df = spark.createDataFrame([("2026-05-01 10:00:00",), ("garbled",)], "t string")
    got = [r.t for r in shift_timezone(df, ["t"], strict=False).collect()]
    assert got == [dt.datetime(2026, 5, 1, 14, 30), None]


def test_turnaround_can_end_at_off_block(spark):
    flights = spark.createDataFrame(FLIGHT_ROWS, FLIGHT_SCHEMA)
    rows = {r.flight_id: r.turnaround_time for r in silver.flight_measures(flights, end_col="off_block_time")
            .collect()}
    assert rows[1] == 5.0 and rows[2] == 590.0 and rows[5] is None
