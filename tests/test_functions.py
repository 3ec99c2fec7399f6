import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.functions.temporal import day_label, minutes_between, month_label, shift_timezone, to_wallclock
from tarmac.plans import bronze, silver

T = dt.datetime


def day(h, m, s=0, us=0, d=1):
    return T(2026, 5, d, h, m, s, us)


# Hand-made rows for the tests, placed on the bounds of every rule; not real operations data.
USAGE_SCHEMA = ("device_id string, airline_id string, gate_id string, event_start_time timestamp_ntz, "
                "event_end_time timestamp_ntz, operator_note string")
GPU_ROWS = [
    ("d1", "A1", "G1", day(10, 0), day(10, 5), None),
    ("d1", "A1", "G1", day(10, 0), day(10, 5), None),
    ("d2", "A1", "G1", day(10, 0), day(10, 4, 59), None),
    ("d3", None, "G1", day(10, 0), day(10, 30), None),
    ("d4", "A9", "G9", day(10, 0, 0, 900000), day(10, 5, 0, 100000), None),
]
PCA_ROWS = [
    ("d5", "A2", "G2", day(10, 0), day(18, 20), None),
    ("d6", "A9", "G9", day(10, 0), day(18, 20, 1), None),
    ("d7", "A9", "G9", day(10, 0), None, None),
    ("d8", "A9", "G9", day(10, 0), day(9, 50), None),
]
FLIGHT_SCHEMA = ("flight_id bigint, airline_id string, gate_id string, estimated_time_of_arrival timestamp_ntz, "
                 "estimated_time_of_departure timestamp_ntz, touch_down_time timestamp_ntz, "
                 "take_off_time timestamp_ntz, on_block_time timestamp_ntz, off_block_time timestamp_ntz")
FLIGHT_ROWS = [
    (1, "A1", "G1", day(10, 0), day(10, 15), day(9, 50), day(10, 10), day(10, 0), day(10, 5)),
    (2, "A2", "G2", day(10, 0), day(20, 0), day(10, 20), day(20, 30), day(10, 30), day(20, 20)),
    (3, "A3", "G3", day(10, 0), day(10, 14), day(10, 0), day(10, 14), day(10, 5), day(10, 10)),
    (4, "A4", "G4", day(10, 0), day(20, 6), day(10, 0), day(20, 6), day(10, 5), day(20, 0)),
    (5, None, "G1", day(10, 0), day(11, 0), None, None, day(10, 5), None),
]
ROUTE_SCHEMA = "airline_id string, take_off_time timestamp_ntz, source string, destination string, type_of_flight string"
ROUTE_ROWS = [
    ("A1", day(10, 10), "S1", "D1", "domestic"),
    ("A1", day(10, 10), "S1", "D1", "domestic"),
    ("A2", day(20, 30), "S2", "D2", "international"),
    ("A2", day(20, 30), "S2", "D3", "international"),
    ("A3", day(10, 14, 1), "S3", "D4", "domestic"),
]
RUN = dt.date(2026, 6, 1)


@pytest.fixture()
def feeds(spark):
    gpu = spark.createDataFrame(GPU_ROWS, USAGE_SCHEMA)
    pca = spark.createDataFrame(PCA_ROWS, USAGE_SCHEMA).select(
        "gate_id", "airline_id", "device_id", "event_end_time", "event_start_time", "operator_note")
    return gpu, pca


def test_usage_minutes_and_flags_on_bounds(spark, feeds):
    out = {r.device_id: (r.usage_in_mins, r.operation_flag, r.type_of_event)
           for r in silver.silver_usage(*feeds, RUN).collect()}
    assert out["d1"] == (5.0, "normal", "GPU")
    assert out["d2"] == (pytest.approx(299 / 60), "abnormal", "GPU")
    assert out["d3"] == (30.0, "discarded", "GPU")
    assert out["d4"] == (5.0, "normal", "GPU")
    assert out["d5"] == (500.0, "normal", "PCA")
    assert out["d6"] == (pytest.approx(30001 / 60), "abnormal", "PCA")
    assert out["d7"] == (None, "abnormal", "PCA")
    assert out["d8"] == (-10.0, "abnormal", "PCA")
    assert silver.silver_usage(*feeds, RUN).count() == 9


def test_flight_measures_on_bounds(spark):
    flights = spark.createDataFrame(FLIGHT_ROWS, FLIGHT_SCHEMA)
    rows = {r.flight_id: r for r in silver.silver_flights(flights, RUN).collect()}
    expect = {1: (10.0, 10.0, 5.0, "normal"), 2: (600.0, 0.0, 0.0, "normal"), 3: (9.0, 0.0, 0.0, "investigate"),
              4: (601.0, 0.0, 0.0, "investigate"), 5: (None, None, None, "normal")}
    for fid, (turn, arr, dep, flag) in expect.items():
        r = rows[fid]
        assert (r.turnaround_time, r.delay_in_arrival, r.delay_in_departure, r.turnaround_flag) == (
            turn, arr, dep, flag)
    assert rows[2].take_off_time == T(2026, 5, 2, 1, 0)
    assert rows[1].DataLoadDate == RUN


def test_shift_is_fixed_offset_and_follows_history(spark):
    df = spark.createDataFrame([(T(2026, 5, 1, 10, 0, 0, 123456),), (T(1900, 1, 1),), (None,)], "t timestamp_ntz")
    got = [r.t for r in shift_timezone(df, ["t"]).collect()]
    assert got == [T(2026, 5, 1, 14, 30, 0, 123456), T(1900, 1, 1, 4, 21, 10), None]
    berlin = [r.t for r in shift_timezone(df, ["t"], src="Europe/Berlin").collect()]
    assert berlin[0] == T(2026, 5, 1, 13, 30, 0, 123456)


def test_results_do_not_depend_on_session_zone(spark):
    flights = spark.createDataFrame(FLIGHT_ROWS, FLIGHT_SCHEMA)
    base = sorted(tuple(r) for r in silver.silver_flights(flights, RUN).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(tuple(r) for r in silver.silver_flights(flights, RUN).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other


def test_minutes_cut_each_end_to_seconds(spark):
    df = spark.createDataFrame([(day(10, 0, 0, 900000), day(10, 5, 0, 100000))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(minutes_between("a", "b")).first()[0] == 5.0


def test_period_labels():
    assert bronze.period_labels(dt.date(2026, 6, 1)) == ("20260601", "may2026")
    assert bronze.period_labels(dt.date(2027, 1, 1)) == ("20270101", "december2026")
    assert bronze.period_labels(dt.date(2026, 5, 1)) == ("20260501", "april2026")


def test_period_label_columns_match_python(spark):
    dates = [dt.date(2026, 5, 1), dt.date(2026, 5, 25), dt.date(2027, 1, 1), dt.date(2024, 3, 1)]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    got = [(r[0], r[1]) for r in df.select(day_label("d"), month_label("d")).collect()]
    assert got == [bronze.period_labels(d) for d in dates]


def test_text_times_are_parsed_strictly(spark):
    ok = spark.createDataFrame([("2026-05-01 10:00:00.250000",)], "t string")
    assert ok.select(to_wallclock("t")).first()[0] == T(2026, 5, 1, 10, 0, 0, 250000)
    bad = spark.createDataFrame([("2026-05-01 10:00:00",), ("not a time",)], "t string")
    with pytest.raises(Exception, match="not a valid time"):
        bad.select(to_wallclock("t")).collect()


def test_union_requires_same_columns(spark, feeds):
    gpu, pca = feeds
    with pytest.raises(silver.FeedSchemaMismatch):
        silver.union_feeds(gpu.withColumn("extra", F.lit(1)), pca)
    check = {r.column_name: r.matches for r in silver.usage_schema_check(spark, gpu, pca.drop("operator_note"))
             .collect()}
    assert check["operator_note"] is False and check["device_id"] is True
