"""Properties of the silver layer on generated rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.functions.temporal import minutes_between, shift_timezone
from tarmac.plans import silver

times = st.datetimes(min_value=dt.datetime(1950, 1, 1), max_value=dt.datetime(2100, 1, 1))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(times, times), min_size=1, max_size=40))
def test_fixed_shift_preserves_durations(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    before = [r[0] for r in df.select(minutes_between("a", "b")).collect()]
    after = [r[0] for r in shift_timezone(df, ["a", "b"]).select(minutes_between("a", "b")).collect()]
    assert before == after


@settings(max_examples=5, deadline=None)
@given(st.integers(0, 30), st.integers(0, 30))
def test_union_counts_add_up(spark, n_gpu, n_pca):
    schema = ("device_id string, airline_id string, gate_id string, event_start_time timestamp_ntz, "
              "event_end_time timestamp_ntz, operator_note string")
    row = ("d", "A", "G", dt.datetime(2026, 5, 1), None, None)
    gpu = spark.createDataFrame([row] * n_gpu, schema)
    pca = spark.createDataFrame([row] * n_pca, schema)
    u = silver.union_feeds(gpu, pca)
    assert u.count() == n_gpu + n_pca
    assert u.where("type_of_event = 'GPU'").count() == n_gpu
