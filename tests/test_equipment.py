"""Sessions charged to flights, support and peak demand against brute force; forecasts against later departures."""

import datetime as dt
import random
from collections import defaultdict
from statistics import median

from pyspark.sql import functions as F

from tarmac.plans import charging, forecast
from tests.conftest import data_dir

SESSION_TYPES = ("type_of_event string, device_id string, airline_id string, gate_id string, event_start_time timestamp_ntz, "
                 "event_end_time timestamp_ntz")
DAY = dt.datetime(2026, 5, 4)


def minute(m):
    return None if m is None else DAY + dt.timedelta(minutes=m)


def sessions_of(spark, rows):
    return spark.createDataFrame([(k, d, a, g, minute(s), minute(e)) for k, d, a, g, s, e in rows], SESSION_TYPES)


def test_route_minutes_add_up(spark):
    folder = data_dir("odd")
    flights = spark.read.parquet(f"{folder}/flight_schedule_data.parquet")
    usage = (spark.read.parquet(f"{folder}/gpu_dataset.parquet").withColumn("type_of_event", F.lit("GPU"))
             .unionByName(spark.read.parquet(f"{folder}/pca_dataset.parquet").withColumn("type_of_event", F.lit("PCA"))))
    routes = charging.route_equipment_minutes(flights, usage, spark.read.parquet(f"{folder}/location_reference_data.parquet")).collect()
    assert sum(r.n_flights for r in routes) == flights.select("flight_id").distinct().count()
    totals = charging.session_flight_charging(flights, usage).where("flight_id is not null and usage_in_mins between 5 and 500")
    for kind, column in (("GPU", "gpu_mins"), ("PCA", "pca_mins")):
        want = totals.where(F.col("type_of_event") == kind).agg(F.sum("usage_in_mins")).first()[0]
        assert abs(sum(r[column] for r in routes) - want) < 1e-6 * want


def test_peak_demand_counts_devices_once(spark):
    rows = [("GPU", "GPU-X-1", None, "A", 0, 60), ("GPU", "GPU-X-1", None, "A", 30, 90), ("GPU", "GPU-X-1", None, "A", 0, 60),
            ("GPU", "GPU-X-2", None, "A", 60, 100), ("GPU", "GPU-X-3", None, "A", 100, 120),  # ends and starts at one instant
            ("GPU", "GPU-X-4", None, "A", 200, 199), ("GPU", "GPU-X-5", None, "A", 70, None), ("GPU", "GPU-X-6", None, "A", 70, 70),
            ("PCA", "PCA-X-1", None, "A", 5, 5), ("PCA", "odd", None, "A", 5, 10), ("PCA", "odd-Y", None, "A", 6, 10)]
    got = {(r.airport, r.type_of_event): (r.n_devices, r.peak_devices, r.peak_time) for r in charging.equipment_peak_demand(sessions_of(spark, rows)).collect()}
    assert got == {("X", "GPU"): (6, 2, minute(60 + 270)), ("X", "PCA"): (1, 0, None), (None, "PCA"): (2, 2, minute(6 + 270))}


def test_forecasts_beat_the_median_and_use_nothing_later(spark):
    as_of = dt.datetime(2026, 5, 25)
    flights = spark.read.parquet(f"{data_dir('sf0.01')}/flight_schedule_data.parquet")
    got = {tuple(r)[:7]: r.forecast_mins for r in forecast.turnaround_forecast(flights, as_of).collect()}
    assert len(got) == flights.where(F.col("on_block_time") >= F.lit("2026-05-25").cast("timestamp_ntz")).select(*forecast.KNOWN_ON_BLOCK).distinct().count()
    assert min(got.values()) >= 0
    rows = flights.where("on_block_time is not null and take_off_time is not null").collect()
    taken = defaultdict(list)
    for r in rows:
        taken[r.take_off_time < as_of].append(((r.take_off_time - r.on_block_time).total_seconds() / 60, tuple(r[c] for c in forecast.KNOWN_ON_BLOCK)))
    usual = median(t for t, _ in taken[True])
    errors = [(abs(t - got[key]), abs(t - usual)) for t, key in taken[False] if key in got]
    assert median(e for e, _ in errors) <= 0.5 * median(e for _, e in errors)
    later = F.col("on_block_time") >= F.lit("2026-05-25").cast("timestamp_ntz")
    changed = flights.withColumns({c: F.when(later, F.lit(None).cast("timestamp_ntz")).otherwise(F.col(c)) for c in ("take_off_time", "off_block_time")})
    assert {tuple(r)[:7]: r.forecast_mins for r in forecast.turnaround_forecast(changed, as_of).collect()} == got
