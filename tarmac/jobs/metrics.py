"""Operational metric jobs: turnaround, earliness, equipment use and occupancy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tarmac.jobs.common import Warehouse, load
from tarmac.plans import bronze, forecast, metrics, silver
from tarmac.sources.feeds import FLIGHTS, GPU, GPU_MONTHLY, PCA

FORECAST_FROM = dt.datetime(2026, 5, 25)


def _usage(spark: SparkSession, folder: str) -> DataFrame:
    return silver.union_feeds(load(spark, folder, GPU), load(spark, folder, PCA))


def _flights(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, FLIGHTS)


# Shifted, measured distinct flights in DuckDB, shared by the flight metrics below.
_FLIGHTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM flight_schedule_data),
s AS (
  SELECT flight_id, airline_id, gate_id,
    timezone('Asia/Kolkata', timezone('UTC', estimated_time_of_arrival - INTERVAL 1 HOUR)) AS estimated_time_of_arrival,
    timezone('Asia/Kolkata', timezone('UTC', estimated_time_of_departure - INTERVAL 1 HOUR)) AS estimated_time_of_departure,
    timezone('Asia/Kolkata', timezone('UTC', touch_down_time - INTERVAL 1 HOUR)) AS touch_down_time,
    timezone('Asia/Kolkata', timezone('UTC', take_off_time - INTERVAL 1 HOUR)) AS take_off_time,
    timezone('Asia/Kolkata', timezone('UTC', on_block_time - INTERVAL 1 HOUR)) AS on_block_time,
    timezone('Asia/Kolkata', timezone('UTC', off_block_time - INTERVAL 1 HOUR)) AS off_block_time
  FROM d
),
m0 AS (
  SELECT *, date_diff('second', on_block_time, take_off_time) / 60.0 AS turnaround_time,
    date_diff('second', touch_down_time, estimated_time_of_arrival) / 60.0 AS a,
    date_diff('second', take_off_time, estimated_time_of_departure) / 60.0 AS d
  FROM s
),
m AS (
  SELECT *, CASE WHEN a < 0 THEN 0.0 ELSE a END AS delay_in_arrival,
         CASE WHEN d < 0 THEN 0.0 ELSE d END AS delay_in_departure,
         CASE WHEN turnaround_time > 600 OR turnaround_time < 10 THEN 'investigate' ELSE 'normal' END AS turnaround_flag
  FROM m0
)
"""

# Tagged, shifted, measured usage rows in DuckDB.
_USAGE_SQL = """
WITH u0 AS (
  SELECT 'GPU' AS type_of_event, device_id, airline_id, gate_id, event_start_time, event_end_time FROM gpu_dataset
  UNION ALL
  SELECT 'PCA', device_id, airline_id, gate_id, event_start_time, event_end_time FROM pca_dataset
),
u1 AS (
  SELECT type_of_event, device_id, airline_id, gate_id,
    timezone('Asia/Kolkata', timezone('UTC', event_start_time - INTERVAL 1 HOUR)) AS event_start_time,
    timezone('Asia/Kolkata', timezone('UTC', event_end_time - INTERVAL 1 HOUR)) AS event_end_time
  FROM u0
),
u2 AS (SELECT *, date_diff('second', event_start_time, event_end_time) / 60.0 AS usage_in_mins FROM u1),
u AS (
  SELECT *, CASE WHEN airline_id IS NULL THEN 'discarded'
                 WHEN usage_in_mins >= 5 AND usage_in_mins <= 500 THEN 'normal' ELSE 'abnormal' END AS operation_flag
  FROM u2
)
"""


def turnaround_investigation_list(spark: SparkSession, folder: str) -> DataFrame:
    """Flights whose turnaround is under 10 or over 600 minutes."""
    return metrics.turnaround_investigation_list(_flights(spark, folder))


TURNAROUND_INVESTIGATION_LIST_SQL = _FLIGHTS_SQL + """
SELECT flight_id, airline_id, gate_id, on_block_time, take_off_time, turnaround_time FROM m
WHERE turnaround_flag = 'investigate' AND turnaround_time IS NOT NULL
"""


def usage_flag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Usage rows and minutes per equipment type and operation flag."""
    return metrics.usage_flag_summary(_usage(spark, folder))


USAGE_FLAG_SUMMARY_SQL = _USAGE_SQL + """
SELECT type_of_event, operation_flag, count(*) AS n_rows, count(*) FILTER (WHERE usage_in_mins IS NULL) AS n_null_usage,
       sum(usage_in_mins) AS total_mins
FROM u GROUP BY ALL
"""


def turnaround_flag_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Flights and investigated turnarounds per airline and local departure date."""
    return metrics.turnaround_flag_daily(_flights(spark, folder))


TURNAROUND_FLAG_DAILY_SQL = _FLIGHTS_SQL + """
SELECT airline_id, CAST(estimated_time_of_departure AS DATE) AS dep_date, count(*) AS n_flights,
       count(*) FILTER (WHERE turnaround_flag = 'investigate') AS n_investigate,
       count(*) FILTER (WHERE turnaround_time IS NULL) AS n_null_turnaround
FROM m GROUP BY ALL
"""


def airline_daily_earliness(spark: SparkSession, folder: str) -> DataFrame:
    """Mean minutes early at arrival and departure per airline and local departure date."""
    return metrics.airline_daily_earliness(_flights(spark, folder))


AIRLINE_DAILY_EARLINESS_SQL = _FLIGHTS_SQL + """
SELECT airline_id, CAST(estimated_time_of_departure AS DATE) AS dep_date, count(*) AS n_flights,
       avg(delay_in_arrival) AS avg_arrival, avg(delay_in_departure) AS avg_departure,
       count(*) FILTER (WHERE delay_in_departure > 0) AS n_early_departures
FROM m GROUP BY ALL
"""


def device_daily_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and plausible minutes of use per device and local day."""
    return metrics.device_daily_utilization(_usage(spark, folder))


DEVICE_DAILY_UTILIZATION_SQL = _USAGE_SQL + """
SELECT device_id, type_of_event, CAST(event_start_time AS DATE) AS use_date, count(*) AS n_sessions,
       count(*) FILTER (WHERE operation_flag = 'normal') AS n_normal,
       coalesce(sum(usage_in_mins) FILTER (WHERE operation_flag = 'normal'), 0.0) AS normal_mins
FROM u GROUP BY ALL
"""


def gate_daily_usage_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """GPU and PCA minutes per gate and local day."""
    return metrics.gate_daily_usage_minutes(_usage(spark, folder))


GATE_DAILY_USAGE_MINUTES_SQL = _USAGE_SQL + """
SELECT gate_id, CAST(event_start_time AS DATE) AS use_date,
  coalesce(sum(usage_in_mins) FILTER (WHERE operation_flag <> 'discarded' AND type_of_event = 'GPU'), 0.0) AS gpu_mins,
  coalesce(sum(usage_in_mins) FILTER (WHERE operation_flag <> 'discarded' AND type_of_event = 'PCA'), 0.0) AS pca_mins,
  count(*) AS n_rows
FROM u GROUP BY ALL
"""


def gate_hourly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Flights occupying each gate in each local clock hour, on-block to off-block."""
    return metrics.gate_hourly_occupancy(_flights(spark, folder))


GATE_HOURLY_OCCUPANCY_SQL = _FLIGHTS_SQL + """
, f AS (SELECT * FROM s WHERE gate_id IS NOT NULL AND on_block_time IS NOT NULL AND off_block_time IS NOT NULL
        AND off_block_time > on_block_time),
h AS (SELECT gate_id, flight_id, unnest(generate_series(date_trunc('hour', on_block_time),
        off_block_time - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hs FROM f)
SELECT gate_id, date_trunc('hour', hs) AS hour_start, count(DISTINCT flight_id) AS n_flights FROM h GROUP BY ALL
"""


def busiest_gates_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The ten gates with the most plausible equipment minutes."""
    return metrics.busiest_gates(_usage(spark, folder), 10)


BUSIEST_GATES_TOP10_SQL = _USAGE_SQL + """
, t AS (SELECT gate_id, sum(usage_in_mins) AS total_mins FROM u WHERE operation_flag = 'normal' AND gate_id IS NOT NULL
        GROUP BY gate_id)
SELECT CAST(row_number() OVER (ORDER BY total_mins DESC, gate_id ASC) AS INTEGER) AS rank, gate_id, total_mins
FROM t ORDER BY total_mins DESC, gate_id ASC LIMIT 10
"""


def airline_turnaround_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median turnaround per airline."""
    return metrics.airline_turnaround_median(_flights(spark, folder))


AIRLINE_TURNAROUND_MEDIAN_SQL = """
WITH d AS (SELECT DISTINCT * FROM flight_schedule_data),
m AS (SELECT airline_id, date_diff('second', on_block_time, take_off_time) / 60.0 AS t FROM d)
SELECT airline_id, count(*) AS n_flights, count(t) AS n_measured, median(t) AS median_turnaround FROM m GROUP BY ALL
"""


def airline_turnaround_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile turnaround per airline."""
    return metrics.airline_turnaround_percentiles_approx(_flights(spark, folder))


def distinct_devices_per_airport_day_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct devices per airport, equipment type and local day."""
    return metrics.distinct_devices_per_airport_day_approx(_usage(spark, folder))


def device_usage_islands(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's overlapping or touching sessions merged into blocks of use."""
    return metrics.device_usage_islands(_usage(spark, folder))


DEVICE_USAGE_ISLANDS_SQL = _USAGE_SQL + """
, s AS (SELECT DISTINCT device_id, event_start_time, event_end_time FROM u
        WHERE event_end_time IS NOT NULL AND event_end_time >= event_start_time),
p AS (SELECT *, max(event_end_time) OVER (PARTITION BY device_id ORDER BY event_start_time, event_end_time
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM s),
b AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR event_start_time > prev_end THEN 1 ELSE 0 END)
        OVER (PARTITION BY device_id ORDER BY event_start_time, event_end_time ROWS UNBOUNDED PRECEDING) AS blk FROM p)
SELECT device_id, min(event_start_time) AS block_start, max(event_end_time) AS block_end, count(*) AS n_sessions
FROM b GROUP BY device_id, blk
"""


def gpu_pca_minutes_per_flight(spark: SparkSession, folder: str) -> DataFrame:
    """GPU and PCA minutes used during each flight's time on block."""
    usage = silver.union_feeds(load(spark, folder, GPU), load(spark, folder, PCA))
    return metrics.gpu_pca_minutes_per_flight(_flights(spark, folder), usage)


GPU_PCA_MINUTES_PER_FLIGHT_SQL = _FLIGHTS_SQL + """
, f AS (SELECT * FROM s WHERE airline_id IS NOT NULL AND gate_id IS NOT NULL AND on_block_time IS NOT NULL
        AND off_block_time IS NOT NULL),
ud AS (SELECT DISTINCT * FROM (
  SELECT 'GPU' AS type_of_event, * FROM gpu_dataset UNION ALL BY NAME SELECT 'PCA' AS type_of_event, * FROM pca_dataset)),
u AS (SELECT type_of_event, airline_id, gate_id,
        timezone('Asia/Kolkata', timezone('UTC', event_start_time - INTERVAL 1 HOUR)) AS st,
        date_diff('second', event_start_time, event_end_time) / 60.0 AS mins FROM ud)
SELECT f.flight_id, f.on_block_time,
  coalesce(sum(u.mins) FILTER (WHERE u.type_of_event = 'GPU'), 0.0) AS gpu_mins,
  coalesce(sum(u.mins) FILTER (WHERE u.type_of_event = 'PCA'), 0.0) AS pca_mins,
  count(u.type_of_event) AS n_events
FROM f LEFT JOIN u ON f.airline_id = u.airline_id AND f.gate_id = u.gate_id AND u.st BETWEEN f.on_block_time AND f.off_block_time
GROUP BY f.flight_id, f.airline_id, f.gate_id, f.estimated_time_of_arrival, f.estimated_time_of_departure,
         f.touch_down_time, f.take_off_time, f.on_block_time, f.off_block_time
"""


def monthly_bucket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct events per monthly bucket and load date of the bronze power feed."""
    return metrics.monthly_bucket_counts(load(spark, folder, GPU_MONTHLY))


MONTHLY_BUCKET_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT load_month, DataLoadDate, device_id, airline_id, gate_id, event_start_time, event_end_time
           FROM gpu_dataset_monthly),
mo AS (SELECT device_id, airline_id, gate_id, event_start_time, event_end_time, count(DISTINCT load_month) AS nm
       FROM e GROUP BY ALL)
SELECT load_month, DataLoadDate,
  (SELECT count(*) FROM gpu_dataset_monthly g WHERE g.load_month = e.load_month AND g.DataLoadDate = e.DataLoadDate) AS n_rows,
  count(*) AS n_distinct_events,
  count(*) FILTER (WHERE mo.nm > 1) AS n_shared
FROM e JOIN mo ON e.device_id IS NOT DISTINCT FROM mo.device_id AND e.airline_id IS NOT DISTINCT FROM mo.airline_id
  AND e.gate_id IS NOT DISTINCT FROM mo.gate_id AND e.event_start_time IS NOT DISTINCT FROM mo.event_start_time
  AND e.event_end_time IS NOT DISTINCT FROM mo.event_end_time
GROUP BY load_month, DataLoadDate
"""


def turnaround_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the turnaround of every flight that came on block since the model's date."""
    return forecast.turnaround_forecast(_flights(spark, folder), FORECAST_FROM)
