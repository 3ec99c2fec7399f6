"""Silver jobs: usage, flights and routes with Indian times, measures and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.functions.temporal import minutes_between, shift_timezone
from tarmac.functions.measures import turnaround_flag
from tarmac.jobs.bronze import BRONZE_FLIGHT_INCREMENTAL_LOAD_SQL
from tarmac.jobs.common import RUN_DATE, RUN_MONTH, Warehouse, load
from tarmac.plans import bronze, silver
from tarmac.sources import storage
from tarmac.sources.feeds import (
    FLIGHT_COLUMNS, FLIGHT_TIME_COLUMNS, FLIGHTS, FLIGHTS_BRONZE, GPU, GPU_MONTHLY, PCA, ROUTES,
)


def usage_feed_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the column names and types of both usage feeds before they are unioned."""
    return silver.usage_schema_check(spark, load(spark, folder, GPU), load(spark, folder, PCA))


def usage_feed_union(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds tagged GPU / PCA and unioned by name; every row kept, nothing shifted."""
    return silver.union_feeds(load(spark, folder, GPU), load(spark, folder, PCA))


USAGE_FEED_UNION_SQL = """
SELECT device_id, airline_id, gate_id, event_start_time, event_end_time, operator_note, 'GPU' AS type_of_event
FROM gpu_dataset
UNION ALL
SELECT device_id, airline_id, gate_id, event_start_time, event_end_time, operator_note, 'PCA' AS type_of_event
FROM pca_dataset
"""


def silver_usage_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver usage table from both source feeds and store it (overwrite)."""
    wh = Warehouse.fresh(spark, "silver-usage")
    df = silver.silver_usage(load(spark, folder, GPU), load(spark, folder, PCA), RUN_DATE)
    storage.overwrite_table(spark, df, wh.silver_usage, keep_columns=True)
    return storage.read_table(spark, wh.silver_usage)


def silver_usage_sql(gpu: str, pca: str) -> str:
    """DuckDB SQL of silver usage over two feed relations that carry ``DataLoadDate``."""
    return f"""
WITH u AS (
  SELECT device_id, airline_id, gate_id, event_start_time, event_end_time, operator_note, DataLoadDate,
         'GPU' AS type_of_event FROM {gpu} g
  UNION ALL
  SELECT device_id, airline_id, gate_id, event_start_time, event_end_time, operator_note, DataLoadDate,
         'PCA' FROM {pca} p
), s AS (
  SELECT device_id, airline_id, gate_id,
         timezone('Asia/Kolkata', timezone('UTC', event_start_time - INTERVAL 1 HOUR)) AS event_start_time,
         timezone('Asia/Kolkata', timezone('UTC', event_end_time - INTERVAL 1 HOUR)) AS event_end_time,
         operator_note, DataLoadDate, type_of_event
  FROM u
), m AS (
  SELECT *, date_diff('second', event_start_time, event_end_time) / 60.0 AS usage_in_mins FROM s
)
SELECT *, CASE WHEN airline_id IS NULL THEN 'discarded'
               WHEN usage_in_mins >= 5 AND usage_in_mins <= 500 THEN 'normal'
               ELSE 'abnormal' END AS operation_flag
FROM m
"""


def stamped_sql(table: str) -> str:
    """A source table stamped with the run date, as a DuckDB relation."""
    return f"(SELECT *, DATE '2026-06-01' AS DataLoadDate FROM {table})"


SILVER_USAGE_BUILD_SQL = silver_usage_sql(stamped_sql("gpu_dataset"), stamped_sql("pca_dataset"))


def silver_usage_from_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Silver usage from the power feed's monthly bucket (a parameter) and the air feed."""
    wh = Warehouse.fresh(spark, "silver-usage-bucket")
    gpu = bronze.month_rows(load(spark, folder, GPU_MONTHLY), RUN_MONTH)
    df = silver.silver_usage(gpu, load(spark, folder, PCA), RUN_DATE)
    storage.overwrite_table(spark, df, wh.silver_usage, keep_columns=True)
    return storage.read_table(spark, wh.silver_usage)


SILVER_USAGE_FROM_BUCKET_SQL = silver_usage_sql(
    "(SELECT * FROM gpu_dataset_monthly WHERE load_month = 'may2026')", stamped_sql("pca_dataset"))


def silver_flights_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver flight table from the flight source and store it (overwrite)."""
    wh = Warehouse.fresh(spark, "silver-flights")
    df = silver.silver_flights(load(spark, folder, FLIGHTS), RUN_DATE)
    storage.overwrite_table(spark, df, wh.silver_flights, keep_columns=True)
    return storage.read_table(spark, wh.silver_flights)


def silver_flights_sql(flights: str) -> str:
    """DuckDB SQL of silver flights over a flight relation that carries ``DataLoadDate``."""
    return f"""
WITH s AS (
  SELECT flight_id, airline_id, gate_id,
    timezone('Asia/Kolkata', timezone('UTC', estimated_time_of_arrival - INTERVAL 1 HOUR)) AS estimated_time_of_arrival,
    timezone('Asia/Kolkata', timezone('UTC', estimated_time_of_departure - INTERVAL 1 HOUR)) AS estimated_time_of_departure,
    timezone('Asia/Kolkata', timezone('UTC', touch_down_time - INTERVAL 1 HOUR)) AS touch_down_time,
    timezone('Asia/Kolkata', timezone('UTC', take_off_time - INTERVAL 1 HOUR)) AS take_off_time,
    timezone('Asia/Kolkata', timezone('UTC', on_block_time - INTERVAL 1 HOUR)) AS on_block_time,
    timezone('Asia/Kolkata', timezone('UTC', off_block_time - INTERVAL 1 HOUR)) AS off_block_time,
    DataLoadDate
  FROM {flights} src
), m AS (
  SELECT *,
    date_diff('second', on_block_time, take_off_time) / 60.0 AS turnaround_time,
    date_diff('second', touch_down_time, estimated_time_of_arrival) / 60.0 AS a,
    date_diff('second', take_off_time, estimated_time_of_departure) / 60.0 AS d
  FROM s
)
SELECT flight_id, airline_id, gate_id, estimated_time_of_arrival, estimated_time_of_departure, touch_down_time,
       take_off_time, on_block_time, off_block_time, DataLoadDate, turnaround_time,
       CASE WHEN a < 0 THEN 0.0 ELSE a END AS delay_in_arrival,
       CASE WHEN d < 0 THEN 0.0 ELSE d END AS delay_in_departure,
       CASE WHEN turnaround_time > 600 OR turnaround_time < 10 THEN 'investigate' ELSE 'normal' END AS turnaround_flag
FROM m
"""


SILVER_FLIGHTS_BUILD_SQL = silver_flights_sql(stamped_sql("flight_schedule_data"))


def silver_routes_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver route table (every timestamp shifted once) and store it (overwrite)."""
    wh = Warehouse.fresh(spark, "silver-routes")
    df = silver.silver_routes(load(spark, folder, ROUTES), RUN_DATE)
    storage.overwrite_table(spark, df, wh.silver_routes, keep_columns=True)
    return storage.read_table(spark, wh.silver_routes)


def silver_routes_sql(routes: str) -> str:
    """DuckDB SQL of silver routes over a route relation that carries ``DataLoadDate``."""
    return f"""
SELECT airline_id, timezone('Asia/Kolkata', timezone('UTC', take_off_time - INTERVAL 1 HOUR)) AS take_off_time,
       source, destination, type_of_flight, DataLoadDate
FROM {routes} src
"""


SILVER_ROUTES_BUILD_SQL = silver_routes_sql(stamped_sql("location_reference_data"))


def schedule_time_shift(spark: SparkSession, folder: str) -> DataFrame:
    """The six flight times re-expressed from fixed UTC+1 to Indian wall-clock time."""
    return shift_timezone(load(spark, folder, FLIGHTS), FLIGHT_TIME_COLUMNS).select(*FLIGHT_COLUMNS)


SCHEDULE_TIME_SHIFT_SQL = """
SELECT flight_id, airline_id, gate_id,
  timezone('Asia/Kolkata', timezone('UTC', estimated_time_of_arrival - INTERVAL 1 HOUR)) AS estimated_time_of_arrival,
  timezone('Asia/Kolkata', timezone('UTC', estimated_time_of_departure - INTERVAL 1 HOUR)) AS estimated_time_of_departure,
  timezone('Asia/Kolkata', timezone('UTC', touch_down_time - INTERVAL 1 HOUR)) AS touch_down_time,
  timezone('Asia/Kolkata', timezone('UTC', take_off_time - INTERVAL 1 HOUR)) AS take_off_time,
  timezone('Asia/Kolkata', timezone('UTC', on_block_time - INTERVAL 1 HOUR)) AS on_block_time,
  timezone('Asia/Kolkata', timezone('UTC', off_block_time - INTERVAL 1 HOUR)) AS off_block_time
FROM flight_schedule_data
"""


def silver_flights_berlin_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Flight times read as Central European time with summer time, shown in Indian time."""
    return shift_timezone(load(spark, folder, FLIGHTS), FLIGHT_TIME_COLUMNS, src="Europe/Berlin").select(
        *FLIGHT_COLUMNS)


SILVER_FLIGHTS_BERLIN_ZONE_SQL = """
SELECT flight_id, airline_id, gate_id,
  timezone('Asia/Kolkata', timezone('Europe/Berlin', estimated_time_of_arrival)) AS estimated_time_of_arrival,
  timezone('Asia/Kolkata', timezone('Europe/Berlin', estimated_time_of_departure)) AS estimated_time_of_departure,
  timezone('Asia/Kolkata', timezone('Europe/Berlin', touch_down_time)) AS touch_down_time,
  timezone('Asia/Kolkata', timezone('Europe/Berlin', take_off_time)) AS take_off_time,
  timezone('Asia/Kolkata', timezone('Europe/Berlin', on_block_time)) AS on_block_time,
  timezone('Asia/Kolkata', timezone('Europe/Berlin', off_block_time)) AS off_block_time
FROM flight_schedule_data
"""


def flight_delays_late_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes late at landing and take-off (negatives floored at 0)."""
    df = silver.flight_measures(load(spark, folder, FLIGHTS), direction="late")
    return df.select("flight_id", "arrival_delay", "departure_delay")


FLIGHT_DELAYS_LATE_DIRECTION_SQL = """
WITH m AS (
  SELECT flight_id,
    date_diff('second', estimated_time_of_arrival, touch_down_time) / 60.0 AS a,
    date_diff('second', estimated_time_of_departure, take_off_time) / 60.0 AS d
  FROM flight_schedule_data
)
SELECT flight_id, CASE WHEN a < 0 THEN 0.0 ELSE a END AS arrival_delay,
       CASE WHEN d < 0 THEN 0.0 ELSE d END AS departure_delay
FROM m
"""


def turnaround_to_off_block(spark: SparkSession, folder: str) -> DataFrame:
    """Turnaround from on-block to off-block (taxi-out left out), with the usual flag."""
    df = load(spark, folder, FLIGHTS).withColumn(
        "turnaround_time", minutes_between("on_block_time", "off_block_time"))
    return df.select("flight_id", "turnaround_time", turnaround_flag().alias("turnaround_flag"))


TURNAROUND_TO_OFF_BLOCK_SQL = """
WITH m AS (SELECT flight_id, date_diff('second', on_block_time, off_block_time) / 60.0 AS turnaround_time
           FROM flight_schedule_data)
SELECT flight_id, turnaround_time,
       CASE WHEN turnaround_time > 600 OR turnaround_time < 10 THEN 'investigate' ELSE 'normal' END AS turnaround_flag
FROM m
"""


USAGE_FEED_SCHEMA_CHECK_SQL = """
WITH t AS (
  SELECT table_name, column_name,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint'
                        WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date'
                        WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END AS spark_type
  FROM information_schema.columns WHERE table_name IN ('gpu_dataset', 'pca_dataset')
), g AS (SELECT column_name, spark_type FROM t WHERE table_name = 'gpu_dataset'),
p AS (SELECT column_name, spark_type FROM t WHERE table_name = 'pca_dataset')
SELECT coalesce(g.column_name, p.column_name) AS column_name, g.spark_type AS gpu_type, p.spark_type AS pca_type,
       coalesce(g.spark_type = p.spark_type, false) AS matches
FROM g FULL JOIN p ON g.column_name = p.column_name
"""


def silver_flights_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Store the silver rows of the existing bronze flights, load a day's flights into bronze, and add those alone to silver."""
    wh = Warehouse.fresh(spark, "silver-incremental")
    bronze.adopt_flight_table(spark, load(spark, folder, FLIGHTS_BRONZE), wh.bronze.flights)
    silver.update_silver_flights(spark, wh.bronze.flights, wh.silver_flights)
    bronze.incremental_load(spark, load(spark, folder, FLIGHTS), wh.bronze.flights, RUN_DATE)
    silver.update_silver_flights(spark, wh.bronze.flights, wh.silver_flights)
    return storage.read_table(spark, wh.silver_flights)


SILVER_FLIGHTS_INCREMENTAL_SQL = silver_flights_sql(f"({BRONZE_FLIGHT_INCREMENTAL_LOAD_SQL})")


def silver_routes_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver route table, then overwrite it with take-off times that just missed their flight set right."""
    wh = Warehouse.fresh(spark, "silver-routes-repair")
    storage.overwrite_table(spark, silver.silver_routes(load(spark, folder, ROUTES), RUN_DATE), wh.silver_routes, keep_columns=True)
    flights = shift_timezone(load(spark, folder, FLIGHTS).select(*silver.ROUTE_KEYS), ["take_off_time"])
    repaired = silver.repair_routes(flights, storage.read_table(spark, wh.silver_routes))
    storage.overwrite_table(spark, repaired, wh.silver_routes, keep_columns=True)
    return storage.read_table(spark, wh.silver_routes).select(
        *silver.ROUTE_KEYS, silver.ENTERED, "source", "destination", "type_of_flight", bronze.LOAD_DATE)


SILVER_ROUTES_REPAIR_SQL = """
WITH f AS (SELECT DISTINCT airline_id, take_off_time AS t FROM flight_schedule_data WHERE airline_id IS NOT NULL AND take_off_time IS NOT NULL),
r AS (SELECT DISTINCT airline_id, take_off_time AS t FROM location_reference_data WHERE airline_id IS NOT NULL AND take_off_time IS NOT NULL),
stray AS (SELECT * FROM r ANTI JOIN f USING (airline_id, t)), unrouted AS (SELECT * FROM f ANTI JOIN r USING (airline_id, t)),
pairs AS (
  SELECT s.airline_id, s.t AS entered, u.t AS flown FROM stray s JOIN unrouted u
  ON u.airline_id = s.airline_id AND u.t BETWEEN s.t - INTERVAL 60 SECOND AND s.t + INTERVAL 60 SECOND
), fixes AS (
  SELECT airline_id, entered, flown FROM pairs
  QUALIFY count(*) OVER (PARTITION BY airline_id, entered) = 1 AND count(*) OVER (PARTITION BY airline_id, flown) = 1
)
SELECT l.airline_id, timezone('Asia/Kolkata', timezone('UTC', coalesce(flown, take_off_time) - INTERVAL 1 HOUR)) AS take_off_time,
       timezone('Asia/Kolkata', timezone('UTC', take_off_time - INTERVAL 1 HOUR)) AS entered_take_off_time,
       source, destination, type_of_flight, DATE '2026-06-01' AS DataLoadDate
FROM location_reference_data l LEFT JOIN fixes x ON x.airline_id = l.airline_id AND x.entered = l.take_off_time
"""
