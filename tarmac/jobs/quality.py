"""Data-quality jobs over the source and bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.jobs.common import load
from tarmac.operators import audit
from tarmac.plans import quality, silver
from tarmac.sources.feeds import FLIGHTS, GPU, PCA, ROUTES, SOURCE_TABLES


def _usage(spark: SparkSession, folder: str) -> DataFrame:
    return silver.union_feeds(load(spark, folder, GPU), load(spark, folder, PCA))


_USAGE_SQL = """
  SELECT 'GPU' AS type_of_event, device_id, airline_id, gate_id, event_start_time, event_end_time, operator_note FROM gpu_dataset
  UNION ALL
  SELECT 'PCA', device_id, airline_id, gate_id, event_start_time, event_end_time, operator_note FROM pca_dataset
"""


def flights_without_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Flights that no usage row can join by airline and gate."""
    return quality.flights_without_usage(load(spark, folder, FLIGHTS), _usage(spark, folder))


FLIGHTS_WITHOUT_USAGE_SQL = f"""
WITH u AS ({_USAGE_SQL})
SELECT flight_id, count(*) AS n_rows FROM flight_schedule_data f
GROUP BY flight_id
HAVING NOT bool_or(EXISTS (SELECT 1 FROM u WHERE u.airline_id = f.airline_id AND u.gate_id = f.gate_id))
"""


def usage_without_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Usage rows whose airline and gate match no flight, so they never reach gold."""
    return quality.usage_without_flight(load(spark, folder, FLIGHTS), _usage(spark, folder))


USAGE_WITHOUT_FLIGHT_SQL = f"""
WITH u AS ({_USAGE_SQL})
SELECT type_of_event, device_id, airline_id, gate_id, event_start_time, event_end_time, count(*) AS n_copies
FROM u WHERE NOT EXISTS (SELECT 1 FROM flight_schedule_data f WHERE f.airline_id = u.airline_id AND f.gate_id = u.gate_id)
GROUP BY ALL
"""


def route_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Take-offs carrying more than one different route."""
    return quality.route_conflicts(load(spark, folder, ROUTES))


ROUTE_CONFLICTS_SQL = """
SELECT airline_id, take_off_time, count(DISTINCT (source, destination, type_of_flight)) AS n_routes, count(*) AS n_rows
FROM location_reference_data GROUP BY airline_id, take_off_time
HAVING count(DISTINCT (source, destination, type_of_flight)) >= 2
"""


def flights_without_route(spark: SparkSession, folder: str) -> DataFrame:
    """Flights that get no route because no route has their airline and exact take-off."""
    return quality.flights_without_route(load(spark, folder, FLIGHTS), load(spark, folder, ROUTES))


FLIGHTS_WITHOUT_ROUTE_SQL = """
SELECT DISTINCT flight_id, airline_id, take_off_time FROM flight_schedule_data f
WHERE NOT EXISTS (SELECT 1 FROM location_reference_data r WHERE r.airline_id = f.airline_id AND r.take_off_time = f.take_off_time)
"""


def route_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Unrouted flights with a route of their airline within a minute of their take-off."""
    return quality.route_near_misses(load(spark, folder, FLIGHTS), load(spark, folder, ROUTES))


ROUTE_NEAR_MISSES_SQL = """
WITH f AS (
  SELECT DISTINCT flight_id, airline_id, take_off_time FROM flight_schedule_data f
  WHERE take_off_time IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM location_reference_data r WHERE r.airline_id = f.airline_id AND r.take_off_time = f.take_off_time)
), r AS (SELECT DISTINCT airline_id, take_off_time FROM location_reference_data)
SELECT f.flight_id, f.take_off_time AS flight_take_off, r.take_off_time AS route_take_off,
       date_diff('microsecond', f.take_off_time, r.take_off_time) / 1000000.0 AS diff_seconds
FROM f JOIN r ON f.airline_id = r.airline_id
WHERE abs(date_diff('microsecond', f.take_off_time, r.take_off_time)) <= 60000000
  AND date_diff('microsecond', f.take_off_time, r.take_off_time) <> 0
"""


def source_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: load(spark, folder, name) for name in SOURCE_TABLES}


def source_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, distinct rows and exact repeats of each source and bronze table."""
    return audit.duplicate_counts(source_tables(spark, folder))


SOURCE_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_repeated"
    for t in SOURCE_TABLES)


def null_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every column of every source and bronze table."""
    return audit.null_counts(source_tables(spark, folder))


def revised_flight_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Flight ids delivered in more than one version, and whether the gate changed."""
    return quality.revised_flight_ids(load(spark, folder, FLIGHTS))


REVISED_FLIGHT_IDS_SQL = """
WITH v AS (SELECT *, count(*) AS c FROM flight_schedule_data GROUP BY ALL)
SELECT flight_id, count(*) AS n_versions, sum(c) AS n_rows,
       count(DISTINCT coalesce(gate_id, chr(0) || 'null')) > 1 AS gate_changed
FROM v GROUP BY flight_id HAVING count(*) >= 2
"""


def invalid_usage_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Usage rows with a missing end or an end before the start."""
    return quality.invalid_usage_intervals(_usage(spark, folder)).select(
        "device_id", "airline_id", "gate_id", "event_start_time", "event_end_time", "operator_note",
        "type_of_event", "reason")


INVALID_USAGE_INTERVALS_SQL = f"""
WITH u AS ({_USAGE_SQL})
SELECT device_id, airline_id, gate_id, event_start_time, event_end_time, operator_note, type_of_event,
       CASE WHEN event_end_time IS NULL THEN 'missing_end' ELSE 'end_before_start' END AS reason
FROM u WHERE event_end_time IS NULL OR event_end_time < event_start_time
"""


def device_overlapping_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of sessions of one device whose time intervals overlap."""
    return quality.device_overlapping_sessions(_usage(spark, folder))


DEVICE_OVERLAPPING_SESSIONS_SQL = f"""
WITH s AS (SELECT DISTINCT device_id, event_start_time, event_end_time FROM ({_USAGE_SQL}) u
           WHERE event_end_time IS NOT NULL AND event_end_time >= event_start_time)
SELECT a.device_id, a.event_start_time AS first_start, a.event_end_time AS first_end,
       b.event_start_time AS second_start, b.event_end_time AS second_end
FROM s a JOIN s b ON a.device_id = b.device_id
 AND (a.event_start_time < b.event_start_time OR (a.event_start_time = b.event_start_time AND a.event_end_time < b.event_end_time))
 AND a.event_start_time < b.event_end_time AND b.event_start_time < a.event_end_time
"""



# Distinct on-block flights in Indian time, as DuckDB SQL.
_ON_BLOCK_SQL = """
WITH d AS (SELECT DISTINCT * FROM flight_schedule_data),
f AS (SELECT flight_id, airline_id, gate_id, take_off_time,
        timezone('Asia/Kolkata', timezone('UTC', on_block_time - INTERVAL 1 HOUR)) AS on_block_time,
        timezone('Asia/Kolkata', timezone('UTC', off_block_time - INTERVAL 1 HOUR)) AS off_block_time
      FROM d),
b AS (SELECT * FROM f WHERE gate_id IS NOT NULL AND on_block_time IS NOT NULL AND off_block_time IS NOT NULL
      AND off_block_time > on_block_time),
stays AS (SELECT gate_id, flight_id, min(on_block_time) AS on_block_time, max(off_block_time) AS off_block_time
          FROM b GROUP BY gate_id, flight_id)
"""


def gate_double_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of different flights on block at the same gate at overlapping times."""
    return quality.gate_double_occupancy(load(spark, folder, FLIGHTS))


GATE_DOUBLE_OCCUPANCY_SQL = _ON_BLOCK_SQL + """
SELECT a.gate_id, a.flight_id AS first_flight, a.on_block_time AS first_on, a.off_block_time AS first_off,
       b2.flight_id AS second_flight, b2.on_block_time AS second_on, b2.off_block_time AS second_off,
       date_diff('microsecond', b2.on_block_time, least(a.off_block_time, b2.off_block_time)) / 60000000.0 AS overlap_mins
FROM stays a JOIN stays b2 ON a.gate_id = b2.gate_id AND a.flight_id <> b2.flight_id
 AND b2.on_block_time < a.off_block_time AND a.on_block_time <= b2.on_block_time
 AND (a.on_block_time < b2.on_block_time OR a.flight_id < b2.flight_id)
"""


def usage_outside_block(spark: SparkSession, folder: str) -> DataFrame:
    """Usage sessions that start while no flight of their airline is on block at their gate."""
    return quality.usage_outside_block(load(spark, folder, FLIGHTS), _usage(spark, folder))


USAGE_OUTSIDE_BLOCK_SQL = _ON_BLOCK_SQL + f""",
u0 AS ({_USAGE_SQL}),
u AS (SELECT DISTINCT type_of_event, device_id, airline_id, gate_id,
        timezone('Asia/Kolkata', timezone('UTC', event_start_time - INTERVAL 1 HOUR)) AS event_start_time,
        timezone('Asia/Kolkata', timezone('UTC', event_end_time - INTERVAL 1 HOUR)) AS event_end_time
      FROM u0)
SELECT *, date_diff('second', event_start_time, event_end_time) / 60.0 AS usage_in_mins FROM u
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.airline_id = u.airline_id AND b.gate_id = u.gate_id
                  AND u.event_start_time BETWEEN b.on_block_time AND b.off_block_time)
  AND NOT EXISTS (SELECT 1 FROM f WHERE f.airline_id = u.airline_id AND f.gate_id = u.gate_id AND f.off_block_time IS NULL
                  AND f.take_off_time IS NULL AND u.event_start_time >= f.on_block_time)
"""


# Stored columns of each source and bronze table, in order.
SOURCE_COLUMNS = {
    "flight_schedule_data": ["flight_id", "airline_id", "gate_id", "estimated_time_of_arrival",
                             "estimated_time_of_departure", "touch_down_time", "take_off_time", "on_block_time",
                             "off_block_time"],
    "flight_schedule_bronze": ["flight_id", "airline_id", "gate_id", "estimated_time_of_arrival",
                               "estimated_time_of_departure", "touch_down_time", "take_off_time", "on_block_time",
                               "off_block_time", "DataLoadDate"],
    "gpu_dataset": ["device_id", "airline_id", "gate_id", "event_start_time", "event_end_time", "operator_note"],
    "pca_dataset": ["gate_id", "airline_id", "device_id", "event_end_time", "event_start_time", "operator_note"],
    "gpu_dataset_monthly": ["device_id", "airline_id", "gate_id", "event_start_time", "event_end_time",
                            "DataLoadDate", "operator_note", "load_month"],
    "location_reference_data": ["airline_id", "take_off_time", "source", "destination", "type_of_flight"],
}

NULL_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS n_rows, "
    f"count(*) - count(\"{col}\") AS n_null FROM {table}"
    for table, cols in SOURCE_COLUMNS.items() for col in cols)


def gate_idle_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Idle time at each gate before each flight blocks in (Indian time)."""
    return quality.gate_idle_gaps(load(spark, folder, FLIGHTS))


GATE_IDLE_GAPS_SQL = _ON_BLOCK_SQL + """,
p AS (SELECT *, max(off_block_time) OVER (PARTITION BY gate_id ORDER BY on_block_time, off_block_time, flight_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS idle_start FROM stays)
SELECT gate_id, flight_id, idle_start, on_block_time AS idle_end,
       date_diff('second', idle_start, on_block_time) / 60.0 AS idle_mins
FROM p WHERE on_block_time > idle_start
"""
