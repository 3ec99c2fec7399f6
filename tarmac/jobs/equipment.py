"""Equipment jobs: sessions charged to flights and routes, support on the stand, and peak demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.jobs.common import load
from tarmac.plans import charging, silver
from tarmac.sources.feeds import FLIGHTS, GPU, PCA, ROUTES


def _usage(spark: SparkSession, folder: str) -> DataFrame:
    return silver.union_feeds(load(spark, folder, GPU), load(spark, folder, PCA))


def _indian(column: str) -> str:
    return f"timezone('Asia/Kolkata', timezone('UTC', {column} - INTERVAL 1 HOUR)) AS {column}"


_SESSIONS_SQL = """
  SELECT DISTINCT 'GPU' AS type_of_event, device_id, airline_id, gate_id, event_start_time, event_end_time FROM gpu_dataset
  UNION ALL
  SELECT DISTINCT 'PCA', device_id, airline_id, gate_id, event_start_time, event_end_time FROM pca_dataset
"""

_CHARGED_SQL = f"""
  SELECT s.*, (
    SELECT arg_min(f.flight_id, (-epoch_us(f.on_block_time), f.flight_id)) FROM flight_schedule_data f
    WHERE f.airline_id = s.airline_id AND f.gate_id = s.gate_id AND f.on_block_time <= s.event_start_time
      AND s.event_start_time <= CASE WHEN f.off_block_time >= f.on_block_time THEN f.off_block_time
                                     WHEN f.take_off_time >= f.on_block_time THEN f.take_off_time ELSE TIMESTAMP 'infinity' END) AS flight_id
  FROM ({_SESSIONS_SQL}) s
"""


def session_flight_charging(spark: SparkSession, folder: str) -> DataFrame:
    """The one flight that each equipment session served."""
    return charging.session_flight_charging(load(spark, folder, FLIGHTS), _usage(spark, folder))


SESSION_FLIGHT_CHARGING_SQL = f"""
SELECT type_of_event, device_id, airline_id, gate_id, {_indian('event_start_time')}, {_indian('event_end_time')}, flight_id,
       date_diff('second', event_start_time, event_end_time) / 60.0 AS usage_in_mins
FROM ({_CHARGED_SQL})
"""


def route_equipment_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Flights and equipment minutes of every route."""
    return charging.route_equipment_minutes(load(spark, folder, FLIGHTS), _usage(spark, folder), load(spark, folder, ROUTES))


ROUTE_EQUIPMENT_MINUTES_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT flight_id, r.source, r.destination FROM flight_schedule_data f
  JOIN location_reference_data r ON r.airline_id = f.airline_id AND r.take_off_time = f.take_off_time
  WHERE r.source IS NOT NULL AND r.destination IS NOT NULL
), single AS (
  SELECT flight_id, any_value(source) AS source, any_value(destination) AS destination FROM pairs GROUP BY flight_id HAVING count(*) = 1
), minutes AS (
  SELECT flight_id, type_of_event, date_diff('second', event_start_time, event_end_time) / 60.0 AS m FROM ({_CHARGED_SQL})
), used AS (
  SELECT flight_id, sum(m) FILTER (type_of_event = 'GPU') AS gpu, sum(m) FILTER (type_of_event = 'PCA') AS pca
  FROM minutes WHERE m BETWEEN 5 AND 500 GROUP BY flight_id
)
SELECT source, destination, count(*) AS n_flights, coalesce(sum(gpu), 0.0) AS gpu_mins, coalesce(sum(pca), 0.0) AS pca_mins
FROM (SELECT DISTINCT flight_id FROM flight_schedule_data) LEFT JOIN single USING (flight_id) LEFT JOIN used USING (flight_id)
GROUP BY source, destination
"""


def flight_support_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How long each stay at a gate had ground power, pre-conditioned air, both or neither."""
    return charging.flight_support_coverage(load(spark, folder, FLIGHTS), _usage(spark, folder))


FLIGHT_SUPPORT_COVERAGE_SQL = f"""
WITH stays AS (
  SELECT DISTINCT flight_id, airline_id, gate_id, on_block_time, off_block_time,
         date_trunc('second', on_block_time) AS a, date_trunc('second', off_block_time) AS z
  FROM flight_schedule_data WHERE date_trunc('second', off_block_time) > date_trunc('second', on_block_time)
), met AS (
  SELECT y.*, type_of_event, greatest(a, date_trunc('second', event_start_time)) AS s, least(z, date_trunc('second', event_end_time)) AS e
  FROM stays y JOIN ({_SESSIONS_SQL}) u ON u.airline_id = y.airline_id AND u.gate_id = y.gate_id
    AND date_trunc('second', event_start_time) < z AND date_trunc('second', event_end_time) > a
    AND date_trunc('second', event_end_time) > date_trunc('second', event_start_time)
), moments AS (
  SELECT flight_id, airline_id, gate_id, on_block_time, off_block_time, unnest([a, z]) AS t FROM stays
  UNION SELECT flight_id, airline_id, gate_id, on_block_time, off_block_time, unnest([s, e]) FROM met
), spans AS (
  SELECT *, lead(t) OVER (PARTITION BY flight_id, airline_id, gate_id, on_block_time, off_block_time ORDER BY t) AS u FROM moments
), held AS (
  SELECT p.flight_id, p.airline_id, p.gate_id, p.on_block_time, p.off_block_time, date_diff('second', t, u) / 60.0 AS m,
         coalesce(bool_or(type_of_event = 'GPU'), false) AS gpu, coalesce(bool_or(type_of_event = 'PCA'), false) AS pca
  FROM spans p LEFT JOIN met x ON x.flight_id = p.flight_id AND x.airline_id = p.airline_id AND x.gate_id = p.gate_id
    AND x.on_block_time = p.on_block_time AND x.off_block_time = p.off_block_time AND x.s <= t AND x.e >= u
  WHERE u IS NOT NULL GROUP BY p.flight_id, p.airline_id, p.gate_id, p.on_block_time, p.off_block_time, t, u
)
SELECT flight_id, airline_id, gate_id, {_indian('on_block_time')}, {_indian('off_block_time')}, sum(m) AS block_mins,
       coalesce(sum(m) FILTER (gpu), 0.0) AS gpu_mins, coalesce(sum(m) FILTER (pca), 0.0) AS pca_mins,
       coalesce(sum(m) FILTER (gpu AND pca), 0.0) AS both_mins, coalesce(sum(m) FILTER (NOT gpu AND NOT pca), 0.0) AS neither_mins
FROM held GROUP BY held.flight_id, held.airline_id, held.gate_id, held.on_block_time, held.off_block_time
"""


def equipment_peak_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment of every airport and how much of it was in use at the busiest moment."""
    return charging.equipment_peak_demand(_usage(spark, folder))


EQUIPMENT_PEAK_DEMAND_SQL = f"""
WITH u AS (
  SELECT *, CASE WHEN len(string_split(device_id, '-')) > 2 THEN string_split(device_id, '-')[2] END AS airport FROM ({_SESSIONS_SQL})
), used AS (SELECT * FROM u WHERE event_end_time > event_start_time),
moments AS (SELECT DISTINCT airport, type_of_event, event_start_time AS t FROM used),
counted AS (
  SELECT m.airport, m.type_of_event, t, count(DISTINCT device_id) AS n FROM moments m JOIN used s
    ON s.airport IS NOT DISTINCT FROM m.airport AND s.type_of_event = m.type_of_event AND event_start_time <= t AND event_end_time > t
  GROUP BY ALL
), peaks AS (SELECT airport, type_of_event, max(n) AS n, arg_min(t, (-n, t)) AS t FROM counted GROUP BY ALL)
SELECT o.airport, o.type_of_event, n_devices, coalesce(n, 0) AS peak_devices,
       timezone('Asia/Kolkata', timezone('UTC', t - INTERVAL 1 HOUR)) AS peak_time
FROM (SELECT airport, type_of_event, count(DISTINCT device_id) AS n_devices FROM u GROUP BY ALL) o
LEFT JOIN peaks p ON p.airport IS NOT DISTINCT FROM o.airport AND p.type_of_event = o.type_of_event
"""
