"""Streaming jobs over the source tables read as streams of appended files.

Each job runs its stream to the end of the available data, stops, and starts
again from its checkpoint (which must then add nothing), before returning
what its target holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.jobs.common import RUN_DATE, Warehouse
from tarmac.jobs.gold import GOLD_COMPREHENSIVE_ANALYSIS_SQL
from tarmac.jobs.silver import SILVER_USAGE_BUILD_SQL
from tarmac.plans import silver
from tarmac.sources.feeds import FLIGHTS, GPU, PCA, ROUTES, read_stream_source
from tarmac.streaming import jobs as stream
from tarmac.streaming.gold_refresh import GoldRefresher

RESTARTS = 2
# Files taken per micro-batch: large enough for big folders, small enough to bound a batch.
FILES_PER_TRIGGER = 100


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_stream_source(spark, folder, name, FILES_PER_TRIGGER)


def _run(start) -> None:
    for _ in range(RESTARTS):
        q = start()
        q.awaitTermination()


def streaming_flight_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the flight source into a bronze stream table, exactly once across restarts."""
    wh = Warehouse.fresh(spark, "stream-flights")
    target, ckpt = wh.table("bronze", "flight_schedule_stream"), f"{wh.root}/_checkpoints/flights"
    _run(lambda: stream.start_flight_ingest(_stream(spark, folder, FLIGHTS), target, ckpt, RUN_DATE))
    return spark.read.parquet(target)


STREAMING_FLIGHT_INGEST_SQL = "SELECT *, DATE '2026-06-01' AS DataLoadDate FROM flight_schedule_data"


def streaming_usage_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver usage rows from both feeds read as streams, exactly once across restarts."""
    wh = Warehouse.fresh(spark, "stream-usage")
    target, ckpt = wh.table("silver", "bme_stream"), f"{wh.root}/_checkpoints/usage"
    _run(lambda: stream.start_usage_silver(_stream(spark, folder, GPU), _stream(spark, folder, PCA), target, ckpt,
                                           RUN_DATE))
    return spark.read.parquet(target).select(*silver.USAGE_SILVER_COLUMNS)


STREAMING_USAGE_SILVER_SQL = SILVER_USAGE_BUILD_SQL


def streaming_gate_usage_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly usage per gate and equipment type, kept current as the streams arrive."""
    wh = Warehouse.fresh(spark, "stream-windows")
    target, ckpt = wh.table("reports", "gate_usage_hourly"), f"{wh.root}/_checkpoints/windows"
    _run(lambda: stream.start_gate_usage_windows(_stream(spark, folder, GPU),
                                                 _stream(spark, folder, PCA), target, ckpt))
    return stream.read_gate_usage_windows(spark, target)


STREAMING_GATE_USAGE_WINDOWS_SQL = """
WITH u AS (
  SELECT 'GPU' AS type_of_event, gate_id, event_start_time, event_end_time FROM gpu_dataset
  UNION ALL SELECT 'PCA', gate_id, event_start_time, event_end_time FROM pca_dataset
), s AS (
  SELECT gate_id, type_of_event,
         timezone('Asia/Kolkata', timezone('UTC', event_start_time - INTERVAL 1 HOUR)) AS st,
         date_diff('second', event_start_time, event_end_time) / 60.0 AS mins FROM u
)
SELECT gate_id, type_of_event, date_trunc('hour', st) AS window_start, count(*) AS n_sessions, sum(mins) AS total_mins
FROM s GROUP BY ALL
"""


def streaming_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Land flights, usage and routes from streams, refreshing gold for the buckets each pass touched."""
    wh = Warehouse.fresh(spark, "stream-gold")
    refresher = GoldRefresher(spark, wh.root)
    for _ in range(RESTARTS):
        queries = [
            refresher.land_flights(silver.silver_flights(_stream(spark, folder, FLIGHTS), RUN_DATE)),
            refresher.land_usage(silver.silver_usage(_stream(spark, folder, GPU), _stream(spark, folder, PCA),
                                                     RUN_DATE)),
            refresher.land_routes(silver.silver_routes(_stream(spark, folder, ROUTES), RUN_DATE)),
        ]
        for q in queries:
            q.awaitTermination()
        refresher.refresh()
    return refresher.read_gold()


STREAMING_GOLD_REFRESH_SQL = GOLD_COMPREHENSIVE_ANALYSIS_SQL
