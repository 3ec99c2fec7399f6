"""Bronze jobs: the six daily loads and the checks around the incremental flight load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.jobs.common import RUN_DATE, RUN_MONTH, Warehouse, load
from tarmac.functions.temporal import day_label, month_label
from tarmac.plans import bronze
from tarmac.sources import storage
from tarmac.sources.feeds import FLIGHTS, FLIGHTS_BRONZE, GPU, GPU_MONTHLY, PCA, ROUTES

# Flights scheduled further than this many days after the run date are reported as typing errors.
FUTURE_HORIZON_DAYS = 30


def _seed_flights(spark: SparkSession, folder: str, wh: Warehouse) -> str:
    target = wh.bronze.flights
    bronze.adopt_flight_table(spark, load(spark, folder, FLIGHTS_BRONZE), target)
    return target


def _seed_gpu_monthly(spark: SparkSession, folder: str, wh: Warehouse) -> str:
    target = wh.bronze.gpu_monthly
    storage.copy_table(spark, load(spark, folder, GPU_MONTHLY), target, ["load_month", bronze.LOAD_DATE])
    return target


def bronze_flight_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append source flights departing after the bronze mark; return the whole bronze table."""
    wh = Warehouse.fresh(spark, "bronze-flights")
    target = _seed_flights(spark, folder, wh)
    bronze.incremental_load(spark, load(spark, folder, FLIGHTS), target, RUN_DATE)
    return storage.read_table(spark, target)


_MARK_SQL = "(SELECT max(CAST(estimated_time_of_departure AS DATE)) FROM flight_schedule_bronze)"

FLIGHT_INCREMENTAL_FILTER_SQL = f"""
SELECT * FROM flight_schedule_data
WHERE {_MARK_SQL} IS NULL OR CAST(estimated_time_of_departure AS DATE) > {_MARK_SQL}
"""

BRONZE_FLIGHT_INCREMENTAL_LOAD_SQL = f"""
SELECT * FROM flight_schedule_bronze
UNION ALL
SELECT *, DATE '2026-06-01' AS DataLoadDate FROM ({FLIGHT_INCREMENTAL_FILTER_SQL}) n
"""


def bronze_flight_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """First load into a missing bronze table: every source row; a same-day rerun adds none."""
    wh = Warehouse.fresh(spark, "bronze-initial")
    target = wh.bronze.flights
    source = load(spark, folder, FLIGHTS)
    bronze.incremental_load(spark, source, target, RUN_DATE)
    bronze.incremental_load(spark, source, target, RUN_DATE)
    return storage.read_table(spark, target)


BRONZE_FLIGHT_INITIAL_LOAD_SQL = "SELECT *, DATE '2026-06-01' AS DataLoadDate FROM flight_schedule_data"


def flight_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The latest departure date already in the bronze flight table."""
    return bronze.high_water_mark(load(spark, folder, FLIGHTS_BRONZE))


FLIGHT_HIGH_WATER_MARK_SQL = f"SELECT {_MARK_SQL} AS max_date"


def flight_incremental_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Source flights a run would load: departing on a date after the bronze mark."""
    mark = bronze.high_water_mark(load(spark, folder, FLIGHTS_BRONZE)).first()["max_date"]
    return bronze.incremental_filter(load(spark, folder, FLIGHTS), mark)


def late_flight_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows no incremental load can pick up any more: undated or dated on/before the mark, not loaded."""
    existing = load(spark, folder, FLIGHTS_BRONZE)
    mark = bronze.high_water_mark(existing).first()["max_date"]
    return bronze.late_rows(load(spark, folder, FLIGHTS), existing, mark)


LATE_FLIGHT_ROWS_SQL = f"""
WITH q AS (
  SELECT * FROM flight_schedule_data s
  WHERE (estimated_time_of_departure IS NULL OR CAST(estimated_time_of_departure AS DATE) <= {_MARK_SQL})
    AND NOT EXISTS (SELECT 1 FROM flight_schedule_bronze b WHERE
      b.flight_id IS NOT DISTINCT FROM s.flight_id AND b.airline_id IS NOT DISTINCT FROM s.airline_id
      AND b.gate_id IS NOT DISTINCT FROM s.gate_id
      AND b.estimated_time_of_arrival IS NOT DISTINCT FROM s.estimated_time_of_arrival
      AND b.estimated_time_of_departure IS NOT DISTINCT FROM s.estimated_time_of_departure
      AND b.touch_down_time IS NOT DISTINCT FROM s.touch_down_time
      AND b.take_off_time IS NOT DISTINCT FROM s.take_off_time
      AND b.on_block_time IS NOT DISTINCT FROM s.on_block_time
      AND b.off_block_time IS NOT DISTINCT FROM s.off_block_time)
)
SELECT *, count(*) AS n_copies FROM q GROUP BY ALL
"""


def bronze_gpu_daily_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The run day's snapshot of the power feed (a rerun replaces the day)."""
    wh = Warehouse.fresh(spark, "gpu-snapshot")
    target = wh.bronze.gpu_snapshot
    bronze.daily_snapshot(spark, load(spark, folder, GPU), target, RUN_DATE)
    return storage.read_table(spark, target, where={"snapshot_date": f"{RUN_DATE:%Y%m%d}"})


BRONZE_GPU_DAILY_SNAPSHOT_SQL = """
SELECT *, DATE '2026-06-01' AS DataLoadDate, '20260601' AS snapshot_date FROM gpu_dataset
"""


def bronze_pca_daily_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The run day's snapshot of the air feed (a rerun replaces the day)."""
    wh = Warehouse.fresh(spark, "pca-snapshot")
    target = wh.bronze.pca_snapshot
    bronze.daily_snapshot(spark, load(spark, folder, PCA), target, RUN_DATE)
    return storage.read_table(spark, target, where={"snapshot_date": f"{RUN_DATE:%Y%m%d}"})


BRONZE_PCA_DAILY_SNAPSHOT_SQL = """
SELECT *, DATE '2026-06-01' AS DataLoadDate, '20260601' AS snapshot_date FROM pca_dataset
"""


def bronze_gpu_monthly_accumulate(spark: SparkSession, folder: str) -> DataFrame:
    """Append a stamped copy of the power feed to its monthly bucket; return all buckets."""
    wh = Warehouse.fresh(spark, "gpu-monthly")
    target = _seed_gpu_monthly(spark, folder, wh)
    bronze.monthly_accumulate(spark, load(spark, folder, GPU), target, RUN_DATE)
    return storage.read_table(spark, target)


BRONZE_GPU_MONTHLY_ACCUMULATE_SQL = """
SELECT * FROM gpu_dataset_monthly
UNION ALL BY NAME
SELECT *, DATE '2026-06-01' AS DataLoadDate, 'may2026' AS load_month FROM gpu_dataset
"""


def bronze_pca_monthly_accumulate(spark: SparkSession, folder: str) -> DataFrame:
    """Create the air feed's bucket table and append a stamped copy to its monthly bucket."""
    wh = Warehouse.fresh(spark, "pca-monthly")
    target = wh.bronze.pca_monthly
    bronze.monthly_accumulate(spark, load(spark, folder, PCA), target, RUN_DATE)
    return storage.read_table(spark, target)


BRONZE_PCA_MONTHLY_ACCUMULATE_SQL = """
SELECT *, DATE '2026-06-01' AS DataLoadDate, 'may2026' AS load_month FROM pca_dataset
"""


def gpu_monthly_rerun_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Two monthly appends on one day keep both copies in the bucket."""
    wh = Warehouse.fresh(spark, "gpu-monthly-twice")
    target = _seed_gpu_monthly(spark, folder, wh)
    for _ in range(2):
        bronze.monthly_accumulate(spark, load(spark, folder, GPU), target, RUN_DATE)
    return storage.read_table(spark, target, where={"load_month": RUN_MONTH})


GPU_MONTHLY_RERUN_DUPLICATES_SQL = """
SELECT * FROM gpu_dataset_monthly WHERE load_month = 'may2026'
UNION ALL BY NAME
SELECT *, DATE '2026-06-01' AS DataLoadDate, 'may2026' AS load_month FROM gpu_dataset
UNION ALL BY NAME
SELECT *, DATE '2026-06-01' AS DataLoadDate, 'may2026' AS load_month FROM gpu_dataset
"""


def gpu_monthly_rerun_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Two monthly appends on one day in replace mode keep one copy per load date."""
    wh = Warehouse.fresh(spark, "gpu-monthly-replace")
    target = _seed_gpu_monthly(spark, folder, wh)
    for _ in range(2):
        bronze.monthly_accumulate(spark, load(spark, folder, GPU), target, RUN_DATE, rerun="replace")
    return storage.read_table(spark, target, where={"load_month": RUN_MONTH})


GPU_MONTHLY_RERUN_REPLACE_SQL = """
SELECT * FROM gpu_dataset_monthly WHERE load_month = 'may2026' AND DataLoadDate <> DATE '2026-06-01'
UNION ALL BY NAME
SELECT *, DATE '2026-06-01' AS DataLoadDate, 'may2026' AS load_month FROM gpu_dataset
"""


def bronze_month_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One monthly bucket of the bronze power feed, as silver reads it."""
    return bronze.month_rows(load(spark, folder, GPU_MONTHLY), RUN_MONTH)


BRONZE_MONTH_SCAN_SQL = """
SELECT device_id, airline_id, gate_id, event_start_time, event_end_time, DataLoadDate, operator_note
FROM gpu_dataset_monthly WHERE load_month = 'may2026'
"""


def bronze_routes_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the bronze route table, rows and schema, with a stamped copy of the routes."""
    wh = Warehouse.fresh(spark, "routes-refresh")
    target = wh.bronze.routes
    bronze.full_refresh(spark, load(spark, folder, ROUTES), target, RUN_DATE)
    return storage.read_table(spark, target)


BRONZE_ROUTES_FULL_REFRESH_SQL = "SELECT *, DATE '2026-06-01' AS DataLoadDate FROM location_reference_data"


def bronze_ingest_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Run the six bronze loads for one day and report the rows each written table holds."""
    wh = Warehouse.fresh(spark, "bronze-ingest")
    _seed_flights(spark, folder, wh)
    _seed_gpu_monthly(spark, folder, wh)
    t = wh.bronze
    errors = bronze.bronze_ingest(spark, load(spark, folder, FLIGHTS), load(spark, folder, GPU),
                                  load(spark, folder, PCA), load(spark, folder, ROUTES), t, RUN_DATE)
    failed = {k: v for k, v in errors.items() if v is not None}
    if failed:
        raise RuntimeError(f"bronze loads failed: {failed}")
    day = f"{RUN_DATE:%Y%m%d}"
    parts = [
        ("flight_schedule_bronze", storage.read_table(spark, t.flights)),
        ("gpu_snapshot", storage.read_table(spark, t.gpu_snapshot, where={"snapshot_date": day})),
        ("pca_snapshot", storage.read_table(spark, t.pca_snapshot, where={"snapshot_date": day})),
        ("gpu_monthly", storage.read_table(spark, t.gpu_monthly, where={"load_month": RUN_MONTH})),
        ("pca_monthly", storage.read_table(spark, t.pca_monthly, where={"load_month": RUN_MONTH})),
        ("location_reference_bronze", storage.read_table(spark, t.routes)),
    ]
    out = None
    for name, df in parts:
        counted = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        out = counted if out is None else out.unionByName(counted)
    return out


BRONZE_INGEST_DAILY_SQL = f"""
SELECT 'flight_schedule_bronze' AS table_name,
       (SELECT count(*) FROM flight_schedule_bronze) + (SELECT count(*) FROM ({FLIGHT_INCREMENTAL_FILTER_SQL}) n) AS n_rows
UNION ALL SELECT 'gpu_snapshot', (SELECT count(*) FROM gpu_dataset)
UNION ALL SELECT 'pca_snapshot', (SELECT count(*) FROM pca_dataset)
UNION ALL SELECT 'gpu_monthly', (SELECT count(*) FROM gpu_dataset_monthly WHERE load_month = 'may2026') + (SELECT count(*) FROM gpu_dataset)
UNION ALL SELECT 'pca_monthly', (SELECT count(*) FROM pca_dataset)
UNION ALL SELECT 'location_reference_bronze', (SELECT count(*) FROM location_reference_data)
"""


def period_labels_by_load_date(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot day label and monthly bucket label of each load date in the bronze flight table."""
    dates = load(spark, folder, FLIGHTS_BRONZE).select(F.col(bronze.LOAD_DATE).alias("load_date")).distinct()
    return dates.select("load_date", day_label("load_date").alias("day_label"),
                        month_label("load_date").alias("month_label"))


PERIOD_LABELS_BY_LOAD_DATE_SQL = """
SELECT DISTINCT DataLoadDate AS load_date, strftime(DataLoadDate, '%Y%m%d') AS day_label,
       lower(strftime(DataLoadDate - 1, '%B%Y')) AS month_label
FROM flight_schedule_bronze
"""


def future_departure_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Source flights scheduled to depart more than the horizon after the run date."""
    return bronze.future_departures(load(spark, folder, FLIGHTS), RUN_DATE, FUTURE_HORIZON_DAYS)


FUTURE_DEPARTURE_GUARD_SQL = """
SELECT *, CAST(date_diff('day', DATE '2026-06-01', CAST(estimated_time_of_departure AS DATE)) AS INTEGER) AS days_ahead
FROM flight_schedule_data
WHERE date_diff('day', DATE '2026-06-01', CAST(estimated_time_of_departure AS DATE)) > 30
"""



def bronze_flight_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Append every source flight row that the stored bronze table lacks; return the whole table."""
    target = _seed_flights(spark, folder, Warehouse.fresh(spark, "bronze-reconcile"))
    bronze.reconcile(spark, load(spark, folder, FLIGHTS), target, RUN_DATE)
    return storage.read_table(spark, target)


BRONZE_FLIGHT_RECONCILE_SQL = """
SELECT * FROM flight_schedule_bronze
UNION ALL
SELECT *, DATE '2026-06-01' FROM flight_schedule_data s
WHERE NOT EXISTS (
  SELECT 1 FROM flight_schedule_bronze b
  WHERE b.flight_id = s.flight_id AND b.airline_id IS NOT DISTINCT FROM s.airline_id AND b.gate_id IS NOT DISTINCT FROM s.gate_id
    AND b.estimated_time_of_arrival IS NOT DISTINCT FROM s.estimated_time_of_arrival
    AND b.estimated_time_of_departure IS NOT DISTINCT FROM s.estimated_time_of_departure
    AND b.touch_down_time IS NOT DISTINCT FROM s.touch_down_time AND b.take_off_time IS NOT DISTINCT FROM s.take_off_time
    AND b.on_block_time IS NOT DISTINCT FROM s.on_block_time AND b.off_block_time IS NOT DISTINCT FROM s.off_block_time)
"""


def gpu_session_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row for every session in the power feed's monthly buckets: first and last delivery, and since when it is missing."""
    return bronze.session_history(load(spark, folder, GPU_MONTHLY))


GPU_SESSION_HISTORY_SQL = """
SELECT device_id, airline_id, gate_id, event_start_time, event_end_time,
       min(DataLoadDate) AS first_load, max(DataLoadDate) AS last_load,
       (SELECT min(d) FROM (SELECT DISTINCT DataLoadDate AS d FROM gpu_dataset_monthly) WHERE d > max(g.DataLoadDate)) AS missing_since
FROM gpu_dataset_monthly g GROUP BY ALL
"""
