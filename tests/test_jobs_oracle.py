"""Every job that carries DuckDB SQL returns the same rows as that SQL, on normal and odd tables."""

import inspect
import math

import duckdb
import pytest

from tarmac.jobs import bronze, metrics, quality, silver
from tests.conftest import data_dir


def test_null_key_audit_counts(spark):
    folder = data_dir("odd")
    got = {(r.table_name, r.column_name): (r.n_rows, r.n_null) for r in quality.null_key_audit(spark, folder).collect()}
    con = duckdb.connect()
    for table in ["flight_schedule_data", "gpu_dataset", "location_reference_data", "gpu_dataset_monthly"]:
        df = con.execute(f"SELECT * FROM read_parquet('{folder}/{table}.parquet')").df()
        for col in df.columns:
            assert got[(table, col)] == (len(df), int(df[col].isna().sum()))


def test_feed_schema_check_all_match(spark):
    rows = silver.usage_feed_schema_check(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 6 and all(r.matches for r in rows)
    assert {r.gpu_type for r in rows} == {"string", "timestamp_ntz"}


def exact_turnarounds(folder):
    con = duckdb.connect()
    return con.execute(f"""
        SELECT airline_id, list(t ORDER BY t) FROM (
          SELECT airline_id, date_diff('second', on_block_time, take_off_time) / 60.0 AS t
          FROM (SELECT DISTINCT * FROM read_parquet('{folder}/flight_schedule_data.parquet')))
        WHERE t IS NOT NULL GROUP BY airline_id""").fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_within_rank_error(spark, folder):
    got = {r.airline_id: r for r in metrics.airline_turnaround_percentiles_approx(spark, data_dir(folder)).collect()}
    for airline, values in exact_turnarounds(data_dir(folder)):
        n = len(values)
        row = got[airline]
        assert row.n_measured == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target, slack = math.ceil(q * n), math.ceil(0.001 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_distinct_devices_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {(r.airport, r.type_of_event, r.use_date): r for r in
           metrics.distinct_devices_per_airport_day_approx(spark, folder).collect()}
    exact = duckdb.connect().execute(f"""
        WITH u AS (SELECT 'GPU' AS k, * FROM read_parquet('{folder}/gpu_dataset.parquet')
                   UNION ALL BY NAME SELECT 'PCA' AS k, * FROM read_parquet('{folder}/pca_dataset.parquet'))
        SELECT split_part(device_id, '-', 2), k,
               CAST(timezone('Asia/Kolkata', timezone('UTC', event_start_time - INTERVAL 1 HOUR)) AS DATE),
               count(*), count(DISTINCT device_id) FROM u GROUP BY ALL""").fetchall()
    assert len(exact) == len(got)
    for airport, kind, day, n, devices in exact:
        row = got[(airport, kind, day)]
        assert row.n_rows == n
        assert abs(row.approx_devices - devices) <= 0.05 * devices
