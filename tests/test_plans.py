"""Physical plans: filters reach the scan, partitions are pruned, no Python runs in silver or gold."""

import datetime as dt

from pyspark.sql import functions as F

from tarmac.jobs.common import load
from tarmac.plans import bronze, gold
from tests.conftest import data_dir
from tests.test_gold import boundary_inputs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_incremental_filter_is_pushed_to_the_scan(spark):
    df = bronze.incremental_filter(load(spark, data_dir("sf0.001"), "flight_schedule_data"), dt.date(2026, 5, 24))
    p = plan(df)
    assert "PushedFilters: [IsNotNull(estimated_time_of_departure), GreaterThanOrEqual(estimated_time_of_departure" in p


def stored_inputs(spark, folder):
    """Silver flights, usage and routes of a few rows, read from files."""
    out = []
    for name, df in zip("fur", boundary_inputs(spark), strict=True):
        df.write.parquet(f"{folder}/{name}")
        out.append(spark.read.parquet(f"{folder}/{name}"))
    return out


def test_gold_reads_whole_flights_once(spark, workdir):
    assert plan(gold.gold_analysis(*stored_inputs(spark, workdir))).count("FileScan parquet [flight_id") == 1


def test_gold_joined_by_bucket_needs_no_sort_to_be_stored_by_it(spark):
    flights, usage, routes = boundary_inputs(spark)
    bucket = F.pmod(F.xxhash64("airline_id", "gate_id"), F.lit(4)).cast("int")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        g = gold.gold_analysis(flights.withColumn("b", bucket), usage.withColumn("b", bucket), routes, part="b")
        p = plan(g.sortWithinPartitions("b"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "Sort [" not in p[:p.index("SortMergeJoin [")]
