"""Streaming: restarts add nothing, and incremental gold equals batch gold after every refresh."""

import datetime as dt
import glob
import os
import time

from tarmac.plans import gold, silver
from tarmac.sources.feeds import read_stream_source
from tarmac.streaming import jobs as stream
from tarmac.streaming.gold_refresh import GoldRefresher
from tests.helpers import canon
from tests.test_functions import FLIGHT_ROWS, FLIGHT_SCHEMA, GPU_ROWS, PCA_ROWS, ROUTE_ROWS, ROUTE_SCHEMA, USAGE_SCHEMA

RUN = dt.date(2026, 6, 1)


def write_part(spark, rows, schema, folder, name, part):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_flight_ingest_restart_adds_nothing(spark, workdir):
    src = f"{workdir}/src"
    write_part(spark, FLIGHT_ROWS, FLIGHT_SCHEMA, src, "flight_schedule_data", 1)
    target, ckpt = f"{workdir}/bronze", f"{workdir}/ckpt"
    for _ in range(3):
        stream.start_flight_ingest(read_stream_source(spark, src, "flight_schedule_data"), target, ckpt,
                                   RUN).awaitTermination()
    assert spark.read.parquet(target).count() == len(FLIGHT_ROWS)


def test_incremental_gold_matches_batch_gold(spark, workdir):
    src = f"{workdir}/src"
    refresher = GoldRefresher(spark, f"{workdir}/wh", buckets=4)

    def land_and_refresh():
        qs = [refresher.land_flights(silver.silver_flights(read_stream_source(spark, src, "flight_schedule_data"),
                                                           RUN)),
              refresher.land_usage(silver.silver_usage(read_stream_source(spark, src, "gpu_dataset"),
                                                       read_stream_source(spark, src, "pca_dataset"), RUN)),
              refresher.land_routes(silver.silver_routes(read_stream_source(spark, src, "location_reference_data"),
                                                         RUN))]
        for q in qs:
            q.awaitTermination()
        return refresher.refresh()

    def batch_gold(n_flights, n_gpu, n_pca, n_routes):
        f = silver.silver_flights(spark.createDataFrame(FLIGHT_ROWS[:n_flights], FLIGHT_SCHEMA), RUN)
        u = silver.silver_usage(spark.createDataFrame(GPU_ROWS[:n_gpu], USAGE_SCHEMA),
                                spark.createDataFrame(PCA_ROWS[:n_pca], USAGE_SCHEMA), RUN)
        r = silver.silver_routes(spark.createDataFrame(ROUTE_ROWS[:n_routes], ROUTE_SCHEMA), RUN)
        return canon(gold.gold_analysis(f, u, r).collect())

    # First arrivals: some flights, one usage row of each feed, no routes yet.
    write_part(spark, FLIGHT_ROWS[:3], FLIGHT_SCHEMA, src, "flight_schedule_data", 1)
    write_part(spark, GPU_ROWS[:1], USAGE_SCHEMA, src, "gpu_dataset", 1)
    write_part(spark, PCA_ROWS[:1], USAGE_SCHEMA, src, "pca_dataset", 1)
    write_part(spark, ROUTE_ROWS[:0] or [ROUTE_ROWS[4]], ROUTE_SCHEMA, src, "location_reference_data", 1)
    got = canon(land_and_refresh().collect())
    f = silver.silver_flights(spark.createDataFrame(FLIGHT_ROWS[:3], FLIGHT_SCHEMA), RUN)
    u = silver.silver_usage(spark.createDataFrame(GPU_ROWS[:1], USAGE_SCHEMA),
                            spark.createDataFrame(PCA_ROWS[:1], USAGE_SCHEMA), RUN)
    r = silver.silver_routes(spark.createDataFrame([ROUTE_ROWS[4]], ROUTE_SCHEMA), RUN)
    assert got == canon(gold.gold_analysis(f, u, r).collect())

    # The rest arrives: later usage must replace the NULL-usage rows of flights already in gold.
    write_part(spark, FLIGHT_ROWS[3:], FLIGHT_SCHEMA, src, "flight_schedule_data", 2)
    write_part(spark, GPU_ROWS[1:], USAGE_SCHEMA, src, "gpu_dataset", 2)
    write_part(spark, PCA_ROWS[1:], USAGE_SCHEMA, src, "pca_dataset", 2)
    write_part(spark, ROUTE_ROWS[:4], ROUTE_SCHEMA, src, "location_reference_data", 2)
    got = canon(land_and_refresh().collect())
    assert got == batch_gold(len(FLIGHT_ROWS), len(GPU_ROWS), len(PCA_ROWS), len(ROUTE_ROWS))
    # A refresh with nothing new changes nothing.
    assert canon(land_and_refresh().collect()) == got


def test_late_file_with_an_old_date_is_read(spark, workdir):
    src, target, ckpt = f"{workdir}/src", f"{workdir}/bronze", f"{workdir}/ckpt"
    for age_days in (0, 30):
        before = set(glob.glob(f"{src}/flight_schedule_data.parquet/*.parquet".replace("file:", "")))
        write_part(spark, FLIGHT_ROWS, FLIGHT_SCHEMA, src, "flight_schedule_data", 1)
        for new in set(glob.glob(f"{src}/flight_schedule_data.parquet/*.parquet".replace("file:", ""))) - before:
            then = time.time() - age_days * 86400
            os.utime(new, (then, then))
        stream.start_flight_ingest(read_stream_source(spark, src, "flight_schedule_data"), target, ckpt, RUN).awaitTermination()
    assert spark.read.parquet(target).count() == 2 * len(FLIGHT_ROWS)
