"""Silver layer: shift times to Indian wall-clock time, derive measures and flags.

* usage (``bme_data``) -- both equipment feeds tagged ``GPU`` / ``PCA``,
  unioned by column name, shifted, with ``usage_in_mins`` and
  ``operation_flag``.  Discarded rows (no airline) are kept and labelled.
* flights -- six times shifted; ``turnaround_time`` (on-block to take-off),
  the earliness measures ``delay_in_arrival`` / ``delay_in_departure`` and
  ``turnaround_flag``.
* routes -- every timestamp column shifted exactly once, so route take-off
  times line up with the shifted flight take-off times.

Everything is built-in column expressions in one projection per table, so the
whole layer runs inside whole-stage code generation with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.functions.measures import (
    flight_delays,
    late_delays,
    operation_flag,
    turnaround_flag,
)
from tarmac.functions.temporal import SOURCE_ZONE, TARGET_ZONE, minutes_between, shift_all_timestamps, shift_timezone
from tarmac.operators.joins import band_join
from tarmac.plans.bronze import LOAD_DATE, counted_rows, stamp_load_date, tag_source
from tarmac.sources import storage
from tarmac.sources.feeds import FLIGHT_COLUMNS, FLIGHT_TIME_COLUMNS, USAGE_TIME_COLUMNS

USAGE_SILVER_COLUMNS = [
    "device_id", "airline_id", "gate_id", "event_start_time", "event_end_time", "operator_note",
    LOAD_DATE, "type_of_event", "usage_in_mins", "operation_flag",
]
FLIGHT_SILVER_COLUMNS = [
    *FLIGHT_COLUMNS, LOAD_DATE, "turnaround_time", "delay_in_arrival", "delay_in_departure", "turnaround_flag",
]
ROUTE_SILVER_COLUMNS = ["airline_id", "take_off_time", "source", "destination", "type_of_flight", LOAD_DATE]
ROUTE_KEYS = ["airline_id", "take_off_time"]
ENTERED = "entered_take_off_time"


class FeedSchemaMismatch(ValueError):
    """The two usage feeds do not carry the same columns and types."""


def usage_schema_check(spark: SparkSession, gpu: DataFrame, pca: DataFrame) -> DataFrame:
    """One row per column name of either feed: its type in each feed and whether they agree.

    Names are compared exactly; column order does not matter.
    """
    g, p = dict(gpu.dtypes), dict(pca.dtypes)
    names = list(dict.fromkeys([*gpu.columns, *pca.columns]))
    rows = [(n, g.get(n), p.get(n), n in g and n in p and g[n] == p[n]) for n in names]
    return spark.createDataFrame(rows, "column_name string, gpu_type string, pca_type string, matches boolean")


def require_same_schema(gpu: DataFrame, pca: DataFrame) -> None:
    """Stop the usage job before anything is written when the feeds disagree."""
    g, p = dict(gpu.dtypes), dict(pca.dtypes)
    bad = sorted(n for n in set(g) | set(p) if g.get(n) != p.get(n))
    if bad:
        raise FeedSchemaMismatch("usage feeds differ in columns: " + ", ".join(
            f"{n} (GPU {g.get(n)}, PCA {p.get(n)})" for n in bad))


def union_feeds(gpu: DataFrame, pca: DataFrame) -> DataFrame:
    """Tag both feeds and union them by column name, in the GPU feed's column order.

    Every row is kept.  Differing column sets are an error.
    """
    require_same_schema(gpu, pca)
    return tag_source(gpu, "GPU").unionByName(tag_source(pca, "PCA"))


def _ordered(df: DataFrame, leading: list[str]) -> DataFrame:
    rest = [c for c in df.columns if c not in leading]
    return df.select(*[c for c in leading if c in df.columns], *rest)


def usage_measures(df: DataFrame) -> DataFrame:
    """Add ``usage_in_mins`` (end minus start) and ``operation_flag``."""
    df = df.withColumn("usage_in_mins", minutes_between("event_start_time", "event_end_time"))
    return df.withColumn("operation_flag", operation_flag())


def silver_usage(gpu: DataFrame, pca: DataFrame, run_date: dt.date | None = None,
                 src: str = SOURCE_ZONE, dst: str = TARGET_ZONE) -> DataFrame:
    """Tag, union, shift, measure and flag both equipment feeds.

    A feed that has no ``DataLoadDate`` yet (a source feed rather than a
    bronze bucket) is stamped with ``run_date``.
    """
    if LOAD_DATE not in gpu.columns:
        gpu = stamp_load_date(gpu, run_date)
    if LOAD_DATE not in pca.columns:
        pca = stamp_load_date(pca, run_date)
    df = shift_timezone(union_feeds(gpu, pca), USAGE_TIME_COLUMNS, src, dst)
    return _ordered(usage_measures(df), USAGE_SILVER_COLUMNS)


def flight_measures(df: DataFrame, end_col: str = "take_off_time", direction: str = "early") -> DataFrame:
    """Add turnaround (on-block to ``end_col``), delay measures and the turnaround flag.

    ``direction='early'`` gives the established earliness measures
    (``delay_in_arrival`` / ``delay_in_departure``); ``'late'`` gives minutes
    late as ``arrival_delay`` / ``departure_delay``.
    """
    df = df.withColumn("turnaround_time", minutes_between("on_block_time", end_col))
    df = flight_delays(df) if direction == "early" else late_delays(df)
    return df.withColumn("turnaround_flag", turnaround_flag())


def silver_flights(flights: DataFrame, run_date: dt.date | None = None, src: str = SOURCE_ZONE,
                   dst: str = TARGET_ZONE, end_col: str = "take_off_time") -> DataFrame:
    """Shift the six flight times and add the silver measures and flag."""
    if LOAD_DATE not in flights.columns:
        flights = stamp_load_date(flights, run_date)
    df = shift_timezone(flights, FLIGHT_TIME_COLUMNS, src, dst)
    return _ordered(flight_measures(df, end_col), FLIGHT_SILVER_COLUMNS)


def update_silver_flights(spark: SparkSession, bronze_flights: str, target: str) -> int:
    """Append to the stored silver flights what the stored bronze flights have gained since the last update.

    The number of the newest bronze write taken over is published with the rows, so a stopped update leaves no trace
    and a repeated one adds nothing.  Bronze rows are told apart by their write and not by their load date, so a second
    load on one day is picked up as well.  Returns the number of rows added.
    """
    done = storage.last_note(spark, target).get("bronze_write", 0)
    rows, newest = storage.read_since(spark, bronze_flights, done)
    if newest == done and storage.table_exists(spark, target):
        return 0
    rows, counted = counted_rows(silver_flights(rows))
    storage.append_merge_schema(spark, rows, target, [LOAD_DATE], note={"bronze_write": newest})
    return counted()


def silver_routes(routes: DataFrame, run_date: dt.date | None = None, src: str = SOURCE_ZONE,
                  dst: str = TARGET_ZONE) -> DataFrame:
    """Shift every timestamp column of the routes once; ``take_off_time`` always.

    A take-off time delivered as text is parsed strictly (malformed text fails
    the job) and shifted like a timestamp.  Text columns pass unchanged.
    """
    if LOAD_DATE not in routes.columns:
        routes = stamp_load_date(routes, run_date)
    df = shift_all_timestamps(routes, src, dst, also=["take_off_time"])
    return _ordered(df, ROUTE_SILVER_COLUMNS)


def route_corrections(flights: DataFrame, routes: DataFrame, max_seconds: int = 60) -> DataFrame:
    """``(airline_id, take_off_time, flight_take_off)``: route take-offs that just miss the one flight they can belong to.

    Only routes that fit no flight and flights that have no route are paired, at most ``max_seconds`` apart.  A pair counts
    where each side is the other's only candidate; anything less certain is left alone.
    """
    flight_keys, route_keys = (df.select(*ROUTE_KEYS).dropna().distinct() for df in (flights, routes))
    stray = route_keys.join(flight_keys, ROUTE_KEYS, "left_anti")
    unrouted = flight_keys.join(route_keys, ROUTE_KEYS, "left_anti").withColumnRenamed("take_off_time", "flight_take_off")
    pairs = band_join(stray, unrouted, ["airline_id"], "take_off_time", "flight_take_off", max_seconds)
    for n, key in (("__flights", "take_off_time"), ("__routes", "flight_take_off")):
        pairs = pairs.withColumn(n, F.count(F.lit(1)).over(Window.partitionBy("airline_id", key)))
    return pairs.where("__flights = 1 and __routes = 1").select(*ROUTE_KEYS, "flight_take_off")


def repair_routes(flights: DataFrame, routes: DataFrame, max_seconds: int = 60) -> DataFrame:
    """All route rows, with the take-off times of :func:`route_corrections` set right and ``entered_take_off_time`` as delivered.

    Both tables must show their times in the same zone.  Repaired routes may be repaired again, which changes nothing.
    """
    if ENTERED not in routes.columns:
        routes = routes.withColumn(ENTERED, F.col("take_off_time"))
    corrected = routes.join(route_corrections(flights, routes, max_seconds), ROUTE_KEYS, "left")
    return corrected.withColumn("take_off_time", F.coalesce("flight_take_off", "take_off_time")).select(*routes.columns)
