"""Operational metrics over silver-style flights and usage.

Flights are de-duplicated (exact copies collapsed) before they are measured;
usage rows count every time they occur unless a metric says otherwise.
Times are shown in Indian wall-clock time, so "day" and "hour" are local.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.functions.temporal import epoch_seconds, ntz_from_epoch_seconds, shift_timezone
from tarmac.operators.joins import cover_depth, interval_point_join
from tarmac.operators.scans import running_aggregate
from tarmac.plans import silver
from tarmac.sources.feeds import FLIGHT_COLUMNS, FLIGHT_TIME_COLUMNS, USAGE_TIME_COLUMNS

# Approximation settings: rank error 1/10000 for percentiles; sketches of 2^14 slots for distinct counts, with a
# relative standard deviation below 1%.  Small groups are kept as lists of hashes, which count them exactly.
PERCENTILE_ACCURACY = 10000
DISTINCT_SLOTS_LOG2 = 14
# Width of the time chunks that split a device's sessions across tasks.
ISLAND_CHUNK_SECONDS = 86400


def measured_flights(flights: DataFrame, shift: bool = True) -> DataFrame:
    """Distinct flight rows, optionally shifted, with turnaround, delays and flag."""
    f = flights.select(*FLIGHT_COLUMNS).distinct()
    if shift:
        f = shift_timezone(f, FLIGHT_TIME_COLUMNS)
    return silver.flight_measures(f)


def measured_usage(usage: DataFrame) -> DataFrame:
    """Tagged usage rows, shifted, with usage minutes and flag."""
    return silver.usage_measures(shift_timezone(usage, USAGE_TIME_COLUMNS))


def turnaround_investigation_list(flights: DataFrame) -> DataFrame:
    f = measured_flights(flights)
    return f.where((F.col("turnaround_flag") == "investigate") & F.col("turnaround_time").isNotNull()).select(
        "flight_id", "airline_id", "gate_id", "on_block_time", "take_off_time", "turnaround_time")


def usage_flag_summary(usage: DataFrame) -> DataFrame:
    u = silver.usage_measures(usage)
    return u.groupBy("type_of_event", "operation_flag").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("usage_in_mins").isNull()).alias("n_null_usage"),
        F.sum("usage_in_mins").alias("total_mins"))


def _dep_date() -> F.Column:
    return F.to_date("estimated_time_of_departure")


def turnaround_flag_daily(flights: DataFrame) -> DataFrame:
    f = measured_flights(flights).withColumn("dep_date", _dep_date())
    return f.groupBy("airline_id", "dep_date").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("turnaround_flag") == "investigate").alias("n_investigate"),
        F.count_if(F.col("turnaround_time").isNull()).alias("n_null_turnaround"))


def airline_daily_earliness(flights: DataFrame) -> DataFrame:
    f = measured_flights(flights).withColumn("dep_date", _dep_date())
    return f.groupBy("airline_id", "dep_date").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg("delay_in_arrival").alias("avg_arrival"),
        F.avg("delay_in_departure").alias("avg_departure"),
        F.count_if(F.col("delay_in_departure") > 0).alias("n_early_departures"))


def device_daily_utilization(usage: DataFrame) -> DataFrame:
    u = measured_usage(usage).withColumn("use_date", F.to_date("event_start_time"))
    normal = F.col("operation_flag") == "normal"
    return u.groupBy("device_id", "type_of_event", "use_date").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_if(normal).alias("n_normal"),
        F.coalesce(F.sum(F.when(normal, F.col("usage_in_mins"))), F.lit(0.0)).alias("normal_mins"))


def gate_daily_usage_minutes(usage: DataFrame) -> DataFrame:
    u = measured_usage(usage).withColumn("use_date", F.to_date("event_start_time"))
    kept = F.col("operation_flag") != "discarded"

    def mins(kind):
        return F.coalesce(F.sum(F.when(kept & (F.col("type_of_event") == kind), F.col("usage_in_mins"))),
                          F.lit(0.0))

    return u.groupBy("gate_id", "use_date").agg(mins("GPU").alias("gpu_mins"), mins("PCA").alias("pca_mins"),
                                                F.count(F.lit(1)).alias("n_rows"))


def gate_hourly_occupancy(flights: DataFrame) -> DataFrame:
    """Distinct flights per gate and local clock hour overlapped by [on-block, off-block)."""
    f = shift_timezone(flights.select(*FLIGHT_COLUMNS).distinct(), FLIGHT_TIME_COLUMNS)
    f = f.where(F.col("gate_id").isNotNull() & F.col("on_block_time").isNotNull()
                & F.col("off_block_time").isNotNull() & (F.col("off_block_time") > F.col("on_block_time")))
    first_hour = F.floor(epoch_seconds("on_block_time") / 3600)
    # The last hour overlapped is the one holding the instant just before off-block.
    last_micro = F.col("off_block_time") - F.expr("INTERVAL 1 MICROSECOND")
    last_hour = F.floor(epoch_seconds(last_micro) / 3600)
    hours = f.select("gate_id", "flight_id", F.explode(F.sequence(first_hour, last_hour)).alias("__h"))
    per_flight = hours.select("gate_id", "__h", "flight_id").distinct()
    return per_flight.groupBy("gate_id", "__h").agg(F.count(F.lit(1)).alias("n_flights")).select(
        "gate_id", ntz_from_epoch_seconds(F.col("__h") * 3600).alias("hour_start"), "n_flights")


def busiest_gates(usage: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` gates with the most normal-flagged minutes; ties by gate id (binary order)."""
    u = silver.usage_measures(usage).where((F.col("operation_flag") == "normal") & F.col("gate_id").isNotNull())
    # Whole seconds add up exactly in any order, so equal gates tie.
    seconds = F.sum(F.round(F.col("usage_in_mins") * 60).cast("long"))
    totals = u.groupBy("gate_id").agg((seconds / F.lit(60.0)).alias("total_mins"))
    top = totals.orderBy(F.col("total_mins").desc(), F.col("gate_id").asc()).limit(k)
    w = Window.orderBy(F.col("total_mins").desc(), F.col("gate_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "gate_id", "total_mins")


def airline_turnaround_median(flights: DataFrame) -> DataFrame:
    """Exact median turnaround per airline (mean of the middle two for an even count).

    The median's aggregation buffer holds one entry per distinct turnaround
    value of the airline and is combined map-side, so its size is bounded by
    the distinct values, not by the number of flights.
    """
    f = measured_flights(flights, shift=False)
    return f.groupBy("airline_id").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count("turnaround_time").alias("n_measured"),
        F.median("turnaround_time").alias("median_turnaround"))


def airline_turnaround_percentiles_approx(flights: DataFrame) -> DataFrame:
    f = measured_flights(flights, shift=False)
    q = F.percentile_approx("turnaround_time", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return f.groupBy("airline_id").agg(F.count("turnaround_time").alias("n_measured"), q.alias("__q")).select(
        "airline_id", "n_measured", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"))


def distinct_devices_per_airport_day_approx(usage: DataFrame) -> DataFrame:
    u = shift_timezone(usage, USAGE_TIME_COLUMNS)
    airport = F.try_element_at(F.split(F.col("device_id"), "-", -1), F.lit(2))
    u = u.withColumns({"airport": airport, "use_date": F.to_date("event_start_time")})
    return u.groupBy("airport", "type_of_event", "use_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("device_id", DISTINCT_SLOTS_LOG2)).cast("double").alias("approx_devices"))


def device_usage_islands(usage: DataFrame, chunk_seconds: int = ISLAND_CHUNK_SECONDS) -> DataFrame:
    """Merge each device's overlapping or touching sessions into blocks of continuous use.

    A session opens a new block when it starts after the latest end of every
    earlier session of the device (in start, end order).  Both the latest
    earlier end and the block numbering are running aggregates split by time
    chunk, so one busy device is spread over many tasks.
    """
    s = shift_timezone(usage.select("device_id", "event_start_time", "event_end_time"), USAGE_TIME_COLUMNS)
    s = s.where(F.col("event_end_time").isNotNull() & (F.col("event_end_time") >= F.col("event_start_time")))
    s = s.distinct().withColumn("__chunk", F.floor(epoch_seconds("event_start_time") / chunk_seconds))
    order = ["event_start_time", "event_end_time"]
    s = running_aggregate(s, ["device_id"], "__chunk", order, "event_end_time", "max", False, "__prev_end")
    starts = F.col("__prev_end").isNull() | (F.col("event_start_time") > F.col("__prev_end"))
    s = s.withColumn("__start", starts.cast("long"))
    s = running_aggregate(s, ["device_id"], "__chunk", order, "__start", "sum", True, "__block")
    return s.groupBy("device_id", "__block").agg(
        F.min("event_start_time").alias("block_start"), F.max("event_end_time").alias("block_end"),
        F.count(F.lit(1)).alias("n_sessions")).drop("__block")


def gpu_pca_minutes_per_flight(flights: DataFrame, usage: DataFrame) -> DataFrame:
    """Per flight row on block: GPU and PCA minutes and events starting within [on-block, off-block]."""
    f = shift_timezone(flights.select(*FLIGHT_COLUMNS).distinct(), FLIGHT_TIME_COLUMNS)
    f = f.where(F.col("airline_id").isNotNull() & F.col("gate_id").isNotNull()
                & F.col("on_block_time").isNotNull() & F.col("off_block_time").isNotNull())
    u = measured_usage(usage.distinct()).select(
        "airline_id", "gate_id", F.col("event_start_time").alias("__start"), "type_of_event", "usage_in_mins")
    depth = cover_depth(shift_timezone(flights.select("on_block_time", "off_block_time"),
                                       ["on_block_time", "off_block_time"]), "on_block_time", "off_block_time")
    pairs = interval_point_join(f, u, ["airline_id", "gate_id"], "on_block_time", "off_block_time", "__start",
                                max_level=depth)

    # One row without an event for each flight keeps flights without usage in the same grouping.
    idle = f.select(*FLIGHT_COLUMNS, F.lit(None).cast("string").alias("type_of_event"), F.lit(None).cast("double").alias("usage_in_mins"),
                    F.lit(0).alias("n"))
    events = pairs.select(*FLIGHT_COLUMNS, "type_of_event", "usage_in_mins", F.lit(1).alias("n")).unionByName(idle)

    def mins(kind):
        return F.coalesce(F.sum(F.when(F.col("type_of_event") == kind, F.col("usage_in_mins"))), F.lit(0.0))

    return events.groupBy(*FLIGHT_COLUMNS).agg(
        mins("GPU").alias("gpu_mins"), mins("PCA").alias("pca_mins"), F.sum("n").cast("bigint").alias("n_events")
    ).select("flight_id", "on_block_time", "gpu_mins", "pca_mins", "n_events")


def monthly_bucket_counts(monthly: DataFrame) -> DataFrame:
    """Rows and distinct events per bucket and load date, and how many events other buckets share."""
    event = ["device_id", "airline_id", "gate_id", "event_start_time", "event_end_time"]
    per = monthly.groupBy("load_month", "DataLoadDate", *event).agg(F.count(F.lit(1)).alias("__rows"))
    months = F.size(F.collect_set("load_month").over(Window.partitionBy(*event)))
    per = per.withColumn("__months", months)
    return per.groupBy("load_month", "DataLoadDate").agg(
        F.sum("__rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_events"),
        F.count_if(F.col("__months") > 1).alias("n_shared"))


