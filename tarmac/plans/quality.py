"""Data-quality checks on the source and bronze tables.

They find the rows that the gold join silently loses or multiplies: flights
with no usage or route, usage with no flight, conflicting and near-miss
routes, revised flights and invalid or overlapping usage intervals.  Every
check probes de-duplicated keys, so a hot key costs one row on the probe side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import band_join, cover_depth, interval_point_join, micros_between
from tarmac.sources.feeds import FLIGHT_COLUMNS

USAGE_KEYS = ["airline_id", "gate_id"]
ROUTE_KEYS = ["airline_id", "take_off_time"]


def _keys_not_null(df: DataFrame, keys: list[str]) -> DataFrame:
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    return df


def flights_without_usage(flights: DataFrame, usage: DataFrame) -> DataFrame:
    """Flight ids none of whose rows shares an (airline, gate) pair with a usage row."""
    keys = _keys_not_null(usage.select(*USAGE_KEYS), USAGE_KEYS).distinct().withColumn("__hit", F.lit(1))
    marked = flights.join(keys, USAGE_KEYS, "left")
    per_flight = marked.groupBy("flight_id").agg(F.count(F.lit(1)).alias("n_rows"), F.max("__hit").alias("__hit"))
    return per_flight.where(F.col("__hit").isNull()).select("flight_id", "n_rows")


def usage_without_flight(flights: DataFrame, usage: DataFrame) -> DataFrame:
    """Distinct usage rows whose (airline, gate) matches no flight, with copy counts."""
    cols = ["type_of_event", "device_id", "airline_id", "gate_id", "event_start_time", "event_end_time"]
    counted = usage.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))
    keys = _keys_not_null(flights.select(*USAGE_KEYS), USAGE_KEYS).distinct()
    return counted.join(keys, USAGE_KEYS, "left_anti").select(*cols, "n_copies")


def route_conflicts(routes: DataFrame) -> DataFrame:
    """Take-offs (airline, time) carrying at least two different routes."""
    triples = routes.groupBy(*ROUTE_KEYS, "source", "destination", "type_of_flight").agg(
        F.count(F.lit(1)).alias("__rows"))
    per_key = triples.groupBy(*ROUTE_KEYS).agg(F.count(F.lit(1)).alias("n_routes"),
                                               F.sum("__rows").cast("bigint").alias("n_rows"))
    return per_key.where(F.col("n_routes") >= 2)


def _unrouted(flights: DataFrame, routes: DataFrame) -> DataFrame:
    f = flights.select("flight_id", *ROUTE_KEYS).distinct()
    keys = _keys_not_null(routes.select(*ROUTE_KEYS), ROUTE_KEYS).distinct()
    return f.join(keys, ROUTE_KEYS, "left_anti")


def flights_without_route(flights: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct (flight, airline, take-off) with no route of equal airline and exact take-off."""
    return _unrouted(flights, routes).select("flight_id", "airline_id", "take_off_time")


def route_near_misses(flights: DataFrame, routes: DataFrame, max_seconds: int = 60) -> DataFrame:
    """Unrouted flights paired with route take-offs of their airline at most ``max_seconds`` away."""
    f = _unrouted(flights, routes).where(F.col("take_off_time").isNotNull()).withColumnRenamed(
        "take_off_time", "flight_take_off")
    r = _keys_not_null(routes.select(*ROUTE_KEYS), ROUTE_KEYS).distinct().withColumnRenamed(
        "take_off_time", "route_take_off")
    pairs = band_join(f, r, ["airline_id"], "flight_take_off", "route_take_off", max_seconds)
    diff = micros_between("flight_take_off", "route_take_off") / F.lit(1_000_000.0)
    return pairs.select("flight_id", "flight_take_off", "route_take_off", diff.alias("diff_seconds")).where(
        F.col("diff_seconds") != 0)


def revised_flight_ids(flights: DataFrame) -> DataFrame:
    """Flight ids delivered in two or more versions, and whether a version changed the gate."""
    versions = flights.groupBy(*FLIGHT_COLUMNS).agg(F.count(F.lit(1)).alias("__rows"))
    per_id = versions.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("n_versions"), F.sum("__rows").cast("bigint").alias("n_rows"),
        F.min("gate_id").alias("__lo"), F.max("gate_id").alias("__hi"),
        F.max(F.col("gate_id").isNull().cast("int")).alias("__has_null"),
        F.max(F.col("gate_id").isNotNull().cast("int")).alias("__has_value"))
    changed = (F.col("__lo") != F.col("__hi")) | ((F.col("__has_null") == 1) & (F.col("__has_value") == 1))
    return per_id.where(F.col("n_versions") >= 2).select(
        "flight_id", "n_versions", "n_rows", F.coalesce(changed, F.lit(False)).alias("gate_changed"))


def invalid_usage_intervals(usage: DataFrame) -> DataFrame:
    """Usage rows with no end (``missing_end``) or an end before the start (``end_before_start``)."""
    reason = (F.when(F.col("event_end_time").isNull(), F.lit("missing_end"))
              .when(F.col("event_end_time") < F.col("event_start_time"), F.lit("end_before_start")))
    return usage.withColumn("reason", reason).where(F.col("reason").isNotNull())


def valid_sessions(usage: DataFrame) -> DataFrame:
    """Distinct (device, start, end) sessions with an end not before the start."""
    return usage.select("device_id", "event_start_time", "event_end_time").where(
        F.col("event_end_time").isNotNull() & (F.col("event_end_time") >= F.col("event_start_time"))).distinct()


def device_overlapping_sessions(usage: DataFrame) -> DataFrame:
    """Unordered pairs of distinct sessions of one device whose intervals overlap (touching is not).

    Each session probes, with its start, the sessions whose interval contains
    it; the pair is reported once, earlier session first.
    """
    s = valid_sessions(usage)
    first = s.select("device_id", F.col("event_start_time").alias("first_start"),
                     F.col("event_end_time").alias("first_end"))
    second = s.select("device_id", F.col("event_start_time").alias("second_start"),
                      F.col("event_end_time").alias("second_end"))
    depth = cover_depth(usage, "event_start_time", "event_end_time")
    pairs = interval_point_join(first, second, ["device_id"], "first_start", "first_end", "second_start",
                                max_level=depth)
    ordered = (F.col("first_start") < F.col("second_start")) | (
        (F.col("first_start") == F.col("second_start")) & (F.col("first_end") < F.col("second_end")))
    overlap = (F.col("first_start") < F.col("second_end")) & (F.col("second_start") < F.col("first_end"))
    return pairs.where(ordered & overlap).select("device_id", "first_start", "first_end", "second_start",
                                                 "second_end")



def _on_block_flights(flights: DataFrame) -> DataFrame:
    from tarmac.functions.temporal import shift_timezone
    from tarmac.sources.feeds import FLIGHT_TIME_COLUMNS

    f = shift_timezone(flights.select(*FLIGHT_COLUMNS).distinct(), FLIGHT_TIME_COLUMNS)
    return f.where(F.col("gate_id").isNotNull() & F.col("on_block_time").isNotNull()
                   & F.col("off_block_time").isNotNull() & (F.col("off_block_time") > F.col("on_block_time")))


def _stays(flights: DataFrame) -> DataFrame:
    """One stay per gate and flight, from the earliest on-block to the latest off-block of its versions there."""
    return _on_block_flights(flights).groupBy("gate_id", "flight_id").agg(
        F.min("on_block_time").alias("on_block_time"), F.max("off_block_time").alias("off_block_time"))


def gate_double_occupancy(flights: DataFrame) -> DataFrame:
    """Pairs of different flights on block at the same gate at overlapping times (Indian time).

    Each flight probes, with its on-block time, the on-block intervals that
    contain it; a pair is reported once, the flight that blocked in first
    (then the lower id) first.  All versions of a flight at a gate make one stay.
    """
    f = _stays(flights)
    first = f.select("gate_id", F.col("flight_id").alias("first_flight"), F.col("on_block_time").alias("first_on"),
                     F.col("off_block_time").alias("first_off"))
    second = f.select("gate_id", F.col("flight_id").alias("second_flight"),
                      F.col("on_block_time").alias("second_on"), F.col("off_block_time").alias("second_off"))
    pairs = interval_point_join(first, second, ["gate_id"], "first_on", "first_off", "second_on")
    ordered = (F.col("first_on") < F.col("second_on")) | (F.col("first_flight") < F.col("second_flight"))
    overlap = (F.col("second_on") < F.col("first_off")) & (F.col("first_flight") != F.col("second_flight"))
    overlap_mins = micros_between(F.col("second_on"), F.least("first_off", "second_off")) / F.lit(60_000_000.0)
    return pairs.where(ordered & overlap).select(
        "gate_id", "first_flight", "first_on", "first_off", "second_flight", "second_on", "second_off",
        overlap_mins.alias("overlap_mins"))


def usage_outside_block(flights: DataFrame, usage: DataFrame) -> DataFrame:
    """Distinct usage sessions whose (shifted) start falls in no on-block interval of a flight
    of the same airline at the same gate; they are billed to no turnaround.

    Sessions without an airline or a gate are always among them.  An aircraft that has neither
    pushed back nor taken off is still on block.
    """
    from tarmac.functions.temporal import minutes_between, shift_timezone
    from tarmac.sources.feeds import USAGE_TIME_COLUMNS

    cols = ["type_of_event", "device_id", "airline_id", "gate_id", "event_start_time", "event_end_time"]
    u = shift_timezone(usage.select(*cols), USAGE_TIME_COLUMNS).distinct()
    f = _on_block_flights(flights).where(F.col("airline_id").isNotNull()).select(
        "airline_id", "gate_id", "on_block_time", "off_block_time")
    # The depth comes from the table as it is, so that nothing above is evaluated twice.
    block = ["on_block_time", "off_block_time"]
    depth = cover_depth(shift_timezone(flights.select(*block), block), *block)
    covered = interval_point_join(f, u, USAGE_KEYS, *block, "event_start_time", max_level=depth)
    waiting = flights.where("off_block_time is null and take_off_time is null").select(*USAGE_KEYS, "on_block_time")
    waiting = shift_timezone(waiting, ["on_block_time"]).groupBy(*USAGE_KEYS).agg(F.min("on_block_time").alias("since"))
    outside = u.subtract(covered.select(*cols)).join(waiting, USAGE_KEYS, "left").where(
        F.col("since").isNull() | F.col("event_start_time").isNull() | (F.col("event_start_time") < F.col("since"))).select(*cols)
    return outside.withColumn("usage_in_mins", minutes_between("event_start_time", "event_end_time"))


def gate_idle_gaps(flights: DataFrame, chunk_seconds: int = 86400) -> DataFrame:
    """Idle time at each gate before a flight blocks in: from the latest off-block of the gate's
    earlier flights (by on-block, off-block, flight id) to this flight's on-block, when positive.
    All versions of a flight at a gate make one stay, so none is idle time to another.

    The latest earlier off-block is a running maximum split by day chunk, so a
    busy gate is spread over many tasks.
    """
    from tarmac.functions.temporal import epoch_seconds, minutes_between
    from tarmac.operators.scans import running_aggregate

    f = _stays(flights)
    f = f.withColumn("__chunk", F.floor(epoch_seconds("on_block_time") / chunk_seconds))
    order = ["on_block_time", "off_block_time", "flight_id"]
    f = running_aggregate(f, ["gate_id"], "__chunk", order, "off_block_time", "max", False, "idle_start")
    gaps = f.where(F.col("on_block_time") > F.col("idle_start"))
    return gaps.select("gate_id", "flight_id", "idle_start", F.col("on_block_time").alias("idle_end"),
                       minutes_between("idle_start", "on_block_time").alias("idle_mins"))
