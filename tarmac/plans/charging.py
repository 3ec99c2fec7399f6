"""Which flight an equipment session served, what that adds up to, and how well equipment covers its demand.

A session served the flight of its airline at its gate that was on block when the session began; of several, the one
that came on block last, then the one with the smallest id.  So the minutes of every session are charged at most once,
unlike in the gold table, where a flight meets every session of its stand.

Stays with a known end and stays that are still open are searched in different ways.  A stay with an end is met only by
sessions that begin while it lasts, through :func:`interval_point_join`.  An open stay would be met by every later
session of its stand; there a running maximum carries the latest one forward instead, so none are paired.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.functions.temporal import epoch_seconds, minutes_between, ntz_from_epoch_seconds, shift_timezone
from tarmac.operators.joins import cover_depth, interval_point_join, micros_between
from tarmac.operators.scans import running_aggregate
from tarmac.plans.gold import ROUTE_KEYS, USAGE_KEYS
from tarmac.plans.metrics import device_usage_islands
from tarmac.sources.feeds import USAGE_EVENT_COLUMNS, USAGE_TIME_COLUMNS

SESSION_COLUMNS = ["type_of_event", *USAGE_EVENT_COLUMNS]
CHUNK_SECONDS = 86400


def stays(flights: DataFrame) -> DataFrame:
    """Distinct stays of flights on block: ``on_block_time`` to ``until``, which is NULL while a flight is still on block.

    A missing off-block time, or one before on-block, gives way to the take-off time, and that in turn to an open end.
    """
    end = F.coalesce(*[F.when(F.col(c) >= F.col("on_block_time"), F.col(c)) for c in ("off_block_time", "take_off_time")])
    known = flights.where(F.col("on_block_time").isNotNull() & F.col("airline_id").isNotNull() & F.col("gate_id").isNotNull())
    return known.select(*USAGE_KEYS, "flight_id", "on_block_time", end.alias("until")).distinct()


def _claim() -> Column:
    """A stay's claim on a session; the greatest one wins."""
    return F.struct(F.col("on_block_time").alias("since"), (-F.col("flight_id")).alias("order"))


def charge_sessions(flights: DataFrame, usage: DataFrame) -> DataFrame:
    """Every distinct session with ``flight_id``, the flight it served (NULL: none); times as delivered.

    ``usage`` is tagged with ``type_of_event``.  Sessions without an airline or a gate serve no flight.
    """
    sessions, on_block = usage.select(*SESSION_COLUMNS).distinct(), stays(flights)
    closed = on_block.where(F.col("until").isNotNull()).withColumn("claim", _claim())
    depth = cover_depth(flights.select("on_block_time", F.greatest("off_block_time", "take_off_time").alias("until")), "on_block_time", "until")
    met = interval_point_join(closed, sessions, USAGE_KEYS, "on_block_time", "until", "event_start_time", max_level=depth)

    # Open stays and sessions in one line of time for each stand; a stay comes before the sessions of the same moment.
    opened = on_block.where(F.col("until").isNull()).withColumn("claim", _claim())
    line = opened.select(*USAGE_KEYS, F.col("on_block_time").alias("at"), F.lit(0).alias("kind"), "claim").unionByName(
        sessions.select(*SESSION_COLUMNS, F.col("event_start_time").alias("at"), F.lit(1).alias("kind")), allowMissingColumns=True)
    line = line.withColumn("chunk", F.floor(epoch_seconds("at") / CHUNK_SECONDS)).where(F.col("airline_id").isNotNull() & F.col("gate_id").isNotNull())
    waiting = running_aggregate(line, USAGE_KEYS, "chunk", ["at", "kind"], "claim", "max", True, "latest")

    claims = (met.select(*SESSION_COLUMNS, "claim")
              .unionByName(waiting.where("kind = 1").select(*SESSION_COLUMNS, F.col("latest").alias("claim")))
              .unionByName(sessions, allowMissingColumns=True))
    return claims.groupBy(*SESSION_COLUMNS).agg((-F.max("claim")["order"]).alias("flight_id"))


def session_flight_charging(flights: DataFrame, usage: DataFrame) -> DataFrame:
    """:func:`charge_sessions` with Indian times and ``usage_in_mins``."""
    charged = shift_timezone(charge_sessions(flights, usage), USAGE_TIME_COLUMNS)
    return charged.select(*SESSION_COLUMNS, "flight_id", minutes_between("event_start_time", "event_end_time").alias("usage_in_mins"))


def flight_routes(flights: DataFrame, routes: DataFrame) -> DataFrame:
    """Every flight id with its ``source`` and ``destination``; both are NULL without a route or with conflicting ones.

    All versions of a flight count, and so does every route at the exact airline and take-off time of one of them.
    """
    known = routes.where(F.col("source").isNotNull() & F.col("destination").isNotNull()).select(*ROUTE_KEYS, "source", "destination").distinct()
    versions = flights.select("flight_id", *ROUTE_KEYS).distinct()
    pair = F.struct("source", "destination")
    found = versions.join(known, ROUTE_KEYS).groupBy("flight_id").agg(F.min(pair).alias("first"), F.max(pair).alias("last"))
    single = found.where("first = last").select("flight_id", "first.source", "first.destination")
    return flights.select("flight_id").distinct().join(single, "flight_id", "left")


def route_equipment_minutes(flights: DataFrame, usage: DataFrame, routes: DataFrame, shortest: int = 5, longest: int = 500) -> DataFrame:
    """Flights and ground power and air minutes of every route; flights without exactly one route share a row of NULLs.

    Sessions of ``shortest`` to ``longest`` minutes count, each for the flight it served.
    """
    seconds = epoch_seconds("event_end_time") - epoch_seconds("event_start_time")
    served = (charge_sessions(flights, usage).where(F.col("flight_id").isNotNull())
              .withColumn("seconds", seconds).where(F.col("seconds").between(60 * shortest, 60 * longest)))

    def total(kind: str) -> Column:
        return F.sum(F.when(F.col("type_of_event") == kind, F.col("seconds")).otherwise(0))

    used = served.groupBy("flight_id").agg(total("GPU").alias("gpu"), total("PCA").alias("pca"))
    # Whole seconds add up to the same total in any order.
    return (flight_routes(flights, routes).join(used, "flight_id", "left").groupBy("source", "destination")
            .agg(F.count(F.lit(1)).alias("n_flights"), *[(F.coalesce(F.sum(c), F.lit(0)) / 60.0).alias(f"{c}_mins") for c in ("gpu", "pca")]))


def flight_support_coverage(flights: DataFrame, usage: DataFrame) -> DataFrame:
    """Minutes of every stay with ground power, air, both and neither: ``gpu_mins + pca_mins - both_mins + neither_mins = block_mins``.

    A session supplies every stay of its airline at its gate that it overlaps; overlapping and repeated sessions of a feed
    count once.  A stay meets the sessions that begin during it and those that are running when it begins.  All is
    measured in whole seconds.
    """
    stay = ["flight_id", *USAGE_KEYS, "on_block_time", "off_block_time"]

    def whole(c: str) -> Column:
        return ntz_from_epoch_seconds(epoch_seconds(c))

    on_block = (flights.select(*stay).distinct().withColumns({"came": whole("on_block_time"), "left": whole("off_block_time")})
                .where(F.col("left") > F.col("came")))
    sessions = (usage.select("type_of_event", *USAGE_KEYS, whole("event_start_time").alias("begin"), whole("event_end_time").alias("end"))
                .where(F.col("end") > F.col("begin")).distinct())
    begun = interval_point_join(on_block, sessions, USAGE_KEYS, "came", "left", "begin",
                                max_level=cover_depth(flights, "on_block_time", "off_block_time"))
    running = interval_point_join(sessions, on_block, USAGE_KEYS, "begin", "end", "came",
                                  max_level=cover_depth(usage, "event_start_time", "event_end_time")).where(F.col("begin") < F.col("came"))

    # One line of time for each stay: how many sessions of each feed start and end when; the stay's own ends change nothing.
    met = begun.unionByName(running.select(*begun.columns)).select(
        *stay, "type_of_event", F.explode(F.array(F.struct(F.greatest("begin", "came").alias("at"), F.lit(1).alias("n")),
                                                  F.struct(F.least("end", "left").alias("at"), F.lit(-1).alias("n")))).alias("step"))
    idle = on_block.select(*stay, F.lit(None).cast("string").alias("type_of_event"),
                           F.explode(F.transform(F.array("came", "left"), lambda t: F.struct(t.alias("at"), F.lit(0).alias("n")))).alias("step"))

    def feed(kind: str) -> Column:
        return F.sum(F.when(F.col("type_of_event") == kind, F.col("step.n")).otherwise(0))

    steps = met.unionByName(idle).groupBy(*stay, F.col("step.at").alias("at")).agg(feed("GPU").alias("gpu"), feed("PCA").alias("pca"))
    line = Window.partitionBy(*stay).orderBy("at")
    spans = steps.select(*stay, (F.sum("gpu").over(line) > 0).alias("gpu"), (F.sum("pca").over(line) > 0).alias("pca"),
                         (epoch_seconds(F.lead("at").over(line)) - epoch_seconds("at")).alias("seconds"))

    def minutes(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col("seconds"))), F.lit(0)) / 60.0

    gpu, pca = F.col("gpu"), F.col("pca")
    measured = spans.groupBy(*stay).agg(minutes(F.lit(True)).alias("block_mins"), minutes(gpu).alias("gpu_mins"), minutes(pca).alias("pca_mins"),
                                        minutes(gpu & pca).alias("both_mins"), minutes(~gpu & ~pca).alias("neither_mins"))
    return shift_timezone(measured, ["on_block_time", "off_block_time"])


def equipment_peak_demand(usage: DataFrame) -> DataFrame:
    """Units of each type that every airport has, and how many were in use at its busiest moment, the earliest one.

    A unit is in use up to, but not including, the end of a session; sessions of one unit that overlap are merged first,
    so it counts once.  Units come and go along one line of time for each airport, which is split by day across tasks.
    """
    parts = F.split("device_id", "-", -1)
    airport = F.when(F.size(parts) > 2, parts[1])
    code = F.coalesce(F.concat(F.lit("-"), airport), F.lit(""))  # a missing airport is a group of its own
    keys = ["type_of_event", "code"]
    owned = usage.groupBy("type_of_event", code.alias("code"), airport.alias("airport")).agg(F.countDistinct("device_id").alias("n_devices"))
    used = reduce(DataFrame.unionByName, [device_usage_islands(usage.where(F.col("type_of_event") == kind)).withColumn("type_of_event", F.lit(kind))
                                          for kind in ("GPU", "PCA")])
    changes = (used.where(F.col("block_end") > F.col("block_start")).withColumn("code", code)
               .select(*keys, F.explode(F.array(F.struct(F.col("block_start").alias("at"), F.lit(1).alias("n")),
                                                F.struct(F.col("block_end").alias("at"), F.lit(-1).alias("n")))).alias("step"))
               .groupBy(*keys, F.col("step.at").alias("at")).agg(F.sum("step.n").alias("change")))
    changes = changes.withColumn("chunk", F.floor(epoch_seconds("at") / CHUNK_SECONDS))
    line = running_aggregate(changes, keys, "chunk", ["at"], "change", "sum", True, "in_use")
    earliest = F.struct("in_use", micros_between("at", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")).alias("before"), "at")
    peaks = line.groupBy(*keys).agg(F.max(earliest).alias("peak"))
    return owned.join(peaks, keys, "left").select(
        "airport", "type_of_event", "n_devices", F.coalesce("peak.in_use", F.lit(0)).cast("long").alias("peak_devices"),
        F.col("peak.at").alias("peak_time"))
