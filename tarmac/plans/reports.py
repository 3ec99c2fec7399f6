"""Reports over the gold join and its inputs: fan-out, over-counting, airline summary.

All of them aggregate per key *before* joining, so their cost grows with the
number of rows, never with the fan-out of the time-free usage join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.plans.gold import USAGE_KEYS


def gold_fanout_by_gate(flights: DataFrame, usage: DataFrame) -> DataFrame:
    """Per airline and gate: flight rows, matching usage rows and rows the usage join yields."""
    f = flights.groupBy(*USAGE_KEYS).agg(F.count(F.lit(1)).alias("n_flight_rows"))
    u = usage.where(F.col("airline_id").isNotNull() & F.col("gate_id").isNotNull()).groupBy(*USAGE_KEYS).agg(
        F.count(F.lit(1)).alias("n_usage_rows"))
    keyed = f.where(F.col("airline_id").isNotNull() & F.col("gate_id").isNotNull()).join(u, USAGE_KEYS, "left")
    null_keyed = f.where(F.col("airline_id").isNull() | F.col("gate_id").isNull()).withColumn(
        "n_usage_rows", F.lit(None).cast("bigint"))
    out = keyed.unionByName(null_keyed).withColumn("n_usage_rows", F.coalesce("n_usage_rows", F.lit(0)).cast("bigint"))
    joined = F.when(F.col("n_usage_rows") == 0, F.col("n_flight_rows")).otherwise(
        F.col("n_flight_rows") * F.col("n_usage_rows"))
    return out.select(*USAGE_KEYS, "n_flight_rows", "n_usage_rows", joined.cast("bigint").alias("joined_rows"))


def gold_usage_overcount(flights: DataFrame, usage: DataFrame) -> DataFrame:
    """Per airline: usage minutes, the same minutes as summed over the usage join, and their ratio."""
    u = usage.where(F.col("airline_id").isNotNull())
    per_gate = u.groupBy(*USAGE_KEYS).agg(F.sum(F.round(F.col("usage_in_mins") * 60).cast("long")).alias("secs"))
    f = flights.where(F.col("airline_id").isNotNull() & F.col("gate_id").isNotNull()).groupBy(*USAGE_KEYS).agg(
        F.count(F.lit(1)).alias("n_flights"))
    weighted = per_gate.join(f, USAGE_KEYS, "left").groupBy("airline_id").agg(
        F.sum("secs").alias("usage_secs"),
        F.sum(F.col("secs") * F.coalesce(F.col("n_flights"), F.lit(0))).alias("joined_secs"))
    ratio = F.when(F.col("usage_secs") == 0, F.lit(None)).otherwise(F.col("joined_secs") / F.col("usage_secs"))
    return weighted.select("airline_id", (F.col("usage_secs") / F.lit(60.0)).alias("usage_mins"),
                           (F.col("joined_secs") / F.lit(60.0)).alias("joined_mins"), ratio.cast("double").alias("ratio"))


def gold_airline_summary(gold: DataFrame) -> DataFrame:
    """Per airline of the gold table: rows, flights, matched events, rows without usage or route."""
    event = F.when(F.col("device_id").isNotNull(), F.struct(
        "type_of_event", "device_id", "event_start_time", "event_end_time"))
    no_route = F.col("destination").isNull() & F.col("source").isNull() & F.col("type_of_flight").isNull()
    return gold.groupBy("airline_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("flight_id").alias("n_flights"),
        F.countDistinct(event).alias("n_events"),
        F.count_if(F.col("device_id").isNull()).alias("n_without_usage"),
        F.count_if(no_route).alias("n_without_route"),
    )
