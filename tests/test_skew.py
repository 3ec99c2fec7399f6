"""A hot airline and gate: the usage join is split by adaptive execution and its rows stay exact."""

import datetime as dt

from pyspark.sql import functions as F

from tarmac.operators.joins import left_join_split
from tests.helpers import canon

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def test_hot_key_is_split_on_both_sides(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        base = dt.datetime(2026, 5, 1)
        # Made-up rows: one (airline, gate) holds about a third of the flights and of the usage rows.
        flights = spark.range(3000).select(
            F.col("id").alias("flight_id"),
            F.when(F.col("id") % 3 == 0, F.lit("GRP")).otherwise(F.concat(F.lit("A"), (F.col("id") % 40).cast("string")))
            .alias("airline_id"),
            F.when(F.col("id") % 3 == 0, F.lit("HOT-A01")).otherwise(F.concat(F.lit("G"), (F.col("id") % 7).cast("string")))
            .alias("gate_id"))
        usage = spark.range(900).select(
            F.when(F.col("id") % 3 == 0, F.lit("GRP")).otherwise(F.concat(F.lit("A"), (F.col("id") % 40).cast("string")))
            .alias("airline_id"),
            F.when(F.col("id") % 3 == 0, F.lit("HOT-A01")).otherwise(F.concat(F.lit("G"), (F.col("id") % 7).cast("string")))
            .alias("gate_id"),
            F.concat(F.lit("GPU-"), F.col("id").cast("string")).alias("device_id"),
            F.lit(base).alias("event_start_time"))
        joined = left_join_split(flights, usage, ["airline_id", "gate_id"], ["device_id", "event_start_time"])
        rows = joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan
        plain = flights.join(usage, ["airline_id", "gate_id"], "left").select(
            "flight_id", "airline_id", "gate_id", "device_id", "event_start_time")
        assert canon(rows) == canon(plain.collect())
        assert len(rows) == 1000 * 300 + plain.where("device_id IS NULL OR airline_id <> 'GRP'").count()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
