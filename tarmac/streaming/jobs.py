"""Streaming ingest, silver usage, hourly gate windows and gold refresh.

All queries keep their progress in a checkpoint folder beside their target,
so a stopped query restarts from where it stopped:

* file sinks (bronze flights, silver usage) are exactly once: a micro-batch's
  files become part of the table only when the batch is recorded in the
  sink's log, and a replayed batch is recognised and skipped;
* the hourly window aggregate runs in update mode with its state in the
  checkpoint; every batch writes the windows it changed into its own batch
  folder (a replayed batch overwrites its own folder), and readers take the
  newest value of each window.

No watermark is set on the window aggregate, so rows arriving late are still
counted; its state holds one entry per (gate, type, hour), the size of the
result itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.temporal import shift_timezone
from tarmac.sources.feeds import USAGE_TIME_COLUMNS
from tarmac.plans import bronze, silver


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def start_flight_ingest(flights: DataFrame, target: str, checkpoint: str, load_date: dt.date | None = None,
                        available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append every arriving flight row, stamped, to the bronze stream table (exactly once)."""
    rows = bronze.stamp_load_date(flights, load_date)
    writer = (rows.writeStream.format("parquet").outputMode("append").option("path", target)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def silver_usage_stream(gpu: DataFrame, pca: DataFrame, load_date: dt.date | None = None) -> DataFrame:
    """The silver usage transformation over two streaming feeds."""
    return silver.silver_usage(gpu, pca, load_date)


def start_usage_silver(gpu: DataFrame, pca: DataFrame, target: str, checkpoint: str,
                       load_date: dt.date | None = None, available_now: bool = True,
                       interval: str | None = None) -> StreamingQuery:
    """Append silver usage rows of both streaming feeds to the silver usage stream table."""
    rows = silver_usage_stream(gpu, pca, load_date)
    writer = (rows.writeStream.format("parquet").outputMode("append").option("path", target)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def gate_usage_windows(gpu: DataFrame, pca: DataFrame, width: str = "1 hour") -> DataFrame:
    """Sessions and minutes per gate, equipment type and tumbling window of the shifted start."""
    u = silver.usage_measures(shift_timezone(silver.union_feeds(gpu, pca), USAGE_TIME_COLUMNS))
    return (u.groupBy("gate_id", "type_of_event", F.window("event_start_time", width).alias("w"))
            .agg(F.count(F.lit(1)).alias("n_sessions"), F.sum("usage_in_mins").alias("total_mins"))
            .select("gate_id", "type_of_event", F.col("w.start").alias("window_start"), "n_sessions",
                    "total_mins"))


def start_gate_usage_windows(gpu: DataFrame, pca: DataFrame, target: str, checkpoint: str,
                             available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep hourly gate usage current; each batch stores the windows it changed."""

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{target}/batch_id={batch_id}")

    writer = (gate_usage_windows(gpu, pca).writeStream.outputMode("update").foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def read_gate_usage_windows(spark: SparkSession, target: str) -> DataFrame:
    """Current value of every window: the row of the newest batch that changed it."""
    df = spark.read.parquet(target)
    keys = ["gate_id", "type_of_event", "window_start"]
    latest = F.max_by(F.struct("n_sessions", "total_mins"), "batch_id").alias("v")
    return df.groupBy(*keys).agg(latest).select(*keys, "v.n_sessions", "v.total_mins")


