"""Readers for the source systems' tables and the column sets each layer uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Source and bronze table names as the source systems deliver them.
FLIGHTS = "flight_schedule_data"
FLIGHTS_BRONZE = "flight_schedule_bronze"
GPU = "gpu_dataset"
PCA = "pca_dataset"
GPU_MONTHLY = "gpu_dataset_monthly"
ROUTES = "location_reference_data"
SOURCE_TABLES = [FLIGHTS, FLIGHTS_BRONZE, GPU, PCA, GPU_MONTHLY, ROUTES]

# Flight columns of the schedule feed, in delivery order.
FLIGHT_TIME_COLUMNS = [
    "estimated_time_of_arrival", "estimated_time_of_departure", "touch_down_time",
    "take_off_time", "on_block_time", "off_block_time",
]
FLIGHT_COLUMNS = ["flight_id", "airline_id", "gate_id", *FLIGHT_TIME_COLUMNS]
USAGE_TIME_COLUMNS = ["event_start_time", "event_end_time"]
USAGE_EVENT_COLUMNS = ["device_id", "airline_id", "gate_id", "event_start_time", "event_end_time"]
ROUTE_COLUMNS = ["airline_id", "take_off_time", "source", "destination", "type_of_flight"]


def source_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table of a folder holding ``<name>.parquet`` tables."""
    return spark.read.parquet(source_path(folder, name))


def read_stream_source(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None):
    """A source table read as a stream of appended files.

    The table may be a single Parquet file or a folder of them; new files that
    appear later are picked up by the next micro-batch.
    """
    path = source_path(folder, name)
    schema = spark.read.parquet(path).schema
    # Spark ignores files much older than the newest one it has seen; a file that arrives late must still be read.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)
