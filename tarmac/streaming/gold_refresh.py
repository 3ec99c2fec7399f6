"""Incremental gold: recompute only the airline/gate buckets that new rows touch.

Gold rows of a flight depend on the usage rows of its airline and gate and on
the routes of its airline and take-off time.  Gold is stored partitioned by
``gold_bucket = pmod(xxhash64(airline_id, gate_id), buckets)``, so a flight
and all usage rows it can meet share one bucket.

* Each stream (silver flights, silver usage, silver routes) is landed by
  ``foreachBatch`` into ``batch_id=<n>`` folders of its table (a replayed
  batch rewrites its own folder, so landing is exactly once) and records what
  it touched: the buckets of new flights and usage rows, and the
  (airline, take-off) keys of new routes.
* :meth:`GoldRefresher.refresh` reads the change records not yet applied,
  turns route keys into the buckets of the stored flights that carry them,
  recomputes gold for those buckets only (a set of at most ``buckets``
  integers, the only thing brought to the driver) and replaces exactly those
  gold partitions.  Then it records the change batches it applied; a stopped
  refresh is simply redone.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.plans import gold
from tarmac.sources.fs import FileSystem

DEFAULT_BUCKETS = 64


def gold_bucket(buckets: int):
    return F.pmod(F.xxhash64("airline_id", "gate_id"), F.lit(buckets)).cast("int")


class GoldRefresher:
    """Stream-fed silver tables and the gold table kept current from them, below ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.flights = f"{self.root}/silver/flights_stream"
        self.usage = f"{self.root}/silver/bme_stream"
        self.routes = f"{self.root}/silver/routes_stream"
        self.changes = f"{self.root}/_changes"
        self.applied = f"{self.root}/_applied"
        self.gold = f"{self.root}/gold/comprehensive_analysis"
        self.checkpoints = f"{self.root}/_checkpoints"

    # Landing -----------------------------------------------------------------

    def _land(self, stream: DataFrame, table: str, source: str, changes) -> StreamingQuery:
        def store(batch: DataFrame, batch_id: int) -> None:
            batch = batch.withColumn("gold_bucket", gold_bucket(self.buckets)) if source != "routes" else batch
            writer = batch.write.mode("overwrite")
            if source != "routes":
                writer = writer.partitionBy("gold_bucket")
            writer.parquet(f"{table}/batch_id={batch_id}")
            changes(batch).distinct().write.mode("overwrite").parquet(
                f"{self.changes}/source={source}/batch_id={batch_id}")

        return (stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{self.checkpoints}/{source}")
                .trigger(availableNow=True).start())

    def land_flights(self, silver_flights: DataFrame) -> StreamingQuery:
        return self._land(silver_flights, self.flights, "flights",
                          lambda b: b.select(F.col("gold_bucket").alias("bucket"),
                                             F.lit(None).cast("string").alias("airline_id"),
                                             F.lit(None).cast("timestamp_ntz").alias("take_off_time")))

    def land_usage(self, silver_usage: DataFrame) -> StreamingQuery:
        return self._land(silver_usage, self.usage, "usage",
                          lambda b: b.select(F.col("gold_bucket").alias("bucket"),
                                             F.lit(None).cast("string").alias("airline_id"),
                                             F.lit(None).cast("timestamp_ntz").alias("take_off_time")))

    def land_routes(self, silver_routes: DataFrame) -> StreamingQuery:
        return self._land(silver_routes, self.routes, "routes",
                          lambda b: b.select(F.lit(None).cast("int").alias("bucket"), "airline_id",
                                             "take_off_time"))

    # Refresh -----------------------------------------------------------------

    def _fs(self) -> FileSystem:
        return FileSystem(self.spark, self.root)

    def _applied_batches(self) -> set[tuple[str, int]]:
        fs = self._fs()
        done: set[tuple[str, int]] = set()
        for name in fs.list_names(self.applied):
            done |= {(s, int(b)) for s, b in json.loads(fs.read_text(f"{self.applied}/{name}"))}
        return done

    def _change_batches(self) -> list[tuple[str, int]]:
        fs = self._fs()
        out = []
        for part in fs.list_names(self.changes):
            if part.startswith("source="):
                for b in fs.list_names(f"{self.changes}/{part}"):
                    if b.startswith("batch_id="):
                        out.append((part[len("source="):], int(b[len("batch_id="):])))
        return out

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(table).drop("batch_id")

    def refresh(self) -> DataFrame:
        """Bring gold up to date with every landed batch; returns the gold table."""
        fs = self._fs()
        pending = [c for c in self._change_batches() if c not in self._applied_batches()]
        if pending:
            paths = [f"{self.changes}/source={s}/batch_id={b}" for s, b in pending]
            changed = self.spark.read.parquet(*paths)
            direct = changed.where(F.col("bucket").isNotNull()).select("bucket")
            route_keys = changed.where(F.col("airline_id").isNotNull()).select("airline_id", "take_off_time")
            flights = self._read(self.flights) if fs.exists(self.flights) else None
            if flights is not None:
                via_routes = flights.join(route_keys.distinct(), ["airline_id", "take_off_time"], "left_semi").select(
                    F.col("gold_bucket").alias("bucket"))
                direct = direct.unionByName(via_routes)
            # At most `buckets` distinct integers: a proven bound on what reaches the driver.
            buckets = sorted(r.bucket for r in direct.distinct().collect())
            if buckets and flights is not None:
                self._rewrite(buckets, flights)
            marker = f"{self.applied}/{uuid.uuid4().hex}.json"
            fs.mkdirs(self.applied)
            fs.create_new(marker, json.dumps([[s, b] for s, b in pending]))
        return self.read_gold()

    def _rewrite(self, buckets: list[int], flights: DataFrame) -> None:
        keep = F.col("gold_bucket").isin(buckets)
        f = flights.where(keep)
        u = self._read(self.usage).where(keep) if self._fs().exists(self.usage) else None
        r = self._read(self.routes) if self._fs().exists(self.routes) else None
        if u is None:
            u = self.spark.createDataFrame([], "gold_bucket int, airline_id string, gate_id string, device_id string, "
                                               "event_start_time timestamp_ntz, event_end_time timestamp_ntz, "
                                               "type_of_event string, usage_in_mins double, operation_flag string")
        if r is None:
            r = self.spark.createDataFrame([], "airline_id string, take_off_time timestamp_ntz, source string, "
                                               "destination string, type_of_flight string")
        # Joined by bucket first, the rows come in the order of their folders; sorting them would take far more disk than gold.
        g = gold.gold_analysis(f, u, r, part="gold_bucket")
        (g.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("gold_bucket")
         .parquet(self.gold))

    def read_gold(self) -> DataFrame:
        if not self._fs().exists(self.gold):
            return self.spark.createDataFrame([], gold_schema(self.spark))
        return self.spark.read.parquet(self.gold).drop("gold_bucket")


def gold_schema(spark: SparkSession):
    types = {
        "flight_id": "bigint", "airline_id": "string", "gate_id": "string", "DataLoadDate": "date",
        "turnaround_time": "double", "delay_in_arrival": "double", "delay_in_departure": "double",
        "turnaround_flag": "string", "device_id": "string", "type_of_event": "string", "usage_in_mins": "double",
        "operation_flag": "string", "source": "string", "destination": "string", "type_of_flight": "string",
    }
    return ", ".join(f"{c} {types.get(c, 'timestamp_ntz')}" for c in gold.GOLD_COLUMNS)
