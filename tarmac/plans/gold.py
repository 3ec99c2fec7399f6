"""Gold layer: one wide, de-duplicated analysis table.

Each silver flight row is joined with every usage event of its airline at its
gate (no time condition, so one flight meets all events of its stand) and with
every route of its airline and exact take-off time.  NULL keys never match and
unmatched flights keep NULL additions.  The stored table holds the distinct
rows.

De-duplication is pushed below the joins: flights, the usage projection and
the route projection are each made distinct first.  For a fixed flight row
the matching usage rows share its keys, so distinct inputs give distinct
output rows; the final 23-column aggregate over the fan-out is not needed.
Routes are joined before the fan-out, since their keys are flight columns.
Each input is de-duplicated on all of its columns, combined map-side, before
it is shuffled on the join keys; a hot airline and gate is therefore spread
over every task while its copies collapse, and only then meets its join.
The usage join goes through :func:`left_join_split` so a hot airline and gate
can be split by adaptive execution on either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.operators.joins import cover_depth, interval_point_join, left_join_split
from tarmac.plans.silver import FLIGHT_SILVER_COLUMNS
from tarmac.session import partitions_up_to
from tarmac.sources import storage

USAGE_GOLD_COLUMNS = ["device_id", "event_start_time", "event_end_time", "type_of_event", "usage_in_mins",
                      "operation_flag"]
ROUTE_GOLD_COLUMNS = ["source", "destination", "type_of_flight"]
GOLD_COLUMNS = [*FLIGHT_SILVER_COLUMNS, *USAGE_GOLD_COLUMNS, *ROUTE_GOLD_COLUMNS]

USAGE_KEYS = ["airline_id", "gate_id"]
ROUTE_KEYS = ["airline_id", "take_off_time"]

# A flight meets every usage event of its stand, so a task writes many times the rows it reads.
TASK_INPUT = "16m"


def flight_columns(flights: DataFrame) -> list[str]:
    """Every column of the silver flights, the known ones first; a name that usage or routes add is theirs."""
    known = [c for c in FLIGHT_SILVER_COLUMNS if c in flights.columns]
    return known + [c for c in flights.columns if c not in GOLD_COLUMNS]


def _distinct_with_keys(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    out = df.select(*keys, *cols)
    for k in keys:
        out = out.where(F.col(k).isNotNull())
    return out.distinct()


def join_routes(flights: DataFrame, routes: DataFrame) -> DataFrame:
    """Left join on airline and exact (shifted) take-off time, adding the route columns.

    A take-off instant carries a handful of routes at most, so this join has
    no hot key and is a plain left outer join.
    """
    r = _distinct_with_keys(routes, ROUTE_KEYS, ROUTE_GOLD_COLUMNS)
    return flights.join(r, ROUTE_KEYS, "left").select(*flights.columns, *ROUTE_GOLD_COLUMNS)


def join_usage(flights: DataFrame, usage: DataFrame, during_block: bool = False,
               max_level: int | None = None, part: str | None = None) -> DataFrame:
    """Left join every usage event of the flight's airline at its gate.

    ``part`` may name a column of both sides that follows from airline and gate; the joined rows of each task are then
    in its order, and can be stored in folders by it without being sorted.

    With ``during_block`` only events starting between the flight's on-block
    and off-block times (inclusive) match; that join routes candidates through
    time blocks instead of pairing every flight of a stand with every event,
    and expects distinct flight rows.
    """
    u = _distinct_with_keys(usage, [part, *USAGE_KEYS] if part else USAGE_KEYS, USAGE_GOLD_COLUMNS)
    if not during_block:
        return left_join_split(flights, u, USAGE_KEYS, USAGE_GOLD_COLUMNS, part)
    pairs = interval_point_join(flights, u, USAGE_KEYS, "on_block_time", "off_block_time", "event_start_time",
                                max_level=max_level)
    types = dict(u.dtypes)
    # One row without usage for each flight, which stays only where the flight has no other.
    idle = flights.select("*", *[F.lit(None).cast(types[c]).alias(c) for c in USAGE_GOLD_COLUMNS], F.lit(0).alias("_hit"))
    both = pairs.select(*idle.columns[:-1], F.lit(1).alias("_hit")).unionByName(idle)
    best = both.withColumn("_best", F.max("_hit").over(Window.partitionBy(*flights.columns)))
    return best.where("_hit = _best").drop("_hit", "_best")


def gold_analysis(flights: DataFrame, usage: DataFrame, routes: DataFrame, during_block: bool = False,
                  part: str | None = None) -> DataFrame:
    """Distinct rows of flights left-joined to usage and routes, in gold column order (``part``: see :func:`join_usage`)."""
    columns = flight_columns(flights)
    f = flights.select(*columns).distinct()
    with_routes = join_routes(f, routes)
    depth = cover_depth(flights, "on_block_time", "off_block_time") if during_block else None
    joined = join_usage(with_routes, usage, during_block, depth, part)
    return joined.select(*columns, *USAGE_GOLD_COLUMNS, *ROUTE_GOLD_COLUMNS)


def store_gold(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Replace the stored gold table by ``df`` once that is completely written.

    Tasks read at most about ``TASK_INPUT`` each.  With the usual size they would be few and long, and most cores would
    wait for the last of them.
    """
    with partitions_up_to(spark, TASK_INPUT):
        storage.overwrite_table(spark, df, path, keep_columns=True)


def flight_usage_join(flights: DataFrame, usage: DataFrame) -> DataFrame:
    """The usage join alone, before routes and de-duplication: one row per pair."""
    columns = flight_columns(flights)
    f = flights.select(*columns)
    u = usage.select(*USAGE_KEYS, *USAGE_GOLD_COLUMNS)
    return left_join_split(f, u, USAGE_KEYS, USAGE_GOLD_COLUMNS).select(*columns, *USAGE_GOLD_COLUMNS)


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that only one of two gold tables holds: ``change`` (``added`` or ``removed``), then the gold columns.

    NULL equals NULL.  Both tables hold distinct rows, so one aggregation over both finds the rows without a partner.  A
    column that only one table has is NULL in the other.

    Rows are shuffled by flight: those of one flight lie together in storage and differ in few columns, so they compress
    to a third of what the same rows take when they are spread by all columns.
    """
    both = (before.withColumn("_side", F.lit(1))
            .unionByName(after.withColumn("_side", F.lit(2)), allowMissingColumns=True).repartition("flight_id"))
    columns = [c for c in both.columns if c != "_side"]
    single = both.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"), F.max("_side").alias("_side")).where("_n = 1")
    return single.select(F.when(F.col("_side") == 1, "removed").otherwise("added").alias("change"), *columns)
