import datetime as dt

from pyspark.sql import functions as F

from tarmac.plans import gold, silver
from tests.test_functions import FLIGHT_ROWS, FLIGHT_SCHEMA, GPU_ROWS, PCA_ROWS, ROUTE_ROWS, ROUTE_SCHEMA, USAGE_SCHEMA

RUN = dt.date(2026, 6, 1)


def boundary_inputs(spark):
    flights = silver.silver_flights(spark.createDataFrame(FLIGHT_ROWS, FLIGHT_SCHEMA), RUN)
    usage = silver.silver_usage(spark.createDataFrame(GPU_ROWS, USAGE_SCHEMA),
                                spark.createDataFrame(PCA_ROWS, USAGE_SCHEMA), RUN)
    routes = silver.silver_routes(spark.createDataFrame(ROUTE_ROWS, ROUTE_SCHEMA), RUN)
    return flights, usage, routes


def naive_gold(flights, usage, routes, during_block=False):
    """The plain plan: two left joins on all rows, then de-duplication of the wide rows."""
    f, u, r = flights.alias("f"), usage.alias("u"), routes.alias("r")
    cond = (F.col("f.airline_id") == F.col("u.airline_id")) & (F.col("f.gate_id") == F.col("u.gate_id"))
    if during_block:
        cond = cond & F.col("u.event_start_time").between(F.col("f.on_block_time"), F.col("f.off_block_time"))
    fu = f.join(u, cond, "left").select("f.*", *[F.col(f"u.{c}") for c in gold.USAGE_GOLD_COLUMNS]).alias("fu")
    cond2 = (F.col("fu.airline_id") == F.col("r.airline_id")) & (F.col("fu.take_off_time") == F.col("r.take_off_time"))
    return fu.join(r, cond2, "left").select("fu.*", *[F.col(f"r.{c}") for c in gold.ROUTE_GOLD_COLUMNS]).distinct()


def test_boundary_gold_rows(spark):
    flights, usage, routes = boundary_inputs(spark)
    assert gold.flight_usage_join(flights, usage).count() == 7
    g = gold.gold_analysis(flights, usage, routes)
    assert g.columns == gold.GOLD_COLUMNS
    got = sorted((r.flight_id, r.device_id or "", r.destination or "") for r in g.collect())
    assert got == [(1, "d1", "D1"), (1, "d2", "D1"), (2, "d5", "D2"), (2, "d5", "D3"),
                   (3, "", ""), (4, "", ""), (5, "", "")]


def test_further_flight_columns_reach_gold(spark):
    flights, usage, routes = boundary_inputs(spark)
    wide = flights.withColumn("tail_sign", F.lit("D-TEST"))  # made up for the test
    g = gold.gold_analysis(wide, usage, routes)
    assert set(g.columns) == {*gold.GOLD_COLUMNS, "tail_sign"}
    assert g.where("tail_sign = 'D-TEST'").count() == gold.gold_analysis(flights, usage, routes).count()
    assert gold.gold_analysis(flights.drop("flight_id"), usage, routes).count() > 0
