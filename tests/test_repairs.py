"""Repairs of stored tables: route entries that just miss their flight, and monthly loads lost or cut short."""

import datetime as dt

import pytest

from tarmac.plans import bronze, silver

ROUTES = "airline_id string, take_off_time timestamp_ntz, source string, destination string"


def at(seconds):
    return dt.datetime(2026, 5, 3, 12) + dt.timedelta(seconds=seconds)


def test_only_certain_route_entries_are_repaired(spark):
    flights = spark.createDataFrame(
        [("A", at(30)), ("A", at(30)), ("B", at(0)), ("B", at(50)), ("C", at(0)), ("D", at(0)), ("E", at(60)), ("F", at(60.000001)),
         (None, at(0)), ("G", None), ("H", at(0)), ("H", at(20))], "airline_id string, take_off_time timestamp_ntz")
    routes = spark.createDataFrame(
        [("A", at(0), "one", "x"), ("A", at(0), "two", "x"), ("A", at(0), "two", "x"),  # all rows of the entry move
         ("B", at(20), "s", "x"),                                                     # two flights could be meant
         ("C", at(-10), "s", "x"), ("C", at(10), "s", "x"),                           # two entries for one flight
         ("D", at(0), "s", "x"), ("D", at(5), "s", "x"),                              # the flight has its route
         ("E", at(0), "s", None), ("F", at(0), "s", "x"),                             # on the bound and just beyond it
         ("G", at(0), "s", "x"), (None, at(30), "s", "x"), ("H", at(0), "s", "x"), ("H", at(21), "s", "x")], ROUTES)
    repaired = silver.repair_routes(flights, routes)
    assert repaired.columns == [*routes.columns, silver.ENTERED]
    moved = [(r.airline_id, r.source, r.take_off_time) for r in repaired.collect() if r.take_off_time != r.entered_take_off_time]
    assert sorted(moved) == [("A", "one", at(30)), ("A", "two", at(30)), ("A", "two", at(30)), ("E", "s", at(60)), ("H", "s", at(20))]
    assert sorted(map(str, repaired.select(*routes.columns[2:], silver.ENTERED).collect())) == sorted(
        map(str, routes.select("source", "destination", routes.take_off_time.alias(silver.ENTERED)).collect()))
    again = silver.repair_routes(flights, repaired)
    assert sorted(map(str, again.collect())) == sorted(map(str, repaired.collect()))


def test_swapped_nulls_count_as_damage(spark, workdir):
    day, schema = dt.date(2026, 5, 2), "device_id string, note string"
    bronze.daily_snapshot(spark, spark.createDataFrame([("a", None)], schema), f"{workdir}/snapshots", day)
    bronze.monthly_accumulate(spark, spark.createDataFrame([(None, "a")], schema), f"{workdir}/monthly", day)
    assert bronze.restore_months(spark, f"{workdir}/snapshots", f"{workdir}/monthly") == [day]
