"""Turnaround forecasts for flights as they come on block, learned from flights that have departed.

What is known on block is how much scheduled ground time is left and how late the flight came.  Both are cut into
classes of fixed width, and the model is the median by which the turnarounds of a class overran the scheduled time left.
A class with few flights gives way to that of its scheduled time alone, and a flight without a usable schedule to the
median turnaround.  So the model has at most some thousand rows, whatever it learned from.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.temporal import minutes_between

KNOWN_ON_BLOCK = ["flight_id", "airline_id", "gate_id", "estimated_time_of_arrival", "estimated_time_of_departure",
                  "touch_down_time", "on_block_time"]
LONGEST_MINUTES = 1440  # longer, or no longer than nothing: a wrong time, not a turnaround
LEFT_WIDTH, LATE_WIDTH = 30, 10
FEWEST_FLIGHTS = 30


@dataclass
class Model:
    """``overruns``: left_class, late_class (NULL: any), overrun; ``usual``: the median turnaround."""
    overruns: DataFrame
    usual: float


def _moment(at: dt.datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ'{at:%Y-%m-%d %H:%M:%S.%f}'")


def _classes(flights: DataFrame) -> DataFrame:
    """Add ``left``, the scheduled minutes left on block (NULL if missing or absurd), and both classes."""
    left = minutes_between("on_block_time", "estimated_time_of_departure")
    late = minutes_between("estimated_time_of_arrival", "on_block_time")
    flights = flights.withColumn("left", F.when(F.abs(left) <= LONGEST_MINUTES, left))
    # Far too early and far too late are one class each.
    late = F.when(late.isNotNull(), F.greatest(F.lit(-60.0), F.least(F.lit(180.0), late)))
    return flights.withColumns({"left_class": F.floor(F.col("left") / LEFT_WIDTH), "late_class": F.floor(late / LATE_WIDTH)})


def learn(flights: DataFrame, as_of: dt.datetime) -> Model:
    """Learn from all flights that took off before ``as_of`` and whose turnaround is plausible."""
    turnaround = minutes_between("on_block_time", "take_off_time")
    departed = flights.where(F.col("take_off_time") < _moment(as_of)).withColumn("turnaround", turnaround)
    departed = departed.where((F.col("turnaround") > 0) & (F.col("turnaround") <= LONGEST_MINUTES))
    usual = departed.agg(F.median("turnaround")).first()[0]
    known = _classes(departed).where(F.col("left").isNotNull()).withColumn("overrun", F.col("turnaround") - F.col("left"))
    # Turnarounds are whole seconds of a day at most, which bounds what a median has to hold.
    by_both = known.where(F.col("late_class").isNotNull()).groupBy("left_class", "late_class")
    by_left = known.groupBy("left_class")
    overrun = [F.median("overrun").alias("overrun"), F.count(F.lit(1)).alias("n")]
    overruns = by_both.agg(*overrun).where(F.col("n") >= FEWEST_FLIGHTS).unionByName(by_left.agg(*overrun), allowMissingColumns=True)
    return Model(overruns.drop("n"), 0.0 if usual is None else float(usual))


def forecast(flights: DataFrame, model: Model, since: dt.datetime) -> DataFrame:
    """``forecast_mins`` for every distinct flight that came on block at or after ``since``, from what was known then."""
    arrived = _classes(flights.where(F.col("on_block_time") >= _moment(since)).select(*KNOWN_ON_BLOCK).distinct())
    exact = model.overruns.where(F.col("late_class").isNotNull()).withColumnRenamed("overrun", "exact")
    rough = model.overruns.where(F.col("late_class").isNull()).select("left_class", F.col("overrun").alias("rough"))
    matched = arrived.join(F.broadcast(exact), ["left_class", "late_class"], "left").join(F.broadcast(rough), "left_class", "left")
    minutes = F.coalesce(F.col("left") + F.coalesce("exact", "rough"), F.lit(model.usual))
    return matched.select(*KNOWN_ON_BLOCK, F.greatest(minutes, F.lit(0.0)).alias("forecast_mins"))


def turnaround_forecast(flights: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Learn from what had departed by ``as_of`` and forecast all flights on block from then on."""
    return forecast(flights, learn(flights, as_of), as_of)
