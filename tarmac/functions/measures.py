"""Usage, turnaround and delay measures with their quality flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.temporal import minutes_between

# Plausible ranges, in minutes, used by the quality flags.
USAGE_NORMAL_MIN = 5
USAGE_NORMAL_MAX = 500
TURNAROUND_NORMAL_MIN = 10
TURNAROUND_NORMAL_MAX = 600


def operation_flag(airline_col: str = "airline_id", usage_col: str = "usage_in_mins",
                   lo: float = USAGE_NORMAL_MIN, hi: float = USAGE_NORMAL_MAX) -> Column:
    """First match wins: NULL airline is ``discarded``; lo <= usage <= hi is ``normal``;
    anything else, NULL usage included, is ``abnormal``."""
    usage = F.col(usage_col)
    return (F.when(F.col(airline_col).isNull(), F.lit("discarded"))
            .when((usage >= lo) & (usage <= hi), F.lit("normal"))
            .otherwise(F.lit("abnormal")))


def turnaround_flag(turnaround_col: str = "turnaround_time", lo: float = TURNAROUND_NORMAL_MIN,
                    hi: float = TURNAROUND_NORMAL_MAX) -> Column:
    """``investigate`` below ``lo`` or above ``hi``; otherwise, NULL included, ``normal``."""
    t = F.col(turnaround_col)
    return F.when((t > hi) | (t < lo), F.lit("investigate")).otherwise(F.lit("normal"))


def clamp_negative(c: Column) -> Column:
    """Negative values become 0.0; NULL stays NULL (unlike ``greatest``)."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def flight_delays(df: DataFrame) -> DataFrame:
    """Add the earliness measures ``delay_in_arrival`` and ``delay_in_departure``.

    They count minutes *early*: estimated minus actual, floored at 0, so a late
    flight scores 0.  This is the established definition of the silver layer;
    :func:`late_delays` gives the opposite direction.
    """
    return df.withColumns({
        "delay_in_arrival": clamp_negative(minutes_between("touch_down_time", "estimated_time_of_arrival")),
        "delay_in_departure": clamp_negative(minutes_between("take_off_time", "estimated_time_of_departure")),
    })


def late_delays(df: DataFrame) -> DataFrame:
    """Add ``arrival_delay`` and ``departure_delay``: minutes late, floored at 0."""
    return df.withColumns({
        "arrival_delay": clamp_negative(minutes_between("estimated_time_of_arrival", "touch_down_time")),
        "departure_delay": clamp_negative(minutes_between("estimated_time_of_departure", "take_off_time")),
    })
