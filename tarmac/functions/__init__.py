"""Column expressions shared by every layer."""

from tarmac.functions.temporal import (
    epoch_seconds,
    minutes_between,
    month_label,
    day_label,
    ntz_from_epoch_seconds,
    shift_timezone,
    shift_all_timestamps,
    to_wallclock,
)
from tarmac.functions.measures import (
    clamp_negative,
    flight_delays,
    late_delays,
    operation_flag,
    turnaround_flag,
)

__all__ = [
    "epoch_seconds", "minutes_between", "month_label", "day_label", "ntz_from_epoch_seconds",
    "shift_timezone", "shift_all_timestamps", "to_wallclock", "clamp_negative", "flight_delays",
    "late_delays", "operation_flag", "turnaround_flag",
]
