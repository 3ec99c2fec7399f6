"""Time-zone shift, minute arithmetic and period labels.

Source systems deliver wall-clock times at a fixed UTC+1 (no summer time).
The silver layer shows them as Indian wall-clock time.  All expressions work
on ``timestamp_ntz`` values and never consult the session time zone:
``convert_timezone`` is given explicit zones, ``unix_timestamp`` of a
``timestamp_ntz`` reads the stored wall-clock value as UTC, and dates are
taken from the wall-clock value directly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Zones of the source systems and of the reporting layer.
SOURCE_ZONE = "+01:00"
TARGET_ZONE = "Asia/Kolkata"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_wallclock(c: str | Column, strict: bool = True) -> Column:
    """Read a column as a ``timestamp_ntz`` wall-clock value.

    Text is parsed as a time such as ``2026-05-01 10:00:00.123456``.  With
    ``strict`` a non-NULL text that is not a valid time fails the job (whatever
    the session's ANSI setting); without it such values become NULL.
    """
    col = _col(c)
    parsed = col.try_cast(T.TimestampNTZType())
    if not strict:
        return parsed
    return F.when(col.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("not a valid time: "), col.cast("string")))
                  ).otherwise(parsed)


def shift_timezone(df: DataFrame, cols: Iterable[str], src: str = SOURCE_ZONE,
                   dst: str = TARGET_ZONE, strict: bool = True) -> DataFrame:
    """Re-express wall-clock columns given in zone ``src`` as wall-clock time in ``dst``.

    With the defaults a modern time moves by +270 minutes; historical dates
    follow the IANA rules of ``dst`` (1900 in Asia/Kolkata was UTC+5:21:10).
    Pass ``src='Europe/Berlin'`` to read the inputs as Central European time
    with summer time.  Text columns are parsed first (see :func:`to_wallclock`).
    """
    cols = list(cols)
    if not cols:
        return df
    types = dict(df.dtypes)
    exprs = {}
    for name in cols:
        value = F.col(name) if types[name] == "timestamp_ntz" else to_wallclock(name, strict)
        exprs[name] = F.convert_timezone(F.lit(src), F.lit(dst), value)
    return df.withColumns(exprs)


def shift_all_timestamps(df: DataFrame, src: str = SOURCE_ZONE, dst: str = TARGET_ZONE,
                         also: Iterable[str] = ()) -> DataFrame:
    """Shift every top-level timestamp column, with or without a zone, exactly once.

    ``also`` names further columns (for example a time delivered as text) that
    must be shifted as well.  Zoned timestamps are first read as wall-clock
    time in the session zone, which is how they were written.
    """
    names = [f.name for f in df.schema.fields
             if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))]
    for extra in also:
        if extra not in names:
            names.append(extra)
    zoned = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)]
    if zoned:
        df = df.withColumns({n: F.col(n).cast(T.TimestampNTZType()) for n in zoned})
    return shift_timezone(df, names, src, dst)


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds of a wall-clock time, cut down to the second."""
    return F.unix_timestamp(_col(c))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Signed, unrounded minutes from ``start`` to ``end``.

    Each end is first cut down to whole seconds, so 10:00:00.9 to 10:05:00.1 is
    exactly 5 minutes.  NULL when either side is NULL.
    """
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(60.0)


def ntz_from_epoch_seconds(seconds: str | Column) -> Column:
    """The wall-clock ``timestamp_ntz`` that is ``seconds`` after 1970-01-01 00:00."""
    return F.timestamp_add("SECOND", _col(seconds), F.expr(_EPOCH_NTZ))


def day_label(d: str | Column) -> Column:
    """Snapshot label of a date: ``yyyyMMdd``."""
    return F.date_format(_col(d), "yyyyMMdd")


def month_label(d: str | Column) -> Column:
    """Monthly bucket label of a run date: the day before, as ``<month name><year>``.

    2026-06-01 gives ``may2026`` and 2027-01-01 gives ``december2026``.  Spark
    formats month names in English whatever the JVM locale.
    """
    prev = F.date_sub(_col(d), 1)
    return F.concat(F.lower(F.date_format(prev, "MMMM")), F.date_format(prev, "yyyy"))
