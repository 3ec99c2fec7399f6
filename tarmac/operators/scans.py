"""Running aggregates that do not put a whole key into one task.

A window ``PARTITION BY key ORDER BY t`` sorts every row of a key in one task,
so a key holding a third of the data serialises a third of the work.
:func:`running_aggregate` splits each key by a chunk of its ordering column
(for example the day of a start time): the running value is computed inside
each (key, chunk), the chunk totals are carried forward with a window over the
small per-chunk summary, and both are combined with an equi-join on
(key, chunk).  The chunk column must not decrease along the ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def running_aggregate(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str], value: str,
                      func: str, inclusive: bool, out: str) -> DataFrame:
    """Add ``out``: the running ``max`` or ``sum`` of ``value`` per key in ``order``.

    With ``inclusive`` the current row counts; otherwise only earlier rows do
    (NULL for a key's first row with ``max``, 0 with ``sum``).
    """
    keys = list(keys)
    agg = {"max": F.max, "sum": F.sum}[func]
    frame_end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = df.withColumn("__local", agg(F.col(value)).over(local_w))
    totals = df.groupBy(*keys, chunk).agg(agg(F.col(value)).alias("__total"))
    carry_w = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.withColumn("__carry", agg(F.col("__total")).over(carry_w)).drop("__total")
    joined = local.join(carry, [*keys, chunk], "inner")
    if func == "max":
        combined: Column = F.greatest(F.col("__local"), F.col("__carry"))
    else:
        combined = F.coalesce(F.col("__local"), F.lit(0)) + F.coalesce(F.col("__carry"), F.lit(0))
    return joined.withColumn(out, combined).drop("__local", "__carry")
