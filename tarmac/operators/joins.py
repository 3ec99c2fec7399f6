"""Join operators that stay balanced when a key is hot.

``left_join_split`` writes a left outer join as an inner join, for which the
right side gets one row of NULLs for each key that only the left side has.
Adaptive execution can split a skewed partition on *both* sides of an inner
join (it can only split the preserved side of an outer join), and the left
rows are read and sorted once.

``interval_point_join`` finds, per equality key, the points that fall inside
intervals without pairing every interval with every point of the key.  Each
interval is cut into the canonical blocks of a dyadic (segment-tree) cover of
the fixed-width time leaves it touches; each point looks up the one block per
level that contains its leaf.  An interval spanning L leaves yields at most
2*log2(L) blocks, so long intervals stay cheap, and the equi-join on
(key, level, block) spreads a hot key over its time range.

``band_join`` pairs rows whose times differ by at most a bound, by bucketing
one side by the bound and probing the neighbouring buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.temporal import epoch_seconds

DEFAULT_LEAF_SECONDS = 3600


def left_join_split(left: DataFrame, right: DataFrame, keys: Sequence[str],
                    right_cols: Sequence[str], part: str | None = None) -> DataFrame:
    """``left LEFT JOIN right USING keys`` keeping left's columns then ``right_cols``.

    NULL keys never match; unmatched left rows get NULL right columns.  The
    result equals the plain left outer join row for row.

    ``part`` may name a further key that is never NULL; a sort-merge join then
    leaves the rows of each task in its order.
    """
    keys = [part, *keys] if part else list(keys)
    r = right.select(*keys, *right_cols)
    for k in keys:
        r = r.where(F.col(k).isNotNull())
    right_types = dict(r.dtypes)
    alone = left.select(*keys).distinct().join(r.select(*keys).distinct(), on=keys, how="left_anti").select(
        *keys, *[F.lit(None).cast(right_types[c]).alias(c) for c in right_cols])
    partners = r.unionByName(alone).withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [F.col(k) == F.col(f"_right_{k}") if k == part else F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(partners, same, "inner").select(*left.columns, *right_cols)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Exact signed microseconds from ``start`` to ``end`` (wall-clock, no zone)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e)


def _leaf(ts: Column, leaf_seconds: int) -> Column:
    return F.floor(epoch_seconds(ts) / F.lit(leaf_seconds)).cast("long")


def _cover_blocks(a: Column, b: Column) -> Column:
    """Dyadic blocks exactly covering the leaf range [a, b] as array<struct<lvl, blk>>.

    At level k the half-open range is [ceil(a / 2^k), floor((b + 1) / 2^k)); an odd
    left end and an odd right end each contribute one block.
    """
    n_levels = F.floor(F.log2((b - a + 1).cast("double"))).cast("int") + 1
    levels = F.sequence(F.lit(0), n_levels)

    def blocks(k):
        # Division by a power of two is exact in double precision for leaf numbers below 2**53.
        scale = F.pow(F.lit(2.0), k)
        lo = F.ceil(a / scale).cast("long")
        hi = F.floor((b + 1) / scale).cast("long")
        left_blk = F.when((lo < hi) & ((lo % 2) != 0), F.struct(k.alias("lvl"), lo.alias("blk")))
        right_blk = F.when((lo < hi) & ((hi % 2) != 0), F.struct(k.alias("lvl"), (hi - 1).alias("blk")))
        return F.array(left_blk, right_blk)

    return F.filter(F.flatten(F.transform(levels, blocks)), lambda s: s.isNotNull())


def _probe_blocks(c: Column, max_level: int) -> Column:
    levels = F.sequence(F.lit(0), F.lit(max_level))
    return F.transform(levels, lambda k: F.struct(
        k.alias("lvl"), F.floor(c / F.pow(F.lit(2.0), k)).cast("long").alias("blk")))


def cover_depth(intervals: DataFrame, start: str, end: str, leaf_seconds: int = DEFAULT_LEAF_SECONDS) -> int:
    """Number of block levels a point must probe: one more than the deepest level any
    valid interval of ``intervals`` uses (a one-row aggregate)."""
    valid = intervals.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start)))
    span = _leaf(F.col(end), leaf_seconds) - _leaf(F.col(start), leaf_seconds) + 1
    deepest = valid.select(F.max(F.floor(F.log2(span.cast("double"))))).first()[0]
    return int(deepest or 0) + 1


def interval_point_join(intervals: DataFrame, points: DataFrame, keys: Sequence[str],
                        start: str, end: str, point: str,
                        leaf_seconds: int = DEFAULT_LEAF_SECONDS, max_level: int | None = None) -> DataFrame:
    """Pairs of (interval row, point row) with equal keys and start <= point <= end.

    Both inputs keep all their columns; column names other than the keys must
    not clash.  Intervals with a NULL bound or end < start match nothing, as do
    NULL keys and NULL points.  The time leaves only route candidates; the
    exact inclusive test is applied after the equi-join.  ``max_level`` may
    be given from :func:`cover_depth` over any superset of the intervals
    (for example the table before de-duplication) to save that pass.
    """
    keys = list(keys)
    iv = intervals.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start)))
    for k in keys:
        iv = iv.where(F.col(k).isNotNull())
    iv = iv.withColumn("_blocks", _cover_blocks(_leaf(F.col(start), leaf_seconds), _leaf(F.col(end), leaf_seconds)))
    if max_level is None:
        max_level = cover_depth(intervals, start, end, leaf_seconds)
    iv = iv.select("*", F.explode("_blocks").alias("_b")).select(
        *[c for c in iv.columns if c != "_blocks"], F.col("_b.lvl").alias("_lvl"), F.col("_b.blk").alias("_blk"))
    pt = points.where(F.col(point).isNotNull())
    for k in keys:
        pt = pt.where(F.col(k).isNotNull())
    pt = pt.select("*", F.explode(_probe_blocks(_leaf(F.col(point), leaf_seconds), max_level)).alias("_b")).select(
        *points.columns, F.col("_b.lvl").alias("_lvl"), F.col("_b.blk").alias("_blk"))
    joined = iv.join(pt, on=[*keys, "_lvl", "_blk"], how="inner")
    joined = joined.where((F.col(point) >= F.col(start)) & (F.col(point) <= F.col(end)))
    out_cols = list(dict.fromkeys([*keys, *[c for c in intervals.columns if c not in keys],
                                   *[c for c in points.columns if c not in keys]]))
    return joined.select(*out_cols)


def band_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str,
              max_seconds: int) -> DataFrame:
    """Pairs with equal keys whose times differ by at most ``max_seconds`` (inclusive).

    The right side is bucketed by ``max_seconds``; each left row probes its own
    bucket and the two neighbours, so only near candidates are paired.
    """
    keys = list(keys)
    width = max(int(max_seconds), 1)
    r = right.withColumn("_bkt", F.floor(epoch_seconds(right_ts) / F.lit(width)).cast("long"))
    lb = F.floor(epoch_seconds(left_ts) / F.lit(width)).cast("long")
    lt = left.select("*", F.explode(F.array(lb - 1, lb, lb + 1)).alias("_bkt"))
    joined = lt.join(r, on=[*keys, "_bkt"], how="inner")
    diff = micros_between(left_ts, right_ts)
    joined = joined.where(F.abs(diff) <= F.lit(max_seconds * 1_000_000))
    return joined.drop("_bkt")
