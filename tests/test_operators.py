import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.operators.joins import band_join, interval_point_join, left_join_split
from tarmac.operators.scans import running_aggregate
from tarmac.plans import metrics, quality
from tests.helpers import canon

BASE = dt.datetime(2026, 5, 1)


def random_intervals(seed, n, keys=("a", "b", None)):
    """Made-up sessions: missing ends, ends before starts, zero length, multi-year and ordinary spans."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        start = BASE + dt.timedelta(seconds=rnd.randint(0, 3 * 86400), microseconds=rnd.choice([0, 250000]))
        kind = rnd.random()
        if kind < 0.1:
            end = None
        elif kind < 0.15:
            end = start - dt.timedelta(minutes=5)
        elif kind < 0.25:
            end = start
        elif kind < 0.3:
            end = start + dt.timedelta(days=rnd.randint(30, 4000))
        else:
            end = start + dt.timedelta(seconds=rnd.randint(1, 20 * 3600))
        rows.append((i, rnd.choice(keys), start, end))
    return rows


def test_interval_point_join_matches_brute_force(spark):
    iv = spark.createDataFrame(random_intervals(1, 300), "iid int, k string, s timestamp_ntz, e timestamp_ntz")
    rnd = random.Random(2)
    pts = [(j, rnd.choice(["a", "b", None]),
            None if rnd.random() < 0.05 else BASE + dt.timedelta(seconds=rnd.randint(-3600, 4 * 86400)))
           for j in range(300)]
    pt = spark.createDataFrame(pts, "pid int, k string, p timestamp_ntz")
    got = canon(interval_point_join(iv, pt, ["k"], "s", "e", "p").select("iid", "pid").collect())
    brute = iv.join(pt, "k").where((F.col("p") >= F.col("s")) & (F.col("p") <= F.col("e")))
    assert got == canon(brute.select("iid", "pid").collect())
    assert len(got) > 100


def test_band_join_matches_brute_force(spark):
    rnd = random.Random(3)
    left = spark.createDataFrame([(i, rnd.choice("xy"), BASE + dt.timedelta(seconds=rnd.randint(0, 3600),
                                                                           microseconds=rnd.randint(0, 999999)))
                                  for i in range(200)], "li int, k string, lt timestamp_ntz")
    right = spark.createDataFrame([(i, rnd.choice("xy"), BASE + dt.timedelta(seconds=rnd.randint(0, 3600),
                                                                            microseconds=rnd.randint(0, 999999)))
                                   for i in range(200)], "ri int, k string, rt timestamp_ntz")
    got = canon(band_join(left, right, ["k"], "lt", "rt", 60).select("li", "ri").collect())
    diff = F.timestamp_diff("MICROSECOND", F.col("lt"), F.col("rt"))
    brute = left.join(right, "k").where(F.abs(diff) <= 60_000_000)
    assert got == canon(brute.select("li", "ri").collect())


def test_left_join_split_equals_left_join(spark):
    left = spark.createDataFrame([(i, random.Random(i).choice(["a", "b", "c", None])) for i in range(50)],
                                 "i int, k string")
    right = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), ("a", 1)], "k string, v int")
    got = canon(left_join_split(left, right, ["k"], ["v"]).collect())
    assert got == canon(left.join(right, "k", "left").select("i", "k", "v").collect())


def test_running_aggregate_matches_single_window(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["d1", "d2"]), rnd.randint(0, 5000), rnd.randint(0, 100)) for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, t int, v int").distinct()
    df = df.withColumn("chunk", F.floor(F.col("t") / 700))
    got = running_aggregate(df, ["k"], "chunk", ["t", "v"], "v", "max", False, "out")
    w = Window.partitionBy("k").orderBy("t", "v").rowsBetween(Window.unboundedPreceding, -1)
    exp = df.withColumn("out", F.max("v").over(w))
    assert canon(got.select("k", "t", "v", "out").collect()) == canon(exp.select("k", "t", "v", "out").collect())
    got_s = running_aggregate(df, ["k"], "chunk", ["t", "v"], "v", "sum", True, "out")
    ws = Window.partitionBy("k").orderBy("t", "v").rowsBetween(Window.unboundedPreceding, 0)
    exp_s = df.withColumn("out", F.sum("v").over(ws))
    assert canon(got_s.select("k", "t", "v", "out").collect()) == canon(exp_s.select("k", "t", "v", "out").collect())


def usage_frame(spark, rows):
    return spark.createDataFrame(
        [(d, "A", "G", s, e, None, "GPU") for d, s, e in rows],
        "device_id string, airline_id string, gate_id string, event_start_time timestamp_ntz, "
        "event_end_time timestamp_ntz, operator_note string, type_of_event string")


def brute_islands(rows):
    out = []
    by_dev = {}
    for d, s, e in set(rows):
        if e is not None and e >= s:
            by_dev.setdefault(d, []).append((s, e))
    for d, ivs in by_dev.items():
        ivs.sort()
        cur = None
        for s, e in ivs:
            if cur and s <= cur[1]:
                cur = [cur[0], max(cur[1], e), cur[2] + 1]
            else:
                if cur:
                    out.append((d, *cur))
                cur = [s, e, 1]
        out.append((d, *cur))
    shift = dt.timedelta(minutes=270)
    return [(d, s + shift, e + shift, n) for d, s, e, n in out]


def test_islands_match_brute_force(spark):
    rows = [(d, s, e) for _, d, s, e in random_intervals(7, 300, keys=("p", "q"))]
    rows += [("p", BASE, BASE + dt.timedelta(hours=1)), ("p", BASE + dt.timedelta(hours=1),
                                                          BASE + dt.timedelta(hours=2))]
    got = metrics.device_usage_islands(usage_frame(spark, rows), chunk_seconds=3 * 3600)
    assert canon(got.collect()) == canon(brute_islands(rows))


def test_overlapping_sessions_match_brute_force(spark):
    rows = [(d, s, e) for _, d, s, e in random_intervals(9, 250, keys=("p", "q"))]
    got = canon(quality.device_overlapping_sessions(usage_frame(spark, rows)).collect())
    valid = sorted({(d, s, e) for d, s, e in rows if e is not None and e >= s})
    exp = []
    for i, (d1, s1, e1) in enumerate(valid):
        for d2, s2, e2 in valid[i + 1:]:
            if d1 == d2 and s1 < e2 and s2 < e1:
                exp.append((d1, s1, e1, s2, e2))
    assert got == canon(exp)
