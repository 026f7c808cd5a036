"""The bucketed interval joins against a brute-force pairing of small made-up rows."""

import datetime as dt
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vitalflow.operators import intervals
from vitalflow.operators.intervals import interval_join, intervals_without_points, points_outside_intervals
from vitalflow.operators.sessions import readings_with_owner

BASE = dt.datetime(2025, 12, 1)


def make_rows(seed):
    rnd = random.Random(seed)
    points, spans = [], []
    for _ in range(300):
        key = rnd.choice([1, 1, 1, 2, 3, None])
        t = None if rnd.random() < 0.05 else BASE + dt.timedelta(seconds=rnd.randrange(0, 10 * 86400))
        points.append((key, t, rnd.random()))
    for i in range(60):
        key = rnd.choice([1, 2, 3, 4, None])
        s = BASE + dt.timedelta(seconds=rnd.randrange(0, 10 * 86400))
        length = rnd.choice([0, 30, 3599, 3600, 7200, 86400, 5 * 86400, -600])
        e = s + dt.timedelta(seconds=length)
        if rnd.random() < 0.05:
            e = None
        spans.append((key, s, e, i))
    spans.append(spans[0])  # an exact repeat
    points.append(points[0])
    return points, spans


def frames(spark, seed):
    p, i = make_rows(seed)
    pdf = spark.createDataFrame(p, "pk int, t timestamp, v double")
    idf = spark.createDataFrame(i, "ik int, s timestamp, e timestamp, iid int")
    return p, i, pdf, idf


def inside(pt, iv):
    return pt[0] is not None and pt[0] == iv[0] and pt[1] is not None and iv[1] is not None \
        and iv[2] is not None and iv[1] <= pt[1] <= iv[2]


def test_interval_join_matches_brute_force(spark):
    for seed, (bucket, max_b) in enumerate([(3600, 48), (3600, 2), (600, 1), (86400, 48)]):
        p, i, pdf, idf = frames(spark, seed)
        out = interval_join(pdf, idf, [("pk", "ik")], "t", "s", "e", bucket_seconds=bucket, max_buckets=max_b)
        got = Counter(tuple(r) for r in out.collect())
        want = Counter(pt + iv for pt in p for iv in i if inside(pt, iv))
        assert got == want


def test_points_outside_intervals_matches_brute_force(spark):
    for seed, max_b in ((11, 500), (12, 2)):
        p, i, pdf, idf = frames(spark, seed)
        out = points_outside_intervals(pdf, idf, [("pk", "ik")], "t", "s", "e", max_buckets=max_b)
        got = Counter(tuple(r) for r in out.collect())
        want = Counter(pt for pt in p if not any(inside(pt, iv) for iv in i))
        assert got == want


def test_intervals_without_points_keeps_repeats(spark):
    for seed, max_b in ((21, 500), (22, 2)):
        p, i, pdf, idf = frames(spark, seed)
        out = intervals_without_points(idf, pdf, [("pk", "ik")], "t", "s", "e", max_buckets=max_b)
        got = Counter(tuple(r) for r in out.collect())
        want = Counter(iv for iv in i if not any(inside(pt, iv) for pt in p))
        assert got == want


def test_far_end_times_take_few_rows(spark):
    # Made-up visits whose end was delivered in milliseconds, or lies at the edge of what a timestamp holds.
    ends = [1_764_547_200_000, 9_223_372_036_854, 1_764_547_200 + 86_400 * 400, 1_764_547_260]
    visits = spark.createDataFrame([(1, 1_764_547_200, e) for e in ends] + [(1, -9_223_372_036_854, ends[1])], "k int, a long, b long")
    visits = visits.select("k", F.timestamp_seconds("a").alias("s"), F.timestamp_seconds("b").alias("e"), "b", "a")
    covered = intervals._covered_buckets(visits, "s", "e", 900, 192)
    assert covered.groupBy("a", "b").count().agg(F.max("count")).first()[0] <= 200
    points = spark.range(0, 500).select(F.lit(1).alias("pk"), F.timestamp_seconds(1_764_547_100 + 100_000 * F.col("id")).alias("t"))
    got = interval_join(points, visits, [("pk", "k")], "t", "s", "e").groupBy("a", "b").count().collect()
    assert sorted(r["count"] for r in got) == [345, 499, 499, 500]
    assert points_outside_intervals(points, visits.where("a > 0"), [("pk", "k")], "t", "s", "e").count() == 1


def test_a_hot_device_reaches_many_tasks(spark):
    readings = spark.range(20_000).select(F.lit(7).cast("long").alias("device_id"), F.timestamp_seconds("id").alias("time"),
                                          F.lit(80.0).alias("heartrate"))
    users = spark.createDataFrame([(1, 7), (2, 8)], "user_id long, device_id long")
    joined = readings_with_owner(readings, users.hint("shuffle_merge"))
    keys = re.findall(r"SortMergeJoin \[([^\]]*)\]", joined._jdf.queryExecution().executedPlan().toString())
    assert keys and all("_share" in key for key in keys)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # these few rows would be put together again
    try:
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 20_000 and max(sizes) < 10_000
