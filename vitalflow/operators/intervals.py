"""Keyed point-in-interval joins that stay balanced when one key is hot.

A plain ``join(on=key, condition=start <= t <= end)`` sends every point and
every interval of a key to one task and compares all pairs there.  Here each
interval is cut into the fixed time buckets it overlaps and each point falls in
exactly one bucket, so the join key is ``(key, bucket)``: a hot key's rows
spread over as many tasks as it has active buckets, and the exact range test
still decides every match.  With the default 15-minute buckets a hot device's
readings split into about a hundred keys a day, while a session of a few
hours explodes into a dozen rows on the small side.  Bucketing is monotonic in
time, so a point inside an interval always shares one of its buckets, and
since a point has a single bucket no pair is produced twice.

The buckets form a grid of several levels, each ``LEVEL_FACTOR`` times wider than the
one before.  An interval's own length chooses its level, the finest on which it covers
at most about ``max_buckets`` buckets, so even one that ends in the far future (an end
time delivered in milliseconds, say) takes few rows.  Points are looked up on the
levels that occur, usually the finest alone.
Intervals with a NULL end, or ending before they start, can contain no point
and are dropped up front.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.sources.staging import stage

DEFAULT_BUCKET_SECONDS = 900
DEFAULT_MAX_BUCKETS = 192
LEVEL_FACTOR = 192
# Buckets of 15 minutes, 2 days, a year, 201 years and 38,700 years: the last covers all timestamps with 16 buckets.
LEVELS = 5


def bucket_micros(bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> list[int]:
    """Width of a bucket on each level, in microseconds."""
    return [bucket_seconds * 1_000_000 * LEVEL_FACTOR ** level for level in range(LEVELS)]


def _bucket(ts: Column, width: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(float(width)))


def _covered_buckets(intervals: DataFrame, start: str, end: str, bucket_seconds: int, max_buckets: int) -> DataFrame:
    """Each interval that can hold a point, once per bucket it covers (``_level``, ``_bucket``)."""
    s, e = F.col(start), F.col(end)
    widths = bucket_micros(bucket_seconds)
    covered = F.struct(F.lit(LEVELS - 1).alias("_level"), _bucket(s, widths[-1]).alias("first"), _bucket(e, widths[-1]).alias("last"))
    for level in reversed(range(LEVELS - 1)):
        first, last = _bucket(s, widths[level]), _bucket(e, widths[level])
        covered = F.when(last - first < max_buckets, F.struct(F.lit(level).alias("_level"), first.alias("first"), last.alias("last"))) \
            .otherwise(covered)
    usable = intervals.filter(s.isNotNull() & e.isNotNull() & (s <= e)).withColumn("_covered", covered)
    return usable.select(*intervals.columns, "_covered._level", F.explode(F.sequence("_covered.first", "_covered.last")).alias("_bucket"))


def _levels(covered: DataFrame) -> list[int]:
    """The levels that occur (at most ``LEVELS`` numbers)."""
    return sorted(covered.agg(F.collect_set("_level")).first()[0])


def _matches(keys: list[tuple[str, str]], point_time: str, start: str, end: str) -> Column:
    """Equal keys and a time between both ends, for a point ``_p`` and an interval ``_i``."""
    same = [F.col(f"_p.{pk}") == F.col(f"_i.{ik}") for pk, ik in keys]
    return reduce(lambda a, b: a & b, same) & F.col(f"_p.{point_time}").between(F.col(f"_i.{start}"), F.col(f"_i.{end}"))


def _pairs(keys) -> list[tuple[str, str]]:
    return [(k, k) if isinstance(k, str) else tuple(k) for k in keys]


def interval_join(points: DataFrame, intervals: DataFrame, keys, point_time: str,
                  start: str, end: str, *, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                  max_buckets: int = DEFAULT_MAX_BUCKETS) -> DataFrame:
    """Inner join: every (point, interval) pair with equal keys and ``start <= time <= end``.

    ``keys`` lists join keys as names or ``(point_col, interval_col)`` pairs.
    Column names of the two sides must not clash (rename first); all columns of
    both sides are returned.  Both interval ends are included.
    """
    covered = stage(_covered_buckets(intervals, start, end, bucket_seconds, max_buckets))
    t = F.col(point_time)
    widths = bucket_micros(bucket_seconds)
    places = [F.struct(F.lit(level).alias("_level"), _bucket(t, widths[level]).alias("_bucket")) for level in _levels(covered) or [0]]
    p = points.filter(t.isNotNull())
    p = p.select(*points.columns, places[0].alias("_at")) if len(places) == 1 else p.withColumn("_at", F.explode(F.array(*places)))
    cond = _matches(_pairs(keys), point_time, start, end) & (F.col("_p._at._level") == F.col("_i._level")) & (
        F.col("_p._at._bucket") == F.col("_i._bucket"))
    return p.alias("_p").join(covered.alias("_i"), cond).select(
        *[F.col(f"_p.{c}") for c in points.columns], *[F.col(f"_i.{c}") for c in intervals.columns])


def points_outside_intervals(points: DataFrame, intervals: DataFrame, keys, point_time: str,
                             start: str, end: str, *, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                             max_buckets: int = DEFAULT_MAX_BUCKETS) -> DataFrame:
    """Points (repeats kept) that lie in no interval with equal keys; NULL times and keys included."""
    covered = stage(_covered_buckets(intervals, start, end, bucket_seconds, max_buckets))
    cond = _matches(_pairs(keys), point_time, start, end) & (F.col("_p._bucket") == F.col("_i._bucket"))
    left = points
    for level in _levels(covered):
        at = left.withColumn("_bucket", _bucket(F.col(point_time), bucket_micros(bucket_seconds)[level]))
        left = at.alias("_p").join(covered.filter(F.col("_level") == level).alias("_i"), cond, "left_anti").select(*points.columns)
    return left


def intervals_without_points(intervals: DataFrame, points: DataFrame, keys, point_time: str,
                             start: str, end: str, *, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                             max_buckets: int = DEFAULT_MAX_BUCKETS) -> DataFrame:
    """Interval rows (repeats kept) that contain no point with equal keys.

    Identical interval rows are first collapsed with their multiplicity, the
    distinct rows that hold a point are found with the bucketed join, and the
    remaining rows are expanded back to their original count.  Intervals with
    NULL ends or keys hold no point and are returned.
    """
    keys = _pairs(keys)
    cols = intervals.columns
    distinct = intervals.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    slim_points = points.select(
        *[F.col(pk).alias(f"_pk{i}") for i, (pk, _) in enumerate(keys)], F.col(point_time).alias("_pt")
    )
    slim_keys = [(f"_pk{i}", ik) for i, (_, ik) in enumerate(keys)]
    hit = interval_join(
        slim_points, distinct, slim_keys, "_pt", start, end,
        bucket_seconds=bucket_seconds, max_buckets=max_buckets,
    ).select(*cols).distinct()
    a, b = distinct.alias("_a"), hit.alias("_b")
    cond = reduce(lambda x, y: x & y, [F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}")) for c in cols])
    idle = a.join(b, cond, "left_anti")
    return idle.withColumn("_r", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int")))).select(*cols)
