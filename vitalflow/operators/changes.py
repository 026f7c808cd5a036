"""Keyed reductions: one row per key, change-log snapshots and insert-only merges.

All "latest per key" reductions are written as aggregations of a struct whose
leading fields are the ordering, not as windows: a hash/sort aggregate combines
partially on the map side, so a key holding a large share of the rows is
reduced to one row per task before the shuffle instead of being sorted in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.operators.clean import PROFILE_COLUMNS


def dedup_by_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys`` (NULL keys form a group): the row smallest by ``order``, NULLs last.

    Whole rows survive (all values from one input row).  Ties on ``order``
    fall to the remaining columns, so the result does not depend on input
    order.  Computed as a partial aggregate of a struct.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = []
    for i, c in enumerate(order):
        fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"o{i}")]
    fields += [F.col(c).alias(f"r_{c}") for c in rest]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("s"))
    out = {c: F.col(f"s.o{i}") for i, c in enumerate(order)}
    out.update({c: F.col(f"s.r_{c}") for c in rest})
    return picked.select(*keys, *[out[c].alias(c) for c in df.columns if c not in keys]).select(*df.columns)


def one_registration_per_user(users: DataFrame) -> DataFrame:
    """Keep one cleaned registration per ``user_id`` (NULL ids form one group).

    The survivor is fixed, so reruns agree: the earliest registration, then the
    lowest device id, then the smallest MAC, NULLs last in each.  All four
    values come from the same input row.
    """
    cols = ["user_id", "device_id", "mac_address", "registration_timestamp"]
    return dedup_by_key(users.select(*cols), ["user_id"], ["registration_timestamp", "device_id", "mac_address"])


def latest_events(events: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """The greatest event per non-NULL ``key`` by the ``order`` columns (NULL sorts lowest).

    Returns ``key`` plus the ``order`` and ``payload`` columns of the winner.
    """
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(c) for c in payload if c not in order]
    s = F.max(F.struct(*fields)).alias("s")
    outs = [F.col(f"s.o{i}").alias(c) for i, c in enumerate(order)]
    outs += [F.col(f"s.{c}").alias(c) for c in payload if c not in order]
    return events.filter(F.col(key).isNotNull()).groupBy(key).agg(s).select(key, *outs)


# Ordering of profile events: payload time, then log position (offset, partition) for ties.
PROFILE_ORDER = ["ts", "offset", "partition"]


def latest_profile_events(changes: DataFrame) -> DataFrame:
    """Latest profile event per user, deletes included (a tombstone state)."""
    payload = ["update_type"] + [c for c in PROFILE_COLUMNS if c != "user_id"]
    return latest_events(changes, "user_id", PROFILE_ORDER, payload)


def live_profiles(latest: DataFrame) -> DataFrame:
    """Drop users whose latest event is a delete or has no update type."""
    return latest.filter(F.col("update_type") != F.lit("delete")).select(*PROFILE_COLUMNS)


def apply_changes(changes: DataFrame) -> DataFrame:
    """Reduce a whole-row change log to current profiles: latest event wins, deletes remove.

    A later event revives a deleted user; an update replaces the whole row,
    NULLs included.
    """
    return live_profiles(latest_profile_events(changes))


def latest_with_ties(df: DataFrame, keys: list[str], time_col: str = "time") -> DataFrame:
    """Rows whose ``time_col`` equals the greatest of their group; ties and repeats all survive.

    Groups are ``keys`` with NULLs grouping together.  A NULL time never beats a
    non-NULL one; in a group of only NULL times every row survives.  The group
    maximum comes from a partial aggregate and is joined back on (keys, time),
    so the rows of a large group spread over many tasks.
    """
    mx = df.groupBy(*keys).agg(F.max(time_col).alias("_max"))
    a, b = df.alias("_a"), mx.alias("_b")
    cond = [F.col(f"_a.{k}").eqNullSafe(F.col(f"_b.{k}")) for k in keys]
    cond.append(F.col(f"_a.{time_col}").eqNullSafe(F.col("_b._max")))
    return a.join(b, cond, "left_semi").select(*[F.col(f"_a.{c}") for c in df.columns])


def insert_new_keys(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows whose ``keys`` are not in ``target``: the rows an insert-only merge appends.

    NULL keys are dropped and the batch keeps one row per key (callers reduce
    it first); appending the result to the target never updates a known key,
    and appending it again adds nothing.
    """
    return batch.dropna(subset=keys).join(target.select(*keys), keys, "left_anti").select(*batch.columns)


def profile_versions(events: DataFrame) -> DataFrame:
    """Dated profile versions from the change log: ``valid_from`` up to the user's next event, ``valid_to``.

    Of a user's events at one time the last in the log counts, so replays change
    nothing.  A delete (or an event without a type) ends a version and begins
    none.  Copies are merged before the users' events are put in order.
    """
    values = [c for c in PROFILE_COLUMNS if c not in ("user_id", "updated")]
    counting = events.filter(F.col("user_id").isNotNull() & F.col("updated").isNotNull()).groupBy("user_id", "updated").agg(
        F.max(F.struct("offset", "partition", "update_type", *values)).alias("e"))
    following = F.lead("updated").over(Window.partitionBy("user_id").orderBy("updated"))
    versions = counting.withColumn("valid_to", following).filter(F.col("e.update_type") != "delete")
    return versions.select("user_id", F.col("updated").alias("valid_from"), "valid_to", *[F.col(f"e.{c}") for c in values])
