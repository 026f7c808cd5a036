"""Workout sessions and the joins that attach readings, devices and gym visits to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.operators.intervals import (
    DEFAULT_BUCKET_SECONDS,
    DEFAULT_MAX_BUCKETS,
    interval_join,
    intervals_without_points,
    points_outside_intervals,
)
from vitalflow.operators.shares import join_in_shares

SESSION_KEY = ["user_id", "workout_id", "session_id"]


def distinct_events(workouts: DataFrame) -> DataFrame:
    """Workout events made distinct on (user_id, workout_id, session_id, action, time)."""
    return workouts.select("user_id", "workout_id", "time", "action", "session_id").distinct()


def pair_sessions(workouts: DataFrame) -> DataFrame:
    """Pair 'start' and 'stop' events of the same session into completed workouts.

    m starts and n stops of one session give m x n rows; the order of the two
    times is not checked; unmatched events and NULL keys give no row.
    """
    starts = workouts.filter(F.col("action") == "start").select(*SESSION_KEY, F.col("time").alias("start_time"))
    stops = workouts.filter(F.col("action") == "stop").select(*SESSION_KEY, F.col("time").alias("end_time"))
    return starts.join(stops, SESSION_KEY, "inner").select(*SESSION_KEY, "start_time", "end_time")


def unpaired_events(workouts: DataFrame) -> DataFrame:
    """Starts with no stop ('no_stop') and stops with no start ('no_start'), repeats kept."""
    cols = ["user_id", "workout_id", "time", "action", "session_id"]
    starts = workouts.filter(F.col("action") == "start")
    stops = workouts.filter(F.col("action") == "stop")
    stop_keys = stops.select(*SESSION_KEY).distinct()
    start_keys = starts.select(*SESSION_KEY).distinct()
    no_stop = starts.join(stop_keys, SESSION_KEY, "left_anti").select(*cols).withColumn("problem", F.lit("no_stop"))
    no_start = stops.join(start_keys, SESSION_KEY, "left_anti").select(*cols).withColumn("problem", F.lit("no_start"))
    return no_stop.unionByName(no_start)


def readings_with_owner(readings: DataFrame, users: DataFrame) -> DataFrame:
    """Attach the registering user to each reading; unknown devices vanish, shared ones fan out.

    One device may hold a large share of all readings, so they are joined in shares
    (see :func:`vitalflow.operators.shares.join_in_shares`).
    """
    u = users.select("user_id", F.col("device_id").alias("_dev"))
    return join_in_shares(readings.select("device_id", "time", "heartrate"), u, "device_id", "_dev").select(
        "user_id", "device_id", "time", "heartrate"
    )


def sessions_with_device(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Completed workouts with the MAC and device of their user's registration.

    One row per (workout, users row with equal user_id); workouts of unknown
    users vanish.  ``user_id`` comes from users (bigint).
    """
    u = users.select(F.col("user_id").alias("_uid"), "device_id", "mac_address")
    s = sessions.select(F.col("user_id").alias("_suid"), "workout_id", "session_id", "start_time", "end_time")
    return s.join(u, F.col("_suid").cast("long") == F.col("_uid"), "inner").select(
        F.col("_uid").alias("user_id"), "device_id", "mac_address",
        "workout_id", "session_id", "start_time", "end_time",
    )


def workout_readings(readings: DataFrame, users: DataFrame, sessions: DataFrame, *,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                     max_buckets: int = DEFAULT_MAX_BUCKETS) -> DataFrame:
    """Each reading x each owner of its device x each of that owner's sessions containing its time.

    Equivalent to joining readings to users on device and then to sessions on
    user and time range, but the sessions are first resolved to devices (a
    small join) so the large reading side is joined once, on
    (device, time bucket), which spreads a hot device over many tasks.
    """
    dev_sessions = sessions_with_device(sessions, users).select(
        F.col("device_id").alias("_sdev"), "user_id", "workout_id", "session_id", "start_time", "end_time"
    )
    r = readings.select("device_id", "time", "heartrate")
    joined = interval_join(
        r, dev_sessions, [("device_id", "_sdev")], "time", "start_time", "end_time",
        bucket_seconds=bucket_seconds, max_buckets=max_buckets,
    )
    return joined.select(
        F.col("user_id").cast("long").alias("user_id"), "workout_id", "session_id",
        "start_time", "end_time", "time", "heartrate",
    )


def readings_outside_workouts(readings: DataFrame, users: DataFrame, sessions: DataFrame, *,
                              bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                              max_buckets: int = DEFAULT_MAX_BUCKETS) -> DataFrame:
    """Readings that reach no workout, with the reason.

    'unknown_device' when no users row holds the device (NULL devices
    included); otherwise 'outside_sessions' when no session of any owner of the
    device contains the reading's time.  The readings are scanned once: the
    bucketed anti-join keeps those in no session (a reading of an unknown
    device is in none), and only those are then looked up among the known
    devices.
    """
    r = readings.select("device_id", "time", "heartrate")
    dev_sessions = sessions_with_device(sessions, users).select(
        F.col("device_id").alias("_sdev"), "start_time", "end_time"
    )
    outside = points_outside_intervals(
        r, dev_sessions, [("device_id", "_sdev")], "time", "start_time", "end_time",
        bucket_seconds=bucket_seconds, max_buckets=max_buckets,
    )
    devs = (users.select(F.col("device_id").alias("_udev")).filter(F.col("_udev").isNotNull()).distinct()
            .withColumn("_known", F.lit(True)))
    flagged = join_in_shares(outside, devs, "device_id", "_udev", "left")
    reason = F.when(F.col("_known").isNull(), F.lit("unknown_device")).otherwise(F.lit("outside_sessions"))
    return flagged.select("device_id", "time", "heartrate", reason.alias("reason"))


def workouts_in_visits(visits: DataFrame, sessions: DataFrame, users: DataFrame, *,
                       normalize_mac: bool = False,
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                       max_buckets: int = DEFAULT_MAX_BUCKETS) -> DataFrame:
    """Every (visit, workout) pair where the workout began during the visit.

    The workout's user's MAC must equal the visit's MAC (exactly, or after
    lower-casing the visit MAC with ``normalize_mac``) and
    ``login <= start_time <= logout``; the workout's end is not tested.
    Returns the visit columns (mac_address, gym, login, logout) and the
    workout's workout_id, session_id, start_time and end_time.
    """
    w = sessions_with_device(sessions, users).select(
        F.col("mac_address").alias("_wmac"), "workout_id", "session_id", "start_time", "end_time"
    )
    mac = F.lower(F.col("mac_address")) if normalize_mac else F.col("mac_address")
    v = visits.select(mac.alias("mac_address"), "gym", "login", "logout")
    joined = interval_join(
        w, v, [("_wmac", "mac_address")], "start_time", "login", "logout",
        bucket_seconds=bucket_seconds, max_buckets=max_buckets,
    )
    return joined.select("mac_address", "gym", "login", "logout", "workout_id", "session_id", "start_time", "end_time")


def idle_visits(visits: DataFrame, sessions: DataFrame, users: DataFrame, *,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                max_buckets: int = DEFAULT_MAX_BUCKETS) -> DataFrame:
    """Visit rows (repeats kept) during which no workout of the visiting device began."""
    w = sessions_with_device(sessions, users).select(F.col("mac_address").alias("_wmac"), "start_time")
    return intervals_without_points(
        visits, w, [("_wmac", "mac_address")], "start_time", "login", "logout",
        bucket_seconds=bucket_seconds, max_buckets=max_buckets,
    )


def visit_activity(visits: DataFrame, sessions: DataFrame, registrations: DataFrame, *,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                   max_buckets: int = DEFAULT_MAX_BUCKETS) -> DataFrame:
    """One row per distinct closed visit: its length and how much of it its owners spent exercising.

    Every user who ever registered the visit's MAC (case ignored) is an owner.  A
    workout counts when it begins during the visit; time that several workouts
    cover counts once, and time after the logout not at all.
    """
    visit = ["mac_address", "gym", "login", "logout"]
    closed = visits.filter(F.col("login") <= F.col("logout")).withColumn("mac_address", F.lower("mac_address")) \
        .select(*visit).distinct()
    owners = registrations.select("user_id", F.lower("mac_address").alias("_mac")).dropna().distinct()
    owned = sessions.join(owners, "user_id").select("_mac", *SESSION_KEY, "start_time", "end_time").distinct()
    begun = interval_join(owned, closed, [("_mac", "mac_address")], "start_time", "login", "logout",
                          bucket_seconds=bucket_seconds, max_buckets=max_buckets)
    end = F.when(F.col("end_time").isNotNull(), F.least("end_time", "logout"))
    spans = begun.select(*visit, F.struct(*SESSION_KEY).alias("session"), F.unix_seconds("start_time").alias("begin"),
                         F.unix_seconds(end).alias("end"))
    # In order of their begin, each workout adds what lies beyond the furthest end so far.
    before = Window.partitionBy(*visit).orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    added = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.max("end").over(before)))
    none = closed.select(*visit, F.lit(None).cast(spans.schema["session"].dataType).alias("session"), F.lit(0).alias("seconds"))
    return spans.select(*visit, "session", added.alias("seconds")).unionAll(none).groupBy(*visit).agg(
        F.count_distinct("session").alias("workouts"), F.sum("seconds").alias("seconds")).select(
        *visit, "workouts", ((F.unix_seconds("logout") - F.unix_seconds("login")) / 60).alias("minutes_in_gym"),
        (F.col("seconds") / 60).alias("minutes_exercising"))
