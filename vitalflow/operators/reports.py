"""Gold reports: heart rate per workout and time spent per gym visit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.functions import utc_date, whole_seconds
from vitalflow.operators.intervals import DEFAULT_BUCKET_SECONDS, DEFAULT_MAX_BUCKETS, bucket_micros
from vitalflow.operators.sessions import SESSION_KEY

SUMMARY_COLUMNS = [
    "user_id", "workout_id", "session_id", "age_group", "gender", "city", "state",
    "min_bpm", "avg_bpm", "max_bpm", "num_recordings",
]
GYM_COLUMNS = ["date", "gym", "mac_address", "workout_id", "session_id", "minutes_in_gym", "minutes_exercising"]
GYM_ORDER = ["date", "gym", "mac_address", "session_id"]


def session_heart_rates(workout_bpm: DataFrame, *by: str) -> DataFrame:
    """Lowest, highest and total heart rate and number of readings per session (and per ``by`` column).

    Rows of several days or batches can be put together later, see :func:`merge_heart_rates`.
    """
    return workout_bpm.groupBy(*SESSION_KEY, *by).agg(
        F.min("heartrate").alias("min_bpm"), F.max("heartrate").alias("max_bpm"),
        F.sum("heartrate").alias("total_bpm"), F.count("heartrate").alias("readings"))


def merge_heart_rates(parts: DataFrame) -> DataFrame:
    """One row per session from several rows of :func:`session_heart_rates`."""
    return parts.groupBy(*SESSION_KEY).agg(
        F.min("min_bpm").alias("min_bpm"), F.max("max_bpm").alias("max_bpm"),
        F.sum("total_bpm").alias("total_bpm"), F.sum("readings").alias("readings"))


def workout_bpm_summary(workout_bpm: DataFrame, sessions: DataFrame, bins: DataFrame) -> DataFrame:
    """Min / mean / max heart rate and reading count per session, with demographics.

    Semantics are those of joining every workout_bpm row to every completed
    workout with the same session key and then to the user's bins row, and
    grouping by the session key and the bins attributes.  The readings are
    aggregated per session first (partial aggregation on the map side), and
    the session multiplicity k is applied to the count afterwards: repeating a
    row k times leaves min, max and mean unchanged and multiplies the count.
    Users without a live profile and sessions without readings give no row.
    """
    return summarize_sessions(session_heart_rates(workout_bpm), sessions, bins)


def summarize_sessions(heart_rates: DataFrame, sessions: DataFrame, bins: DataFrame) -> DataFrame:
    """The report of :func:`workout_bpm_summary` from one row of heart rates per session."""
    per_session = heart_rates.withColumnsRenamed(dict(zip(SESSION_KEY, ("_u", "_w", "_s"), strict=True)))
    k = sessions.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("_k"))
    joined = per_session.join(
        k,
        (F.col("_u") == F.col("user_id").cast("long"))
        & (F.col("_w") == F.col("workout_id"))
        & (F.col("_s") == F.col("session_id")),
        "inner",
    ).drop("_u", "_w", "_s")
    b = bins.select(F.col("user_id").alias("_bu"), "age_group", "gender", "city", "state")
    out = joined.join(b, F.col("user_id") == F.col("_bu"), "inner")
    return out.select(
        "user_id", "workout_id", "session_id", "age_group", "gender", "city", "state",
        "min_bpm",
        (F.col("total_bpm") / F.col("readings")).alias("avg_bpm"),
        "max_bpm",
        (F.col("readings") * F.col("_k")).cast("long").alias("num_recordings"),
    )


def gym_report(matches: DataFrame, *, scale: int = 0, ordered: bool = True) -> DataFrame:
    """Shape (visit, workout) matches into the gym report.

    ``date`` is the UTC date of login; minutes are whole-second differences
    divided by 60 and rounded half away from zero to ``scale`` decimals.  With
    ``ordered`` rows are globally sorted by date, gym, mac_address, session_id.
    """
    in_gym = (whole_seconds("logout") - whole_seconds("login")) / F.lit(60.0)
    exercising = (whole_seconds("end_time") - whole_seconds("start_time")) / F.lit(60.0)
    out = matches.select(
        utc_date("login").alias("date"),
        "gym",
        "mac_address",
        "workout_id",
        "session_id",
        F.round(in_gym, scale).cast("double").alias("minutes_in_gym"),
        F.round(exercising, scale).cast("double").alias("minutes_exercising"),
    )
    return out.orderBy(*GYM_ORDER) if ordered else out


def gym_summary_view_sql(database: str, *, scale: int = 0, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                         max_buckets: int = DEFAULT_MAX_BUCKETS) -> str:
    """SELECT text of the gym report over the stored ``users``, ``completed_workouts`` and ``gym_logs``.

    Published as a view, it is recomputed on every read.  It states the same
    plan as :func:`gym_report` over
    :func:`vitalflow.operators.sessions.workouts_in_visits`: visits cut into the
    time buckets of :mod:`vitalflow.operators.intervals`, joined to workouts on
    (MAC, level, bucket) with the exact range test.
    """
    widths = [f"{float(width):.1f}D" for width in bucket_micros(bucket_seconds)]
    levels = " ".join(f"WHEN floor(unix_micros(logout) / {width}) - floor(unix_micros(login) / {width}) < {max_buckets} THEN {level}"
                      for level, width in enumerate(widths[:-1]))
    return f"""
WITH w AS (
  SELECT u.mac_address AS wmac, c.workout_id, c.session_id, c.start_time, c.end_time, g.level,
         floor(unix_micros(c.start_time) / g.width) AS bucket
  FROM {database}.completed_workouts c JOIN {database}.users u ON CAST(c.user_id AS BIGINT) = u.user_id
  LATERAL VIEW posexplode(array({', '.join(widths)})) g AS level, width
  WHERE c.start_time IS NOT NULL
),
v AS (
  SELECT mac_address, gym, login, logout, CASE {levels} ELSE {len(widths) - 1} END AS level
  FROM {database}.gym_logs WHERE login <= logout
),
b AS (
  SELECT v.*, element_at(array({', '.join(widths)}), level + 1) AS width FROM v
),
vb AS (
  SELECT b.*, t.bucket FROM b
  LATERAL VIEW explode(sequence(floor(unix_micros(login) / width), floor(unix_micros(logout) / width))) t AS bucket
)
SELECT date_from_unix_date(CAST(floor(unix_seconds(login) / 86400) AS INT)) AS date,
       gym, mac_address, workout_id, session_id,
       CAST(round(CAST(unix_seconds(logout) - unix_seconds(login) AS DOUBLE) / 60, {scale}) AS DOUBLE) AS minutes_in_gym,
       CAST(round(CAST(unix_seconds(end_time) - unix_seconds(start_time) AS DOUBLE) / 60, {scale}) AS DOUBLE) AS minutes_exercising
FROM vb JOIN w ON w.wmac = vb.mac_address AND w.level = vb.level AND w.bucket = vb.bucket
              AND w.start_time BETWEEN vb.login AND vb.logout
ORDER BY date, gym, mac_address, session_id
"""
