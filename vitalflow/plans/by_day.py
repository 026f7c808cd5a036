"""Heart rates per workout, kept by day: only days with new readings or workouts are computed again.

Stored readings and the readings of workouts are both partitioned by the UTC day of the
reading.  A day's result depends on its readings and on the workouts, with their devices,
that overlap it.  A fingerprint of both is stored with the result.  A run compares
fingerprints, which takes the file names and the workouts but no reading, and then reads and
writes only the days that differ.  Late readings, late workout events and new users all
change the fingerprints of the days they bear on, and so do corrected or erased rows.  The
fingerprints are stored last, so a run that stops is made good by the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.operators import reports, sessions
from vitalflow.operators.clean import DAY, day_of, with_day
from vitalflow.operators.intervals import interval_join
from vitalflow.sources.staging import stage
from vitalflow.sources.tables import read_table, refresh_table, replace_partitions

_DAY_SECONDS = 86_400


def _midnight(day: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("long") * _DAY_SECONDS)


def _total(value: Column) -> Column:
    return F.sum(value.cast("decimal(38,0)"))


def day_versions(readings: DataFrame, device_sessions: DataFrame) -> DataFrame:
    """``day`` and ``version``: a fingerprint of the stored readings of a day and the workouts that overlap it."""
    per_file = readings.where(F.col(DAY).isNotNull()).groupBy(DAY, F.col("_metadata.file_path").alias("file")).count()
    days = stage(per_file.groupBy(DAY).agg(_total(F.xxhash64("file", "count")).alias("files")))
    workouts = device_sessions.select(
        F.lit(0).alias("_w"), F.xxhash64(*device_sessions.columns).alias("workout"),
        _midnight(day_of("start_time")).alias("from"), _midnight(day_of("end_time")).alias("to"))
    overlapping = interval_join(days.select(DAY, F.lit(0).alias("_d"), _midnight(F.col(DAY)).alias("midnight")), workouts,
                                [("_d", "_w")], "midnight", "from", "to", bucket_seconds=_DAY_SECONDS)
    per_day = overlapping.groupBy(DAY).agg(_total(F.col("workout")).alias("workouts"), F.count(F.lit(1)).alias("n"))
    return days.join(per_day, DAY, "left").select(DAY, F.concat_ws("/", "files", "n", "workouts").alias("version"))


def refresh_workout_readings(spark: SparkSession, readings: str, users: DataFrame, completed: DataFrame, target: str, *,
                             fmt: str = "parquet") -> list[dt.date]:
    """Bring the table ``target`` up to date with the stored ``readings``; returns the days that were computed.

    Beside it, ``<target>_sessions`` holds the lowest, highest and total heart rate and
    the number of readings per day and session, and ``<target>_days`` the fingerprints.
    """
    per_session, log = f"{target}_sessions", f"{target}_days"
    stored = read_table(spark, readings)
    versions = stage(day_versions(stored, sessions.sessions_with_device(completed, users)))
    if all(spark.catalog.tableExists(name) for name in (target, per_session, log)):
        known = read_table(spark, log).withColumnRenamed("version", "known")
        differ = versions.join(known, DAY, "full").where(~F.col("version").eqNullSafe(F.col("known")))
        days = sorted(r.day for r in differ.select(DAY).collect())  # at most as many dates as the table has partitions
        if not days:
            return days
        rows = sessions.workout_readings(stored.where(F.col(DAY).isin(days)), users, completed)
        replace_partitions(with_day(rows), target, DAY, days, fmt=fmt)
        summed = reports.session_heart_rates(read_table(spark, target).where(F.col(DAY).isin(days)), DAY)
        replace_partitions(summed, per_session, DAY, days, fmt=fmt)
    else:
        days = sorted(r.day for r in versions.select(DAY).collect())
        rows = refresh_table(with_day(sessions.workout_readings(stored, users, completed)), target, fmt=fmt, partition_by=[DAY])
        refresh_table(reports.session_heart_rates(rows, DAY), per_session, fmt=fmt, partition_by=[DAY])
    refresh_table(versions, log, fmt=fmt)
    return days
