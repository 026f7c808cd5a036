"""Heart rates per workout, kept by day: only changed days are computed, and the result equals a full build."""

import datetime as dt

from pyspark.sql import functions as F

import support
from vitalflow.operators import reports, sessions
from vitalflow.operators.clean import with_day
from vitalflow.plans.by_day import refresh_workout_readings
from vitalflow.sources.tables import append_table, read_table, refresh_table


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def test_only_changed_days_are_computed(spark, database):
    readings, target = f"{database}.heart_rate", f"{database}.workout_bpm"
    users = [(1, 10, "a"), (2, 20, "b")]
    workouts = [(1, 1, 1, at(1, 8), at(1, 10)), (1, 2, 2, at(3, 23), at(4, 1)), (2, 1, 1, at(2, 8), dt.datetime(9000, 1, 1))]

    def read(rows):
        return with_day(spark.createDataFrame(rows, "device_id long, time timestamp, heartrate double"))

    def refresh():
        u = spark.createDataFrame(users, "user_id long, device_id long, mac_address string")
        w = spark.createDataFrame(workouts, "user_id int, workout_id int, session_id int, start_time timestamp, end_time timestamp")
        days = refresh_workout_readings(spark, readings, u, w, target)
        full = sessions.workout_readings(read_table(spark, readings), u, w)
        assert support.rows_of_spark(read_table(spark, target).drop("day")) == support.rows_of_spark(full)
        merged = reports.merge_heart_rates(read_table(spark, f"{target}_sessions"))
        assert support.rows_of_spark(merged) == support.rows_of_spark(reports.session_heart_rates(full))
        return [day.day for day in days]

    hours = [(device, at(day, hour), 60.0 + hour) for device in (10, 20, 30) for day in (1, 2, 3, 4) for hour in (0, 9, 23)]
    odd = [(10, None, 70.0), (20, dt.datetime(8000, 1, 1), 71.0), (20, dt.datetime(7000, 1, 1), 72.0), (10, dt.datetime(1980, 1, 1), 73.0)]
    refresh_table(read(hours + odd), readings, partition_by=["day"])
    assert refresh() == [1, 1, 2, 3, 4, 31]               # broken times share the first and the last partition
    assert refresh() == []

    def files():
        return {r.f for r in read_table(spark, target).select(F.input_file_name().alias("f")).distinct().collect()}

    before = files()
    append_table(read([(10, at(1, 9), 99.0), (10, at(6), 50.0)]), readings, partition_by=["day"])  # late, and a new day
    assert refresh() == [1, 6]
    assert len(before & files()) == 4                     # the other days' files stay in place
    workouts.append((1, 3, 3, at(4, 8), at(4, 10)))       # a late workout
    assert refresh() == [4]
    users.append((3, 30, "c"))                            # a registration without workouts
    assert refresh() == []
    workouts.append((3, 1, 1, at(2, 22), at(3, 1)))
    assert refresh() == [2, 3]
    workouts.remove((1, 1, 1, at(1, 8), at(1, 10)))       # day 1 keeps no row
    assert refresh() == [1]
    assert read_table(spark, target).where("day = '2026-01-01'").count() == 0
