"""Activity over time: how full gyms are and how much each group of users exercises a week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.functions import utc_date, whole_seconds
from vitalflow.sources.staging import stage

SECONDS_PER_DAY = 86_400


def gym_peak_occupancy(visits: DataFrame) -> DataFrame:
    """Per gym and UTC day of login: visiting devices, the most present at one login, and when that was first so.

    A visit lasts from login to logout, both included; open visits and those that end
    before they begin are left out.  MACs are compared ignoring case, and a device counts
    once however many of its visits overlap.

    Arrivals and departures are summed per gym and second, so a day of the busiest gym is
    at most 86,400 rows.  Each day is then added up on its own, starting from the number
    of devices that earlier days left in the gym.
    """
    stays = visits.filter(F.col("gym").isNotNull() & F.col("mac_address").isNotNull() & (F.col("login") <= F.col("logout"))) \
        .groupBy("gym", F.lower("mac_address").alias("device"), whole_seconds("login").alias("begin")) \
        .agg(F.max(whole_seconds("logout")).alias("end"))
    own = Window.partitionBy("gym", "device").orderBy("begin")
    reached = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    seen_today = F.floor(F.lag("begin").over(own) / SECONDS_PER_DAY).eqNullSafe(F.floor(F.col("begin") / SECONDS_PER_DAY))
    # A visit adds only the time after the device's earlier visits.
    stays = stays.select("gym", "begin", "end", F.greatest("begin", reached + 1).alias("enters"), F.when(seen_today, 0).otherwise(1).alias("visitor"))

    def event(second, change, visitor, login):
        return F.struct(second.alias("second"), F.lit(change).alias("change"), visitor.alias("visitor"), F.lit(login).alias("login"))

    none = F.lit(0)
    moves = F.array(event(F.col("enters"), 1, none, False), event(F.col("end") + 1, -1, none, False))
    login = F.array(event(F.col("begin"), 0, F.col("visitor"), True))
    events = stays.select("gym", F.inline(F.when(F.col("enters") <= F.col("end"), F.concat(login, moves)).otherwise(login)))
    seconds = stage(events.groupBy("gym", "second").agg(
        F.sum("change").alias("change"), F.sum("visitor").alias("visitors"), F.bool_or("login").alias("login"))
        .withColumn("day", F.floor(F.col("second") / SECONDS_PER_DAY)))

    earlier = Window.partitionBy("gym").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = seconds.groupBy("gym", "day").agg(F.sum("change").alias("change"), F.sum("visitors").alias("visitors")) \
        .select("gym", "day", "visitors", F.coalesce(F.sum("change").over(earlier), none).alias("before"))
    present = F.sum("change").over(Window.partitionBy("gym", "day").orderBy("second"))
    peaks = seconds.withColumn("present", present).filter("login").groupBy("gym", "day").agg(
        F.max(F.struct("present", (-F.col("second")).alias("early"))).alias("peak"))
    return peaks.join(days, ["gym", "day"]).select(
        "gym", F.date_from_unix_date(F.col("day").cast("int")).alias("date"), "visitors",
        (F.col("before") + F.col("peak.present")).alias("peak_devices"), F.timestamp_seconds(-F.col("peak.early")).alias("peak_at"))


def weekly_activity(sessions: DataFrame, bins: DataFrame) -> DataFrame:
    """Active users, workouts and minutes exercised per week (its Monday, UTC), age group and gender.

    A workout belongs to the week it starts in.  Time that several workouts of one user
    cover counts once.  Users without a live profile form a group without age and gender.
    Workouts without both times, or that end before they start, are left out.
    """
    day = utc_date("start_time")
    week = ["user_id", "week_start"]
    spans = sessions.filter(F.col("start_time") <= F.col("end_time")).groupBy(
        "user_id", F.date_sub(day, F.weekday(day)).alias("week_start"), "workout_id", "session_id",
        whole_seconds("start_time").alias("begin")).agg(F.max(whole_seconds("end_time")).alias("end"))
    before = Window.partitionBy(*week).orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    added = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.max("end").over(before)))
    users = spans.withColumn("seconds", added).groupBy(*week).agg(
        F.count_distinct("workout_id", "session_id").alias("workouts"), F.sum("seconds").alias("seconds"))
    return users.join(bins.select("user_id", "age_group", "gender"), "user_id", "left").groupBy("week_start", "age_group", "gender").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("workouts").alias("workouts"),
        (F.sum("seconds") / 60).alias("minutes_exercising"))
