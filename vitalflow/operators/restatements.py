"""Published heart-rate figures that later deliveries have changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.operators import changes, clean
from vitalflow.operators.intervals import interval_join
from vitalflow.operators.reports import session_heart_rates
from vitalflow.operators.sessions import SESSION_KEY
from vitalflow.operators.shares import join_in_shares
from vitalflow.sources.staging import stage

# Averages this close, relative to their size, differ only by the order of the sums behind them.
SAME_AVERAGE = 1e-9
FIGURES = ("min_bpm", "avg_bpm", "max_bpm", "num_recordings")


def delivered_by(rows: DataFrame, listing: DataFrame, until: Column, folder: str = "landing/") -> DataFrame:
    """Rows with ``known``: whether their ``file_name`` is listed as modified at or before ``until``."""
    files = listing.filter(F.col("modified") <= until).select(F.col("path").alias("_path")).distinct()
    named = rows.withColumn("_file", F.concat(F.lit(folder), "file_name"))
    return join_in_shares(named, files, "_file", "_path", "left").withColumn("known", F.col("_path").isNotNull()) \
        .drop("_file", "_path", "file_name")


def _figures(name: str, known: Column) -> list[Column]:
    """One report's figures from rows of :func:`vitalflow.operators.reports.session_heart_rates`."""
    def of(column: str) -> Column:
        return F.when(known, F.col(column))

    return [F.min(of("min_bpm")).alias(f"min_bpm_{name}"), (F.sum(of("total_bpm")) / F.sum(of("readings"))).alias(f"avg_bpm_{name}"),
            F.max(of("max_bpm")).alias(f"max_bpm_{name}"), F.coalesce(F.sum(of("readings")), F.lit(0)).alias(f"readings_{name}")]


def report_restatements(envelopes: DataFrame, users: DataFrame, listing: DataFrame,
                        known_until: dt.datetime | None = None, *, folder: str = "landing/") -> DataFrame:
    """Workouts whose heart-rate figures differ between what was known at ``known_until`` and all messages.

    The default is 7 days before the latest delivery in ``listing``.  ``change`` is
    'added', 'removed' (the user's profile is gone, say) or 'changed'; figures that a
    report lacks are NULL.  Messages of unlisted files count as not yet known.

    What was known is a part of all messages, so both reports come from one join of readings
    and workouts.  Its rows are added up per workout and file first; only these few sums are
    looked up in the listing, and count as known if both ends of the workout were known too.
    """
    if known_until is None:
        latest = listing.agg(F.max("modified")).first()[0]
        known_until = latest and latest - dt.timedelta(days=7)
    until = F.lit(known_until).cast("timestamp")

    def marked(rows: DataFrame) -> DataFrame:
        return delivered_by(rows, listing, until, folder)

    events = stage(marked(clean.workout_events(envelopes, "file_name")))
    starts = events.filter("action = 'start'").select(*SESSION_KEY, F.col("time").alias("start_time"), F.col("known").alias("_start"))
    stops = events.filter("action = 'stop'").select(*SESSION_KEY, F.col("time").alias("end_time"), F.col("known").alias("_stop"))
    sessions = stage(starts.join(stops, SESSION_KEY).select(
        *SESSION_KEY, "start_time", "end_time", (F.col("_start") & F.col("_stop")).alias("whole")))
    owners = users.select(F.col("user_id").alias("_owner"), F.col("device_id").alias("_device"))
    worn = sessions.join(owners, F.col("user_id").cast("long") == F.col("_owner")).drop("_owner")
    readings = clean.heart_rate(envelopes, "file_name").drop("valid")
    inside = interval_join(readings, worn, [("device_id", "_device")], "time", "start_time", "end_time")
    rates = marked(session_heart_rates(inside, "whole", "file_name")).groupBy(*SESSION_KEY).agg(
        *_figures("before", F.col("known") & F.col("whole")), *_figures("after", F.lit(True)))
    # The report counts a reading once for each pair of start and stop that the session has.
    pairs = sessions.groupBy(*SESSION_KEY).agg(F.count_if("whole").alias("pairs_before"), F.count(F.lit(1)).alias("pairs_after"))

    profiles = stage(marked(clean.profile_changes(envelopes, "file_name")))
    found = rates.join(pairs, SESSION_KEY)
    for name, log in (("before", profiles.filter("known")), ("after", profiles)):
        live = changes.apply_changes(log.drop("known")).select("user_id", F.lit(True).alias(f"in_{name}"))
        found = found.join(live, "user_id", "left").withColumn(
            f"in_{name}", F.coalesce(f"in_{name}", F.lit(False)) & (F.col(f"readings_{name}") > 0)).withColumn(
            f"num_recordings_{name}", F.col(f"readings_{name}") * F.col(f"pairs_{name}"))
    old, new = F.col("avg_bpm_before"), F.col("avg_bpm_after")
    same = (F.abs(old - new) <= SAME_AVERAGE * F.greatest(F.abs(old), F.abs(new)))
    for name in ("min_bpm", "max_bpm", "num_recordings"):
        same &= F.col(f"{name}_before") == F.col(f"{name}_after")
    before, after = F.col("in_before"), F.col("in_after")
    change = F.when(~before & after, "added").when(before & ~after, "removed").when(before & after & ~same, "changed")
    return found.withColumn("change", change).filter("change is not null").select(
        *SESSION_KEY, "change",
        *[F.when(F.col(f"in_{build}"), F.col(f"{name}_{build}")).alias(f"{name}_{build}")
          for name in FIGURES for build in ("before", "after")])
