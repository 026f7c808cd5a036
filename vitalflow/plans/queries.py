"""Named queries over a folder of raw feed snapshots.

Each function takes a Spark session and the snapshot folder (one Parquet table
per feed, see :mod:`vitalflow.sources.snapshot`) and returns a lazy DataFrame.
Keyword arguments expose the options of the underlying operators.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.operators import activity, audit, changes, clean, formats, privacy, restatements, sessions
from vitalflow.plans.layers import Layers
from vitalflow.schemas import TYPED_FEEDS, conversion_losses
from vitalflow.sources.snapshot import read_feed


def layers(spark: SparkSession, folder: str, **options) -> Layers:
    """Silver and gold layers over a snapshot folder."""
    return Layers(
        registrations=read_feed(spark, folder, "registrations"),
        gym_logins=read_feed(spark, folder, "gym_logins"),
        envelopes=read_feed(spark, folder, "envelopes"),
        **options,
    )


# ---------------------------------------------------------------- silver tables


def users(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned registrations, one per user: bigint ids, lower-case MAC, registration timestamp."""
    return layers(spark, folder).users


def gym_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Each gym login row as a visit with timestamps and its unrounded length in minutes."""
    return layers(spark, folder).gym_logs


def user_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Current profile of each live user from the profile change log."""
    return layers(spark, folder).user_profile


def user_bins(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Live users with an age group at ``as_of`` (default: today, UTC), gender, city and state."""
    return layers(spark, folder, as_of=as_of).user_bins


def user_bins_unknown_age(spark: SparkSession, folder: str, as_of=None, unknown_label: str = "unknown") -> DataFrame:
    """As :func:`user_bins`, labelling users with a missing or unreadable birth date ``unknown_label``."""
    return clean.user_bins(layers(spark, folder).user_profile, as_of=as_of, unknown_label=unknown_label)


def user_ages(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Every live profile with its age in whole years and age group at ``as_of``."""
    return layers(spark, folder, as_of=as_of).user_ages


def workouts(spark: SparkSession, folder: str) -> DataFrame:
    """Every workout start or stop message as a typed event, repeats kept."""
    return layers(spark, folder).workouts


def completed_workouts(spark: SparkSession, folder: str) -> DataFrame:
    """Start and stop events of the same session paired into completed workouts."""
    return layers(spark, folder).completed_workouts


def completed_workouts_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Completed workouts paired from distinct events, so replays do not multiply sessions."""
    return layers(spark, folder, dedup_events=True).completed_workouts


def heart_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Positive heart-rate readings with a validity flag (40 to 220 inclusive)."""
    return layers(spark, folder).heart_rate


def workout_bpm(spark: SparkSession, folder: str) -> DataFrame:
    """Each positive reading attached to its device's owner and every session containing it."""
    return layers(spark, folder).workout_bpm


def profile_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile change message as a flat typed event with its log position."""
    return layers(spark, folder).profile_changes.drop("ts")


def readings_with_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Each positive reading with the user(s) who registered its device."""
    lay = layers(spark, folder)
    return sessions.readings_with_owner(lay.readings, lay.users)


def workout_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Each completed workout with the MAC of its user's registered device."""
    lay = layers(spark, folder)
    return sessions.sessions_with_device(lay.completed_workouts, lay.users).select(
        "user_id", "mac_address", "workout_id", "session_id", "start_time", "end_time"
    )


def latest_workout_events(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent workout event(s) per user and workout type, ties kept."""
    return changes.latest_with_ties(layers(spark, folder).workouts, ["user_id", "workout_id"], "time")


def unwrap_relay_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Relayed messages decoded: inner topic, payload and millisecond time replace the outer ones."""
    return clean.unwrap_relay(read_feed(spark, folder, "relay_envelopes"))


# ---------------------------------------------------------------- gold reports


def workout_bpm_summary(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Min, mean and max heart rate and reading count per workout, with demographics."""
    return layers(spark, folder, as_of=as_of).workout_bpm_summary


def workout_bpm_summary_dedup(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The heart-rate report with repeated workout events removed before pairing."""
    return layers(spark, folder, as_of=as_of, dedup_events=True).workout_bpm_summary


def workout_bpm_summary_valid_only(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The heart-rate report over readings flagged valid only."""
    return layers(spark, folder, as_of=as_of, valid_only=True).workout_bpm_summary


def gym_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per workout begun during a gym visit: date, gym, device and whole minutes in gym and exercising."""
    return layers(spark, folder).gym_summary()


def gym_summary_two_decimals(spark: SparkSession, folder: str) -> DataFrame:
    """The gym report with minutes rounded to two decimals."""
    return layers(spark, folder).gym_summary(scale=2)


def gym_summary_normalized_mac(spark: SparkSession, folder: str) -> DataFrame:
    """The gym report matching visit MACs case-insensitively."""
    return layers(spark, folder, normalize_mac=True).gym_summary()


def masked_users(spark: SparkSession, folder: str, reader_groups=()) -> DataFrame:
    """The users table as an unprivileged reader sees it (MACs masked)."""
    return privacy.masked(layers(spark, folder).users, reader_groups)


def masked_gym_logs(spark: SparkSession, folder: str, reader_groups=()) -> DataFrame:
    """The gym visits table as an unprivileged reader sees it (MACs masked)."""
    return privacy.masked(layers(spark, folder).gym_logs, reader_groups)


def masked_gym_summary(spark: SparkSession, folder: str, reader_groups=()) -> DataFrame:
    """The gym report matched on real MACs, then masked for the reader."""
    return privacy.masked(layers(spark, folder).gym_summary(), reader_groups)


# ---------------------------------------------------------------- audits and monitors


def join_match_counts(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Rows surviving each link of the heart-rate report's joins."""
    lay = layers(spark, folder, as_of=as_of)
    return audit.join_match_counts(lay.workout_bpm, lay.completed_workouts, lay.user_bins)


def landing_census(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes per feed and format in the landing-folder listing."""
    return audit.landing_census(read_feed(spark, folder, "landing_files"))


def envelope_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope messages per topic and UTC day, with distinct messages and keys."""
    return audit.envelope_daily_counts(read_feed(spark, folder, "envelopes"))


def payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Heart-rate, workout and profile messages with unusable payloads, and why."""
    return audit.payload_rejects(read_feed(spark, folder, "envelopes"))


def quarantine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined heart-rate, workout and profile messages per topic, reason and landing file."""
    return audit.quarantine_counts(audit.payload_rejects(read_feed(spark, folder, "envelopes")))


def replayed_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Messages delivered more than once, with copy and file counts."""
    return audit.replayed_envelopes(read_feed(spark, folder, "envelopes"))


def unpaired_workout_events(spark: SparkSession, folder: str) -> DataFrame:
    """Workout starts without a stop and stops without a start."""
    return sessions.unpaired_events(layers(spark, folder).workouts)


def unmatched_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Positive readings that reach no workout, with the reason."""
    lay = layers(spark, folder)
    return sessions.readings_outside_workouts(lay.readings, lay.users, lay.completed_workouts)


def idle_gym_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Gym visits during which no workout began."""
    lay = layers(spark, folder)
    return sessions.idle_visits(lay.gym_logs, lay.completed_workouts, lay.users)


def shared_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices registered by more than one user."""
    regs = clean.clean_registrations(read_feed(spark, folder, "registrations"))
    return audit.shared_devices(regs)


def late_envelopes(spark: SparkSession, folder: str, threshold_hours: float = 24.0) -> DataFrame:
    """Envelope messages whose landing file arrived more than ``threshold_hours`` after them."""
    return audit.late_envelopes(
        read_feed(spark, folder, "envelopes"), read_feed(spark, folder, "landing_files"), threshold_hours
    )


def approx_active_devices_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct devices with a positive reading per UTC day."""
    return audit.approx_active_devices_per_day(layers(spark, folder).readings)


def approx_visitors_per_gym(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct visiting devices per gym."""
    return audit.approx_visitors_per_gym(layers(spark, folder).gym_logs)


# ---------------------------------------------------------------- histories and activity


def user_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every user's profile with the time span it was valid in."""
    return changes.profile_versions(layers(spark, folder).profile_changes)


def gym_visit_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes in the gym and minutes of them spent exercising, per gym visit."""
    lay = layers(spark, folder)
    return sessions.visit_activity(lay.gym_logs, lay.completed_workouts, clean.clean_registrations(lay.registrations))


def schema_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the four raw feeds: how many values it holds, and how many do not fit its declared type."""
    return reduce(DataFrame.unionAll, [
        conversion_losses(read_feed(spark, folder, feed), schema).select(F.lit(feed).alias("feed"), "*")
        for feed, schema in TYPED_FEEDS.items()])


def conversion_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed field of every feed: how many values are filled, and how many become NULL when cleaned."""
    return formats.conversion_failures(
        *[read_feed(spark, folder, feed) for feed in ("registrations", "gym_logins", "calendar_days", "envelopes")])


def gym_peak_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Visiting devices per gym and day, the most that were there at once, and when."""
    return activity.gym_peak_occupancy(layers(spark, folder).gym_logs)


def weekly_activity(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Active users, workouts and minutes exercised per week, age group and gender."""
    lay = layers(spark, folder, as_of=as_of, dedup_events=True)
    return activity.weekly_activity(lay.completed_workouts, lay.user_bins)


def report_restatements(spark: SparkSession, folder: str, known_until=None) -> DataFrame:
    """Workouts whose heart-rate report has changed since an earlier delivery (default: 7 days before the latest)."""
    return restatements.report_restatements(
        read_feed(spark, folder, "envelopes"), layers(spark, folder).users, read_feed(spark, folder, "landing_files"), known_until)
