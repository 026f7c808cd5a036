"""Row-wise cleaning and payload parsing.

Every function here is a narrow transformation (no shuffle), so it serves batch
frames and streaming frames alike and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow import schemas
from vitalflow.functions import (
    epoch_seconds_to_timestamp,
    epoch_text_to_seconds,
    epoch_text_to_timestamp,
    parse_json,
    utc_date,
    utc_date_of_seconds,
    week_part,
)
from vitalflow.functions.ages import age_group, age_years, as_of_literal, parse_us_date


# Largest epoch millisecond that still fits Spark's microsecond timestamp.
_MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def with_calendar_keys(envelopes: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Add ``date`` (UTC date of the epoch seconds) and ``week_part`` to envelope rows."""
    d = utc_date_of_seconds(F.col(ts_col))
    return envelopes.withColumns({"date": d, "week_part": week_part(d)})


DAY = "day"
# Times outside these days come from broken clocks or wrong units; they share the first or last partition.
FIRST_DAY, LAST_DAY = "2000-01-01", "2099-12-31"


def day_of(time: str) -> Column:
    """The partition of a time: its UTC day, held between the first and the last day that tables keep apart."""
    day, first, last = utc_date(time), F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date")
    return F.when(day < first, first).when(day > last, last).otherwise(day)


def with_day(df: DataFrame, time: str = "time") -> DataFrame:
    """The frame with the partition of each row's time."""
    return df.withColumn(DAY, day_of(time))


def clean_registrations(registrations: DataFrame) -> DataFrame:
    """Type raw registration rows: bigint user id (trimmed), lower-case MAC, timestamp.

    Row-wise only; one registration per user is chosen by
    :func:`vitalflow.operators.changes.one_registration_per_user`.
    """
    return registrations.select(
        F.trim(F.col("user_id")).try_cast("long").alias("user_id"),
        F.col("device_id").cast("long").alias("device_id"),
        F.lower(F.col("mac_address")).alias("mac_address"),
        epoch_text_to_timestamp("registration_timestamp").alias("registration_timestamp"),
    )


def gym_visits(gym_logins: DataFrame) -> DataFrame:
    """Raw gym login rows to visits with timestamps and unrounded length in minutes.

    One row per input row: no grouping, deduplication or sign check, so a
    logout before its login gives a negative length.
    """
    login_s = epoch_text_to_seconds("login")
    logout_s = epoch_text_to_seconds("logout")
    return gym_logins.select(
        F.col("mac_address"),
        F.col("gym").cast("long").alias("gym"),
        F.timestamp_seconds(login_s).alias("login"),
        F.timestamp_seconds(logout_s).alias("logout"),
        ((logout_s - login_s) / F.lit(60.0)).alias("duration_minutes"),
    )


def decode(df: DataFrame, schema: str, *keep: str, value: str = "value") -> DataFrame:
    """Decode JSON text into top-level columns (the schema's fields) next to the ``keep`` columns.

    The payload goes through a generator (``inline`` of a one-element array),
    so it is parsed once per row even when later filters test its fields; a
    projection of ``from_json(...).field`` would be re-evaluated by each
    filter that Catalyst pushes below it.  NULL or malformed text gives a row
    of NULL fields, so no row is lost.
    """
    return df.select(*[F.col(c) for c in keep], F.inline(F.array(parse_json(value, schema))))


def topic_payloads(envelopes: DataFrame, topic: str, schema: str, *keep: str) -> DataFrame:
    """Rows of exactly one topic with the payload decoded into top-level columns."""
    return decode(envelopes.filter(F.col("topic") == F.lit(topic)), schema, *keep)


def heart_rate(envelopes: DataFrame, *keep: str, valid_only: bool = False) -> DataFrame:
    """Heart-rate readings: NULL and non-positive values dropped, ``valid`` flags 40..220.

    Invalid readings stay unless ``valid_only``.  ``keep`` names envelope columns to carry along.
    """
    p = topic_payloads(envelopes, "bpm", schemas.BPM_PAYLOAD, *keep)
    hr = F.col("heartrate")
    out = p.filter(hr > 0).select(
        F.col("device_id"),
        epoch_seconds_to_timestamp(F.col("time")).alias("time"),
        hr.alias("heartrate"),
        hr.between(40, 220).alias("valid"),
        *keep,
    )
    return out.filter(F.col("valid")) if valid_only else out


def positive_readings(envelopes: DataFrame, *, valid_only: bool = False) -> DataFrame:
    """``(device_id, time, heartrate)`` of readings above zero (optionally only valid ones)."""
    return heart_rate(envelopes, valid_only=valid_only).select("device_id", "time", "heartrate")


def workout_events(envelopes: DataFrame, *keep: str) -> DataFrame:
    """Every workout start or stop message as a typed event; repeats and replays kept, ``keep`` columns carried along."""
    p = topic_payloads(envelopes, "workout", schemas.WORKOUT_PAYLOAD, *keep)
    return p.select(
        "user_id",
        "workout_id",
        epoch_seconds_to_timestamp(F.col("timestamp")).alias("time"),
        "action",
        "session_id",
        *keep,
    )


PROFILE_COLUMNS = (
    "user_id", "dob", "sex", "gender", "first_name", "last_name",
    "street_address", "city", "state", "zip", "updated",
)


def profile_changes(envelopes: DataFrame, *keep: str) -> DataFrame:
    """Every profile change message as a flat typed event with its log position.

    Columns: partition, offset, user_id, update_type, the profile attributes with
    the address flattened, ``updated`` (payload time, fraction kept),
    ``ts`` (the raw payload epoch, used for ordering) and the ``keep`` columns.
    """
    p = topic_payloads(envelopes.withColumnsRenamed({"partition": "_part", "offset": "_off"}), "user_info",
                       schemas.PROFILE_PAYLOAD, "_part", "_off", *keep)
    return p.select(
        F.col("_part").alias("partition"),
        F.col("_off").alias("offset"),
        "user_id",
        "update_type",
        "dob",
        "sex",
        "gender",
        "first_name",
        "last_name",
        F.col("address.street_address").alias("street_address"),
        F.col("address.city").alias("city"),
        F.col("address.state").alias("state"),
        F.col("address.zip").alias("zip"),
        epoch_seconds_to_timestamp(F.col("timestamp")).alias("updated"),
        F.col("timestamp").alias("ts"),
        *keep,
    )


def unwrap_relay(relay: DataFrame) -> DataFrame:
    """Decode relayed messages; the inner topic, value and millisecond time replace the outer ones.

    ``event_time`` is the inner epoch milliseconds as a timestamp.  Rows whose
    inner topic is NULL (malformed ones included) are dropped.
    """
    outer = relay.select(F.col("key").alias("_key"), F.col("partition").alias("_part"),
                         F.col("offset").alias("_off"), F.col("value").alias("_value"))
    inner = decode(outer, schemas.RELAY_PAYLOAD, "_key", "_part", "_off", value="_value")
    ts = F.col("timestamp")
    return inner.filter(F.col("topic").isNotNull()).select(
        F.col("_key").alias("key"),
        F.col("_part").alias("partition"),
        F.col("_off").alias("offset"),
        "topic",
        "value",
        "timestamp",
        F.when(F.abs(ts) <= F.lit(_MAX_EPOCH_MILLIS), F.timestamp_millis(ts)).alias("event_time"),
    )


def with_age_group(profiles: DataFrame, *, as_of=None, dob_format: str = "MM/dd/yyyy",
                   unknown_label: str | None = None) -> DataFrame:
    """Add ``age`` (whole 365.25-day years at ``as_of``) and ``age_group`` to profile rows."""
    dob = parse_us_date(F.col("dob"), dob_format)
    age = age_years(dob, as_of_literal(as_of))
    return profiles.withColumn("age", age).withColumn(
        "age_group", age_group(F.col("age"), unknown_label)
    )


def user_bins(profiles: DataFrame, *, as_of=None, unknown_label: str | None = None) -> DataFrame:
    """Live users with an age group at ``as_of``, gender, city and state."""
    return with_age_group(profiles, as_of=as_of, unknown_label=unknown_label).select(
        "user_id", "age_group", "gender", "city", "state"
    )


def date_lookup(calendar: DataFrame) -> DataFrame:
    """Type the calendar rows (all text) into a date dimension; nothing is deduplicated."""
    ints = ["week", "year", "month", "dayofweek", "dayofmonth", "dayofyear"]
    return calendar.select(
        F.col("date").try_cast("date").alias("date"),
        *[F.col(c).try_cast("int").alias(c) for c in ints],
        F.col("week_part"),
    )
