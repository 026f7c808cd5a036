"""Feed, payload and table schemas, and projection onto a declared schema.

The raw feeds arrive as text; their schemas are fixed DDL strings so no scan
ever infers types.  Table schemas are the columns each job writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Landing feeds, bound by position (CSV) or by name (JSON lines).
REGISTRATION_FEED = "user_id string, device_id bigint, mac_address string, registration_timestamp string"
GYM_LOGIN_FEED = "mac_address string, gym bigint, login string, logout string"
ENVELOPE_FEED = "key string, value string, topic string, partition bigint, offset bigint, timestamp bigint"
CALENDAR_FEED = (
    "date string, week string, year string, month string, dayofweek string, "
    "dayofmonth string, dayofyear string, week_part string"
)

# The same feeds with each value's own type; the feeds deliver many numbers and dates as text.
TYPED_FEEDS = {
    "registrations": "user_id bigint, device_id bigint, mac_address string, registration_timestamp bigint",
    "gym_logins": "mac_address string, gym bigint, login bigint, logout bigint",
    "envelopes": "key bigint, value string, topic string, partition int, offset bigint, timestamp bigint",
    "calendar_days": (
        "date date, week int, year int, month int, dayofweek int, dayofmonth int, dayofyear int, week_part string"
    ),
}

# Payloads carried in an envelope's ``value``.
BPM_PAYLOAD = "device_id BIGINT, time BIGINT, heartrate DOUBLE"
WORKOUT_PAYLOAD = "user_id INT, workout_id INT, timestamp DOUBLE, action STRING, session_id INT"
PROFILE_PAYLOAD = (
    "user_id INT, update_type STRING, timestamp DOUBLE, dob STRING, sex STRING, gender STRING, "
    "first_name STRING, last_name STRING, "
    "address STRUCT<street_address: STRING, city: STRING, state: STRING, zip: INT>"
)
# A relayed message wraps a whole envelope; its timestamp is in epoch milliseconds.
RELAY_PAYLOAD = "topic STRING, value STRING, timestamp BIGINT"

# Required payload fields per topic: a message missing any of them is quarantined.
REQUIRED_FIELDS = {
    "bpm": ("device_id", "time", "heartrate"),
    "workout": ("user_id", "workout_id", "timestamp", "action", "session_id"),
    "user_info": ("user_id", "update_type", "timestamp"),
}
PAYLOADS = {"bpm": BPM_PAYLOAD, "workout": WORKOUT_PAYLOAD, "user_info": PROFILE_PAYLOAD}

# Tables written by the jobs, with the columns as written.
TABLES = {
    "registered_users_bz": REGISTRATION_FEED + ", load_time timestamp, source_file string",
    "gym_logins_bz": GYM_LOGIN_FEED + ", load_time timestamp, source_file string",
    "kafka_multiplex_bz": ENVELOPE_FEED
    + ", date date, week_part string, load_time timestamp, source_file string",
    "users": "user_id bigint, device_id bigint, mac_address string, registration_timestamp timestamp",
    "gym_logs": "mac_address string, gym bigint, login timestamp, logout timestamp, duration_minutes double",
    "user_profile": (
        "user_id int, dob string, sex string, gender string, first_name string, last_name string, "
        "street_address string, city string, state string, zip int, updated timestamp"
    ),
    "user_bins": "user_id int, age_group string, gender string, city string, state string",
    "heart_rate": "device_id bigint, time timestamp, heartrate double, valid boolean",
    "workouts": "user_id int, workout_id int, time timestamp, action string, session_id int",
    "completed_workouts": (
        "user_id int, workout_id int, session_id int, start_time timestamp, end_time timestamp"
    ),
    "workout_bpm": (
        "user_id bigint, workout_id int, session_id int, start_time timestamp, end_time timestamp, "
        "time timestamp, heartrate double"
    ),
    "date_lookup": (
        "date date, week int, year int, month int, dayofweek int, dayofmonth int, dayofyear int, "
        "week_part string"
    ),
    "workout_bpm_summary": (
        "user_id int, workout_id int, session_id int, age_group string, gender string, city string, "
        "state string, min_bpm double, avg_bpm double, max_bpm double, num_recordings bigint"
    ),
    "gym_summary": (
        "date date, gym bigint, mac_address string, workout_id int, session_id int, "
        "minutes_in_gym double, minutes_exercising double"
    ),
}


def table_schema(name: str) -> StructType:
    """The declared schema of a table as a ``StructType``."""
    return StructType.fromDDL(TABLES[name])


def conform(df: DataFrame, schema: StructType | str, *, safe: bool = True) -> DataFrame:
    """Project a frame onto a declared schema, casting each column.

    Raises ``ValueError`` naming every declared column the frame lacks.  Extra
    columns are dropped.  With ``safe`` a value that does not convert becomes
    NULL (``try_cast``); otherwise a bad value fails the query.  Field metadata
    of the declared schema (column tags) is attached to the output.
    """
    cols = []
    for f in _declared(df, schema).fields:
        c = F.col(f"`{f.name}`")
        c = c.try_cast(f.dataType) if safe else c.cast(f.dataType)
        cols.append(c.alias(f.name, metadata=f.metadata or {}))
    return df.select(*cols)


def _declared(df: DataFrame, schema: StructType | str) -> StructType:
    """The declared schema, once the frame is known to have all of its columns."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"frame lacks declared column(s): {', '.join(missing)}")
    return schema


def conversion_losses(df: DataFrame, schema: StructType | str) -> DataFrame:
    """What :func:`conform` makes of a frame, in one pass: a row per declared column.

    ``values_given`` counts its non-NULL values and ``values_lost`` those that do not
    convert to ``data_type`` and become NULL.
    """
    fields = _declared(df, schema).fields
    typed = conform(df.withColumns({f"_given_{i}": F.col(f"`{f.name}`") for i, f in enumerate(fields)}),
                    StructType([*fields, *(StructField(f"_given_{i}", df.schema[f.name].dataType)
                                           for i, f in enumerate(fields))]))
    rows = F.array(*[F.struct(
        F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
        F.count(f"_given_{i}").alias("values_given"), (F.count(f"_given_{i}") - F.count(f"`{f.name}`")).alias("values_lost"))
        for i, f in enumerate(fields)])
    return typed.agg(rows.alias("columns")).select(F.inline("columns"))
