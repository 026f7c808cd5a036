"""Readers for the landing folder, where the feeds arrive as files.

A file belongs to a feed by its name alone, directly in the folder (no
subfolders): ``*registered_users*.csv``, ``*gym_logins*.csv``, ``*_*.json``
(envelopes of every topic), ``*date-lookup*.json`` and ``*relay*.json``.  CSV
columns bind by position under a fixed schema and the header line is skipped;
JSON fields bind by name.  Nothing is inferred and nothing is dropped: a bad
value becomes NULL and every data line becomes a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow import schemas
from vitalflow.operators.clean import with_calendar_keys

REGISTRATIONS_GLOB = "*registered_users*.csv"
GYM_LOGINS_GLOB = "*gym_logins*.csv"
ENVELOPES_GLOB = "*_*.json"
CALENDAR_GLOB = "*date-lookup*.json"
RELAY_GLOB = "*relay*.json"


def with_lineage(df: DataFrame) -> DataFrame:
    """Stamp rows with ``load_time`` (one value per query or micro-batch) and ``source_file``."""
    return df.withColumns({"load_time": F.current_timestamp(), "source_file": F.col("_metadata.file_path")})


def _csv(reader, schema: str, glob: str):
    return reader.schema(schema).option("header", True).option("pathGlobFilter", glob).option("mode", "PERMISSIVE")


def _json(reader, schema: str, glob: str):
    return reader.schema(schema).option("pathGlobFilter", glob).option("mode", "PERMISSIVE")


def read_registrations(spark: SparkSession, landing: str, glob: str = REGISTRATIONS_GLOB) -> DataFrame:
    """Registration CSV files, values as delivered, with lineage."""
    return with_lineage(_csv(spark.read, schemas.REGISTRATION_FEED, glob).csv(landing))


def read_gym_logins(spark: SparkSession, landing: str, glob: str = GYM_LOGINS_GLOB) -> DataFrame:
    """Gym login CSV files, epochs kept as text, with lineage."""
    return with_lineage(_csv(spark.read, schemas.GYM_LOGIN_FEED, glob).csv(landing))


def read_envelopes(spark: SparkSession, landing: str, glob: str = ENVELOPES_GLOB) -> DataFrame:
    """Envelope JSON-lines files of every topic, payloads unparsed, with calendar keys and lineage."""
    raw = _json(spark.read, schemas.ENVELOPE_FEED, glob).json(landing)
    return with_lineage(with_calendar_keys(raw))


def read_calendar(spark: SparkSession, landing: str, glob: str = CALENDAR_GLOB) -> DataFrame:
    """Calendar JSON-lines files, every field as text."""
    return _json(spark.read, schemas.CALENDAR_FEED, glob).json(landing)


def read_relay(spark: SparkSession, landing: str, glob: str = RELAY_GLOB) -> DataFrame:
    """Relayed-message JSON-lines files (same columns as envelopes)."""
    return with_lineage(_json(spark.read, schemas.ENVELOPE_FEED, glob).json(landing))


def list_landing(spark: SparkSession, landing: str, prefix: str = "landing/") -> DataFrame:
    """Listing of the landing folder: (path, size_bytes, modified), one row per non-empty file.

    Uses the binary-file source without its ``content`` column, so no file
    content is read and the listing is distributed like any scan; ``path`` is
    ``prefix`` plus the file name.  File sources skip zero-length files, so an
    empty file (which holds no rows either) is not listed; audits that must
    count empty files take the folder's own listing table instead.
    """
    files = spark.read.format("binaryFile").load(landing).select("path", "length", "modificationTime")
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    return files.select(
        F.concat(F.lit(prefix), name).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified"),
    )


# Streaming counterparts: the same schemas and globs over a file stream.


# Older than any file: the source would otherwise skip files a week older than the newest one.
ANY_AGE = "36500d"


def stream_feed(spark: SparkSession, feed: str, landing: str, max_files_per_trigger: int = 1000,
                max_file_age: str = ANY_AGE) -> DataFrame:
    """A streaming frame of one landing feed ('registrations', 'gym_logins' or 'envelopes').

    Each file is read once, at most ``max_files_per_trigger`` files per
    micro-batch; rows carry the same columns and lineage as the batch readers.
    Files count however old their modification time is, because copies can
    preserve it.  A ``max_file_age`` such as ``"30d"`` makes the stream forget, and
    ignore, files that much older than the newest one seen.
    """
    reader = (spark.readStream.option("maxFilesPerTrigger", int(max_files_per_trigger))
              .option("maxFileAge", max_file_age))
    if feed == "registrations":
        return with_lineage(_csv(reader, schemas.REGISTRATION_FEED, REGISTRATIONS_GLOB).csv(landing))
    if feed == "gym_logins":
        return with_lineage(_csv(reader, schemas.GYM_LOGIN_FEED, GYM_LOGINS_GLOB).csv(landing))
    if feed == "envelopes":
        raw = _json(reader, schemas.ENVELOPE_FEED, ENVELOPES_GLOB).json(landing)
        return with_lineage(with_calendar_keys(raw))
    raise ValueError(f"unknown feed: {feed}")
