"""Raw feed snapshots stored as Parquet tables.

A snapshot folder holds one Parquet table per raw feed (``registrations``,
``gym_logins``, ``envelopes``, ``relay_envelopes``, ``calendar_days``) plus
``landing_files``, the listing of the landing folder.  Feed rows are as the
files delivered them, each with the ``file_name`` it came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("registrations", "gym_logins", "envelopes", "relay_envelopes", "calendar_days", "landing_files")


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw feed table of a snapshot folder (column pruning and filters reach the scan)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
