"""Session settings for running the pipelines at scale.

The library never changes session settings itself; callers pass these to
their session builder (or ``spark.conf.set``) when they create the session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the plans rely on: adaptive execution re-plans joins with runtime sizes,
# coalesces small shuffle partitions and splits skewed ones; dates and timestamps are UTC.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    # Staged frames are checkpoints; remove their files once the frames are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024 * 1024, minimum: int = 8) -> int:
    """Initial shuffle partitions for an input size; adaptive execution coalesces from there."""
    return max(minimum, -(-int(input_bytes) // target_bytes))


def builder(app_name: str = "vitalflow", input_bytes: int | None = None,
            extra: dict[str, str] | None = None) -> SparkSession.Builder:
    """A session builder carrying :data:`SCALE_SETTINGS` (plus shuffle partitions sized to the input)."""
    b = SparkSession.builder.appName(app_name)
    settings = dict(SCALE_SETTINGS)
    if input_bytes:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions_for(input_bytes))
    settings.update(extra or {})
    for k, v in settings.items():
        b = b.config(k, v)
    return b
