"""Materialise small frames that one plan reads several times.

A frame used on both sides of a self-join, or by a size check and then by the
join it guards, would otherwise be recomputed from the raw scans each time.
``stage`` checkpoints it once into the session's checkpoint folder
(``spark.checkpoint.dir``, a shared folder on a cluster), which also cuts its
lineage so a lost executor re-reads the checkpoint instead of recomputing the
chain.  A streaming frame is returned unchanged.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a temporary folder.

    On a cluster the folder has to be named, because only the user knows which
    storage the driver and all executors share.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="vitalflow-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def stage(df: DataFrame) -> DataFrame:
    """The frame, computed once and read back from the checkpoint folder."""
    if df.isStreaming:
        return df
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
