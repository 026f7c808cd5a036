"""Choosing the labelled rows a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(id_col: str | Column) -> Column:
    """True for the fifth of all ids that models never learn from: crc32 of the id as text, modulo 5, is 0."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_labels(labels: DataFrame, id_col: str, label_col: str, limit: int | None = None) -> DataFrame:
    """``id`` and ``label`` of labelled rows that are not held out, one per id.

    With a limit, the rows whose id hashes lowest; conflicting labels of one id average out to the larger.
    """
    rows = labels.where(~held_out(id_col) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()) \
        .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    return rows if limit is None else rows.orderBy(F.xxhash64("id"), "id").limit(limit)
