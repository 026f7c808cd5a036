"""Tables kept by key: stored in hash partitions of their key, so a batch touches only its own part.

A keyed table is an ordinary catalog table with one more column, ``key_part``, a hash of
the key that it is partitioned by.  How many parts there are is a property of the table,
set when it is made.  A micro-batch that holds few keys reads few parts:

- :func:`insert_new` appends the rows whose keys are new,
- :func:`merge_by_key` rewrites the touched parts, each replaced at once by pointing the
  partition to its new folder.

Repeating a batch changes nothing, so both suit streams that restart.  A table has one writer
at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.operators.changes import insert_new_keys
from vitalflow.sources.staging import stage
from vitalflow.sources.tables import read_table, refresh_table, replace_partitions

PART = "key_part"
DEFAULT_PARTS = 32


def key_part(key: str, parts: int) -> Column:
    """The part that a key belongs to (its text is hashed, so int and bigint keys agree)."""
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(parts)).cast("int")


def write_keyed(df: DataFrame, name: str, key: str, *, parts: int = DEFAULT_PARTS, fmt: str = "parquet") -> DataFrame:
    """Replace the table ``name`` by ``df`` in hash partitions of ``key`` (NULL keys share one)."""
    return refresh_table(df.withColumn(PART, key_part(key, parts)), name, fmt=fmt, partition_by=[PART],
                         properties={"key_column": key, "key_parts": parts})


def _layout(spark: SparkSession, name: str) -> tuple[str, int]:
    stored = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    if "key_parts" not in stored:
        raise ValueError(f"{name} is not stored by key: write it with write_keyed first")
    return stored["key_column"], int(stored["key_parts"])


def _touched(spark: SparkSession, batch: DataFrame, name: str) -> tuple[str, DataFrame, list[int]]:
    """The table's key, the batch computed once with the part of each row, and the parts that occur."""
    key, parts = _layout(spark, name)
    batch = stage(batch.filter(F.col(key).isNotNull()).withColumn(PART, key_part(key, parts)))
    return key, batch, [r[0] for r in batch.select(PART).distinct().collect()]  # at most as many numbers as parts


def insert_new(spark: SparkSession, batch: DataFrame, name: str, key: str, *, fmt: str = "parquet") -> None:
    """Insert-only merge: append the batch rows whose key the table lacks.

    The batch holds one row per key; rows without a key are left out.  Known keys are never
    updated or deleted, and merging the same batch again appends nothing.  Only the
    parts of the table that the batch's keys fall into are read.
    """
    if not spark.catalog.tableExists(name):
        write_keyed(batch.filter(F.col(key).isNotNull()), name, key, fmt=fmt)
        return
    key, batch, touched = _touched(spark, batch, name)
    known = read_table(spark, name).filter(F.col(PART).isin(touched))
    new = insert_new_keys(known, batch, [PART, key])
    new.repartition(PART).write.mode("append").format(fmt).partitionBy(PART).saveAsTable(name)
    spark.catalog.refreshTable(name)


def merge_by_key(spark: SparkSession, batch: DataFrame, name: str, merge: Callable[[DataFrame], DataFrame], *,
                 fmt: str = "parquet") -> list[int]:
    """Merge a batch into the touched parts of a keyed table; returns their numbers.

    ``merge`` gets the stored rows of these parts together with the batch's and returns
    the rows to keep.  Each part is switched to its new folder in one step, so a reader sees
    it before or after the merge, never half-way, and a merge that stops is completed by
    repeating its batch.
    """
    key, batch, touched = _touched(spark, batch, name)
    if not touched:
        return []
    table = read_table(spark, name)
    both = table.filter(F.col(PART).isin(touched)).unionByName(batch.select(*table.columns))
    merged = merge(both.drop(PART)).withColumn(PART, key_part(key, _layout(spark, name)[1]))
    replace_partitions(merged, name, PART, touched, fmt=fmt)
    return sorted(touched)
