"""Line deduplication across documents.

Lines are exploded, normalised and hashed; a line found in at least
``min_documents`` documents stays only in the document with the smallest id,
and each text is put together again from the lines left, in their order.

Lines travel as 128-bit digests; the texts themselves move once, in the last
join.  Counting is a partial aggregate, so a line found everywhere sends one row
per task.

Nulls and repeats: a null text is one empty line.  Rows with the same id are
one document.  Rows without an id are one document that sorts last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import WHITE_SPACE, digest128, written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    return F.translate(F.trim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def _lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"),
                       F.posexplode(F.split(text, "\n")).alias("position", "line"))
    keys = rows.withColumn("line", line_key(F.col("line"))).where(F.length("line") >= min_chars)
    return keys.select("id", "version", "position", digest128(F.col("line")).alias("key"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10,
                   min_documents: int = 2) -> DataFrame:
    """``key`` and ``owner`` (smallest id) of every line in at least ``min_documents`` documents."""
    lines = _lines(docs, id_col, text_col, min_chars)
    if min_documents == 2:  # the extremes tell one document from several without counting
        counted = lines.groupBy("key").agg(
            F.min("id").alias("owner"), F.max("id").alias("last"), F.max(F.col("id").isNull()).alias("no_id"))
        several = (F.col("owner") < F.col("last")) | (F.col("owner").isNotNull() & F.col("no_id"))
    else:
        counted = lines.select("key", "id").distinct().groupBy("key").agg(
            F.min("id").alias("owner"), F.count(F.lit(1)).alias("documents"))
        several = F.col("documents") >= min_documents
    return counted.where(several).select("key", "owner")


def _kept_flags(dropped: Column) -> Column:
    """Sorted positions to drop -> one boolean per line up to the last of them, in linear time."""
    before = F.concat(F.array(F.lit(-1)), F.slice(dropped, 1, F.size(dropped) - 1))
    runs = F.zip_with(before, dropped,
                      lambda a, b: F.concat(F.array_repeat(F.lit(True), b - a - 1), F.array(F.lit(False))))
    return F.flatten(runs)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10,
                        min_documents: int = 2) -> DataFrame:
    """One row per input row: its id, ``n_lines`` (before), ``n_dropped`` and ``text`` (the lines left)."""
    repeated = written(repeated_lines(docs, id_col, text_col, min_chars, min_documents), "repeated-lines")
    drops = (_lines(docs, id_col, text_col, min_chars).join(repeated, "key")
             .where(~F.col("id").eqNullSafe(F.col("owner")))
             .groupBy("id", "version").agg(F.sort_array(F.collect_set("position")).alias("dropped"))
             .select("id", "version", _kept_flags(F.col("dropped")).alias("flags"),
                     F.size("dropped").alias("n_dropped")))
    drops = written(drops, "dropped-lines").select(F.col("id").alias("drop_id"), F.col("version").alias("drop_version"),
                                                   "flags", "n_dropped")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("version"))
    same = F.col("id").eqNullSafe(F.col("drop_id")) & (F.col("version") == F.col("drop_version"))
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda _, i: F.coalesce(F.get(F.col("flags"), i), F.lit(True)))
    return rows.join(drops.hint("merge"), same, "left").select(
        F.col("id").alias(id_col), F.size(lines).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("flags").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"))
