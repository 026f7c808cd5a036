"""Exact deduplication by progressive refinement.

Texts are equal when they agree after all white space is deleted.  Groups are
refined in steps, so that only texts that can still have an equal are hashed in
full:

1. one scan measures each text (length and a hash of its first characters) and
   counts the rows of every (length, prefix hash);
2. texts whose pair occurs more than once are hashed in full, and each digest's
   rows are reduced to the one that stays;
3. rows find their group by digest.

All reductions are partial aggregates, so a group holding a third of the rows
sends one row per task; the join back to the rows reads its small side from
storage, which lets adaptive execution split a hot digest.

Nulls: a null text equals the empty text.  A null id sorts after all others.
Rows that repeat an id count as rows of their own; :func:`drop_duplicates`
still keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import without_white_space, written


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text without white space; null counts as empty."""
    return F.sha2(without_white_space(F.coalesce(text, F.lit(""))), 256)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = 64) -> DataFrame:
    """One row per text that more than one row holds.

    Returns ``text_sha256``, ``keep_id`` (the row with the most code points in
    its original text, then the smallest id), ``group_size`` and ``keep_rows``
    (how many rows are equally good: above one only where ids repeat).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    squeezed = without_white_space(text)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(squeezed).alias("length"),
                       F.xxhash64(F.substring(squeezed, 1, prefix_chars)).alias("prefix"))
    shared = written(rows.groupBy("length", "prefix").count().where("count > 1").select("length", "prefix"),
                     "shared-prefixes")
    best = F.min(F.struct((-F.col("points")).alias("points"), F.col("id").isNull().alias("no_id"), "id")).alias("best")
    hashed = rows.join(shared, ["length", "prefix"], "left_semi").select(
        text_digest(F.col("text")).alias("text_sha256"), "id", F.length("text").alias("points"))
    per_id = hashed.groupBy("text_sha256", "id", "points").count()
    groups = per_id.groupBy("text_sha256").agg(
        best, F.sum("count").alias("group_size"),
        F.min_by("count", F.struct((-F.col("points")).alias("points"), F.col("id").isNull().alias("no_id"), "id"))
        .alias("keep_rows"))
    return groups.where("group_size > 1").select("text_sha256", F.col("best.id").alias("keep_id"), "group_size",
                                                 "keep_rows")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    groups = written(duplicate_groups(docs, id_col, text_col), "duplicate-groups")
    rows = docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("text_sha256"))
    single = F.col("group_size").isNull()
    return rows.join(groups, "text_sha256", "left").select(
        F.col("id").alias(id_col),
        F.when(single, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row of every group of equal texts, all columns unchanged."""
    groups = written(duplicate_groups(docs, id_col, text_col), "duplicate-groups").select(
        F.col("text_sha256").alias("__digest"), F.col("keep_id").alias("__keep_id"), F.col("keep_rows").alias("__rows"))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    marked = docs.withColumn("__digest", text_digest(F.col(text_col))).join(groups.hint("merge"), "__digest", "left")
    stays = marked.where(F.col("__rows").isNull() | F.col(id_col).eqNullSafe(F.col("__keep_id")))
    if groups.where("__rows > 1").isEmpty():
        return stays.select(*columns)
    # Some rows repeat both id and text: the longest text, then the largest row, stays.
    longest = F.struct(F.length(text_col), F.struct(*columns).alias("row"))
    one = stays.where("__rows > 1").groupBy("__digest").agg(F.max(longest).alias("best")).select("best.row.*")
    return stays.where("__rows is null or __rows = 1").select(*columns).unionByName(one)
