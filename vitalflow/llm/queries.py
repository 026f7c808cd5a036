"""The corpus operators applied to a folder of Parquet tables: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import chunk_dedup, exact_dedup, line_dedup, near_dedup, packing, periodic_runs, pieces, quality_classifier, secret_scan, toxicity
from . import repeated_bytes as repeated_strings


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to earlier documents, with a digest of the text left."""
    left = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages that earlier documents hold, and how much that removes."""
    docs = _table(spark, folder, "documents")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    cut = chunk_dedup.drop_repeated_passages(docs.select("doc_id", size.alias("n_bytes"), "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "text")


def packed_sequences(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(_table(spark, folder, "documents"), vocabulary)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is abusive."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text."""
    return quality_classifier.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def encoded_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Every document as piece ids."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_pieces(_table(spark, folder, "documents"), model)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document lie in strings of 400 bytes that occur elsewhere, with a digest and the text of the rest.

    A cut may fall inside a character; what is left of it shows as U+FFFD in the text.
    """
    cut = repeated_strings.drop_repeated_bytes(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """How much each document repeats itself: its runs, the one with most repetitions, and digests of runs and rest."""
    found = periodic_runs.periodic_runs(docs)
    most = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials: those certain alone, and those that belong together."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    certain = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.CERTAIN))
    return found.select("doc_id", *map(number, secret_scan.CERTAIN), F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
