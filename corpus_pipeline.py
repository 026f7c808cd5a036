"""Prepare a document corpus for training: filter, deduplicate, pack.

Each stage takes (spark, docs, folder): the documents its predecessor kept and
the folder of the tables beside them.  All but the last return documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from vitalflow.llm.chunk_dedup import drop_repeated_passages
from vitalflow.llm.exact_dedup import drop_duplicates
from vitalflow.llm.near_dedup import drop_near_duplicates
from vitalflow.llm.packing import pack
from vitalflow.llm.quality_rules import drop_low_quality
from vitalflow.llm.shared import scratch_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a base rule or read unlike those labelled good."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")
    return drop_low_quality(docs, trusted)


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates (five-word shingles, similarity 0.8)."""
    return drop_near_duplicates(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that earlier documents hold out of the texts."""
    return drop_repeated_passages(docs).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents' tokens out in training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("passage dedup", passage_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = f"{scratch_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{step}")
        docs = spark.read.parquet(f"{target}/{step}")
    return docs
