"""Byte-level BPE token ids."""

from __future__ import annotations

import base64

import tiktoken
from pyspark.sql import SparkSession

# The one token that the vocabulary's tokenizer finds by name in texts; its id follows the ranked ones.
END_OF_TEXT = "<|endoftext|>"
# How the tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_file(spark: SparkSession, path: str) -> bytes:
    """A vocabulary file: from the driver's disk, or from a store that Spark reads if the path is a URL."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    with open(path, "rb") as file:
        return file.read()


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A rank file: per line a token in base64 and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, read_file(spark, path).splitlines())}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """The tokenizer of a vocabulary."""
    named = {END_OF_TEXT: max(ranks.values()) + 1}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=named)
