"""Substring deduplication by content-defined chunks.

A gear hash rolls over the bytes of each text; a chunk ends where the hash meets
a fixed condition.  The bits tested depend on the last 16 bytes alone, so text
inserted before a passage moves its chunk borders along with it, and the same
passage yields the same chunks wherever it stands.  Of each chunk the first
occurrence stays (smallest id, then position).  Later ones are cut where they
form a run of at least ``min_bytes``, which leaves short phrases alone.

Chunks travel as 128-bit digests with their places.  Counting them is a partial
aggregate, and occurrences find their chunk's first place by a join with a
stored table, so a passage found in a third of all texts is no bottleneck.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import BYTE_VALUES
from .shared import map_texts, written
from .spans import cut_spans, text_version

MIN_CHUNK, MAX_CHUNK, BORDER_BITS = 16, 256, 5
_GEAR = (BYTE_VALUES >> np.uint64(48)).astype(np.uint16)


def gear_hashes(data: bytes) -> np.ndarray:
    """The gear hash after each byte, ``h = 2 h + gear[byte]``, in 16 bits: older bytes are shifted out."""
    h = _GEAR[np.frombuffer(data, np.uint8)]
    step = 1
    while step < 16:  # doubles the number of bytes that each value covers
        h[step:] += h[:-step] << np.uint16(step)
        step *= 2
    return h


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of a UTF-8 text end; no chunk splits a character."""
    border = (gear_hashes(data) >> np.uint16(16 - BORDER_BITS)) == 0
    ends, start = [], 0
    for end in (np.flatnonzero(border) + 1).tolist() + [len(data)]:
        while end - start > MAX_CHUNK:
            start = _next_character(data, start + MAX_CHUNK)
            ends.append(start)
        if end - start >= MIN_CHUNK or end == len(data):
            start = _next_character(data, end)
            ends.append(start)
    return ends if data else []


def _next_character(data: bytes, at: int) -> int:
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at += 1
    return at


def _chunks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``version``, ``start``, ``end`` and digest (``a``, ``b``) of every chunk."""
    def cut(texts: list[bytes]) -> list[pa.Array]:
        counts, ends, digests = [0], [], []
        for text in texts:
            own = sorted(set(chunk_ends(text)))
            ends += own
            counts.append(len(ends))
            digests += [xxhash.xxh3_128_digest(text[a:b]) for a, b in zip([0, *own], own)]
        offsets = pa.array(counts, pa.int32())
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        return [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in
                (np.array(ends, np.int32), np.ascontiguousarray(halves[:, 0]), np.ascontiguousarray(halves[:, 1]))]

    rows = docs.select(F.col(id_col).alias("id"), text_version(text_col).alias("version"), F.col(text_col).alias("text"))
    lists = map_texts(rows, "ends array<int>, a array<long>, b array<long>", cut)
    starts = F.concat(F.array(F.lit(0)), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))))
    each = F.explode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"), "a", "b"))
    return lists.where(F.size("ends") > 0).select("id", "version", each.alias("c")).select("id", "version", "c.*")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 80) -> DataFrame:
    """What to cut: ``id``, ``version``, ``starts``, ``ends`` (sorted, disjoint) per text that repeats earlier chunks."""
    chunks = _chunks(docs, id_col, text_col)
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "version", "start")
    repeated = written(chunks.groupBy("a", "b").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
                       .where("n > 1").select("a", "b", "first"), "repeated-chunks")
    later = chunks.join(repeated, ["a", "b"]).where(place != F.col("first"))
    found = later.groupBy("id", "version").agg(F.collect_set("start").alias("starts"), F.collect_set("end").alias("ends"))
    # Chunks that follow one another share a border; the other borders are those of the runs.
    runs = F.arrays_zip(F.sort_array(F.array_except("starts", "ends")).alias("start"),
                        F.sort_array(F.array_except("ends", "starts")).alias("end"))
    found = found.select("id", "version", F.filter(runs, lambda r: r["end"] - r["start"] >= min_bytes).alias("runs"))
    found = found.where(F.size("runs") > 0)
    return found.select("id", "version", F.col("runs.start").alias("starts"), F.col("runs.end").alias("ends"))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 80) -> DataFrame:
    """The documents with later occurrences of repeated passages cut out of their texts.

    All columns stay; ``n_removed`` (bytes) and ``n_spans`` are added in place of
    any columns of these names.  A null text stays null.  Texts that occur whole in
    an earlier row become empty.
    """
    spans = written(repeated_passages(docs, id_col, text_col, min_bytes), "passages")
    docs = docs.drop("n_removed", "n_spans")
    cut = cut_spans(docs, spans, id_col, text_col)
    text = F.when(F.col(text_col).isNotNull(), F.col("__kept").cast("string"))
    return cut.select(*[text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns],
                      F.col("__removed").alias("n_removed"), F.col("__spans").alias("n_spans"))
