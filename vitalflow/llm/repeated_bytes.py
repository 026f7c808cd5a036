"""Removing every byte that a long repeated string covers.

A string of ``length`` bytes counts as repeated if it also starts anywhere else in
the corpus.  The search is exact and distributed:

1. Each string has an anchor, the 64-byte window in it whose hash is smallest.
   Strings with the same anchor start next to each other and form a segment.
   Equal strings have equal anchors, so only segments that share an anchor can
   hold them.
2. Segments travel as digests first.  An anchor found once is done, and so is one
   whose segments are all equal: all their strings repeat.
3. For the other anchors, one text of every distinct segment is fetched.  Segments
   of an anchor meet in one task, which finds their repeated strings by interval
   expansion on a Burrows-Wheeler transform, block by block.
4. An anchor with more than ``block_segments`` distinct segments could outgrow a
   task.  Its segments are divided into ever smaller parts and compared by digest
   instead, which spreads over all tasks and gives the same answer.

Null texts count as empty.  Rows that repeat an id are texts of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from .hashing import mixed, prefix_hashes, span_hashes
from .interval_expansion import END, repeated_strings
from .shared import long_lists, map_texts, written
from .spans import cut_spans, text_version

ANCHOR = 64
_PLACE = np.uint64((1 << 28) - 1)
BLOCK_BYTES = 1 << 18


def segments(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """First and last string start, anchor hash and two digests of each segment of a text."""
    strings = len(text) - length + 1
    if strings < 1:
        return (np.zeros(0, np.int64),) * 5
    prefixes = prefix_hashes(text)
    starts = np.arange(len(text) - ANCHOR + 1)
    hashes = span_hashes(prefixes, starts, starts + ANCHOR)
    lowest, covered, window = (hashes & ~_PLACE) | starts.astype(np.uint64), 1, length - ANCHOR + 1
    while covered < window:
        step = min(covered, window - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    anchor = (lowest & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    last = np.append(first[1:], strings) - 1
    digest = span_hashes(prefixes, first, last + length)
    # The digest's second half also knows where the anchor lies and how long the segment is.
    shape = mixed((anchor[first] - first).astype(np.uint64) * np.uint64(1 << 20) + (last - first).astype(np.uint64))
    return first, last, hashes[anchor[first]], digest, mixed(digest * np.uint64(31) + shape)


def _segment_rows(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    def cut(texts: list[bytes]) -> list[pa.Array]:
        return [long_lists(list(column)) for column in zip(*(segments(t, length) for t in texts), strict=True)]

    names = ("first", "last", "anchor", "a", "b")
    rows = docs.select(F.col(id_col).alias("id"), text_version(text_col).alias("version"), F.col(text_col).alias("text"))
    lists = map_texts(rows, ", ".join(f"{n} array<long>" for n in names), cut)
    return lists.select("id", "version", F.explode(F.arrays_zip(*names)).alias("s")).select("id", "version", "s.*")


def _fetched(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """``anchor``, ``a``, ``b`` and the text (binary) of segments, each from the place given for it."""
    places = wanted.groupBy("place.id", "place.version").agg(
        F.collect_list(F.struct("anchor", "a", "b", "place.first", "place.last")).alias("parts"))
    texts = docs.select(F.col(id_col).alias("own_id"), text_version(text_col).alias("own_version"),
                        F.col(text_col).cast("binary").alias("text"))
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_version") == F.col("version"))
    part = texts.join(places.hint("merge"), same).select("text", F.explode("parts").alias("p"))
    return part.select("p.anchor", "p.a", "p.b", F.expr("substring(text, int(p.first + 1), int(p.last - p.first + %d))" % length)
                       .alias("segment")).dropDuplicates(["anchor", "a", "b"])


def _repeated_in_blocks(found: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``a``, ``b`` and the offsets of repeated strings, for segments with a text."""
    def solve(keys: list[tuple], texts: list[bytes]) -> pa.RecordBatch:
        repeated = repeated_strings(np.frombuffer(b"".join(t + bytes([END]) for t in texts), np.uint8), length)
        ends = np.cumsum([len(t) + 1 for t in texts])
        offsets = [np.flatnonzero(repeated[e - len(t) - 1: e - length]) for e, t in zip(ends, texts, strict=True)]
        columns = [pa.array(np.array(c, np.int64)) for c in zip(*keys, strict=True)]
        return pa.RecordBatch.from_arrays([*columns, long_lists(offsets)], names=["anchor", "a", "b", "offsets"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, size = [], [], 0
        for batch in batches:
            for *key, text in zip(*(batch.column(c).to_pylist() for c in range(4)), strict=True):
                if size >= BLOCK_BYTES and key[0] != keys[-1][0]:  # an anchor's segments stay together
                    yield solve(keys, texts)
                    keys, texts, size = [], [], 0
                keys.append(key)
                texts.append(text)
                size += len(text)
        if keys:
            yield solve(keys, texts)

    return found.select("anchor", "a", "b", "segment").repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(blocks, "anchor long, a long, b long, offsets array<long>")


def _parts(text: bytes, anchor: int, low: int, high: int, width: int, length: int) -> tuple[np.ndarray, ...]:
    """First and last offset, core hash and digest of the parts of a segment.

    A part holds strings whose distance to the anchor falls into the same ``width``
    places; its core is what they all have in common.
    """
    prefixes = prefix_hashes(text)
    places = np.arange(len(text) - ANCHOR + 1)
    at = int(np.argmax(span_hashes(prefixes, places, places + ANCHOR) == np.int64(anchor).view(np.uint64)))
    offsets = np.arange(low, high + 1)
    part = (offsets - at) // width
    begins = np.append(True, part[1:] != part[:-1])
    first, part = offsets[begins], part[begins]
    last = np.append(first[1:] - 1, high)
    core = span_hashes(prefixes, at + (part + 1) * width - 1, at + part * width + length)
    core = mixed(core * np.uint64(31) + part.astype(np.uint64))
    return first, last, core, span_hashes(prefixes, first, last + length)


def _repeated_by_parts(found: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``a``, ``b``, ``low``, ``high``: ranges of repeated strings, by narrowing segments down.

    Parts with a core of their own hold no repeated string; parts that are all equal
    hold nothing else.  Only the others are divided further, down to single strings.
    """
    def divide(width: int):
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch.to_pylist()
                parts = [_parts(r["segment"], r["anchor"], r["low"], r["high"], width, length) for r in rows]
                row = pa.array(np.repeat(np.arange(len(rows)), [len(p[0]) for p in parts]))
                columns = [pa.array(np.concatenate(c).astype(np.uint64).view(np.int64)) for c in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).take(row) for c in ("anchor", "a", "b")), *columns],
                                                 names=["anchor", "a", "b", "low", "high", "core", "digest"])
        return cut

    key = ["anchor", "a", "b"]
    todo = found.select(*key, "segment", F.lit(0).cast("long").alias("low"),
                        (F.octet_length("segment") - length).cast("long").alias("high"))
    done = todo.select(*key, "low", "high").limit(0)
    for width in (64, 8, 1):
        parts = todo.mapInArrow(divide(width), "anchor long, a long, b long, low long, high long, core long, digest long")
        parts = written(parts, "parts")
        shared = parts.groupBy("core").agg(F.count(F.lit(1)).alias("n"), (F.min("digest") == F.max("digest")).alias("equal"))
        parts = written(parts.join(written(shared.where("n > 1"), "shared-parts").hint("merge"), "core"), "parts")
        done = done.unionAll(parts.where("equal").select(*key, "low", "high"))
        todo = found.select(*key, "segment").join(parts.where("not equal").select(*key, "low", "high").hint("merge"), key)
    return done


@F.pandas_udf(ArrayType(IntegerType()))
def _covered(starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Start and end of each maximal run that the given ranges cover, one after the other."""
    def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        order = np.argsort(a)
        a, reach = a[order], np.maximum.accumulate(b[order])
        gap = a[1:] > reach[:-1]
        return np.column_stack([a[np.append(True, gap)], reach[np.append(gap, True)]]).ravel()

    return pd.Series([merge(np.asarray(a), np.asarray(b)) for a, b in zip(starts, ends, strict=True)], dtype=object)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                   block_segments: int = 2000) -> DataFrame:
    """``id``, ``version``, ``starts``, ``ends``: the bytes that repeated strings cover, per text that has any."""
    rows = _segment_rows(docs, id_col, text_col, length)
    digest = F.struct("a", "b")
    shared = written(rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min(digest) == F.max(digest)).alias("equal"))
                     .where("n > 1").select("anchor", "equal"), "shared-anchors")
    rows = written(rows.join(shared.hint("merge"), "anchor"), "segments")
    distinct = written(rows.where("not equal").groupBy("anchor", "a", "b").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(F.col("id").isNull(), "id", "version", "first", "last")).alias("place")),
        "distinct-segments")
    large = written(distinct.groupBy("anchor").count().where(F.col("count") > block_segments).select("anchor"), "large-anchors")
    found = written(_fetched(docs, distinct, id_col, text_col, length), "segment-texts")
    offsets = _repeated_in_blocks(found.join(large, "anchor", "left_anti"), length)
    # Runs of neighbouring offsets, as ranges of string starts within the segment.
    run = F.transform("offsets", lambda x, i: x - i)
    ranges = offsets.where(F.size("offsets") > 0).select("anchor", "a", "b", F.explode(F.arrays_zip(
        F.col("offsets").alias("offset"), run.alias("run"))).alias("o")).groupBy("anchor", "a", "b", "o.run").agg(
        F.min("o.offset").alias("low"), F.max("o.offset").alias("high"))
    by_parts = _repeated_by_parts(found.join(large, "anchor", "left_semi"), length)
    single = written(ranges.select("anchor", "a", "b", "low", "high").unionAll(by_parts), "ranges")

    whole = rows.where("equal").select("id", "version", "first", "last").unionAll(
        rows.where("not equal").join(distinct.where("n > 1").select("anchor", "a", "b").hint("merge"), ["anchor", "a", "b"])
        .select("id", "version", "first", "last"))
    partly = rows.where("not equal").join(single.hint("merge"), ["anchor", "a", "b"]).select(
        "id", "version", (F.col("first") + F.col("low")).alias("first"), (F.col("first") + F.col("high")).alias("last"))
    covered = whole.unionAll(partly).groupBy("id", "version").agg(
        F.collect_list("first").alias("starts"), F.collect_list(F.col("last") + length).alias("ends")) \
        .select("id", "version", _covered("starts", "ends").alias("runs"))
    return covered.select("id", "version", F.filter("runs", lambda _, i: i % 2 == 0).alias("starts"),
                          F.filter("runs", lambda _, i: i % 2 == 1).alias("ends"))


def drop_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                        block_segments: int = 2000) -> DataFrame:
    """One row per input row: id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary: the bytes left)."""
    spans = written(repeated_spans(docs, id_col, text_col, length, block_segments), "repeated-spans")
    cut = cut_spans(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), spans, "id", "text")
    return cut.select(F.col("id").alias(id_col), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                      F.col("__removed").alias("n_removed"), F.col("__spans").alias("n_spans"), F.col("__kept").alias("kept"))
