"""Packing token sequences of fixed length with little padding.

Documents are cut into full sequences and a remainder.  Remainders are packed by
cutting-stock column generation over their length histogram: a linear program
says how often to use each pattern (a combination of length classes that fits one
sequence), and a knapsack dynamic program finds the pattern worth adding next.
Rounded-down patterns, and first-fit patterns for what rounding leaves, cover
every remainder.  Remainders ranked within their class take the pattern slots in
order, by arithmetic on the rank.

Only the histogram (``length / GRID`` classes) reaches the Spark driver, so the
plan costs the same for any number of documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shared import written
from .tokens import encoding, read_ranks

GRID = 8  # tokens per length class


def best_pattern(values: np.ndarray) -> tuple[float, np.ndarray]:
    """The combination of classes 1..n (sizes in grid units) of total size n at most with the highest value."""
    n = len(values)
    best, last = np.zeros(n + 1), np.zeros(n + 1, np.int64)
    for room in range(1, n + 1):
        gains = best[room - 1:: -1] + values[:room]
        last[room] = np.argmax(gains) + 1
        best[room] = gains[last[room] - 1]
        if best[room - 1] >= best[room]:
            best[room], last[room] = best[room - 1], 0
    pattern, room = np.zeros(n, np.int64), n
    while room:
        if last[room]:
            pattern[last[room] - 1] += 1
            room -= last[room]
        else:
            room -= 1
    return best[n], pattern


def _first_fit(left: np.ndarray, whole: bool) -> tuple[np.ndarray, float]:
    """Largest classes first into one sequence, and how often ``left`` can feed that pattern."""
    pattern, room = np.zeros(len(left), np.int64), len(left)
    for c in np.flatnonzero(left > 0)[::-1]:
        take = room // (c + 1)
        pattern[c] = min(left[c], take) if whole else take
        room -= pattern[c] * (c + 1)
        if not room:
            break
    used = pattern > 0
    times = left[used] / pattern[used]
    return pattern, float(np.floor(times).min() if whole else times.min())


def _times(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return (matrix * vector).sum(axis=1)


def _exchange(inverse: np.ndarray, direction: np.ndarray, place: int) -> None:
    """Update a basis inverse after the column at ``place`` gave way to the one with this ``direction``."""
    row = inverse[place] / direction[place]
    inverse -= np.outer(direction, row)
    inverse[place] = row


def cutting_patterns(demand: np.ndarray, gap: float = 2e-3, rounds: int = 1000) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often the linear program uses them to cover ``demand`` items of classes 1..n.

    Starts from first-fit patterns.  Each of them uses up one class, so they form a
    basis.  Stops when the sequences are within ``gap`` of a lower bound.
    """
    n, classes = len(demand), np.flatnonzero(demand)
    if not len(classes):
        return []
    left, basis = demand.astype(float), {}
    while (left > 0).any():
        pattern, times = _first_fit(left, whole=False)
        used = np.flatnonzero(pattern)
        spent = used[np.argmin(left[used] / pattern[used])]
        left = np.maximum(left - times * pattern, 0)
        left[spent] = 0
        basis[spent] = pattern
    # Classes that ran out together with another one keep a pattern of their own.
    patterns = [np.where(np.arange(n) == c, n // (c + 1), 0) for c in classes]
    inverse = np.diag([1.0 / p[c] for p, c in zip(patterns, classes, strict=True)])
    for place, c in enumerate(classes):
        if c in basis:
            patterns[place] = basis[c]
            _exchange(inverse, _times(inverse, basis[c][classes]), place)
    uses = np.maximum(_times(inverse, demand[classes]), 0)
    least = (demand * np.arange(1, n + 1)).sum() / n
    for _ in range(rounds):
        if uses.sum() <= (1 + gap) * least:
            break
        prices = np.zeros(n)
        prices[classes] = np.maximum(inverse.sum(axis=0), 0)
        value, pattern = best_pattern(prices)
        if value <= 1 + gap:
            break
        direction = _times(inverse, pattern[classes])
        rising = direction > 1e-9
        leave = int(np.argmin(np.where(rising, uses / np.where(rising, direction, 1), np.inf)))
        patterns[leave] = pattern
        _exchange(inverse, direction, leave)
        uses = np.maximum(_times(inverse, demand[classes]), 0)
    return list(zip(patterns, uses, strict=True))


def plan(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns with whole numbers of uses that hold exactly ``demand`` items of each class."""
    left, chosen = demand.astype(np.int64).copy(), []
    for pattern, uses in sorted(cutting_patterns(demand), key=lambda x: -x[1]):
        used = pattern > 0
        times = int(min(np.floor(uses + 1e-6), (left[used] // pattern[used]).min())) if used.any() else 0
        if times > 0:
            left -= times * pattern
            chosen.append((pattern, times))
    while left.any():  # the few items that rounding leaves
        pattern, times = _first_fit(left, whole=True)
        left -= int(times) * pattern
        chosen.append((pattern, int(times)))
    return chosen


def _pieces(docs: DataFrame, id_col: str, text_col: str, length: int, vocabulary: str, end_id: int) -> DataFrame:
    """Per piece: ``id``, ``row`` (tells repeated ids apart), ``start``, ``length``, ``ids_crc32``, ``doc_tokens``."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, vocabulary))
    end = np.array([end_id], "<u4").tobytes()
    shared: list = []  # one tokenizer per Python process

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not shared:
            shared.append(encoding(ranks.value))
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch, source, out = whole.slice(at, 512), [], []
                for k, text in enumerate(batch.column(2).to_pylist()):
                    ids = shared[0].encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes() + end
                    for start in range(0, len(ids), 4 * length):
                        piece = ids[start: start + 4 * length]
                        source.append(k)
                        out.append((start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                columns = np.array(out, np.int64).reshape(-1, 4).T.copy()
                keys = [batch.column(c).take(pa.array(source, pa.int64())) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, columns)],
                                                 names=["id", "row", "start", "length", "ids_crc32", "doc_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    schema = rows.select("id", "row", *[F.lit(0).cast("long").alias(c) for c in ("start", "length", "ids_crc32", "doc_tokens")]).schema
    return rows.mapInArrow(cut, schema)


def pack(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", length: int = 2048,
         end_id: int = 1, shards: int = 64) -> DataFrame:
    """One row per piece: id, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``vocabulary`` is the path of a byte-level BPE rank file.  A document is its
    token ids and then ``end_id``; a null text is ``end_id`` alone.  Pieces of a
    sequence follow one another from offset 0.  ``shards`` splits the ranking of
    one length class over tasks.  ``length`` is a multiple of 8.
    """
    pieces = written(_pieces(docs, id_col, text_col, length, vocabulary, end_id), "pieces")
    size_class = F.ceil(F.col("length") / GRID).cast("int")
    shard = F.pmod(F.xxhash64("id", "row", "start"), F.lit(shards)).cast("int")
    ranked = pieces.withColumns({"class": size_class, "shard": shard})
    counts = ranked.groupBy("class", "shard").count().toPandas()  # classes x shards rows at most
    table = np.zeros((length // GRID + 1, shards), np.int64)
    table[counts["class"], counts["shard"]] = counts["count"]
    first_rank = np.cumsum(table, axis=1) - table

    # Slots of a class: runs of (first rank, first sequence, items per sequence), one for each pattern.
    full = int(table[-1].sum())
    slots, ranks, sequence = [(length // GRID, 0, 0, 1)], np.zeros(length // GRID, np.int64), full
    remainders = np.append(table[1:-1].sum(axis=1), 0)  # full sequences need no plan
    for pattern, times in plan(remainders):
        for c in np.flatnonzero(pattern):
            slots.append((int(c) + 1, int(ranks[c]), sequence, int(pattern[c])))
            ranks[c] += times * pattern[c]
        sequence += times
    offsets = {(c, s): int(first_rank[c, s]) for c, s in zip(*np.nonzero(table), strict=True)}
    return _placed(ranked, slots, offsets).withColumnRenamed("id", id_col)


def _placed(ranked: DataFrame, slots: list[tuple[int, int, int, int]], offsets: dict[tuple[int, int], int]) -> DataFrame:
    """Give every ranked piece its sequence and its place there."""
    by_class: dict[int, np.ndarray] = {}
    for c in {s[0] for s in slots}:
        by_class[c] = np.array(sorted(s[1:] for s in slots if s[0] == c), np.int64)
    spark = ranked.sparkSession
    plan_table = spark.sparkContext.broadcast((by_class, offsets))  # bounded by classes, patterns and shards

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, starts = plan_table.value
        for batch in batches:
            classes, shards, ranks = (np.array(batch.column(c)) for c in ("class", "shard", "rank"))
            sequences = np.zeros(len(classes), np.int64)
            for c in np.unique(classes):
                own = np.flatnonzero(classes == c)
                rank = ranks[own] + np.array([starts[c, s] for s in shards[own]], np.int64)
                run = runs[c][np.searchsorted(runs[c][:, 0], rank, side="right") - 1]
                sequences[own] = run[:, 1] + (rank - run[:, 0]) // run[:, 2]
            keep = [batch.column(c) for c in ("id", "row", "start", "length", "ids_crc32", "doc_tokens")]
            yield pa.RecordBatch.from_arrays([*keep, pa.array(sequences)], names=[*KEPT, "sequence_id"])

    in_shard = Window.partitionBy("class", "shard").orderBy("id", "row", "start")
    numbered = ranked.withColumn("rank", (F.row_number().over(in_shard) - 1).cast("long"))
    schema = numbered.select(*KEPT, F.lit(0).cast("long").alias("sequence_id")).schema
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "id", "row", "start")
    offset = F.sum("length").over(in_sequence.rowsBetween(Window.unboundedPreceding, -1))
    return numbered.mapInArrow(place, schema).withColumn("offset", F.coalesce(offset, F.lit(0)).cast("long")).drop("row")


KEPT = ("id", "row", "start", "length", "ids_crc32", "doc_tokens")
