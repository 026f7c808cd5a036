"""Mining hard negatives: for an anchor and a similar row of its class, the most similar rows of other classes.

Scores are integer inner products of quantised vectors, so they are exact and ties are
real.  Anchors are compared with all rows in packs: a pack of rows meets a pack of
anchors in one task, which returns its best few per anchor; the best of all packs
follow from these.  Most scores need not be computed:

1. Every vector's angles to some reference directions are stored.  The rows are dealt
   into packs by their nearest reference and the angle to it, so a window of
   neighbouring rows covers a narrow range of angles.
2. By the triangle inequality, an anchor's angle to a row is at least the difference and
   at most the sum of their angles to any reference.  The narrowest interval over all
   references, times the norms, bounds the scores of a window.
3. Only windows whose bounds overlap the scores looked for are scored.

Rows without an id or label, without a vector, or with a null or non-finite component take
no part.  Of rows that repeat an id, the smallest (by label, then vector) counts.  Shorter
vectors are filled with zeros, and quantised components are held to 64-bit integers, as
are scores.  Columns of any other name are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared import written

PACK_ROWS = 2048
PACK_ANCHORS = 1024
SHARES = 64  # into which the packs of rows are dealt; each holds a copy of all anchors
WINDOW = 64
REFERENCES = 16  # reference directions: the vectors whose ids hash lowest
_LOWEST = np.iinfo(np.int64).min
_EXACT = 2.0 ** 53


def quantised(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` (integer components) of the rows that take part, one per id."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = float(2 ** 63 - 1024)
    whole = F.transform(vector_col, lambda x: F.floor(
        F.greatest(F.lit(-largest), F.least(F.lit(largest), x.cast("double") * scale))).cast("long"))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & usable)
    return rows.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.min(F.struct(F.col(label_col).cast("long").alias("label"), whole.alias("vector"))).alias("row")).select("id", "row.*")


@dataclass
class Pack:
    """Some vectors with their ids, labels and angles to the references, and ranges of scores looked for."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    angles: np.ndarray
    ranges: np.ndarray  # per positive: its id and score, the lowest score looked for, and how many scores from there

    @classmethod
    def read(cls, parts: list[bytes]) -> Pack:
        ids, labels, vectors, angles, ranges = parts
        ids = np.frombuffer(ids, np.int64)
        return cls(ids, np.frombuffer(labels, np.int64), np.frombuffer(vectors, np.int64).reshape(len(ids), -1),
                   np.frombuffer(angles).reshape(len(ids), -1), np.frombuffer(ranges, np.int64).reshape(len(ids), -1, 4))

    @property
    def norms(self) -> np.ndarray:
        return np.linalg.norm(self.vectors.astype(float), axis=1)


PARTS = ("ids", "labels", "vectors", "angles", "ranges")


def filled(lists: pa.Array, width: int) -> np.ndarray:
    """A row of ``width`` integers per list; shorter lists end in zeros."""
    out = np.zeros((len(lists), width), np.int64)
    sizes = np.array([len(x) if x.is_valid else 0 for x in lists], np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def angles_between(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of every vector to every reference; zero vectors count as orthogonal to all."""
    def unit(rows: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
        return rows / np.where(norms > 0, norms, 1)
    return np.arccos(np.clip(unit(vectors) @ unit(references).T, -1, 1))


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products as 64-bit integers, exact as long as they fit."""
    bound = np.abs(anchors.astype(float)).max(initial=0) * np.abs(rows.astype(float)).max(initial=0) * anchors.shape[1]
    if bound < _EXACT:
        return (anchors.astype(float) @ rows.astype(float).T).astype(np.int64)
    exact = anchors.astype(object) @ rows.astype(object).T
    return np.clip(exact, _LOWEST + 1, -(_LOWEST + 1)).astype(np.int64)


def window_bounds(anchors: Pack, rows: Pack) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible score of every anchor (down) with the rows of every window (across)."""
    edges = np.arange(0, len(rows.ids), WINDOW)
    nearest, farthest = (f.reduceat(rows.angles, edges, axis=0) for f in (np.minimum, np.maximum))
    small, large = (f.reduceat(rows.norms, edges) for f in (np.minimum, np.maximum))
    shape = len(anchors.ids), len(edges)
    least, most = np.zeros(shape), np.full(shape, np.pi)
    for own, low, high in zip(anchors.angles.T, nearest.T, farthest.T, strict=True):
        own = own[:, None]
        least = np.maximum(least, np.maximum(own - high, low - own))
        # Angles add up to at most half a turn; beyond it, the way round the other side is shorter.
        most = np.minimum(most, np.where(own + high <= np.pi, own + high, np.where(own + low >= np.pi, 2 * np.pi - own - low, np.pi)))
    norms = anchors.norms[:, None]
    slack = 1 + 1e-6 * norms * large  # more than rounding can add up to
    highest, lowest = np.cos(least), np.cos(np.minimum(most, np.pi))
    return (np.floor(norms * np.where(lowest > 0, small, large) * lowest - slack),
            np.ceil(norms * np.where(highest > 0, large, small) * highest + slack))


def scored(anchors: Pack, rows: Pack, needed: np.ndarray) -> np.ndarray:
    """Scores of anchors with the rows of the windows they need; the lowest integer elsewhere."""
    out = np.full((len(anchors.ids), len(rows.ids)), _LOWEST)
    for k in range(needed.shape[1]):
        who = np.flatnonzero(needed[:, k])
        if len(who):
            at = slice(k * WINDOW, (k + 1) * WINDOW)
            out[who, at] = scores(anchors.vectors[who], rows.vectors[at])
    return out


def best(values: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest values of each row (ties: smaller id); lowest integers never count."""
    by_id = np.argsort(ids)
    values = values[:, by_id]
    if count < values.shape[1]:
        # The last value that still counts; of its equals, those with small ids fill up the places left.
        last = -np.partition(-np.maximum(values, _LOWEST + 1), count - 1, axis=1)[:, count - 1: count]
        above, equal = values > last, values == last
        chosen = above | (equal & (np.cumsum(equal, axis=1) <= count - above.sum(axis=1, keepdims=True)))
    else:
        chosen = np.ones(values.shape, bool)
    row, column = np.nonzero(chosen & (values != _LOWEST))
    return row, by_id[column]


def best_positives(anchors: Pack, rows: Pack, count: int) -> pa.RecordBatch:
    """Each anchor's highest scores among the other rows of its label."""
    lowest, highest = window_bounds(anchors, rows)
    windows = np.arange(len(rows.ids)) // WINDOW
    labels, label = np.unique(np.concatenate([rows.labels, anchors.labels]), return_inverse=True)
    members = np.zeros((lowest.shape[1], len(labels)), np.int64)
    np.add.at(members, (windows, label[: len(rows.ids)]), 1)
    of_label = members[:, label[len(rows.ids):]].T
    # Enough rows of the label (the anchor itself may be one) surely reach this score.
    order = np.argsort(-lowest, axis=1)
    enough = np.take_along_axis(of_label, order, axis=1).cumsum(axis=1) > count
    reached = np.take_along_axis(np.take_along_axis(lowest, order, axis=1), enough.argmax(axis=1)[:, None], axis=1)
    needed = (of_label > 0) & ((highest >= reached) | ~enough.any(axis=1, keepdims=True))
    values = scored(anchors, rows, needed)
    values[(anchors.labels[:, None] != rows.labels) | (anchors.ids[:, None] == rows.ids)] = _LOWEST
    row, column = best(values, rows.ids, count)
    return _batch(anchor_id=anchors.ids[row], positive_id=rows.ids[column], score=values[row, column])


def best_negatives(anchors: Pack, rows: Pack, count: int) -> pa.RecordBatch:
    """For each anchor and positive: the highest scores of other labels in the range looked for."""
    lowest, highest = window_bounds(anchors, rows)
    positive, score, low, size = (anchors.ranges[:, :, k] for k in range(4))
    high = low + size - 1
    needed = ((highest[:, :, None] >= low[:, None]) & (lowest[:, :, None] <= high[:, None]) & (size > 0)[:, None]).any(axis=2)
    values = scored(anchors, rows, needed)
    values[anchors.labels[:, None] == rows.labels] = _LOWEST
    parts = []
    for k in range(positive.shape[1]):
        inside = (values >= low[:, k: k + 1]) & (values <= high[:, k: k + 1]) & (size[:, k: k + 1] > 0)
        row, column = best(np.where(inside, values, _LOWEST), rows.ids, count)
        parts.append((anchors.ids[row], positive[row, k], score[row, k], rows.ids[column], values[row, column]))
    names = ("anchor_id", "positive_id", "positive_score", "negative_id", "score")
    return _batch(**dict(zip(names, map(np.concatenate, zip(*parts, strict=True)), strict=True)))


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns.values()], names=list(columns))


def _packed(rows: DataFrame, references: np.ndarray, size: int, positives: int = 0) -> DataFrame:
    """Rows (``id``, ``label``, ``vector``, ``ranges``) as packs of at most ``size``, in the order given."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, size):
                ids, labels, vectors, ranges = whole.slice(at, size).columns
                vectors = filled(vectors, references.shape[1])
                parts = [ids.to_numpy(), labels.to_numpy(), vectors, angles_between(vectors, references), filled(ranges, 4 * positives)]
                yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in parts], names=PARTS)

    return rows.select("id", "label", "vector", "ranges").mapInArrow(pack, ", ".join(f"{part} binary" for part in PARTS))


def _compared(anchors: DataFrame, rows: DataFrame, packs: int, function: Callable[[Pack, Pack], pa.RecordBatch], result: str) -> DataFrame:
    """What ``function`` returns for every pack of anchors with every pack of rows.

    The packs of rows (about ``packs``) are dealt into shares, and each pack of anchors is copied to
    every share.  The copies grow with the table, so they are shuffled and never broadcast.
    """
    shares = min(packs, SHARES)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                yield function(Pack.read(pair[:len(PARTS)]), Pack.read(pair[len(PARTS):]))

    copies = anchors.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
    dealt = rows.select(F.pmod(F.xxhash64("ids"), F.lit(shares)).alias("share"), *[F.col(part).alias(f"row_{part}") for part in PARTS])
    return copies.hint("merge").join(dealt, "share").select(*PARTS, *[f"row_{part}" for part in PARTS]).mapInArrow(compare, result)


def _first(rows: DataFrame, keys: list[str], id_col: str, count: int) -> DataFrame:
    """The ``count`` highest scores per key with their ``rank``; Spark keeps as many per task before the shuffle."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), id_col)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _by_angle(rows: DataFrame, references: np.ndarray, packs: int) -> DataFrame:
    """The rows in order of their nearest reference and the angle to it, so that neighbours lie in similar directions."""
    @F.pandas_udf("reference int, angle double")
    def place(vectors: pd.Series) -> pd.DataFrame:
        angles = angles_between(filled(pa.array(vectors, pa.list_(pa.int64())), references.shape[1]), references)
        return pd.DataFrame({"reference": angles.argmin(axis=1).astype(np.int32), "angle": angles.min(axis=1)})

    order = ["place.reference", "place.angle", "id"]
    return rows.withColumn("place", place("vector")).repartitionByRange(packs, *order).sortWithinPartitions(*order)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", *, scale: int = 256, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Anchors are the rows for which ``is_anchor`` (over the column ``id``) holds.  Each one's
    positives are the ``positives`` highest scores among other rows of its label.  For each of them
    follow the ``negatives`` highest scores of other labels that lie between ``low_percent`` and
    ``high_percent`` of the positive's score.  Ties go to the smaller id.
    """
    rows = written(quantised(vectors, id_col, label_col, vector_col, scale), "quantised").withColumn("ranges", F.lit(None).cast("array<long>"))
    total, chosen, width = rows.agg(F.count(F.lit(1)), F.count_if(is_anchor), F.max(F.size("vector"))).first()
    directions = rows.select("vector").orderBy(F.xxhash64("id"), "id").limit(REFERENCES).collect()
    references = filled(pa.array([r.vector for r in directions] or [[]], pa.list_(pa.int64())), width or 0)
    row_packs, anchor_packs = max(1, -(-total // PACK_ROWS)), max(1, -(-chosen // PACK_ANCHORS))
    packs = written(_packed(_by_angle(rows, references, row_packs), references, PACK_ROWS), "row-packs")

    anchors = rows.where(is_anchor)
    found = _compared(_packed(anchors.repartition(anchor_packs), references, PACK_ANCHORS), packs, row_packs,
                      lambda a, r: best_positives(a, r, positives), "anchor_id long, positive_id long, score long")
    share = F.col("score").cast("decimal(19, 0)") / 100
    low, high = F.ceil(share * low_percent).cast("long"), F.floor(share * high_percent).cast("long")
    ranges = _first(found, ["anchor_id"], "positive_id", positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.flatten(F.collect_list(F.array("positive_id", "score", low, F.greatest(F.lit(0), high - low + 1)))).alias("ranges"))
    anchors = written(anchors.drop("ranges").join(ranges, "id"), "anchors")
    found = _compared(_packed(anchors.repartition(anchor_packs), references, PACK_ANCHORS, positives), packs, row_packs,
                      lambda a, r: best_negatives(a, r, negatives),
                      "anchor_id long, positive_id long, positive_score long, negative_id long, score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score"))
