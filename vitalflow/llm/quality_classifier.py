"""Text quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics.  Each class gets a
mean and a covariance that is shrunk towards the pooled one and its diagonal.
A text's score is the posterior probability of the good class: the difference of
the two Gaussian log densities, whose Mahalanobis distances come from Cholesky
factors computed once, plus the log prior odds.

The moments are sums that every task adds up for its rows, so fitting reads all
labelled rows and moves a fixed number of values per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labelled import held_out, training_labels
from .shared import long_lists, map_texts, written
from .text_stats import base_counts

_UPPER, _DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
_MARKS = b"!\"'()*+,-./:;=?@[\\]^_`{}~"
SIZE = 10


def statistics(text: bytes) -> np.ndarray:
    """Logarithms of counts, and square roots of shares, that describe a text."""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = base_counts(text)
    words, chars = max(n_words, 1), max(word_chars, 1)
    lines = text.count(b"\n") + 1
    share = lambda drop: (len(text) - len(text.translate(None, drop))) / chars
    shares = [n_symbols / chars, n_dup_lines / lines, n_repeat_words / words, share(_UPPER), share(_DIGITS), share(_MARKS),
              len(set(text.split())) / words]
    return np.array([np.log1p(n_words), np.log1p(chars / words), np.log1p(words / lines), *np.sqrt(shares)])


def _moments(rows: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Per label: number of rows, sum and sum of outer products of ``stats``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, (SIZE + 1) ** 2))
        for batch in batches:
            x = np.array(batch.column(1).flatten()).reshape(-1, SIZE)
            x, good = np.hstack([np.ones((len(x), 1)), x]), np.array(batch.column(0)) == 1
            total += [(x[~good].T @ x[~good]).ravel(), (x[good].T @ x[good]).ravel()]
        label, cell = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(label.ravel()), pa.array(cell.ravel()), pa.array(total.ravel())],
                                         names=["label", "cell", "total"])

    sums = rows.select("label", "stats").mapInArrow(add, "label long, cell long, total double") \
        .groupBy("label", "cell").agg(F.sum("total").alias("total")).collect()  # 2 x (SIZE + 1)^2 rows
    table = np.zeros((2, (SIZE + 1) ** 2))
    for row in sums:
        table[row.label, row.cell] = row.total
    return {k: (t[0], t[1: SIZE + 1], t.reshape(SIZE + 1, SIZE + 1)[1:, 1:]) for k, t in enumerate(table)}


class Discriminant:
    """Two shrunk Gaussians and the prior odds; scores rows of statistics."""

    def __init__(self, moments: dict, pooled: float = 0.2, diagonal: float = 0.1, ridge: float = 1e-3):
        count = np.array([moments[0][0], moments[1][0]])
        self.prior = float(np.log((count[1] + 1) / (count[0] + 1)))
        self.parts = []
        if count.min() == 0:  # one class or none: only the prior speaks
            return
        means = [moments[k][1] / count[k] for k in (0, 1)]
        covariances = [moments[k][2] / count[k] - np.outer(means[k], means[k]) for k in (0, 1)]
        common = np.average(covariances, axis=0, weights=count)
        for mean, own in zip(means, covariances, strict=True):
            shrunk = (1 - pooled) * own + pooled * common
            shrunk = (1 - diagonal) * shrunk + diagonal * np.diag(np.diag(shrunk)) + ridge * np.eye(SIZE)
            factor = np.linalg.cholesky(shrunk)
            self.parts.append((mean, np.linalg.inv(factor), np.log(np.diag(factor)).sum()))

    def scores(self, x: np.ndarray) -> np.ndarray:
        odds = np.full(len(x), self.prior)
        for sign, (mean, inverse, log_volume) in zip((-1, 1), self.parts):
            odds += sign * (-0.5 * (((x - mean) @ inverse.T) ** 2).sum(axis=1) - log_volume)
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", threshold: float = 0.3) -> DataFrame:
    """One row per input row: id, ``held_out``, ``score`` (near 1: good) and ``predicted``.

    Labels of held-out ids are never read.  Null texts count as empty.  Without
    labels of both classes every row gets the prior.
    """
    def describe(texts: list[bytes]) -> list[pa.Array]:
        values = long_lists([statistics(t).view(np.int64) for t in texts])
        return [pa.ListArray.from_arrays(values.offsets, values.values.view(pa.float64()))]

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    stats = written(map_texts(rows, "stats array<double>", describe), "statistics")
    model = Discriminant(_moments(stats.join(training_labels(labels, id_col, label_col), "id")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(1).flatten()).reshape(-1, SIZE)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(x))], names=["id", "score"])

    scored = stats.mapInArrow(score, stats.select("id", F.lit(0.0).alias("score")).schema)
    return scored.select(F.col("id").alias(id_col), held_out("id").alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
