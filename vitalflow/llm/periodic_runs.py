"""Finding stretches of text that repeat with a short period ("no no no no", looping answers).

A run is a stretch of consecutive words with smallest period q (words q apart are
equal) that no neighbouring word extends.  Runs of period q and length L start with
two suffixes, q words apart, that have exactly L - q words in common.  They are found
like a minimum spanning tree:

1. The suffixes of the texts are sorted, which gives neighbours and how many words
   they have in common.
2. Neighbours are united by decreasing common length.  Each class keeps its
   positions in order; when two classes merge, positions that become adjacent and
   are no farther apart than their common length allows are the start of a run.

Each text is handled where it lies; there is no shuffle.  Texts are worked on in
blocks of some megabytes, a longer text in a block of its own.

Null, empty and blank texts have no words and no runs.  Repeated rows and repeated
ids give a row each, and columns of any other name are ignored.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import map_texts

BLOCK_BYTES = 1 << 22
RUN = "struct<start: long, length: long, period: long>"


def common_prefixes(ids: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in suffix order with at least ``least`` common elements: both positions and that number.

    ``ids`` are dense numbers from 0; every text ends with a number of its own.
    Prefixes double in length, and only suffixes that are still tied are sorted again.
    """
    size = np.bincount(ids)
    rank = (np.cumsum(size) - size)[ids]
    tied, width, ranks = np.flatnonzero(size[ids] > 1), 1, []
    while len(tied):
        ranks.append(rank.astype(np.int32))
        key = rank[tied] * len(ids) + rank[tied + width]
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        before, place = rank[tied], np.arange(len(tied))
        old = np.append(True, before[1:] != before[:-1])
        new = np.append(True, key[1:] != key[:-1])
        rank = rank.copy()
        rank[tied] = before + np.maximum.accumulate(place * new) - np.maximum.accumulate(place * old)
        tied = tied[~(new & np.append(new[1:], True))]
        width *= 2
    if least >= width:  # no two suffixes have that much in common
        return (np.zeros(0, np.int64),) * 3
    suffixes = np.empty(len(ids), np.int64)
    suffixes[rank] = np.arange(len(ids))
    first = ranks[least.bit_length() - 1]
    near = np.flatnonzero(first[suffixes[1:]] == first[suffixes[:-1]])
    a, b = suffixes[near], suffixes[near + 1]
    common = np.zeros(len(a), np.int64)
    for step in reversed(range(len(ranks))):
        common += (ranks[step][a + common] == ranks[step][b + common]) * (1 << step)
    long = common >= least
    return a[long], b[long], common[long]


def runs_of(ids: np.ndarray, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Start, length and period of every run with ``min_length`` elements and ``min_repeats`` periods."""
    least = min(max(min_length - q, (min_repeats - 1) * q) for q in range(1, min_length + 1))
    a, b, common = common_prefixes(ids, least)
    order = np.argsort(-common, kind="stable")
    classes: dict[int, list[int]] = {}  # position -> the ordered positions of its class
    runs = []
    for x, y, shared in zip(a[order].tolist(), b[order].tolist(), common[order].tolist(), strict=True):
        small, large = classes.get(x) or [x], classes.get(y) or [y]
        if len(small) > len(large):
            small, large = large, small
        classes.setdefault(large[0], large)
        for position in small:
            insort(large, position)
        for position in small:
            at = bisect_left(large, position)
            for i, j in ((at - 1, at), (at, at + 1)):
                if i < 0 or j == len(large):
                    continue
                i, j = large[i], large[j]
                other = i if j == position else j
                period = j - i
                if (classes.get(other) is large and shared + period >= max(min_length, min_repeats * period)
                        and ids[i - 1] != ids[j - 1]):  # otherwise the run starts further left
                    runs.append((i, shared + period, period))
        for position in small:
            classes[position] = large
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _blocks(texts: list[bytes]):
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def runs_and_rest(texts: list[bytes], min_length: int = 6, min_repeats: int = 4) -> list[tuple[int, list, bytes]]:
    """Per text: its number of words, its runs, and its words without the repetitions."""
    out = []
    for block in _blocks(texts):
        words, numbers, starts, used = [text.split() for text in block], [], [], 0
        for text in words:
            names = dict(zip(dict.fromkeys(text), count(used)))
            used += len(names) + 1
            starts.append(len(numbers))
            numbers += [*map(names.__getitem__, text), used - 1]
        found = runs_of(np.array(numbers), min_length, min_repeats)
        text_of = np.searchsorted(starts, [run[0] for run in found], side="right") - 1
        runs: list[list] = [[] for _ in block]
        for k, (start, length, period) in zip(text_of.tolist(), found, strict=True):
            runs[k].append((start - starts[k], length, period))
        for text, own in zip(words, runs, strict=True):
            kept, reach = [], 0
            for low, high in sorted((start + period, start + length) for start, length, period in own):
                kept += text[reach:low]
                reach = max(reach, high)
            out.append((len(text), own, b" ".join(kept + text[reach:])))
    return out


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, min_length: int = 6,
                  min_repeats: int = 4) -> DataFrame:
    """One row per input row: id, ``n_words``, ``runs`` (by start, then period) and ``collapsed``.

    ``runs`` holds the start (word number from 0), length and period of each stretch of at
    least ``min_length`` words and ``min_repeats`` (3 or more) periods.  ``collapsed`` is the text
    with the first period of each run only, words joined by single spaces.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be 3 or more")

    def find(texts: list[bytes]) -> list[pa.Array]:
        sizes, runs, rest = zip(*runs_and_rest(texts, min_length, min_repeats), strict=True)
        fields = [pa.field(n, pa.int64()) for n in ("start", "length", "period")]
        flat = [run for own in runs for run in own]
        columns = [pa.array([run[k] for run in flat], pa.int64()) for k in range(3)]
        ends = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
        return [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, fields=fields)),
                pa.array(rest, pa.binary()).cast(pa.string())]

    rows = docs.select(F.col(id_col), F.col(text_col))
    return map_texts(rows, f"n_words long, runs array<{RUN}>, collapsed string", find)
