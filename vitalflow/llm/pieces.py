"""Encoding texts into the pieces of a SentencePiece BPE model, and back.

The words of a batch that are not known yet are laid end to end and indexed by a
suffix array.  A binary search for every piece of the vocabulary finds the range
of suffixes that begin with it, which gives all places of all pieces at once.
These edges are put in order of position.  Then the words are relaxed: in each of
them the two neighbouring spans whose union is the best-ranked edge are joined,
in all words at the same time, until no edge joins neighbours.  A long word, such as a
line of a language without spaces, is relaxed on its own with a queue of edges, best
first, so its time grows in proportion.  Characters without a piece become bytes.

Words recur, so each Python process keeps the ids of a bounded number of them.
"""

from __future__ import annotations

import heapq
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import map_texts
from .tokens import read_file

SPACE = "▁"  # stands for a space
# Pieces hold the space sign only at their start and never hold a line break.
_WORDS = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+")
_CACHE_WORDS = 300_000
_LONG_WORD = 200
_NONE = np.iinfo(np.int32).max


class PieceEncoder:
    """Encodes and decodes with a model's pieces (bytes as ``<0x..>``) and their scores, both by id."""

    def __init__(self, pieces: list[str], scores: list[float]):
        self.bytes_from = pieces.index("<0x00>")
        normal = np.arange(self.bytes_from + 256, len(pieces))
        self.width = max(len(p) for p in pieces[self.bytes_from + 256:])
        self.pieces = np.array([pieces[i] for i in normal], f"<U{self.width + 1}")
        self.after = np.char.add(self.pieces, chr(0x10FFFF))  # sorts behind all that begin with the piece
        self.lengths, self.ids = np.char.str_len(self.pieces), normal.astype(np.int32)
        self.rank = np.unique(-np.array(scores), return_inverse=True)[1].astype(np.int32)  # best first, ties share one
        self.text = [p.replace(SPACE, " ").encode() for p in pieces]
        self.text[self.bytes_from: self.bytes_from + 256] = [bytes([b]) for b in range(256)]
        self.known: dict[str, bytes] = {}

    def edges(self, letters: np.ndarray) -> np.ndarray:
        """``table[start, length]``: the id of the piece there, for every place in the indexed text."""
        padded = np.append(letters, np.zeros(self.width + 1, np.uint32))
        windows = np.lib.stride_tricks.sliding_window_view(padded, self.width + 1)[: len(letters)]
        suffixes = np.ascontiguousarray(windows).view(f"<U{self.width + 1}").ravel()
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        first, last = np.searchsorted(suffixes, self.pieces), np.searchsorted(suffixes, self.after)
        found = np.flatnonzero(last > first)
        counts = (last - first)[found]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        table = np.full((len(letters), self.width + 1), _NONE, np.int32)
        table[order[np.repeat(first[found], counts) + within], np.repeat(self.lengths[found], counts)] = \
            np.repeat(self.ids[found], counts)
        return table

    def relax_long(self, table: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the spans that the letters from ``first`` to ``last`` are joined to."""
        n = last - first
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the span that starts at a letter
        table = table[first:last]
        pairs = np.flatnonzero(table[:n - 1, 2] != _NONE)
        queue = list(zip(self.rank[table[pairs, 2]].tolist(), pairs.tolist(), (pairs + 2).tolist(), strict=True))
        heapq.heapify(queue)

        def add(a: int, b: int) -> None:
            if b - a <= self.width and (piece := table[a, b - a]) != _NONE:
                heapq.heappush(queue, (int(self.rank[piece]), a, b))

        while queue:
            _, a, b = heapq.heappop(queue)
            middle = end[a]
            if not 0 < middle < n or end[middle] != b:  # one of the two spans has grown or is gone
                continue
            end[a], end[middle] = b, 0
            if b < n:
                before[b] = a
                add(a, end[b])
            if a:
                add(before[a], b)
        ends = np.array(end)
        starts = np.flatnonzero(ends)
        return starts + first, ends[starts] + first

    def learn(self, words: list[str]) -> None:
        """Encode new words and keep their ids."""
        text = "\0".join(words) + "\0"  # a sign that no piece holds ends each word
        letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        table = self.edges(letters)
        lengths = np.array([len(w) for w in words])
        word = np.repeat(np.arange(len(words)), lengths)
        start = np.arange(len(word)) + word  # skips the end signs
        end, done = start + 1, []
        firsts = np.cumsum(lengths + 1) - lengths - 1
        for k in np.flatnonzero(lengths > _LONG_WORD):
            spans = self.relax_long(table, int(firsts[k]), int(firsts[k] + lengths[k]))
            done.append((*spans, np.full(len(spans[0]), k)))
        short = lengths[word] <= _LONG_WORD
        start, end, word = start[short], end[short], word[short]
        while len(start):
            joined = np.full(len(start), _NONE, np.int32)
            reach = end[1:] - start[:-1]
            near = (word[1:] == word[:-1]) & (reach <= self.width)
            union = table[start[:-1][near], reach[near]]
            joined[:-1][near] = np.where(union == _NONE, _NONE, self.rank[np.where(union == _NONE, 0, union)])
            firsts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(joined, firsts)
            sizes = np.diff(np.append(firsts, len(word)))
            rest = np.repeat(best != _NONE, sizes)
            done.append((start[~rest], end[~rest], word[~rest]))
            hits = np.flatnonzero((joined == np.repeat(best, sizes)) & rest)
            left = hits[np.append(True, word[hits[1:]] != word[hits[:-1]])] if len(hits) else hits  # leftmost of each word
            end[left] = end[left + 1]
            rest[left + 1] = False
            start, end, word = start[rest], end[rest], word[rest]
        start, end, word = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(start)
        start, end, word = start[order], end[order], word[order]
        ids = table[start, end - start]
        cuts = np.searchsorted(word, np.arange(len(words) + 1)).tolist()
        plain, data = np.minimum.reduceat(ids != _NONE, cuts[:-1]), ids.astype("<i4").tobytes()
        for k, w in enumerate(words):
            a, b = cuts[k], cuts[k + 1]
            self.known[w] = data[4 * a: 4 * b] if plain[k] else b"".join(
                data[4 * i: 4 * i + 4] if ids[i] != _NONE else self._as_bytes(text[start[i]]) for i in range(a, b))

    def _as_bytes(self, letter: str) -> bytes:
        return (np.frombuffer(letter.encode(), np.uint8).astype("<i4") + self.bytes_from).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [_WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > _CACHE_WORDS:
            self.known.clear()
        if new := [w for w in dict.fromkeys(w for words in split for w in words) if w not in self.known]:
            zero = "\0" in "".join(new)
            for w in [w for w in new if "\0" in w] if zero else ():  # the end sign itself: letter by letter around it
                self.known[w] = b""
            self.learn([w for w in new if "\0" not in w] or ["\n"])
            for w in [w for w in new if "\0" in w] if zero else ():
                parts = w.split("\0")
                self.learn([p for p in parts if p] or ["\n"])
                self.known[w] = self._as_bytes("\0").join(self.known[p] if p else b"" for p in parts)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4") for words in split]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.text.__getitem__, ids))[1:]


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``ids`` (array<int>), ``n_pieces``, ``n_byte_pieces`` and ``round_trip``.

    ``model`` is the path of a SentencePiece BPE model with byte pieces and without
    normalisation.  ``round_trip`` says whether decoding gives the text back; it
    fails only for texts that hold the sign for a space themselves.  Null and
    empty texts have no pieces.
    """
    spark = docs.sparkSession
    processor = sentencepiece.SentencePieceProcessor(model_proto=read_file(spark, model))
    ids = list(range(processor.get_piece_size()))
    vocabulary = spark.sparkContext.broadcast((processor.id_to_piece(ids), processor.get_score(ids)))
    shared: list[PieceEncoder] = []  # one per Python process

    def encode(texts: list[bytes]) -> list[pa.Array]:
        if not shared:
            shared.append(PieceEncoder(*vocabulary.value))
        own = shared[0]
        ids = own.encode([t.decode() for t in texts])
        in_bytes = [int(np.count_nonzero((i >= own.bytes_from) & (i < own.bytes_from + 256))) for i in ids]
        ends = pa.array(np.cumsum([0, *map(len, ids)], dtype=np.int32))
        return [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids).astype(np.int32))),
                pa.array([len(i) for i in ids], pa.int64()), pa.array(in_bytes, pa.int64()),
                pa.array([own.decode(i.tolist()) == t for i, t in zip(ids, texts, strict=True)])]

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_texts(rows, "ids array<int>, n_pieces long, n_byte_pieces long, round_trip boolean", encode) \
        .withColumnRenamed("id", id_col)
