"""Common prefixes of all suffixes up to a length, from a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

END = 0xFF  # ends each text; no UTF-8 text holds this byte
_START = 8  # bytes compared at once before the expansion begins


def _suffix_array(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Places of the (circular) suffixes in order of their first ``length`` bytes, and where shorter starts change.

    A suffix's rank is the place of the first suffix that equals it so far.  Each round joins
    as many ranks as fit into one key, and sorts only suffixes that are still tied.  The second
    array marks each suffix whose first bytes differ from those of the one before; the number
    says how many bytes that compares, the most that a round reached within ``length``.
    """
    n = len(data)
    around = np.resize(data, n + _START).astype(np.uint64)
    head = np.zeros(n, np.uint64)
    for k in range(_START):
        head = (head << np.uint64(8)) | around[k: n + k]
    order = np.argsort(head)
    head = head[order]
    starts = np.append(True, head[1:] != head[:-1])
    ranks, width = np.empty(n, np.int64), _START
    ranks[order] = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
    changes, compared = starts.copy(), width
    tied = np.flatnonzero(~(starts & np.append(starts[1:], True)))
    bits = n.bit_length()
    joined = 63 // bits
    while width < length:
        suffixes = order[tied]
        key = ranks[suffixes]
        for k in range(1, joined):
            key = (key << bits) | ranks.take(suffixes + k * width, mode="wrap")
        by_key = np.argsort(key)
        key, suffixes = key[by_key], suffixes[by_key]
        order[tied] = suffixes
        starts[tied] = first = np.append(True, key[1:] != key[:-1])[:len(tied)]
        ranks[suffixes] = np.maximum.accumulate(np.where(first, tied, 0))
        tied = tied[~(first & np.append(first[1:], True)[:len(tied)])]
        width *= joined
        if width <= length:
            changes, compared = starts.copy(), width
    return order, changes, compared


def repeated_strings(data: np.ndarray, length: int) -> np.ndarray:
    """Per position of ``data``: whether the ``length`` bytes from there also start elsewhere.

    An interval holds the suffixes that begin with one string.  Going backwards
    through the transform splits it by the character before; each part's right
    border lies between suffixes with a common prefix as long as the string was.
    Parts with a new border are extended next, breadth first, so borders appear by
    increasing common prefix and the expansion stops at ``length``.  Where no border
    was found, neighbours share at least ``length`` bytes.

    Copies of a text make long runs of one character in the transform.  Going backwards
    keeps a run together, so an interval costs as much as it has runs, however many suffixes it holds.
    """
    n = len(data)
    order, changes, compared = _suffix_array(data, length)
    before = data[order - 1]  # the Burrows-Wheeler transform
    longer = np.empty(n, np.int64)  # where the suffix that is one byte longer stands
    longer[np.argsort(before, kind="stable")] = np.arange(n)
    begins = np.append(True, before[1:] != before[:-1])
    run, run_edges = np.cumsum(begins) - 1, np.append(np.flatnonzero(begins), n)
    border = np.append(changes, True)
    edges = np.flatnonzero(border)
    left, right = edges[:-1], edges[1:]
    for _ in range(compared, length):
        if not len(left):
            break
        runs = run[right - 1] - run[left] + 1
        row = np.repeat(np.arange(len(left)), runs)
        at = np.arange(len(row)) + (run[left] - np.cumsum(runs) + runs)[row]
        start, end = np.maximum(run_edges[at], left[row]), np.minimum(run_edges[at + 1], right[row])
        by_place = np.argsort(longer[start])
        start, end, part = start[by_place], end[by_place], (row * 256 + before[start])[by_place]
        change = part[1:] != part[:-1]
        left, right = longer[start[np.append(True, change)]], longer[end[np.append(change, True)] - 1] + 1
        new = ~border[right]
        left, right = left[new], right[new]
        border[right] = True
    repeated = np.empty(n, bool)
    repeated[order] = ~(border[:-1] & border[1:])
    return repeated
