"""Counts that describe one text."""

from __future__ import annotations

import numpy as np

from .hashing import word_windows

SYMBOLS = b"#*$%&|<>"


def code_points(data: bytes) -> int:
    return len(data) - int(np.count_nonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80))


def repeated_lines(text: bytes) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words in windows of ``window`` words that occur twice or more, all occurrences counted."""
    hashes = word_windows(words, window)
    if not len(hashes):
        return 0
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return 0
    starts = order[np.append(same, False) | np.append(False, same)]
    cover = np.zeros(len(words) + 1, np.int64)
    cover[starts] += 1
    cover[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(cover)))


def base_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """n_words, word_chars (code points in words), n_symbols, n_dup_lines, n_repeat_words."""
    words = text.split()
    return (len(words), code_points(b"".join(words)), len(text) - len(text.translate(None, SYMBOLS)),
            repeated_lines(text), repeated_words(words))
