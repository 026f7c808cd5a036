"""Finding credentials in texts, including those that only show as such together.

Some parts give themselves away: a value assigned to a name like "password", an access
key id, a long hexadecimal string.  Others are weak candidates: a user name, a random
looking string or a server address is harmless alone.  Parts of one credential stand
close together, so every access identifier opens a scope, the text within ``reach``
characters of it up to the nearest blank lines, and secrets and endpoints are joined to
the scopes that their start falls in.  Then

- a weak identifier counts if a secret lies in its scope,
- a weak secret counts if it lies in the scope of an identifier,
- an endpoint counts if it lies in a scope that also holds a secret.

Parts and scopes belong to one text and are joined in order of position where the text
lies; there is no shuffle.  Null and empty texts hold nothing.  Repeated rows and
repeated ids give a row each, and columns of any other name are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import map_texts

# Kinds in the order in which spans with the same start are listed; the first three need no partner.
KINDS = ("assign", "access", "hex", "identifier", "key", "endpoint")
CERTAIN = KINDS[:3]
REACH = 200

_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
# What each kind looks like and how long a match (or its value, the named group) must be.
PARTS = {
    "assign": (rf"(?ai:password|passwd|secret|token|api_?key){_ASSIGNED}(?P<value>[A-Za-z0-9+/_.=-]+)", 6),
    "access": (r"AKIA[A-Z0-9]+", 20),
    "hex": (r"[0-9a-f]{24,}", 24),
    "identifier": (rf"(?ai:\b(?:user_?name|user_?id|user|login|account|client_?id|key_?id)){_ASSIGNED}(?P<value>[A-Za-z0-9@._+-]+)", 3),
    "key": (r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}", 20),
    "endpoint": (r"\b[a-z][a-z0-9+]*://[^\s\"'<>]+|\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]+)?\b", 8),
}
_PATTERNS = {kind: (re.compile(pattern), least) for kind, (pattern, least) in PARTS.items()}
_BLANK_LINE = re.compile(r"\n[^\S\n]*\n")
Span = tuple[int, int]


def _random_looking(value: str) -> bool:
    """Whether upper-case and lower-case letters and digits are mixed, as in generated keys but hardly in words."""
    return all(re.search(letters, value) for letters in ("[A-Z]", "[a-z]", "[0-9]"))


def parts_of(text: str, kind: str) -> list[Span]:
    """Start and end of each part of a kind, from the left and without overlaps."""
    pattern, least = _PATTERNS[kind]
    value = "value" if "value" in pattern.groupindex else 0
    found = [m.span() for m in pattern.finditer(text) if m.end(value) - m.start(value) >= least]
    return [(a, b) for a, b in found if _random_looking(text[a:b])] if kind == "key" else found


def _apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """The spans that overlap none of the others (both in order of position, the others disjoint)."""
    ends = [b for _, b in others]
    return [(a, b) for a, b in spans if (k := bisect_right(ends, a)) == len(others) or others[k][0] >= b]


def _union(spans: list[Span]) -> list[Span]:
    merged: list[Span] = []
    for a, b in sorted(spans):
        if merged and a < merged[-1][1]:
            merged[-1] = merged[-1][0], max(b, merged[-1][1])
        else:
            merged.append((a, b))
    return merged


def _scopes(text: str, identifiers: list[Span], reach: int) -> list[Span]:
    """The stretch around each identifier in which parts of its credential may lie."""
    blank = [m.start() for m in _BLANK_LINE.finditer(text)] if identifiers else []
    scopes = []
    for a, b in identifiers:
        k = bisect_left(blank, a)
        scopes.append((max(a - reach, blank[k - 1] if k else 0), min(b + reach, blank[k] if k < len(blank) else len(text))))
    return scopes


def secrets_in(text: str, reach: int = REACH) -> list[tuple[int, int, int]]:
    """Start, number of the kind and end of every reported span, in this order."""
    found = {kind: parts_of(text, kind) for kind in CERTAIN}
    certain = _union([span for spans in found.values() for span in spans])
    weak = {"identifier": _apart(parts_of(text, "identifier"), certain), "key": [], "endpoint": []}
    identifiers = sorted(found["access"] + weak["identifier"])
    if identifiers:  # without one there is no scope that another part could lie in
        weak["endpoint"] = _apart(parts_of(text, "endpoint"), certain)
        weak["key"] = _apart(parts_of(text, "key"), _union(certain + weak["identifier"] + weak["endpoint"]))
    secrets = sorted(found["assign"] + found["hex"] + weak["key"])
    secret_starts, endpoint_starts = ([a for a, _ in spans] for spans in (secrets, weak["endpoint"]))
    linked: set[Span] = set()
    for identifier, (low, high) in zip(identifiers, _scopes(text, identifiers, reach), strict=True):
        near = secrets[bisect_left(secret_starts, low): bisect_left(secret_starts, high)]
        if near:
            linked.update([identifier, *near])
            linked.update(weak["endpoint"][bisect_left(endpoint_starts, low): bisect_left(endpoint_starts, high)])
    found |= {kind: [span for span in spans if span in linked] for kind, spans in weak.items()}
    return sorted((a, k, b) for k, kind in enumerate(KINDS) for a, b in found[kind])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, reach: int = REACH) -> DataFrame:
    """One row per input row: id and ``secrets``, its spans by start and kind (code points, end exclusive)."""
    def scan(texts: list[bytes]) -> list[pa.Array]:
        rows = [secrets_in(text.decode(), reach) for text in texts]
        flat = [span for row in rows for span in row]
        columns = [pa.array([KINDS[k] for _, k, _ in flat], pa.string()), pa.array([a for a, _, _ in flat], pa.int64()),
                   pa.array([b for _, _, b in flat], pa.int64())]
        spans = pa.StructArray.from_arrays(columns, names=["kind", "start", "end"])
        return [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), spans)]

    return map_texts(docs.select(F.col(id_col), F.col(text_col)), "secrets array<struct<kind: string, start: long, end: long>>", scan)
