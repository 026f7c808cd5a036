"""Hard negatives against a plain search over small made-up vectors."""

import math
import re

import numpy as np
from pyspark.sql import functions as F

from vitalflow.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, score int"


def plain_search(rows, anchors, positives=5, negatives=10):
    """The same result by sorting all scores of every anchor; ids are unique here."""
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for a in filter(anchors, rows):
        score = {i: sum(x * y for x, y in zip(v, rows[a][1])) for i, (_, v) in rows.items()}  # shorter vectors end in zeros
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][0] == rows[a][0] and i != a][:positives]:
            near = [i for i in order if rows[i][0] != rows[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(near[:negatives])]
    return sorted(found)


def mined(vectors):
    return sorted(tuple(r) for r in hard_negatives.hard_negatives(vectors, F.col("id") % 10 == 0).collect())


def test_hard_negatives_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PACK_ROWS", 150)  # so that several packs meet
    monkeypatch.setattr(hard_negatives, "PACK_ANCHORS", 20)
    random = np.random.default_rng(8)
    centres = random.normal(size=(6, 8))
    data = [centres[k % 6] + random.normal(size=8) * 0.4 for k in range(500)]
    rows = [(k, k % 4, v.astype(np.float32).tolist(), None, 1) for k, v in enumerate(data)]
    rows += [(500 + k, k % 3, rows[7][2], "x", None) for k in range(60)]  # copies of one vector: many ties
    rows += [(600, 1, [0.0] * 8, "x", 2), (601, 2, [], "x", 2), (602, 1, [3.5, -1.25], "x", 2), (610, 99, rows[3][2], "x", 2),
             (603, None, rows[3][2], "x", 2), (604, 1, None, "x", 2), (605, 1, [1.0, None], "x", 2), (606, 1, [math.nan], "x", 2),
             (607, 1, [-math.inf], "x", 2), (None, 1, rows[3][2], "x", 2)]
    want = plain_search(rows, lambda i: i % 10 == 0)
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert len(want) > 1000 and mined(vectors) == want
    assert mined(vectors.unionAll(vectors)) == want  # repeated rows count once


def test_copies_of_anchors_are_few_and_never_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(hard_negatives, "PACK_ROWS", 1)
    monkeypatch.setattr(hard_negatives, "SHARES", 3)
    found = hard_negatives.hard_negatives(
        spark.createDataFrame([(k, k % 2, [1.0, k / 40], "x", 0) for k in range(40)], SCHEMA), F.col("id") % 10 == 0)
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert re.search(r"pmod\(xxhash64\(ids#\d+, 42\), 3\)", plan)


def test_scores_of_huge_vectors_are_held_to_long_integers(spark):
    rows = [(k, k % 2, [3e38 * (-1) ** (k // 4), 1.0], "x", 0) for k in range(12)]
    found = mined(spark.createDataFrame(rows, SCHEMA))
    assert all(abs(r[4]) < 2 ** 63 for r in found)


def test_empty_tables_and_lone_rows(spark):
    assert mined(spark.createDataFrame([], SCHEMA)) == []
    assert mined(spark.createDataFrame([(10, 1, [1.0, 2.0], "x", 0)], SCHEMA)) == []


def test_bounds_hold_and_skip_windows():
    random = np.random.default_rng(3)
    vectors = np.round(random.normal(size=(40, 6)).repeat(32, axis=0) * 200 + random.normal(size=(1280, 6)) * 5).astype(np.int64)
    angles = hard_negatives.angles_between(vectors, vectors[::100])
    rows = hard_negatives.Pack(np.arange(1280), np.zeros(1280), vectors, angles, None)
    low, high = hard_negatives.window_bounds(rows, rows)
    exact = (vectors @ vectors.T).reshape(1280, -1, hard_negatives.WINDOW)
    assert (low <= exact.min(axis=2)).all() and (high >= exact.max(axis=2)).all()
    assert (high < 0.9 * exact.max()).mean() > 0.5
