"""Deduplication against brute force on small odd rows."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from vitalflow.llm import chunk_dedup, exact_dedup, line_dedup, near_dedup, repeated_bytes
from vitalflow.llm.components import components
from vitalflow.llm.interval_expansion import repeated_strings

SPACES = " \t\n\x0b\x0c\r"


def unique_ids(docs):
    return docs.where("doc_id is not null").dropDuplicates(["doc_id"])


def test_exact_groups(docs):
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    groups = defaultdict(list)
    for i, t in rows:
        groups[t.translate({ord(c): None for c in SPACES})].append((-len(t), i is None, i or 0))
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in exact_dedup.exact_duplicates(docs).collect())
    want = Counter()
    for text, members in groups.items():
        best = min(members)
        for _, no_id, i in members:
            want[None if no_id else i, None if best[1] else best[2], len(members), hashlib.sha256(text.encode()).hexdigest()] += 1
    assert got == want


def test_exact_drop_keeps_one_of_each(docs):
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    texts = [(r.text or "").translate({ord(c): None for c in SPACES}) for r in left.collect()]
    assert len(texts) == len(set(texts)) == len({(r.text or "").translate({ord(c): None for c in SPACES}) for r in docs.collect()})


def test_lines(docs):
    one = unique_ids(docs)
    texts = {r.doc_id: r.text or "" for r in one.collect()}
    key = lambda line: line.strip(SPACES).translate({c: c + 32 for c in range(65, 91)})
    owners = defaultdict(set)
    for i, t in texts.items():
        for line in t.split("\n"):
            owners[key(line)].add(i)
    for r in line_dedup.drop_repeated_lines(one).collect():
        lines = texts[r.doc_id].split("\n")
        left = [x for x in lines if len(key(x)) < 10 or min(owners[key(x)]) == r.doc_id]
        assert (r.n_lines, r.n_dropped, r.text) == (len(lines), len(lines) - len(left), "\n".join(left))
    assert line_dedup.drop_repeated_lines(docs).count() == docs.count()


@pytest.mark.parametrize("percent", [60, 85])
def test_near_components(docs, percent):
    def shingles(text):
        words = (text or "").lower().encode().split()
        return {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()

    sets = {r.doc_id: shingles(r.text) for r in unique_ids(docs).collect()}
    reach = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    reach[a] = reach[b] = min(reach[a], reach[b])
    got = near_dedup.near_duplicates(unique_ids(docs), shingle_words=3, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == \
        {i: (len(s), reach[i], reach[i] == i) for i, s in sets.items()}
    assert near_dedup.near_duplicates(docs).count() == docs.count()


def test_near_copies_hidden_in_a_family_of_similar_texts(spark, monkeypatch):
    # Made-up texts of 100 out of 120 words: any two are about 70 % alike, but the last 10 have a copy that is 90 % alike.
    random = np.random.default_rng(4)
    family = [random.permutation(120) for _ in range(300)]
    sets = {k: set(words[:100].tolist()) for k, words in enumerate(family)}
    sets |= {k + 10: set(family[k][5:105].tolist()) for k in range(290, 300)}
    texts = spark.createDataFrame([(k, " ".join(f"w{x}" for x in words)) for k, words in sets.items()], "doc_id long, text string")
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert links == [(k, k + 10) for k in range(290, 300)]
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 2000)  # so that a bucket takes several blocks
    found = near_dedup.near_duplicates(texts, shingle_words=1, percent=85).where("not kept").collect()
    assert sorted((r.component_id, r.doc_id) for r in found) == links


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 102), (102, 101), (7, 7)], "a long, b long")
    found = {r.high: r.low for r in components(links).collect()}
    assert found == {**{k: 0 for k in range(1, 41)}, 101: 100, 102: 100}


def test_passages_are_cut_once(docs):
    left = {r.doc_id: r for r in chunk_dedup.drop_repeated_passages(unique_ids(docs)).collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert left[5].text == before[5] and left[7].text == ""  # the first occurrence stays
    assert 0 < left[6].n_removed < len(before[6]) and left[6].text.startswith(before[6][:100])
    assert left[1].text is None and left[15].n_removed == 0
    assert chunk_dedup.drop_repeated_passages(docs).count() == docs.count()


@pytest.mark.parametrize("block_segments", [2000, 1])
def test_repeated_bytes(docs, block_segments):
    length, one = 400, unique_ids(docs).where("doc_id not in (13, 14)")
    texts = {r.doc_id: (r.text or "").encode() for r in one.collect()}
    seen = Counter(t[k:k + length] for t in texts.values() for k in range(len(t) - length + 1))
    for r in repeated_bytes.drop_repeated_bytes(one, block_segments=block_segments).collect():
        text, covered = texts[r.doc_id], set()
        for k in range(len(text) - length + 1):
            if seen[text[k:k + length]] > 1:
                covered.update(range(k, k + length))
        assert bytes(r.kept) == bytes(b for k, b in enumerate(text) if k not in covered)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), len(covered), sum(k - 1 not in covered for k in covered))


def test_interval_expansion_finds_all_repeats():
    random = np.random.default_rng(5)
    data = random.integers(97, 99, 600).astype(np.uint8)
    data[[150, 333, 599]] = 255
    text, length = data.tobytes(), 12
    seen = Counter(text[k:k + length] for k in range(len(text) - length + 1))
    got = repeated_strings(data, length)
    assert all(got[k] == (seen[text[k:k + length]] > 1) for k in range(len(text) - length + 1) if b"\xff" not in text[k:k + length])


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_duplicates, exact_dedup.drop_duplicates, line_dedup.drop_repeated_lines, near_dedup.near_duplicates,
    near_dedup.drop_near_duplicates, chunk_dedup.drop_repeated_passages, repeated_bytes.drop_repeated_bytes])
def test_empty_table(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_interval_expansion_keeps_copies_together(monkeypatch):
    # Made-up text in 200 copies, each with one changed byte that sorts after all others.
    random, length, sorted_places, argsort = np.random.default_rng(6), 210, [], np.argsort
    copies = np.tile(np.append(random.integers(97, 123, 300), 255).astype(np.uint8), (200, 1))
    copies[np.arange(200), random.integers(0, 300, 200)] = 126
    data = copies.ravel()

    def counted(values, **options):
        sorted_places.append(len(values))
        return argsort(values, **options)

    monkeypatch.setattr(np, "argsort", counted)
    got = repeated_strings(data, length)
    around = data.tobytes() + data.tobytes()[:length]
    seen = Counter(around[k:k + length] for k in range(len(data)))
    assert got.tolist() == [seen[around[k:k + length]] > 1 for k in range(len(data))]
    assert sum(sorted_places) < 10 * len(data)  # a copy more must not add work at every step
