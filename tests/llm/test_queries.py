"""The corpus queries and the corpus pipeline over whole small tables."""

import hashlib
import os
import re

import pytest

import corpus_pipeline
from vitalflow.llm import queries

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("query", [
    queries.exact_duplicates, queries.repeated_lines, queries.near_duplicates, queries.repeated_passages,
    queries.toxicity_scores, queries.quality_scores, queries.encoded_pieces, queries.repeated_bytes, queries.secrets])
def test_a_row_per_document(spark, query):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet")
    assert sorted(r.doc_id for r in query(spark, FOLDER).select("doc_id").collect()) == sorted(r.doc_id for r in docs.collect())


def test_secrets_equal_plain_patterns(spark):
    patterns = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
                ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{ODD}/documents.parquet").collect()}
    for r in queries.secrets(spark, ODD).collect():
        found = [[(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for m in pattern.finditer(texts[r.doc_id]) if len(m.group(value)) >= least]
                 for k, (kind, pattern, value, least) in enumerate(patterns)]
        spans = [span for *_, span in sorted(x for part in found for x in part)]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(map(len, found))
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest() and set(spans) <= set(r.spans.split(",")) | {""}


@pytest.mark.parametrize("folder", [FOLDER, ODD])
def test_the_pipeline_keeps_distinct_documents_whole(spark, folder):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in pieces}
    assert 0.5 * len(docs) < len(kept) < len(docs) and kept <= set(docs)
    assert len({re.sub(r"\s+", "", docs[i]) for i in kept}) == len(kept)
    by_document = {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert r.start == by_document.get(r.doc_id, 0)
        by_document[r.doc_id] = r.start + r.length
    assert by_document == {r.doc_id: r.doc_tokens for r in pieces}
