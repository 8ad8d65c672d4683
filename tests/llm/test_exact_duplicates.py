import hashlib
from collections import defaultdict

import numpy as np
import pytest

from ridelake.llm import exact_duplicates as ed


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def grouped(docs):
    groups = defaultdict(list)
    for i, text in docs:
        groups[text or ""].append(i)
    return {(i, max(groups[t or ""]), len(groups[t or ""]), sha(t)) for i, t in docs}


@pytest.mark.parametrize("n", [1, 2, 5, 1000, 60_000])
def test_hash_is_perfect_and_minimal(n):
    digests = np.random.default_rng(n).integers(0, 256, (n, 32), dtype=np.uint8)
    displacements, slots = ed.perfect_hash(digests)
    assert sorted(slots) == list(range(n))
    assert (ed.find_slots(digests, displacements, n) == slots).all()


def test_largest_id_of_equal_texts_stays(spark, monkeypatch):
    monkeypatch.setattr(ed, "SHARD_DIGESTS", 5)
    monkeypatch.setattr(ed, "PORTION_ROWS", 7)
    docs = [(i, f"text {i % 23}") for i in range(200)] + [(500, None), (501, ""), (502, "Text 1"), (503, " "), (504, "é" * 100_000)]
    rows = ed.exact_duplicates(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS keep_id", "2 AS id")).collect()
    assert len(rows) == len(docs)
    assert {tuple(r) for r in rows} == grouped(docs)


def test_known_texts_and_new_ones(spark):
    history = spark.createDataFrame([(1, "a"), (5, "a"), (2, "b")], "doc_id long, text string")
    docs = spark.createDataFrame([(9, "a"), (10, "c"), (11, "c"), (12, None)], "doc_id long, text string")
    rows = {tuple(r)[:3] for r in ed.exact_duplicates(docs, history).collect()}
    assert rows == {(9, 5, 3), (10, 11, 2), (11, 11, 2), (12, 12, 1)}
    assert {tuple(r)[:3] for r in ed.exact_duplicates(docs, history.limit(0)).collect()} == {(9, 9, 1), (10, 11, 2), (11, 11, 2), (12, 12, 1)}


def test_report_over_a_corpus(spark, odd):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    rows = ed.exact_duplicate_report(spark, odd).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows} == grouped(docs)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)


def test_no_documents(spark):
    assert ed.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
