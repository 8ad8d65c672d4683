import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ridelake.llm import language_model as lm


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")), None]


@pytest.mark.parametrize("held_words", [200_000, 1500])
def test_report_over_a_corpus(spark, odd, monkeypatch, held_words):
    monkeypatch.setattr(lm, "HELD_WORDS", held_words)
    docs = {r.doc_id: tokens(r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    out = {i for i in docs if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(t for i, own in docs.items() if i not in out for t in own)
    total = counts.total()
    rows = lm.language_score_report(spark, odd).collect()
    assert len(rows) == len(docs)
    for r in rows:
        own = docs[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in out, len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own), rel=1e-9)
        assert r.score < 0
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


@pytest.mark.parametrize("block", [4_000_000, 300])
def test_probabilities_of_units_sum_to_one_and_learn_order(monkeypatch, block):
    monkeypatch.setattr(lm, "BLOCK_PAIRS", block)
    rng = np.random.default_rng(0)
    follows = np.zeros((40, 40))
    for i in range(40):
        follows[i, (i + 1) % 40], follows[i, rng.integers(40)] = 900, 100
    pairs = np.flatnonzero(follows)
    model = lm.train(lm.Follows(40, pairs, follows.reshape(-1)[pairs]), steps=600)
    table = model.log10(*np.divmod(np.arange(1600), 40)).reshape(40, 40)
    assert (10.0**table).sum(axis=1) == pytest.approx(np.ones(40), abs=1e-3)
    fit = (follows * table).sum() / follows.sum()
    assert fit > -0.5 > (follows * np.log10(follows.sum(axis=0) / follows.sum() + 1e-9)).sum() / follows.sum()


def test_without_documents_or_training(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = sorted(lm.language_scores(docs, lm.F.lit(False)).collect())
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert lm.language_scores(docs.limit(0), lm.F.lit(True)).count() == 0


def test_rows_without_an_id_of_their_own_and_growth_of_the_model(spark, monkeypatch):
    monkeypatch.setattr(lm, "HELD_WORDS", 40)
    texts = [" ".join(f"w{i % n}" for i in range(3 * n)) for n in (5, 100, 400)]
    docs = spark.createDataFrame([(None, texts[0]), (None, texts[1]), (7, texts[1]), (7, texts[2])], "doc_id long, text string")
    rows = lm.language_scores(docs, lm.F.lit(True)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in rows) == [(0, 16, 16), (0, 301, 301), (7, 301, 301), (7, 1201, 1201)]
    twice = [r.score for r in rows if r.n_tokens == 301]
    assert twice[0] == pytest.approx(twice[1])
    monkeypatch.setattr(lm, "HELD_WORDS", 200_000)
    sizes = [lm.vocabulary(spark.range(n).selectExpr("encode(string(id), 'UTF-8') AS word", "1L AS n"), 1).end for n in (0, 1000, 32_000)]
    assert sizes == [1, 95 + 48, 380 + 191]
