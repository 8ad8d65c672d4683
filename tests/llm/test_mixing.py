import re
from collections import defaultdict

import numpy as np
import pytest

from ridelake.llm import mixing


def targets(sizes, share=1.5):
    """Share the budget by weight, cutting and resharing until no source is above twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    full, budget = {}, share * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        left = budget - sum(full.values())
        shares = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        above = {s: 2.0 * sizes[s] for s in rest if shares[s] > 2 * sizes[s]}
        if not above:
            return full | shares
        full |= above


def check(rows, docs):
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in docs}
    totals = defaultdict(int)
    for i, _, s in docs:
        totals[s] += sizes[i]
    source, want, taken = {i: s for i, _, s in docs}, targets(totals), defaultdict(int)
    assert sorted(r[0] for r in rows) == sorted(sizes)
    for i, size, source_size, target, words in rows:
        assert (size, source_size) == (sizes[i], totals[source[i]])
        assert target == pytest.approx(want[source[i]])
        assert words in (0, size, 2 * size)
        taken[source[i]] += words
    return {s: (taken[s], want[s]) for s in totals}


def test_report_meets_every_target(spark, odd, monkeypatch):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "source").collect()]
    rows = [tuple(r) for r in mixing.mix_report(spark, odd).collect()]
    for taken, want in check(rows, docs).values():
        assert abs(taken - want) <= 5
    assert sorted(rows) == sorted(tuple(r) for r in mixing.mix_report(spark, odd).collect())


def test_many_documents_of_one_length(spark, monkeypatch):
    # Texts made up for this test.
    monkeypatch.setattr(mixing, "RANKED_ROWS", 10)
    docs = [(i, "a b c", "hot") for i in range(300)] + [(1000 + i, "a " * (i % 7), "é") for i in range(50)] + [(2000, None, None), (2001, "x y", None), (2002, "", "z")]
    mix = mixing.mixed(spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 AS size", "2 AS id"))
    rows = mix.selectExpr("doc_id", "size", "source_size", "target", "copies * size").collect()
    for taken, want in check([tuple(r) for r in rows], docs).values():
        assert abs(taken - want) <= 3


def test_no_documents(spark):
    assert mixing.mixed(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_fill_finds_the_best_total(seed, monkeypatch):
    monkeypatch.setattr(mixing, "REMAINDER", 400)
    rng = np.random.default_rng(seed)
    lengths = np.unique(rng.integers(1, 60, rng.integers(1, 8)))
    counts = rng.integers(1, 6, len(lengths))
    budget = int(rng.integers(0, (lengths * counts).sum() + 5))
    take = mixing.fill(lengths, counts, budget)
    sums = {0}
    for length, count in zip(lengths, counts, strict=True):
        sums = {s + int(length) * k for s in sums for k in range(count + 1)}
    assert ((take >= 0) & (take <= counts)).all()
    best = max(s for s in sums if s <= budget)
    total = int((take * lengths).sum())
    assert total == best if budget <= 200 else best - total <= lengths.min()
