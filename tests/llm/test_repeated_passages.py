import random
from collections import Counter

import numpy as np
import pytest

from ridelake.llm import repeated_passages as rp


def slow_spans(texts):
    """Count every passage of every text, byte by byte."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + rp.PASSAGE] for t in texts for i in range(len(t) - rp.PASSAGE + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 2, bool)
        for i in range(len(t) - rp.PASSAGE + 1):
            if seen[t[i : i + rp.PASSAGE]] > 1:
                gone[i + 1 : i + rp.PASSAGE + 1] = True
        edges = np.flatnonzero(np.diff(gone))
        spans = [(int(a), int(b - a)) for a, b in zip(edges[::2], edges[1::2], strict=True)]
        out.append((len(t), spans, bytes(np.frombuffer(t, np.uint8)[~gone[1:-1]])))
    return out


def noise(chance, n, letters="abcdefgh é"):
    return "".join(chance.choices(letters, k=n))


def made_up_texts(chance):
    """Texts with shared passages around the limit, near copies, copies, periodic stretches and odd rows."""
    shared = noise(chance, 900)
    texts = [None, "", "short", noise(chance, 199), "a" * 199, "a" * 200, "b" * 1500, "xy" * 700 + noise(chance, 50), noise(chance, 3000)]
    for size in (150, 170, 180, 199, 200, 201, 230, 500, 900):
        at = chance.randrange(901 - size)
        texts.append(noise(chance, chance.randrange(300)) + shared[at : at + size] + noise(chance, chance.randrange(300)))
    base = noise(chance, 1200)
    for _ in range(12):
        copy = list(base)
        for _ in range(chance.randrange(6)):
            copy[chance.randrange(len(copy))] = chance.choice("XYZ")
        texts.append("".join(copy))
    return texts + [texts[8], texts[8] + "!", base[:400] * 2]


@pytest.mark.parametrize("crowd", [rp.CROWD, 2])
def test_removes_exactly_the_repeated_bytes(spark, monkeypatch, crowd):
    monkeypatch.setattr(rp, "CROWD", crowd)
    monkeypatch.setattr(rp, "SORTED_AT_ONCE", 3000)
    texts = made_up_texts(random.Random(crowd))
    rows = [(i, t, b"x") for i, t in enumerate(texts)]
    found = rp.without_repeats(spark.createDataFrame(rows, "doc_id long, text string, row binary").repartition(5)).orderBy("doc_id").collect()
    got = [(r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in found]
    assert got == slow_spans(texts)


def test_rows_with_repeated_or_missing_ids(spark):
    chance = random.Random(5)
    text, other = noise(chance, 400), noise(chance, 400)
    rows = [(1, text), (1, text), (1, other), (None, None), (None, other[100:])]
    found = rp.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, bytes(r.kept)) for r in found) == sorted((i or 0, *(s[::2])) for (i, _), s in zip(rows, slow_spans([t for _, t in rows]), strict=True))
    assert rp.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_merge_sort_orders_suffixes():
    data = np.random.default_rng(3).integers(0, 2, 5000).astype(np.uint8)
    data[1000:1600] = data[2000:2600]
    text, starts = rp.PrefixHashes(data), np.random.default_rng(4).permutation(4800)
    ends = np.array([0, 1, 1, 700, 701, 3000, 4800])
    order = rp.merge_sort(text, starts, ends)
    passage = lambda i: data[i : i + rp.PASSAGE].tobytes()
    for low, high in zip(ends[:-1], ends[1:], strict=True):
        assert list(map(passage, order[low:high])) == sorted(map(passage, starts[low:high]))
