import random
import re

import numpy as np
import pyarrow as pa

from ridelake.llm import near_duplicates as nd


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_brute_force(docs):
    """Component of each id by comparing all pairs of full sets."""
    sets = {i: shingles(t) for i, t in docs}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def invented(seed=3):
    # Texts made up for this test: chains and groups of copies with a few words changed.
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(5000)}"
    docs, i = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one\ttwo"), (5, "one two three")], 10
    for _ in range(40):
        base = [word() for _ in range(rng.choice([6, 30, 100, 300]))]
        for _ in range(rng.choice([1, 2, 5, 12])):
            copy = list(base)
            for _ in range(int(len(base) * rng.choice([0, 0.01, 0.02, 0.03, 0.05]))):
                copy[rng.randrange(len(copy))] = word()
            docs.append((i, " ".join(copy)))
            i += rng.randrange(1, 9)
            if rng.random() < 0.3:
                base = copy
    rng.shuffle(docs)
    return docs


def test_components_match_all_pairs(spark):
    docs = invented()
    got = nd.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS rep", "2 AS component"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == by_brute_force(docs)


def test_components_of_a_corpus_match_all_pairs(spark, odd):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    rows = nd.near_duplicate_report(spark, odd).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == by_brute_force(docs)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_no_documents(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_estimate_is_close_to_the_true_similarity():
    rng = np.random.default_rng(1)
    for shared, only_a, only_b in [(300, 50, 50), (100, 100, 0), (500, 0, 0), (10, 400, 300)]:
        sets = []
        for _ in range(200):
            common = rng.integers(0, 2**63, shared, dtype=np.uint64)
            sets += [np.concatenate((common, rng.integers(0, 2**63, n, dtype=np.uint64))) for n in (only_a, only_b)]
        table = nd.registers([nd.mix(s) for s in sets])
        sizes = np.array([len(s) for s in sets])
        guess = nd.likely_similarity(table[::2], table[1::2], sizes[::2], sizes[1::2])
        assert abs(guess.mean() - shared / (shared + only_a + only_b)) < 0.02
        assert guess.std() < 0.06


def test_registers_of_a_union_are_the_larger_registers():
    rng = np.random.default_rng(2)
    a, b = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (40, 900))
    table = nd.registers([a, b, np.concatenate((a, b))])
    assert (np.maximum(table[0], table[1]) == table[2]).all()


def test_texts_longer_than_a_block():
    long = "x" * 600_000 + " " + "word and " * 200_000
    assert [len(s) for s in nd.shingle_sets(pa.array([long, None, "a"]))] == [3, 0, 1]
