import hashlib
import random
import re

import pytest

from ridelake.llm import decontamination as dc


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_brute_force(text, items):
    own, hit, ids = words(text), set(), set()
    for item, body in items:
        target = words(body)
        size = min(13, len(target))
        windows = {tuple(target[i : i + size]) for i in range(len(target) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                ids.add(str(item))
    return len(own), len(hit), sorted(ids)


@pytest.mark.parametrize("block_windows", [10_000, 60])
def test_matches_brute_force_on_invented_texts(spark, block_windows):
    # Texts made up for this test: passages of invented items pasted into random words.
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(30)] + ["Über", "É2", "naïve"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([40, 13, 14, 9, 3, 60, 25])] + [(7, None), (8, ""), (9, "?!"), (1, text(20))]
    docs = [(100 + i, text(rng.randrange(0, 80))) for i in range(40)] + [(1, None), (2, ""), (3, "...")]
    for i in range(40):
        source = words(items[rng.randrange(7)][1])
        low = rng.randrange(len(source) // 2)
        docs.append((200 + i, f"{text(rng.randrange(30))}, {'-'.join(source[low : low + rng.randrange(10, 40)]).upper()}! {text(rng.randrange(30))}"))
    docs += docs[-2:]
    found = dc.benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS found", "1 AS item"),
        spark.createDataFrame(items, "item_id long, text string"),
        block_windows=block_windows,
    ).withColumn("n_hit", dc.hit_words())
    got = sorted((r.doc_id, r.found.n_words, r.n_hit, r.found["items"]) for r in found.collect())
    assert got == sorted((i, *by_brute_force(t, items)) for i, t in docs)
    assert sum(n > 0 for _, _, n, _ in got) > 20


def test_report_over_a_corpus(spark, odd):
    rows = {r.doc_id: r for r in dc.document_contamination(spark, odd).collect()}
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    items = [tuple(r) for r in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect()]
    assert len(rows) == len(docs)
    for doc_id, text in sorted(docs, key=lambda r: r.doc_id)[::10]:
        n, hit, ids = by_brute_force(text, items)
        want = (n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), hit > 0 and 20 * hit >= n)
        assert tuple(rows[doc_id])[1:] == want
    assert any(r.contaminated for r in rows.values())


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert dc.benchmark_passages(docs, none).first().found["items"] == []
    assert dc.benchmark_passages(docs.limit(0), none).count() == 0
