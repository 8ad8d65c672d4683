import random

import corpus_pipeline as cp


def test_each_stage_keeps_clean_documents_and_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in cp.STAGES[:-1]:
        kept = stage(spark, docs, odd).cache()
        assert kept.columns == columns
        assert 0.6 * before < kept.count() <= before, name
        docs, before = kept, kept.count()
    assert docs.groupBy("text").count().where("count > 1").isEmpty()


def test_pipeline_returns_the_mix(spark, sf001):
    rows = cp.run(spark, sf001).select("doc_id", "copies").collect()
    assert rows and all(r["copies"] in (1, 2) for r in rows)
    assert len({r.doc_id for r in rows}) == len(rows)


def test_repeated_and_missing_ids_through_all_stages(spark, sf001):
    # Texts made up for this test.
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(7)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (9, texts[1]), (2, texts[2])]
    rows += [(None, texts[3]), (None, texts[3]), (None, texts[4]), (None, texts[4] + " more"), (None, texts[5]), (5, texts[5]), (None, texts[6])]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in cp.STAGES:
        docs = stage(spark, docs, sf001).cache()
        if name == "exact duplicates":
            kept = sorted((r.text, r.doc_id) for r in docs.collect())
            assert kept == sorted([(texts[0], 1), (texts[1], 9), (texts[2], 2), (texts[3], None), (texts[4], None), (texts[4] + " more", None), (texts[5], 5), (texts[6], None)])
    # Every document of the only source enters the mix, some twice.
    got = [(r.doc_id, r.text[:300]) for r in docs.collect()]
    assert len(got) == len(set(got)) == 7 and sum(i is None for i, _ in got) == 3
