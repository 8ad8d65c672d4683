import random

import numpy as np
import pytest

from ridelake.llm import toxicity as tx


def test_held_out_documents_are_told_apart(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labelled = tx.labelled_documents(docs, spark.read.parquet(f"{root}/labels.parquet")).cache()
    model = tx.train(labelled.where("doc_id % 4 != 0"))
    rows = tx.severity(labelled.where("doc_id % 4 = 0"), model).collect()
    assert len(rows) > 500
    found = {label: [r.toxicity.toxic for r in rows if r.toxic == label] for label in (0, 1)}
    assert sum(found[0]) <= 0.01 * len(found[0])
    assert sum(found[1]) >= 0.9 * len(found[1])


def test_more_severe_texts_score_higher(spark):
    # Texts made up for this test: "foul" words among neutral ones.
    rng = random.Random(0)
    text = lambda foul: " ".join(rng.sample([*(f"foul{rng.randrange(3)}x" for _ in range(foul)), *(f"w{rng.randrange(200)}" for _ in range(30))], foul + 30))
    rows = [(text(foul), int(foul > 0)) for foul in [0] * 300 + [1] * 60 + [4] * 60 + [12] * 60] + [(None, 0), ("", 0), ("x", None)]
    model = tx.train(spark.createDataFrame(rows, "text string, toxic int"))
    docs = spark.createDataFrame([("foul1x",), ("foul0x foul1x foul2x",), ("w1 w2",), (None,), ("",)], "text string").selectExpr("*", "1 AS toxicity", "2 AS toxic")
    mild, severe, *clean = (r.toxicity for r in tx.severity(docs, model).collect())
    assert severe.severity > mild.severity > 0.5 > max(c.severity for c in clean)
    assert 0 <= min(c.severity for c in clean) and severe.severity <= tx.GRADES - 1


def test_fit_recovers_ordered_thresholds():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 2, (20_000, 2))
    latent = x @ np.array([2.0, 1.0]) + rng.logistic(size=len(x))
    grades = np.searchsorted([0.0, 1.5, 3.0], latent)
    model = tx.fit([np.flatnonzero(r) for r in x], grades, [b"a", b"b"], 4, decay=0)
    assert model.thresholds == pytest.approx([0.0, 1.5, 3.0], abs=0.12)
    assert list(model.weights.values()) == pytest.approx([2.0, 1.0], abs=0.12)


def test_without_labels_nothing_is_toxic(spark):
    model = tx.train(spark.createDataFrame([("a", 0)], "text string, toxic int"))
    docs = spark.createDataFrame([("a",), (None,)], "text string")
    assert [r.toxicity.severity for r in tx.severity(docs, model).collect()] == pytest.approx([0, 0])
    assert tx.severity(docs.limit(0), model).count() == 0
