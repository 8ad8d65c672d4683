"""Severity of toxic language by cumulative-link ordinal regression on sparse text features.

Features are the distinct words of a text and their first four and five bytes, which also
catch inflected forms; a beginning counts once per word.  One weight per feature is shared by all grades; ordered thresholds on the
weighted sum give the chance of reaching each grade, and their total is the expected
severity.  The features are chosen, and the model is fitted, on a bounded sample of labelled
documents; every document is then scored over its whole text.

Labels say only whether a text is toxic.  Grades come from how many different words with the
terms that set toxic texts apart a toxic text uses: 0 clean, then about equal shares of the
toxic texts from mild to severe.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.words import ALPHANUMERIC, LOWER, text_blocks
from ridelake.sinks.lake import cut_lineage

# Labelled documents used for fitting, about.
SAMPLE_ROWS = 20_000
# Features kept, and how many standard errors their log odds must be from even.
FEATURES, MARKED = 4096, 4.0
GRADES = 4
REMEMBERED = 400_000
_TABLE = bytes(int(b) if ALPHANUMERIC[b] else 32 for b in LOWER)


def words_of(text: str | None) -> list[bytes]:
    """Letters and digits of a text in runs, A-Z lower-cased, as UTF-8."""
    return (text or "").encode().translate(_TABLE).split()


def terms_of(word: bytes) -> list[bytes]:
    """A word as features: itself, and its beginnings, which end in an asterisk."""
    return [word, *(word[:n] + b"*" for n in (4, 5) if len(word) >= n)]


class SeverityModel(NamedTuple):
    """Weights of terms, the thresholds between grades in ascending order, and the weighted sum from which a text is toxic."""

    weights: dict[bytes, float]
    thresholds: np.ndarray
    cut: float = np.inf

    def chances(self, sums: np.ndarray) -> np.ndarray:
        """Chance of reaching each grade from 1 on, one row per weighted sum."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - np.asarray(sums)[:, None], -50, 50)))


def fit(rows: list[np.ndarray], grades: np.ndarray, terms: list[bytes], n_grades: int, steps: int = 1500, rate: float = 0.05, decay: float = 1e-6) -> SeverityModel:
    """Fit the proportional-odds model to documents given as term numbers, by Adam on the full sample.

    Weights are not negative: no harmless word makes up for an insult.
    """
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    term = np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)
    # Parameters: weights, then the first threshold and the logarithms of the gaps to the next ones.
    p = np.concatenate((np.zeros(len(terms)), [1.0], np.zeros(n_grades - 2)))
    m, v = np.zeros_like(p), np.zeros_like(p)
    ends = np.eye(n_grades + 1)[:, 1:-1]
    for step in range(1, steps + 1):
        gaps = np.exp(p[len(terms) + 1 :])
        thresholds = p[len(terms)] + np.concatenate(([0.0], np.cumsum(gaps)))
        sums = np.bincount(at, p[term], len(rows))
        reach = 1 / (1 + np.exp(-np.clip(thresholds[None, :] - sums[:, None], -50, 50)))
        reach = np.hstack((np.zeros((len(rows), 1)), reach, np.ones((len(rows), 1))))
        low, high = reach[np.arange(len(rows)), grades], reach[np.arange(len(rows)), grades + 1]
        chance = np.maximum(high - low, 1e-12)
        to_sum = 1 - high - low
        to_threshold = ends[grades] * (low * (1 - low) / chance)[:, None] - ends[grades + 1] * (high * (1 - high) / chance)[:, None]
        to_threshold = to_threshold.sum(axis=0)
        later = np.cumsum(to_threshold[::-1])[::-1]
        gradient = np.concatenate((np.bincount(term, to_sum[at], len(terms)), later[:1], later[1:] * gaps)) / len(rows)
        gradient[: len(terms)] += decay * p[: len(terms)]
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        np.maximum(p[: len(terms)], 0, out=p[: len(terms)])
    thresholds = p[len(terms)] + np.concatenate(([0.0], np.cumsum(np.exp(p[len(terms) + 1 :]))))
    return SeverityModel(dict(zip(terms, p[: len(terms)].tolist(), strict=True)), thresholds)


def best_cut(sums: np.ndarray, toxic: np.ndarray) -> float:
    """The value that tells toxic from clean with the fewest errors, midway between the sums beside it."""
    values, at = np.unique(sums, return_inverse=True)
    clean_from = np.bincount(at, ~toxic)[::-1].cumsum()[::-1]
    toxic_below = np.concatenate(([0], np.bincount(at, toxic).cumsum()[:-1]))
    best = int((clean_from + toxic_below)[1:].argmin()) + 1 if len(values) > 1 else 0
    return float(values[max(0, best - 1) : best + 1].mean())


def _term_counts(sample: DataFrame) -> DataFrame:
    """Documents of each label that hold a term: term, toxic, n."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
                counts[toxic].update({t for w in set(words_of(text.as_py())) for t in terms_of(w)})
            for toxic, own in enumerate(counts):
                columns = [pa.array(list(own), pa.binary()), pa.array([toxic] * len(own), pa.int32()), pa.array(list(own.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["term", "toxic", "n"])

    return sample.mapInArrow(counted, "term binary, toxic int, n bigint")


def telling_terms(sample: DataFrame, features: int = FEATURES) -> dict[bytes, float]:
    """The terms that most surely mark toxic documents, with their log odds."""
    totals = sample.groupBy("toxic").count()
    totals = {r["toxic"]: r["count"] for r in totals.collect()}
    if len(totals) < 2:
        return {}
    counts = _term_counts(sample).groupBy("term").agg(*(F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in (0, 1)))
    odds = lambda k: F.log((F.col(f"n{k}") + 0.5) / (F.lit(totals[k] + 0.5) - F.col(f"n{k}")))
    counts = counts.withColumn("odds", odds(1) - odds(0)).withColumn("sure", F.col("odds") / F.sqrt(1 / (F.col("n0") + 0.5) + 1 / (F.col("n1") + 0.5)))
    chosen = counts.where(F.col("sure") >= MARKED).orderBy(F.desc("sure"), "term").limit(features)
    return {bytes(r.term): r.odds for r in chosen.collect()}


def train(sample: DataFrame) -> SeverityModel:
    """Fit a model on a bounded sample of documents with columns text and toxic (0 or 1; other rows are ignored)."""
    sample = cut_lineage(sample.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)"))
    odds = telling_terms(sample)
    if not odds:
        return SeverityModel({}, np.full(GRADES - 1, np.inf))
    terms = {t: i for i, t in enumerate(odds)}

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, telling = [], []
            for text in batch.column("text"):
                found = [[t for t in terms_of(w) if t in terms] for w in set(words_of(text.as_py()))]
                rows.append(sorted(terms[t] for own in found for t in own))
                telling.append(sum(map(bool, found)))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(telling, pa.int64()), pa.array(rows, pa.list_(pa.int64()))], ["toxic", "telling", "terms"])

    table = sample.mapInArrow(encoded, "toxic int, telling bigint, terms array<bigint>").toArrow()
    toxic, telling = table["toxic"].to_numpy() == 1, table["telling"].to_numpy()
    rows = [np.array(r, dtype=np.int64) for r in table["terms"].to_pylist()]
    bounds = np.quantile(telling[toxic], np.linspace(0, 1, GRADES)[1:-1])
    grades = np.where(toxic, 1 + np.searchsorted(bounds, telling), 0)
    model = fit(rows, grades, list(odds), GRADES)
    weights = np.array([*model.weights.values()])
    return model._replace(cut=best_cut(np.array([weights[r].sum() for r in rows]), toxic))


class Scorer:
    """Weighted sums of texts over their distinct words, remembering the weights of words seen."""

    def __init__(self, model: SeverityModel):
        self.weights = model.weights
        self.words: dict[bytes, float] = {}

    def weight(self, word: bytes) -> float:
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        weight = sum(self.weights.get(t, 0.0) for t in terms_of(word))
        if len(word) <= 64:
            self.words[word] = weight
        return weight

    def sum(self, words: Iterable[bytes]) -> float:
        found = []
        for word in set(words):
            weight = self.words.get(word)
            if weight is None:
                weight = self.weight(word)
            if weight:
                found.append(weight)
        return math.fsum(found)


def severity(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` to every document: expected ``severity`` (0 to ``GRADES - 1``), and whether it is ``toxic``.

    Null and empty texts score like any text without telling terms.  A model without
    training data finds nothing toxic.  A column ``toxicity`` of ``docs`` is replaced,
    others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(shared.value)
        for texts in columns:
            sums = np.array([scorer.sum(words_of(t)) for block in text_blocks(texts) for t in block.to_pylist()], dtype=np.float64)
            yield pa.StructArray.from_arrays([pa.array(shared.value.chances(sums).sum(axis=1)), pa.array(sums >= shared.value.cut)], ["severity", "toxic"])

    score = F.arrow_udf(scored, "struct<severity:double,toxic:boolean>").asNondeterministic()
    return docs.withColumn("toxicity", score(text))


def labelled_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts of about ``sample_rows`` documents with a label, taken by a hash of their id.

    The labels are sampled first, so they are few enough to be sent to the documents.
    """
    labels = labels.where("toxic IN (0, 1)").select("doc_id", "toxic")
    every = F.lit(max(1, -(-labels.count() // sample_rows)))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), every) == 0)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of each document of a corpus, and whether it is toxic."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = train(labelled_documents(docs, spark.read.parquet(f"{root}/labels.parquet")))
    scored = severity(docs, model)
    return scored.select("doc_id", "toxicity.severity", "toxicity.toxic")
