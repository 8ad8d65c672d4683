"""A log-bilinear language model over a whole corpus, and unigram scores beside it.

Word counts of the entire corpus are gathered first.  The model predicts units: the most
frequent words, groups of all other words by their first letters, and the end of a text.
How many units there are grows with the distinct words of the training texts.
The score of a unit after another is the product of their feature vectors plus a bias.  The
vectors are trained in numpy by noise-contrastive estimation on how often each unit follows
each other one in the training texts; with these counts the expectation over the noise is
exact, so no noise needs to be drawn.  Matrix products over blocks of units give each
unit's normaliser, and with it normalised log-probabilities of every unit after it.  Inside
a group, a word has its share of the group's smoothed counts.

Counts of frequent words go to every worker as a table of fixed size; counts of the others
are joined by word, which keeps hot words out of the shuffle.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.words import text_blocks
from ridelake.sinks.lake import cut_lineage

# Word units are 6 * V ** 0.4 for V distinct words (1,500 for a million, 24,000 for a billion),
# and groups half as many.  So the pairs of units, and the time to train, grow a little slower than V.
UNIT_FACTOR, UNIT_POWER = 6, 0.4
# Pairs of units that a task counts at once, and pairs of one matrix product.
COUNTED_PAIRS, BLOCK_PAIRS = 4_000_000, 4_000_000
# Frequent words whose counts every worker holds: about 25 MB.
HELD_WORDS = 200_000
# Words counted in a task before their counts are passed on.
COUNTED_WORDS = 400_000

DIMENSIONS, NOISE, STEPS, RATE = 32, 25, 200, 0.05


def words_of(text: str | None) -> list[bytes]:
    """Words between white space, A-Z lower-cased, as UTF-8."""
    return (text or "").encode().lower().split()


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """How often each word occurs: word, n."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        as_batch = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for value in batch.column(0):
                counts.update(words_of(value.as_py()))
                if len(counts) > COUNTED_WORDS:
                    yield as_batch()
                    counts.clear()
        yield as_batch()

    return docs.select(text).mapInArrow(counted, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary(NamedTuple):
    """Counts of the frequent words, which of them are units, and totals of all training tokens."""

    counts: dict[bytes, int]
    units: dict[bytes, int]
    ends: int
    tokens: int
    distinct: int
    group_tokens: np.ndarray
    group_words: np.ndarray

    @property
    def end(self) -> int:
        """Unit of the end of a text, the last one."""
        return len(self.units) + len(self.group_tokens)

    def unit(self, word: bytes) -> int:
        found = self.units.get(word)
        return len(self.units) + zlib.crc32(word[:3]) % len(self.group_tokens) if found is None else found


def vocabulary(counts: DataFrame, n_texts: int) -> Vocabulary:
    """Totals over all counted words, and the most frequent of them."""
    distinct = counts.count()
    top = [(bytes(r.word), r.n) for r in counts.orderBy(F.desc("n"), "word").limit(HELD_WORDS).collect()]
    units = {word: i for i, (word, _) in enumerate(top[: int(UNIT_FACTOR * distinct**UNIT_POWER)])}
    groups = len(units) // 2 + 1
    group_tokens, group_words = np.zeros(groups, np.int64), np.zeros(groups, np.int64)
    group = F.crc32(F.substring("word", 1, 3)) % groups
    for r in counts.groupBy(group.alias("at")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        group_tokens[r["at"]], group_words[r["at"]] = r.n, r.words
    tokens = int(group_tokens.sum()) + n_texts
    for word, n in top[: len(units)]:
        at = zlib.crc32(word[:3]) % groups
        group_tokens[at] -= n
        group_words[at] -= 1
    return Vocabulary(dict(top), units, n_texts, tokens, distinct + (n_texts > 0), group_tokens, group_words)


class Follows(NamedTuple):
    """Which of ``n`` units follow each other, as ascending ``unit before * n + unit``, and how often."""

    n: int
    pairs: np.ndarray
    times: np.ndarray


def following_units(docs: DataFrame, text: str, shared) -> Follows:
    """How often each unit follows each other one; a text starts after the end of another."""
    n = shared.value.end + 1

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, waiting, size = shared.value, [], 0

        def rows() -> Iterator[pa.RecordBatch]:
            pairs, times = np.unique(np.concatenate([np.zeros(0, np.int64), *waiting]), return_counts=True)
            for at in range(0, len(pairs), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(pairs[at : at + 100_000]), pa.array(times[at : at + 100_000])], ["pair", "n"])

        for batch in batches:
            for block in text_blocks(batch.column(0)):
                units = [known.end]
                for value in block:
                    units += [known.unit(w) for w in words_of(value.as_py())]
                    units.append(known.end)
                units = np.array(units)
                waiting.append(units[:-1] * n + units[1:])
                size += len(units)
                if size > COUNTED_PAIRS:
                    yield from rows()
                    waiting, size = [], 0
        yield from rows()

    counts = docs.select(text).mapInArrow(counted, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs, times = counts["pair"].to_numpy(), counts["n"].to_numpy()
    order = np.argsort(pairs)
    return Follows(n, pairs[order], times[order].astype(np.float64))


class Bilinear(NamedTuple):
    """Feature vectors of units as context and as target, biases, and the normaliser of each context."""

    context: np.ndarray
    target: np.ndarray
    bias: np.ndarray
    norm: np.ndarray

    def log10(self, before: np.ndarray, unit: np.ndarray) -> np.ndarray:
        """Normalised log10 probability of each ``unit`` after the one ``before`` it."""
        return (np.einsum("ij,ij->i", self.context.take(before, 0), self.target.take(unit, 0)) + self.bias[unit] - self.norm[before]) / np.log(10)


def train(follows: Follows, dimensions: int = DIMENSIONS, steps: int = STEPS, seed: int = 0) -> Bilinear:
    """Fit feature vectors and biases; memory holds the observed pairs and one block of all others."""
    rng = np.random.default_rng(seed)
    n, total = follows.n, max(1.0, follows.times.sum())
    noise = (np.bincount(follows.pairs % n, follows.times, n) + 1) / (follows.times.sum() + n)
    drawn = (NOISE * np.bincount(follows.pairs // n, follows.times, n) / total).astype(np.float32)
    share = (follows.times / total).astype(np.float32)
    shift, chance = np.log(NOISE * noise).astype(np.float32), noise.astype(np.float32)
    height = max(1, BLOCK_PAIRS // n)
    tops = range(0, n, height)
    bounds = np.searchsorted(follows.pairs, [*(top * n for top in tops), n * n])
    p = [rng.normal(0, 0.1, (n, dimensions)).astype(np.float32), rng.normal(0, 0.1, (n, dimensions)).astype(np.float32), np.log(noise).astype(np.float32)]
    m, v = [np.zeros_like(x) for x in p], [np.zeros_like(x) for x in p]
    for step in range(1, steps + 1):
        context, target, bias = p
        gradient = [np.zeros_like(x) for x in p]
        for top, start, stop in zip(tops, bounds[:-1], bounds[1:]):
            rows = slice(top, top + height)
            real = 1 / (1 + np.exp(shift - np.clip(context[rows] @ target.T + bias, -40, 40)))
            seen, own = follows.pairs[start:stop] - top * n, share[start:stop]
            missed = own * (real.reshape(-1)[seen] - 1)
            error = real * drawn[rows, None] * chance
            error.reshape(-1)[seen] += missed
            gradient[0][rows] = error @ target
            gradient[1] += error.T @ context[rows]
            gradient[2] += error.sum(axis=0)
        for i, g in enumerate(gradient):
            m[i] = 0.9 * m[i] + 0.1 * g
            v[i] = 0.99 * v[i] + 0.01 * g * g
            p[i] = p[i] - RATE * (1 - step / (steps + 1)) * (m[i] / (1 - 0.9**step)) / (np.sqrt(v[i] / (1 - 0.99**step)) + 1e-10)
    context, target, bias = (x.astype(np.float64) for x in p)
    norm = np.zeros(n)
    for top in tops:
        scores = context[top : top + height] @ target.T + bias
        most = scores.max(axis=1)
        norm[top : top + height] = most + np.log(np.exp(scores - most[:, None]).sum(axis=1))
    return Bilinear(*p[:2], bias, norm)


SCORED = "struct<n_tokens:bigint,n_known:bigint,counts:double,model:double,rare:array<struct<word:binary,n:bigint>>>"


def _scorer(shared, model):
    def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, learned = shared.value, model.value
        held = {w: (np.log10(n + 1), known.unit(w)) for w, n in known.counts.items()}
        n_words = len(known.units)
        shares = np.zeros(known.end + 1)
        shares[n_words : known.end] = -np.log10(known.group_tokens + known.group_words + 1.0)
        end = np.log10(known.ends + 1)
        kind = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("counts", pa.float64()), ("model", pa.float64()), ("rare", pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())])))])
        for texts in columns:
            rows = []
            for value in texts:
                units, logs, inside, rare = [known.end], [], 0.0, []
                for word in words_of(value.as_py()):
                    found = held.get(word)
                    if found is None:
                        units.append(known.unit(word))
                        rare.append(word)
                    else:
                        units.append(found[1])
                        logs.append(found[0])
                        if found[1] >= n_words:
                            inside += found[0]
                units = np.array([*units, known.end])
                # Pieces keep the vectors of a very long text small.
                chances = sum(float(learned.log10(units[:-1][at : at + 10_000], units[1:][at : at + 10_000]).sum()) for at in range(0, len(units) - 1, 10_000))
                rows.append({
                    "n_tokens": len(units) - 1, "n_known": len(logs) + (known.ends > 0), "counts": float(np.sum(logs)) + end, "model": chances + float(shares[units[1:]].sum()) + inside,
                    "rare": [{"word": w, "n": n} for w, n in Counter(rare).items()],
                })
            yield pa.array(rows, kind)

    return F.arrow_udf(scored, SCORED).asNondeterministic()


def language_scores(docs: DataFrame, training: Column, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model of those for which ``training`` holds.

    Output per row: its id, ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by add-one unigram counts) and
    ``score`` (by the log-bilinear model).  Null and empty texts are one end token.  Every row is
    scored by itself, also where ids are null or repeated.  Without training texts
    all tokens are unknown.  Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"), training.alias("training"))
    learned = docs.where("training")
    counts = cut_lineage(word_counts(learned, "text"))
    known = vocabulary(counts, learned.count())
    shared = context.broadcast(known)
    model = context.broadcast(train(following_units(learned, "text", shared)))

    scored = cut_lineage(docs.select("id", F.monotonically_increasing_id().alias("row"), _scorer(shared, model)("text").alias("s")).select("id", "row", "s.*"))
    rare = scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", F.col("r.n").alias("times")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_counts"), F.sum("times").alias("rare_known"))
    also = F.coalesce("rare_counts", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_column),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("bigint").alias("train_tokens"),
        (F.col("counts") + also - F.col("n_tokens") * F.lit(float(np.log10(known.tokens + known.distinct + 1)))).alias("base_score"),
        (F.col("model") + also).alias("score"),
    )


def held_out(id_column: str) -> Column:
    """One document in seven, by a checksum of its id, is kept from training."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 7 == 2


def language_score_report(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probabilities of each document of a corpus; some documents are held out of training."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scores = language_scores(docs, ~held_out("doc_id"))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
