"""Find benchmark passages inside training documents by winnowed fingerprints.

Benchmark items and documents are both reduced to fingerprints: of every
``WINDOW - GRAM + 1`` consecutive word grams, the one with the smallest hash.  Any span of
``WINDOW`` words that two texts share yields the same smallest gram in both, so comparing
fingerprints misses no shared span of that length.  Each matching fingerprint is then
extended: the ``WINDOW``-word windows around it are looked up among the item's windows,
which confirms the hit and gives its full extent.

Benchmarks are query sets and small next to the corpus.  Their windows are sent to the
executors in blocks of at most ``BLOCK_WINDOWS`` windows; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.words import ALPHANUMERIC, runs, text_blocks, whole_runs, word_hashes
from ridelake.sinks.lake import cut_lineage

WINDOW = 13
GRAM = 8
# 16 bytes a window: a block takes 64 MB on each executor.
BLOCK_WINDOWS = 4_000_000
# A document is contaminated from one word in this many inside a benchmark passage.
HIT_SHARE = 20

FOUND = "struct<n_words:bigint,spans:array<struct<first:bigint,last:bigint>>,items:array<string>>"


def winnow(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions of the smallest gram (the last of equal ones) of every ``width`` consecutive grams."""
    if len(grams) < width:
        return np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams, width)[:, ::-1]
    picked = np.arange(len(windows)) + width - 1 - windows.argmin(axis=1)
    return picked[np.concatenate(([True], picked[1:] != picked[:-1]))]


def item_windows(benchmark: DataFrame) -> DataFrame:
    """One row per item and window: item, size (words in the window), hash, grams (its fingerprints).

    An item shorter than ``WINDOW`` words is a single window of its own size.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = word_hashes(batch.column("text"), ALPHANUMERIC)
            rows = []
            for item, low, high in zip(batch.column("item").to_pylist(), words.ends[:-1], words.ends[1:], strict=True):
                own = words.hashes[low:high]
                if not len(own):
                    continue
                size = min(WINDOW, len(own))
                picks = np.zeros(0, np.uint64)
                if size == WINDOW:
                    grams = runs(own, GRAM)
                    picks = grams[winnow(grams, WINDOW - GRAM + 1)]
                whole = runs(own, size)
                rows += [(item, size, int(h), picks.view(np.int64).tolist() if i == 0 else []) for i, h in enumerate(whole.view(np.int64))]
            columns = list(zip(*rows, strict=True)) or [[], [], [], []]
            types = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["item", "size", "hash", "grams"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    return items.mapInArrow(windows, "item string, size bigint, hash bigint, grams array<bigint>")


class PassageIndex:
    """Windows and fingerprints of some benchmark items, as sorted arrays."""

    def __init__(self, windows: pa.Table):
        hashes = windows["hash"].to_numpy().view(np.uint64)
        sizes = windows["size"].to_numpy()
        items = np.array([x if x is not None else "" for x in windows["item"].to_pylist()], dtype=object)
        self.by_size = {}
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            own = own[np.argsort(hashes[own], kind="stable")]
            self.by_size[int(size)] = (hashes[own], items[own])
        grams = windows["grams"].combine_chunks()
        self.grams = np.unique(grams.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, set]]]:
        """Words of each text, and for texts with hits the hit words' positions and the items."""
        words = word_hashes(texts, ALPHANUMERIC)
        found: dict[int, tuple[list, set]] = {}
        for size, (known, items) in self.by_size.items():
            if size == WINDOW:
                starts = self.around_fingerprints(words)
                hashes = runs(words.hashes, size)[starts]
            else:
                starts, hashes = whole_runs(words, size)
            at = np.searchsorted(known, hashes)
            hit = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == hashes)
            for start, first, last in zip(starts[hit], at[hit], np.searchsorted(known, hashes[hit], side="right"), strict=True):
                text = int(np.searchsorted(words.ends, start, side="right")) - 1
                spans, ids = found.setdefault(text, ([], set()))
                spans.append((int(start - words.ends[text]), int(start - words.ends[text]) + size))
                ids.update(items[first:last])
        return np.diff(words.ends), found

    def around_fingerprints(self, words) -> np.ndarray:
        """First words of the windows that lie in one text and cover a fingerprint known from an item."""
        picked = winnow(runs(words.hashes, GRAM), WINDOW - GRAM + 1)
        grams = runs(words.hashes, GRAM)[picked]
        if not len(self.grams) or not len(grams):
            return np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        seeds = picked[self.grams[at] == grams]
        starts = np.unique(seeds[:, None] - np.arange(WINDOW - GRAM + 1))
        starts = starts[(starts >= 0) & (starts + WINDOW <= len(words.hashes))]
        text = np.searchsorted(words.ends, starts, side="right")
        return starts[starts + WINDOW <= words.ends[text]]


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping and touching spans."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def _scanner(spark: SparkSession, windows: pa.Table):
    shared = spark.sparkContext.broadcast(windows)

    @F.arrow_udf(FOUND)
    def scan(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = PassageIndex(shared.value)
        kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))), ("items", pa.list_(pa.string()))])
        for texts, earlier in columns:
            rows, before = [], earlier.to_pylist()
            for block in text_blocks(texts):
                counts, found = index.scan(block)
                for i, n_words in enumerate(counts.tolist()):
                    old = before[len(rows)] or {"spans": [], "items": []}
                    spans, items = found.get(i, ((), ()))
                    spans = joined([*spans, *((s["first"], s["last"]) for s in old["spans"])])
                    rows.append({"n_words": n_words, "spans": [{"first": a, "last": b} for a, b in spans], "items": sorted({*items, *old["items"]})})
            yield pa.array(rows, kind)

    return scan.asNondeterministic()


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Add ``found`` to every document: its word count, the word spans copied from benchmark items, and those items.

    ``spans`` are merged, in words, end exclusive; ``items`` are item ids as sorted strings.
    Null and empty texts have no words and no hits; items without words match nothing;
    repeated items and documents are each reported; a column ``found`` of ``docs`` is
    replaced, other columns pass through.
    """
    spark = docs.sparkSession
    windows = item_windows(benchmark)
    blocks = max(1, -(-windows.count() // block_windows))
    docs = docs.withColumn("found", F.lit(None).cast(FOUND))
    for block in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        docs = docs.withColumn("found", _scanner(spark, own)(F.col(text), F.col("found")))
        if block + 1 < blocks:
            docs = cut_lineage(docs)
    return docs


def hit_words() -> F.Column:
    """Words of ``found`` inside benchmark passages."""
    return F.aggregate("found.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])


def is_contaminated() -> F.Column:
    """At least one word in ``HIT_SHARE`` was copied from a benchmark item."""
    return (hit_words() > 0) & (F.lit(HIT_SHARE) * hit_words() >= F.col("found.n_words"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words and items found in each document of a corpus, and whether it should go."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = benchmark_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        hit_words().alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
