"""Near-duplicate documents by SetSketch registers, confirmed on their full shingle sets.

A document is the set of its runs of five words.  Its sketch holds, per register, the
smallest exponential variate over the set, rounded to a power of ``SPACING`` and cut off at
both ends of a 16-bit range.  Registers of two documents agree with a probability close to
the Jaccard similarity of their sets, so documents that share a band of four registers are
candidates; a maximum-likelihood estimate over all registers and both set sizes drops the
hopeless ones, and the rest are decided on the full sets.

Groups of copies never meet all in one place:

* equal sets are collapsed into one representative first;
* representatives that share a band are compared with a few centres of it, chosen anew in
  each band, and each is linked with the best centre that the full sets confirm;
* only documents that share a band but are still in different components remain.  Those
  that also share one of their rarest shingles are compared, again with centres first, then
  with each other, so every possible link is either confirmed, refuted, or between
  documents already connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.words import mix, runs, text_blocks, word_hashes
from ridelake.operators.graph import connected_components
from ridelake.operators.joins import broadcast_if_bounded
from ridelake.sinks.lake import cut_lineage

SHINGLE = 5
# Documents are linked from this Jaccard similarity, in per cent.
SIMILAR = 75
# Four registers are a band; a pair at the threshold shares one of 24 bands in 99.99 % of cases.
REGISTERS = 96
SPACING = 1.001
SCALE = 20.0
# An estimate from 96 registers has a standard error of 4.4 points at the threshold.
HOPELESS = 0.55

_random = np.random.default_rng(77)
_MULTIPLIERS = _random.integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Centres of a band are its smallest ids after a bit flip; bands take turns with these.
_FLIPS = [int(x) for x in _random.integers(0, 2**62, 3)]


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    words = word_hashes(texts)
    every = runs(words.hashes, size)
    sets = []
    for low, high in zip(words.ends[:-1], words.ends[1:], strict=True):
        sets.append(np.unique(every[low : high - size + 1]) if high - low >= size else runs(words.hashes[low:high], max(1, high - low)))
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers of non-empty sets, one row of 16-bit values per set."""
    sizes = np.array([len(s) for s in sets])
    flat, starts = np.concatenate(sets), np.concatenate(([0], np.cumsum(sizes)[:-1]))
    least = np.empty((len(sets), REGISTERS), dtype=np.uint64)
    scratch = np.empty_like(flat)
    for i, by in enumerate(_MULTIPLIERS):
        np.multiply(flat, by, out=scratch)
        least[:, i] = np.minimum.reduceat(scratch, starts)
    variates = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64)
    return np.clip(np.floor(1 - np.log(variates / SCALE) / np.log(SPACING)), 0, 2**16 - 1).astype(np.uint16)


def likely_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs, given their registers and set sizes."""
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    share = (n_a / (n_a + n_b))[:, None]
    other = 1 - share
    j = np.minimum(share / other, other / share) * np.linspace(0, 1, 101)[None, :]
    chance = lambda x: -np.log1p(-np.clip(x, 0, 1) * (SPACING - 1) / SPACING) / np.log(SPACING)
    up, down = chance(share - other * j), chance(other - share * j)
    tiny = 1e-12
    fit = above * np.log(up + tiny) + below * np.log(down + tiny) + (REGISTERS - above - below) * np.log(np.maximum(1 - up - down, tiny))
    return j[np.arange(len(j)), fit.argmax(axis=1)]


SKETCH = "struct<n_shingles:bigint,low:bigint,high:bigint,bands:array<bigint>>"


def _sketches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in columns:
        parts = []
        for block in text_blocks(texts):
            sets = shingle_sets(block)
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            sums = np.array([[s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)] for s in sets], dtype=np.uint64).view(np.int64)
            full = np.flatnonzero(sizes)
            bands = registers([sets[i] for i in full]).view(np.int64) if len(full) else np.empty((0, REGISTERS // 4), np.int64)
            ends = np.concatenate(([0], np.cumsum((sizes > 0) * (REGISTERS // 4)))).astype(np.int32)
            fields = [pa.array(sizes), pa.array(sums[:, 0]), pa.array(sums[:, 1]), pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel()))]
            parts.append(pa.StructArray.from_arrays(fields, ["n_shingles", "low", "high", "bands"]))
        yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("n_shingles", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("bands", pa.list_(pa.int64()))]))


def sketch(text: str) -> Column:
    """Set size, set key (two sums over its hashes) and bands of registers of a text column."""
    return F.arrow_udf(_sketches, SKETCH).asNondeterministic()(F.col(text))


def _shingle_lists(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in columns:
        sets = [s.view(np.int64) for block in text_blocks(texts) for s in shingle_sets(block)]
        ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *sets])))


def _likeness(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    for bands_a, bands_b, n_a, n_b in columns:
        a, b = (np.asarray(x.flatten()).astype(np.int64).view(np.uint16).reshape(-1, REGISTERS) for x in (bands_a, bands_b))
        yield pa.array(likely_similarity(a, b, np.asarray(n_a), np.asarray(n_b)))


def _agreement(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts_a, texts_b in columns:
        out = []
        for a, b in zip(texts_a, texts_b, strict=True):
            a, b = shingle_sets(pa.array([a.as_py(), b.as_py()]))
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(both > 0 and 100 * both >= SIMILAR * (len(a) + len(b) - both))
        yield pa.array(out, pa.bool_())


def _estimated(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) that may be similar, with their estimated similarity."""
    sides = [sketches.select(F.col("rep").alias(x), F.col("bands").alias(f"bands_{x}"), F.col("n_shingles").alias(f"n_{x}")) for x in "ab"]
    likeness = F.arrow_udf(_likeness, "double").asNondeterministic()
    known = pairs.join(sides[0], "a").join(sides[1], "b").withColumn("estimate", likeness("bands_a", "bands_b", "n_a", "n_b"))
    return known.where(F.col("estimate") >= HOPELESS).select("a", "b", "estimate")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) whose full shingle sets are similar enough."""
    sides = [texts.select(F.col("rep").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"]
    agreement = F.arrow_udf(_agreement, "boolean").asNondeterministic()
    checked = pairs.join(sides[0], "a").join(sides[1], "b").withColumn("linked", agreement("text_a", "text_b"))
    return checked.where("linked").select("a", "b")


def _rare_shingles(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The rarest shingles of each set (rep, n_shingles), as many as a similar set can lack.

    Order every set from rare to frequent shingles.  Two sets have at most as much in common
    as either has ``left`` from their first common shingle on, so similar sets meet early in
    both.  A copy changed too much to be linked starts with shingles of its own and meets
    nobody.  Output: rep, n_shingles, item, left; shingles of a single set are left out.
    """
    shingles = F.arrow_udf(_shingle_lists, "array<bigint>").asNondeterministic()
    items = cut_lineage(texts.join(sets.select("rep"), "rep").select("rep", F.explode(shingles("text")).alias("item")))
    met = items.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    left = F.row_number().over(Window.partitionBy("rep").orderBy(F.desc("n"), "item"))
    ranked = items.join(met, "item").select("rep", "item", left.alias("left"))
    return cut_lineage(ranked.join(sets, "rep").where(f"100 * left >= {SIMILAR} * n_shingles"))


# Sets with ``left`` shingles from the first common one on can still be similar.
_REACHABLE = f"{100 + SIMILAR} * least(left_a, left_b) >= {SIMILAR} * (n_shingles_a + n_shingles_b)"
# The smaller of two sets must have this much left to reach one at least as large.
_SMALLER = f"{100 + SIMILAR} * left >= {2 * SIMILAR} * n_shingles"


def _between_components(rare: DataFrame, components: DataFrame, centres_only: bool) -> DataFrame:
    """Pairs (a, b) that share a rare shingle but no component yet.

    With ``centres_only``, b is the set of each shingle that has the fewest rarer ones,
    which is the closest to what the others have in common.  Otherwise b is the smaller set.
    Texts made from one template, with too much of their own to be similar, share its shingles
    but have too few left to be the smaller set, so they are dropped before they are paired.
    """
    placed = rare.join(components, "rep")
    fields = ["rep", "component", "n_shingles", "left"]
    centre = F.max(F.struct("left", "rep", "component", "n_shingles")).alias("centre")
    crowds = placed.groupBy("item").agg(F.min("component").alias("low"), F.max("component").alias("high"), centre)
    crowds = crowds.where("low != high")
    a = placed.select("item", *(F.col(c).alias(f"{c}_a") for c in fields))
    if centres_only:
        b = crowds.select("item", *(F.col(f"centre.{c}").alias(f"{c}_b") for c in fields))
        pairs = a.join(b, "item").where(f"component_a != component_b AND {_REACHABLE}")
    else:
        # The lowest component of a shingle, often nearly all of its sets, is never paired with itself.
        low = crowds.select("item", "low")
        b = placed.where(_SMALLER).select("item", *(F.col(c).alias(f"{c}_b") for c in fields))
        outside = a.join(low, "item").where("component_a != low").drop("low").join(b, "item")
        outside = outside.unionByName(a.join(b.join(low, "item").where("component_b != low").drop("low"), "item").where("component_a < component_b"))
        larger = "(n_shingles_a > n_shingles_b OR (n_shingles_a = n_shingles_b AND rep_a > rep_b))"
        pairs = outside.where(f"component_a != component_b AND {larger} AND {_REACHABLE}")
    return pairs.select(F.col("rep_a").alias("a"), F.col("rep_b").alias("b")).distinct()


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """Components (rep, component) after joining those that a link (a, b) connects."""
    ends = [components.select(F.col("rep").alias(x), F.col("component").alias(y)) for x, y in (("a", "src"), ("b", "dst"))]
    between = cut_lineage(links.join(ends[0], "a").join(ends[1], "b").where("src != dst").select("src", "dst").distinct())
    moved = connected_components(between.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), between)
    moved = moved.select(F.col("node").alias("component"), F.col("component").alias("smaller"))
    return cut_lineage(components.join(moved, "component", "left").select("rep", F.coalesce("smaller", "component").alias("component")))


def similar_components(sketches: DataFrame, documents: DataFrame) -> DataFrame:
    """Component (its smallest id) of each representative that is linked with another.

    ``sketches``: rep, n_shingles, bands, with different non-empty sets; ``documents``:
    rep, text, of at least these.  Output: rep, component.
    """
    bands = sketches.select("rep", F.posexplode("bands").alias("band", "key"))
    flip = F.element_at(F.array(*map(F.lit, _FLIPS)), F.col("band") % len(_FLIPS) + 1)
    shared = bands.groupBy("band", "key").agg(F.min(F.col("rep").bitwiseXOR(flip)).alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = cut_lineage(bands.join(shared.select("band", "key", F.col("centre").bitwiseXOR(flip).alias("centre")), ["band", "key"]))
    mates = cut_lineage(crowded.select("rep").distinct())
    sketches = sketches.join(broadcast_if_bounded(mates), "rep")
    texts = cut_lineage(documents.join(broadcast_if_bounded(mates), "rep"))

    spokes = crowded.where("rep != centre").select(F.col("rep").alias("a"), F.col("centre").alias("b")).distinct()
    best = _estimated(spokes, sketches).groupBy("a").agg(F.max_by("b", "estimate").alias("b"))
    components = _merged(mates.withColumn("component", F.col("rep")), _confirmed(best, texts))

    placed = crowded.select("band", "key", "rep").join(components, "rep")
    mixed = placed.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    mixed = placed.join(mixed.select("band", "key"), ["band", "key"]).select("rep").distinct()
    rare = _rare_shingles(cut_lineage(mixed.join(sketches.select("rep", "n_shingles"), "rep")), texts)
    for centres_only in (True, False):
        pairs = cut_lineage(_estimated(_between_components(rare, components, centres_only), sketches))
        best = pairs.groupBy("a").agg(F.max_by("b", "estimate").alias("b"))
        components = _merged(components, _confirmed(best, texts))

    ends = [components.select(F.col("rep").alias(x), F.col("component").alias(f"component_{x}")) for x in "ab"]
    rest = pairs.join(ends[0], "a").join(ends[1], "b").where("component_a != component_b").select("a", "b")
    return _merged(components, _confirmed(rest, texts))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose word sets are similar, directly or through others.

    Output, one row per row of ``docs``: the id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id it is linked with, itself included.  Documents
    without words (null, empty, only white space) have an empty set and stay alone.
    Equal texts fall into one component.  Rows that repeat an id share its smallest
    component; other columns of ``docs`` are ignored.
    """
    documents = docs.select(F.col(id_column).alias("rep"), F.col(text).alias("text"))
    sketched = cut_lineage(documents.select("rep", sketch("text").alias("sketch")).select("rep", "sketch.*"))
    key = ["n_shingles", "low", "high"]
    sets = sketched.where("n_shingles > 0").groupBy(*key).agg(F.min("rep").alias("first"), F.first("bands").alias("bands"))
    sets = cut_lineage(sets)
    components = similar_components(sets.select(F.col("first").alias("rep"), "n_shingles", "bands"), documents)
    classes = sets.drop("bands").join(components.withColumnRenamed("rep", "first"), "first", "left")
    classes = classes.select(*key, F.coalesce("component", "first").alias("component"))
    out = sketched.drop("bands").join(classes, key, "left")
    return out.select(F.col("rep").alias(id_column), "n_shingles", F.coalesce("component", "rep").alias("component_id"))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document of a corpus; the document with the smallest id of each group stays."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).withColumn("kept", F.col("doc_id") == F.col("component_id"))
