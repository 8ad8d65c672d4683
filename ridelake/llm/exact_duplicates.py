"""Exact duplicates found through a minimal perfect hash over the digests of known texts.

An index holds each distinct text once, as its SHA-256 digest, the id of the document that
stays and the number of copies.  It is cut into shards by digest; in a shard of n digests
a displacement table maps every member digest to a slot of its own among exactly n slots.
Any other digest also lands in some slot, so a lookup always compares the full digest kept
there: a match is a repeat, a mismatch a text the index does not know.

Shards keep a bounded number of digests however large the history is, and the documents
of a shard are looked up in portions of bounded size, so one text with very many copies is
spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sinks.lake import cut_lineage

# Expected digests per shard: 3 MB of slots.
SHARD_DIGESTS = 50_000
# Documents of a shard looked up in one go.
PORTION_ROWS = 100_000
# Digests per displacement bucket; smaller is easier to place and takes more room.
BUCKET = 4

SHARD = "shard bigint, displacements binary, slots binary, keep_ids binary, copies binary"


def _parts(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Three independent 64-bit numbers from each 32-byte digest; the shard uses the fourth."""
    words = digests.reshape(-1, 32).view("<u8")
    return words[:, 0], words[:, 1], words[:, 2] | np.uint64(1)


def _slots(first: np.ndarray, step: np.ndarray, displacement: np.ndarray, n: int) -> np.ndarray:
    mixed = first + displacement.astype(np.uint64) * step
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(n)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacements per bucket, and the slot of every digest: each of 0..n-1 exactly once.

    Buckets are placed largest first; each takes the smallest displacement that sends its
    digests to free slots.
    """
    choice, first, step = _parts(digests)
    n = len(first)
    buckets = max(1, -(-n // BUCKET))
    bucket = (choice % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    displacements, slots, taken = np.zeros(buckets, np.uint32), np.empty(n, np.int64), np.zeros(n, bool)
    tries = np.arange(256)
    for b in np.argsort(ends[:-1] - ends[1:], kind="stable"):
        members = order[ends[b] : ends[b + 1]]
        if not len(members):
            break
        shift = 0
        while True:
            options = _slots(first[members], step[members], (tries + shift)[:, None], n)
            ordered = np.sort(options, axis=1)
            free = ~taken[options].any(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
            if free.any():
                pick = int(free.argmax())
                displacements[b] = shift + pick
                slots[members] = options[pick]
                taken[options[pick]] = True
                break
            shift += len(tries)
    return displacements, slots


def find_slots(digests: np.ndarray, displacements: np.ndarray, n: int) -> np.ndarray:
    """The one slot where each digest would be kept."""
    choice, first, step = _parts(digests)
    bucket = (choice % np.uint64(len(displacements))).astype(np.int64)
    return _slots(first, step, displacements[bucket], n)


def _stack(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype=np.uint8).reshape(-1, 32)


def _build(group: pd.DataFrame) -> pd.DataFrame:
    digests = _stack(group["digest"])
    displacements, slots = perfect_hash(digests)
    order = np.argsort(slots)
    columns = [digests[order], group["keep_id"].to_numpy(np.int64)[order], group["copies"].to_numpy(np.int64)[order]]
    return pd.DataFrame([[int(group["shard"].iloc[0]), displacements.tobytes(), *(c.tobytes() for c in columns)]], columns=["shard", "displacements", "slots", "keep_ids", "copies"])


def _look_up(docs: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    out = docs[["id", "digest"]].assign(keep_id=None, copies=None).astype({"keep_id": "Int64", "copies": "Int64"})
    if len(docs) and len(index):
        shard = index.iloc[0]
        kept = np.frombuffer(shard["slots"], dtype=np.uint8).reshape(-1, 32)
        own = _stack(docs["digest"])
        slots = find_slots(own, np.frombuffer(shard["displacements"], dtype=np.uint32), len(kept))
        member = (kept[slots] == own).all(axis=1)
        for column, source in (("keep_id", "keep_ids"), ("copies", "copies")):
            out.loc[member, column] = np.frombuffer(shard[source], dtype=np.int64)[slots[member]]
    return out


def _shard(count: int) -> F.Column:
    """Shard of a digest, from its last 7 bytes."""
    return F.conv(F.hex(F.substring("digest", 26, 7)), 16, 10).cast("bigint") % count


def build_index(texts: DataFrame, shards: int) -> DataFrame:
    """Index distinct texts given as digest, keep_id, copies; one row per non-empty shard."""
    return texts.withColumn("shard", _shard(shards)).groupBy("shard").applyInPandas(_build, SHARD)


def look_up(docs: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Find documents (id, digest) in an index: adds keep_id and copies, null for unknown texts."""
    docs = docs.withColumn("shard", _shard(shards))
    # One row per SHARD_DIGESTS texts, so small enough to send everywhere.
    portions = F.broadcast(docs.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / PORTION_ROWS).alias("portions")))
    docs = docs.join(portions, "shard").withColumn("portion", F.pmod(F.xxhash64("id"), "portions")).drop("portions")
    index = index.join(portions, "shard").withColumn("portion", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("portions") - 1))).drop("portions")
    docs, index = (side.groupBy("shard", "portion") for side in (docs, index))
    return docs.cogroup(index).applyInPandas(_look_up, "id bigint, digest binary, keep_id bigint, copies bigint")


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Each distinct digest of documents (id, digest) with its largest id and number of copies."""
    return docs.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))


def exact_duplicates(docs: DataFrame, history: DataFrame | None = None, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Say for every document which copy of its text stays: the one with the largest id.

    ``history`` holds documents of earlier runs; by default ``docs`` are their own history.
    Texts known from the history keep its document and count its copies besides the new
    ones; unknown texts are grouped among themselves.  Output, one row per row of ``docs``:
    the id, ``keep_id``, ``group_size`` and ``text_sha256``.  A null text equals an empty
    one; a null id stays null and never wins against another; other columns are ignored.
    """
    digests = [
        side.select(F.col(id_column).cast("bigint").alias("id"), F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest"))
        for side in (docs, history if history is not None else docs)
    ]
    docs = cut_lineage(digests[0])
    known = cut_lineage(distinct_texts(docs if history is None else digests[1]).withColumn("keep_id", F.coalesce("keep_id", F.lit(-(2**63)))))
    shards = max(1, -(-known.count() // SHARD_DIGESTS))
    found = look_up(docs, build_index(known, shards), shards)
    if history is not None:
        found = cut_lineage(found)
        new = distinct_texts(found.where("keep_id IS NULL")).withColumnsRenamed({"keep_id": "new_id", "copies": "new_copies"})
        again = found.where("keep_id IS NOT NULL").groupBy("digest").agg(F.lit(None).cast("bigint").alias("new_id"), F.count(F.lit(1)).alias("new_copies"))
        found = found.join(new.unionByName(again), "digest").select(
            "id", "digest", F.coalesce("keep_id", "new_id").alias("keep_id"), (F.coalesce("copies", F.lit(0)) + F.col("new_copies")).alias("copies")
        )
    return found.select(
        F.col("id").alias(id_column),
        F.when(F.col("keep_id") != -(2**63), F.col("keep_id")).alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Which of the equal texts of a corpus stays, for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return exact_duplicates(docs).select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
