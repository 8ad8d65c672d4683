"""Mix the sources of a corpus to target weights, to the word.

Every source gets a budget of words.  Whole passes over the source come first; what is left
of the budget is filled with some of its documents, each once more.  Documents of equal
length are interchangeable for the budget, so the choice is made on a table of lengths:
every length gives its proportional share of documents, and a bounded-knapsack dynamic
programme over the remaining few words picks how many more of which length make the total
meet the budget.  Which documents of a length are taken is decided by a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from ridelake.sinks.lake import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
# Sources in order take these weights in turn.
WEIGHTS = (3, 1, 2)
# Words of the mix, relative to those of the corpus, and the most passes over a source.
SHARE, PASSES = 1.5, 2
# The dynamic programme runs over at most this many remaining words.
REMAINDER = 1 << 17
# Documents of one source and length ranked together.
RANKED_ROWS = 50_000


def source_targets(sources: DataFrame, share: float = SHARE, passes: float = PASSES, weights: tuple = WEIGHTS) -> DataFrame:
    """Words to take from each source (source, source_size): adds ``target``.

    The budget, ``share`` times all words, is divided by weight.  A target above ``passes``
    times its source is cut to that and its excess divided among the others by weight, until
    none is above.  In order of the level at which they fill up, the first sources are
    full; the level of the others follows from what these leave.
    """
    in_order = W.Window.orderBy(F.col("source").isNull(), "source")
    sources = sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1))
    most = F.lit(float(passes)) * F.col("source_size")
    everything = W.Window.partitionBy()
    earlier = W.Window.orderBy(most / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(W.Window.unboundedPreceding, -1)
    level = (F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    )
    sources = sources.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") < most)
    level = F.min(F.when(F.col("open"), F.struct(most / F.col("weight"), F.col("level").alias("level")))).over(everything)["level"]
    return sources.withColumn("target", F.coalesce(F.least(level * F.col("weight"), most), most)).drop("weight", "level", "open")


def fill(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take, at most ``counts``, so that their words come closest to ``budget`` from below.

    Each length first gives its share, rounded so that the running total keeps up with the
    budget less a reserve; the dynamic programme then spends the reserve exactly if some
    combination of the documents left over can.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    order = np.argsort(-lengths, kind="stable")
    reserve = min(budget, REMAINDER // 2)
    take, owed, share = np.zeros(len(lengths), np.int64), 0.0, (budget - reserve) / total
    for i in order.tolist():
        owed += share * float(lengths[i]) * float(counts[i])
        take[i] = min(int(counts[i]), int(owed // lengths[i]))
        owed -= float(take[i] * lengths[i])
    left = budget - int((take * lengths).sum())
    for i in order.tolist():  # documents longer than the reserve may have left more than the programme can hold
        if left <= REMAINDER:
            break
        more = min(int(counts[i] - take[i]), left // int(lengths[i]))
        take[i] += more
        left -= more * int(lengths[i])
    left = min(left, REMAINDER)

    # reached: bit s is set if some of the lots so far add up to s words; by[s]: the first lot to get there.
    reached, lots, by = 1, [], np.full(left + 1, -1, np.int64)
    inside = (1 << (left + 1)) - 1
    for i in order[::-1].tolist():
        spare, lot = int(counts[i] - take[i]), 1
        while spare and lot * int(lengths[i]) <= left and not reached >> left & 1:
            lot = min(lot, spare)
            words = lot * int(lengths[i])
            new = (reached << words) & inside & ~reached
            if new:
                bits = np.frombuffer(new.to_bytes(left // 8 + 1, "little"), np.uint8)
                by[np.flatnonzero(np.unpackbits(bits, bitorder="little")[: left + 1])] = len(lots)
                lots.append((i, lot))
                reached |= new
            spare, lot = spare - lot, lot * 2
    words = reached.bit_length() - 1
    while words:
        i, lot = lots[by[words]]
        take[i] += lot
        words -= lot * int(lengths[i])
    return take


def _quotas(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("size", ignore_index=True)
    target, source_size = float(group["target"].iloc[0]), int(group["source_size"].iloc[0])
    passes = int(target // source_size)
    extra = fill(group["size"].to_numpy(np.int64), group["n"].to_numpy(np.int64), round(target - passes * source_size))
    return group[["source", "size", "n"]].assign(passes=passes, extra=extra)


def mixed(docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source", share: float = SHARE, seed: int = 0) -> DataFrame:
    """Decide how often each document enters the mix.

    Output, one row per row of ``docs``: the id, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``copies``.  Null and empty texts have no words and are never taken; a
    null source is a source of its own, last in order; rows that repeat an id each count.
    Equal seeds give equal mixes.  Other columns are ignored.
    """
    sized = docs.select(
        F.col(id_column).alias("id"), F.col(source).alias("source"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")
    )
    sized = cut_lineage(sized)
    lengths = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    sources = cut_lineage(source_targets(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), share))
    same = lambda a, b, *columns: [a[c].eqNullSafe(b[c]) for c in columns]

    filled = lengths.join(F.broadcast(sources), same(lengths, sources, "source")).drop(sources["source"]).where("size > 0")
    quotas = cut_lineage(filled.groupBy("source").applyInPandas(_quotas, "source string, size bigint, n bigint, passes bigint, extra bigint"))

    # Documents of one length are ranked by their hash: first in slices of it, then within the slice where the quota ends.
    q = quotas.withColumnsRenamed({"source": "q_source", "size": "q_size"})
    ranked = sized.join(q, sized["source"].eqNullSafe(q["q_source"]) & (sized["size"] == q["q_size"]), "left").drop("q_source", "q_size")
    ranked = ranked.withColumn("order", F.xxhash64(F.lit(seed), "id")).withColumn("slice", F.pmod("order", F.ceil(F.col("n") / RANKED_ROWS)))
    ranked = cut_lineage(ranked)
    slices = ranked.where(f"n > {RANKED_ROWS}").groupBy("source", "size", "slice").agg(F.count(F.lit(1)).alias("rows"))
    before = W.Window.partitionBy("source", "size").orderBy("slice").rowsBetween(W.Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0))).drop("rows")
    slices = slices.withColumnsRenamed({"source": "s_source", "size": "s_size", "slice": "s_slice"})
    at = ranked["source"].eqNullSafe(slices["s_source"]) & (ranked["size"] == slices["s_size"]) & (ranked["slice"] == slices["s_slice"])
    ranked = ranked.join(slices, at, "left").drop("s_source", "s_size", "s_slice")
    rank = F.row_number().over(W.Window.partitionBy("source", "size", "slice").orderBy("order", "id")) + F.coalesce("before", F.lit(0))
    ranked = ranked.withColumn("copies", F.coalesce(F.col("passes") + (rank <= F.col("extra")).cast("bigint"), F.lit(0)))

    sources = sources.withColumnRenamed("source", "of")
    out = ranked.join(F.broadcast(sources), ranked["source"].eqNullSafe(sources["of"]))
    return out.select(F.col("id").alias(id_column), "source", "size", "source_size", "target", "copies")


def mix_report(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes from each document of a corpus."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    return mixed(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
