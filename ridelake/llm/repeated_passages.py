"""Passages of bytes that occur more than once in a corpus, found by sorting suffixes.

Two places share a passage if the suffixes that start there agree on its first 200 bytes.
Sorting the suffixes at every byte of a corpus would mean moving every byte many times, so
the sort comes last and sees only what is still open:

* Each stretch of 200 bytes is led by one of its 40-byte pieces, the one with the smallest
  hash.  Stretches with the same leader at neighbouring starts form a block.  Equal stretches
  have equal leaders, at the same distance from their start, wherever they are.
* A leader found once leads nothing that repeats, nor does one that never has the same
  ``SIDE`` bytes before or behind it: a passage takes in one or the other.  A block found more
  than once, leader and all, repeats as a whole.
* Only where blocks with the same leader differ are their suffixes sorted: a merge sort whose
  comparisons find the common extension of two suffixes by binary search over prefix hashes,
  so each takes the logarithm of the passage length.  Neighbours that agree on a whole
  passage are checked byte by byte before they count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.words import mix, text_blocks, text_bytes
from ridelake.sinks.lake import cut_lineage

PASSAGE = 200
LEADER = 40
SIDE = (PASSAGE - LEADER) // 2
# Bytes of blocks whose suffixes are sorted in one go; those of one leader always are.
SORTED_AT_ONCE = 1 << 21
# Blocks of one leader that are sorted in one task; more are told apart by whole-passage hashes.
CROWD = 10_000

_random = np.random.default_rng(1305)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 2**64)


class PrefixHashes:
    """Hashes of all prefixes of some bytes, from which that of any stretch follows."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        powers = np.repeat(np.array([[_BASE], [_INVERSE]], dtype=np.uint64), n, axis=1)
        powers[:, 0] = 1
        powers, self.unpower = np.cumprod(powers, axis=1, dtype=np.uint64)
        self.data = data
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTE[data] * powers[:-1], out=self.sums[1:])

    def every(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from each start that has as many."""
        return mix((self.sums[size:] - self.sums[: len(self.sums) - size]) * self.unpower[: len(self.sums) - size])

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Hash of the ``size`` bytes from each ``start``."""
        return (self.sums[start + size] - self.sums[start]) * self.unpower[start]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes, up to a passage, the suffixes at ``a`` and ``b`` have in common."""
        low = np.where(self.of(a, PASSAGE) == self.of(b, PASSAGE), PASSAGE, 0)
        open_ = np.flatnonzero(low == 0)
        a, b, shared, size = a[open_], b[open_], np.zeros(len(open_), np.int64), PASSAGE - 1
        high = np.full(len(open_), size)
        while size:
            middle = (shared + high + 1) // 2
            same = self.of(a, middle) == self.of(b, middle)
            shared, high, size = np.where(same, middle, shared), np.where(same, high, middle - 1), size // 2
        low[open_] = shared
        return low

    def less(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the suffix at ``a`` sorts before that at ``b`` by its first passage."""
        shared = self.common(a, b)
        inside = np.minimum(shared, PASSAGE - 1)
        return (shared < PASSAGE) & (self.data[a + inside] < self.data[b + inside])


def merge_sort(text: PrefixHashes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sort suffixes within groups; group i owns starts[ends[i]:ends[i + 1]].

    All runs of all groups are merged at once: every suffix finds its place among those of
    the run beside its own by binary search.
    """
    order, width = starts.copy(), 1
    size = np.repeat(np.diff(ends), np.diff(ends))
    first = np.repeat(ends[:-1], np.diff(ends))
    index = np.arange(len(starts)) - first
    while width < size.max(initial=0):
        on_left = index // width % 2 == 0
        pair = index // (2 * width) * 2 * width
        other = pair + width * on_left
        moving = np.flatnonzero(other < size)
        mine, left = order[moving], on_left[moving]
        begin = (first + other)[moving]
        low, high = np.zeros(len(moving), np.int64), np.minimum(width, (size - other)[moving])
        while (searching := np.flatnonzero(low < high)).size:
            middle = (low[searching] + high[searching]) // 2
            own, theirs, ahead = mine[searching], order[begin[searching] + middle], left[searching]
            # Equal suffixes keep their order: those on the left go first.
            before = text.less(np.where(ahead, theirs, own), np.where(ahead, own, theirs)) == ahead
            low[searching] = np.where(before, middle + 1, low[searching])
            high[searching] = np.where(before, high[searching], middle)
        merged = order.copy()
        merged[(first + pair)[moving] + index[moving] % width + low] = mine
        order, width = merged, 2 * width
    return order


def leading_blocks(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Blocks of stretches with a common leader: hashes of leader, block and sides, start, leader's start, end.

    The upper half of the sides tells which bytes precede the leader, the lower half which follow;
    0 where the document has too few.
    """
    text, n = PrefixHashes(data), len(data)
    if n < PASSAGE:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.uint64, np.int64, np.int64, np.int64))
    every = text.every(LEADER)
    # The upper half tells hashes apart, the lower one where they are: the first of equals leads.
    least = (every & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(every), dtype=np.uint64)
    choices, width = PASSAGE - LEADER + 1, 1
    while 2 * width <= choices:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = choices - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    leader = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    left = np.repeat(ends[1:], np.diff(ends))[: len(leader)] - np.arange(len(leader))
    starts = np.flatnonzero(left >= PASSAGE)
    new = np.ones(len(starts), bool)
    new[1:] = (leader[starts[1:]] != leader[starts[:-1]]) | (starts[1:] != starts[:-1] + 1)
    begin = starts[new]
    end = starts[np.append(new[1:], True)[: len(starts)]] + PASSAGE if len(starts) else starts
    at = leader[begin]
    block = mix(text.of(begin, end - begin) + (end - begin).astype(np.uint64))
    owner = np.searchsorted(ends, begin, side="right")
    before, behind = at - SIDE >= ends[owner - 1], at + LEADER + SIDE <= ends[owner]
    sides = [mix(text.of(np.where(known, first, 0), SIDE + LEADER)) >> np.uint64(32) for known, first in ((before, at - SIDE), (behind, at))]
    return every[at], block, (sides[0] * before << np.uint64(32)) | sides[1] * behind, begin, at, end


BLOCK = "leader:bigint,block:bigint,sides:bigint,start:int,lead:int,size:int,span:int,times:int"
_BLOCK = pa.struct([(f.split(":")[0], pa.int64() if "bigint" in f else pa.int32()) for f in BLOCK.split(",")])


def _blocks_of_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in columns:
        parts = []
        for some in text_blocks(texts):
            data, ends = text_bytes(some)
            leader, block, sides, begin, at, end = leading_blocks(data, ends)
            owner = np.searchsorted(ends, begin, side="right") - 1
            # In text that repeats itself at once, equal blocks follow each other; they become one.
            new = np.ones(len(begin), bool)
            new[1:] = (block[1:] != block[:-1]) | (leader[1:] != leader[:-1]) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(begin))
            fields = [
                *(x[first].view(np.int64) for x in (leader, block, sides)), begin[first] - ends[owner[first]], (at - begin)[first],
                (end - begin)[first], end[last - 1] - begin[first] if len(first) else first, last - first,
            ]
            listed = pa.StructArray.from_arrays([pa.array(x).cast(f.type) for x, f in zip(fields, _BLOCK, strict=True)], fields=list(_BLOCK))
            cuts = np.searchsorted(owner[first], np.arange(len(some) + 1)).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(cuts), listed))
        yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(_BLOCK))


def repeated_in_groups(pieces: list[bytes], lead: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Passages that several blocks of a group share: for each, the number of its piece and its start there.

    Pieces are the texts of different blocks, ``lead`` the leader's start in each.
    """
    sizes = np.array([len(p) for p in pieces], np.int64)
    first = np.concatenate((np.zeros(1, np.int64), np.cumsum(sizes)))
    text = PrefixHashes(np.frombuffer(b"".join(pieces), dtype=np.uint8))
    count = sizes - PASSAGE + 1
    piece = np.repeat(np.arange(len(pieces)), count)
    start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    # Equal passages have their leader at the same place, so only such suffixes are compared.
    key = group[piece] * PASSAGE + (lead[piece] - start)
    by = np.argsort(key, kind="stable")
    key, suffix = key[by], (first[piece] + start)[by]
    ends = np.concatenate((np.zeros(1, np.int64), np.flatnonzero(np.diff(key)) + 1, [len(key)]))
    order = merge_sort(text, suffix, ends)
    a, b = order[:-1], order[1:]
    near = np.flatnonzero((key[1:] == key[:-1]) & (text.of(a, PASSAGE) == text.of(b, PASSAGE)))
    same = np.zeros(len(order) + 1, bool)
    for some in np.array_split(near, len(near) // 50_000 + 1):
        equal = (text.data[a[some, None] + np.arange(PASSAGE)] == text.data[b[some, None] + np.arange(PASSAGE)]).all(axis=1)
        same[some[equal] + 1] = True
    repeated = order[same[:-1] | same[1:]]
    owner = np.searchsorted(first, repeated, side="right") - 1
    return owner, repeated - first[owner]


PIECE = "leader:bigint,start:int,lead:int,alone:boolean,piece:binary"
_PIECE = pa.struct([("leader", pa.int64()), ("start", pa.int32()), ("lead", pa.int32()), ("alone", pa.bool_()), ("piece", pa.binary())])
_SPAN = pa.schema([("row", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def _cut_pieces(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The text of each listed block."""
    for texts, lists in columns:
        blocks = lists.flatten()
        starts, sizes = (np.asarray(blocks.field(f)) for f in ("start", "size"))
        ends = np.concatenate(([0], np.cumsum(pc.list_value_length(lists)))).astype(np.int32)
        pieces = []
        for i, text in enumerate(texts):
            data = text.as_py().encode()
            pieces += [data[s : s + n] for s, n in zip(starts[ends[i] : ends[i + 1]], sizes[ends[i] : ends[i + 1]], strict=True)]
        fields = [*(blocks.field(f.name) for f in list(_PIECE)[:-1]), pa.array(pieces, pa.binary())]
        yield pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, fields=list(_PIECE)))


def _joined_spans(row: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Passages at these starts, joined where they touch: row, start, end."""
    by = np.lexsort((start, row))
    row, start = row[by], start[by]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] > start[:-1] + PASSAGE)
    last = np.append(new[1:], True)[: len(row)]
    return pa.record_batch([pa.array(row[new]), pa.array(start[new]), pa.array(start[last] + PASSAGE)], schema=_SPAN)


def _sort_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the blocks found once that repeat after all; rows come sorted by leader."""

    def sort(table: pa.Table) -> pa.RecordBatch:
        leader, row, start, lead, alone = (table[c].to_numpy() for c in ("leader", "row", "start", "lead", "alone"))
        group = np.cumsum(np.concatenate(([0], leader[1:] != leader[:-1])))
        owner, at = repeated_in_groups(table["piece"].to_pylist(), lead.astype(np.int64), group)
        once = alone[owner]
        return _joined_spans(row[owner[once]], (start[owner] + at)[once])

    waiting, size = [], 0
    for batch in batches:
        if not len(batch):
            continue
        waiting.append(batch)
        size += batch["piece"].nbytes
        leaders = batch["leader"].to_numpy()
        if size > SORTED_AT_ONCE and leaders[0] != leaders[-1]:
            cut = int(np.searchsorted(leaders, leaders[-1]))
            yield sort(pa.Table.from_batches([*waiting[:-1], batch.slice(0, cut)]))
            waiting = [batch.slice(cut)]
            size = waiting[0]["piece"].nbytes
    if waiting:
        yield sort(pa.Table.from_batches(waiting))


def _hash_passages(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Start, distance to the leader and hash of every passage of each block."""
    kind = pa.struct([("start", pa.int32()), ("ahead", pa.int32()), ("passage", pa.int64())])
    for pieces, starts, leads in columns:
        parts, ends = [np.empty((3, 0), np.int64)], [0]
        for piece, start, lead in zip(pieces, starts.to_pylist(), leads.to_pylist(), strict=True):
            hashes = PrefixHashes(np.frombuffer(piece.as_py(), dtype=np.uint8)).every(PASSAGE).view(np.int64)
            at = np.arange(len(hashes))
            parts.append(np.stack((start + at, lead - at, hashes)))
            ends.append(ends[-1] + len(at))
        fields = [pa.array(x).cast(f.type) for x, f in zip(np.concatenate(parts, axis=1), kind, strict=True)]
        yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(kind)))


def _by_hash(pieces: DataFrame) -> DataFrame:
    """As sorting does, for leaders with crowds of different blocks: count whole passages by hash, in as many tasks as it takes."""
    passages = F.arrow_udf(_hash_passages, "array<struct<start:int,ahead:int,passage:bigint>>").asNondeterministic()
    every = cut_lineage(pieces.select("leader", "row", "alone", F.inline(passages("piece", "start", "lead"))))
    key = ["leader", "ahead", "passage"]
    common = every.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    found = every.where("alone").join(common, key)
    return found.select("row", F.col("start").cast("bigint").alias("start"), (F.col("start") + PASSAGE).cast("bigint").alias("end"))


REMOVAL = "struct<n_bytes:bigint,spans:array<struct<start:bigint,length:bigint>>,kept:binary>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))


def _remove(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Size of each text, its spans joined where they touch or overlap, and the bytes outside them."""
    for texts, lists in columns:
        sizes, spans, kept = [], [], []
        for text, listed in zip(texts, lists, strict=True):
            data, joined = (text.as_py() or "").encode(), []
            for span in sorted((s["start"], s["end"]) for s in listed.as_py() or []):
                if joined and span[0] <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], span[1])
                else:
                    joined.append(list(span))
            edges = [0, *(e for span in joined for e in span), len(data)]
            sizes.append(len(data))
            spans.append([{"start": a, "length": b - a} for a, b in joined])
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(spans, _SPANS), pa.array(kept, pa.binary())], ["n_bytes", "spans", "kept"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans of bytes (row, start, end) of texts (row, text) whose every passage occurs elsewhere too; they may overlap."""
    blocks = docs.select("row", F.inline(F.arrow_udf(_blocks_of_texts, f"array<struct<{BLOCK}>>").asNondeterministic()("text")))
    # All blocks of a leader meet in one task, where they are only counted; of equal ones the first stands for all.
    same, led = Window.partitionBy("leader", "block"), Window.partitionBy("leader")
    counted = (
        blocks.repartition("leader")
        .withColumn("stands", F.row_number().over(same.orderBy("row", "start")) == 1)
        .withColumn("copies", F.sum("times").over(same))
        .withColumn("fewest", F.min("copies").over(led))
        .withColumn("total", F.sum("times").over(led))
        .where("total > 1")
        .withColumn("before", F.shiftrightunsigned("sides", 32))
        .withColumn("behind", F.col("sides").bitwiseAND(0xFFFFFFFF))
    )
    open_ = F.lit(False)
    for side in ("before", "behind"):
        alike = F.sum(F.col("stands").cast("int")).over(Window.partitionBy("leader", side))
        counted = counted.withColumn(f"alike_{side}", alike)
        open_ |= (F.col(side) != 0) & (F.col(f"alike_{side}") > 1)
    counted = counted.withColumn("open", open_ & F.col("stands") & (F.col("fewest") == 1)).where("copies > 1 OR open")
    counted = counted.withColumn("different", F.sum(F.col("open").cast("int")).over(led))
    counted = cut_lineage(counted.select("row", "leader", "start", "lead", "size", "span", "copies", "open", "different"))
    whole = counted.where("copies > 1").select("row", F.col("start").cast("bigint").alias("start"), (F.col("start") + F.col("span")).cast("bigint").alias("end"))

    # Blocks that repeat are there to be compared with; their own passages are settled.
    block = F.struct("leader", "start", "lead", (F.col("copies") == 1).alias("alone"), "size", "different")
    listed = counted.where("open").groupBy("row").agg(F.collect_list(block).alias("blocks"))
    cut = F.arrow_udf(_cut_pieces, f"array<struct<{PIECE}>>").asNondeterministic()
    texts = docs.join(listed, "row")

    def pieces(crowded: bool) -> DataFrame:
        return texts.select("row", F.inline(cut("text", F.filter("blocks", lambda b: (b.different > CROWD) == crowded))))

    found = whole.unionByName(
        pieces(False).repartition("leader").sortWithinPartitions("leader").mapInArrow(_sort_batches, "row bigint, start bigint, end bigint")
    )
    return found if counted.where(F.col("different") > CROWD).isEmpty() else found.unionByName(_by_hash(pieces(True)))


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte of a passage that also starts anywhere else, in the same document or another.

    A passage is ``PASSAGE`` bytes of the UTF-8 text within one document.  Passages are judged
    on the input, so no copy of a passage stays, and they may overlap.  Output, one row per row
    of ``docs``: the id, ``n_bytes``, ``spans`` (start and length of the removed stretches) and
    ``kept``, the other bytes, which may begin or end inside a character.  A null or empty
    text has no bytes; rows with repeated or missing ids count as documents of their own;
    other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    unique = docs.groupBy("id").count().where("id IS NULL OR count > 1").isEmpty()
    rows = docs.withColumn("row", F.col("id").cast("bigint")) if unique else cut_lineage(docs.withColumn("row", F.monotonically_increasing_id()))
    # Both joins with the texts read these very columns and rows, so Spark moves the texts once.
    texts = rows.where("row IS NOT NULL").select("row", "text")
    spans = repeated_spans(texts).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    removal = F.arrow_udf(_remove, REMOVAL).asNondeterministic()("text", "spans")
    found = texts.join(spans, "row", "left").select("row", removal.alias("removal"))
    found = found.withColumn("id", F.col("row")) if unique else found.join(rows.select("row", "id"), "row")
    return found.select(F.col("id").alias(id_column), "removal.*")


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document of a corpus repeats, and a digest of the rest."""
    found = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select(
        "doc_id",
        "n_bytes",
        F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span.length).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
