"""Remove personal data, and the words that would give it away.

Email and IP addresses, card and phone numbers are found by pattern.  Other words can
reveal them: a name that only ever stands beside one address says as much as the address.
How much a word tells about an entity is their pointwise mutual information, estimated from
the whole corpus; relative to the information in the entity itself, 1 means that the word
names it outright.  Words above ``DISCLOSED`` are replaced by the kind of what they reveal
wherever they occur.

A word must stand beside the entity in several different texts.  Equal and similar texts
count as one, so copies prove nothing, but a signature under many letters does.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.near_duplicates import near_duplicates
from ridelake.operators.joins import broadcast_if_bounded
from ridelake.sinks.lake import cut_lineage

# Patterns match from the leftmost place on; each starts at the edge of a run, which keeps long runs linear.
LOCAL, DOMAIN = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]"
PATTERNS = {
    "email": regex.compile(rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{DOMAIN}++(?:\.{DOMAIN}++)+"),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
KINDS = list(PATTERNS)
# No text without this character holds an entity of the kind.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
DIGIT = regex.compile("[0-9]")

WORD = regex.compile(r"\p{L}[\p{L}\p{M}'’-]+")
# Words on either side of an entity that may reveal it.
BESIDE = 8
# Different texts in which a word must accompany an entity.
SUPPORT = 3
# Share of an entity's information from which a word discloses it.
DISCLOSED = 0.85
# Share of a word's texts that must hold the entity beside it; unlike the information, it means the same in a corpus of any size.
BESIDE_SHARE = 0.5
# Disclosing words sent to the executors at a time: about 100 MB there.
BLOCK_WORDS = 1_000_000
COUNTED_WORDS = 400_000

SPANS = "array<struct<first:bigint,last:bigint,kind:string>>"
SPAN = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("kind", pa.string())]))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def is_valid(kind: str, match: str) -> bool:
    """Conditions beyond the pattern."""
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0")[:3] or 0) <= 255 for part in match.split("."))
    digits = "".join(DIGIT.findall(match))
    return 12 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def entities(text: str) -> list[tuple[int, int, str]]:
    """Spans of personal data (start, end, kind), by start, then kind as listed."""
    if "@" not in text and not DIGIT.search(text):
        return []
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        if NEEDED[kind] in text:
            found += [(m.start(), rank, m.end(), kind) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return [(first, last, kind) for first, _, last, kind in sorted(found)]


def joined(spans: Iterable[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of what the spans cover, those that overlap joined."""
    starts: list[int] = []
    ends: list[int] = []
    for first, last in sorted(spans):
        if ends and first < ends[-1]:
            ends[-1] = max(ends[-1], last)
        else:
            starts.append(first)
            ends.append(last)
    return starts, ends


def meets(covered: tuple[list[int], list[int]], first: int, last: int) -> bool:
    """Whether a span overlaps what others cover."""
    starts, ends = covered
    at = bisect_right(ends, first)
    return at < len(starts) and starts[at] < last


def companions(text: str) -> dict[tuple[str, str], set[str]]:
    """The words beside each entity (kind, value) of a text, wherever it occurs there."""
    found: dict[tuple[str, str], set[str]] = {}
    spans = entities(text)
    covered = joined((first, last) for first, last, _ in spans)
    # Far enough to hold the words beside, however long the text.
    reach = 40 * BESIDE
    for first, last, kind in spans:
        low = max(0, first - reach)
        before = [m for m in WORD.finditer(text, low, first) if m.start() > low or low == 0][-BESIDE:]
        after = [m for m in WORD.finditer(text, last, last + reach) if m.end() < last + reach][:BESIDE]
        words = {m[0].lower() for m in [*before, *after] if not meets(covered, m.start(), m.end())}
        found.setdefault((kind, text[first:last].lower()), set()).update(words)
    return found


def _companions(docs: DataFrame) -> DataFrame:
    """Entities of texts (text, key) with the words beside them, one row per text and entity."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (kind, entity, key.as_py(), sorted(words))
                for text, key in zip(batch.column(0), batch.column(1), strict=True)
                for (kind, entity), words in companions(text.as_py() or "").items()
            ]
            columns = list(zip(*found, strict=True)) or [[], [], [], []]
            types = [pa.string(), pa.string(), pa.int64(), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["kind", "entity", "key", "words"])

    return docs.mapInArrow(rows, "kind string, entity string, key bigint, words array<string>")


def _document_counts(docs: DataFrame) -> DataFrame:
    """In how many texts each word occurs: word, texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        as_batch = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts)), pa.array(list(counts.values()), pa.int64())], schema=pa.schema([("word", pa.string()), ("texts", pa.int64())]))
        for batch in batches:
            for text in batch.column(0):
                counts.update(set(WORD.findall((text.as_py() or "").lower())))
                if len(counts) > COUNTED_WORDS:
                    yield as_batch()
                    counts.clear()
        if counts:
            yield as_batch()

    return docs.mapInArrow(counted, "word string, texts bigint").groupBy("word").agg(F.sum("texts").alias("texts"))


def disclosing_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Words that reveal an entity somewhere in the corpus: word, kind (of what it reveals most), disclosed.

    ``disclosed`` is the mutual information of word and entity over the information in the
    entity: 1 when the word occurs nowhere else.
    """
    docs = docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("key"))
    beside = cut_lineage(_companions(docs))
    places = beside.groupBy("kind", "entity").agg(F.count(F.lit(1)).alias("places"))
    pair = ["kind", "entity", "word"]
    by_text = beside.select("kind", "entity", "key", F.explode("words").alias("word")).groupBy(*pair, "key").agg(F.count(F.lit(1)).alias("n"))
    pairs = by_text.groupBy(*pair).agg(F.count(F.lit(1)).alias("different"), F.sum("n").alias("together"))
    pairs = cut_lineage(pairs.where(F.col("different") >= SUPPORT).join(places, ["kind", "entity"]))
    nothing = pairs.select("word", "kind", F.lit(0.0).alias("disclosed")).limit(0)
    if pairs.isEmpty():
        return nothing
    total = F.lit(float(docs.count()))
    told = F.log(total * F.col("together") / (F.col("texts") * F.col("places"))) / F.log(F.greatest(total, F.col("places") + 1) / F.col("places"))
    known = pairs.join(_document_counts(docs.select("text")), "word").withColumn("disclosed", told).where((F.col("disclosed") >= DISCLOSED) & (F.col("together") >= BESIDE_SHARE * F.col("texts")))
    known = cut_lineage(known.select(*pair, "disclosed"))
    if known.isEmpty():
        return nothing
    # Similar texts are looked for only among those that the remaining words rest on.
    proof = cut_lineage(by_text.join(broadcast_if_bounded(known), pair).select(*pair, "disclosed", "key"))
    texts = docs.join(broadcast_if_bounded(proof.select("key").distinct()), "key").groupBy("key").agg(F.first("text").alias("text"))
    groups = near_duplicates(cut_lineage(texts), "key").select("key", "component_id")
    known = proof.join(groups, "key").groupBy(*pair, "disclosed", "component_id").agg(F.count(F.lit(1)).alias("n"))
    known = known.groupBy(*pair, "disclosed").agg(F.count(F.lit(1)).alias("different")).where(F.col("different") >= SUPPORT)
    return known.groupBy("word").agg(F.max_by("kind", F.struct("disclosed", "kind")).alias("kind"), F.max("disclosed").alias("disclosed"))


def _entity_spans(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in columns:
        yield pa.array([[{"first": a, "last": b, "kind": kind} for a, b, kind in entities(t.as_py() or "")] for t in texts], SPAN)


def _add_disclosing(words):
    """Add the spans of disclosing words (a broadcast table: word, kind) to those found so far."""

    def extended(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        rank = {kind: r for r, kind in enumerate(KINDS)}
        for texts, earlier in columns:
            rows = []
            for text, spans in zip(texts, earlier.to_pylist(), strict=True):
                covered = joined((s["first"], s["last"]) for s in spans)
                for m in WORD.finditer(text.as_py() or ""):
                    kind = words.value.get(m[0].lower())
                    if kind and not meets(covered, m.start(), m.end()):
                        spans.append({"first": m.start(), "last": m.end(), "kind": f"reveals_{kind}"})
                rows.append(sorted(spans, key=lambda s: (s["first"], rank.get(s["kind"], len(rank)), s["kind"])))
            yield pa.array(rows, SPAN)

    return F.arrow_udf(extended, SPANS).asNondeterministic()


def find_personal_data(docs: DataFrame, text: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add ``personal``, the spans of personal data and of words that disclose it, to every document.

    A span has ``first`` and ``last`` (code points, end exclusive) and a ``kind``: email, ip,
    card or phone, or one of these after ``reveals_``.  Spans are ordered by start, then kind.
    Null and empty texts have none.  A column ``personal`` of ``docs`` is replaced, others
    pass through.
    """
    words = cut_lineage(disclosing_words(docs, text))
    docs = docs.withColumn("personal", F.arrow_udf(_entity_spans, SPANS).asNondeterministic()(text))
    count = words.count()
    for block in range(-(-count // block_words)):
        own = words.where(F.pmod(F.xxhash64("word"), F.lit(-(-count // block_words))) == block)
        shared = docs.sparkSession.sparkContext.broadcast({r.word: r.kind for r in own.collect()})
        docs = docs.withColumn("personal", _add_disclosing(shared)(text, "personal"))
        if (block + 1) * block_words < count:
            docs = cut_lineage(docs)
    return docs


def _sanitised(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        parts, at = [], 0
        for span in own or []:
            if span["last"] > at:
                parts += [text[at : span["first"]], f"[{span['kind'].removeprefix('reveals_').upper()}]" if span["first"] >= at else ""]
                at = span["last"]
        out.append(None if text is None else "".join([*parts, text[at:]]))
    return pa.array(out, pa.string())


def sanitised(text: str, spans: str = "personal") -> Column:
    """The text with each span replaced by the kind of data it held or revealed."""
    return F.arrow_udf(_sanitised, "string")(text, spans)


def listed(spans: Column) -> Column:
    """Spans as text: kind:first:last, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data, and words that disclose it, in each document of a corpus."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found, spans = find_personal_data(docs), F.col("personal")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter(spans, lambda s: ~s["kind"].startswith("reveals_"))
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))
