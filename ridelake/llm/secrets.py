"""Find secrets in texts: known forms by pattern, unknown ones by how random they look.

Two character models, of the steps from one character to the next, are trained on labelled
strings: random ones (digests of texts in base 64, and secrets of known form) and ordinary
ones (the corpus's own words, names and paths as they stand, without secrets of known form).
A long string is a secret when the random model explains it much better than the ordinary one.

Everything runs as column expressions; the only data that leaves the executors is the table
of character steps, whose size is that of the alphabet squared.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Known forms, in the order in which spans with equal starts are listed.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{16,}+", "hex": r"[0-9a-f]{24,}+"}
SHORTEST_VALUE = 6
# Strings that may be secrets of unknown form; they must hold a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"

GROUPS = ("abcdefghijklmnopqrstuvwxyz", "0123456789", "+/_-")
ALPHABET = "".join(GROUPS)
# How ordinary names go on after a letter, a digit and a sign: with a letter, a digit or a sign.
# Half of the model, because a corpus of prose shows few names and paths.
HABITS = ((0.86, 0.07, 0.07), (0.2, 0.6, 0.2), (0.5, 0.1, 0.4))
HABIT_SHARE = 0.5
# Share of a model that takes all characters of a group as equally likely, whatever the size of the corpus.
UNSEEN_SHARE = 0.1
# Documents that the character models learn from, about.
SAMPLE_ROWS = 20_000
# Natural logarithm of how much likelier a secret must be under the random model.
# Long words of held-out documents stay below 0; nine in ten random strings of 16 small letters are above.
EVIDENCE = 9.0


# Matches of one text whose places are worked out together, so that long lists are not copied match by match.
TOGETHER = 256


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often and deep inside it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(items: Column, start: Column, kind: str, step: Callable[[Column, Column], Column], out: Callable[[Column, Column], Column]) -> Column:
    """Go through an array with a state: ``out(state, item)`` of each item, a ``kind``, and ``step(state, item)`` after it."""
    none, lists = F.expr(f"CAST(array() AS array<{kind}>)"), F.expr(f"CAST(array() AS array<array<{kind}>>)")

    def one(done: Column, item: Column) -> Column:
        return F.struct(step(done["state"], item).alias("state"), F.concat(done["out"], F.array(out(done["state"], item))).alias("out"))

    def several(done: Column, part: Column) -> Column:
        inner = F.aggregate(part, F.struct(done["state"].alias("state"), none.alias("out")), one)
        return _bound(inner, lambda i: F.struct(i["state"].alias("state"), F.concat(done["out"], F.array(i["out"])).alias("out")))

    parts = _bound(items, lambda every: F.transform(F.sequence(F.lit(0), F.floor(F.size(every) / TOGETHER).cast("int")), lambda p: F.slice(every, p * TOGETHER + 1, F.lit(TOGETHER))))
    return F.aggregate(parts, F.struct(start.alias("state"), lists.alias("out")), several, lambda done: F.flatten(done["out"]))


SPAN = "struct<first:bigint,last:bigint,rank:int,kind:string,value:string>"


def _places(text: Column, pattern: str, rank: int, kind: str) -> Column:
    """Spans of the matches of a pattern: their lengths and those of the text between them, added up."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern), lambda gap: F.length(gap).cast("bigint"))
    matches = F.filter(F.arrays_zip(between.alias("gap"), found.alias("value")), lambda m: m["value"].isNotNull())
    placed = _running(
        matches, F.lit(0).cast("bigint"), SPAN,
        lambda at, m: at + m["gap"] + F.length(m["value"]),
        lambda at, m: F.struct(
            (at + m["gap"]).alias("first"), (at + m["gap"] + F.length(m["value"])).alias("last"),
            F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["value"].alias("value"),
        ),
    )
    if kind == "assign":
        placed = F.filter(placed, lambda s: F.length(F.regexp_extract(s["value"], pattern, 1)) >= SHORTEST_VALUE)
    return placed


def _steps(strings: DataFrame) -> DataFrame:
    """Steps between characters of the alphabet in strings (value, random): random, step, n."""
    characters = F.split(F.lower("value"), "")
    pairs = F.zip_with(characters, F.slice(characters, F.lit(2), F.length("value")), lambda a, b: F.concat(a, b))
    return strings.where(F.length("value") > 1).select("random", F.explode(pairs).alias("step")).groupBy("random", "step").agg(F.count(F.lit(1)).alias("n"))


def _chances(counts: dict[str, int], habits: tuple | None = None) -> dict[str, float]:
    """Chance of each step: that of the next character's group, times that of the character within it.

    Shares, not fixed counts, are kept for steps never seen, so a larger corpus does not make them less likely.
    """
    chances = {}
    for i, group in enumerate(GROUPS):
        seen = [sum(counts.get(a + b, 0) for a in group for b in other) for other in GROUPS]
        for j, other in enumerate(GROUPS):
            usual = habits[i][j] if habits else len(other) / len(ALPHABET)
            kept = (HABIT_SHARE if habits else UNSEEN_SHARE) if sum(seen) else 1.0
            to_group = kept * usual + (1 - kept) * seen[j] / max(1, sum(seen))
            for a in group:
                total = sum(counts.get(a + b, 0) for b in other)
                even = UNSEEN_SHARE if total else 1.0
                for b in other:
                    chances[a + b] = to_group * (even / len(other) + (1 - even) * counts.get(a + b, 0) / max(1, total))
    return chances


def character_evidence(docs: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of each step between two characters of ``ALPHABET``.

    Learns from about ``sample_rows`` documents, taken by a hash of their text.
    """
    every = F.lit(max(1, docs.count() // sample_rows))
    sample = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).where(F.pmod(F.xxhash64("text"), every) == 0)
    known = F.flatten(F.array(*(F.regexp_extract_all("text", F.lit(p), F.lit(int(kind == "assign"))) for kind, p in PATTERNS.items())))
    digests = [F.base64(F.unhex(F.sha2(F.concat(F.lit(salt), "text"), 256))) for salt in "ab"]
    digests = F.array(digests[0], F.translate(digests[1], "+/", "-_"))
    random = sample.select(F.explode(F.concat(known, digests)).alias("value"), F.lit(True).alias("random"))
    rest = F.col("text")
    for pattern in PATTERNS.values():
        rest = F.regexp_replace(rest, pattern, " ")
    ordinary = sample.select(F.explode(F.split(rest, r"[^A-Za-z0-9+/_-]+")).alias("value"), F.lit(False).alias("random"))
    counts: dict[bool, dict[str, int]] = {True: {}, False: {}}
    for r in _steps(random.unionByName(ordinary)).where(F.col("step").rlike(r"^[a-z0-9+/_-]{2}$")).collect():
        counts[r.random][r.step] = r.n
    chance, usual = _chances(counts[True]), _chances(counts[False], HABITS)
    return [math.log(chance[a + b] / usual[a + b]) for a in ALPHABET for b in ALPHABET]


def _evidence(value: Column, ratios: list[float]) -> Column:
    """Sum of the step ratios along a string."""
    table, n = F.lit(ratios), len(ALPHABET)

    def add(done: Column, character: Column) -> Column:
        place = F.instr(F.lit(ALPHABET), character) - 1
        step = F.when(done["before"] < 0, 0.0).otherwise(F.get(table, done["before"] * n + place))
        return F.struct(place.alias("before"), (done["sum"] + step).alias("sum"))

    return F.aggregate(F.split(F.lower(value), ""), F.struct(F.lit(-1).alias("before"), F.lit(0.0).alias("sum")), add, lambda done: done["sum"])


def _apart(spans: Column) -> Column:
    """The random-looking ones among spans sorted by start that overlap no known one.

    They do not overlap each other, so it is enough to know how far the known spans before one reach
    and whether the span after it begins inside it.
    """
    known = lambda s: s["kind"] != "random"
    reached = _running(
        spans, F.lit(0).cast("bigint"), "bigint",
        lambda reach, s: F.when(known(s), F.greatest(reach, s["last"])).otherwise(reach),
        lambda reach, s: reach,
    )
    following = F.slice(spans, F.lit(2), F.greatest(F.size(spans), F.lit(1)))
    sides = F.arrays_zip(spans.alias("span"), reached.alias("reach"), following.alias("next"))
    free = F.filter(sides, lambda s: (
        ~known(s["span"]) & (s["reach"] <= s["span"]["first"]) & ~F.coalesce(known(s["next"]) & (s["next"]["first"] < s["span"]["last"]), F.lit(False))
    ))
    return F.transform(free, lambda s: s["span"])


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """Add ``secrets`` to every document: ``known`` spans of known form, and ``all`` spans with those that look random.

    A span has ``first`` and ``last`` (code points, end exclusive) and its ``kind``; spans are
    ordered by start, then kind.  Random-looking strings that overlap a known span are left
    out.  Null and empty texts have no spans.  A column ``secrets`` of ``docs`` is replaced,
    others pass through.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    placed = {kind: _places(whole, p, rank, kind) for rank, (kind, p) in enumerate({**PATTERNS, "random": CANDIDATE}.items())}
    docs = docs.withColumn("secrets", F.struct(F.array_sort(F.concat(*(placed[k] for k in PATTERNS))).alias("known"), placed["random"].alias("random")))
    docs = docs.withColumn("secrets", F.struct("secrets.known", F.array_sort(F.concat("secrets.known", "secrets.random")).alias("every")))
    looks_random = lambda s: s["value"].rlike("[A-Za-z]") & (_evidence(s["value"], ratios) >= EVIDENCE)
    bare = lambda spans: F.transform(spans, lambda s: s.dropFields("value"))
    found = F.concat("secrets.known", F.filter(_apart(F.col("secrets.every")), looks_random))
    return docs.withColumn("secrets", F.struct(bare(F.col("secrets.known")).alias("known"), F.array_sort(bare(found)).alias("all")))


def listed(spans: str) -> Column:
    """Spans as text: kind:first:last, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in each document of a corpus."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, character_evidence(docs))
    count = lambda kind: F.size(F.filter("secrets.known", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed("secrets.known"), 256).alias("base_sha256"), listed("secrets.all").alias("spans"))
