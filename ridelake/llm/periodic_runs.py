"""Runs of repeated words inside documents, found with an enhanced suffix array.

A run is a stretch of words in which words one period apart are the same, and which no
neighbouring word extends.  Every run ends with a square, two equal halves of one period
each, that the next word breaks: the suffixes at both halves then agree on exactly one
period of words.  So they are parted at a boundary of the suffix array whose common prefix
(LCP) is that period.  For each boundary the suffixes on its smaller side look up, in the
inverse suffix array, whether the suffix one period ahead or behind lies on the other side.
Each square found is rotated to the left as far as its words allow, and squares that cover
the same stretch are merged into one run of their smallest period.

Documents of a batch share one suffix array, in which each keeps its own part.  The work
grows with n log n of the words, whatever they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.words import SPACED, text_blocks, text_bytes

# Suffixes looked up at a time.
PORTION = 1 << 20
# Shorter runs, or those with fewer periods, are ordinary prose.
MIN_WORDS = 24
MIN_PERIODS = 3

RUNS = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Suffixes(NamedTuple):
    """Suffix array of numbered words; suffixes end with their document.

    ``ranks[k]`` is equal for two positions exactly if the next 2^k words are.
    """

    order: np.ndarray
    place: np.ndarray
    ranks: list[np.ndarray]


def sort_suffixes(words: np.ndarray, ends: np.ndarray) -> Suffixes:
    """Sort all suffixes by doubling: only suffixes that still share their rank are sorted again."""
    n = len(words)
    lengths = np.diff(ends)
    last = np.repeat(ends[1:], lengths)
    keys = np.repeat(np.arange(len(lengths)), lengths) * (int(words.max(initial=0)) + 1) + words
    order, at = np.arange(n), np.arange(n)
    rank, ranks, ahead = np.zeros(n, np.int32), [], 1
    while len(at):
        by = np.argsort(keys, kind="stable")
        order[at] = order[at][by]
        keys = keys[by]
        new = np.ones(len(at), bool)
        new[1:] = keys[1:] != keys[:-1]
        rank[order[at]] = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        ranks.append(rank.copy())
        alone = new & np.append(new[1:], True)
        at = at[~alone]
        suffix = order[at]
        follower = suffix + ahead
        inside = follower < last[suffix]
        keys = rank[suffix].astype(np.int64) * (n + 1) + np.where(inside, rank[np.where(inside, follower, 0)] + 1, 0)
        ahead *= 2
    return Suffixes(order, rank, ranks)


def common_prefixes(suffixes: Suffixes, ends: np.ndarray) -> np.ndarray:
    """Number of words that each suffix shares with the one before it in the suffix array."""
    order, _, ranks = suffixes
    lcp = np.zeros(len(order), np.int64)
    if not len(order):
        return lcp
    at = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    a, b, shared = order[at - 1], order[at], np.zeros(len(at), np.int64)
    last = np.repeat(ends[1:], np.diff(ends))[a]
    for k in range(len(ranks) - 1, -1, -1):
        x, y = a + shared, b + shared
        inside = np.maximum(x, y) < last
        shared += (inside & (ranks[k][np.where(inside, x, 0)] == ranks[k][np.where(inside, y, 0)])) << k
    lcp[at] = shared
    return lcp


def _intervals(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Boundaries with a common prefix, and the suffixes around each that share as much: from ``low`` up to ``high``."""
    at, depths = np.flatnonzero(lcp), lcp[lcp > 0].tolist()
    low, high, waiting, before, first = [0] * len(at), [0] * len(at), [], -1, 0
    for i, r in enumerate(places := at.tolist()):
        if r != before + 1:
            for j in waiting:
                high[j] = before + 1
            waiting, first = [], r - 1
        while waiting and depths[waiting[-1]] > depths[i]:
            high[waiting.pop()] = r
        low[i] = places[waiting[-1]] if waiting else first
        waiting.append(i)
        before = r
    for j in waiting:
        high[j] = before + 1
    return at, np.array(low, np.int64), np.array(high, np.int64)


def broken_squares(suffixes: Suffixes, lcp: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square whose next word does not go on with the period."""
    order, place, _ = suffixes
    at, low, high = _intervals(lcp)
    left_is_small = at - low <= high - at
    begin, size = np.where(left_is_small, low, at), np.where(left_is_small, at - low, high - at)
    firsts = np.repeat(ends[:-1], np.diff(ends))
    lasts = np.repeat(ends[1:], np.diff(ends))
    starts, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    # Boundaries are taken in portions, since their smaller sides add up to n log n suffixes.
    before = np.concatenate((np.zeros(1, np.int64), np.cumsum(size)))
    cuts = np.unique([*np.searchsorted(before, np.arange(0, before[-1], PORTION)), len(at)])
    for i, j in zip(cuts[:-1], cuts[1:], strict=True):
        of = np.repeat(np.arange(i, j), size[i:j])
        suffix = order[begin[of] + np.arange(before[i], before[j]) - before[of]]
        period = lcp[at[of]]
        other_low, other_high = np.where(left_is_small, at, low)[of], np.where(left_is_small, high, at)[of]
        for other, start in ((suffix + period, suffix), (suffix - period, suffix - period)):
            inside = (other >= firsts[suffix]) & (other < lasts[suffix])
            found = place[np.where(inside, other, 0)]
            square = inside & (found >= other_low) & (found < other_high)
            starts.append(start[square])
            periods.append(period[square])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(words: np.ndarray, ends: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """Runs (start, end, smallest period) of numbered words, by start, then period; document i owns words[ends[i]:ends[i + 1]]."""
    suffixes = sort_suffixes(words, ends)
    start, period = broken_squares(suffixes, common_prefixes(suffixes, ends), ends)
    end = start + 2 * period
    # Rotate each square to the left: stretches of 2^k words are the same if their ranks are.
    first = np.repeat(ends[:-1], np.diff(ends))[start]
    for k in range(len(suffixes.ranks) - 1, -1, -1):
        before = start - (1 << k)
        inside = before >= first
        before = np.where(inside, before, 0)
        rank = suffixes.ranks[k]
        start = np.where(inside & (rank[before] == rank[np.where(inside, before + period, 0)]), before, start)
    long = end - start >= np.maximum(min_words, min_periods * period)
    found = np.stack((start, end, period), axis=1)[long]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    kept = np.ones(len(found), bool)
    kept[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[kept]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and where those of each text end; null is empty."""
    data, text_ends = text_bytes(texts)
    inside = SPACED[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[text_ends] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    stops[:-1] &= ~inside[1:] | edge[1:-1]
    begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    offsets = np.concatenate((np.zeros(1, np.int64), np.cumsum(stops - begins)))
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return words, np.searchsorted(begins, text_ends)


def _runs_of_block(texts: pa.Array, min_words: int, min_periods: int) -> pa.Array:
    words, ends = split_words(texts)
    numbers = np.asarray(words.dictionary_encode().indices).astype(np.int64)
    runs = find_runs(numbers, ends, min_words, min_periods)
    owner = np.searchsorted(ends, runs[:, 0], side="right") - 1
    # Words after the first period of a run are repeats.
    repeats = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 1], -1)
    kept = np.cumsum(repeats[:-1]) == 0
    kept_ends = np.concatenate((np.zeros(1, np.int64), np.cumsum(kept)))[ends]
    left = pa.ListArray.from_arrays(pa.array(kept_ends.astype(np.int32)), words.filter(pa.array(kept)).cast(pa.string()))
    fields = [pa.array(runs[:, 0] - ends[owner]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])]
    run_ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(ends)),
            pa.ListArray.from_arrays(pa.array(run_ends), pa.StructArray.from_arrays(fields, fields=list(_RUN))),
            pc.binary_join(left, " "),
        ],
        ["n_words", "runs", "collapsed"],
    )


def word_runs(text: str, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> Column:
    """Number of words of a text column, its runs, and the text without their repeats."""

    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            parts = [_runs_of_block(block, min_words, min_periods) for block in text_blocks(texts)]
            yield pa.concat_arrays(parts) if parts else _runs_of_block(texts, min_words, min_periods)

    return F.arrow_udf(find, RUNS).asNondeterministic()(F.col(text))


def periodic_runs(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Add ``periodic`` to every document: n_words, runs (start, length, period in words) and the collapsed text.

    Words end at ASCII white space and count as the same only if all their characters are.
    A run has at least ``min_words`` words and ``min_periods`` periods.  The collapsed text
    joins with one space the words that no run repeats; the first period of a run stays
    unless another run repeats it.  A null, empty or blank text has no words, no runs and an
    empty collapsed text.  Each row is judged by itself, so repeated rows and ids do not
    matter; other columns pass through, but one named ``periodic`` is replaced.
    """
    return docs.withColumn("periodic", word_runs(text, min_words, min_periods))
