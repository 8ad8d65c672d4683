"""Words of whole texts, as byte strings or as 64-bit hashes.

A word is a run of word bytes in the UTF-8 text after A-Z are lower-cased; other
letters keep their case.  Two kinds of word are in use: ``SPACED`` words end at white
space, ``ALPHANUMERIC`` words also end at ASCII punctuation.  Hashes are computed for
all documents of a block at once and depend on nothing but the word's bytes, so they
agree between executors and runs.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

SPACED = np.ones(256, dtype=bool)
SPACED[list(b" \t\n\v\f\r")] = False

ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = True
ALPHANUMERIC[ord("a") : ord("z") + 1] = True
ALPHANUMERIC[128:] = True

# Bytes hashed together; longer words are hashed one by one.
CHUNK = 1 << 18
# Texts of a batch are worked on in blocks of about this many bytes.
BLOCK_BYTES = 1 << 20

_random = np.random.default_rng(20240607)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int) -> np.ndarray:
    steps = np.full(CHUNK + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWER, _UNPOWER = _powers(_BASE), _powers(_INVERSE)


class Words(NamedTuple):
    """Word hashes of documents laid end to end; document i owns hashes[ends[i]:ends[i + 1]]."""

    hashes: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts laid end to end, and where each text ends; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]] if data is not None else np.empty(0, np.uint8)
    return data, ends - ends[0]


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES):
    """Cut an array of texts into slices of about ``size`` bytes, each of whole texts."""
    if not len(texts):
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield texts.slice(first, last - first)
        first = last


def word_hashes(texts: pa.Array, word_byte: np.ndarray = SPACED) -> Words:
    """Hash every word of every text."""
    data, text_ends = text_bytes(texts)
    data = LOWER[data]
    inside = word_byte[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[text_ends] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | edge[1:-1]
    begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    out = np.empty(len(begins), dtype=np.uint64)
    i = 0
    while i < len(begins):
        start = begins[i]
        j = int(np.searchsorted(stops, start + CHUNK, side="right"))
        if j <= i:
            out[i] = int.from_bytes(hashlib.blake2b(data[start : stops[i]].tobytes(), digest_size=8).digest(), "little")
            i += 1
            continue
        terms = _BYTE[data[start : stops[j - 1]]] * _POWER[: stops[j - 1] - start]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
        low, high = begins[i:j] - start, stops[i:j] - start
        out[i:j] = mix((sums[high] - sums[low]) * _UNPOWER[low])
        i = j
    return Words(out, np.searchsorted(begins, text_ends))


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words, whatever document they are in."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    last = len(hashes) - n + 1
    out = hashes[:last] + np.uint64(n)
    for k in range(1, n):
        out = out * np.uint64(_BASE) + hashes[k : k + last]
    return mix(out)


def whole_runs(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``n`` words that lie inside one document: their first word's index, and their hashes."""
    lengths = np.diff(words.ends)
    left = np.repeat(words.ends[1:], lengths) - np.arange(len(words.hashes))
    starts = np.flatnonzero(left >= n)
    return starts, runs(words.hashes, n)[starts]
