"""Exact token counts of texts and of all their prefixes, without encoding a text twice.

The count at each prefix of a word follows from that of a shorter prefix: the word's first
i symbols end in exactly one token that byte-pair merging would also leave next to the last
token before it, so one pass from left to right gives the number of tokens at every
position.  White space separates words in the tokenizers handled here, so a text's count is
the sum over its words, and truncation or budget questions are answered by adding up.
Words repeat, so each worker keeps the counts of those it has seen.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelake.llm.words import text_blocks

TOKENIZER = "word_bpe_49k.json"
LIMIT = 2048
# Stretches of text, words and token pairs remembered by a worker, about 120 MB each.
REMEMBERED = 800_000

END = "</w>"
# Words of lower-case ASCII text without apostrophes.
ASCII_WORD = re.compile(r"[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)


class PrefixCounter:
    """Counts tokens of a byte-level BPE tokenizer that marks word ends and drops white space."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        model = parts["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != END:
            raise ValueError(f"expected a BPE tokenizer whose words end in {END}")
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.tokens = model["vocab"]
        # Longest token, without its end mark, for each last three symbols; shorter tokens fit anyway.
        self.longest: dict[str, int] = {}
        for token in self.tokens:
            symbols = token.removesuffix(END)
            self.longest[symbols[-3:]] = max(len(symbols), self.longest.get(symbols[-3:], 0))
        self.special = [t["content"] for t in parts["added_tokens"]]
        self.pairs: dict[tuple[str, str], bool] = {}
        self.chunks: dict[str, int] = {}
        self.words: dict[str, int] = {}

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges in order of rank, leftmost first."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)))
            if rank == len(self.ranks):
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2 :]]
        return symbols

    def stays(self, left: str, right: str) -> bool:
        """Whether merging the symbols of both tokens gives just these two again."""
        key = (left, right)
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            symbols = list(left + right.removesuffix(END))
            if right.endswith(END):
                symbols[-1] += END
            known = self.pairs[key] = self.merged(symbols) == [t for t in key if t]
        return known

    def last_start(self, symbols: str, low: int, last: list[str]) -> int:
        """Where the last token of a finished word starts, given the last token of each shorter prefix."""
        for start in range(low, len(symbols)):
            token = symbols[start:] + END
            if token in self.tokens and self.stays(last[start], token):
                return start
        raise ValueError(f"no token ends {symbols!r}")

    def at_prefixes(self, symbols: str, every: bool = True) -> list[int]:
        """Tokens of each prefix of one word of byte symbols, or only of the word."""
        tokens, pairs, longest = self.tokens, self.pairs, self.longest
        last, counts, out, size = [""], [0], [], len(symbols)
        for end in range(1, size + 1):
            low = end - longest.get(symbols[end - 3 if end > 3 else 0 : end], 2)
            if low < 0:
                low = 0
            # A prefix is a word of its own, and the start of a longer one.
            if every or end == size:
                out.append(counts[self.last_start(symbols[:end], low, last)] + 1)
                if end == size:
                    break
            for start in range(low, end):
                token = symbols[start:end]
                if token in tokens:
                    stays = pairs.get((last[start], token))
                    if stays or stays is None and self.stays(last[start], token):
                        break
            else:
                raise ValueError(f"no token continues {symbols[:end]!r}")
            last.append(token)
            counts.append(counts[start] + 1)
        return out

    def _pieces(self, chunk: str) -> list[str]:
        """Words of byte symbols, or special tokens, that make up text without blanks."""
        if chunk.isascii() and chunk.isprintable() and "'" not in chunk and not any(s in chunk for s in self.special):
            return ASCII_WORD.findall(chunk.lower())
        for special in self.special:
            if special in chunk:
                before, _, after = chunk.partition(special)
                return [*self._pieces(before), special, *self._pieces(after)]
        normal = self.tokenizer.normalizer.normalize_str(chunk)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def count(self, chunk: str) -> int:
        """Tokens of a stretch of text."""
        known = self.chunks.get(chunk)
        if known is None:
            if chunk.isascii() and chunk.isalpha():
                known = self.count_word(chunk.lower())
            else:
                known = sum(1 if p in self.special else self.count_word(p) for p in self._pieces(chunk) if p)
            if len(self.chunks) >= REMEMBERED:
                self.chunks.clear()
            if len(chunk) <= 64:
                self.chunks[chunk] = known
        return known

    def count_word(self, symbols: str) -> int:
        """Tokens of one word of byte symbols."""
        known = self.words.get(symbols)
        if known is None:
            known = self.at_prefixes(symbols, every=False)[0]
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            if len(symbols) <= 64:
                self.words[symbols] = known
        return known

    def chunk_prefixes(self, chunk: str) -> list[int]:
        """Tokens of each non-empty prefix of a stretch of text."""
        if chunk.isascii() and chunk.isalpha():
            return self.at_prefixes(chunk.lower())
        normal = self.tokenizer.normalizer.normalize_str(chunk)
        if len(normal) != len(chunk) or "'" in chunk or any(s in chunk for s in self.special):
            return [self.count(chunk[:end]) for end in range(1, len(chunk) + 1)]
        out: list[int] = []
        for symbols, (first, last) in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal):
            counts, before = self.at_prefixes(symbols), out[-1] if out else 0
            out += [before] * (first - len(out))
            ends = np.cumsum([len(c.encode()) for c in normal[first:last]])
            out += [before + counts[end - 1] for end in ends]
        return out + out[-1:] * (len(chunk) - len(out)) if out else [0] * len(chunk)

    def prefixes(self, text: str) -> np.ndarray:
        """Tokens of text[:i] for every i from 0 to the text's length."""
        out, before = [0], 0
        for i, chunk in enumerate(text.split(" ")):
            if i:
                out.append(before)
            if chunk:
                out += [before + n for n in self.chunk_prefixes(chunk)]
                before = out[-1]
        return np.array(out, dtype=np.int32)

    def measure(self, text: str, limit: int) -> tuple[int, int]:
        """Tokens of the text, and the length of its longest prefix of at most ``limit`` tokens."""
        total = at = 0
        fits = len(text)
        for chunk in text.replace("\n", " ").split(" "):
            n = self.chunks.get(chunk)
            if n is None:
                n = self.count(chunk)
            if total <= limit < total + n:
                fits = at + max((i for i, k in enumerate(self.chunk_prefixes(chunk), 1) if total + k <= limit), default=0)
            total += n
            at += len(chunk) + 1
        return total, fits


@functools.lru_cache(maxsize=2)
def counter(definition: str) -> PrefixCounter:
    """The worker's counter for a tokenizer, kept between tasks."""
    return PrefixCounter(definition)


def token_counts(docs: DataFrame, tokenizer: str, text: str = "text", limit: int = LIMIT) -> DataFrame:
    """Add ``tokens`` to every document: ``total`` and ``fits``, the length of its longest prefix within ``limit``.

    ``tokenizer`` is the path of a tokenizer definition that the driver can read.  Counts are
    those of its library without added tokens; special strings inside texts count as it
    treats them.  Null and empty texts have none.  A column ``tokens`` of ``docs`` is
    replaced, others pass through.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def measured(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = counter(definition.value)
        for texts in columns:
            rows = [own.measure(t or "", limit) for block in text_blocks(texts) for t in block.to_pylist()]
            totals, fits = zip(*rows, strict=True) if rows else ((), ())
            yield pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(fits, pa.int64())], ["total", "fits"])

    measure = F.arrow_udf(measured, "struct<total:bigint,fits:bigint>").asNondeterministic()
    return docs.withColumn("tokens", measure(text))


def token_count_report(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of each document of a corpus, and how much of it fits the context limit."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    counted = token_counts(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.col("tokens.total").alias("n_tokens"),
        (F.col("tokens.total") > LIMIT).alias("over_limit"),
        F.col("tokens.fits").alias("fitting_chars"),
    )
