import random

import numpy as np
import pytest

from ridelake.llm import periodic_runs as pr


def slow_runs(words, min_words, min_periods):
    """Every maximal stretch of every period, by comparing words one by one."""
    runs = {}
    for period in range(1, len(words)):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(min_words, min_periods * period):
                runs.setdefault((i, j + period), period)
            i = j + 1
    return sorted(((start, end - start, period) for (start, end), period in runs.items()), key=lambda r: (r[0], r[2]))


def slow_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("min_words,min_periods", [(1, 2), (4, 2), (6, 3), (24, 3)])
def test_finds_every_run(min_words, min_periods):
    chance = random.Random(min_words)
    for _ in range(200):
        docs = []
        for _ in range(chance.randrange(5)):
            words = [chance.randrange(chance.choice([1, 2, 3])) for _ in range(chance.choice([0, 1, 5, 50]))]
            cut, period = chance.randrange(len(words) + 1), chance.randint(1, 6)
            docs.append([w if i < cut + period else words[cut + (i - cut) % period] for i, w in enumerate(words)])
        ends = np.cumsum([0, *map(len, docs)])
        found = pr.find_runs(np.array([w for d in docs for w in d], np.int64), ends, min_words, min_periods)
        expected = [(s + first, s + first + n, p) for d, first in zip(docs, ends) for s, n, p in slow_runs(d, min_words, min_periods)]
        assert [tuple(r) for r in found.tolist()] == expected


def test_documents_with_odd_texts(spark):
    # Made-up texts: repeats at the start, inside, nested, across odd white space, in other case, in one endless word run.
    texts = [
        None, "", " \t\n", "word", "a b " * 20, "x " + "a b c " * 9 + "y", "a " * 23, "a " * 24, "a A " * 12,
        "é ü\x0bb\x0c" * 30, ("a a b " * 10 + "c ") * 4, "go " * 50_000, "tail " + "one two three " * 8 + "one",
    ]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(4, texts[4], 8), (None, texts[4], 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, periodic int")
    found = pr.periodic_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = [w for w in (row.text or "").translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ") if w]
        runs = [tuple(r) for r in row.periodic.runs]
        if len(words) < 1000:
            assert runs == slow_runs(words, 24, 3)
        assert row.periodic.n_words == len(words)
        assert row.periodic.collapsed == slow_collapse(words, runs)
    assert pr.periodic_runs(docs.limit(0)).count() == 0


def test_long_texts_take_time_in_proportion():
    for words in (np.zeros(300_000, np.int64), np.arange(300_000) % 7, np.arange(300_000)):
        assert len(pr.find_runs(words, np.array([0, len(words)]))) == (words[-1] < 7)
