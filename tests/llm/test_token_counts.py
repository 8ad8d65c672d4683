import os
import random

import pytest
from tokenizers import Tokenizer

from ridelake.llm import token_counts as tc

PATH = os.path.join(os.environ["TOKENIZER_DIR"], tc.TOKENIZER)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    with open(PATH, encoding="utf-8") as file:
        return tc.PrefixCounter(file.read())


# Odd texts made up for this test.
ODD = [
    "", " ", "a\tb", "\t\r", "\rab\t", "it's we'll you'RE 'd''s", "a<|endoftext|>b<|startoftext|><|endoftext|>", "x <|endof", "ΟΔΟΣ ΣΑΣ", "İstanbul ß ẞ", "été ́a", "12,345.67€",
    "tab\tnew\nline\r\x0b\x0c\x1c\x1d\x85\xa0 　end", "漢字かな交じり文" * 30, "👩‍👩‍👧‍👦!!", "aaaaaaaaaaaaaaaaaaaaaaaa", "\x00\x01", "thththththtinginging", "foo_bar-baz/qux@example.org",
]


def test_counts_equal_the_library_on_odd_texts(counter, library):
    rng = random.Random(4)
    alphabet = list("aeinrst  \n'.,!09<|>ABΣİéñü") + ["́", "ß", "漢", " ", "th", "ing", "<|endoftext|>"]
    texts = ODD + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 40))) for _ in range(3000)]
    assert [counter.measure(t, 5)[0] for t in texts] == [library(t) for t in texts]


def test_counts_at_every_prefix(counter, library):
    for text in ODD:
        assert counter.prefixes(text).tolist() == [library(text[:i]) for i in range(len(text) + 1)]
        for limit in (0, 1, 3, 10):
            assert counter.measure(text, limit)[1] == max(i for i in range(len(text) + 1) if library(text[:i]) <= limit)


def test_report_over_a_corpus(spark, odd, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    rows = tc.token_count_report(spark, odd).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {i: (len(t.encode()), library(t)) for i, t in texts.items()}
    over = [r for r in rows if r.over_limit]
    assert over and all(r.fitting_chars == len(texts[r.doc_id]) for r in rows if not r.over_limit)
    for r in over:
        assert library(texts[r.doc_id][: r.fitting_chars]) <= tc.LIMIT < library(texts[r.doc_id][: r.fitting_chars + 1])


def test_other_kinds_of_tokenizer_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        tc.PrefixCounter(file.read())


def test_no_documents(spark):
    assert tc.token_counts(spark.createDataFrame([], "text string"), PATH).count() == 0
