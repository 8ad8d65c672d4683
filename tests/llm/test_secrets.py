import hashlib
import random
import re

import pytest

from ridelake.llm import secrets as sc

WORD = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key"))
FORMS = [
    ("assign", re.compile(rf"""({WORD})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
]


def known(text):
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, form, good) in enumerate(FORMS) for m in form.finditer(text or "") if good(m)]
    return [f"{kind}:{first}:{last}" for first, _, kind, last in sorted(found)]


@pytest.fixture(scope="module")
def ratios(spark, data_dir):
    return sc.character_evidence(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"))


def spans(spark, ratios, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string").selectExpr("*", "1 AS secrets", "2 AS value")
    rows = sc.find_secrets(docs, ratios).select("id", sc.listed("secrets.known").alias("known"), sc.listed("secrets.all").alias("every")).collect()
    return [(r.known, r.every) for r in sorted(rows)]


def test_known_forms_match_plain_search(spark, ratios):
    # Credentials and texts made up for this test.
    rng = random.Random(8)
    parts = ["password", "Token", "API_KEY", "apikey", "=", ": ", '"', "'", " ", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "é", "𝒳", "x", "_-", "\n", "hunter2", "Kſ"]
    texts = [None, "", "password", "AKIA" * 9, "token=token=secret: abcdefg", "f" * 50_000] + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(800)]
    got = spans(spark, ratios, texts)
    assert [k for k, _ in got] == [",".join(known(t)) for t in texts]
    assert all(set(k.split(",")) <= set(e.split(",")) or not k for k, e in got)


def test_random_strings_are_told_from_long_words(spark, ratios):
    # Credentials made up for this test.
    rng = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choice(letters) for _ in range(32)) for _ in range(200)]
    words = ["internationalisation2", "theronreerrebleen", "MENTQUEAIQUEVICH", "4041894974608795", "-" * 40, "_" * 20 + "1a"]
    got = spans(spark, ratios, [f"é {k}." for k in keys] + words)
    assert sum(e == "random:2:34" for _, e in got[:200]) >= 195
    assert all(e == "" for _, e in got[200:])


def test_random_letters_are_told_from_held_out_words(spark, data_dir):
    # Keys made up for this test.
    rng = random.Random(10)
    keys = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(16)) for _ in range(500)]
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("text")
    held_out = docs.where("pmod(xxhash64(text), 2) = 1").collect()
    words = sorted({w for r in held_out for w in re.findall(r"(?<![\w+/-])[A-Za-z]{16,}(?![\w+/-])", r.text or "")})
    got = spans(spark, sc.character_evidence(docs.where("pmod(xxhash64(text), 2) = 0")), keys + words)
    assert sum(e == "random:0:16" for _, e in got[:500]) >= 430
    assert len(words) > 100 and all(e == "" for _, e in got[500:])


def test_paths_and_mixed_names_are_clean(spark, data_dir):
    names = ["com/en/v2/docs/api", "org/wiki/Apollo11", "iso8859part1utf8", "user_profile_id_42", "static/js/main/chunk2", "wp-content/uploads/2024/05/photo1"]
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    for n in (200, 10_000):
        assert spans(spark, sc.character_evidence(docs.limit(n)), names) == [("", "")] * len(names)


def test_report_over_a_corpus(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    rows = sc.secret_report(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = known(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(w.startswith(k) for w in want) for k in ("assign", "access", "hex")]
    assert sum(r.n_assign for r in rows) > 0


def test_no_documents(spark):
    none = spark.createDataFrame([], "text string")
    assert sc.find_secrets(none, sc.character_evidence(none)).count() == 0
