import hashlib
import random
import re

from ridelake.llm import personal_data as pd


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for i, c in enumerate(reversed(digits))) % 10 == 0


FORMS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub(r"[^0-9]", "", m)) <= 19 and luhn(d)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"[^0-9]", "", m)) <= 15),
]


def base(text):
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, form, good) in enumerate(FORMS) for m in re.finditer(form, text or "") if good(m[0])]
    return [f"{kind}:{first}:{last}" for first, _, kind, last in sorted(found)]


def test_entities_match_plain_search():
    # Personal data made up for this test.
    rng = random.Random(6)
    parts = ["ann", "@", "a.b", ".com", "-", "+", "+49 ", "(0)", "30", "1", "255", ".", "300", " ", "4111111111111111", "5500 0000 0000 0004", "é", "%", "_x@y.org", "0.0.0.0", "٣", "00000001"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 16)))
        assert [f"{kind}:{first}:{last}" for first, last, kind in pd.entities(text)] == base(text), text


def test_long_runs_take_linear_time():
    for run in ("a" * 300_000 + " a@b", "1" * 300_000 + "@", "1." * 150_000, "+1" + "(" * 300_000, "a@" * 100_000):
        pd.entities(run)


def invented_corpus():
    # Names, addresses and texts made up for this test: "Quillfeather" only ever stands beside one address.
    rng = random.Random(2)
    words = lambda n: " ".join(f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(n))
    texts = [words(60) for _ in range(400)]
    texts += [f"{words(9)} Quillfeather {words(2)} quill@example.org {words(9)}" for _ in range(6)]
    texts += [f"{words(20)} QUILLFEATHER {words(20)}", None, "", "mail bob@example.org"]
    texts += ["the same notice by Copycat to copy@example.org again and again"] * 30
    return texts


def test_words_beside_one_address_disclose_it(spark):
    texts = invented_corpus()
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").selectExpr("*", "1 AS personal", "2 AS word")
    words = pd.disclosing_words(docs).collect()
    assert [(r.word, r.kind) for r in words] == [("quillfeather", "email")]
    rows = sorted(pd.find_personal_data(docs).select("id", "personal", pd.sanitised("text").alias("clean")).collect())
    assert all("quill" not in (r.clean or "").lower() and "@" not in (r.clean or "") for r in rows)
    assert rows[406].personal[0].kind == "reveals_email" and "[EMAIL]" in rows[406].clean
    assert [r.clean for r in rows[407:410]] == [None, "", "mail [EMAIL]"]
    assert all(r.clean == t for r, t in zip(rows[:400], texts, strict=False))


def test_a_fixed_signature_in_different_texts_discloses_the_name(spark):
    # Names, addresses and texts made up for this test.
    rng = random.Random(3)
    words = lambda n: " ".join(f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(n))
    texts = [f"{words(40)} contact for details" for _ in range(300)]
    texts += [f"{words(40)} Contact Janette Doevery janette@example.org for details" for _ in range(8)]
    notice = words(60).split()
    texts += [" ".join([*notice[:i], "changed", *notice[i + 1 :], "Contact Copycat copy@example.org for details"]) for i in range(0, 60, 6)]
    found = pd.disclosing_words(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert sorted((r.word, r.kind) for r in found) == [("doevery", "email"), ("janette", "email")]


def test_report_over_a_corpus(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    rows = pd.personal_data_report(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = base(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(w.startswith(k) for w in want) for k, _, _ in FORMS]
        assert set(want) <= set(r.spans.split(","))
    assert sum(r.n_email + r.n_card for r in rows) > 0


def test_no_documents(spark):
    assert pd.find_personal_data(spark.createDataFrame([], "text string")).count() == 0
