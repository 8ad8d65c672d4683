from ridelake.llm import preferences as pf


def turn(role, text):
    return f"<|im_start|>{role}\n{text}<|im_end|>\n"


def segments(*turns):
    return [s for role, text in turns for s in ((f"<|im_start|>{role}\n", False), (f"{text}<|im_end|>\n", role == "assistant"))]


# Conversations made up for this test: pair, chosen turns, rejected turns, common turns.
U, A = "user", "assistant"
CASES = [
    (1, [(U, "hi"), (A, "hello"), (U, "why?"), (A, "because")], [(U, "hi"), (A, "hello"), (U, "why?"), (A, "no")], 3),
    (2, [(U, "hi"), (A, "yes")], [(U, "ho"), (A, "yes")], 0),
    (3, [(U, "hi"), (A, "same")], [(U, "hi"), (A, "same")], 2),
    (4, [(U, "hi"), (A, "one"), (U, "go on"), (A, "two")], [(U, "hi"), (A, "one")], 2),
    (5, [(U, "alone")], [], 0),
    (6, [("system", ""), (A, "é" * 200_000)], [("system", ""), (U, "é")], 1),
]


def test_prompt_is_the_longest_common_start(spark):
    rows = [(pair, side, n, role, text, "x") for pair, *sides, _ in CASES for side, turns in zip(("chosen", "rejected"), sides, strict=True) for n, (role, text) in enumerate(turns)]
    rows = rows[::-1] + rows[:3] + [(None, "chosen", 0, U, "x", "x"), (1, "other", 0, U, "x", "x")]
    got = {r.pair_id: r for r in pf.preference_pairs(spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string, common string")).collect()}
    assert set(got) == {c[0] for c in CASES}
    for pair, chosen, rejected, common in CASES:
        r = got[pair]
        assert (r.prompt, r.prompt_turns) == ("".join(turn(*t) for t in chosen[:common]), common)
        assert [tuple(s) for s in r.chosen] == segments(*chosen[common:])
        assert [tuple(s) for s in r.rejected] == segments(*rejected[common:])


def test_nulls_and_repeated_numbers_have_a_fixed_order(spark):
    rows = [(1, "chosen", None, U, None), (1, "rejected", None, U, ""), (1, "chosen", 1, A, "b"), (1, "chosen", 1, A, "a"), (1, "rejected", 1, None, "a")]
    (r,) = pf.preference_pairs(spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")).collect()
    assert r.prompt == turn(U, "")
    assert [s.text for s in r.chosen] == [s for s, _ in segments((A, "a"), (A, "b"))]
    assert [tuple(s) for s in r.rejected] == segments(("", "a"))


def test_no_conversations(spark):
    assert pf.preference_pairs(spark.createDataFrame([], "pair_id long, side string, turn long, role string, text string")).count() == 0
