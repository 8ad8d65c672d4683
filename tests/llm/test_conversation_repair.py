import itertools
import random
import re

import numpy as np
import pytest

from ridelake.llm import conversation_repair as cr

SOUND = re.compile(r"(s?(ua)+)?")


def slow_edits(turns):
    """All edits of turns (role initial, fault), by trying every one; a state is the roles so far, shortened."""
    best = {"": (0, "")}

    def shorter(roles):
        return roles if roles in ("", "s") else "u" if roles.endswith("u") else "ua"

    def inserted(best):
        for _ in range(3):
            for roles, (cost, audit) in list(best.items()):
                new = shorter(roles + ("a" if roles.endswith("u") else "u"))
                best[new] = min(best.get(new, (999, "")), (cost + 5, audit + "I"))
        return best

    for initial, fault in turns:
        new = {}
        for roles, (cost, audit) in inserted(best).items():
            options = [(roles, 2, "D")]
            if fault != "deleted":
                extra = 5 * (fault == "truncated")
                options += [(roles + r, extra + (r != initial), "KR"[r != initial]) for r in {"u", "a", initial}]
            for after, more, name in options:
                if SOUND.fullmatch(after) or SOUND.fullmatch(after + "a") or after == "s":
                    after = shorter(after)
                    new[after] = min(new.get(after, (999, "")), (cost + more, audit + name))
        best = new
    return min(x for roles, x in inserted(best).items() if roles == "" or roles.endswith("a"))


def letters(turns):
    return np.array([3 * "suax".index(r) + cr.FAULTS.index(f) for r, f in turns], np.int64)


def test_edits_of_all_short_conversations():
    kinds = list(itertools.product("suax", cr.FAULTS))
    for n in range(4):
        for turns in itertools.product(kinds, repeat=n):
            assert cr.cheapest_edits(letters(turns)) == slow_edits(turns), turns


def test_edits_of_long_conversations():
    chance = random.Random(4)
    for _ in range(300):
        turns = [(chance.choice("suuaaax"), chance.choice(("none", *cr.FAULTS))) for _ in range(chance.randrange(4, 40))]
        assert cr.cheapest_edits(letters(turns)) == slow_edits(turns), turns
    cost, audit = cr.cheapest_edits(letters([("u", "none"), ("a", "none")] * 50_000))
    assert cost == 0 and audit == "K" * 100_000


def test_a_few_vectors_are_enough():
    assert len(cr.block_table()[0]) < 100


@pytest.mark.parametrize("segment", [cr.SEGMENT, 2])
def test_repairs_turns(spark, monkeypatch, segment):
    monkeypatch.setattr(cr, "SEGMENT", segment)
    # Made-up conversations with one kind of damage each, odd ids, nulls and an extra column.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 4, "assistant", "Two"), (2, 5, "assistant", "Three!\n"),
        (3, None, None, None), (3, 7, "tool", "Result."), (3, 8, "assistant", "Done."),
        (4, 0, "user", " \t"), (None, 1, "user", "Anyone?"), (5, 3, "", "No role."),
    ]
    df = spark.createDataFrame([(*t, "K") for t in turns], "conv_id long, turn int, role string, text string, edit string")
    edits = cr.conversation_edits(df)
    assert {tuple(r) for r in edits.collect()} == {
        (1, 0, 0, 0, 0, 0, 0, "KKK"), (2, 3, 0, 1, 1, 2, 4, "KDDK"), (3, 0, 1, 0, 0, 2, 3, "DRK"),
        (4, 0, 1, 0, 0, 0, 2, "D"), (None, 0, 0, 0, 0, 0, 2, "D"), (5, 0, 0, 0, 0, 0, 2, "D"),
    }
    repaired = cr.repaired_turns(df, edits).orderBy("conv_id", "position").collect()
    assert [tuple(r) for r in repaired] == [
        (1, 0, 0, "system", "Be kind.", "K"), (1, 1, 1, "user", "Hello?", "K"), (1, 2, 2, "assistant", "Yes.", "K"),
        (2, 0, 0, "user", "One.", "K"), (2, 1, 5, "assistant", "Three!\n", "K"),
        (3, 0, 7, "user", "Result.", "R"), (3, 1, 8, "assistant", "Done.", "K"),
    ]
    assert cr.repaired_turns(df.limit(0), edits.limit(0)).count() == 0


def test_inserts_missing_turns(spark):
    # Made-up conversation: three sound questions in a row are worth more than what they cost.
    df = spark.createDataFrame([(1, i, "user", f"Question {i}?") for i in range(2)], "conv_id long, turn int, role string, text string")
    given = spark.createDataFrame([(1, "KIKI")], "conv_id long, audit string")
    rows = cr.repaired_turns(df, given).orderBy("position").collect()
    assert [(r.role, r.text, r.turn, r.edit) for r in rows] == [
        ("user", "Question 0?", 0, "K"), ("assistant", "", None, "I"), ("user", "Question 1?", 1, "K"), ("assistant", "", None, "I"),
    ]
