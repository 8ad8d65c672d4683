"""Format pairs of a preferred and a rejected conversation for preference training.

Both conversations usually start alike.  The longest common run of turns is rendered once,
as the prompt; what follows on either side becomes a completion, cut into segments that say
whether the model should learn from them: it learns from the assistant's words, not from
the markup or from other speakers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Markup around a turn; {role} and {text} are replaced.
TURN_START, TURN_END = "<|im_start|>{role}\n", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def _header(turn: Column) -> Column:
    before, after = TURN_START.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(TURN_END))), "")


def _segments(turns: Column) -> Column:
    """Text and whether it is learned: the words and the end mark of the assistant's turns are."""
    piece = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    return F.flatten(F.transform(turns, lambda t: F.array(piece(_header(t), F.lit(False)), piece(F.concat(t["text"], F.lit(TURN_END)), t["role"] == LEARNED_ROLE))))


def _conversation(side: str) -> Column:
    """Turns of one side in order, as role and text."""
    turns = F.array_sort(F.collect_set(F.when(F.col("side") == side, F.struct("turn", "role", "text"))))
    return F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def preference_pairs(turns: DataFrame) -> DataFrame:
    """Render each pair of conversations as one prompt and two masked completions.

    ``turns`` holds pair_id, side ('chosen' or 'rejected'), turn, role and text.  Output per
    pair: ``prompt``, ``prompt_turns``, and per side an array of segments (text, learned).
    Turns are ordered by number; a repeated row counts once, and turns that share a number
    are ordered by role and text.  A null role or text counts as empty, a null turn comes
    first.  Equal conversations are all prompt; a pair that lacks a side has an empty
    completion there and an empty prompt.  Rows without a pair or with another side are
    ignored, as are other columns.
    """
    rows = turns.where("pair_id IS NOT NULL AND side IN ('chosen', 'rejected')").select(
        "pair_id", "side", F.coalesce("turn", F.lit(-1)).cast("bigint").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    pairs = rows.groupBy("pair_id").agg(_conversation("chosen").alias("chosen"), _conversation("rejected").alias("rejected"))
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    differing = F.filter(F.sequence(F.lit(0), shorter), lambda i: (i == shorter) | (F.get("chosen", i) != F.get("rejected", i)))
    pairs = pairs.withColumn("common", F.get(differing, 0))
    after = lambda side: F.slice(side, F.col("common") + 1, F.greatest(F.size(side) - F.col("common"), F.lit(0)))
    return pairs.select(
        "pair_id",
        _rendered(F.slice("chosen", F.lit(1), F.col("common"))).alias("prompt"),
        F.col("common").alias("prompt_turns"),
        _segments(after("chosen")).alias("chosen"),
        _segments(after("rejected")).alias("rejected"),
    )
