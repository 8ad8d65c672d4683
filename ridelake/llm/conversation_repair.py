"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is empty, or has an optional system turn followed by pairs of a user and
an assistant turn.  Edits keep a turn, give it another role, delete it or insert an empty one;
each has a cost, and the cheapest sequence of edits is wanted.

The cost of what remains to be repaired, seen from each state of that pattern, is a vector of
four numbers.  Less its minimum it is one of a few dozen vectors, however long the
conversation.  So a table made once holds, for each such vector and each block of ``BLOCK``
turns before it, the vector in front of the block and the cost added (the method of the Four
Russians).  A conversation is read from its end, one lookup a block; then each block is
expanded from its own end and walked forward, always by the first cheapest edit in
alphabetical order, which settles ties.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 3
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
WHITE = " \t\n\v\f\r"
# A turn is one letter: by the initial of its role (s, u, a or another), then by what is wrong with it.
ROLES, FAULTS = "sua", ("none", "truncated", "deleted")
LETTERS = 3 * (len(ROLES) + 1)
# Turns numbered alike up to these many are put in order together.
SEGMENT = 1000

# States: at the start, after a system, user or assistant turn.  A user turn comes next, after one an assistant turn.
_NEXT = (2, 2, 3, 2)
_KEPT = {(0, 0): 1} | {(state, _NEXT[state] - 1): _NEXT[state] for state in range(4)}
_END = (0, 2 * INSERT, INSERT, 0)


def _edits(state: int, letter: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn in alphabetical order: name, cost, next state."""
    role, fault = divmod(letter, 3)
    yield "D", DELETE, state
    if fault < 2:
        if (state, role) in _KEPT:
            yield "K", CUT_OFF * fault, _KEPT[state, role]
        yield "R", REROLE + CUT_OFF * fault, _NEXT[state]


def _before(costs: tuple[int, ...], letter: int) -> tuple[int, ...]:
    """Costs in front of a turn, given those behind it."""
    out = [min(cost + costs[after] for _, cost, after in _edits(state, letter)) for state in range(4)]
    for _ in range(3):
        out = [min(cost, INSERT + out[_NEXT[state]]) for state, cost in enumerate(out)]
    return tuple(out)


@cache
def block_table() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All cost vectors less their minimum; per vector and turn, then per vector and block: the vector in front and the cost added."""
    vectors, places, front, added = [_END], {_END: 0}, [], []
    for vector in vectors:
        rows = [_before(vector, letter) for letter in range(LETTERS)]
        least = [min(row) for row in rows]
        for row, low in zip(rows, least, strict=True):
            plain = tuple(cost - low for cost in row)
            if plain not in places:
                places[plain] = len(vectors)
                vectors.append(plain)
        front.append([places[tuple(cost - low for cost in row)] for row, low in zip(rows, least, strict=True)])
        added.append(least)
    one, cost = np.array(front), np.array(added)
    blocks, costs = one, cost
    for _ in range(BLOCK - 1):
        # One more turn in front: its letter is the leading digit of the block's number.
        costs = (costs[:, None, :] + cost[blocks].transpose(0, 2, 1)).reshape(len(vectors), -1)
        blocks = one[blocks].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, one, cost, blocks, costs


@lru_cache(maxsize=1 << 16)
def _walk(state: int, vector: int, letters: bytes) -> tuple[str, int]:
    """First cheapest edits of a block from ``state``, with the costs ``vector`` behind it, and the state they lead to."""
    costs = [block_table()[0][vector]]
    for letter in reversed(letters):
        costs.append(_before(costs[-1], letter))
    costs.reverse()
    audit = ""
    for i, letter in enumerate(letters):
        while True:
            options = [(name, state_, i + 1, cost) for name, cost, state_ in _edits(state, letter)]
            options.append(("I", _NEXT[state], i, INSERT))
            name, after, at, _ = min(o for o in options if o[3] + costs[o[2]][o[1]] == costs[i][state])
            audit, state = audit + name, after
            if at > i:
                break
    return audit, state


def cheapest_edits(letters: np.ndarray) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a conversation; of equally cheap ones the alphabetically first."""
    _, one, cost, blocks, costs = block_table()
    head = len(letters) % BLOCK
    numbers = letters[head:].reshape(-1, BLOCK) @ (LETTERS ** np.arange(BLOCK)[::-1])
    vector, total, behind = 0, 0, []
    for number in numbers[::-1].tolist():
        behind.append(vector)
        total += int(costs[vector, number])
        vector = int(blocks[vector, number])
    behind.append(vector)
    for letter in letters[:head][::-1].tolist():
        total += int(cost[vector, letter])
        vector = int(one[vector, letter])
    total += block_table()[0][vector][0]
    state, audit, text = 0, [], letters.astype(np.uint8).tobytes()
    for i, vector in enumerate(reversed(behind)):
        edits, state = _walk(state, vector, text[max(0, head + (i - 1) * BLOCK) : head + i * BLOCK])
        audit.append(edits)
    audit.append("I" * (_END[state] // INSERT))
    return total, "".join(audit)


def _audits(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for conversations in columns:
        out = []
        for text in conversations:
            letters = np.frombuffer(text.as_py().encode(), np.uint8).astype(np.int64) - ord("A")
            roles = letters // 3
            sound = (roles[1:] == 2) & (roles[:-1] == 1) | (roles[1:] == 1) & (roles[:-1] != 1) & (roles[:-1] != 3)
            cost, audit = cheapest_edits(letters)
            out.append({"illegal": int((~sound).sum()), "cost": cost, "audit": audit})
        yield pa.array(out, pa.struct([("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())]))


def _clean(conversations: DataFrame) -> DataFrame:
    """Turns with text for every null, and their place: by turn (nulls first), role and digest of the text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    turns = conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    return turns.withColumn("at", F.coalesce("turn", F.lit(-(2**63)))).withColumn("digest", F.unhex(F.sha2("text", 256)))


def _letter(fault: Column) -> Column:
    role = F.instr(F.lit(ROLES), F.substring("role", 1, 1))
    role = F.when((role == 0) | (F.col("role") == ""), len(ROLES)).otherwise(role - 1)
    return F.char(ord("A") + 3 * role + F.when(fault.isNull(), 0).when(fault == "truncated", 1).otherwise(2))


def conversation_edits(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation (conv_id, turn, role, text), and its cheapest edits.

    The first that applies counts for a turn: ``blank`` has nothing but white space,
    ``duplicate`` repeats role and text of an earlier turn, ``truncated`` does not end with
    ``.``, ``!`` or ``?``.  Blank and duplicate turns are always deleted; keeping a truncated
    one costs extra.  ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles
    cannot follow each other.  ``audit`` lists the initials of the edits in order: Delete,
    Insert, Keep, Rerole.  Null roles and texts are one space, null turns come first, turns
    with one number go by role and digest of their text; a null conv_id is a conversation of
    its own; other columns are ignored.

    Only a turn's letter, not its text, travels to where its conversation is put together.
    """
    end = F.rtrim(F.col("text"), F.lit(WHITE))
    ended = end.endswith(".") | end.endswith("!") | end.endswith("?")
    turns = _clean(conversations).withColumn("blank", end == "").withColumn("ended", ended).drop("text")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("at")) > 1
    fault = F.when(F.col("blank"), "blank").when(F.col("again"), "duplicate").when(~F.col("ended"), "truncated")
    turns = turns.withColumn("again", again).withColumn("fault", fault).withColumn("letter", _letter(F.col("fault")))
    faults = ("blank", "duplicate", "truncated")
    segments = turns.groupBy("conv_id", F.floor(F.col("at") / SEGMENT).alias("segment")).agg(
        F.array_sort(F.collect_list(F.struct("at", "role", "digest", "again", "letter"))).alias("turns"),
        F.min("turn").alias("first"), F.max("turn").alias("last"), F.size(F.collect_set("turn")).alias("numbers"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in faults),
    )
    segments = segments.withColumn("letters", F.array_join(F.transform("turns", lambda t: t.letter), ""))
    whole = segments.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("segment", "letters"))).alias("segments"),
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("numbers"), F.lit(0)).cast("bigint").alias("gaps"),
        *(F.sum(f).alias(f) for f in faults),
    )
    audits = F.arrow_udf(_audits, "struct<illegal:bigint,cost:bigint,audit:string>").asNondeterministic()
    edits = audits(F.array_join(F.transform("segments", lambda s: s.letters), ""))
    return whole.select("conv_id", "gaps", *faults, edits.alias("edits")).select("conv_id", "gaps", *faults, "edits.*")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply edits to turns; each conversation's edits come first, then its turns in order."""
    edits, at, state, position = "", 0, 0, 0
    for batch in batches:
        rows, turns, roles, texts, names, positions = [], [], [], [], [], []
        audits, old_roles, old_texts, old_turns = (batch[c].to_pylist() for c in ("audit", "role", "text", "turn"))
        for row, audit in enumerate(audits):
            if audit is not None:
                edits, at, state, position = audit, 0, 0, 0
            pending = audit is None
            # Inserts behind the last turn are made with it, those of a conversation of deleted turns alone as well.
            while at < len(edits) and (pending or edits[at] == "I"):
                edit, at = edits[at], at + 1
                if edit != "I":
                    pending = False
                if edit == "D":
                    continue
                role = old_roles[row] if edit == "K" else ("user", "assistant")[state == 2]
                state = 1 if edit == "K" and state == 0 and role[0] == "s" else _NEXT[state]
                rows.append(row)
                turns.append(None if edit == "I" else old_turns[row])
                roles.append(role)
                texts.append("" if edit == "I" else old_texts[row])
                names.append(edit)
                positions.append(position)
                position += 1
        columns = [batch["conv_id"].take(pa.array(rows, pa.int64())), pa.array(positions, pa.int64()), pa.array(turns, pa.int64())]
        columns += [pa.array(x, pa.string()) for x in (roles, texts, names)]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "position", "turn", "role", "text", "edit"])


def repaired_turns(conversations: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns that remain after ``edits`` (conv_id, audit), as ``conversation_edits`` gives them.

    Output: conv_id, ``position`` from 0, turn (null where inserted), role, text and edit.  The
    turns of a conversation follow each other in one partition.  They stream through it, so
    a long conversation takes time, not memory.
    """
    turns = _clean(conversations).withColumn("audit", F.lit(None).cast("string"))
    heads = edits.select("conv_id", "audit")
    together = turns.unionByName(heads, allowMissingColumns=True)
    ordered = together.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "at", "role", "digest")
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "audit", "turn", "role", "text").mapInArrow(
        _apply, f"conv_id {kind}, position bigint, turn bigint, role string, text string, edit string"
    )
