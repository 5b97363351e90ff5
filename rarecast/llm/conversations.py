"""Repair of damaged conversations: the cheapest edits that make speakers take turns again.

A sound conversation may open with one system turn; after that a user and an
assistant alternate, and the assistant has the last word.  A turn may be kept,
given another role or deleted, and empty turns may be inserted.

The search sees one letter a turn, for its role and its fault.  Equal letters in
a row form a run.  What a turn does to the cost of each state is a min-plus
matrix, so a run is passed in as many steps as its length has binary digits,
through powers that are computed once.  Walking back through the choices gives
the audit, one letter an edit: Delete, Insert, Keep or Rerole.

Turns are put in order over the whole cluster by short keys and texts stay where
they are, so a conversation may be far larger than one task's share of the rows;
only its letters come together, and they take no more room than its audit.

Defined cases: turns without a number come first; turns of one number are ordered
by role and text; a null or blank text must go, like a turn whose role and text
came before; a null or empty role fits nowhere; a null conversation is one of its
own; other columns are ignored; no rows give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarecast.llm.packing import pack, unpack
from rarecast.session import write_run_table

DELETE, CHANGE, CUT_SHORT = 4, 3, 3  # costs: an insertion and another role both change a turn
WHITE_SPACE = " \t\n\x0b\x0c\r"
INITIALS = "sua"
#: A letter is its role's place in INITIALS (or behind them), three letters each: sound, cut short, to be deleted.
SOUND, CUT, GONE = range(3)
#: Turns in one sorted part, about, and edits that are turned into rows together.
TURNS_PER_PART = 200_000
EDITS_AT_ONCE = 500_000

# States: nothing yet, after the system, after the user, after the assistant.
_FOLLOWS = ({0: 1, 1: 2}, {1: 2}, {2: 3}, {1: 2})  # role -> next state
_NEW_TURN = (2, 2, 3, 2)  # next state after an inserted turn, or one with another role
_MISSING = (0, 2, 1, 0)  # turns that a conversation lacks if it ends here


def _edits(letter: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn: name, cost and next state."""
    role, fault = divmod(letter, 3)
    yield "D", DELETE, state
    if fault != GONE:
        extra = CUT_SHORT if fault == CUT else 0
        if role in _FOLLOWS[state]:
            yield "K", extra, _FOLLOWS[state][role]
        yield "R", CHANGE + extra, _NEW_TURN[state]


@lru_cache(maxsize=None)
def _power(letter: int, k: int) -> tuple[tuple[float, ...], ...]:
    """Least cost from every state to every other one over 2**k equal turns, with insertions before each."""
    if k:
        half = _power(letter, k - 1)
        return tuple(tuple(min(row[via] + half[via][end] for via in range(4)) for end in range(4)) for row in half)
    costs = [[inf] * 4 for _ in range(4)]
    for start in range(4):
        state, spent = start, 0
        for _ in range(3):  # two insertions lead to every state that any number of them reaches
            for _, cost, end in _edits(letter, state):
                costs[start][end] = min(costs[start][end], spent + cost)
            state, spent = _NEW_TURN[state], spent + CHANGE
    return tuple(map(tuple, costs))


@lru_cache(maxsize=100_000)
def _ahead(letter: int, k: int, after: tuple[float, ...]) -> tuple[float, tuple[float, ...]]:
    """Cost still to come before 2**k equal turns, from the cost after them: the least one, and each state's excess."""
    costs = [min(map(sum, zip(row, after))) for row in _power(letter, k)]
    return min(costs), tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=10_000)
def _unroll(letter: int, k: int, state: int, after: tuple[float, ...]) -> tuple[str, int]:
    """The first in ASCII order of the cheapest edits of 2**k equal turns, and the state they end in."""
    if k:
        first, state = _unroll(letter, k - 1, state, _ahead(letter, k - 1, after)[1])
        second, state = _unroll(letter, k - 1, state, after)
        return first + second, state
    least, excess = _ahead(letter, 0, after)
    edits = ""
    while True:
        choices = [(name, end) for name, cost, end in _edits(letter, state) if cost + after[end] == least + excess[state]]
        if excess[_NEW_TURN[state]] + CHANGE == excess[state]:
            choices.append(("I", _NEW_TURN[state]))
        name, state = min(choices)
        edits += name
        if name != "I":
            return edits, state


def cheapest_edits(letters: bytes) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation, given one letter a turn."""
    codes = np.frombuffer(letters, np.uint8) - ord("a")
    begins = np.flatnonzero(np.diff(codes, prepend=255))
    steps = [(letter, k) for letter, size in zip(codes[begins].tolist(), np.diff(begins, append=len(codes)).tolist())
             for k in range(size.bit_length()) if size >> k & 1]
    total, after, outlook = 0, tuple(CHANGE * n for n in _MISSING), []
    for letter, k in reversed(steps):
        outlook.append(after)
        least, after = _ahead(letter, k, after)
        total += least
    total, state, audit = total + after[0], 0, []
    for letter, k in steps:
        edits, state = _unroll(letter, k, state, outlook.pop())
        audit.append(edits)
    return int(total), "".join(audit) + "I" * _MISSING[state]


@F.arrow_udf(T.StructType([T.StructField("illegal", T.LongType()), T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())]))
def _repair(letters: pa.Array) -> pa.Array:
    illegal, cost, audit = [], [], []
    for value in letters.cast(pa.binary()).to_pylist():
        role = (np.frombuffer(value, np.uint8) - ord("a")) // 3
        pair = role[:-1] * 4 + role[1:]
        illegal.append(len(pair) - int(np.isin(pair, (0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1)).sum()))
        spent, edits = cheapest_edits(value)
        cost.append(spent)
        audit.append(edits)
    return pa.StructArray.from_arrays([pa.array(illegal, pa.int64()), pa.array(cost, pa.int64()), pa.array(audit, pa.string())],
                                      ["illegal", "cost", "audit"])


def _edited_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every turn of the repaired conversations: its place among the old turns, and its role if that is new."""
    for batch in batches:
        audits = [audit.encode() for audit in batch.column("audit").to_pylist()]
        edits, ends = np.frombuffer(b"".join(audits), np.uint8), np.cumsum([len(a) for a in audits])
        size = np.array([len(a) - a.count(b"D") for a in audits], np.int64)
        opening = np.cumsum(size) - size
        parts = batch.column("parts").flatten()
        first, n = parts.field("first").to_numpy(), parts.field("n").to_numpy()
        part_begins = np.cumsum(n) - n
        old = new = 0
        for begin in range(0, len(edits), EDITS_AT_ONCE):
            edit = edits[begin:begin + EDITS_AT_ONCE]
            owner = np.searchsorted(ends, np.arange(begin, begin + len(edit)), "right")
            turn, at = old + np.cumsum(edit != ord("I")), new + np.cumsum(edit != ord("D"))
            old, new = int(turn[-1]), int(at[-1])
            left = edit != ord("D")
            edit, owner, turn, at = edit[left], owner[left], turn[left] - 1, at[left] - 1
            at -= opening[owner]
            part = np.searchsorted(part_begins, turn, "right") - 1
            place = pa.array(first[part] + turn - part_begins[part], mask=edit == ord("I"))
            # the assistant comes last, so a turn's distance from the end tells its speaker
            speaker = np.where((size[owner] - at) % 2 == 1, "assistant", "user").astype(object)
            yield pa.RecordBatch.from_arrays([batch.column("conv").take(pa.array(owner)), pa.array(at), place,
                                              pa.array(speaker, pa.string(), mask=edit == ord("K"))], ["conv", "at", "place", "new_role"])


@F.arrow_udf(T.StringType())
def _unpacked(texts: pa.Array) -> pa.Array:
    return pa.array(unpack(texts), pa.binary()).cast(pa.string())


def _letter(role: Column, fault: Column) -> Column:
    initial = F.substring(role, 1, 1)
    known = F.coalesce(*(F.when(initial == i, F.lit(k)) for k, i in enumerate(INITIALS)), F.lit(len(INITIALS)))
    return F.chr(known * 3 + fault + ord("a"))


def repair_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find the faults of every conversation and repair it at the least cost.

    Returns two tables.  The first has one row for each conversation: ``conv``
    (a struct of the column named so), ``gaps`` in its numbering, turns that are
    ``blank``, ``duplicate`` or ``truncated`` (the first that holds), ``illegal``
    successions of roles, and the ``cost`` and ``audit`` of the edits.  The
    second has the repaired turns: ``conv``, ``at`` (from 0), ``role``, ``text``.
    """
    # a struct with a null inside equals another one, as joins need it
    end = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    rows = turns.select(F.struct(turns[f"`{conv}`"].alias(conv)).alias("conv"), turns[f"`{turn}`"].alias("turn"),
                        turns[f"`{role}`"].cast("string").alias("role"), F.coalesce(turns[f"`{text}`"].cast("string"), F.lit("")).alias("text"))
    stored = write_run_table(rows.select(
        "conv", "turn", "role", F.substring("text", 1, 64).alias("opening"), F.unhex(F.md5("text")).alias("digest"), (end == "").alias("blank"),
        (~F.substring(end, -1, 1).isin(".", "!", "?")).alias("cut"), F.monotonically_increasing_id().alias("id"), pack("text").alias("text")), "conversation_turns")

    order = ["conv", "turn", "role", "opening", "digest", "id"]
    n_parts = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), stored.count() // TURNS_PER_PART + 1)
    placed = write_run_table(stored.drop("text").repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
                             .select("conv", "turn", "role", "digest", "blank", "cut", "id", F.monotonically_increasing_id().alias("place")),
                             "conversation_order")
    same = F.struct("conv", "role", "digest").alias("same")
    repeated = placed.groupBy(same).agg(F.min("place").alias("earliest"), F.count("*").alias("n")).filter("n > 1").drop("n")
    judged = (placed.withColumn("same", same).join(repeated, "same", "left")
              .withColumn("again", ~F.col("blank") & F.coalesce(F.col("place") > F.col("earliest"), F.lit(False))))
    judged = judged.withColumn("fault", F.when(judged["blank"] | judged["again"], GONE).when(judged["cut"], CUT).otherwise(SOUND))

    judged = judged.select("conv", "turn", "place", "blank", "again", "fault", _letter(F.col("role"), F.col("fault")).alias("letter"))
    parts = judged.groupBy("conv", F.shiftright("place", 33).alias("part")).agg(  # the upper bits hold the part
        F.min("place").alias("first"), F.count("*").alias("n"), F.sort_array(F.collect_list(F.struct("place", "letter"))).alias("letters"),
        *(F.count_if(c).alias(name) for name, c in (("blank", F.col("blank")), ("duplicate", F.col("again")), ("truncated", F.col("fault") == CUT))))
    whole = parts.withColumn("letters", F.array_join("letters.letter", "")).groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("first", "n", "letters"))).alias("parts"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")))
    repairs = write_run_table(
        whole.withColumn("repair", _repair(F.array_join("parts.letters", "")))
        .select("conv", "blank", "duplicate", "truncated", "repair.*", F.transform("parts", lambda p: F.struct(p["first"], p["n"])).alias("parts")),
        "conversation_repairs")
    gaps = placed.groupBy("conv").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = repairs.join(gaps, "conv").select("conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    schema = T.StructType([repairs.schema["conv"], T.StructField("at", T.LongType()), T.StructField("place", T.LongType()), T.StructField("new_role", T.StringType())])
    edited = repairs.select("conv", "audit", "parts").mapInArrow(_edited_turns, schema)
    repaired = (edited.join(placed.select("place", "id", "role"), "place", "left").join(stored.select("id", "text"), "id", "left")
                .select("conv", "at", F.coalesce("new_role", "role").alias("role"), _unpacked("text").alias("text")))
    return report, repaired
