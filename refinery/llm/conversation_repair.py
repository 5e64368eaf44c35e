"""Repair of conversations whose turns are missing, repeated, cut off or out of turn.

A sound conversation is an optional system turn followed by pairs of a user's and an assistant's turn, or it
is empty.  The cheapest edits that lead there are found by dynamic programming over the turns: the cost from
each turn to the end depends only on which role the turn before it had.

These cost vectors are kept at every square root of the number of turns only, and computed again one block at a
time while walking forward to emit the edits.  With one letter for each turn, a conversation of any length takes
little more memory than a byte a turn; the texts stream past its edits in a second pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf, isqrt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.storage import stored

#: Costs of the edits; a turn that is cut off costs more if it stays.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: What may follow nothing, a system turn, a user's and an assistant's: the role's initial, and the state after it.
_FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The only role that an edit can bring in each state.
_WANTED = ("u", "u", "a", "u")
_ROLES = {"u": "user", "a": "assistant"}
_END = (0, inf, inf, 0)

_WHITE = " \t\n\v\f\r"
_EDITED = "conv_id long, edit string, role string, text string"


def _edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of each edit of a turn, in order of the letters.  A turn is its role's
    initial, in upper case if it is cut off, ``o`` for another role, or ``x`` if it has to go."""
    yield "D", DELETE, state
    if turn != "x":
        extra = CUT_OFF if turn.isupper() else 0
        if turn.lower() in _FOLLOWS[state]:
            yield "K", extra, _FOLLOWS[state][turn.lower()]
        yield "R", REROLE + extra, _FOLLOWS[state][_WANTED[state]]


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    for _ in range(2):
        costs = [min(cost, INSERT + costs[_FOLLOWS[state][_WANTED[state]]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(1 << 16)
def _before(turn: str, after: tuple[float, ...]) -> tuple[float, ...]:
    """Costs to the end from before a turn in each state, given those from after it."""
    return _with_inserts([min(cost + after[then] for _, cost, then in _edits(turn, state)) for state in range(4)])


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost and, of all cheapest edits, the first in ASCII order: D(elete), I(nsert), K(eep), R(erole)."""
    block = isqrt(len(turns)) + 1
    costs = _with_inserts(list(_END))
    checkpoints = {len(turns): costs}
    for at in range(len(turns) - 1, -1, -1):
        costs = _before(turns[at], costs)
        if at % block == 0:
            checkpoints[at] = costs
    total, state, edits = costs[0], 0, []
    for start in range(0, len(turns) + 1, block):
        end = min(start + block, len(turns))
        vectors = [checkpoints[end]]
        for at in range(end - 1, start - 1, -1):
            vectors.append(_before(turns[at], vectors[-1]))
        for at in range(start, end):
            state = _walk(turns[at], vectors.pop(), vectors[-1], state, edits)
    while checkpoints[len(turns)][state]:
        edits.append("I")
        state = _FOLLOWS[state][_WANTED[state]]
    return int(total), "".join(edits)


def _walk(turn: str, here: tuple[float, ...], after: tuple[float, ...], state: int, edits: list[str]) -> int:
    """Add the first cheapest edits up to and with that of a turn; return the state after it."""
    while True:
        possible = [(letter, then) for letter, cost, then in _edits(turn, state) if cost + after[then] == here[state]]
        inserted = _FOLLOWS[state][_WANTED[state]]
        if INSERT + here[inserted] == here[state] and (not possible or possible[0][0] > "I"):
            edits.append("I")
            state = inserted
        else:
            edits.append(possible[0][0])
            return possible[0][1]


def _judged(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns in order, each with its first fault and its letter.  All windows share one shuffle."""
    filled = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    rows = turns.select(F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), filled(role_col).alias("role"), filled(text_col).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    said_before = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("position")
    rows = rows.repartition("conv_id").select(
        "*",
        F.row_number().over(in_order).cast("long").alias("position"),
        F.lag("turn").over(in_order).alias("turn_before"),
        F.lag(F.substring("role", 1, 1)).over(in_order).alias("initial_before"),
    )
    said, initial = F.rtrim(F.col("text"), F.lit(_WHITE)), F.substring("role", 1, 1)
    fault = (
        F.when(said == "", "blank")
        .when(F.row_number().over(said_before) > 1, "duplicate")
        .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated")
    )
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return rows.select(
        "conv_id",
        "position",
        "role",
        "text",
        "turn",
        fault.alias("fault"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))).alias("new_turn"),
        (~F.concat("initial_before", initial).isin("su", "ua", "au")).alias("illegal"),
    ).withColumn("letter", F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter))


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of each conversation, from the letters of its turns in order."""
    plan = lru_cache(1 << 14)(lambda letters: cheapest_edits(letters))
    now, letters = None, []

    def rows(done: list[tuple]) -> pa.RecordBatch:
        ids, costs, edits = zip(*done, strict=True) if done else ((), (), ())
        return pa.record_batch([pa.array(ids, pa.int64()), pa.array(costs, pa.int64()), pa.array(edits, pa.string())], names=["conv_id", "cost", "audit"])

    for batch in batches:
        done = []
        for conv_id, position, letter in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if position == 1 and letters:
                done.append((now, *plan("".join(letters))))
                letters = []
            now = conv_id
            letters.append(letter)
        yield rows(done)
    if letters:
        yield rows([(now, *plan("".join(letters)))])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every edit with the turn that it leads to.  Position 0 of a conversation holds its edits."""
    now, edits, at, state = None, "", 0, 0

    def edited(role: str | None, text: str | None) -> Iterator[tuple]:
        """Insertions, then the edit of the given turn if there is one."""
        nonlocal at, state
        while at < len(edits):
            edit, at = edits[at], at + 1
            if edit == "D":
                yield now, edit, role, text
                return
            wanted = _ROLES[_WANTED[state]]
            state = _FOLLOWS[state][role[0] if edit == "K" else _WANTED[state]]
            if edit != "I":
                yield now, edit, role if edit == "K" else wanted, text
                return
            yield now, edit, wanted, ""

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * 4
        return pa.record_batch([pa.array(c, pa.string() if i else pa.int64()) for i, c in enumerate(columns)], names=["conv_id", "edit", "role", "text"])

    for batch in batches:
        rows = []
        for conv_id, position, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if position == 0:
                rows += edited(None, None)
                now, edits, at, state = conv_id, text, 0, 0
            else:
                rows += edited(role, text)
        yield table(rows)
    yield table(list(edited(None, None)))


def _edited(judged: DataFrame, plans: DataFrame) -> DataFrame:
    """All edits, with the rows of a conversation together and in order."""
    first = plans.select("conv_id", F.lit(0).cast("long").alias("position"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = first.unionByName(judged.select("conv_id", "position", "role", "text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(_apply, _EDITED)


def _planned(turns: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    judged = stored(_judged(turns, *columns), "turns")
    ordered = judged.select("conv_id", "position", "letter").repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return judged, stored(ordered.mapInArrow(_plans, "conv_id long, cost long, audit string"), "plans")


def repaired_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns of every conversation after the cheapest repair: the id, ``turn`` from 0, ``role`` and ``text``.

    Turns are taken by number, missing numbers first and equal ones by role and text.  Null roles and texts count
    as empty.  Blank turns and those said before by the same role always go; turns that do not end in ``.``, ``!``
    or ``?`` are cut off and go unless that costs more.  Rows without an id are one conversation.  A
    conversation that loses all turns has no rows, and an empty table gives an empty one."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, turn = None, 0
        for batch in batches:
            kept = batch.filter(pc.not_equal(batch.column("edit"), "D"))
            numbers = []
            for conv_id in kept.column("conv_id").to_pylist():
                turn = turn + 1 if now == (conv_id,) else 0
                now = (conv_id,)
                numbers.append(turn)
            yield pa.record_batch([kept.column("conv_id"), pa.array(numbers, pa.int64()), kept.column("role"), kept.column("text")], names=["conv_id", "turn", "role", "text"])

    return _edited(*_planned(turns, id_col, turn_col, role_col, text_col)).mapInArrow(numbered, "conv_id long, turn long, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each conversation's repaired turns, which come together and in order."""
    now, digest = None, None
    for batch in batches:
        done = []
        for conv_id, edit, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now != (conv_id,):
                if now:
                    done.append((*now, digest.hexdigest()))
                now, digest, first = (conv_id,), hashlib.sha256(), True
            if edit != "D":
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
        yield _hashes(done)
    if now:
        yield _hashes([(*now, digest.hexdigest())])


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], names=["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, **columns: str) -> DataFrame:
    """One row per conversation with its faults and its cheapest repair.

    ``gaps`` counts numbers missing between the first and the last turn; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault, ``illegal`` neighbours whose roles do not follow each
    other.  ``cost`` and ``audit`` give the repair, and ``repaired_sha256`` is the hash of its turns as
    ``role:text`` lines.  With ``conversations``, a table of ids, those without any turn are listed too."""
    named = {"id_col": "conv_id", "turn_col": "turn", "role_col": "role", "text_col": "text"} | columns
    judged, plans = _planned(turns, *named.values())
    counted = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
    )
    facts = counted.withColumns({"cost": F.lit(0).cast("long"), "audit": F.lit(None).cast("string"), "repaired_sha256": F.lit(None).cast("string")})
    parts = [facts, plans, _edited(judged, plans).mapInArrow(_digests, "conv_id long, repaired_sha256 string")]
    if conversations is not None:
        parts.append(conversations.select(F.col(named["id_col"]).cast("long").alias("conv_id")).distinct())
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    nothing = hashlib.sha256().hexdigest()
    return together.groupBy("conv_id").agg(
        *sums, F.coalesce(F.max("audit"), F.lit("")).alias("audit"), F.coalesce(F.max("repaired_sha256"), F.lit(nothing)).alias("repaired_sha256")
    )
