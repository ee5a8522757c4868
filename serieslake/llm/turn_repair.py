"""Repairing the turn structure of logged conversations at the least cost.

A sound conversation is empty or an optional system turn followed by one or
more pairs of a user and an assistant turn.  Every turn may be kept, given the
other role or deleted, and empty turns may be inserted; a dynamic program over
four states finds the cheapest edits.

Each conversation streams through one task, sorted by turn, in whatever number
of Arrow batches it takes.  The first pass runs from the last turn to the first
and carries four costs; it leaves a byte for each turn that tells the best edit
in every state.  Spark's sort, which spills to disk, turns the rows round for
the second pass, which carries one state and follows those bytes.  So a
conversation of any length needs no more memory than a batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: States: nothing yet, after the system turn, after a user turn, after a pair.
START, SYSTEM, USER, PAIR = range(4)
#: The state after a turn of the role that fits next.
NEXT = (USER, USER, PAIR, USER)
FITTING = ("user", "user", "assistant", "user")
#: Edits by their code, in the order that decides between equal costs.
EDITS = "DIKR"
DELETE_COST, INSERT_COST, ROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: Costs of ending in each state: what is missing is inserted.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
NEVER = 1 << 30

FAULTS = ("", "blank", "duplicate", "truncated")
STEPS = "conv_id bigint, step bigint, edit string, fault string, turn bigint, logged_role string, role string, text string"
REPORT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, repaired_sha256 string"
)


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _kept_state(state: int, initial: str) -> int | None:
    """The state after a kept turn, or None where its role doesn't fit."""
    if initial == "s" and state == START:
        return SYSTEM
    return NEXT[state] if initial == FITTING[state][0] else None


@lru_cache(1 << 14)
def best_edits(initial: str, fault: int, after: tuple[int, ...]) -> tuple[int, tuple[int, ...], int]:
    """The best edit of a turn in every state, given the costs after it.

    ``after`` is counted from its least cost, so that few different ones occur.
    Returns two bits for each state, the costs before the turn counted in the
    same way, and by how much that count moved.
    """
    extra = TRUNCATED_COST if FAULTS[fault] == "truncated" else 0
    must_go = FAULTS[fault] in ("blank", "duplicate")
    options = []
    for state in range(4):
        kept = _kept_state(state, initial)
        keep = NEVER if must_go or kept is None else extra + after[kept]
        options.append([DELETE_COST + after[state], NEVER, keep, NEVER if must_go else extra + ROLE_COST + after[NEXT[state]]])
    for _ in range(2):  # an insertion leads to another state before the same turn
        for state in (USER, PAIR, START, SYSTEM):
            options[state][1] = INSERT_COST + min(options[NEXT[state]])
    before = [min(own) for own in options]
    codes = sum(own.index(cost) << 2 * state for state, (own, cost) in enumerate(zip(options, before)))
    least = min(before)
    return codes, tuple(cost - least for cost in before), least


def _turns(chats: DataFrame) -> DataFrame:
    """The rows of each conversation in one partition, from the last turn to the first."""
    role, text = F.coalesce(chats["role"], F.lit(" ")), F.coalesce(chats["text"], F.lit(" "))
    rows = chats.select(chats["conv_id"].cast("bigint"), chats["turn"].cast("bigint"), role.alias("role"), text.alias("text"))
    rows = rows.where("conv_id is not null").repartition("conv_id")
    same = Window.partitionBy("conv_id", F.xxhash64("role", "text"), "role", "text").orderBy("turn")
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*+\z", 1)
    fault = F.when(last == "", 1).when(F.col("copy") > 1, 2).when(last.isin(".", "!", "?"), 0).otherwise(3)
    return (
        rows.withColumn("copy", F.row_number().over(same))
        .withColumn("fault", fault)
        .sortWithinPartitions("conv_id", F.desc("turn"), F.desc("role"), F.desc("text"), F.desc("copy"))
        .drop("copy")
    )


def _with_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each turn's place from the end and its best edits; runs from the last turn to the first."""
    conversation, place, costs = None, 0, AT_END
    for batch in batches:
        initials = [role[:1] for role in batch.column("role").to_pylist()]
        places, edits = np.empty(batch.num_rows, np.int64), np.empty(batch.num_rows, np.int16)
        for i, (conv_id, initial, fault) in enumerate(zip(batch.column("conv_id").to_pylist(), initials, batch.column("fault").to_pylist())):
            if conv_id != conversation:
                conversation, place, costs = conv_id, 0, AT_END
            edits[i], costs, _ = best_edits(initial, fault, costs)
            places[i] = place = place + 1
        yield pa.record_batch([*batch.columns, pa.array(places), pa.array(edits)], [*batch.schema.names, "place", "edits"])


def _planned(chats: DataFrame) -> DataFrame:
    """Every conversation's turns in order, with their best edits."""
    planned = _turns(chats).mapInArrow(
        _with_edits, "conv_id bigint, turn bigint, role string, text string, fault int, place bigint, edits short"
    )
    return planned.sortWithinPartitions("conv_id", F.desc("place"))


def _follow(state: int, edits: int) -> Iterator[tuple[str, int]]:
    """The edits before and at a turn, each with the state it is made in."""
    while True:
        edit = EDITS[edits >> 2 * state & 3]
        yield edit, state
        if edit != "I":
            return
        state = NEXT[state]


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Steps of ``STEPS`` from planned turns; an insertion has no turn number."""
    conversation, state, step = None, START, 0
    for conv_id, turn, role, text, fault, edits in rows:
        if conv_id != conversation:
            yield from _ending(conversation, state, step)
            conversation, state, step = conv_id, START, 0
        for edit, state in _follow(state, edits):
            step += 1
            if edit == "I":
                yield conv_id, step, edit, "", None, None, FITTING[state], ""
            else:
                yield conv_id, step, edit, FAULTS[fault], turn, role, FITTING[state] if edit == "R" else role, text
        if edit != "D":
            state = _kept_state(state, role[:1]) if edit == "K" else NEXT[state]
    yield from _ending(conversation, state, step)


def _ending(conv_id: int | None, state: int, step: int) -> Iterator[tuple]:
    while state in (SYSTEM, USER):
        step += 1
        yield conv_id, step, "I", "", None, None, FITTING[state], ""
        state = NEXT[state]


def _planned_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "edits")))


def _batches(rows: Iterator[tuple], schema: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``size`` characters, or one row."""
    names, types = _names(schema), [pa.int64() if c.endswith("bigint") else pa.string() for c in schema.split(", ")]

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    held, length = [], 0
    for row in rows:
        held.append(row)
        length += 100 + len(row[-1]) + len(row[-2])
        if length > size:
            yield batch()
            held, length = [], 0
    if held:
        yield batch()


def repair(chats: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, one row for each.

    ``chats`` has ``conv_id, turn, role, text``.  Turns are taken in order of
    their number (nulls first), then role and text; a null role or text counts
    as one space.  A turn's fault is ``blank`` (only white space), ``duplicate``
    (role and text of an earlier turn) or ``truncated`` (doesn't end in a full
    stop, exclamation or question mark), the first that holds.  ``edit`` is K
    (keep, free), R (other role, 3), D (delete, 4, a must for blank and duplicate
    turns) or I (insert an empty turn, 3); truncated turns that stay cost 3.  Of
    equally cheap edits those whose letters come first are taken.  The repaired
    conversation is the rows other than D in order of ``step``; ``logged_role`` is the
    role before the edit.  Rows without a ``conv_id`` belong to no
    conversation; an empty table gives no rows; other columns are not read.
    """
    return _planned(chats).mapInArrow(lambda batches: _batches(_edited(_planned_rows(batches)), STEPS), STEPS)


class _Totals:
    """What ``report`` says about one conversation, from its steps in order."""

    def __init__(self, conv_id: int):
        self.conv_id, self.audit, self.cost = conv_id, [], 0
        self.faults = dict.fromkeys(FAULTS, 0)
        self.numbers, self.first, self.last, self.illegal, self.initial = 0, None, None, 0, None
        self.digest, self.kept = hashlib.sha256(), 0

    def add(self, edit: str, fault: str, turn: int | None, logged_role: str | None, role: str, text: str) -> None:
        self.audit.append(edit)
        self.cost += {"D": DELETE_COST, "I": INSERT_COST, "K": 0, "R": ROLE_COST}[edit]
        if edit != "D":
            self.cost += TRUNCATED_COST * (fault == "truncated")
            self.digest.update(("\n" * (self.kept > 0) + f"{role}:{text}").encode())
            self.kept += 1
        if edit == "I":
            return
        self.faults[fault] += 1
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        if self.initial is not None:
            self.illegal += self.initial + logged_role[:1] not in ("su", "ua", "au")
        self.initial = logged_role[:1]

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        found = [self.faults[fault] for fault in FAULTS[1:]]
        return self.conv_id, gaps, *found, self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _reported(steps: Iterator[tuple]) -> Iterator[tuple]:
    totals = None
    for conv_id, _, *step in steps:
        if totals is None or conv_id != totals.conv_id:
            if totals:
                yield totals.row()
            totals = _Totals(conv_id)
        totals.add(*step)
    if totals:
        yield totals.row()


def report(chats: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the cheapest edits as ``repair`` makes them.

    ``gaps`` counts turn numbers missing between the first and the last;
    ``illegal`` counts neighbouring turns that may not follow each other;
    ``audit`` is the edits' letters in order; ``repaired_sha256`` is the digest of
    the repaired turns as ``role:text`` lines.
    """
    return _planned(chats).mapInArrow(lambda batches: _batches(_reported(_edited(_planned_rows(batches))), REPORT), REPORT)
