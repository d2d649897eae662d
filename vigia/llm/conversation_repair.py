"""Repair of conversations whose turns are missing, repeated, emptied, cut off or given to the wrong speaker.

A repaired conversation is an optional system turn, then user and assistant in turn.
Each turn is kept, given another role or deleted, and empty turns may be inserted; the
cheapest edits win, and of equally cheap ones those whose letters sort first.

The search keeps one survivor for each state: nothing said yet, or the role that spoke
last.  Survivors are tips of a tree of back pointers.  A branch goes when no survivor
refers to it, and edits are handed on as soon as all survivors descend from them.
So memory holds the stretch that is still undecided, not the conversation, and a
conversation of any length passes through in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigia.llm.arrow_columns import text_chunks

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST = 3, 4, 3
#: What it costs to leave a turn that was cut off in the conversation.
TRUNCATED_COST = 3

ROLES = {"u": "user", "a": "assistant"}
#: Initials that may follow each state; a state is the initial of the last role, or empty at the start.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Inserted initials that lead from a state to others.
INSERTS = {"": ("", "u", "ua"), "s": ("", "u", "ua"), "u": ("", "a"), "a": ("", "u")}
#: Inserted initials that complete a conversation.
ENDINGS = {"": "", "s": "ua", "u": "a", "a": ""}
#: What a survivor in the first state may have to pay beyond one in the second, whatever follows.
DETOURS = {"": {"s": 0, "u": 3, "a": 0}, "s": {"": 6, "u": 3, "a": 6}, "u": {"": 7, "s": 3, "a": 3},
           "a": {"": 4, "s": 0, "u": 3}}

#: White space of a text, as the inside of a regular expression's brackets.
SPACES = r"\x20\x09-\x0D"


class Turn(NamedTuple):
    """One edit and the turn it leaves behind; a deleted turn keeps its old role and text."""

    edit: str
    role: str
    text: str


class _Node:
    """A step of the search: its edits, the step before and the steps that refer to it."""

    __slots__ = ("turns", "before", "after")

    def __init__(self, turns: list[Turn], before: _Node | None):
        self.turns, self.before, self.after = turns, before, []
        if before is not None:
            before.after.append(self)


class _Survivor(NamedTuple):
    cost: int
    node: _Node


class Repair:
    """The cheapest repair of one conversation, turn by turn."""

    def __init__(self):
        self.root = _Node([], None)
        #: Survivors by state, sorted by the letters of all their edits so far.
        self.survivors = {"": _Survivor(0, self.root)}

    def add(self, role: str, text: str, fault: str | None) -> list[Turn]:
        """Take in the next turn; returns the edits that are settled now.

        Every unresolved edit takes part in a tie: the survivors are sorted by theirs, none
        begins another, so letters of this turn decide only within one survivor.
        """
        found = {}
        for order, (state, (cost, node)) in enumerate(self.survivors.items()):
            for inserted in INSERTS[state]:
                reached = inserted[-1:] or state
                paid = cost + INSERT_COST * len(inserted)
                for edit, initial, extra in self._edits(reached, role[:1], fault):
                    offer = (paid + extra, order, INSERT * len(inserted) + edit, inserted, initial, node)
                    if initial not in found or offer[:3] < found[initial][:3]:
                        found[initial] = offer
        best = {state: offer[0] for state, offer in found.items()}
        kept = [(offer[1:3], state, offer) for state, offer in found.items()
                if all(offer[0] <= cost + DETOURS[other][state] for other, cost in best.items() if other != state)]
        previous = [survivor.node for survivor in self.survivors.values()]
        self.survivors = {}
        for _, state, (cost, _, letters, inserted, _, node) in sorted(kept, key=lambda k: k[0]):
            turns = [Turn(INSERT, ROLES[i], "") for i in inserted]
            turns.append(Turn(letters[-1], ROLES[state] if letters[-1] == REROLE else role, text))
            self.survivors[state] = _Survivor(cost, _Node(turns, node))
        for node in previous:
            self._release(node)
        return self._settled()

    @staticmethod
    def _edits(state: str, initial: str, fault: str | None) -> Iterator[tuple[str, str, int]]:
        """Edits of a turn that may follow a state: letter, next state and cost."""
        yield DELETE, state, DELETE_COST
        if fault in ("blank", "duplicate"):
            return
        extra = TRUNCATED_COST if fault == "truncated" else 0
        if initial and initial in FOLLOWERS[state]:
            yield KEEP, initial, extra
        yield REROLE, FOLLOWERS[state][-1], REROLE_COST + extra

    def _release(self, node: _Node) -> None:
        """Drop a step that nothing refers to, and those before it that only led there."""
        while not node.after and node is not self.root:
            node.before.after.remove(node)
            node = node.before

    def _settled(self) -> list[Turn]:
        """Edits that all survivors share."""
        turns = []
        while len(self.root.after) == 1:
            self.root = self.root.after[0]
            self.root.before = None
            turns += self.root.turns
        return turns

    def finish(self) -> tuple[int, list[Turn]]:
        """The whole cost, and the edits not handed on yet."""
        cost, _, state, node = min((s.cost + INSERT_COST * len(ENDINGS[state]), order, state, s.node)
                                   for order, (state, s) in enumerate(self.survivors.items()))
        turns = [Turn(INSERT, ROLES[i], "") for i in reversed(ENDINGS[state])]
        while node is not self.root:
            turns += reversed(node.turns)
            node = node.before
        return cost, turns[::-1]


def _repairs(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Settled edits of sorted rows, as (conversation, row or none, turns, cost or none); a cost ends a conversation."""
    current, repair = None, None
    for row in rows:
        if repair is None or row[0] != current:
            if repair is not None:
                cost, turns = repair.finish()
                yield current, None, turns, cost
            current, repair = row[0], Repair()
        yield current, row, repair.add(*row[2:]), None
    if repair is not None:
        cost, turns = repair.finish()
        yield current, None, turns, cost


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for part in text_chunks(batch, "text"):
            yield from zip(*[column.to_pylist() for column in part.columns])


def _ordered_faults(turns: DataFrame, conversation: str) -> DataFrame:
    """Turns with their first fault, each conversation whole and in order within one partition."""
    rows = turns.select(F.col(conversation).cast("string").alias("conversation"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]).repartition("conversation")
    order = [F.asc_nulls_first("turn"), "role", "text", "copy"]
    copies = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(~F.col("text").rlike(f"[^{SPACES}]"), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{SPACES}]*\z"), "truncated"))
    return (rows.withColumn("copy", F.row_number().over(copies)).sortWithinPartitions("conversation", *order)
            .select("conversation", "turn", "role", "text", fault.alias("fault")))


def repaired_turns(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The turns of each repaired conversation, with their ``position`` from 0 and the ``edit`` that each needed.

    ``turns`` has the columns ``turn``, ``role`` and ``text`` beside the conversation's id.
    Turns follow their number, null first, then role and text; null roles and texts count
    as a space.  A turn with the role and text of an earlier one is a duplicate.  Rows
    without a conversation form one of their own.  Conversations of which nothing stays
    have no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position, out, size = 0, [], 0
        for name, _, settled, cost in _repairs(_rows(batches)):
            for edit, role, text in settled:
                if edit != DELETE:
                    out.append((name, position, role, text, edit))
                    position, size = position + 1, size + len(text)
            if cost is not None:
                position = 0
            if len(out) >= 10_000 or size > 1 << 22:
                yield _batch(out, repaired)
                out, size = [], 0
        yield _batch(out, repaired)

    repaired = pa.schema([("conversation", pa.string()), ("position", pa.int64()), ("role", pa.string()),
                          ("text", pa.string()), ("edit", pa.string())])
    found = _ordered_faults(turns, conversation).mapInArrow(
        run, "conversation string, position long, role string, text string, edit string")
    kind = turns.schema[conversation].dataType
    return found.select(F.col("conversation").cast(kind).alias(conversation), "position", "role", "text", "edit")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


class _Summary:
    """What one conversation lacked and what its repair is."""

    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.initial = None
        self.different = self.illegal = 0
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.separator = ""

    def see(self, turn: int | None, role: str, fault: str | None) -> None:
        if fault:
            self.faults[fault] += 1
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.different += turn != self.last
            self.last = turn
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = role[:1]

    def settle(self, turns: list[Turn]) -> None:
        for edit, role, text in turns:
            self.audit.append(edit)
            if edit != DELETE:
                self.digest.update(f"{self.separator}{role}:{text}".encode())
                self.separator = "\n"

    def row(self, name: str | None, cost: int) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.different
        return name, gaps, *self.faults.values(), self.illegal, cost, "".join(self.audit), self.digest.hexdigest()


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_summaries(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, the ``cost`` and letters (``audit``) of its edits, and a digest.

    ``gaps`` counts the numbers missing between the first and the last turn, ``illegal``
    the neighbours whose roles can't follow each other.  ``repaired_sha256`` is that of the
    repaired lines ``role:text``.  Input and order are those of ``repaired_turns``.
    """
    schema = pa.schema([("conversation", pa.string()), *[(c, pa.int64()) for c in _COUNTS],
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, summary = [], _Summary()
        for name, row, settled, cost in _repairs(_rows(batches)):
            if row is not None:
                summary.see(row[1], row[2], row[4])
            summary.settle(settled)
            if cost is not None:
                out.append(summary.row(name, cost))
                summary = _Summary()
            if len(out) >= 10_000:
                yield _batch(out, schema)
                out = []
        yield _batch(out, schema)

    found = _ordered_faults(turns, conversation).mapInArrow(
        run, f"conversation string, {' long, '.join(_COUNTS)} long, audit string, repaired_sha256 string")
    kind = turns.schema[conversation].dataType
    return found.select(F.col("conversation").cast(kind).alias(conversation), *_COUNTS, "audit", "repaired_sha256")
