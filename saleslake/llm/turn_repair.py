"""Repair the structure of damaged conversations at the least cost.

A sound conversation opens with an optional system turn and then alternates user and assistant
turns, ending with the assistant.  Turns can be kept, given the other role, deleted, or inserted
empty.  The cheapest edits are found turn by turn (Viterbi): for each place in that pattern, one
cheapest way to it survives.  The survivors are the leaves of a tree of edits.  As soon as they all
share an ancestor, the edits up to it are settled and leave memory.

Conversations are read as a sorted stream and never held whole.  What stays open is the stretch on
which survivors still differ, mostly a few turns; a long run of turns with one and the same role
stays open to its end, since its first edit depends on its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

# Places in the pattern: at the start, after the system turn, after a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
# The role that an inserted or changed turn takes at each place, and where it leads.
MADE = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
# Turns to insert before a conversation may end.
TO_END = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
# A way to the first place costs more than one to the second plus this: it can never win, since
# the second can be continued by the same edits for at most that much.
BEATEN_BY = ((START, ASSISTANT, COSTS[DELETE]), (SYSTEM, ASSISTANT, 0), (USER, ASSISTANT, COSTS[INSERT]),
             (ASSISTANT, USER, COSTS[INSERT]))

EDITS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                   ("fault", pa.string()), ("edit", pa.string()), ("new_role", pa.string()), ("cost", pa.int64())])
EDIT_COLUMNS = ("conv_id long, turn long, role string, text string, fault string, edit string, new_role string, "
                "cost long")
REPORT = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
    ("repaired_sha256", pa.string())])
REPORT_COLUMNS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                  "audit string, repaired_sha256 string")


@dataclass(slots=True)
class Turn:
    turn: int | None
    role: str
    text: str
    fault: str | None


@dataclass(slots=True, eq=False)
class Node:
    """The edits of one turn (insertions before it included) after those of ``parent``."""

    parent: Node | None
    edits: str
    turn: Turn | None
    after: list[Node] = field(default_factory=list)


@dataclass(slots=True)
class Survivor:
    """The cheapest way to a place.  ``order`` ranks the survivors by all their edits as text."""

    cost: int
    order: int
    node: Node


@cache
def moves(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """Cheapest edits for a turn from each place to each: (from, to, cost, edits)."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for place in AFTER:
        at, edits, cost = place, "", 0
        for _ in range(3):
            options = [(DELETE, at, 0)]
            if fault in (None, "truncated"):
                options.append((REROLE, MADE[at][1], extra))
                if initial in AFTER[at]:
                    options.append((KEEP, AFTER[at][initial], extra))
            for edit, to, more in options:
                way = (cost + COSTS[edit] + more, edits + edit)
                best[place, to] = min(best.get((place, to), way), way)
            at, edits, cost = MADE[at][1], edits + INSERT, cost + COSTS[INSERT]
    return [(place, to, cost, edits) for (place, to), (cost, edits) in best.items()]


def repair(turns: Iterable[Turn]) -> Iterator[tuple[Turn | None, str, str | None]]:
    """The cheapest edits of a conversation: its turn (None if inserted), the edit, the new role.

    Of equally cheap edits the first in text order wins.  Two ways that meet at a place are compared
    by the order of the survivors they came from, then by their last edits, which equals comparing
    them whole: survivors of one turn are never the beginning of each other.
    """
    settled = Node(None, "", None)
    alive = {START: Survivor(0, 0, settled)}
    at = START

    def resolved(node: Node) -> Iterator[tuple[Turn | None, str, str | None]]:
        nonlocal at
        for edit in node.edits:
            turn = None if edit == INSERT else node.turn
            if edit == DELETE:
                yield turn, edit, None
            elif edit == KEEP:
                at = AFTER[at][turn.role[0]]
                yield turn, edit, turn.role
            else:
                role, at = MADE[at]
                yield turn, edit, role

    for turn in turns:
        ways: dict[int, tuple[int, int, str, int]] = {}
        for place, to, cost, edits in moves(turn.role[:1], turn.fault):
            if place in alive:
                way = (alive[place].cost + cost, alive[place].order, edits, place)
                ways[to] = min(ways.get(to, way), way)
        for worse, better, more in BEATEN_BY:
            if worse in ways and better in ways and ways[better][0] + more < ways[worse][0]:
                del ways[worse]
        before, alive = alive, {}
        for order, to in enumerate(sorted(ways, key=lambda to: ways[to][1:3])):
            cost, _, edits, place = ways[to]
            parent = before[place].node
            parent.after.append(Node(parent, edits, turn))
            alive[to] = Survivor(cost, order, parent.after[-1])
        for old in before.values():
            node = old.node
            while not node.after and node is not settled:
                node.parent.after.remove(node)
                node = node.parent
        while len(settled.after) == 1:
            settled = settled.after[0]
            settled.parent = None
            yield from resolved(settled)

    end = min(alive, key=lambda place: (alive[place].cost + COSTS[INSERT] * TO_END[place], alive[place].order))
    rest = [Node(None, INSERT * TO_END[end], None)]
    node = alive[end].node
    while node is not settled:
        rest.append(node)
        node = node.parent
    for node in reversed(rest):
        yield from resolved(node)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _batched(rows: Iterable[dict], schema: pa.Schema, count: int = 4096, chars: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("text") or "")
        if len(held) == count or size > chars:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _turn(row: dict) -> Turn:
    text = row["text"].rstrip(SPACE)
    fault = ("blank" if not text else "duplicate" if row["again"] else
             None if text.endswith(SENTENCE_ENDS) else "truncated")
    return Turn(row["turn"], row["role"], row["text"], fault)


def _repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def edits() -> Iterator[dict]:
        for conv_id, rows in groupby(_rows(batches), lambda row: row["conv_id"]):
            for turn, edit, role in repair(map(_turn, rows)):
                made = turn is None
                truncated = not made and turn.fault == "truncated" and edit != DELETE
                yield {"conv_id": conv_id, "turn": None if made else turn.turn, "role": None if made else turn.role,
                       "text": "" if made else turn.text, "fault": None if made else turn.fault, "edit": edit,
                       "new_role": role, "cost": COSTS[edit] + TRUNCATED_COST * truncated}
    return _batched(edits(), EDITS)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every edit that makes the conversations in ``turns`` sound, in order within a conversation.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read.  Returns them
    with ``fault`` (``blank``, ``duplicate`` of an earlier turn's role and text, ``truncated``: not
    ended by a full stop, exclamation or question mark, or null), ``edit`` (K keep, R new role,
    D delete, I insert), ``new_role`` (null if deleted) and ``cost``.  The repaired conversations
    are the rows with a ``new_role``.

    A role counts by its first letter.  Null roles and texts count as one space, so such a turn has
    no known role or is blank.  Null turn numbers come first; equal ones go by role and text; null
    conversation ids are one conversation.  An empty table gives no row.

    One shuffle brings conversations together; a conversation is read by one task, as a stream.
    """
    blank = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", blank).alias("role"),
                        F.coalesce("text", blank).alias("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return (rows.withColumn("again", F.row_number().over(same) > 1)
            .sortWithinPartitions("conv_id", "turn", "role", "text", "again")
            .mapInArrow(_repair_all, EDIT_COLUMNS))


def _report_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def reports() -> Iterator[dict]:
        for conv_id, edits in groupby(_rows(batches), lambda row: row["conv_id"]):
            faults = dict.fromkeys(("blank", "duplicate", "truncated", None), 0)
            audit, digest, joint = [], hashlib.sha256(), ""
            cost = illegal = distinct = 0
            first = last = before = None
            for e in edits:
                audit.append(e["edit"])
                cost += e["cost"]
                if e["new_role"] is not None:
                    digest.update(f"{joint}{e['new_role']}:{e['text']}".encode())
                    joint = "\n"
                if e["edit"] == INSERT:
                    continue
                faults[e["fault"]] += 1
                illegal += before is not None and before + e["role"][:1] not in ("su", "ua", "au")
                before = e["role"][:1]
                if e["turn"] is not None:
                    distinct += e["turn"] != last
                    first, last = e["turn"] if first is None else first, e["turn"]
            faults.pop(None)
            yield {"conv_id": conv_id, "gaps": last - first + 1 - distinct if distinct else 0, **faults,
                   "illegal": illegal, "cost": cost, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}
    return _batched(reports(), REPORT)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired.

    One row per distinct ``conv_id`` of ``conversations``: missing turn numbers, faulty turns by
    kind, neighbours whose roles cannot follow each other, cost and letters of the edits, and the
    digest of the repaired turns as ``role:text`` lines.  One without turns has zeros, no edits and
    the digest of an empty text.
    """
    found = repaired_turns(turns).mapInArrow(_report_all, REPORT_COLUMNS).withColumnRenamed("conv_id", "id")
    ids = conversations.select("conv_id").distinct()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        "conv_id", *[F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in found.columns if c != "id"])
