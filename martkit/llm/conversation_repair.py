"""Repair of chat conversations whose turns were lost, emptied, repeated, cut off or mislabelled.

A conversation is well formed if it is empty or an optional system turn followed by pairs of a
user and an assistant turn. A generalised LR parser reads the turns in order and pursues every
way to repair them at once: keep a turn, change its role, delete it, or insert an empty one.
The stack of such a parser is a graph; below equal tops this grammar always continues alike, so
all ways that lead to one top are merged into the cheapest. Edits on which all remaining ways
agree are final and leave memory at once. Conversations are therefore streamed, not gathered.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stack tops, each with the role initials that may follow and the tops these lead to. A top names
#: the turns it stands for; an assistant's turn completes a pair, which is reduced at once.
FOLLOWS = {
    "nothing": {"s": "system", "u": "user"},
    "system": {"u": "user"},
    "user": {"a": "pairs"},
    "pairs": {"u": "user"},
}
COMPLETE = ("nothing", "pairs")
#: Roles that a repair may give to a turn.
ROLES = {"u": "user", "a": "assistant"}
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: From any top, at most this much extra cost allows whatever another top allows.
DETOUR = 5
END_OF_SENTENCE = (b".", b"!", b"?")

REPORT_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)
TURN_SCHEMA = "conv_id long, position long, role string, text string, edit string"


class Turn(NamedTuple):
    role: str
    text: str
    edit: str


def expected(top: str) -> str:
    """The role initial, among those a repair may give, that can follow a stack top."""
    return next(initial for initial in FOLLOWS[top] if initial in ROLES)


class Parser:
    """Reads the turns of one conversation and hands out repaired turns as soon as they are certain.

    ``tops`` holds, for each stack top, the least cost of reaching it and the edits since the last
    certain one, as initials; of equal costs, the least text of initials counts.
    """

    def __init__(self) -> None:
        self.tops: dict[str, tuple[int, str]] = {"nothing": (0, "")}
        self.settled = "nothing"
        self.waiting: deque[tuple[str, str]] = deque()
        self.insert_turns()

    def offer(self, top: str, cost: int, audit: str) -> None:
        self.tops[top] = min(self.tops.get(top, (cost, audit)), (cost, audit))

    def insert_turns(self) -> None:
        """Add the tops that inserted turns lead to; three in a row reach all of them."""
        for _ in range(3):
            for top, (cost, audit) in list(self.tops.items()):
                self.offer(FOLLOWS[top][expected(top)], cost + INSERT, audit + "I")

    def read(self, role: str, text: str, fault: str | None) -> Iterator[Turn]:
        self.waiting.append((role, text))
        before, self.tops = self.tops, {}
        for top, (cost, audit) in before.items():
            self.offer(top, cost + DELETE, audit + "D")
            if fault in (None, "truncated"):
                cost += TRUNCATED if fault else 0
                if role[:1] in FOLLOWS[top]:
                    self.offer(FOLLOWS[top][role[:1]], cost, audit + "K")
                self.offer(FOLLOWS[top][expected(top)], cost + REROLE, audit + "R")
        self.insert_turns()
        limit = min(cost for cost, _ in self.tops.values()) + DETOUR
        self.tops = {top: way for top, way in self.tops.items() if way[0] <= limit}
        yield from self.settle(commonprefix([audit for _, audit in self.tops.values()]))

    def settle(self, edits: str) -> Iterator[Turn]:
        """Apply edits that are certain."""
        for edit in edits:
            role, text = ("", "") if edit == "I" else self.waiting.popleft()
            if edit == "D":
                yield Turn(role, text, edit)
                continue
            initial = role[:1] if edit == "K" else expected(self.settled)
            self.settled = FOLLOWS[self.settled][initial]
            yield Turn(role if edit == "K" else ROLES[initial], text, edit)
        self.tops = {top: (cost, audit[len(edits) :]) for top, (cost, audit) in self.tops.items()}

    def finish(self) -> tuple[int, list[Turn]]:
        """The cost of the whole repair, and its last turns."""
        cost, audit = min(self.tops[top] for top in COMPLETE if top in self.tops)
        return cost, [*self.settle(audit)]


class Conversation:
    """Finds the faults of one conversation's turns, which come in order, and repairs them."""

    def __init__(self) -> None:
        self.parser = Parser()
        self.seen: set[bytes] = set()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.last_role = 0, None
        self.first_turn = self.last_turn = None
        self.turn_numbers = 0

    def read(self, turn: int | None, role: str, text: str) -> Iterator[Turn]:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turn_numbers += 1
        if self.last_role is not None and self.last_role[:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.last_role = role
        visible = text.encode("utf-8", "replace").rstrip()  # on bytes: ASCII white space only
        same = xxhash.xxh3_128_digest(f"{len(role)} {role}{text}".encode("utf-8", "replace"))
        fault = None
        if not visible:
            fault = "blank"
        elif same in self.seen:
            fault = "duplicate"
        elif not visible.endswith(END_OF_SENTENCE):
            fault = "truncated"
        self.seen.add(same)
        if fault:
            self.faults[fault] += 1
        yield from self.parser.read(role, text, fault)

    def repair(self, rows: Iterator[tuple]) -> Iterator[Turn]:
        """All turns with their edits, deleted ones among them; the total ``cost`` is known at the end."""
        for _, turn, role, text in rows:
            yield from self.read(turn, role, text)
        self.cost, rest = self.parser.finish()
        yield from rest

    def gaps(self) -> int:
        """Turn numbers missing between the first and the last one."""
        return 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turn_numbers


def in_order(turns: DataFrame) -> DataFrame:
    """All turns of a conversation in one partition, by turn (nulls first), role and text."""
    rows = turns.selectExpr(
        "cast(conv_id as long) conv_id",
        "cast(turn as long) turn",
        "coalesce(cast(role as string), '') role",
        "coalesce(cast(text as string), '') text",
    )
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of each conversation, one conversation after the other."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    return groupby(rows, key=lambda row: row[0])


def batch_of(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string()}
    names, kinds = zip(*(column.split(" ") for column in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, types[kind]) for c, kind in zip(columns, kinds, strict=True)], names)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after the cheapest repair.

    Takes the columns conv_id, turn, role and text; others are ignored. Returns conv_id,
    position (1, 2, ... among the turns left), role, text and edit: K for a kept turn, R for a
    changed role, I for an inserted empty turn. A turn is deleted if it is blank or repeats the
    role and text of an earlier one, and wherever that costs least. Null roles and texts count
    as empty. Turns without a conv_id form one conversation. Repeated turn numbers follow each
    other by role and text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: list[tuple] = []
        for conv_id, rows in stream(batches):
            left = (turn for turn in Conversation().repair(rows) if turn.edit != "D")
            for position, turn in enumerate(left, 1):
                ready.append((conv_id, position, *turn))
                if len(ready) == 2000:
                    yield batch_of(ready, TURN_SCHEMA)
                    ready = []
        yield batch_of(ready, TURN_SCHEMA)

    return in_order(turns).mapInArrow(run, TURN_SCHEMA)


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and what its cheapest repair does.

    Takes the same columns as ``repaired_turns``. Returns one row for each conv_id: gaps (turn
    numbers missing between the first and the last), the turns whose first fault is to be blank,
    a duplicate or truncated (no full stop, exclamation or question mark at the end), illegal
    (neighbours whose roles may not follow each other), the cost and the edits' initials (K keep,
    R rerole, D delete, I insert) in order, and a digest of the repaired ``role:text`` lines.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in stream(batches):
            conversation, digest, audit, separator = Conversation(), hashlib.sha256(), [], ""
            for role, text, edit in conversation.repair(rows):
                audit.append(edit)
                if edit != "D":
                    digest.update(f"{separator}{role}:{text}".encode("utf-8", "replace"))
                    separator = "\n"
            faults = conversation.faults.values()
            counts = (conversation.gaps(), *faults, conversation.illegal, conversation.cost)
            yield batch_of([(conv_id, *counts, "".join(audit), digest.hexdigest())], REPORT_SCHEMA)

    return in_order(turns).mapInArrow(run, REPORT_SCHEMA)
