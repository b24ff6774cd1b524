"""Repair of conversations whose turns do not follow the pattern of a chat.

A conversation is an optional system turn and then pairs of a user and an
assistant turn. Its turns are read from first to last by a parser for that
grammar with several stacks at once, one for each way to edit what was read so
far: keep a turn, delete it, change its role, or insert an empty one before it.
A pair is reduced as soon as it is complete, so a stack is at most an optional
system turn, the pairs, and an open user turn; stacks with the same top go on
alike and are merged into the cheapest, or at equal cost into the one whose
edits come first in alphabetical order. What one turn does to a set of stacks
is worked out once and then remembered.

Turns stream through a task in order. Of each, only a number of two bytes that
names the step taken is kept, and a running digest per stack, so a conversation
may be far longer than memory.
"""

from __future__ import annotations

import functools
import hashlib
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
ROLES = {"u": b"user", "a": b"assistant"}

# Tops of a stack, and where reading a turn with some role initial leads from each.
START, SYSTEM, PAIRS, USER = range(4)
SHIFT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (PAIRS, "u"): USER, (USER, "a"): PAIRS}
COMPLETE = (START, PAIRS)

RETYPE_COST, INSERT_COST, TRUNCATED_COST, DELETE_COST = 3, 3, 3, 4
# Two inserts lead from any top to any other that matters, and a system turn costs a deletion at most
# where it does not fit. A stack that is dearer by more can never win.
MAX_LEAD = 7

FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


class Edge(NamedTuple):
    """A stack after a turn: its top and cost, the stack it came from, and the edits made."""
    top: int
    cost: int
    origin: int
    edits: str
    roles: str  # initial of the role written by each edit, "-" if it writes none, "=" for the turn's own


def wanted(top: int) -> str:
    """The role among user and assistant that can follow ``top``."""
    return "a" if top == USER else "u"


def inserts(top: int) -> Iterator[tuple[int, str]]:
    """Tops reached by inserting none, one or two turns, with the roles inserted."""
    roles = ""
    for _ in range(3):
        yield top, roles
        roles += wanted(top)
        top = SHIFT[top, wanted(top)]


@functools.cache
def step(stacks: tuple[tuple[int, int], ...], initial: str, fault: int) -> tuple[int, tuple[Edge, ...]]:
    """What a turn does to ``stacks`` (top and cost, in the alphabetical order of their edits).

    Returns the least cost and the new stacks in the same order, with costs
    above the least. No list of edits is the start of another one, as each ends
    with the same turn; so the order of two stacks never changes later.
    """
    best: dict[int, tuple] = {}
    penalty = TRUNCATED_COST if fault == TRUNCATED else 0
    for origin, (top, cost) in enumerate(stacks):
        for before, added in inserts(top):
            spent = cost + INSERT_COST * len(added)
            moves = [(before, spent + DELETE_COST, "D", "-")]
            if fault in (FINE, TRUNCATED):
                if (before, initial) in SHIFT:
                    moves.append((SHIFT[before, initial], spent + penalty, "K", "="))
                role = wanted(before)
                moves.append((SHIFT[before, role], spent + RETYPE_COST + penalty, "R", role))
            for after, total, edit, role in moves:
                found = (total, origin, "I" * len(added) + edit, added + role)
                best[after] = min(best.get(after, found), found)
    least = min(found[0] for found in best.values())
    edges = [Edge(top, cost - least, origin, edits, roles) for top, (cost, origin, edits, roles) in best.items()
             if cost - least <= MAX_LEAD]
    return least, tuple(sorted(edges, key=lambda edge: (edge.origin, edge.edits)))


class Steps(dict):
    """Numbers for the steps taken, so that a turn is remembered in two bytes."""

    def __init__(self):
        super().__init__()
        self.listed: list[tuple[Edge, ...]] = []

    def __missing__(self, edges: tuple[Edge, ...]) -> int:
        self.listed.append(edges)
        self[edges] = len(self.listed) - 1
        return self[edges]


class Parser:
    """Reads the turns of one conversation and reports its faults and cheapest repair."""

    def __init__(self, steps: Steps):
        self.steps, self.taken = steps, array("H")
        self.stacks, self.base, self.digests = ((START, 0),), 0, [hashlib.sha256()]
        self.faults, self.illegal, self.before = [0] * 4, 0, None
        self.first_turn, self.last_turn, self.n_turns = None, None, 0

    def read(self, turn: int | None, role: bytes, text: bytes, fault: int) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.n_turns = turn, self.n_turns + 1
        initial = role.decode("utf-8", "replace")[:1]
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        self.faults[fault] += 1
        least, edges = step(self.stacks, initial if initial in ("s", "u", "a") else "", fault)
        digests = []
        for edge in edges:
            digest = self.digests[edge.origin].copy()
            self.write(digest, self.stacks[edge.origin][0] == START, edge.roles, role, text)
            digests.append(digest)
        self.taken.append(self.steps[edges])
        self.stacks, self.base, self.digests = tuple((e.top, e.cost) for e in edges), self.base + least, digests

    @staticmethod
    def write(digest, first: bool, roles: str, role: bytes, text: bytes) -> None:
        """Add the lines of an edge to a digest; only the last edit is the turn itself."""
        for number, written in enumerate(roles, 1):
            if written != "-":
                line = ROLES.get(written, role) + b":" + (text if number == len(roles) else b"")
                digest.update(line if first else b"\n" + line)
                first = False

    def report(self) -> tuple:
        ends = [(cost + INSERT_COST * len(added), number, added) for number, (top, cost) in enumerate(self.stacks)
                for after, added in inserts(top) if after in COMPLETE]
        cost, number, added = min(ends)
        for role in added:
            self.digests[number].update(b"\n" + ROLES[role] + b":")
        digest, audit = self.digests[number].hexdigest(), bytearray(b"I" * len(added))
        for taken in reversed(self.taken):
            edge = self.steps.listed[taken][number]
            audit += edge.edits.encode()[::-1]
            number = edge.origin
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.n_turns
        return (gaps, self.faults[BLANK], self.faults[DUPLICATE], self.faults[TRUNCATED], self.illegal, self.base + cost,
                audit[::-1].decode(), digest)


def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A report for each conversation; its turns arrive together and in order."""
    schema = pa.schema([("conv_id", pa.int64())] + [(name, pa.int64()) for name in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string()), ("repaired_sha256", pa.string())])
    steps, parser, current, done = Steps(), None, None, []
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("conv_id", "turn", "role", "text", "fault")]
        for conv_id, turn, role, text, fault in zip(*columns):
            if parser is None or conv_id != current:
                if parser is not None:
                    done.append((current, *parser.report()))
                parser, current = Parser(steps), conv_id
            parser.read(turn, role, text, fault)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done) if done else [[]] * 9, schema)],
                                         schema=schema)
        done = []
    if parser is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((current, *parser.report()), schema)],
                                         schema=schema)


def in_order() -> list[Column]:
    """Turns by number, those without one first; turns with equal numbers by role and text."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def clean(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns with their first fault: no text, the same role and text as before, or no end of sentence."""
    same = Window.partitionBy("conv_id", "role", F.xxhash64("text"), F.crc32("text")).orderBy(F.col("turn").asc_nulls_first())
    text = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(text == "", BLANK).when(F.row_number().over(same) > 1, DUPLICATE)
             .when(~F.substring(text, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(FINE))
    return turns.withColumn("fault", fault)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A report for each conversation of ``turns``: its faults, and the cheapest edits that repair it.

    Takes ``conv_id, turn, role, text``; other columns are ignored. Turns
    without text, and those that repeat the role and text of an earlier one, are
    always deleted; a kept turn that breaks off costs extra. ``audit`` has a
    letter for each edit: K(eep), D(elete), R (new role), I(nsert).
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles
    cannot follow each other. A null role or text counts as one space, an empty
    or unknown role fits nowhere, null turns come first, rows without ``conv_id`` are one conversation. Ids in
    ``conversations`` that have no turn get an empty report.
    """
    rows = (with_faults(clean(turns)).repartition("conv_id").sortWithinPartitions("conv_id", *in_order(), "fault")
            .select("conv_id", "turn", F.col("role").cast("binary").alias("role"), F.col("text").cast("binary").alias("text"),
                    "fault"))
    reports = rows.mapInArrow(parse, SCHEMA)
    if conversations is None:
        return reports
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    none = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (ids.join(reports, F.col("id").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("id").alias("conv_id"), *[F.coalesce(name, F.lit(none.get(name, 0))).alias(name)
                                                    for name in reports.columns[1:]]))


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id, position, role, text``, positions from 1."""
    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv_id, audit in zip(batch.column("conv_id"), batch.column("audit")):
                edit = np.frombuffer(audit.as_py().encode(), np.uint8)
                row, position = np.cumsum(edit != ord("I")), np.cumsum(edit != ord("D"))
                system = int((edit != ord("D")).sum()) % 2
                role = np.where((position - system) % 2 == 1, "user", "assistant")
                for part in np.array_split(np.flatnonzero(edit != ord("D")), len(edit) // 50_000 + 1):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([conv_id.as_py()] * len(part), pa.int64()), pa.array(position[part]),
                         pa.array(np.where(edit[part] == ord("I"), 0, row[part])),
                         pa.array([None if edit[k] == ord("K") else str(role[k]) for k in part], pa.string())],
                        names=["conv_id", "position", "row", "new_role"])

    number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*in_order()))
    numbered = clean(turns).select(F.col("conv_id").alias("of"), number.alias("number"), "role", "text")
    return (reports.select("conv_id", "audit").mapInArrow(edits, "conv_id long, position long, row long, new_role string")
            .join(numbered, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("row") == F.col("number")), "left")
            .select("conv_id", "position", F.coalesce("new_role", "role").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))
