"""Repair of conversations against a search through all edits. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from pyspark.sql import functions as F

from pitwall.llm.dialogue import repair_conversations, repaired_turns

BLANKS = " \t\n\x0b\x0c\r"


def plain_report(rows: list[tuple]) -> tuple:
    """Cheapest, then alphabetically first edits, by trying them all in that order."""
    rows = sorted(((turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        words = text.strip(BLANKS)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen
                      else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    turns = {turn for turn, _, _ in rows if turn is not None}
    initials = [role[:1] for _, role, _ in rows]
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if (at, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, roles[-1:]))
        for new in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + new[0], (*lines, new + ":")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles, lines))
            if faults[at] in ("", "truncated"):
                extra = 3 * (faults[at] == "truncated")
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + (role[:1] or "?"), (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, roles + new[0], (*lines, f"{new}:{text}")))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_conversations() -> dict[int, list[tuple]]:
    draw = random.Random(5)
    roles = ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", None, ""]
    texts = ["Yes.", "No!", "Why?  \n", "And then", "", " ", None, "é𝄞."] + [f"Number {k}." for k in range(20)]
    return {conv: [(draw.choice([None, *range(12)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 9))]
            for conv in range(400)}


def test_equals_a_search_through_all_edits(spark):
    conversations = made_up_conversations()
    conversations[1000] = [(k, "user", f"Turn {k}.") for k in range(9)]
    conversations[1001] = [(0, "system", "Be kind."), (0, "system", "Be kind.")]
    turns = spark.createDataFrame([(c, *row, "x") for c, rows in conversations.items() for row in rows],
                                  "conv_id long, turn long, role string, text string, fault string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 2000, 2000]], "conv_id long")
    reports = repair_conversations(turns, ids).checkpoint()
    found = {row.conv_id: tuple(row)[1:] for row in reports.collect()}
    assert found.pop(2000) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {conv: plain_report(rows) for conv, rows in conversations.items()}

    lines = (repaired_turns(turns, reports).groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("position", F.concat_ws(":", "role", "text").alias("line")))).alias("all")))
    repaired = {row.conv_id: "\n".join(turn.line for turn in row["all"]) for row in lines.collect()}
    assert {c: hashlib.sha256(repaired.get(c, "").encode()).hexdigest() for c in found} == {c: r[-1] for c, r in found.items()}


def test_a_very_long_conversation(spark):
    turns = spark.range(60_001).select(F.lit(None).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.when(
        F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat("id", F.lit(".")).alias("text"))
    row, = repair_conversations(turns).collect()
    assert (row.conv_id, row.cost, len(row.audit), row.illegal, row.gaps) == (None, 3, 60_002, 0, 0)


def test_no_turns(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
