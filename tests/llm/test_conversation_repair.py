"""Conversation repair against a search over all edits, on small invented chats."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from martlet.llm import conversation_repair

BLANKS = " \t\n\x0b\f\r"


def faults(rows):
    """1 blank, 2 duplicate, 3 truncated, 0 none, of the turns in order."""
    found, seen = [], set()
    for role, text in rows:
        text_end = text.rstrip(BLANKS)[-1:]
        found.append(1 if not text_end else 2 if (role, text) in seen else 3 if text_end not in ".!?" else 0)
        seen.add((role, text))
    return found


def cheapest(rows):
    """(cost, audit, repaired turns) by trying edits in order of cost, then of audit."""
    fault, done = faults(rows), set()
    queue = [(0, "", 0, ())]
    while True:
        cost, audit, at, kept = heapq.heappop(queue)
        initials = "".join(role[:1] or "-" for role, _ in kept)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, kept
        if not re.fullmatch("s?(ua)*u?", initials) or (at, initials[-1:], len(initials) > 0, audit) in done:
            continue
        done.add((at, initials[-1:], len(initials) > 0, audit))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", at, (*kept, (role, ""))))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, kept))
            if fault[at] in (0, 3):
                more = cost + (5 if fault[at] else 0)
                heapq.heappush(queue, (more, audit + "K", at + 1, (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (more + 1, audit + "R", at + 1, (*kept, (new, text))))


@pytest.fixture(scope="module")
def chats():
    """Made-up chats with gaps, blank, repeated and cut-off turns, odd roles and nulls."""
    draw = random.Random(11)
    chats = {i: [] for i in range(150)}
    for i in chats:
        for turn in range(draw.randrange(7)):
            role = draw.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None])
            text = draw.choice(["Yes.", "No!\n", "Why", f"Turn {turn}?", f"Made up {i} {turn}.", " \t", "", None])
            chats[i].append((draw.choice([None, turn, turn, 3 * turn]), role, text))
    return chats


def test_equals_search(spark, chats, monkeypatch):
    monkeypatch.setattr(conversation_repair, "RANKED_TURNS", 20)
    rows = [(i, turn, role, text) for i, turns in chats.items() for turn, role, text in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    ids = spark.createDataFrame([(i,) for i in chats], "conv_id long")
    found = {r["conv_id"]: r for r in conversation_repair.conversation_repairs(turns, ids).collect()}
    assert found.keys() == chats.keys()
    for i, unordered in chats.items():
        shown = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in unordered]
        shown.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        numbers = [t for t, _, _ in shown if t is not None]
        shown = [r[1:] for r in shown]
        fault = faults(shown)
        cost, audit, kept = cheapest(shown)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(shown, shown[1:])]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        text = "\n".join(f"{role}:{text}" for role, text in kept)
        assert tuple(found[i]) == (
            i, gaps, fault.count(1), fault.count(2), fault.count(3), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, hashlib.sha256(text.encode()).hexdigest()), (i, shown)


def test_long_conversation_and_empty_table(spark):
    """A made-up chat of 5,000 turns lacks one assistant turn and ends with a user turn; one turn goes at each place."""
    rows = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(5001) if t != 2001]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    review = conversation_repair.review_conversations(turns).first()
    assert (review["gaps"], review["illegal"], review["cost"]) == (1, 1, 4)
    repaired = conversation_repair.repair_conversations(turns, conversation_repair.review_conversations(turns)).orderBy("position")
    roles = [r["role"] for r in repaired.collect()]
    assert roles == ["user", "assistant"] * (len(roles) // 2) and len(roles) == 4998
    assert conversation_repair.conversation_repairs(turns.where("false"), turns.where("false")).count() == 0
