"""Conversation repair against a plain search over all edits."""

import hashlib
import heapq
import random

import pytest

from cabcast.llm import conversations


def _cheapest(turns):
    """Dijkstra's search over (cost, audit, turns read, role due)."""
    heap, seen = [(0, "", 0, "first")], set()
    while heap:
        cost, audit, i, state = heapq.heappop(heap)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(turns) and state in ("first", "u"):
            return cost, audit
        due = "a" if state == "a" else "u"
        after = "u" if due == "a" else "a"
        heapq.heappush(heap, (cost + 2, audit + "I", i, after))
        if i < len(turns):
            turn = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state))
            if turn != "-":
                cut = cost + turn.isupper()
                if turn.lower() == due or turn in "sS" and state == "first":
                    heapq.heappush(heap, (cut, audit + "K", i + 1, "system" if turn in "sS" else after))
                heapq.heappush(heap, (cut + 2, audit + "R", i + 1, after))


@pytest.mark.parametrize("block", [1024, 3])
def test_edits_are_the_cheapest_and_least(monkeypatch, block):
    monkeypatch.setattr(conversations, "_BLOCK", block)
    conversations.cheapest_edits.cache_clear()
    rnd = random.Random(1)
    for n in range(1500):
        turns = "".join(rnd.choice("uuaasxUASX--" if n % 2 else "uauas-UA") for _ in range(rnd.randint(0, 14)))
        assert conversations.cheapest_edits(turns) == _cheapest(turns), turns
    long = "".join("ua"[i % 2] if rnd.random() > 0.2 else rnd.choice("uaUA-") for i in range(300))
    assert conversations.cheapest_edits(long) == _cheapest(long)


def test_findings_and_repaired_turns(spark):
    # Made-up chat turns.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 2, "assistant", " \n"), (1, 4, "assistant", "Good day"),
        (2, 3, "user", "Why?"), (2, None, "user", "Why?"), (2, 3, "user", "Why?"), (3, None, None, None),
        (None, 0, "user", "Hi."), (None, 1, "assistant", "Hi."),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' as audit", "9 as at")
    findings, repaired = conversations.repair(table)
    found = {r.conv_id: tuple(r)[1:] for r in findings.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit").collect()}
    assert found == {1: (1, 1, 0, 1, 1, 4, "KKDK"), 2: (0, 0, 2, 0, 2, 8, "KDDI"), 3: (0, 1, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    texts = {}
    for r in repaired.orderBy("place").collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts == {1: ["system:Be kind.", "user:Hello!", "assistant:Good day"], 2: ["user:Why?", "assistant:"], None: ["user:Hi.", "assistant:Hi."]}
    assert {r.conv_id: r.sha256 for r in conversations.digests(repaired).collect()} == {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}


def test_an_empty_table_has_no_findings(spark):
    findings, repaired = conversations.repair(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))
    assert findings.isEmpty() and repaired.isEmpty() and conversations.digests(repaired).isEmpty()
