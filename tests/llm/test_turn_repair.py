"""Repairs of made-up, deliberately broken conversations, against a search of all edits."""

from __future__ import annotations

import random
from hashlib import sha256
from heapq import heappop, heappush

from uvlake.llm.turn_repair import conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, list[str]]:
    """Cost, letters and lines of the cheapest edits, by trying them in order of cost."""
    heap, seen = [(0, "", 0, "", [])], set()
    while True:
        cost, edits, at, last, lines = heappop(heap)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits, lines
        role, text, fault = turns[at] if at < len(turns) else ("", "", "end")
        if at < len(turns):
            heappush(heap, (cost + 3, edits + "D", at + 1, last, lines))
        for new in ("user", "assistant"):
            if new[0] in NEXT[last]:
                heappush(heap, (cost + 2, edits + "I", at, new[0], [*lines, f"{new}:"]))
                if fault in (None, "truncated"):
                    heappush(heap, (cost + 2 + bool(fault), edits + "R", at + 1, new[0], [*lines, f"{new}:{text}"]))
        if fault in (None, "truncated") and role[:1] and role[:1] in NEXT[last]:
            heappush(heap, (cost + bool(fault), edits + "K", at + 1, role[0], [*lines, f"{role}:{text}"]))


def judged(turns: list[tuple]) -> list[tuple[str, str, str | None]]:
    found, seen = [], set()
    for _, role, text in sorted(turns, key=lambda row: (row[0] is not None, row[0], row[1] or " ", row[2] or " ")):
        role, text = role or " ", text or " "
        fault = ("blank" if not text.strip() else "duplicate" if (role, text) in seen
                 else None if text.rstrip()[-1] in ".!?" else "truncated")
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(5)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", None], ["Hi.", "So?\n", "cut", "And", " ", None, "Yes!"]
    broken = {conversation: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts))
                             for _ in range(rng.randrange(1, 9))] for conversation in [None, *range(300)]}
    broken[1000] = [(k, "user" if k % 2 else "assistant", f"{k}.") for k in range(3000)]
    frame = spark.createDataFrame([(conversation, *turn, "x") for conversation, turns in broken.items() for turn in turns], SCHEMA)
    summary, repaired = repair_conversations(frame)
    digests = {row.conv_id: row.sha256 for row in conversation_digests(repaired).collect()}
    rows = summary.collect()
    assert len(rows) == len(broken)
    for row in rows:
        turns = judged(broken[row.conv_id])
        cost, edits, lines = cheapest(turns)
        numbers = {turn for turn, *_ in broken[row.conv_id] if turn is not None}
        assert (row.cost, row.audit) == (cost, edits)
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [row.blank, row.duplicate, row.truncated] == [
            sum(fault == name for *_, fault in turns) for name in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        assert digests.get(row.conv_id) == (sha256("\n".join(lines).encode()).hexdigest() if lines else None)
    summary, repaired = repair_conversations(frame.limit(0))
    assert summary.count() == repaired.count() == conversation_digests(repaired).count() == 0
