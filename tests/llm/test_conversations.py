"""Repaired conversations against a search over all edits. All turns are made up for the test."""

import hashlib
import heapq
import random
import re

from roadpulse.llm import conversations

TURNS = "conv_id bigint, turn bigint, role string, text string, earlier int, fault string"


def cheapest_edits(turns):
    """The same repair as a search for the cheapest path, least audit first."""
    faults, seen, counts = [], set(), [0] * 4
    for _, role, text in turns:
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = 1 if not said else 2 if (role, text) in seen else 3 if said[-1] not in ".!?" else 0
        seen.add((role, text))
        faults.append(fault)
        counts[fault] += 1
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, last, out = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            break
        may = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for role in ("user", "assistant"):
            if role[0] in may:
                heapq.heappush(heap, (cost + 3, audit + "I", at, role[0], (*out, f"{role}:")))
        if at == len(turns):
            continue
        _, role, text = turns[at]
        heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last, out))
        if faults[at] in (0, 3):
            more = faults[at]
            if role[:1] and role[:1] in may:
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, role[:1], (*out, f"{role}:{text}")))
            for new in ("user", "assistant"):
                if new[0] in may:
                    heapq.heappush(heap, (cost + more + 3, audit + "R", at + 1, new[0], (*out, f"{new}:{text}")))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    numbers = [turn for turn, _, _ in turns if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return gaps, *counts[1:], illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def in_order(turns):
    turns = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in turns]
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))


def test_repairs_equal_a_search_over_all_edits(spark):
    pick = random.Random(3)
    given = {n: [(pick.choice([None, *range(6)]) if n % 3 else k, pick.choice(["system", "user", "assistant", "user", "tool", "", None]),
                  pick.choice(["Yes.", "No!", "why", "é?", "", " \n", None, "a b. ", "日本。"]))
                 for k in range(pick.randint(1, 9))] for n in range(300)}
    given[300] = [(k, "user" if k % 2 else "assistant", f"Text {k}.") for k in range(3000)]
    given[301] = [(0, "user", "word " * 200_000 + ".")]
    rows = [(n, *turn, 1, "x") for n, turns in given.items() for turn in turns]
    pick.shuffle(rows)
    found = conversations.repair_conversations(spark.createDataFrame(rows, TURNS).repartition(3)).collect()
    assert len(found) == len(given)
    for row in found:
        assert tuple(row)[1:] == cheapest_edits(in_order(given[row.conv_id])), given[row.conv_id]


def test_steps_of_a_long_conversation_leave_memory(monkeypatch):
    monkeypatch.setattr(conversations, "STEPS_IN_MEMORY", 16)
    monkeypatch.setattr(conversations, "READ_BACK", 64)
    repair = conversations.Repair(1)
    turns = [(k, random.Random(k).choice(["user", "assistant"]), f"Text {k}.") for k in range(500)]
    for turn, role, text in turns:
        repair.add(turn, role, text, conversations.SOUND)
    assert repair.finish()[1:] == cheapest_edits(turns)


def test_no_turns_and_rows_without_conversation(spark):
    assert not conversations.repair_conversations(spark.createDataFrame([], TURNS)).collect()
    assert not conversations.repair_conversations(
        spark.createDataFrame([(None, 1, "user", "Hi.", 1, "x")], TURNS)).collect()
