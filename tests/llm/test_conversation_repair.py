"""Conversation repair against a search over all edits; the turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from sheetflow.llm.conversation_repair import FINE, GONE, TRUNCATED, cheapest_edits, repair

TURNS = "conv_id long, turn long, role string, text string"
SOUND = re.compile(r"(s?(ua)+)?")


def cheapest_by_search(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cheapest first over all edits of ``(initial, fault)`` turns, insertions anywhere."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit
        # What can follow depends on the start and the last role only.
        state = (at, roles[-1:], len(roles) > 0)
        if (state, "") in seen or not re.fullmatch(r"(s?(ua)*u?)?", roles):
            continue
        seen.add((state, ""))
        for role in "ua":
            heapq.heappush(queue, (cost + 5, audit + "I", at, roles + role))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, roles))
            if fault != GONE:
                more = 5 if fault == TRUNCATED else 0
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(queue, (cost + more + 1, audit + "R", at + 1, roles + role))
    raise AssertionError("no edits lead to a sound conversation")


def test_edits_are_the_cheapest_and_first():
    draw = random.Random(5)
    for _ in range(600):
        turns = [(draw.choice("suaua "), draw.choice([FINE, FINE, FINE, GONE, TRUNCATED])) for _ in range(draw.randint(0, 9))]
        assert cheapest_edits("".join(i + f for i, f in turns)) == cheapest_by_search(turns), turns


def test_long_conversation_takes_one_edit():
    marks = ("u" + FINE + "a" + FINE) * 20_000
    assert cheapest_edits(marks[:20_000] + "u" + GONE + marks[20_000:]) == (2, "K" * 10_000 + "D" + "K" * 30_000)


def found(turns):
    kept, plans = repair(turns)
    texts = {}
    for row in sorted(kept.collect()):
        texts.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    return {p.conv_id: (p.gaps, p.blank, p.duplicate, p.truncated, p.illegal, p.cost, p.audit, texts.get(p.conv_id, []))
            for p in plans.collect()}


def test_faults_and_repaired_turns(stored):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 5, "assistant", "no end"), (2, 6, "assistant", "Done. \n"),
            (3, 0, "user", "Hi?"), (3, 0, "user", "Hi?"), (3, 1, "assistant", " \t"), (3, 2, "assistant", "Yes."),
            (4, None, "user", "First."), (4, 3, None, None), (4, 2, "assistant", "Then."),
            (5, 1, "user", "Alone."), (6, None, "tool", "é."), (6, None, "user", "ok.")]
    assert found(stored(rows, TURNS, files=1)) == {
        1: (0, 0, 0, 0, 0, 0, "KKK", ["system:Be kind.", "user:Hi!", "assistant:Hello."]),
        2: (3, 0, 0, 1, 2, 4, "DKDK", ["user:Two.", "assistant:Done. \n"]),
        3: (0, 1, 1, 0, 2, 4, "KDDK", ["user:Hi?", "assistant:Yes."]),
        4: (0, 1, 0, 0, 1, 2, "KKD", ["user:First.", "assistant:Then."]),
        5: (0, 0, 0, 0, 0, 2, "D", []),
        6: (0, 0, 0, 0, 1, 2, "RR", ["user:é.", "assistant:ok."])}


@pytest.mark.parametrize("extra", ["key long", "turns string", "place int"])
def test_other_columns_change_nothing(stored, extra):
    rows = [(1, 0, "user", "Hi.", None), (1, 1, "assistant", "Yes.", None)]
    assert found(stored(rows, f"{TURNS}, {extra}"))[1][5:7] == (0, "KK")


def test_no_turns(stored):
    assert found(stored([], TURNS, files=1)) == {}
