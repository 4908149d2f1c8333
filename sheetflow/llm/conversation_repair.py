"""Repairs the turn order of conversations by weighted interval parsing.

A sound conversation is an optional system turn, then user and assistant turns in alternation that
end with the assistant; an empty one is sound, too.  The grammar is in Chomsky normal form: its
symbols are pairs of states, the state being the role that came last, and ``(p, r)`` is made of
``(p, q)`` and ``(q, r)``.  Repairing a turn has a price:

    K keep       0
    R rerole     1, to user or assistant
    D delete     2; blank turns and repeats of an earlier turn have to go
    I insert     5, an empty user or assistant turn at any place
    a turn that ends without ``. ! ?`` and stays costs 5 more

The cell of a span holds the cheapest edits for each pair of states, and of equally cheap ones those
whose letters sort first.  Cells of single turns include what is inserted before them.  They are
combined bottom-up by span length.  Every split of a span gives the same cell, so one is enough, and
a conversation of n turns takes n - 1 combinations.  Cells of short spans are kept, as most
conversations share them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetflow.llm.storage import store

START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
SOUND_ENDS = (START, ASSISTANT)
#: The state that a role's initial leads to; other steps break the order.
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: What is wrong with a turn: nothing, it has to go, or it ends without a closing mark.
FINE, GONE, TRUNCATED = "-", "x", "t"

Cell = dict[tuple[int, int], tuple[int, str]]


def combined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    out: Cell = {}
    for (p, q), (cost, audit) in left.items():
        for r in STATES:
            if (q, r) in right:
                more, rest = right[q, r]
                if (p, r) not in out or (cost + more, audit + rest) < out[p, r]:
                    out[p, r] = cost + more, audit + rest
    return out


def _insertions() -> Cell:
    """The closure of inserting turns where no turn is left."""
    one = {(p, q): (INSERT, "I") for (p, role), q in STEPS.items() if role in ROLES}
    cell = {(p, p): (0, "") for p in STATES}
    for _ in STATES:
        cell = combined(cell, {**one, **{(p, p): (0, "") for p in STATES}})
    return cell


INSERTIONS = _insertions()


def _turn(initial: str, fault: str) -> Cell:
    """The cell of one turn and of what is inserted before it."""
    edits: Cell = {(p, p): (DELETE, "D") for p in STATES}
    if fault != GONE:
        extra = CUT_OFF if fault == TRUNCATED else 0
        for (p, role), q in STEPS.items():
            if role == initial:
                edits[p, q] = extra, "K"
            elif role in ROLES:
                edits[p, q] = extra + REROLE, "R"
    return combined(INSERTIONS, edits)


def _span(marks: str) -> Cell:
    """The cell of a span of turns, two marks each: the role's initial and the fault."""
    if len(marks) == 2:
        return _turn(*marks)
    middle = len(marks) // 4 * 2
    half = _short_span if len(marks) <= 32 else _span
    return combined(half(marks[:middle]), half(marks[middle:]))


_short_span = lru_cache(100_000)(_span)


def cheapest_edits(marks: str) -> tuple[int, str]:
    """Cost and letters of the edits that make the turns sound."""
    cell = combined((_short_span if len(marks) <= 32 else _span)(marks), INSERTIONS) if marks else INSERTIONS
    return min(cell[START, end] for end in SOUND_ENDS if (START, end) in cell)


def edited(audit: str, initials: str, keys: list[int]) -> list[dict]:
    """The turns that the edits leave: ``key`` of the turn (null if inserted), its new ``role`` (null if kept)."""
    out, at, state = [], 0, START
    for edit in audit:
        if edit != "D":
            step = initials[at] if edit == "K" else "a" if state == USER else "u"
            state = STEPS[state, step]
            out.append({"key": None if edit == "I" else keys[at], "role": None if edit == "K" else ROLES[step]})
        at += edit != "I"
    return out


_PLAN = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                   ("audit", pa.string()), ("turns", pa.list_(pa.struct([("key", pa.int64()), ("role", pa.string())])))])
_PLAN_COLUMNS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string, turns array<struct<key: long, role: string>>")


def _plan(conv_id: int, turns: list[dict]) -> dict:
    seen, faults = set(), []
    for turn in turns:
        if turn["blank"]:
            faults.append("blank")
        elif turn["digest"] in seen:
            faults.append("duplicate")
        else:
            faults.append("" if turn["closed"] else "truncated")
        seen.add(turn["digest"])
    initials = "".join(turn["initial"] for turn in turns)
    marks = "".join(i + {"": FINE, "truncated": TRUNCATED}.get(f, GONE) for i, f in zip(initials, faults))
    cost, audit = cheapest_edits(marks)
    numbers = {turn["turn"] for turn in turns} - {None}
    return {"conv_id": conv_id, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "turns": edited(audit, initials, [turn["key"] for turn in turns])}


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, batch.num_rows, 1000):
            part = batch.slice(lo, 1000)
            rows = [_plan(c, t) for c, t in zip(part["conv_id"].to_pylist(), part["turns"].to_pylist())]
            yield pa.RecordBatch.from_pylist(rows, _PLAN)


def _keyed(turns: DataFrame) -> DataFrame:
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    return turns.select("conv_id", "turn", text("role"), text("text"), F.monotonically_increasing_id().alias("key"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``): its faults and cheapest edits.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` the turns by their
    first fault; ``illegal`` the neighbours whose roles may not follow each other.  ``cost`` and
    ``audit`` are the edits, ``turns`` what they leave.  Turns are taken by number, null ones first, and
    equal numbers in stored order; ``turns`` has to be read from stored files without a shuffle in
    between.  Null roles and texts are empty.  Other columns are ignored.

    A conversation's turns meet in one row with some 40 bytes each, never with their texts.
    """
    keyed = _keyed(turns)
    marks = keyed.select("conv_id", F.struct(
        "turn", "key", F.coalesce(F.nullif(F.substring("role", 1, 1), F.lit("")), F.lit(" ")).alias("initial"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z").alias("closed"),
        F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"))).alias("digest")).alias("t"))
    return (marks.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
            .mapInArrow(_plans, _PLAN_COLUMNS))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` of every turn that ``plans`` leave; inserted ones have an empty text."""
    left = plans.select("conv_id", F.posexplode("turns").alias("place", "t")).select("conv_id", "place", "t.key", F.col("t.role").alias("given"))
    texts = _keyed(turns).select("conv_id", "key", "role", "text")
    return (left.join(texts, ["conv_id", "key"], "left")
            .select("conv_id", "place", F.coalesce("given", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns and the stored plans that led to them."""
    plans = store(repair_plans(turns), "repair-plans")
    return repaired_turns(turns, plans), plans
