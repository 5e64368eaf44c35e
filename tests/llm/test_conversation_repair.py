"""The cheapest repair against a best-first search over all edits, on turns made up for the test."""

import hashlib
import heapq
import random
import re

from refinery.llm.conversation_repair import cheapest_edits, repair_report, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?")
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def searched(turns):
    """Least cost and first audit, trying edits in order of cost and letters."""
    todo, seen = [(0, "", 0, "")], set()
    while todo:
        cost, audit, at, last = heapq.heappop(todo)
        if at == len(turns) and last in ("", "a"):
            return cost, audit
        if (at, last) in seen:
            continue
        seen.add((at, last))
        for role in NEXT[last].replace("s", ""):
            heapq.heappush(todo, (cost + 5, audit + "I", at, role))
        if at < len(turns):
            turn = turns[at]
            heapq.heappush(todo, (cost + 2, audit + "D", at + 1, last))
            extra = 5 * turn.isupper()
            if turn != "x":
                for role in NEXT[last].replace("s", ""):
                    heapq.heappush(todo, (cost + 1 + extra, audit + "R", at + 1, role))
                if turn.lower() in NEXT[last]:
                    heapq.heappush(todo, (cost + extra, audit + "K", at + 1, turn.lower()))


def test_cheapest_edits():
    pick = random.Random(1)
    for n in [*range(12)] * 30 + [60, 61, 200]:
        turns = "".join(pick.choice("suauaoSUAOx") for _ in range(n))
        assert cheapest_edits(turns) == searched(turns), turns


def test_a_very_long_conversation():
    cost, audit = cheapest_edits("s" + "ua" * 50_000 + "u")
    assert (cost, audit) == (2, "K" * 100_001 + "D")


# Made up for the test: repeated, blank and unfinished turns, missing roles and numbers.
ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 2, "assistant", "Hello!"),
    (2, None, "assistant", "Yes."), (2, 4, "user", "cut of"), (2, 9, "user", None), (2, 9, None, "What?"),
    (3, 1, "user", " \t\n"), (None, 1, "user", "A?"), (None, 3, "assistant", "B. " + "long " * 50_000 + "."),
]


def test_reports_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(1,), (8,), (8,)], "conv_id long")
    got = {r.conv_id: r for r in repair_report(turns, ids).collect()}
    counts = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()}
    assert counts == {
        1: (0, 0, 1, 0, 1, 2, "KKKD"),
        2: (4, 1, 0, 1, 2, 6, "RDRD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        8: (0, 0, 0, 0, 0, 0, ""),
        None: (1, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = {}
    for r in sorted(repaired_turns(turns).collect(), key=lambda r: r.turn):
        assert r.turn == len(repaired.setdefault(r.conv_id, []))
        repaired[r.conv_id].append((r.role, r.text))
    for conv_id, row in got.items():
        own = repaired.get(conv_id, [])
        assert SOUND.fullmatch("".join(role[0] for role, _ in own))
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in own).encode()).hexdigest()
    assert repaired[1] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello!")]


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(empty).count() == 0 and repaired_turns(empty).count() == 0
