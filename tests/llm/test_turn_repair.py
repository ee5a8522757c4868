"""Repair of conversations against all possible edits; the turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from serieslake.llm import turn_repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, step string"


def all_edits(rows):
    """The cheapest edits of a few turns, found by trying every one."""
    seen, faults = set(), []
    for role, text in rows:
        stripped = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else "")
        seen.add((role, text))
    inserts = ["", "u", "a", "ua", "au"]
    best = None
    for edits in itertools.product(*[["D"] if f in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for f in faults]):
        for added in itertools.product(inserts, repeat=len(rows) + 1):
            cost, audit, turns = 0, "", []
            for i, gap in enumerate(added):
                cost, audit, turns = cost + 3 * len(gap), audit + "I" * len(gap), turns + [({"u": "user", "a": "assistant"}[r], "") for r in gap]
                if i < len(rows):
                    edit, (role, text) = edits[i], rows[i]
                    cost += {"D": 4, "K": 0, "R": 3}[edit[0]] + 3 * (edit != "D" and faults[i] == "truncated")
                    audit += edit[0]
                    if edit != "D":
                        turns.append(({"K": role, "Ru": "user", "Ra": "assistant"}[edit], text))
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in turns)):
                best = min(best or (cost, audit, turns), (cost, audit, turns))
    return best


def made_up_chats():
    rng = random.Random(5)
    texts = ["Hello.", "Go on?", "cut off", " ", "", "Fine! \n", "Hello."]
    chats = {i: [(rng.choice(["user", "assistant", "system", "user", "tool"]), rng.choice(texts)) for _ in range(rng.randint(1, 3))] for i in range(40)}
    return chats | {100: [("user", "Same.")] * 3, 101: [("system", "x.")], 102: [("assistant", "a."), ("user", "b.")]}


def test_repair_is_the_cheapest_of_all_edits(spark):
    chats = made_up_chats()
    rows = [(i, turn, role, text, "x") for i, own in chats.items() for turn, (role, text) in enumerate(own)]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: r for r in turn_repair.report(frame).collect()}
    steps = {}
    for r in turn_repair.repair(frame).collect():
        steps.setdefault(r.conv_id, []).append(r)
    assert set(got) == set(steps) == set(chats)
    for i, own in chats.items():
        cost, audit, turns = all_edits(own)
        assert (got[i].cost, got[i].audit) == (cost, audit), own
        assert got[i].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()
        left = [(r.role, r.text) for r in sorted(steps[i], key=lambda r: r.step) if r.edit != "D"]
        assert left == turns


def test_faults_gaps_and_order(spark):
    rows = [
        (1, 7, "assistant", "Yes.", None),
        (1, 2, "user", "Well", None),
        (1, 2, "user", "Well", None),
        (1, None, "system", "Be kind.", None),
        (1, 3, None, None, None),
        (None, 1, "user", "No conversation.", None),
        (2, None, "user", "Numberless.", None),
    ]
    got = {r.conv_id: r for r in turn_repair.report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {1, 2}
    assert got[1][1:7] == (3, 1, 1, 1, 3, 11) and got[1].audit == "KKDDK"
    assert got[2][1:7] == (0, 0, 0, 0, 0, 3) and got[2].audit == "KI"


def test_long_conversation_crosses_batches(spark):
    long = "word " * 200_000 + "."
    rows = [(5, turn, ("user", "assistant")[turn % 2], f"{turn}.", None) for turn in range(30_000)]
    frame = spark.createDataFrame([*rows, (5, 30_000, "user", long, None)], SCHEMA)
    (got,) = turn_repair.report(frame).collect()
    assert got.audit == "K" * 30_001 + "I" and got.cost == 3 and got.gaps == 0
    assert turn_repair.repair(frame).where("edit = 'K'").count() == 30_001


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert turn_repair.report(nothing).collect() == turn_repair.repair(nothing).collect() == []


@pytest.mark.parametrize("after", [(0, 6, 3, 0), (4, 7, 0, 3)])
def test_costs_never_rise_by_more_than_a_deletion(after):
    codes, before, least = turn_repair.best_edits("u", 0, after)
    assert min(before) == 0 and 0 <= codes < 256 and all(b + least <= a + 4 for a, b in zip(after, before))
