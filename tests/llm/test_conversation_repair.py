"""Conversation repair against a search over all edits of small conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from layerflow.llm import conversation_repair as cr

# Role initials allowed after each state of the role order, and the state they lead to.
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
COMPLETE = (0, 3)


def cheapest(turns, forced, cut, at=0, state=0, inserted=0, memo=None):
    """(cost, audit, repaired turns) of the best repair of ``turns[at:]`` from ``state``."""
    memo = {} if memo is None else memo
    if (at, state, inserted) in memo:
        return memo[at, state, inserted]
    ways = []

    def go(cost, letter, turn, to, next_at, more=0):
        rest = cheapest(turns, forced, cut, next_at, to, more, memo)
        if rest is not None:
            ways.append((cost + rest[0], letter + rest[1], [*turn, *rest[2]]))

    if at == len(turns):
        if state in COMPLETE:
            ways.append((0, "", []))
    else:
        role, text = turns[at]
        go(2, "D", [], state, at + 1)
        if not forced[at]:
            extra = 5 * cut[at]
            if role[:1] in NEXT[state]:
                go(extra, "K", [(role, text)], NEXT[state][role[:1]], at + 1)
            for name in ("user", "assistant"):
                if name[0] in NEXT[state]:
                    go(1 + extra, "R", [(name, text)], NEXT[state][name[0]], at + 1)
    if inserted < 3:
        for name in ("user", "assistant"):
            if name[0] in NEXT[state]:
                go(5, "I", [(name, "")], NEXT[state][name[0]], at, inserted + 1)
    memo[at, state, inserted] = min(ways, key=lambda w: w[:2]) if ways else None
    return memo[at, state, inserted]


def expected(turns):
    seen, faults = set(), []
    for role, text in turns:
        end = text.strip(cr.BLANKS)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    cost, audit, kept = cheapest(turns, [f in ("blank", "duplicate") for f in faults], [f == "truncated" for f in faults])
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    return {
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(p not in ("su", "ua", "au") for p in pairs), "cost": cost, "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest(),
    }


def made_up_turns(rng: random.Random, longest: int) -> list[tuple[str, str]]:
    """Invented turns with wrong roles and blank, repeated and cut-off texts."""
    roles = ["user", "assistant", "assistant", "user", "system", "tool", "", "unknown"]
    return [(rng.choice(roles), rng.choice(["a.", "b!", "c", "d?  ", "", " \t", "e.", "f", "g.", "é. "])) for _ in range(rng.randint(1, longest))]


@pytest.mark.parametrize("settle", [512, 2])
def test_repairs_are_the_cheapest(monkeypatch, settle):
    monkeypatch.setattr(cr, "SETTLE_AFTER", settle)
    rng = random.Random(settle)
    for _ in range(1500):
        turns, seen = made_up_turns(rng, 9), set()
        one = cr.Conversation({"key": 1}, None)
        for i, t in enumerate(turns):
            one.add({"turn": i, "role": t[0], "text": t[1], "seen": t in seen})
            seen.add(t)
        got, want = one.result(), expected(turns)
        assert {k: got[k] for k in want} == want, turns


def test_reports_and_turns_of_a_table(spark):
    rng = random.Random(4)
    talks = {i: made_up_turns(rng, 12) for i in range(60)}
    rows = [(i, n, r, t, "x", 1) for i, turns in talks.items() for n, (r, t) in enumerate(turns)]
    rows += [(70, 5, "user", "Hi.", "x", 1), (70, 9, "assistant", None, "x", 1), (70, None, None, "Oh.", "x", 1), (None, 1, "user", "Hi.", "x", 1)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, key string, seen int")
    report = {r["conv_id"]: r.asDict() for r in cr.repair_report(table.repartition(5)).collect()}
    for i, turns in talks.items():
        want = expected(turns)
        assert {k: report[i][k] for k in want} == want and report[i]["gaps"] == 0
    # Nulls come first, count as one blank, and leave gaps alone.
    want = expected([(" ", "Oh."), ("user", "Hi."), ("assistant", " ")])
    assert {k: report[70][k] for k in want} == want and report[70]["gaps"] == 3
    assert report[None]["audit"] == "D" and len(report) == 62
    turns = {}
    for r in cr.repaired_turns(table).orderBy("conv_id", "place").collect():
        turns.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for i in talks:
        assert hashlib.sha256("\n".join(turns.get(i, [])).encode()).hexdigest() == report[i]["repaired_sha256"]
    assert cr.repair_report(table.limit(0)).count() == 0


def test_a_long_conversation_is_written_as_it_passes():
    written = []
    repair = cr.Repair(lambda letter, role, text: written.append(letter))
    for i in range(20_000):
        repair.turn("user" if i % 2 == 0 else "assistant", f"{i}.", False, False)
    assert len(written) > 19_000
    assert repair.finish() == 0 and "".join(written) == "K" * 20_000
