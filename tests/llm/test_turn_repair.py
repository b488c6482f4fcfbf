"""Turn repair against every possible list of edits, on turns made up here."""

import hashlib
import itertools
import random
import re

from postpulse.llm import turn_repair
from postpulse.llm.turn_repair import Edit, reads_first, repair_conversations

SPACES = "\t\n\x0b\x0c\r "


def cheapest(turns):
    """Cost, edits and text of the best repair, by trying them all. Between
    two turns, more than two inserted ones never pay."""
    seen, kinds = set(), []
    for role, text in turns:
        bare = text.rstrip(SPACES)
        kinds.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    options = []
    for (role, text), kind in zip(turns, kinds):
        extra = 3 if kind == "truncated" else 0
        stay = [("K", extra, role, text)] + [("R", 3 + extra, r, text) for r in ("user", "assistant")]
        options.append([("D", 4, None, None)] + ([] if kind in ("blank", "duplicate") else stay))
    inserts = [i for n in range(3) for i in itertools.product([("I", 3, "user", ""), ("I", 3, "assistant", "")], repeat=n)]
    best = None
    for edits in itertools.product(*options):
        for added in itertools.product(inserts, repeat=len(turns) + 1):
            steps = list(added[0]) + [e for edit, more in zip(edits, added[1:]) for e in (edit, *more)]
            kept = [(r, t) for _, _, r, t in steps if r is not None]
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in kept)):
                found = sum(s[1] for s in steps), "".join(s[0] for s in steps), "\n".join(f"{r}:{t}" for r, t in kept)
                best = min(best or found, found)
    return kinds, best


def test_repair_is_the_best_of_all(spark):
    rng = random.Random(2)
    talks = {0: [("user", "Hi."), ("assistant", "Yes?")], 1: [("assistant", " ")]}
    for c in range(2, 60):
        talks[c] = [(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(["a.", "b!", "c", "", "d? \n", "é"])) for _ in range(rng.randint(1, 3))]
    rows = [(c, t, role, text) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    assert got.keys() == talks.keys()
    for c, turns in talks.items():
        kinds, (cost, audit, text) = cheapest(turns)
        assert (got[c].cost, got[c].audit, got[c].repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), turns
        assert (got[c].blank, got[c].duplicate, got[c].truncated) == tuple(map(kinds.count, ("blank", "duplicate", "truncated")))
        pairs = ["".join(r[:1] for r, _ in pair) for pair in zip(turns, turns[1:])]
        assert got[c].illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_settling_changes_nothing(monkeypatch):
    rng = random.Random(3)
    turns = [(rng.choice(["user", "assistant", "tool"]), rng.choice(["a.", "b"]), rng.choice([None, "truncated", "blank"])) for _ in range(3000)]

    def run(every):
        monkeypatch.setattr(turn_repair, "SETTLE_EVERY", every)
        repair = turn_repair.Repair()
        for i, turn in enumerate(turns):
            repair.add(i, *turn)
        return repair.result(1), len(repair.waiting)

    assert run(7) == run(10_000)


def test_order_of_edit_lists():
    rng = random.Random(4)
    for _ in range(500):
        shared = rng.choices("DIKR", k=rng.randint(0, 40))
        ends = []
        for _ in range(2):
            node = Edit(None, "")
            for name in shared + rng.choices("DIKR", k=rng.randint(0, 9)):
                node = Edit(node, name)
            ends.append(node)
        assert reads_first(*ends) == (ends[0].since(0) < ends[1].since(0))


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, None, None), (2, 7, "user", "a."), (2, 4, "user", "b."), (2, 4, "user", "b."), (None, 1, "user", "c.")]
    frame = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").selectExpr("*", "1 AS fault", "2 AS audit")
    got = {r.conv_id: r for r in repair_conversations(frame).collect()}
    assert got.keys() == {1, 2}
    assert (got[1].gaps, got[1].blank, got[1].audit, got[1].repaired_sha256) == (0, 2, "DD", hashlib.sha256(b"").hexdigest())
    assert (got[2].gaps, got[2].duplicate, got[2].illegal) == (2, 1, 2)
    assert repair_conversations(frame.limit(0)).count() == 0
