"""Repair of conversations, on turns made up for the tests."""

import hashlib
import random
import re

from marketlens.llm.conversation_repair import Audit, conversation_digests, repair

SCHEMA = "conv_id long, turn long, role string, text string, CONV_ID_ string, step string, audit string, _row string"


def cheapest(turns):
    """Cost, audit and repaired turns by keeping every audit of least cost as a plain string."""
    seen, faults = set(), []
    for role, text in turns:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
    steps = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    names = {"u": "user", "a": "assistant"}
    # By last initial and number of turns read: the cheapest (cost, audit, result), improved until nothing changes.
    best = {("", 0): (0, "", ())}
    waiting = [("", 0)]
    while waiting:
        state, i = waiting.pop()
        cost, audit, result = best[state, i]
        moves = [(new, i, cost + 2, "I", ((names[new], ""),)) for new in "ua" if steps.get((state, new))]
        if i < len(turns):
            role, text = turns[i]
            moves.append((state, i + 1, cost + 3, "D", ()))
            if faults[i] not in ("blank", "duplicate"):
                cut = faults[i] == "truncated"
                if steps.get((state, role[:1])):
                    moves.append((role[:1], i + 1, cost + cut, "K", ((role, text),)))
                moves += [(new, i + 1, cost + 2 + cut, "R", ((names[new], text),)) for new in "ua" if steps.get((state, new))]
        for new, j, c, edit, more in moves:
            option = (c, audit + edit, result + more)
            if (new, j) not in best or option[:2] < best[new, j][:2]:
                best[new, j] = option
                waiting.append((new, j))
    return faults, min((best[k, len(turns)] for k in ("", "a") if (k, len(turns)) in best), key=lambda x: x[:2])


def sha(turns):
    return hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()


def test_repair_equals_brute_force(spark):
    rng = random.Random(5)
    rows, wanted = [], {}
    for conv in range(150):
        turns = [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                  rng.choice(["Yes.", "No!", "Why?", "cut off", " ", "", f"Number {rng.random()}.", "Ends.\n"]))
                 for _ in range(rng.randrange(1, 12))]
        wanted[conv] = turns
        rows += [(conv, i * 2, r, t, "x", "y", "z", "k") for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    got = repair(spark.createDataFrame(rows, SCHEMA))
    digests = {r.conv_id: r.sha256 for r in conversation_digests(got.turns).collect()}
    audits = {r.conv_id: r for r in got.audits.collect()}
    assert audits.keys() == wanted.keys()
    for conv, turns in wanted.items():
        faults, (cost, audit, result) = cheapest(turns)
        a = audits[conv]
        assert (a.cost, a.audit) == (cost, audit), turns
        assert [a.blank, a.duplicate, a.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert a.gaps == len(turns) - 1
        assert a.illegal == sum(x[0][:1] + y[0][:1] not in ("su", "ua", "au") for x, y in zip(turns, turns[1:]))
        assert digests.get(conv, sha([])) == sha(result)


def test_odd_conversations(spark):
    rows = [(None, None, None, None), (None, 3, "user", "Hi."), (1, 1, None, "Text."), (2, None, "user", "A."),
            (2, None, "assistant", "B."), (3, 7, "user", "Same."), (3, 7, "user", "Same.")]
    got = repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    audits = {r.conv_id: (r.audit, r.gaps, r.blank, r.duplicate) for r in got.audits.collect()}
    # Turns without a number follow by role, so the assistant's comes first in conversation 2.
    assert audits == {None: ("DKI", 0, 1, 0), 1: ("D", 0, 0, 0), 2: ("IKKI", 0, 0, 0), 3: ("KDI", 0, 0, 1)}
    assert repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).audits.count() == 0


def test_long_conversation(spark):
    """One conversation of 20,000 turns that no structure fits, so that audits tie all along."""
    rows = [(1, i, "tool", f"Number {i}.") for i in range(20_000)]
    audit = repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).audits.first()
    assert audit.audit == "R" * 20_000 and audit.cost == 40_000


def test_audits_compare_like_strings():
    rng = random.Random(6)
    nodes = [Audit("", None, 0)]
    for _ in range(300):
        nodes.append(Audit(rng.choice("DIKR"), rng.choice(nodes), 0))
    for _ in range(3000):
        a, b = rng.choice(nodes), rng.choice(nodes)
        assert (a < b) == (str(a) < str(b))
