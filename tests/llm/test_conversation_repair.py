"""Conversation repair against all possible edits of short made-up conversations."""

import itertools
import random
import re

import pytest

from feedpulse.llm import conversation_repair
from feedpulse.llm.conversation_repair import cheapest_repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, block string, fault int"


def brute(turns):
    """(cost, audit, repaired turns) of the best of all edits, with up to two inserted turns in a place.

    ``turns`` holds (role, text, fault).
    """
    inserts = [()] + [(x,) for x in "ua"] + list(itertools.product("ua", repeat=2))
    names = {"u": "user", "a": "assistant"}
    per_turn = []
    for role, text, fault in turns:
        extra = 3 if fault == "truncated" else 0
        ways = [(4, "D", ())]
        if fault not in ("blank", "duplicate"):
            ways += [(extra, "K", ((role, text),)), *((extra + 3, "R", ((names[r], text),)) for r in "ua")]
        per_turn.append([(3 * len(i) + c, "I" * len(i) + a, tuple((names[r], "") for r in i) + out) for i in inserts for c, a, out in ways])
    per_turn.append([(3 * len(i), "I" * len(i), tuple((names[r], "") for r in i)) for i in inserts])
    best = None
    for edits in itertools.product(*per_turn):
        cost, audit = sum(e[0] for e in edits), "".join(e[1] for e in edits)
        if best is None or (cost, audit) < best[:2]:
            out = [x for e in edits for x in e[2]]
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in out)):
                best = cost, audit, out
    return best


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        last = text.rstrip(" \t\n\x0b\f\r")[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated")
        seen.add((role, text))
    return out


@pytest.fixture(scope="module")
def conversations():
    """Made-up turns of up to three per conversation, with odd roles, nulls, ties and repeated rows."""
    rng = random.Random(3)
    roles = ["user", "assistant", "system", "user", "assistant", None, "tool", ""]
    texts = ["Hi.", "Yes! ", "cut off", " \t", "", None, "Hi.", "Well?\n"]
    out = {i: [(rng.choice([None, 0, 1, 2, 5]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 3))]
           for i in range(150)}
    out[None] = [(0, "assistant", "Hi.")]
    out[1000] = [(0, "user", "sent twice"), (0, "user", "sent twice"), (1, "assistant", "Yes.")]
    return out


def test_repairs_equal_search_through_all_edits(spark, conversations, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", 2)
    rows = [(c, *t, "x", 1) for c, turns in conversations.items() for t in turns]
    reports, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    reports = {r.conv_id: r for r in reports.collect()}
    assert reports.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns),
                       key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
        found, faulty = reports[conv_id], faults(turns)
        cost, audit, out = brute([(r, x, f) for (_, r, x), f in zip(turns, faulty, strict=True)])
        assert (found.cost, found.audit, texts.get(conv_id, [])) == (cost, audit, out), turns
        assert (found.blank, found.duplicate, found.truncated) == tuple(faulty.count(f) for f in ("blank", "duplicate", "truncated"))
        initials = [r[:1] for _, r, _ in turns]
        assert found.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        numbers = [t for t, *_ in turns if t is not None]
        assert found.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)


def test_long_conversation():
    cost, steps = cheapest_repair("s" + "ua" * 20000 + "u")
    assert (cost, "".join(steps)) == (3, "K" * 40002 + "A")


def test_empty_table(spark):
    reports, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert reports.count() == repaired.count() == 0
