"""Repaired conversations against a plain search of all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from paymart.llm import conversation_repair as repair
from paymart.llm.digests import joined_sha256

SCHEMA = "conv_id long, turn long, role string, text string, part int, at string, cost double"
BLANKS = " \t\n\x0b\x0c\r"


def _plain(rows):
    """Expected figures and repaired turns of one conversation."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    seen, faults = set(), []
    for _, role, text in rows:
        end = (text or "").rstrip(BLANKS)[-1:]
        faults.append("b" if not end else "d" if (role, text) in seen else "t" if end not in ".!?" else "")
        seen.add((role, text))
    initials = [(role or "")[:1] for _, role, _ in rows]

    @cache
    def best(i, state, inserted=0):
        """Least cost and edits of what follows; the state is the initials so far, cut to what matters."""
        ways = [(0, "", ())] if i == len(rows) and state in ("", "a") else []
        awaited = "a" if state == "u" else "u"
        name = {"u": "user", "a": "assistant"}[awaited]
        add = lambda cost, letter, turn, rest: ways.append((cost + rest[0], letter + rest[1], turn + rest[2]))
        if inserted < 3:
            add(5, "I", ((name, ""),), best(i, awaited, inserted + 1))
        if i < len(rows):
            _, role, text = rows[i]
            add(2, "D", (), best(i + 1, state))
            if faults[i] in ("", "t"):
                late = 5 * (faults[i] == "t")
                add(1 + late, "R", ((name, text),), best(i + 1, awaited))
                if initials[i] == awaited or (initials[i] == "s" and not state):
                    add(late, "K", ((role, text),), best(i + 1, initials[i]))
        return min(ways, default=(10**9, "", ()))

    cost, audit, turns = best(0, "")
    known = {t for t, _, _ in rows if t is not None}
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        "blank": faults.count("b"),
        "duplicate": faults.count("d"),
        "truncated": faults.count("t"),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest() if turns else None,
    }


def _conversations(rng, sizes):
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None, "USER"]
    texts = ["", " \x0b", None, "a.", "b!", "c? \n", "dé", "e, f", *[f"t{i}." for i in range(30)]]
    for conv, size in enumerate(sizes):
        for turn in range(size):
            role = rng.choice(roles) if rng.random() < 0.4 else "assistant" if turn % 2 else "user"
            yield conv, None if rng.random() < 0.05 else turn * rng.choice([1, 1, 2]), role, rng.choice(texts)


@pytest.mark.parametrize("part_bits", [18, 3])
def test_repairs_equal_those_of_a_plain_search(spark, monkeypatch, part_bits):
    monkeypatch.setattr(repair, "_RANGE", part_bits)
    rng = random.Random(part_bits)
    rows = {}
    for row in _conversations(rng, [*[rng.randint(1, 9) for _ in range(150)], 60, 100]):
        rows.setdefault((row[0], row[1], row[2]), row)
    frame = spark.createDataFrame([(*r, 1, "x", 0.0) for r in rows.values() for _ in range(2 if r[0] % 7 == 0 else 1)], SCHEMA)
    found = repair.repair_conversations(frame)
    texts = joined_sha256(found.turns, "conv_id", "place", F.concat_ws(":", "role", "text"))
    result = {r.conv_id: r.asDict() for r in found.conversations.join(texts, "conv_id", "left").collect()}
    groups = {}
    for r in rows.values():
        groups.setdefault(r[0], []).extend([r[1:]] * (2 if r[0] % 7 == 0 else 1))
    assert result.keys() == groups.keys()
    for conv, turns in groups.items():
        assert result[conv] == {"conv_id": conv, **_plain(turns)}, turns


def test_no_turns(spark):
    found = repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert (found.turns.count(), found.conversations.count()) == (0, 0)
