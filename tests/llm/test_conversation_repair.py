"""Conversation repair against an exhaustive search.  All turns are made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import random
import re

import pytest

from opslake.llm import conversation_repair as repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SPACES = " \t\n\v\f\r"


def plain(rows: list[tuple]) -> tuple:
    """Faults, cost, edits and repaired turns of one conversation, by trying all edits."""
    rows = sorted(((t, r or "", x or "") for _, t, r, x in rows), key=lambda r: (r[0] is not None, r))
    faults, seen = [], set()
    for _, role, text in rows:
        rest = text.strip(SPACES)
        faults.append("blank" if not rest else "duplicate" if (role, text) in seen else
                      "truncated" if rest[-1] not in ".!?" else "")
        seen.add((role, text))

    @functools.cache
    def best(i: int, out: str, added: int) -> tuple[int, str, tuple]:
        # `out` holds the roles of the last two turns at most, as all that matters.
        options = []
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", out):
            options.append((0, "", ()))
        if added < 3:
            for role in "ua":
                options.append((3, "I", ({"u": "user", "a": "assistant"}[role] + ":",), i, out + role, added + 1))
        if i < len(rows):
            role, text, fault = *rows[i][1:], faults[i]
            options.append((4, "D", (), i + 1, out, 0))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                if role[:1]:
                    options.append((more, "K", (f"{role}:{text}",), i + 1, out + role[0], 0))
                for new in ("user", "assistant"):
                    options.append((3 + more, "R", (f"{new}:{text}",), i + 1, out + new[0], 0))
        found = []
        for cost, edit, lines, *then in options:
            if then:
                if not re.fullmatch("s?(ua)*u?", then[1]):
                    continue
                then[1] = then[1] if len(then[1]) < 4 else then[1][:-2]
                rest = best(*then)
                cost, edit, lines = cost + rest[0], edit + rest[1], lines + rest[2]
            found.append((cost, edit, lines))
        return min(found, default=(1 << 40, "", ()))

    cost, audit, lines = best(0, "", 0)
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, lines)


def random_conversations(seed: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for conversation in [*range(150), None]:
        for turn in range(rng.randint(1, 9)):
            rows.append((conversation, rng.choice([turn, turn, turn + 3, None]),
                         rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                         rng.choice(["Yes.", "No! \n", "Why?", "cut off", "Sure.", "One.", "Two.", " \t", "", None])))
            if rng.random() < 0.2:
                rows.append(rows[-1])
    return rows


@pytest.mark.parametrize("block", [4096, 3])
def test_repairs_are_the_cheapest(spark, monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    rows = random_conversations(block)
    numbered = repair.number_turns(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS place", "2 AS cost"))
    plans = repair.plan(numbered)
    repaired = repair.apply(numbered, plans)
    found = {r.conversation: [r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit] for r in plans.collect()}
    lines: dict = {key: [] for key in found}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        lines[r.conversation].append(f"{r.role}:{r.text}")
    expected = {key: plain([r for r in rows if r[0] == key]) for key in {r[0] for r in rows}}
    assert {key: (*value, tuple(lines[key])) for key, value in found.items()} == expected
    sums = {r.conversation: r.sha256 for r in repair.digests(repaired).collect()}
    assert sums == {key: hashlib.sha256("\n".join(x).encode()).hexdigest() for key, x in lines.items() if x}


def test_a_long_run_and_no_turns(spark):
    rows = [(1, i, "user", f"Again {i}.") for i in range(5000)]
    numbered = repair.number_turns(spark.createDataFrame(rows, SCHEMA))
    found = repair.plan(numbered).first()
    assert (found.cost, found.audit) == (7500, "KR" * 2500) and found.illegal == 4999
    none = repair.number_turns(spark.createDataFrame([], SCHEMA))
    assert repair.digests(repair.apply(none, repair.plan(none))).count() == 0
