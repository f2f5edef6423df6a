"""Conversation repair against trying every possible edit, in Python and through Spark."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from amicus.llm import conversation_repair as cr

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(rows):
    """(cost, edits) by trying all edits of all rows, with up to two insertions before each and at the end."""
    best = None
    options = []
    for _, fault in rows:
        edits = "D" if fault in ("blank", "duplicate") else "KRD"
        options.append(["I" * i + e for i in range(3) for e in edits])
    for edits in product(*options, ["", "I", "II"]):
        roles, cost, audit = "", 0, "".join(edits)
        at = iter(rows)
        for edit in audit:
            if edit == "I":
                roles += "a" if roles[-1:] == "u" else "u"
                cost += 2
                continue
            initial, fault = next(at)
            if edit == "D":
                cost += 3
                continue
            roles += initial if edit == "K" else "a" if roles[-1:] == "u" else "u"
            cost += (edit == "R") * 2 + (fault == "truncated")
        if SOUND.fullmatch(roles) and (best is None or (cost, audit) < best):
            best = cost, audit
    return best


def repaired(rows):
    search, edits = cr.Repair(), []
    for initial, fault in rows:
        edits += search.add(initial, fault)
    return "".join(edits + search.end())


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(5)
    for _ in range(400):
        faults = rng.choice([[None], [None, "truncated"], [None, "blank", "duplicate", "truncated"]])
        rows = [(rng.choice("ssuuaat" if rng.random() < 0.8 else "t"), rng.choice(faults)) for _ in range(rng.randrange(5))]
        assert repaired(rows) == cheapest(rows)[1], rows


def test_edits_leave_memory_once_they_are_final():
    search, longest, open_rows = cr.Repair(), 0, 0
    rng = random.Random(1)
    for i in range(5000):
        initial = "ua"[i % 2] if rng.random() < 0.9 else rng.choice("sua")
        open_rows += 1 - len(search.add(initial, rng.choice([None] * 9 + ["blank", "truncated"])))
        longest = max(longest, open_rows)
    assert longest < 50


def plain_report(rows):
    """The report of one conversation's rows, by trying all edits."""
    rows = sorted(((t is not None, t or 0, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    seen, marked = set(), []
    for _, _, role, text in rows:
        inked = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not inked else "duplicate" if (role, text) in seen else None if inked[-1] in ".!?" else "truncated"
        seen.add((role, text))
        marked.append((role[:1] or "-", fault))  # a role without letters is none that may stay
    cost, audit = cheapest(marked)
    turns = {t for there, t, _, _ in rows if there}
    lines, last, at = [], "", iter(rows)
    for edit in audit:
        _, _, role, text = next(at) if edit != "I" else (0, 0, "", "")
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            last = role[:1]
            lines.append(f"{role}:{text}")
    initials = [i for i, _ in marked]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *[sum(f == fault for _, f in marked) for fault in ("blank", "duplicate", "truncated")],
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        audit,
        sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.mark.parametrize("waiting", [cr.WAITING_BYTES, 300])
def test_reports_agree_with_trying_all_edits(spark, monkeypatch, waiting):
    """Made-up chat turns: odd roles, null and blank texts, repeated rows and turns."""
    monkeypatch.setattr(cr, "WAITING_BYTES", waiting)
    rng = random.Random(8)
    texts = ["Yes.", "No!", "Why? \n", "and then", "", None, " \t", "é…", "Ünï."]
    roles = ["user", "assistant", "system", "user", "assistant", None, "", "tool", "User"]
    talks = {
        key: [(rng.choice([None, *range(7)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 6))]
        for key in [None, *range(40)]
    }
    rows = [(key, *row, "extra") for key, talk in talks.items() for row in talk]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, edit string")
    found = {r.conv_id: tuple(r)[1:] for r in cr.repair_reports(table).collect()}
    assert found == {key: plain_report(talk) for key, talk in talks.items()}


def test_texts_wait_on_disk_in_order(monkeypatch):
    monkeypatch.setattr(cr, "WAITING_BYTES", 100)
    waiting, out = cr._Waiting(), []
    for i in range(50):
        waiting.push((i,), 30)
        if i % 3 == 2:
            out.append(waiting.pop()[0])
    out += [waiting.pop()[0] for _ in range(50 - len(out))]
    assert out == list(range(50))


def test_empty_table_stays_empty(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert cr.repair_conversations(none).isEmpty()
    assert cr.repair_reports(none).isEmpty()
