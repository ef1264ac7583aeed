"""Conversation repair against a search over all edits; the conversations are made up for the test."""

from __future__ import annotations

import functools
import hashlib
import random
import re
from collections import defaultdict

from spamsift.llm import turn_repair

TURNS = "conv_id long, turn long, role string, text string, fault string"


def made_up_turns() -> list[tuple]:
    """Short conversations of any roles, with nulls, repeats, blanks, cut texts and turns of one number."""
    draw = random.Random(5)
    rows = []
    for conv_id in range(400):
        for number in range(draw.randint(1, 7)):
            turn = draw.choice([number, number, number, number + 2, None])
            role = draw.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""])
            text = draw.choice([f"Yes {number}.", f"No {number}? ", "Well!", "Well!", "cut off", " \n", "", None])
            rows.append((conv_id, turn, role, text, "x"))
    return [*rows, (None, 0, "user", "Hi.", "x"), (None, 1, "assistant", "Ho.", "x"), (900, 0, "system", "long. " * 50_000, "x")]


def plainly(turns: list[tuple]) -> tuple:
    """Gaps, fault counts, illegal neighbours, cost, audit and digest of one conversation, trying all edits."""
    rows = sorted([(t, " " if r is None else r, " " if x is None else x) for _, t, r, x, _ in turns],
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    numbers = {row[0] for row in rows} - {None}
    faults, seen = [], set()
    for _, role, text in rows:
        ink = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not ink else "duplicate" if (role, text) in seen else "truncated" if ink[-1] not in ".!?" else None)
        seen.add((role, text))

    @functools.cache
    def best(at: int, roles: str, inserts: int) -> tuple | None:
        """The cheapest (cost, audit, roles and texts) from a turn on, after the last two initials left."""
        options = []
        if inserts < 3:
            for role in ("user", "assistant"):
                options.append((5, "I", role, "", at, inserts + 1))
        if at == len(rows):
            if roles in ("", "ua"):
                return 0, "", ()
        else:
            _, role, text = rows[at]
            options.append((2, "D", None, None, at + 1, 0))
            if faults[at] not in ("blank", "duplicate"):
                more = 5 if faults[at] else 0
                options += [(more, "K", role, text, at + 1, 0), (1 + more, "R", "user", text, at + 1, 0),
                            (1 + more, "R", "assistant", text, at + 1, 0)]
        found = []
        for cost, edit, role, text, onward, number in options:
            after = roles if role is None else (roles + (role[:1] or "?"))[-2:]
            if role is not None and after not in ("s", "u", "su", "ua", "au"):
                continue
            if role is not None and role[:1] == "s" and roles:
                continue
            if rest := best(onward, after, number):
                found.append((cost + rest[0], edit + rest[1], ((role, text), *rest[2]) if role is not None else rest[2]))
        return min(found, key=lambda way: way[:2], default=None)

    cost, audit, left = best(0, "", 0)
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(name) for name in ("blank", "duplicate", "truncated")], sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest())


def test_repairs_are_the_cheapest_of_all_and_least_in_ascii(spark):
    rows = made_up_turns()
    by_conversation = defaultdict(list)
    for row in rows:
        by_conversation[row[0]].append(row)
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    ids = turns.unionByName(spark.createDataFrame([(901, 0, "user", "All turns lost.", "x")], TURNS))
    got = {row[0]: tuple(row)[1:] for row in turn_repair.repair_report(turns, ids).collect()}
    lost = got.pop(901)
    assert lost == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    expected = {conv_id: plainly(own) for conv_id, own in by_conversation.items()}
    assert {i: (got[i], expected[i]) for i in expected if got.get(i) != expected[i]} == {} and len(got) == len(expected)


def test_repaired_turns_are_left_in_order(spark):
    rows = [(1, 0, "user", "Hello there.", ""), (1, 1, "user", "Hi.", ""), (1, 2, "assistant", "cut off", ""), (1, 3, "user", "Bye.", "")]
    edits = turn_repair.repaired(spark.createDataFrame(rows, TURNS)).collect()
    assert "".join(e.edit for e in edits) == "DKDR"
    assert [(e.role, e.text) for e in edits if e.role] == [("user", "Hi."), ("assistant", "Bye.")]
    assert turn_repair.repaired(spark.createDataFrame([], TURNS)).count() == 0


def test_certain_edits_leave_memory():
    repair, waiting, most = turn_repair.Repair(), 0, 0
    for number in range(20_000):
        waiting += 1
        waiting -= sum(turn is not None for _, _, turn, _ in repair.read((("user", "assistant")[number % 2], None, number, "")))
        most = max(most, waiting)
    assert most <= 8 and sum(1 for _ in repair.finish()) <= 8
