"""Conversation repair against a search over whole edit strings, on made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pyarrow as pa

from adwarehouse.llm import conversations

NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
ROLES = {"u": "user", "a": "assistant"}
# The turns in this file are made up for the tests.
SCHEMA = "conv_id bigint, turn int, role string, text string, position string, id int"


def plain_repair(rows: list[tuple]) -> tuple:
    """Cost, edits and result, comparing whole strings."""
    seen, faults = set(), []
    for _, role, text in rows:
        end = (text or "").rstrip(" \t\n\v\f\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    best = {}
    for i in range(len(rows), -1, -1):
        options = {state: [(0, "", "")] if i == len(rows) and state in (0, 3) else [] for state in NEXT}
        for state in NEXT if i < len(rows) else ():
            _, role, text = rows[i]
            late = 3 * (faults[i] == "truncated")
            ways = [(4, "D", "", state)]
            if faults[i] not in ("blank", "duplicate"):
                ways += [(late, "K", f"\n{role}:{text}", to) for r, to in NEXT[state].items() if (role or "")[:1] == r]
                ways += [(late + 3, "R", f"\n{ROLES[r]}:{text}", to) for r, to in NEXT[state].items() if r in ROLES]
            for cost, edit, line, to in ways:
                rest = best[i + 1, to]
                options[state].append((cost + rest[0], edit + rest[1], line + rest[2]))
        for _ in range(3):
            for state in NEXT:
                for r, to in NEXT[state].items():
                    if r in ROLES and options[to]:
                        cost, edits, lines = min(options[to])
                        options[state].append((cost + 3, "I" + edits, f"\n{ROLES[r]}:{lines}"))
        best |= {(i, state): min(found) for state, found in options.items()}
    cost, edits, lines = best[0, 0]
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return *counts, cost, edits, hashlib.sha256(lines[1:].encode()).hexdigest()


def made_up_turns() -> list[tuple]:
    rnd = random.Random(7)
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool"]
    texts = ["Yes.", "No!", "And then", "", " \n", None, "Why? ", "It is so.\t"]
    return [(conversation, turn, rnd.choice(roles), rnd.choice(texts) if rnd.random() < 0.5 else f"Turn {rnd.random()}.", "x", 1)
            for conversation in range(120) for turn in range(rnd.randint(1, 9))]


def by_conversation(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for conversation, turn, role, text, *_ in rows:
        groups[conversation].append((turn, role, text))
    order = lambda r: [(x is not None, x or type(x)()) if x is not None else (False,) for x in r]
    return {c: sorted(group, key=order) for c, group in groups.items()}


def test_repairs_are_the_cheapest_and_first_in_the_alphabet(spark):
    rows = made_up_turns()
    rows += [(500, k, ["user", "assistant"][k % 2], f"Turn {k}.", "x", 1) for k in range(3000) if k != 1501]  # one long conversation
    rows += [(501 + k, *r[1:]) for k in range(50) for r in rows if r[0] == 5]  # copies of one conversation
    rows += [(None, None, "user", "Hello.", "x", 1), (600, None, "user", "Hello.", "x", 1), (600, None, "user", "Hello.", "x", 1), (600, 4, "assistant", "Bye.", "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r[0]: r for r in conversations.repair_report(conversations.repair(table)).collect()}
    assert {c: (r.blank, r.duplicate, r.truncated, r.cost, r.audit, r.repaired_sha256) for c, r in found.items()} == {
        c: plain_repair(group) for c, group in by_conversation(rows).items()}
    assert (found[500].gaps, found[500].illegal, found[600].gaps) == (1, 1, 0)


def test_repaired_turns_carry_their_texts(spark):
    rows = [(1, 1, "user", "Hi.", "x", 1), (1, 2, "user", " ", "x", 1), (1, 3, "user", "And so", "x", 1), (1, 5, "user", "Why?", "x", 1)]
    found = conversations.repair(spark.createDataFrame(rows, SCHEMA)).orderBy("step").collect()
    assert [(r.edit, r.role, r.text, r.turn, r.fault, r.cost) for r in found] == [
        ("K", "user", "Hi.", 1, None, 11), ("D", "user", " ", 2, "blank", 11), ("D", "user", "And so", 3, "truncated", 7),
        ("R", "assistant", "Why?", 5, None, 3)]
    assert conversations.repair(spark.createDataFrame([], SCHEMA)).count() == 0


def test_common_endings_share_their_nodes(monkeypatch):
    made = []
    monkeypatch.setattr(conversations, "node", lambda letter, rest, make=conversations.node: made.append(letter) or make(letter, rest))
    tails = sorted(["auaus", "auau", "auaua", "auaua", "aUau"])
    batch = pa.record_batch({"id": list(range(5)), "tail": tails})
    rows = pa.Table.from_batches(conversations._edits([batch])).to_pylist()
    assert len(made) == len({t[:k] for t in tails for k in range(1, len(t) + 1)})
    assert {r["id"] for r in rows} == set(range(5))
