"""Repair of transcripts against a search through all edits, on small conversations made up for the tests."""

import random
import re
from hashlib import sha256
from itertools import groupby

import pytest

from tillpoint.llm.conversations import audit_conversations, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, held string"


def cheapest(turns):
    """Least (cost, edits) with the kept roles, by breadth: states are whole role strings that may still become legal."""
    legal_start = re.compile(r"s?(ua)*u?")
    states = {"": (0, "", ())}

    def insert(states):
        for _ in range(3):
            for said, (cost, edits, kept) in list(states.items()):
                for r, name in (("u", "user"), ("a", "assistant")):
                    if legal_start.fullmatch(said + r):
                        way = (cost + 2, edits + "I", (*kept, f"{name}:"))
                        states[said + r] = min(states.get(said + r, way), way)
        return states

    for role, text, must_go, truncated in turns:
        after = {}
        for said, (cost, edits, kept) in insert(states).items():
            ways = [(said, (cost + 3, edits + "D", kept))]
            if not must_go:
                ways += [(said + (role[:1] or "?"), (cost + truncated, edits + "K", (*kept, f"{role}:{text}")))]
                ways += [(said + n[0], (cost + 2 + truncated, edits + "R", (*kept, f"{n}:{text}"))) for n in ("user", "assistant")]
            for now, way in ways:
                if legal_start.fullmatch(now) and (now == said or len(now) > len(said)):
                    after[now] = min(after.get(now, way), way)
        states = after
    return min(way for said, way in insert(states).items() if re.fullmatch(r"(s?(ua)+)?", said))


def expected(rows):
    out = []
    order = lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, *(" " if v is None else v for v in r[2:]))
    for conversation, group in groupby(sorted(rows, key=order), key=lambda r: r[0]):
        group = [(t, r if r is not None else " ", x if x is not None else " ") for _, t, r, x in group]
        seen, turns, faults = set(), [], [0, 0, 0]
        for _, role, text in group:
            said = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = 0 if not said else 1 if (role, text) in seen else 2 if said[-1] not in ".!?" else None
            seen.add((role, text))
            if fault is not None:
                faults[fault] += 1
            turns.append((role, text, fault in (0, 1), fault == 2))
        numbers = {t for t, _, _ in group if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(group, group[1:]))
        cost, edits, kept = cheapest(turns)
        out.append((conversation, gaps, *faults, illegal, cost, edits, sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "Why?", "cut off", "née", " \n", "", None, "Fine. \t"]
    made = [(c if c else None, draw.choice([t, t, t + 1, None]), draw.choice(roles), draw.choice(texts) if draw.random() < 0.5 else f"Turn {t}.")
            for c in range(300) for t in range(draw.randrange(1, 8))]
    return made + made[:40]


@pytest.mark.parametrize("piece_bytes", [16 << 20, 250])
def test_audit_equals_a_search_of_all_edits(spark, rows, piece_bytes):
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    assert sorted((tuple(r) for r in audit_conversations(turns, piece_bytes).collect()), key=str) == expected(rows)


def test_repaired_turns_are_those_of_the_audit(spark, rows):
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    repaired = {}
    for r in sorted(repair_turns(turns, 250).collect(), key=lambda r: r.turn):
        assert r.turn == len(repaired.setdefault(r.conv_id, []))
        repaired[r.conv_id].append(f"{r.role}:{r.text}")
    for conversation, *_, digest in expected(rows):
        assert sha256("\n".join(repaired.get(conversation, [])).encode()).hexdigest() == digest


def test_long_conversation_and_empty_table(spark):
    turns = spark.range(30000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    row = audit_conversations(turns, 100_000).first()
    assert (row.cost, row.illegal, row.audit) == (0, 0, "K" * 30000)
    assert audit_conversations(turns.limit(0)).collect() == []
