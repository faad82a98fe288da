import hashlib
import random
import re

import pytest

from barsmith.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, id int"


def repaired(rows):
    """Every way to edit ``(turn, role, text)`` rows, kept only by state: the cheapest, then alphabetically first."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults, marks = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        mark = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else ""
        seen.add((role, text))
        marks.append(mark)
        if mark:
            faults[mark] += 1
    best = {"": (0, "", ())}  # by the initials' last letter

    def better(ways, initial, way):
        legal = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}
        if initial is None or way[3] in legal.get(initial, ()):
            state = way[3] if initial is None else initial
            if state not in ways or way[:3] < ways[state]:
                ways[state] = way[:3]

    def inserted(best):
        for _ in range(3):
            ways = dict(best)
            for state, (cost, audit, out) in best.items():
                for role in ("user", "assistant"):
                    better(ways, role[0], (cost + 3, audit + "I", out + (f"{role}:",), state))
            best = ways
        return best

    for (_, role, text), mark in zip(rows, marks):
        ways = {}
        for state, (cost, audit, out) in inserted(best).items():
            better(ways, None, (cost + 4, audit + "D", out, state))
            if mark not in ("blank", "duplicate"):
                more = 3 * (mark == "truncated")
                better(ways, role[:1], (cost + more, audit + "K", out + (f"{role}:{text}",), state))
                for other in ("user", "assistant"):
                    better(ways, other[0], (cost + more + 3, audit + "R", out + (f"{other}:{text}",), state))
        best = ways
    best = inserted(best)
    cost, audit, out = min(best[s] for s in ("", "a") if s in best)
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.mark.parametrize("chunk", [3, 4096])
def test_equals_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(repair, "CHUNK", chunk)
    rng = random.Random(11)
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why?", "other words.", "more\n", "one. \t"]  # made-up turns
    turns = []
    for conv in range(300):
        for _ in range(rng.choice([1, 2, 3, 5, 8, 30])):
            row = (conv, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(texts) + rng.choice(["", "", str(rng.randrange(99)), "."]), 1)
            turns += [row] * rng.choice([1, 1, 1, 1, 3])
    known = spark.createDataFrame([(c,) for c in [*range(301), 5]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repair.repair_report(spark.createDataFrame(turns, SCHEMA).repartition(4), known).collect()}
    assert len(got) == 301
    for conv in range(301):
        assert got[conv] == repaired([t[1:4] for t in turns if t[0] == conv]), conv


def test_edits_name_what_remains(spark):
    turns = [(1, 0, "assistant", "Hello.", 0), (1, 1, "user", "Hi.", 0), (1, 1, "user", "Hi.", 0)]
    steps, _ = repair.repaired(spark.createDataFrame(turns, SCHEMA))
    kept = [(r.edit, r.times, r.role, r.text) for r in steps.orderBy("id", "step").collect()]
    assert kept == [("I", 1, "user", ""), ("K", 1, "assistant", "Hello."), ("K", 1, "user", "Hi."), ("D", 1, None, None), ("I", 1, "assistant", "")]


def test_long_conversation_in_chunks_equals_one_chunk(spark, monkeypatch):
    rng = random.Random(2)
    turns = [(None, i, rng.choice(["user", "assistant"]), f"Turn {i}{rng.choice(['.', ''])}", 0) for i in range(5000)]
    assert re.fullmatch("[DIKR]+", (one := repair.repair_report(*[spark.createDataFrame(turns, SCHEMA)] * 2).first()).audit)
    monkeypatch.setattr(repair, "CHUNK", 100)
    assert repair.repair_report(*[spark.createDataFrame(turns, SCHEMA)] * 2).first() == one


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair.repair_report(empty, empty).count() == 0
    only = repair.repair_report(empty, spark.createDataFrame([(7,)], "conv_id long")).first()
    assert tuple(only) == (7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
