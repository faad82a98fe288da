import re

import pytest

from barsmith.llm import mixing


def plain_targets(sizes, weights, most=3):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, target = sum(sizes.values()), set(names), {}
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: share * weight[s] for s in free}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over
    return target


def check(rows, docs, weights=(5, 2, 1)):
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, _, t in docs}
    sizes = {}
    for i, s, _ in docs:
        sizes[s] = sizes.get(s, 0) + size[i]
    want = plain_targets(sizes, weights)
    assert len(rows) == len(docs)
    longest = max(size.values())
    for s in sizes:
        own = [r for r in rows if r.source == s]
        assert all(r.source_size == sizes[s] and r.target == pytest.approx(want[s]) for r in own)
        assert all(r["size"] == size[r.doc_id] and r.taken in {k * size[r.doc_id] for k in range(4)} for r in own)
        assert abs(sum(r.taken for r in own) - want[s]) <= 2 * longest
    assert sum(r.taken for r in rows) <= sum(size.values())


def test_sources_reach_their_targets(spark):
    docs = [(i, None if i % 11 == 0 else ["a", "B", "é", "", "z"][i * i % 5] if i % 3 else "a", "w x " * (i % 23) + "\n\t") for i in range(900)]
    docs += [(900, "tiny", "one"), (901, "void", None), (902, "void", "")]
    frame = spark.createDataFrame([(*d, 7, 1) for d in docs], "doc_id long, source string, text string, size int, target int")
    rows = mixing.mix(frame).collect()
    check(rows, docs)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(frame.repartition(5)).collect()))


def test_repeated_rows_null_ids_and_empty_table(spark):
    schema = "doc_id long, source string, text string"
    assert mixing.mix(spark.createDataFrame([], schema)).count() == 0
    rows = mixing.mix(spark.createDataFrame([(1, "a", "x y")] * 3 + [(None, None, "x y"), (None, None, None)], schema)).collect()
    assert len(rows) == 5 and sum(r.taken for r in rows) <= 8
    assert mixing.mix(spark.createDataFrame([(1, "a", ""), (2, "b", None)], schema)).agg({"taken": "sum"}).first()[0] == 0


def test_rows_come_unchanged_as_often_as_taken(spark):
    docs = [(i if i % 7 else None, None if i % 5 == 0 else "ab"[i % 2], "w " * (1 + i % 4), i, i) for i in range(200)] + [(-1, "", "w w", 0, 0), (0, "a", "w", 0, 0)]
    frame = spark.createDataFrame(docs, "doc_id long, source string, text string, nth int, words int")
    taken, got = {}, {}
    for r in mixing.mix(frame).collect():
        taken[r.doc_id, r.source, r["size"]] = taken.get((r.doc_id, r.source, r["size"]), 0) + r.taken // r["size"]
    rows = mixing.mixed(frame).collect()
    assert {tuple(r) for r in rows} <= set(docs) and mixing.mixed(frame).columns == frame.columns
    for r in rows:
        got[r.doc_id, r.source, len(r.text.split())] = got.get((r.doc_id, r.source, len(r.text.split())), 0) + 1
    assert got == {k: n for k, n in taken.items() if n}
