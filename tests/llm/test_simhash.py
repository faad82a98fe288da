import itertools

import numpy as np
import pytest
import xxhash

from barsmith.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps):
    ids = sorted(fps)
    root = {i: i for i in ids}
    for a, b in itertools.combinations(ids, 2):
        if bin(fps[a] ^ fps[b]).count("1") <= 3:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_documents_match_brute_force(spark):
    base = "one two three four five six seven eight nine ten"
    texts = [None, "", "  ", "Word", "word", "two words", base, base.upper(), base + " eleven", "É é x y z", "x " * 70_000] + [
        f"{base} {base} {base} {base} tail{i % 5}" for i in range(20)]
    rows = [(i, t, "clash", "k") for i, t in enumerate(texts)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp string, key string")).collect()
    fps = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == fps
    assert {r.doc_id: r.component_id for r in got} == plain_groups(fps)


@pytest.mark.parametrize("spread", [6, 64])
def test_links_keep_all_groups(spark, spread):
    rng = np.random.default_rng(spread)
    flips = [0 if i % 9 == 0 else sum(1 << int(b) for b in set(rng.integers(0, spread, 3))) for i in range(700)]
    fps = {i: 0x0123456789ABCDEF ^ f ^ (int(rng.integers(0, 4)) << 50) for i, f in enumerate(flips)}
    prints = spark.createDataFrame([(i, int(np.uint64(f).astype(np.int64))) for i, f in fps.items()], "doc_id long, fp long")
    from barsmith.llm.common import connected_components

    roots = {r.node: r.root for r in connected_components(simhash.near_links(prints)).collect()}
    want = plain_groups(fps)
    got = {i: roots.get(int(np.uint64(f).astype(np.int64)), int(np.uint64(f).astype(np.int64))) for i, f in fps.items()}
    assert len(set(want.values())) == len(set(got.values())) == len({(want[i], got[i]) for i in fps})


def test_empty_and_null_ids(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = simhash.near_duplicates(spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d")], "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in rows) == [("7", 7), ("7", 7), ("None", 7)]


def test_one_of_each_keeps_rows_whatever_their_columns_are_called(spark):
    docs = [(1, "one two three four", "a", 1), (1, "one two three four", "b", 2), (2, "one two three four", "c", 3), (None, "other words here now", "d", 4)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, own_key string, copy int")
    kept = simhash.one_of_each(frame)
    assert kept.columns == frame.columns
    rows = {tuple(r) for r in kept.collect()}
    assert rows <= set(docs) and len(rows) == 2 and docs[3] in rows
    assert simhash.one_of_each(frame.limit(0)).count() == 0
