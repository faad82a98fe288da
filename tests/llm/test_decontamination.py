import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest

from barsmith.llm.decontamination import Shingles, contamination, shingle_filter


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items):
    out = {}
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(13, len(p))
            for a in range(len(p) - n + 1) if n else ():
                for b in range(len(w) - n + 1):
                    if w[b:b + n] == p[a:a + n]:
                        hit |= set(range(b, b + n))
                        found.add(str(item))
        out[i] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(3)
    pool = ["the", "of", "Ünd", "x1", "to", "a", "run", "É"]
    say = lambda n: " ".join(rng.choice(pool) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([30, 30, 13, 14, 4, 5, 12, 1, 0, 40])] + [(10, None), (11, "the " * 20), (2, "run RUN, run-run"), (12, "Only.In items")]
    docs = [(i, say(rng.randrange(60))) for i in range(40)] + [(40, None), (41, ""), (42, "the " * 50), (43, "..."), (44, "only in ITEMS; " + say(200))]
    for k in range(30):
        p = words(items[rng.choice([0, 1, 9, 2, 3])][1])
        docs.append((50 + k, say(rng.randrange(5)) + " " + " ,".join(p[rng.randrange(5):rng.randrange(10, 40)]) + "! " + say(rng.randrange(300))))
    got = contamination(spark.createDataFrame([(*d, "h") for d in docs], "doc_id long, text string, hash string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: tuple(r)[2:] for r in got.collect()} == brute(docs, items)


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string")
    docs = spark.createDataFrame([(5, "alpha beta gamma"), (5, "alpha beta gamma"), (5, "other"), (None, "alpha beta gamma")], "doc_id long, text string")
    assert contamination(none, items).count() == 0
    assert sorted(r.n_hit for r in contamination(docs, items).collect()) == [0, 3, 3, 3]
    assert [r.n_hit for r in contamination(docs, items.limit(0)).collect()] == [0] * 4


@pytest.mark.parametrize("words", [1_000, 100_000, 1_000_000])
def test_filter_keeps_its_own_shingles_and_few_others_at_any_size(spark, words):
    rng = np.random.default_rng(words)
    text = lambda n: " ".join(map(str, rng.integers(0, 10**9, n)))
    own, other = (Shingles(text(n)).hashes(5) for n in (words, 200_000))
    known = shingle_filter(spark.createDataFrame(pd.DataFrame({"hash": own.view(np.int64), "k": 5})))
    assert known.lengths == [5] and len(known.passing(own)) == len(own)
    assert len(known.passing(other)) < 0.001 * len(other)
