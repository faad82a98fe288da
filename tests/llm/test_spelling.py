import random
from collections import Counter

import pytest

from barsmith.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted([a, b], key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(n, ratio=10):
    forms = {}
    for w in n:
        others = [v for v in n if near(w, v)]
        best = min(others, key=lambda v: (-n[v], v), default=None)
        forms[w] = (len(others), best if best and n[best] >= ratio * n[w] else None)
    out = {}
    for w in n:
        root = w
        while forms[root][1]:
            root = forms[root][1]
        out[w] = (n[w], *forms[w], n.get(forms[w][1]), root)
    return out


@pytest.mark.parametrize("alphabet, cell", [("ab", 40), ("abcdeé×", 30), ("abcdefghijklmnopqrstuvwxyz", 50_000)])
def test_equals_brute_force(spark, monkeypatch, alphabet, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    monkeypatch.setattr(spelling, "LEAF", 8)
    rng = random.Random(3)
    words = {"".join(rng.choice(alphabet) for _ in range(rng.randrange(5, 9))) for _ in range(250)}
    for w in list(words):  # made-up misspellings, and misspellings of these
        for _ in range(2):
            k = rng.randrange(len(w))
            w = rng.choice([w[:k] + w[k + 1:], w[:k] + rng.choice(alphabet) + w[k:], w[:k] + rng.choice(alphabet) + w[k + 1:]])
            words.add(w)
    n = {w: 10 ** rng.randrange(5) * rng.randrange(1, 4) for w in words} | {"a" * 5000: 3, "a" * 4999: 90}
    rows = spelling.spelling_variants(spark.createDataFrame([*n.items(), ("", 5)], "word string, n long").repartition(3)).collect()
    want = brute_force(n)
    assert len(rows) == len(want)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows} == want
    assert sum(x[2] is not None for x in want.values()) > 20


def test_words_are_runs_of_letters_in_whole_texts(spark):
    texts = [None, "", "short words only", "Éclairs ÉCLAIRS éclairs", "naïveté1naïveté NAïVETé", "x" * 9999, "x" * 9999 + "-x"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert got == {"Éclairs": 2, "naïveté": 3, "x" * 9999: 2}
    assert Counter(spelling.word_counts(docs, least=1).toPandas().word)["éclairs"] == 1


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
