import random

import numpy as np
import pytest

from barsmith.llm import repeats
from barsmith.llm.suffixes import Induction


@pytest.mark.parametrize("depth", [3, 10, 100])
def test_suffixes_and_shared_prefixes(tmp_path, depth):
    rng = random.Random(depth)
    for k in range(150):
        text = bytes(rng.choice([b"ab", b"abcdefgh"][k % 2]) for _ in range(rng.randrange(1, 60)))
        text += text[: rng.randrange(60)] + text
        at, common = zip(*((list(a), list(c)) for a, c in Induction(np.frombuffer(text, np.uint8), depth, str(tmp_path))))
        heads = [text[i:i + depth] for x in at for i in x]
        assert heads == sorted(heads) and sorted(i for x in at for i in x) == list(range(len(text)))
        for x, shared in zip(at, common):
            for a, b, n in zip(x, x[1:], shared[1:]):
                a, b = text[a:a + depth], text[b:b + depth]
                assert a[:n] == b[:n] and (n == min(len(a), len(b)) or a[n] != b[n])


def brute(docs, length=100):
    seen, out = set(), {}
    for i, text in sorted(docs):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for a in range(len(data) - length + 1):
            s = data[a:a + length]
            if s in seen:
                gone[a:a + length] = True
            seen.add(s)
        spans = int((np.diff(np.r_[False, gone].astype(int)) == 1).sum())
        out[i] = (np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data), int(gone.sum()), spans)
    return out


def test_matches_brute_force(spark):
    rng = random.Random(4)
    say = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    parts = [say(n) for n in (99, 100, 101, 150, 400, 1000)] + ["x" * 400, "ab" * 200]
    docs = [(i, "".join(rng.choice(parts)[rng.randrange(3):] if rng.random() < 0.6 else say(rng.randrange(120)) for _ in range(rng.randrange(8)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, " " * 20_000), (203, " " * 9_000 + "end"), (-5, parts[5])]
    got = repeats.without_repeats(spark.createDataFrame([(*d, 1, b"") for d in docs], "doc_id long, text string, start int, data binary"))
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got.collect()} == brute(docs)


def test_repeated_rows_null_id_and_empty_table(spark):
    schema = "doc_id long, text string"
    assert repeats.without_repeats(spark.createDataFrame([], schema)).count() == 0
    text = "".join(map(str, range(100)))
    rows = repeats.without_repeats(spark.createDataFrame([(1, text), (1, text), (None, text[:150]), (1, "z" + text)], schema)).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed) for r in rows)[-1] == ("None", 150, 0)
    assert len(rows) == 4 and {r.n_removed for r in rows if r.n_bytes == 190} <= {150, 190}
