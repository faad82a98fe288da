import random

import pytest
from pyspark.sql import functions as F

from barsmith.functions.windows import round_half_even
from barsmith.operators import graph, text


def test_terms_of_any_characters_are_found(spark):
    terms = ["SHORT SQUEEZE", "BF-B", "BRK.B", "^MKT", "BUY", "DON'T"]
    dictionary = spark.createDataFrame([(t, "symbol", t) for t in terms], "key string, kind string, value string")
    rows = {1: "A short squeeze in BF-B!", 2: "brk.b, (^mkt) and buy", 3: "shorts squeeze BF-BX abrk.b buyer", 4: None, 5: "Don't buy-in", 6: "short  squeeze"}
    items = spark.createDataFrame(list(rows.items()), "id long, body string")
    got = {(r.id, r.value) for r in text.match_terms(items, "id", F.col("body"), dictionary).collect()}
    assert got == {(1, "SHORT SQUEEZE"), (1, "BF-B"), (2, "BRK.B"), (2, "^MKT"), (2, "BUY"), (5, "DON'T"), (5, "BUY")}


def test_rounding_goes_by_the_exact_value(spark):
    rng = random.Random(2)
    values = [0.0, 1.0, -1.0, 0.5, 0.0625, 0.3325, 0.0005, 0.1235, 2.675, -0.33250000000000002] + [
        sign * (2 * rng.randrange(1000) + 1) / 2000 + jitter for sign in (1, -1) for jitter in (0, 1e-17, 1e-9) for _ in range(300)]
    values += [rng.random() for _ in range(500)]
    frame = spark.createDataFrame([(v,) for v in values], "x double")
    for places in (3, 4):
        got = [r[0] for r in frame.select(round_half_even(F.col("x"), places)).collect()]
        assert got == [round(v, places) for v in values]


def test_reply_cycles_have_no_depth(spark):
    rows = [("a", "t3_p"), ("b", "t1_a"), ("c", "t1_b"), ("x", "t1_y"), ("y", "t1_x"), ("z", "t1_x"), ("s", "t1_s"), ("m", "t1_gone"), ("n", None)]
    rows += [(f"k{i}", f"t1_k{i - 1}" if i else "t3_p") for i in range(40)]
    got = {r.comment_id: r.depth for r in graph.reply_depth(spark.createDataFrame(rows, "comment_id string, parent_id string")).collect()}
    assert got == {"a": 1, "b": 2, "c": 3, **dict.fromkeys("xyzsmn")} | {f"k{i}": i + 1 for i in range(40)}
