"""Text operators: cleaning, whole-word matching and valence scores on rows built here."""

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsmith.functions.text import clean_text
from barsmith.operators import text as tx
from barsmith.operators.polarity import polarity_subjectivity

# Sentences with known valence scores under a two-word lexicon (good = 1.9, bad = -2.5).
GOLDEN = [
    ("The book was good.", 0.4404),
    ("The book was kind of good.", 0.3832),
    ("The movie was bad.", -0.5423),
    ("Very bad movie.", -0.5849),
    ("Sentiment analysis has never been good.", -0.3412),
    ("Sentiment analysis with VADER has never been this good.", 0.5228),
]


def test_golden_compound(spark):
    lex = spark.createDataFrame([("good", 1.9), ("bad", -2.5)], "term string, valence double")
    items = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(GOLDEN)], "id int, text string")
    got = {r["id"]: r["compound"] for r in tx.valence_scores(items, "id", F.col("text"), lex).collect()}
    for i, (_, want) in enumerate(GOLDEN):
        assert got[i] == pytest.approx(want, abs=1e-4), GOLDEN[i]


def test_null_and_empty_text_score_zero(spark):
    lex = spark.createDataFrame([("good", 1.9)], "term string, valence double")
    items = spark.createDataFrame([(1, None), (2, ""), (3, "a b")], "id int, text string")
    rows = tx.valence_scores(items, "id", F.col("text"), lex).collect()
    assert len(rows) == 3
    for r in rows:
        assert (r["compound"], r["positive"], r["negative"], r["neutral"]) == (0.0, 0.0, 0.0, 0.0)


def test_but_and_repeated_word(spark):
    lex = spark.createDataFrame([("good", 1.9), ("bad", -2.5)], "term string, valence double")
    items = spark.createDataFrame([(1, "good but bad"), (2, "not good and good")], "id int, text string")
    got = {r["id"]: r for r in tx.valence_scores(items, "id", F.col("text"), lex).collect()}
    import math

    s = 1.9 * 0.5 + -2.5 * 1.5
    assert got[1]["compound"] == pytest.approx(round(s / math.sqrt(s * s + 15), 4), abs=1e-9)
    # The second 'good' reuses the negated context of the first one.
    s2 = 2 * 1.9 * -0.74
    assert got[2]["compound"] == pytest.approx(round(s2 / math.sqrt(s2 * s2 + 15), 4), abs=1e-9)


def test_clean_text_steps(spark):
    # Made-up post text for the test.
    rows = [("Check https://x.example/a?b=1 NOW @trader_1 !!  Big\tGAINS\n café 🚀 e.g.",),
            (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(clean_text(F.col("t"))).collect()]
    assert got[0] == "check now  big gains café  eg"
    assert got[1] is None


def brute_mentions(text, symbols):
    import regex

    found = set()
    for s in symbols:
        if regex.search(r"(?<![\p{L}\p{N}_])" + regex.escape(s) + r"(?![\p{L}\p{N}_])", text or "",
                        flags=regex.IGNORECASE):
            found.add(s)
    return sorted(found)


def test_mentions_match_regex_brute_force(spark):
    symbols = ["KVX", "BRK.B", "BRK", "^GRW", "NOZ"]
    # Made-up post texts for the test, with look-alike symbols.
    texts = ["buy $kvx and KVX.", "KVXA is not it", "(NOZ) up", "BRK.B vs brk", "x^GRW and ^GRW", "brk.bx",
             "nothing", None, "NOZ_1 noz", "kvx", "e.g. BRK.B."]
    items = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    wl = spark.createDataFrame([(s,) for s in symbols], "symbol string")
    out = tx.mention_columns(items, "id", F.col("text"), tx.term_dictionary(wl), require_mention=False)
    got = {r["id"]: r["mentioned_symbols"] for r in out.collect()}
    for i, t in enumerate(texts):
        assert got[i] == brute_mentions(t, symbols), (t, got[i])


def test_lexicon_override_priority(spark):
    terms = spark.createDataFrame(
        [("squeeze", 1.9, "finance_positive"), ("squeeze", -2.1, "finance_negative"), ("rally", 1.7, "base"),
         ("rally", 2.3, "finance_positive"), ("calm", 0.5, "base"), ("calm", 0.7, "base")],
        "term string, valence double, list_name string")
    got = {r["term"]: (r["valence"], r["origin"]) for r in tx.lexicon_override(terms).collect()}
    assert got == {"squeeze": (-2.1, "finance_negative"), "rally": (2.3, "finance_positive"), "calm": (0.7, "base")}


def test_booster_and_dampener_rules(spark):
    import math

    from barsmith.operators.text import valence_scores

    lex = spark.createDataFrame([("good", 1.9)], "term string, valence double")
    items = spark.createDataFrame([(1, "very good"), (2, "barely good"), (3, "not very good"), (4, "good")],
                                  "id int, text string")
    got = {r["id"]: r["compound"] for r in valence_scores(items, "id", F.col("text"), lex).collect()}

    def compound(s):
        return round(s / math.sqrt(s * s + 15), 4)

    assert got[1] == compound(1.9 + 0.293)
    assert got[2] == compound(1.9 - 0.293)
    assert got[3] == compound((1.9 + 0.293) * -0.74)
    assert got[4] == compound(1.9)


def test_only_lexicon_words_are_sorted(spark):
    lex = spark.createDataFrame([("good", 1.9)], "term string, valence double")
    items = spark.createDataFrame([(1, "a long text with one good word")], "id int, text string")
    plan = tx.valence_scores(items, "id", F.col("text"), lex)._jdf.queryExecution().optimizedPlan().toString()
    windows, below = plan.split("Window [")[:-1], plan.split("Window [")[-1]
    assert len(windows) == 1 and below.index("isnotnull(valence") < below.index("Generate")


def test_polarity_reads_each_text_once_and_sorts_no_words(spark):
    lex = spark.createDataFrame([("good", 0.7, 0.6, 1.0), ("very", 0.2, 0.3, 1.3)], "term string, polarity double, subjectivity double, intensity double")
    items = spark.range(3).selectExpr("id", "element_at(array('a very good day', 'not good', ''), int(id) + 1) AS text")
    got = polarity_subjectivity(items, "id", F.col("text"), lex)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and plan.count("Range (") == 1
    assert {r.id: (round(r.polarity, 6), round(r.subjectivity, 6)) for r in got.collect()} == {0: (0.91, 0.78), 1: (-0.35, 0.6), 2: (0.0, 0.0)}


def test_scoring_runs_as_compiled_code(spark, capsys):
    """Java never compiles a method of more than 8,000 bytes, so a longer one is interpreted for every token."""
    items = spark.range(10).select("id", F.lit("not so good but great").alias("text"))
    lex = spark.createDataFrame([("good", 1.9), ("great", 3.1)], "term string, valence double")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tx.valence_scores(items, "id", F.col("text"), lex).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
