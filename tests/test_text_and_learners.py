"""Polarity rules, page extraction and the per-series linear solver."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from barsmith.operators.pages import attach_text, headline_cards
from barsmith.operators.polarity import polarity_subjectivity

LEX = [("good", 0.7, 0.6, 1.0), ("bad", -0.7, 0.67, 1.0), ("very", 0.2, 0.3, 1.3)]


def test_polarity_rules(spark):
    lex = spark.createDataFrame(LEX, "term string, polarity double, subjectivity double, intensity double")
    items = spark.createDataFrame([(1, "good"), (2, "not good"), (3, "very good"), (4, "not very good"),
                                   (5, "good and bad"), (6, None), (7, "very"), (8, "nothing here")],
                                  "id int, text string")
    got = {r["id"]: (r["polarity"], r["subjectivity"])
           for r in polarity_subjectivity(items, "id", items.text, lex).collect()}
    assert got[1] == pytest.approx((0.7, 0.6))
    assert got[2] == pytest.approx((-0.35, 0.6))
    assert got[3] == pytest.approx((0.91, 0.78))
    assert got[4] == pytest.approx((-0.455, 0.78))
    assert got[5] == pytest.approx((0.0, 0.635))
    assert got[6] == (0.0, 0.0)
    assert got[7] == pytest.approx((0.2, 0.3))
    assert got[8] == (0.0, 0.0)


def test_cards_follow_their_source_profile(spark):
    # Made-up listing pages: a menu, a script holding markup, unclosed line breaks, cards that lack parts.
    a = ('<nav><div class="card"><a class="t">Home</a></div></nav><script>"<div class=card>"</script><section class="wide list">'
         '<DIV class="big card"><a class="x t" href="/a/1?x=1&amp;y=2">Rates<br>&amp; <b>bonds</b><!-- <p>old</p> --></a><p>Yields\n rose.</p>'
         '<time datetime="2024-05-01T10:00:00Z">May</time></DIV><div class="card"><p></p></div><div class="cards"><a class="t">no</a></div>'
         '<div class="card"><a class="t" href="https://b.test/z">Third</a></div></section>')
    pages = spark.createDataFrame([(1, "a", a), (2, "b", "<article><h3>Only</h3><i>now</i></article>"), (3, "a", None), (4, "?", a), (5, "a", "")],
                                  "listing_id long, source string, html string")
    profiles = spark.createDataFrame([("a", "section.list div.card", "a.t", "a.t", "p", "time", "https://a.test"),
                                      ("b", "article", "h3", "h3", None, "i", None)],
                                     "source string, card string, title string, link string, summary string, time string, base_url string")
    got = [tuple(r)[0:1] + tuple(r)[2:] for r in headline_cards(pages, profiles, 2).orderBy("listing_id", "card").collect()]
    assert got == [(1, 0, "Rates & bonds", "https://a.test/a/1?x=1&y=2", "Yields rose.", "2024-05-01T10:00:00Z"),
                   (1, 1, "No title", None, None, None), (2, 0, "Only", None, None, "now")]
    assert headline_cards(pages, profiles).count() == 4


def test_article_text_comes_from_the_last_good_fetch(spark):
    news = spark.createDataFrame([("u1", "a"), ("u2", "b"), ("u3", "c")], "url string, title string")
    day = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    pages = spark.createDataFrame([("u1", "<article><p>old</p></article>", day[0]), ("u1", None, day[2]),
                                   ("u1", "<aside><p>ad</p></aside><article><h1>T</h1><p>new &lt;1</p><p> </p><p>two</p></article><p>end</p>", day[1]),
                                   ("u2", "<footer><p>rights</p></footer><p>plain</p>", day[0]), ("u3", "<article></article>", day[0]), ("u4", "<p>x</p>", day[0])],
                                  "url string, html string, fetched_at timestamp_ntz")
    assert {r.url: r.full_text for r in attach_text(news, pages).collect()} == {"u1": "new <1\ntwo", "u2": "plain", "u3": None}


def test_attention_pooling_matches_numpy(spark):
    from barsmith.operators.sequences import additive_attention, bilinear_attention

    rng = np.random.default_rng(1)
    x = rng.normal(size=(6, 3))
    w, b, W = rng.normal(size=3), rng.normal(size=6), rng.normal(size=(3, 3))
    df = spark.createDataFrame([(x.tolist(),)], "x array<array<double>>")
    row = bilinear_attention(additive_attention(df, "x", w, b), "x", W.tolist()).first()
    s = np.tanh(x @ w + b)
    a = np.exp(s - s.max()) / np.exp(s - s.max()).sum()
    assert row["additive_pooled"] == pytest.approx(list(a @ x))
    s2 = x @ W.T @ x[-1]
    a2 = np.exp(s2 - s2.max()) / np.exp(s2 - s2.max()).sum()
    assert row["bilinear_pooled"] == pytest.approx(list(a2 @ x))


def test_roll_forward_feeds_predictions_back(spark):
    from pyspark.sql import functions as F

    from barsmith.operators.sequences import roll_forward

    df = spark.createDataFrame([([1.0, 2.0, 3.0], 0.5, [0.6, 0.3])], "h array<double>, b double, w array<double>")
    got = df.select(roll_forward(F.col("h"), F.col("b"), F.col("w"), 2, 3).alias("p")).first()["p"]
    hist, want = [1.0, 2.0, 3.0], []
    for _ in range(3):
        nxt = 0.5 + 0.6 * hist[-1] + 0.3 * hist[-2]
        hist.append(nxt)
        want.append(nxt)
    assert got == pytest.approx(want)
