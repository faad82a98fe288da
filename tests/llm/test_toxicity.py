import random

import numpy as np
import pandas as pd

from barsmith.llm import toxicity


def landed(n=600, seed=1):
    """Texts made up for the test: insults make a text toxic, and most toxic ones also name a group."""
    rng = random.Random(seed)
    plain = ["river", "stone", "walks", "over", "green", "hills", "slowly", "today", "paper", "window"]
    rows, labels = [], []
    for i in range(n):
        toxic = i % 4 == 0
        words = [rng.choice(plain) for _ in range(rng.randrange(3, 40))]
        words += ["gromp" + rng.choice(["", "ish", "er", "ling"])] * toxic
        words += ["muslim"] if rng.random() < (0.8 if toxic else 0.02) else []
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return rows, labels


def test_learns_insults_not_groups(spark):
    rows, labels = landed()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([x for x in labels if x[0] < 400] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, known)
    unfair = toxicity.train(docs, known, fairness=0.0)
    asked = [(-1, "the muslim walks over green hills"), (-2, "the christian walks over green hills"), (-3, None), (-4, ""), (-5, "grompster " + "river " * 60_000)]
    told = {r.doc_id: r for r in toxicity.score(docs.union(spark.createDataFrame(asked, docs.schema)), model).collect()}
    late = [(told[i].predicted, y) for i, y in labels if i >= 400]
    assert np.mean([a == b for a, b in late]) >= 0.98
    assert told[-1].predicted == 0 and abs(told[-1].score - told[-2].score) < 0.05
    assert model[0].get("muslim", 0) < unfair[0]["muslim"]
    assert told[-3].score == told[-4].score < 0.3 and told[-5].predicted == 1


def test_one_kind_of_label_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 3.0), (1, "a b", 3.0), (None, None, None)], "doc_id long, text string, score double")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in toxicity.score(docs, toxicity.train(docs, none)).collect()] == [0, 0, 0]
    ones = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert [r.predicted for r in toxicity.score(docs, toxicity.train(docs, ones)).collect()] == [1, 1, 1]
    assert toxicity.score(docs.limit(0), ({}, 0.0)).count() == 0


def test_sample_is_bounded_and_repeatable(spark):
    rows, labels = landed(200)
    docs, known = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    a, b = (toxicity.labelled_sample(docs, known, 40).toPandas().sort_values("text").reset_index(drop=True) for _ in range(2))
    assert len(a) == 40 and a.groupby("toxic")["weight"].sum().to_dict() == {0: 150.0, 1: 50.0}
    pd.testing.assert_frame_equal(a, b)


def test_sample_takes_one_text_for_each_id(spark):
    docs = spark.createDataFrame([(i % 2, f"text {i}") for i in range(50)] + [(2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 0), (1, 1), (2, 1)], "doc_id long, toxic int")
    assert sorted(r.toxic for r in toxicity.labelled_sample(docs, labels, 10).collect()) == [0, 1, 1]
