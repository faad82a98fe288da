import random

import pytest

from barsmith.llm import templates


def test_drops_recurring_templates(spark):
    docs = [(i, f"Own words number {chr(97 + i)} here\nPosted by user{i} on May {i}\nPlease share this with {chr(97 + i)}{chr(97 + i)} today\n\nEnd") for i in range(9)]
    want = {i: f"Own words number {chr(97 + i)} here\n" for i in range(9)}
    odd = {20: "Posted by nobody else", 21: None, 22: "", 23: "a\n" * 5000 + "b", 24: "Two docs only", 25: "Two docs  only"}
    odd[26] = "\n".join(f"The price of our {x} is low today" for x in ("tea", "rice", "salt", "soap"))  # one document alone
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in [*docs, *odd.items(), (None, "End")]], "doc_id long, text string, masked string, line int")
    got = templates.without_boilerplate(frame).collect()
    assert {r.doc_id: r.text for r in got} == want | odd | {None: ""}
    assert [(r.n_lines, r.n_dropped) for r in got if r.doc_id in (3, 21)] == [(5, 3), (0, 0)]
    assert templates.without_boilerplate(frame.limit(0)).count() == 0


@pytest.mark.parametrize("size", [10, 1_000, 10_000])
def test_keeps_prose_and_drops_templates_that_begin_with_a_field(spark, size):
    rng = random.Random(size)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(7))
    prose = ["It was a dark night.", "It was a good day.", "It was a long war.", "She said that nobody had seen him.", "She said that every door was shut."]
    docs = {i: "\n".join([f"It was a {word()} {word()}.", f"She said that {word()} {word()} {word()} {word()}.", *prose[i:i + 1]]) for i in range(size)}
    names = dict(enumerate(["Anna", "Ben", "Carla", "Dave", "Emma", "Finn"]))
    rows = [(i, f"{text}\n{names[i]} posted this comment on the public board yesterday evening" if i in names else text) for i, text in docs.items()]
    got = templates.without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == docs


def test_keeps_lines_of_numbers(spark):
    docs = [(i, f"{i}.5 17 {i}40\n{2000 + i}\n{i} {i} {i} total {i}\nPage {i}") for i in range(5)]
    got = templates.without_boilerplate(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: text.rsplit("\n", 1)[0] for i, text in docs}


@pytest.mark.parametrize("size", [10, 1_000, 10_000])
def test_fields_may_recur(spark, size):
    rng = random.Random(size)
    name = lambda n: "".join(chr(97 + int(d)) for d in str(rng.randrange(n)))
    docs = [(i, f"Own{i}\nThis story was written by {name(1000)} for {name(1000)} readers\nPosted in the group {name(4)} by {name(50)}") for i in range(size)]
    got = templates.without_boilerplate(spark.createDataFrame(docs, "doc_id long, text string"))
    assert got.where("n_dropped = 2").count() == size
