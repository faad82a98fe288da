"""Grouping of spelling variants: words of a corpus that differ by one letter from a much more frequent one.

A word is a point whose coordinates count its letters.  One inserted, deleted or
replaced letter moves it by at most two: one count may rise by one, one may fall
by one.  Words of each length lie in a k-d tree; a search for words of the same
length or one letter more or less enters only boxes within that reach.  The upper
part of the trees deals the words out into cells, one task's work each; the rest
is built within the cell.  What a search finds is verified letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.common import materialize

# Letters that make up words: Latin ones with and without accents.
LETTERS = "A-Za-zÀ-ÿ"
# Words that are put into one cell, words in a leaf of a cell's tree, and the sample from which the upper trees are made.
CELL, LEAF, SAMPLE = 50_000, 64, 200_000
# Different words that a task counts before it hands them on, and searches compared with a leaf at a time.
COUNTED, BLOCK = 500_000, 1 << 13
AXES = 32


def word_counts(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``word, n``: the runs of ``shortest`` or more Latin letters in ``docs(text)`` that occur ``least`` times or more.

    Only A-Z are lower-cased.  Null texts have no words; a row counts as often as it is repeated.
    """
    run = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    seen.update(run.findall(text.as_py().encode().lower().decode()))
            if len(seen) > COUNTED:
                yield out()
                seen.clear()
        yield out()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def code_points(words: list[str]) -> np.ndarray:
    """Words of equal length as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def letter_counts(points: np.ndarray) -> np.ndarray:
    """How often each of a-z occurs in each row, then all other letters in six classes."""
    axis = np.where((points >= 97) & (points < 123), points - 97, 26 + points % 6).astype(np.int64)
    flat = axis + np.arange(len(points))[:, None] * AXES
    return np.bincount(flat.ravel(), minlength=len(points) * AXES).reshape(-1, AXES).clip(max=127).astype(np.int8)


def grow(counts: np.ndarray, rows: np.ndarray, size: int, leaves: list[np.ndarray]) -> tuple | int:
    """A k-d tree ``(axis, value, up to value, above it)`` over some ``rows``; ``leaves`` gets the rows of each leaf."""
    if len(rows) > size:
        own = counts[rows]
        share = np.stack([(own <= value).mean(0) for value in range(3)])
        value, axis = np.unravel_index(np.abs(share - 0.5).argmin(), share.shape)
        if 0 < share[value, axis] < 1:
            low = own[:, axis] <= value
            return int(axis), int(value), grow(counts, rows[low], size, leaves), grow(counts, rows[~low], size, leaves)
    leaves.append(rows)
    return len(leaves) - 1


def reached(tree: tuple | int, counts: np.ndarray, rows: np.ndarray, fall: np.ndarray, rise: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Leaves whose boxes the words ``rows`` reach if their counts fall and rise by no more than ``fall`` and ``rise`` in all."""
    if not len(rows):
        return
    if isinstance(tree, int):
        yield tree, rows
        return
    axis, value, low, high = tree
    above = counts[rows, axis].astype(np.int64) - value
    near = above <= fall
    yield from reached(low, counts, rows[near], (fall - above.clip(min=0))[near], rise[near])
    near = 1 - above <= rise
    yield from reached(high, counts, rows[near], fall[near], (rise - (1 - above).clip(min=0))[near])


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` become those of ``b`` by one replaced letter or, if these are shorter by one, by a deleted one."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    size = b.shape[1]
    front = np.append(a[:, :-1] != b, np.ones((len(a), 1), bool), axis=1).argmax(1)
    back = np.append((a[:, 1:] != b)[:, ::-1], np.ones((len(a), 1), bool), axis=1).argmax(1)
    return front + back >= size


def near_pairs(asked: np.ndarray, there: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words in ``asked`` and ``there`` that are one edit apart; all words of either have one length."""
    longer = asked.shape[1] - there.shape[1]
    counts, own = letter_counts(asked), letter_counts(there)
    leaves: list[np.ndarray] = []
    tree = grow(own, np.arange(len(own)), LEAF, leaves)
    # two bits for each count, so that the differing bits of two words never exceed the distance of their counts
    bits = [(np.packbits(np.concatenate([c > 0, c > 1], axis=1), axis=1).view("<u8")[:, 0]) for c in (counts, own)]
    fall, rise = (np.full(len(asked), x) for x in (int(longer >= 0), int(longer <= 0)))
    for leaf, rows in reached(tree, counts, np.arange(len(asked)), fall, rise):
        for i in range(0, len(rows), BLOCK):
            part, points = rows[i:i + BLOCK], leaves[leaf]
            x, y = np.nonzero(np.bitwise_count(bits[0][part][:, None] ^ bits[1][points]) <= 2 - abs(longer))
            x, y = part[x], points[y]
            right = one_edit(asked[x], there[y]) if longer >= 0 else one_edit(there[y], asked[x])
            yield x[right], y[right]


def upper_trees(words: DataFrame) -> dict[int, tuple | int]:
    """For each length in a sample of about ``SAMPLE`` words, a tree whose leaves hold about ``CELL`` words of all."""
    total = words.count()
    share = min(1.0, SAMPLE / max(total, 1))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < share * (1 << 20)).select("word").toPandas()["word"]
    return {int(size): grow(letter_counts(points := code_points(group.tolist())), np.arange(len(points)), max(1, int(CELL * share)), [])
            for size, group in sample.groupby(sample.str.len()) if size}


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, best`` for each of ``words(word, n)`` that is one edit from others: their number, and the most frequent.

    ``best`` holds its negative ``n`` and the word; the first in code-point order wins ties.
    """
    trees = upper_trees(words)

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(w.as_py()) for w in batch.column(0)])
            for size in np.unique(sizes[sizes > 0]).tolist():
                rows = np.flatnonzero(sizes == size)
                counts = letter_counts(code_points(batch.column(0).take(pa.array(rows)).to_pylist()))
                for length in (size - 1, size, size + 1):
                    fall, rise = (np.full(len(rows), x) for x in (int(size >= length), int(size <= length)))
                    if length == size:  # where a word is filed itself
                        none = np.zeros(len(rows), np.int64)
                        visits = [(leaf, found, True) for leaf, found in reached(trees.get(length, 0), counts, np.arange(len(rows)), none, none)]
                    else:
                        visits = []
                    visits += [(leaf, found, False) for leaf, found in reached(trees.get(length, 0), counts, np.arange(len(rows)), fall, rise)]
                    for leaf, found, own in visits:
                        part = batch.take(pa.array(rows[found]))
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), length << 32 | leaf)), pa.array(np.full(len(found), own)), *part.columns], ["cell", "filed", "word", "n"])

    def search(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        mine = group.column("filed").to_numpy()
        there, asked = group.filter(pa.array(mine)).sort_by("word"), group.filter(pa.array(~mine))
        n = there.column("n").to_numpy()
        order = np.lexsort([np.arange(len(n)), -n])  # most frequent first, then in code-point order
        place = np.empty(len(n), np.int64)
        place[order] = np.arange(len(n))
        out = []
        if len(n):
            points, words = code_points(there.column("word").to_pylist()), np.array(asked.column("word").to_pylist(), object)
            sizes = np.array([len(w) for w in words], np.int64)
            for size in np.unique(sizes):
                own = words[sizes == size]
                near, best = np.zeros(len(own), np.int64), np.full(len(own), len(n))
                for x, y in near_pairs(code_points(own.tolist()), points):
                    np.add.at(near, x, 1)
                    np.minimum.at(best, x, place[y])
                found = np.flatnonzero(near)
                first = there.take(pa.array(order[best[found]]))
                out.append(pa.table([pa.array(own[found], pa.string()), pa.array(near[found]), pa.array(-first.column("n").to_numpy()), first.column("word")], ["word", "near", "minus_n", "form"]))
        kinds = pa.schema([("word", pa.string()), ("near", pa.int64()), ("minus_n", pa.int64()), ("form", pa.string())])
        return pa.concat_tables([kinds.empty_table(), *[t.cast(kinds) for t in out]])

    cells = words.select("word", "n").mapInArrow(filed, "cell long, filed boolean, word string, n long")
    found = cells.groupBy("cell").applyInArrow(search, "word string, near long, minus_n long, form string")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct("minus_n", "form")).alias("best"))


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Name for each of ``words(word, n)`` the form that it is probably a variant of.

    ``words`` has each word once; empty and null words are left out.  Returns
    ``word, n``; ``n_near``, the number of words one edit away; ``form``, the most
    frequent of them (the first in code-point order among equals) with its
    ``form_n``, if it is ``ratio`` times as frequent or more (``ratio`` is above 1), else null; and ``root``,
    the last form reached from form to form, or the word itself.
    Words that share their letters exactly, if more than a cell should hold, stay in one cell.
    """
    words = materialize(words.where("word <> ''").select("word", F.col("n").cast("long").alias("n")))
    near = words.join(near_words(words), "word", "left")
    kept = -F.col("best.minus_n") >= ratio * F.col("n")
    named = materialize(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(kept, F.col("best.form")).alias("form"), F.when(kept, -F.col("best.minus_n")).alias("form_n")))
    roots = named.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken, and each step multiplies n
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return named.join(roots.drop("moved"), "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
        roots = roots.drop("moved")
