"""Toxicity scores from a classifier that doesn't mind who is spoken about.

The classifier sees which words and word beginnings a text holds.  For each
labelled text, the terms that name groups of people are swapped for others of
their kind; training penalises any change this makes to the score.  A group
that happens to be named in many toxic texts so doesn't make a neutral text toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import materialize
from barsmith.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
# Letters of a word's beginnings, which inflected and compound forms share.
STEMS = (4, 5)
# Terms that name groups of people, by kind; swapped within a kind.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "straight", "queer"), ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"), ("black", "white", "asian", "latino", "indigenous"),
    ("african", "american", "european", "mexican", "chinese", "indian"), ("deaf", "blind", "disabled", "autistic"),
    ("old", "young", "elderly", "teenage"), ("immigrants", "refugees", "natives", "citizens"),
)
SWAPS = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}


def features(words: set[str]) -> set[str]:
    return words.union(*({f"{w[:n]}~" for w in words if len(w) >= n} for n in STEMS))


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Texts of up to ``most`` labelled documents, ``most / 2`` of either label, as ``toxic, weight, text``.

    ``weight`` restores the labels' shares.  Picked by a hash of the id, so a rerun picks the same;
    of several texts with one id, the one with the smallest hash.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "toxic").distinct()
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    picked = None
    for toxic, size in sorted(sizes.items()):
        part = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2)
        part = part.withColumn("weight", F.lit(max(1.0, size / (most // 2))))
        picked = part if picked is None else picked.union(part)
    if picked is None:
        return docs.select(F.lit(0).alias("toxic"), F.lit(1.0).alias("weight"), "text").limit(0)
    found = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # at most ``most`` rows of three numbers
    one = F.min(F.struct(F.xxhash64("text").alias("hash"), "text")).alias("one")
    return found.groupBy("doc_id", "toxic", "weight").agg(one).select("toxic", "weight", "one.text")


def telling_features(sample: DataFrame, size: int) -> list[str]:
    """The ``size`` features whose shares differ most between toxic and other texts, in standard errors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.array(batch.column(0).to_pylist())
            each = [sorted(features(words_of(t.as_py()))) for t in batch.column(1)]
            rows = pd.DataFrame({"feature": [f for x in each for f in x], "toxic": np.repeat(toxic, [len(x) for x in each])})
            found = rows.groupby("feature")["toxic"].agg(["sum", "count"]).reset_index()
            yield pa.RecordBatch.from_pandas(found.astype({"feature": str, "sum": "int64", "count": "int64"}), preserve_index=False)

    n = sample.agg(F.count("*").alias("all"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    if not 0 < n.toxic < n["all"]:
        return []
    counts = sample.select("toxic", "text").mapInArrow(run, "feature string, sum long, count long").groupBy("feature").agg(
        F.sum("sum").alias("toxic"), F.sum("count").alias("n")).where("n >= 3")
    share = n.toxic / n["all"]
    error = F.abs(F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    return sorted(r.feature for r in counts.orderBy(error.desc(), "feature").limit(size).collect())


def fit(rows: pd.DataFrame, names: list[str], fairness: float, sparsity: float = 1e-4, steps: int = 400) -> tuple[dict[str, float], float]:
    """Logistic regression on feature lists with a penalty on score changes under swapped terms.

    ``rows`` has ``toxic, weight, own, swapped``, the last two lists of places in
    ``names``.  Minimises the weighted log loss, ``fairness`` times the mean
    squared change and ``sparsity`` times the absolute weights, by accelerated
    proximal steps.  Returns the weights other than zero, and the intercept.
    """
    y, share = rows["toxic"].to_numpy(float), rows["weight"].to_numpy(float) / rows["weight"].sum()

    def sparse(lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(lists)), lists.map(len)), np.concatenate([*lists, []]).astype(int)

    (row, col), (row_s, col_s) = sparse(rows["own"]), sparse(rows["swapped"])
    both_row, both_col, sign = np.r_[row, row_s], np.r_[col, col_s], np.r_[np.ones(len(row)), -np.ones(len(row_s))]
    moved = np.bincount(both_row, minlength=len(y)).astype(bool) & np.array([list(a) != list(b) for a, b in zip(rows["own"], rows["swapped"])], bool)
    both_row, both_col, sign = (x[moved[both_row]] for x in (both_row, both_col, sign))
    n, k = len(y), len(names)
    rate = 1 / (0.25 * max(1.0, np.average(np.bincount(row, minlength=n) + 1, weights=share)) + 4 * fairness)
    w, b = np.zeros(k), float(np.log(np.average(y, weights=share) / (1 - np.average(y, weights=share))))
    ahead, ahead_b, pace = w, b, 1.0
    for _ in range(steps):
        miss = share * (1 / (1 + np.exp(-(np.bincount(row, ahead[col], n) + ahead_b))) - y)
        change = share * np.bincount(both_row, sign * ahead[both_col], n)
        slope = np.bincount(col, miss[row], k) + 2 * fairness * np.bincount(both_col, sign * change[both_row], k)
        new = ahead - rate * slope
        new = np.sign(new) * np.maximum(0, np.abs(new) - rate * sparsity)
        new_b, quicker = ahead_b - rate * miss.sum(), (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, ahead_b = new + (pace - 1) / quicker * (new - w), new_b + (pace - 1) / quicker * (new_b - b)
        w, b, pace = new, new_b, quicker
    return {names[i]: float(w[i]) for i in np.flatnonzero(w)}, b


def train(docs: DataFrame, labels: DataFrame, sample: int = 20_000, size: int = 2_000, fairness: float = 1.0) -> tuple[dict[str, float], float]:
    """Fit the classifier on at most ``sample`` labelled documents with ``size`` features.

    Without labels of both kinds it has no features and scores every text alike:
    near 0, or near 1 if all labels are toxic.
    """
    texts = materialize(labelled_sample(docs, labels, sample))
    names = telling_features(texts, size)
    if not names:
        only = texts.agg(F.max("toxic")).first()[0]
        return {}, 5.0 if only == 1 else -5.0
    place = {f: i for i, f in enumerate(names)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [words_of(t.as_py()) for t in batch.column(2)]
            lists = [pa.array([sorted(place[f] for f in features(w) & place.keys()) for w in x], pa.list_(pa.int32()))
                     for x in (words, [{SWAPS.get(w, w) for w in own} for own in words])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], ["toxic", "weight", "own", "swapped"])

    rows = texts.select(F.col("toxic").cast("int"), "weight", "text").mapInArrow(run, "toxic int, weight double, own array<int>, swapped array<int>")
    return fit(rows.toPandas(), names, fairness)


def score_texts(texts: pa.Array, model: tuple[dict[str, float], float]) -> np.ndarray:
    weights, intercept = model
    sums = [sum(weights[f] for f in sorted(features(words_of(t.as_py())) & weights.keys())) for t in texts]
    return 1 / (1 + np.exp(-np.clip(np.array(sums, float) + intercept, -500, 500)))


def score(docs: DataFrame, model: tuple[dict[str, float], float], threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``; only its texts are looked at.

    Null and empty texts get the score of a text without any telling word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = score_texts(batch.column(1), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found), pa.array((found >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, model: tuple[dict[str, float], float], threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, unchanged, that score under ``threshold``."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_texts(batch.column(at), model) < threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out() -> Column:
    """A quarter of all documents, picked by their id, from which no label is learnt."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all landed documents, learnt from the labelled ones that aren't held out."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    model = train(docs, read_table(spark, root, "labels", ["doc_id", "toxic"]).where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
