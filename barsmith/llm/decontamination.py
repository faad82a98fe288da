"""Benchmark passages inside documents, found by a prefix-filtered join of word shingles.

A window is a run of consecutive words of a benchmark item.  Where a window
occurs, all of its shingles occur, so it is enough to look for one: the
window's rarest over the whole corpus.  Documents are joined on these shingles
only; position and length then tell where the window would lie, and its words
are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.common import materialize
from barsmith.sources.tables import read_table

# Lower-cases A-Z and turns every ASCII byte that is neither digit nor letter into a space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
BASE = 0x9E3779B97F4A7C15
# The filter of shingles has 32 to 64 bits for each, of which it sets four: about one other shingle in 5,000 passes.
# It takes at most 32 MB of a task; beyond 8 million shingles more others pass, which only costs time.
LEAST_BITS, MOST_BITS = 16, 28
PROBES = 4


class Shingles:
    """The words of a text and a rolling hash of every run of them."""

    powers = np.ones(1, np.uint64)
    inverse = np.ones(1, np.uint64)

    def __init__(self, text: str | None):
        self.words = (text or "").encode().translate(WORD_BYTES).split()
        joined = np.frombuffer(b" ".join(self.words), np.uint8)
        if len(joined) >= len(self.powers):
            n = 2 * len(joined)
            Shingles.powers = np.cumprod(np.r_[np.uint64(1), np.full(n, BASE, np.uint64)])
            Shingles.inverse = np.cumprod(np.r_[np.uint64(1), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)])
        self.sums = np.r_[np.uint64(0), np.cumsum((joined + np.uint64(1)) * self.powers[: len(joined)])]
        size = np.fromiter(map(len, self.words), np.int64, len(self.words))
        self.end = np.cumsum(size + 1) - 1
        self.start = self.end - size

    def hashes(self, k: int) -> np.ndarray:
        """A hash for each run of ``k`` words, in order."""
        if k > len(self.words):
            return np.empty(0, np.uint64)
        start, end = self.start[: len(self.words) - k + 1], self.end[k - 1:]
        mixed = (self.sums[end] - self.sums[start]) * self.inverse[start]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(32))


@dataclass(frozen=True)
class ShingleFilter:
    """A Bloom filter of shingle hashes as 64-bit words, and the shingle lengths in use."""

    table: np.ndarray
    bits: int
    lengths: list[int]

    @staticmethod
    def shifts(bits: int) -> list[int]:
        """How far a hash is shifted for each of its places in the filter."""
        return [i * (64 - bits) // (PROBES - 1) for i in range(PROBES)]

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Where in ``hashes`` those stand that the filter lets through."""
        at = np.arange(len(hashes))
        for shift in reversed(self.shifts(self.bits)):
            place = (hashes[at] >> np.uint64(shift)) & np.uint64((1 << self.bits) - 1)
            at = at[(self.table[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1]
        return at


def windows_of(items: DataFrame, window: int, shingle: int) -> DataFrame:
    """Every window of every item with each of its shingles: ``item_id, words, size, hash, offset, k``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0), batch.column(1)):
                s = Shingles(text.as_py())
                size = min(window, len(s.words))
                k = min(shingle, size)
                if not size:
                    continue
                hashes, each = s.hashes(k).view(np.int64), size - k + 1
                at = np.repeat(np.arange(len(s.words) - size + 1), each)
                offset = np.tile(np.arange(each), len(at) // each)
                text_of = [b" ".join(s.words[i:i + size]).decode() for i in range(len(s.words) - size + 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item.as_py()] * len(at), pa.string()), pa.array(text_of).take(pa.array(at)), pa.array(np.full(len(at), size)),
                     pa.array(hashes[at + offset]), pa.array(offset), pa.array(np.full(len(at), k))],
                    ["item_id", "words", "size", "hash", "offset", "k"])

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        run, "item_id string, words string, size long, hash long, offset long, k long")


def shingle_filter(shingles: DataFrame) -> ShingleFilter:
    """The filter of all ``hash`` values, sized by their number; ``k`` are their lengths (each at most the shingle length)."""
    n, lengths = shingles.agg(F.approx_count_distinct("hash"), F.sort_array(F.collect_set("k"))).first()
    bits = min(MOST_BITS, max(LEAST_BITS, (32 * n).bit_length()))
    places = F.array(*[F.shiftrightunsigned("hash", shift).bitwiseAND(F.lit((1 << bits) - 1)) for shift in ShingleFilter.shifts(bits)])
    words = (
        shingles.select(F.explode(places).alias("place"))
        .groupBy(F.shiftright("place", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 AS int)))").alias("set")).toPandas()
    )
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[words["word"].to_numpy(np.int64)] = words["set"].to_numpy(np.int64).view(np.uint64)
    return ShingleFilter(table, bits, lengths)


def corpus_counts(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """How often each shingle that the filter lets through occurs in all texts: ``hash, n``."""
    known = shingle_filter(shingles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for text in batch.column(0):
                s = Shingles(text.as_py())
                for k in known.lengths:
                    h = s.hashes(k)
                    found.append(h[known.passing(h)])
            hashes, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n.astype(np.int64))], ["hash", "n"])

    return docs.select("text").mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def places(docs: DataFrame, prefixes: DataFrame, window: int) -> DataFrame:
    """A row for each document: its number of words, and where shingles of the filter occur, with the words around."""
    known = shingle_filter(prefixes)
    schema = "doc_id long, text_key long, n_words long, hits array<struct<hash:long,k:long,at:long,first:long,near:string>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hits = [], []
            for text in batch.column(2):
                s = Shingles(text.as_py())
                sizes.append(len(s.words))
                own = []
                for k in known.lengths:
                    h = s.hashes(k)
                    for at in known.passing(h).tolist():
                        first = max(0, at - window + k)
                        own.append((int(h[at].astype(np.int64)), k, at, first, b" ".join(s.words[first:at + window]).decode()))
                hits.append([dict(zip(("hash", "k", "at", "first", "near"), x)) for x in own])
            kind = pa.list_(pa.struct([("hash", pa.int64()), ("k", pa.int64()), ("at", pa.int64()), ("first", pa.int64()), ("near", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(hits, kind)],
                                             ["doc_id", "text_key", "n_words", "hits"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(run, schema)


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, shingle: int = 5, share: int = 20) -> DataFrame:
    """Tell for each document of ``docs(doc_id, text)`` how much of it stands in ``items(item_id, text)``.

    Words are runs of ASCII digits and letters (A-Z lower-cased) and of all
    characters beyond ASCII.  A document word is hit if it lies in an occurrence
    of ``window`` consecutive words of an item; an item of fewer words counts as
    a whole.  Returns, for every row, ``doc_id, text_key`` (a hash that parts
    different texts of one id), ``n_words, n_hit, n_items`` (items found),
    ``items_sha256`` (of their ids, sorted as strings, comma-joined) and
    ``contaminated``: a word is hit, and at least one in ``share`` of all.
    Null and empty texts have no words and aren't contaminated.  Items without
    text match nothing; items without an id mark words but aren't counted.
    Other columns aren't read.
    """
    shingles = materialize(windows_of(items, window, shingle).distinct())
    counts = corpus_counts(docs, shingles)
    rarest = F.min_by(F.struct("hash", "offset", "k"), F.struct(F.coalesce("n", F.lit(0)), "hash", "offset"))
    prefixes = materialize(shingles.drop("item_id").distinct().join(counts, "hash", "left").groupBy("words", "size").agg(rarest.alias("x")).select("words", "size", "x.*"))
    found = materialize(places(docs, prefixes, window))
    key = ["doc_id", "text_key"]
    begin = F.col("at") - F.col("offset")
    matched = (
        found.select(*key, "n_words", F.explode("hits").alias("x")).select(*key, "n_words", "x.*").distinct()
        .join(prefixes, ["hash", "k"])
        .where((begin >= 0) & (begin + F.col("size") <= F.col("n_words")))
        .where(F.array_join(F.slice(F.split("near", " "), (begin - F.col("first") + 1).cast("int"), F.col("size").cast("int")), " ") == F.col("words"))
        .select(*key, begin.alias("begin"), (begin + F.col("size")).alias("end"), "words")
    )
    matched = materialize(matched)
    ordered = Window.partitionBy(*key).orderBy("begin", "end")
    before = F.coalesce(F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hit = (
        matched.select(*key, "begin", "end").distinct()
        .withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest("begin", before)))
        .groupBy(*key).agg(F.sum("new").alias("n_hit"))
    )
    named = (
        matched.select(*key, "words").distinct().join(shingles.select("item_id", "words").distinct(), "words")
        .groupBy(*key).agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    told = hit.join(named, [hit[k].eqNullSafe(named[k]) for k in key]).select(*[hit[k].alias(f"{k}_hit") for k in key], "n_hit", "items")
    n_hit, ids = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return found.join(told, [found[k].eqNullSafe(told[f"{k}_hit"]) for k in key], "left").select(
        *key, "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (share * n_hit >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, that aren't contaminated by ``items``."""
    bad = contamination(docs, items).where("contaminated").select(F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key")).distinct()
    return docs.join(bad, docs["doc_id"].cast("long").eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs["text"]) == bad["bad_key"]), "left_anti")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """All landed documents judged against all benchmark items: windows of 13 words, a twentieth of the words."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return contamination(docs, read_table(spark, root, "benchmark", ["item_id", "text"])).drop("text_key")
