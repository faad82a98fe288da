"""Byte-pair encoding of whole texts, and decoding.

A text is normalised and split into words as the tokenizer file says.  Each word
begins as a doubly linked list of its characters.  A priority queue holds the
merge ranks of neighbouring symbols; the lowest rank is merged first, and entries
whose symbols have changed since are skipped.  So a word of n characters takes
n log n steps, however long it is.  Decoding joins the vocabulary's strings.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.sources.tables import read_table

# How lower-casing tokenizer files normalise and split. Only these rules are restated here; with others the library does both.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LOWERED = {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
SPLIT = [{"type": "Split", "pattern": {"Regex": WORD}, "behavior": "Removed", "invert": True},
         {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t-\ra-z0-9]+")
WORDS = regex.compile(WORD)
# Words whose ids each Python worker remembers, and the longest of them in characters.
REMEMBERED, SHORT = 150_000, 40
# Texts whose ids or strings are handed on at a time.
SLICE = 500


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte: itself, or the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(i if i in printable else next(others)) for i in range(256)]


class Merger(dict):
    """The ids of words, worked out when first asked for and remembered for a while."""

    def __init__(self, model: dict):
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(x.split(" ") if isinstance(x, str) else x): i for i, x in enumerate(model["merges"])}
        self.suffix = model["end_of_word_suffix"] or ""
        self.letters = dict(enumerate(byte_letters()))
        self.older: dict[str, tuple[int, ...]] = {}

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.older.get(word) or self.merged(word if word.isalpha() and word.isascii() else word.encode().decode("latin-1").translate(self.letters))
        if len(word) <= SHORT:
            if len(self) >= REMEMBERED:  # what occurs again stays
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def merged(self, letters: str) -> tuple[int, ...]:
        """The ids of one word, given in the letters of the vocabulary."""
        symbols = [*letters]
        symbols[-1] += self.suffix
        size, rank_of = len(symbols), self.ranks.get
        queue = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of(pair)) is not None]
        heapq.heapify(queue)
        after, before = list(range(1, size + 1)), list(range(-1, size))
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if j == size or (symbols[i], symbols[j]) != pair:
                continue  # merged with another neighbour meanwhile
            symbols[i], symbols[j] = pair[0] + pair[1], ""
            after[i] = k = after[j]
            before[k] = i
            if k < size and (rank := rank_of(pair := (symbols[i], symbols[k]))) is not None:
                heapq.heappush(queue, (rank, i, pair))
            h = before[i]
            if h >= 0 and (rank := rank_of(pair := (symbols[h], symbols[i]))) is not None:
                heapq.heappush(queue, (rank, h, pair))
        return tuple([self.ids[x] for x in symbols if x])


class Encoder:
    """Encodes texts by a tokenizer file that holds a byte-level vocabulary with merge ranks."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer)
        if spec["model"]["type"] != "BPE" or any(x["normalized"] or x["single_word"] or x["lstrip"] or x["rstrip"] for x in spec["added_tokens"]):
            raise ValueError("only byte-pair vocabularies with plain added tokens are supported")
        self.library = Tokenizer.from_str(tokenizer)
        self.restated = spec["normalizer"] == LOWERED and (spec["pre_tokenizer"] or {}).get("pretokenizers") == SPLIT
        self.merger = Merger(spec["model"])
        self.added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.usual: set[str] = set()  # characters seen that Python's Unicode tables know

    def words(self, text: str) -> Iterator[tuple[int, ...]]:
        if self.restated and text.isascii():
            return map(self.merger.__getitem__, ASCII_WORDS.findall(text.lower()))
        if self.restated:
            self.usual.update([c for c in set(text) - self.usual if unicodedata.category(c) != "Cn"])
            if self.usual.issuperset(text):
                # lower-casing goes character by character, so a sigma at a word's end is like any other
                return map(self.merger.__getitem__, WORDS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()))
        # other rules, or characters that the library's tables may know better
        pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text) if self.library.normalizer else text)
        return map(self.merger.merged, [letters for letters, _ in pieces])

    def __call__(self, text: str) -> np.ndarray:
        parts = self.cut.split(text) if self.cut else [text]
        words = chain.from_iterable([(self.added[x],)] if i % 2 else self.words(x) for i, x in enumerate(parts))
        return np.fromiter(chain.from_iterable(words), np.int32)


@lru_cache(1)
def encoder(tokenizer: str) -> Encoder:
    """The worker's encoder, kept from task to task."""
    return Encoder(tokenizer)


@lru_cache(1)
def strings(tokenizer: str) -> dict[int, str]:
    """The vocabulary's strings by id."""
    spec = json.loads(tokenizer)
    if spec["decoder"] is not None:
        raise ValueError("only tokenizer files without a decoder are supported")
    return {i: x for x, i in spec["model"]["vocab"].items()} | {x["id"]: x["content"] for x in spec["added_tokens"]}


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs(doc_id, text)``; ``tokenizer`` is the text of a tokenizer file.

    The ids are those that the tokenizers library gives without special tokens
    around the text; special tokens written in a text are recognised.  Null and
    empty texts have no ids.  Repeated rows and null ids stay.  Other columns aren't read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in (whole.slice(i, SLICE) for whole in batches for i in range(0, whole.num_rows, SLICE)):
            found = [encode(t.as_py() or "") for t in batch.column(1)]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add to ``encoded(doc_id, ids)`` the decoded ``text``: the vocabulary's strings, one space between them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        string = strings(tokenizer).__getitem__
        for batch in (whole.slice(i, SLICE) for whole in batches for i in range(0, whole.num_rows, SLICE)):
            texts = [" ".join(map(string, ids.values.to_numpy().tolist())) if ids.is_valid else None for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def encoded_and_decoded(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every landed document encoded and decoded: the number of its ids and digests of the ids and of the decoded text.

    ``tokenizer_dir`` holds ``word_bpe_49k.json`` and defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    both = decode(encode(read_table(spark, root, "documents", ["doc_id", "text"]), tokenizer), tokenizer)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
