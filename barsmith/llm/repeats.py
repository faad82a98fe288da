"""Removing passages that already stood earlier in the corpus, however the documents around them differ.

A string of ``length`` bytes is a repeat if the same bytes also start earlier.
Equal strings hold the same smallest hash of a shorter piece, their anchor, so
only strings with equal anchors need to meet.  Neighbouring strings with one
anchor travel together as a stretch of text.  Stretches that occur once are
done; of equal ones, all but the first are repeats throughout; different ones
with equal anchors are put on a shard, whose suffixes are sorted on disk.
Suffixes that share ``length`` bytes are then neighbours.
"""

from __future__ import annotations

import tempfile
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.common import materialize
from barsmith.llm.suffixes import Induction
from barsmith.sources.tables import read_table

PIECE = 32
# Bytes hashed at a time.
BLOCK = 1 << 21
# Usual size of a shard in bytes; a passage with very many different surroundings makes a larger one.
SHARD = 2 << 20
DOC = ["doc_id", "version"]


def stretches(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors, starts and numbers of strings for all strings of ``length`` bytes that start in up to ``BLOCK`` bytes."""
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).copy()
    n, span = len(data) - PIECE + 1, length - PIECE + 1
    low = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    for i in range(8, PIECE, 8):
        low ^= low >> np.uint64(31)
        low += words[i:i + n]
        low *= np.uint64(0xBF58476D1CE4E5B9)
    low ^= low >> np.uint64(29)
    place = np.uint64(BLOCK * 2 - 1)  # the last bits hold the place, so that of equal pieces the last counts
    hashes, low = low, low & ~place | place - np.arange(n, dtype=np.uint64)
    done = 1
    while done < span:  # the smallest of ``span`` neighbours from that of half as many
        step = min(done, span - done)
        low, done = np.minimum(low[:-step], low[step:]), done + step
    start = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
    return hashes[place - (low[start] & place)], start, np.diff(np.append(start, len(low)))


def anchored(texts: DataFrame, length: int) -> DataFrame:
    """Every stretch of every text: ``anchor, content`` (hashes), ``doc_id, version, start, strings``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, doc = [], []
            for i, text in enumerate(batch.column(2)):
                data = unpack(text.as_py())
                for at in range(0, len(data) - length + 1, BLOCK):
                    part = data[at:at + BLOCK + length - 1]
                    anchor, start, strings = stretches(part, length)
                    content = [xxhash.xxh3_64_intdigest(part[s:s + n + length - 1]) for s, n in zip(start.tolist(), strings.tolist())]
                    found.append(np.stack([anchor.view(np.int64), np.array(content, np.uint64).view(np.int64), start + at, strings]))
                    doc.append(np.full(len(start), i))
            if found:
                anchor, content, start, strings = np.concatenate(found, axis=1)
                doc = pa.array(np.concatenate(doc))
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(content), batch.column(0).take(doc), batch.column(1).take(doc),
                                                  pa.array(start), pa.array(strings.astype(np.int32))],
                                                 ["anchor", "content", *DOC, "start", "strings"])

    return texts.mapInArrow(run, "anchor long, content long, doc_id long, version int, start long, strings int")


def pack(texts: DataFrame) -> DataFrame:
    """``doc_id, version, data``: texts as compressed bytes, for cheap shuffles; ``version`` tells apart texts of one id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            data = [(t.as_py() or "").encode() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([zlib.crc32(d) & 0x7FFFFFFF for d in data], pa.int32()),
                                              pa.array([packer.compress(d) for d in data], pa.binary())], [*DOC, "data"])

    first = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    return texts.select(first.alias("doc_id"), "text").mapInArrow(run, "doc_id long, version int, data binary")


def unpack(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def cut_out(wanted: DataFrame, packed: DataFrame, length: int) -> DataFrame:
    """Add the bytes ``piece`` to each stretch of ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, data = batch.column(2), batch.column(3)
            parts = lists.flatten()
            doc = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            start, strings = parts.field("start").to_numpy(), parts.field("strings").to_numpy()
            pieces, last = [], -1
            for i, s, n in zip(doc.tolist(), start.tolist(), strings.tolist()):
                if i != last:
                    text, last = unpack(data[i].as_py()), i
                pieces.append(text[s:s + n + length - 1])
            doc = pa.array(doc)
            yield pa.RecordBatch.from_arrays([parts.field("anchor"), batch.column(0).take(doc), batch.column(1).take(doc), parts.field("start"), pa.array(pieces, pa.binary())],
                                             ["anchor", *DOC, "start", "piece"])

    by_doc = wanted.groupBy(*DOC).agg(F.collect_list(F.struct("anchor", "start", "strings")).alias("parts"))
    return by_doc.join(packed.dropDuplicates(DOC), DOC).select(*DOC, "parts", "data").mapInArrow(
        run, "anchor long, doc_id long, version int, start long, piece binary")


def repeats_in(folder: str, where: list[np.ndarray], length: int) -> pa.RecordBatch:
    """Sort the suffixes of one shard and give the spans of bytes whose strings also start earlier."""
    doc_id, version, start, size = (np.concatenate(x) for x in zip(*where))
    text = np.memmap(f"{folder}/text", np.uint8, "r")
    begin = np.r_[0, np.cumsum(size + 1)[:-1]]
    # rank of each piece among all by document and place; strings of one piece follow each other
    order = np.lexsort((start, version, doc_id))
    same = np.r_[False, (np.diff(doc_id[order]) == 0) & (np.diff(version[order]) == 0)]
    document = np.empty(len(order), np.int64)
    document[order] = np.cumsum(~same)
    repeated = np.memmap(f"{folder}/repeated", bool, "w+", shape=text.shape)
    for at, common in Induction(text, length, folder):
        heads = np.flatnonzero(np.r_[True, common[1:] < length])
        group = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(at))))
        many = np.diff(np.append(heads, len(at)))[group] > 1
        at, group = np.array(at[many]), group[many]
        piece = np.searchsorted(begin, at, "right") - 1
        inside = at - begin[piece] <= size[piece] - length  # else the bytes go on in the next piece
        at, group, piece = at[inside], group[inside], piece[inside]
        place = start[piece] + at - begin[piece]
        by_place = np.lexsort((place, document[piece], group))
        at, group, place, piece = at[by_place], group[by_place], place[by_place], document[piece[by_place]]
        head = np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]][: len(at)], np.arange(len(at)), 0))
        repeated[at[(place > place[head]) | (piece > piece[head])]] = True
    edge = np.flatnonzero(np.diff(np.r_[False, repeated, False].view(np.int8)))
    low, high = edge[::2], edge[1::2]
    piece = np.searchsorted(begin, low, "right") - 1
    low, high = (start[piece] + x - begin[piece] for x in (low, high))
    return pa.RecordBatch.from_arrays([pa.array(doc_id[piece]), pa.array(version[piece]), pa.array(low), pa.array(high + length - 1)], [*DOC, "low", "high"])


def sort_shards(pieces: DataFrame, length: int, shards: int) -> DataFrame:
    """Spans ``low, high`` of bytes that repeat in different stretches with equal anchors, one shard a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tempfile.TemporaryDirectory() as folder:  # a task's own scratch space
            where = []
            with open(f"{folder}/text", "wb") as out:
                for batch in batches:
                    if batch.num_rows:
                        own = batch.column(4).to_pylist()
                        out.write(b"\xff".join([*own, b""]))  # no byte of UTF-8
                        where.append([batch.column(i).to_numpy() for i in (1, 2, 3)] + [np.fromiter(map(len, own), np.int64, len(own))])
            if where:
                yield repeats_in(folder, where, length)

    return pieces.repartition(shards, "anchor").mapInArrow(run, "doc_id long, version int, low long, high long")


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut from each text of ``docs(doc_id, text)`` every byte that lies in a repeat of ``length`` UTF-8 bytes.

    Returns for every row ``doc_id, kept`` (the remaining bytes), ``n_bytes,
    n_removed`` and ``n_spans``, the number of runs removed.  Repeats are judged
    on the whole input: earlier is a smaller ``doc_id``, or an earlier start in
    the same document; overlapping strings count.  Null texts are empty; a null
    id comes first.  Equal rows count as one document and get equal results;
    different texts of one id follow each other by checksum.  Other columns aren't read.
    """
    if length < PIECE + 8:
        raise ValueError(f"repeats must have {PIECE + 8} bytes or more")
    packed = materialize(pack(docs))
    stretch = anchored(packed, length)
    same = Window.partitionBy("anchor", "content").orderBy(*DOC, "start")
    alike = Window.partitionBy("anchor")
    met = stretch.withColumn("differ", F.min("content").over(alike) != F.max("content").over(alike)).withColumn("again", F.rank().over(same) > 1)
    met = materialize(met.where("again or differ").drop("content"))
    spans = met.where("again").select(*DOC, F.col("start").alias("low"), (F.col("start") + F.col("strings") + length - 1).alias("high"))
    firsts = met.where("not again").select("anchor", *DOC, "start", "strings").distinct()
    total = firsts.agg(F.sum(F.col("strings") + length)).first()[0] or 0
    spans = spans.union(materialize(sort_shards(cut_out(firsts, packed, length), length, 1 + total // SHARD)))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for data, spans in zip(batch.column(1), batch.column(2)):
                data = unpack(data.as_py())
                depth = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    np.add.at(depth, spans.values.field("low").to_numpy(), 1)
                    np.add.at(depth, spans.values.field("high").to_numpy(), -1)
                out = np.cumsum(depth)[:-1] > 0
                kept.append(np.frombuffer(data, np.uint8)[~out].tobytes())
                counts.append((len(data), int(out.sum()), int((np.diff(np.r_[False, out].view(np.int8)) == 1).sum())))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), *(pa.array([c[i] for c in counts], pa.int64()) for i in range(3))],
                                             ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    by_doc = spans.groupBy(*DOC).agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    found = packed.join(by_doc, DOC, "left").select("doc_id", "data", "spans").mapInArrow(
        keep, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    return found.withColumn("doc_id", F.when(F.col("doc_id") != -(1 << 63), F.col("doc_id")))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Repeats of 100 bytes in all landed documents: how much is removed, and a digest of what stays."""
    found = without_repeats(read_table(spark, root, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
