"""Token ids in files that readers can open at any document.

A file holds one zstandard frame for each document, then a skippable frame with
the document ids, then the seek table of the public seekable format: compressed
size, size and checksum of every frame.  Any zstandard tool can decompress the
file; a reader of one document reads the table at the end and that frame only.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.common import materialize, new_folder
from barsmith.sources.tables import read_table

SKIPPABLE_IDS, SKIPPABLE_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
# Rough size of a file, and the texts encoded at a time, in bytes.  Their pieces take some ten times that in memory.
FILE_BYTES, BLOCK_BYTES = 128 << 20, 4 << 20
# Documents that a task reads at a time.
SLICE = 4096
# Pieces of text whose ids each Python worker remembers, and pieces encoded at a time.
REMEMBERED, ENCODED = 400_000, 10_000
# A space before a letter or digit always begins a token of a byte-level vocabulary, so texts may be cut there.
CUT = re.compile(r" (?=[^\W_])")

# A space before white space of any kind, or at the end.
SPACES = re.compile(r" (?:[\s\x1c-\x1f\x85]|\Z)")


class Encoder:
    """Encodes texts piece by piece with a byte-level tokenizer file; pieces seen before are looked up."""

    def __init__(self, tokenizer: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.code = "H" if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "I"
        self.end = array(self.code, [end_id]).tobytes()
        self.spaced = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)  # ids whose token begins with a space
        self.spaced[[i for token, i in self.tokenizer.get_vocab().items() if token[0] == "\u0120"]] = True
        self.known: dict[str, bytes] = {}  # without the space before
        self.marks = dict(zip(",.", self.whole([",", "."])))

    def whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.code, x.ids).tobytes() for x in found]

    def __call__(self, texts: pa.Array) -> list[bytes]:
        texts = pa.compute.fill_null(texts, "")
        # where a space is followed by white space the cut isn't safe, and such texts are cut with more care
        spaced = np.array([SPACES.search(t) is not None for t in texts.to_pylist()], bool)
        out = np.empty(len(texts), object)
        if not spaced.all():
            out[~spaced] = self.joined(pa.compute.split_pattern(texts.filter(pa.array(~spaced)), " "))
        if spaced.any():
            careful = [CUT.split(t) for t in texts.filter(pa.array(spaced)).to_pylist()]
            out[spaced] = self.joined(pa.array(careful, pa.list_(pa.string())))
        return out.tolist()

    def joined(self, cut: pa.ListArray) -> list[bytes]:
        """The ids of each text in ``cut``, the lists of their pieces; each different piece is looked up once."""
        begin = cut.offsets.to_numpy() - cut.offsets[0].as_py()
        pieces = cut.flatten()
        later = np.ones(len(pieces), bool)
        later[begin[:-1]] = False  # a text's first piece has no space before it
        coded = pieces.filter(pa.array(later)).dictionary_encode()
        words = coded.dictionary.to_pylist()
        self.remember(set(words))
        ids = pa.array([self.known[w] for w in words], pa.large_binary()).take(coded.indices)
        ends = np.r_[0, np.cumsum(pa.compute.binary_length(ids).to_numpy(), dtype=np.int64)][begin - np.arange(len(begin))].tolist()
        packed = memoryview(ids.buffers()[2] or b"")
        first = self.whole(pieces.take(pa.array(begin[:-1])).to_pylist())
        out = np.empty(len(first), object)
        out[:] = [b"".join([f, packed[i:j], self.end]) for f, i, j in zip(first, ends, ends[1:])]
        return out

    def remember(self, pieces: set[str]) -> None:
        """Make sure that the ids of all ``pieces`` are known."""
        if len(self.known) > REMEMBERED:  # what occurs again goes on being remembered
            self.known = {p: self.known[p] for p in pieces & self.known.keys()}
        new = pieces.difference(self.known)
        # a comma or full stop after letters is a token of its own, so only the word before it is encoded
        ended = [p for p in new if p[-1:] in (",", ".") and p[:-1].isalpha()]
        new = list(new.difference(ended).union([p[:-1] for p in ended]).difference(self.known))
        for i in range(0, len(new), ENCODED):
            self.learn(new[i:i + ENCODED])
        self.known.update([(p, self.known[p[:-1]] + self.marks[p[-1]]) for p in ended])

    def learn(self, pieces: list[str]) -> None:
        """Encode ``pieces`` as one text; as none holds a space, each begins at a token that begins with one."""
        plain = [p for p in pieces if " " not in p]
        if plain:
            ids = array(self.code, self.tokenizer.encode_batch_fast([" " + " ".join(plain)], add_special_tokens=False)[0].ids)
            packed, width = ids.tobytes(), ids.itemsize
            cuts = (np.append(np.flatnonzero(self.spaced[np.asarray(ids)]), len(ids)) * width).tolist()
            self.known.update(zip(plain, [packed[i:j] for i, j in zip(cuts, cuts[1:])], strict=True))
        rest = [p for p in pieces if " " in p]
        self.known.update(zip(rest, self.whole([" " + p for p in rest])))


@lru_cache(1)
def encoder(tokenizer: str, end_id: int) -> Encoder:
    """The worker's encoder, kept from task to task."""
    return Encoder(tokenizer, end_id)


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that a folder's URI names; a plain path is local or mounted."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else os.path.abspath(uri))


def blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    """The places of ``texts`` in runs: ``BLOCK_BYTES`` at most follow the first text of each, which may be longer."""
    length = np.cumsum(np.asarray(pa.compute.fill_null(pa.compute.binary_length(texts), 0)), dtype=np.int64)
    yield from np.split(np.arange(len(texts)), np.flatnonzero(np.diff(length // BLOCK_BYTES)) + 1)


class FrameWriter:
    """Writes one file; each write must be whole before ``close`` returns its description."""

    def __init__(self, folder: str, width: int):
        self.store, base = filesystem(folder)
        self.name = f"{uuid.uuid4().hex}.u{8 * width}.zst"  # another name for each attempt: a lost task's files are never read
        self.out = self.store.open_output_stream(f"{base}/{self.name}", compression=None)
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.ids: list[int] = []
        self.table: list[tuple[int, int, int]] = []
        self.width, self.bytes, self.items = width, 0, 0

    def add(self, doc_id: int, ids: bytes) -> None:
        frame = self.packer.compress(ids)
        self.out.write(frame)
        self.ids.append(doc_id)
        self.table.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.bytes, self.items = self.bytes + len(frame), self.items + len(ids) // self.width

    def close(self) -> tuple[str, int, int]:
        own = np.array(self.ids, "<i8").tobytes()
        entries = np.array([*self.table, (len(own) + 8, 0, 0)], ENTRY).tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE_IDS, len(own)) + own)
        self.out.write(struct.pack("<II", SKIPPABLE_TABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(self.table) + 1, 0x80, SEEKABLE))
        self.out.close()
        return self.name, len(self.ids), self.items


class FrameReader:
    """Opens a file at its seek table and decompresses the documents asked for."""

    def __init__(self, folder: str, name: str):
        store, base = filesystem(folder)
        self.file = store.open_input_file(f"{base}/{name}")
        self.kind = np.dtype("<u2" if ".u16." in name else "<u4")
        size = self.file.size()
        n, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        table = np.frombuffer(self.file.read_at(n * ENTRY.itemsize, size - 9 - n * ENTRY.itemsize), ENTRY)
        starts = np.r_[0, np.cumsum(table["packed"], dtype=np.int64)]
        self.doc_ids = np.frombuffer(self.file.read_at(int(table["packed"][-1]) - 8, int(starts[-2]) + 8), "<i8")
        self.table, self.starts, self.sizes = table[:-1], starts[:-2], table["size"][:-1] // self.kind.itemsize

    def __getitem__(self, i: int) -> np.ndarray:
        """The ids of the ``i``-th document; a damaged frame raises an error."""
        packed, size, checksum = self.table[i].tolist()
        ids = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, int(self.starts[i])), max_output_size=size)
        if len(ids) != size or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {i} doesn't match its checksum")
        return np.frombuffer(ids, self.kind)


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> DataFrame:
    """Write the ids of ``docs(doc_id, text)`` to files in ``folder``, in ascending order of ``doc_id``.

    ``tokenizer`` is the text of a byte-level tokenizer file.  Each document ends
    with ``end_id``; null texts are empty; a null ``doc_id`` comes first, as the smallest long.
    Returns the manifest ``place, file, docs, tokens, start``: the files in order, with
    the number of ids before each.  Only files in the manifest belong to the result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, number = encoder(tokenizer, end_id), None, 0

        def close() -> pa.RecordBatch:
            name, n, tokens = writer.close()
            return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([number]), pa.array([name]), pa.array([n]), pa.array([tokens])],
                                              ["part", "number", "file", "docs", "tokens"])

        for batch in batches:
            part = batch.column(0)[0].as_py() if batch.num_rows else None
            ids, texts = batch.column(1).to_pylist(), batch.column(2)
            for rows in blocks(texts):
                for i, tokens in zip(rows.tolist(), encode(texts.take(pa.array(rows)))):
                    writer = writer or FrameWriter(folder, len(encode.end))
                    writer.add(ids[i], tokens)
                    if writer.bytes >= FILE_BYTES:
                        yield close()
                        writer, number = None, number + 1
        if writer:
            yield close()

    first = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    ordered = docs.select(first.alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    store, base = filesystem(folder)
    store.create_dir(base, recursive=True)
    files = ordered.select(F.spark_partition_id().cast("long").alias("part"), "doc_id", "text").mapInArrow(
        run, "part long, number long, file string, docs long, tokens long")
    line = Window.orderBy("part", "number")  # one row for each file of some 100 MB
    return materialize(files).select(
        F.row_number().over(line).alias("place"), "file", "docs", "tokens",
        F.coalesce(F.sum("tokens").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"))


def read_tokens(manifest: DataFrame, folder: str) -> DataFrame:
    """Every document of the files in ``manifest``: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before; the checksum covers the ids
    as little-endian unsigned 32-bit integers.  A file's documents are read in slices, by several tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, begin, low, high in zip(*(c.to_pylist() for c in batch.columns)):
                file = FrameReader(folder, name)
                start = begin + np.r_[0, np.cumsum(file.sizes, dtype=np.int64)][low:high]
                crc = [zlib.crc32(file[i].astype("<u4").tobytes()) for i in range(low, min(high, len(file.doc_ids)))]
                yield pa.RecordBatch.from_arrays([pa.array(file.doc_ids[low:high]), pa.array(start[: len(crc)]), pa.array(file.sizes[low:high].astype(np.int64)), pa.array(crc, pa.int64())],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # rows are small but stand for much work
    slices = manifest.select("file", "start", F.explode(F.sequence(F.lit(0), F.col("docs") - 1, F.lit(SLICE))).alias("low"))
    found = slices.select("file", "start", "low", F.col("low") + SLICE).repartition(tasks, "file", "low").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", F.when(F.col("doc_id") != -(1 << 63), F.col("doc_id")))


def tokenized_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All landed documents written as token ids and read back from the files."""
    return round_trip(read_table(spark, root, "documents", ["doc_id", "text"]), tokenizer_dir)


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` to a new folder under the shared one and read the files back.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    folder = new_folder(docs.sparkSession, "tokens")
    return read_tokens(write_tokens(docs, tokenizer, folder), folder)
