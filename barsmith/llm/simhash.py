"""Near-duplicate documents by SimHash fingerprints, linked with a meet-in-the-middle search.

Two fingerprints of 64 bits that differ in at most three bits agree in one of
their halves but for at most one bit.  So every distinct fingerprint is filed
under both halves, and under all variants of a half with one bit flipped;
fingerprints that meet under a half are compared in full.  Of two halves that
differ in one bit, exactly one has an even number of set bits, so only even
halves send out variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.common import connected_components, materialize
from barsmith.sources.tables import read_table

SEED = 42
# Shingles whose bits are counted at a time; bounds memory for very long texts.
BLOCK = 1 << 16
# Fingerprints under one key that are compared pairwise; more are filed anew under the bits not yet used.
PAIRWISE = 64


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of a text: bit i is 1 if it is set in over half of the shingle hashes.

    Only A-Z are lower-cased and only ASCII white space parts words.  A text of
    fewer words is one shingle; a text without words has fingerprint 0.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    size = np.fromiter(map(len, parts), np.int64, len(parts))
    end = np.cumsum(size + 1) - 1
    start = end - size
    k = min(words, len(parts))
    start, end = start[: len(parts) - k + 1], end[k - 1:]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(start), BLOCK):
        spans = zip(start[i:i + BLOCK].tolist(), end[i:i + BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(start), bitorder="little").view("<u8")[0])


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id, row_key`` (a hash of id and text) and the fingerprint ``fp`` as a signed long, for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(2)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))], ["doc_id", "row_key", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), "text").mapInArrow(run, "doc_id long, row_key long, fp long")


def near_halves(fp: np.ndarray, low: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys for bits ``low`` to ``low + width`` of each fingerprint: as they are, and with one flipped where they are even."""
    part = (fp >> np.uint64(low)) & np.uint64((1 << width) - 1)
    even = np.bitwise_count(part) % 2 == 0
    flips = part[even][:, None] ^ (np.uint64(1) << np.arange(width, dtype=np.uint64))
    return np.concatenate([part, flips.ravel()]), np.concatenate([fp, np.repeat(fp[even], width)])


def links_within(key: np.ndarray, fp: np.ndarray, free: tuple[int, int], distance: int) -> np.ndarray:
    """Pairs of fingerprints with equal ``key`` (sorted) that differ in 1 to ``distance`` bits.

    Large groups aren't compared pairwise: as two near members also agree in
    one half of the ``free`` bits but for one bit, they are filed again under these.
    """
    found = [np.empty((0, 2), np.uint64)]
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, np.int64)
    size = np.diff(np.r_[starts, len(key)])
    low, width = free
    if width > 4:
        for at in np.flatnonzero(size > PAIRWISE):
            group = np.unique(fp[starts[at]:starts[at] + size[at]])
            for part in (low, low + width // 2):
                k, f = near_halves(group, part, width // 2)
                order = np.argsort(k, kind="stable")
                found.append(links_within(k[order], f[order], (low + (width // 2 if part == low else 0), width // 2), distance))
        keep = np.repeat(size <= PAIRWISE, size)
        key, fp = key[keep], fp[keep]
        size = size[size <= PAIRWISE]
    for gap in range(1, int(size.max(initial=0))):
        near = (key[gap:] == key[:-gap]) & (fp[gap:] != fp[:-gap])
        a, b = fp[:-gap][near], fp[gap:][near]
        close = np.bitwise_count(a ^ b) <= distance
        found.append(np.stack([a[close], b[close]], axis=1))
    return np.concatenate(found)


def spanning(pairs: np.ndarray) -> np.ndarray:
    """Links ``(node, smallest node)`` that join the same nodes as ``pairs`` does, one for each node."""
    nodes, ends = np.unique(pairs, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        now = root.copy()
        np.minimum.at(now, root[a], low)
        np.minimum.at(now, root[b], low)
        now = now[now]
        if (now == root).all():
            return np.stack([nodes, nodes[root]], axis=1)[root != np.arange(len(nodes))]
        root = now


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``fp`` with at most ``distance`` (0 to 3) differing bits."""
    if not 0 <= distance <= 3:
        raise ValueError("halves with one flipped bit find up to 3 differing bits")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for half in (0, 1):
                key, own = near_halves(fp, 32 * half, 32)
                yield pa.RecordBatch.from_arrays([pa.array((key | np.uint64(half << 32)).view(np.int64)), pa.array(own.view(np.int64))], ["key", "fp"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((2, 0), np.uint64)

        def out(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            for half in (0, 1):  # the bits of the other half are free
                own = rows[:, rows[0] >> np.uint64(32) == half]
                pairs = spanning(links_within(own[0], own[1], (32 * (1 - half), 32), distance)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy(zero_copy_only=False).view(np.uint64) for c in batch.columns])], axis=1)
            if rows.shape[1]:
                cut = np.searchsorted(rows[0], rows[0, -1])  # the last key may go on in the next batch
                rest = rows[:, cut:]
                yield from out(rows[:, :cut])
        yield from out(rest)

    filed = prints.select("fp").distinct().mapInArrow(spread, "key long, fp long")
    return filed.repartition("key").sortWithinPartitions("key").mapInArrow(meet, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` differing bits.

    Returns ``doc_id, fingerprint, component_id`` for every row: the fingerprint
    as 16 hex digits and the smallest ``doc_id`` that can be reached, itself
    included; then ``row_key``, a hash of id and text, and ``is_first``, true for
    one document of each group.  Null and empty texts have fingerprint 0 and are linked like any
    other.  A null ``doc_id`` stays null and counts as the largest.
    Repeated rows stay, with equal results.  Other columns of ``docs`` are not read.
    """
    prints = materialize(fingerprints(docs, words))
    roots = connected_components(near_links(prints, distance))
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = prints.groupBy("fp").agg(F.min(place).alias("first"))
    group = first.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    lowest = group.groupBy("root").agg(F.min("first").alias("lowest"))
    named = group.join(lowest, "root").select("fp", "lowest")
    return prints.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("lowest.doc_id").alias("component_id"),
        "row_key", (F.col("lowest.row_key") == F.col("row_key")).alias("is_first"))


def one_of_each(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs``, unchanged, of which one stays for each group of near-duplicates."""
    stay = near_duplicates(docs, words, distance).where("is_first").select(F.col("row_key").alias("stay_key")).distinct()
    # whole rows are kept in one column, so that theirs can have any names
    keyed = docs.select(F.struct("*").alias("row"), row_key().alias("own_key"))
    kept = keyed.join(stay, keyed["own_key"] == stay["stay_key"], "left_semi")
    copies = Window.partitionBy("own_key").orderBy(F.lit(0))
    return kept.withColumn("copy", F.row_number().over(copies)).where("copy = 1").select("row.*")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over all landed documents: three-word shingles, up to three differing bits."""
    return near_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]))
