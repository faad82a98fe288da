"""Nearest neighbours by one bit per dimension, with exact distances only where the bits can't decide.

Vectors are centred, scaled to length one and turned by a random rotation; the
index keeps the signs.  With the inner product of a vector and its own signs,
the signs give an unbiased estimate of its inner product with a query, and a
bound on the error.  Vectors whose distance might be among the smallest by
these bounds are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.common import materialize
from barsmith.sources.tables import read_table

# Queries sent to all tasks at a time, and pairs estimated at a time in a task.
QUERIES, PAIRS = 4096, 1 << 22


def usable(vectors: DataFrame) -> tuple[DataFrame, int]:
    """``vec_id, vector`` of doubles without null, zero, incomplete or non-finite vectors, and their length.

    Only vectors of the most common length take part.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    most = given.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = most.n if most else 1
    return given.where(F.size("vector") == size), size


def rotation(size: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def build_index(vectors: DataFrame, size: int, seed: int = 42) -> tuple[DataFrame, np.ndarray]:
    """Every vector with ``signs`` (packed bits), ``length`` from the centre and ``fit`` (inner product with its own signs)."""
    centre = vectors.select(*[F.avg(F.col("vector")[i]) for i in range(size)]).first()
    centre = np.array([x or 0.0 for x in centre])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(size, seed)
        for batch in batches:
            turned = (matrix(batch.column(1), size) - centre) @ turn
            length = np.linalg.norm(turned, axis=1)
            fit = np.abs(turned).sum(1) / np.sqrt(size) / np.where(length > 0, length, 1)
            signs = [row.tobytes() for row in np.packbits(turned > 0, axis=1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(signs, pa.binary()), pa.array(length), pa.array(fit)],
                                             ["vec_id", "vector", "signs", "length", "fit"])

    return vectors.mapInArrow(run, "vec_id long, vector array<double>, signs binary, length double, fit double"), centre


def search(index: DataFrame, centre: np.ndarray, queries: tuple[np.ndarray, np.ndarray], k: int, seed: int = 42, certainty: float = 3.0) -> DataFrame:
    """The ``k`` nearest of each task's vectors for each query: ``query_id, vec_id, score``.

    ``queries`` are up to ``QUERIES`` ids and vectors.  ``certainty`` is the width
    of the error bounds in standard errors.
    """
    size = len(centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, asked = queries
        turned = (asked - centre) @ rotation(size, seed)
        far = np.linalg.norm(turned, axis=1)
        turned = (turned / np.where(far > 0, far, 1)[:, None] / np.sqrt(size)).astype(np.float32)
        best = np.full((len(ids), k), np.inf), np.full((len(ids), k), np.iinfo(np.int64).max)
        step = max(1, PAIRS // max(1, len(ids)))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                own, vector = part.column(0).to_numpy(), matrix(part.column(1), size)
                packed = np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint8).reshape(len(own), -1)
                signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
                length, fit = part.column(3).to_numpy(), np.maximum(part.column(4).to_numpy(), 1e-9)
                guess = (turned @ signs.T) / fit
                error = certainty * np.sqrt(np.maximum(0, 1 - fit**2)) / fit / np.sqrt(max(1, size - 1)) + 1e-5
                middle, spread = length**2 + far[:, None] ** 2 - 2 * far[:, None] * length * guess, 2 * far[:, None] * length * error
                other = own != ids[:, None]
                limit = best[0][:, -1] ** 2
                if len(own) > k:  # one more, as a query may be among them
                    limit = np.minimum(limit, np.partition(np.where(other, middle + spread, np.inf), k - 1, axis=1)[:, k - 1])
                q, v = np.nonzero(other & (middle - spread <= limit[:, None] * (1 + 1e-9) + 1e-9))
                exact = np.concatenate([np.sqrt(((vector[v[i:i + 65536]] - asked[q[i:i + 65536]]) ** 2).sum(1)) for i in range(0, len(q), 65536)] or [np.empty(0)])
                q = np.concatenate([np.repeat(np.arange(len(ids)), k), q])
                exact, v = np.concatenate([best[0].ravel(), exact]), np.concatenate([best[1].ravel(), own[v]])
                order = np.lexsort((v, exact, q))
                place = np.arange(len(q)) - np.searchsorted(q[order], q[order])
                order = order[place < k]
                best = exact[order].reshape(-1, k), v[order].reshape(-1, k)
        found = np.isfinite(best[0])
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, found.sum(1))), pa.array(best[1][found]), pa.array(best[0][found])], ["query_id", "vec_id", "score"])

    return index.mapInArrow(run, "query_id long, vec_id long, score double")


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors for each row of ``vectors(vec_id, embedding)`` where ``is_query`` holds.

    Returns ``query_id, rank, vec_id, score``: Euclidean distances in double
    precision, nearest first, ties to the smaller id; fewer than ``k`` only if
    there are no more.  Null, zero, incomplete and non-finite vectors take no
    part; rows with a query's own id aren't its neighbours.  Repeated rows count once.
    Different vectors of one id all take part: a query id gets the ``k`` smallest
    distances from any of its vectors to any other, so a neighbour's id may come
    more than once.  The queries are taken in blocks, each against all rows, so that a block's size is bounded.
    """
    given, size = usable(vectors)
    given = given.dropDuplicates(["vec_id", "vector"])
    index, centre = build_index(given, size)
    index = materialize(index)
    asked = index.select("vec_id", "vector").where(is_query)
    blocks = max(1, -(-asked.count() // (QUERIES // 2)))
    found = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toPandas()
        queries = own["vec_id"].to_numpy(np.int64), np.array(own["vector"].tolist(), float).reshape(-1, size)
        part = search(index, centre, queries, k)
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest of all landed embeddings for each one whose id is divisible by 100."""
    return nearest(read_table(spark, root, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 100 == 0)
