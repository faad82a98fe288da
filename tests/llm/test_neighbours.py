import os

import numpy as np
from pyspark.sql import functions as F

from barsmith.llm import neighbours


def brute(ids, vectors, asked, k=10):
    for q in asked:
        far = np.sqrt(((vectors - vectors[ids == q][0]) ** 2).sum(1))
        order = [i for i in np.lexsort((ids, far)) if ids[i] != q][:k]
        yield q, ids[order].tolist(), far[order]


def test_finds_nearly_all_true_neighbours(spark, root):
    frame = spark.read.parquet(os.path.join(root, "embeddings.parquet"))
    all_ = frame.toPandas()
    ids, vectors = all_["vec_id"].to_numpy(), np.stack(all_["embedding"]).astype(float)
    got = neighbours.nearest(frame, F.col("vec_id") % 10 == 0).toPandas().sort_values(["query_id", "rank"])
    hits = []
    for q, want, far in brute(ids, vectors, ids[ids % 10 == 0]):
        own = got[got.query_id == q]
        assert own["rank"].tolist() == list(range(1, 11)) and own["score"].is_monotonic_increasing
        assert np.allclose(own["score"], [np.linalg.norm(vectors[ids == v][0] - vectors[ids == q][0]) for v in own["vec_id"]], atol=1e-12)
        hits.append(len(set(want) & set(own["vec_id"])))
    assert np.mean(hits) >= 9.9


def test_odd_vectors_ties_and_few_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [4.0, 4.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]),
            (8, [None, 1.0]), (9, []), (10, [1.0]), (None, [1.0, 0.0]), (100, [0.0, 0.0]), (3, [4.0, 4.0])]
    frame = spark.createDataFrame([(*r, "s") for r in rows], "vec_id long, embedding array<double>, signs string")
    got = neighbours.nearest(frame, F.col("vec_id") % 100 == 0).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (0, 3, 3, 5.0)]
    assert neighbours.nearest(frame.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_different_vectors_of_one_id_all_take_part(spark):
    rows = [(0, [0.0, 1.0]), (0, [9.0, 1.0]), (1, [0.0, 2.0]), (1, [9.0, 3.0]), (1, [9.0, 3.0]), (2, [0.0, 5.0])]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, 3)
    assert [(r["rank"], r.vec_id, r.score) for r in got.orderBy("rank").collect()] == [(1, 1, 1.0), (2, 1, 2.0), (3, 2, 4.0)]
