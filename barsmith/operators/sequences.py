"""Operators on sequence columns: attention pooling of windows and recursive roll-forward.

Windows are pooled a batch at a time as Arrow values, with all their rows in one
array, so windows of different length can stand in one column.  A forecast path is
rolled by Spark's array functions, one row per series, with the weights as literals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _softmax_pool(df: DataFrame, score: Callable[..., np.ndarray], states: str, width: int, prefix: str) -> DataFrame:
    """Add ``{prefix}_weights`` (softmax of the scores) and ``{prefix}_pooled`` (the weighted sum of states).

    ``score(rows, starts, sizes)`` scores every row of a batch, whose windows begin at ``starts``.
    Where a value is null, all weights and the pooled vector of its window are.
    """
    @F.arrow_udf("struct<weights:array<double>,pooled:array<double>>")
    def pool(windows: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(windows), 0).to_numpy(zero_copy_only=False)
        values = windows.flatten().flatten()
        rows, filled = values.to_numpy(zero_copy_only=False).reshape(-1, width), sizes > 0
        ends = np.r_[0, sizes.cumsum()]
        own, starts = sizes[filled], ends[:-1][filled]
        pooled, unknown, share = np.zeros((len(sizes), width)), np.zeros(len(sizes), bool), np.zeros(len(rows))
        if len(rows):
            scores = score(rows, starts, own)
            share = np.exp(scores - np.repeat(np.maximum.reduceat(scores, starts), own))
            share /= np.repeat(np.add.reduceat(share, starts), own)
            pooled[filled] = np.add.reduceat(share[:, None] * rows, starts)
            missing = values.is_null().to_numpy(zero_copy_only=False).reshape(-1, width).any(1)
            unknown[filled] = np.logical_or.reduceat(missing, starts)
        unknown |= (none := windows.is_null().to_numpy(zero_copy_only=False))
        weights = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(share, mask=np.repeat(unknown, sizes)), mask=pa.array(none))
        vectors = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * width, pa.int32()), pa.array(pooled.ravel(), mask=np.repeat(unknown, width)))
        return pa.StructArray.from_arrays([weights, vectors], ["weights", "pooled"])

    out = df.withColumn("_pool", pool(states))
    return out.withColumns({f"{prefix}_{x}": F.col("_pool")[x] for x in ("weights", "pooled")}).drop("_pool")


def additive_attention(df: DataFrame, states: str, w: Sequence[float], bias: Sequence[float],
                       prefix: str = "additive") -> DataFrame:
    """Additive pooling: ``a = softmax_t(tanh(h_t . w + bias_t))`` and ``sum_t a_t * h_t``.

    ``states`` names an ``array<array<double>>`` column (time by width);
    ``bias`` has one entry per time step.  Adds ``{prefix}_weights`` and
    ``{prefix}_pooled``.
    """
    wv, bv = np.asarray(w, float), np.asarray(bias, float)

    def score(rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.tanh(rows @ wv + bv[np.arange(len(rows)) - np.repeat(starts, sizes)])

    return _softmax_pool(df, score, states, len(wv), prefix)


def bilinear_attention(df: DataFrame, states: str, W: Sequence[Sequence[float]],
                       prefix: str = "bilinear") -> DataFrame:
    """Bilinear pooling against the last state: ``a = softmax_t(h_last . W . h_t)``; adds weights and pooled."""
    weights = np.asarray(W, float)

    def score(rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (np.repeat(rows[starts + sizes - 1] @ weights, sizes, axis=0) * rows).sum(1)

    return _softmax_pool(df, score, states, len(weights), prefix)


def roll_forward(history: Column, intercept: Column, weights: Column, order: int, steps: int) -> Column:
    """Extend ``history`` by ``steps`` values of ``intercept + sum_k weights[k] * x[t-1-k]``, each fed back.

    ``weights[k]`` applies to the value ``k + 1`` steps back; returns the
    ``steps`` new values.
    """
    def step(acc, _):
        nxt = intercept
        for k in range(order):
            nxt = nxt + weights[k] * F.element_at(acc, -(k + 1))
        return F.concat(acc, F.array(nxt))

    path = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), history, step)
    return F.slice(path, -steps, steps)
