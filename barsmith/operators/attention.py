"""Attention over the rows of a window, learnt together with a linear forecast from the pooled row.

The fit is a damped Gauss-Newton search.  Each step is one pass over the data:
every task forms its windows from stored stretches of the series, works out how
the forecast of each window changes with every weight, and sums the products;
Spark adds up these sums, whose number depends on the weights alone.  Only they
reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.windows import KEYS, TS
from barsmith.operators.blocks import in_blocks
from barsmith.session import checkpointed

# Windows worked on at a time in a task.
WINDOWS = 1024


@dataclass(frozen=True)
class Attention:
    """Scores of a window's ``length`` rows of ``width`` values, turned into weights that sum to one.

    ``additive``: ``tanh(row . w + bias[t])``.  ``bilinear``: ``last row . w . row``.
    The weights are one vector: those of the scores, the forecast's ``head``, its intercept.
    """

    kind: str
    length: int
    width: int

    @property
    def scored(self) -> int:
        return self.width + self.length if self.kind == "additive" else self.width ** 2

    def named(self, weights: np.ndarray) -> dict:
        own, head = weights[:self.scored], weights[self.scored:-1]
        named = {"head": head.tolist(), "intercept": float(weights[-1])}
        if self.kind == "additive":
            return named | {"w": own[:self.width].tolist(), "bias": own[self.width:].tolist()}
        return named | {"w": own.reshape(self.width, self.width).tolist()}

    def forecast(self, weights: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The forecast of each window ``x[i]`` and its derivative by every weight."""
        own, head = weights[:self.scored], weights[self.scored:-1]
        if self.kind == "additive":
            score = np.tanh(x @ own[:self.width] + own[self.width:])
        else:
            score = np.einsum("ni,ij,ntj->nt", x[:, -1], own.reshape(self.width, self.width), x, optimize=True)
        share = np.exp(score - score.max(1, keepdims=True))
        share /= share.sum(1, keepdims=True)
        pooled = np.einsum("nt,ntj->nj", share, x)
        by_score = share * (x @ head - (pooled @ head)[:, None])
        if self.kind == "additive":
            by_score = by_score * (1 - score ** 2)
            by_own = np.concatenate([np.einsum("nt,ntj->nj", by_score, x), by_score], 1)
        else:
            by_own = np.einsum("ni,nj->nij", x[:, -1], np.einsum("nt,ntj->nj", by_score, x)).reshape(len(x), -1)
        return pooled @ head + weights[-1], np.concatenate([by_own, pooled, np.ones((len(x), 1))], 1)


def packed_series(df: DataFrame, features: Sequence[str], target: str, length: int, horizon: int,
                  keys: Sequence[str] = KEYS, ts: str = TS) -> DataFrame:
    """Stretches of every series, each with the rows before it that its first window needs: ``x`` and ``y`` in time order."""
    blocks = in_blocks(df, length + horizon - 1, keys, ts)
    row = F.struct(ts, F.array(*[F.col(c).cast("double") for c in features]).alias("x"), F.col(target).cast("double").alias("y"))
    packed = blocks.groupBy(*keys, "_block").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    return checkpointed(packed.select("rows.x", "rows.y"))


def summed_products(stretches: DataFrame, layer: Attention, weights: np.ndarray, horizon: int) -> np.ndarray:
    """Products of all derivatives and the error, summed over all windows whose values are finite."""
    size = len(weights) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for rows, labels in zip(batch.column(0), batch.column(1)):
                x = rows.values.flatten().to_numpy(zero_copy_only=False).reshape(-1, layer.width)
                y = labels.values.to_numpy(zero_copy_only=False)[layer.length + horizon - 1:]
                if not len(y):
                    continue
                windows = np.lib.stride_tricks.sliding_window_view(x, layer.length, axis=0)[:len(y)].transpose(0, 2, 1)
                for i in range(0, len(y), WINDOWS):
                    part, label = windows[i:i + WINDOWS], y[i:i + WINDOWS]
                    known = np.isfinite(part).all((1, 2)) & np.isfinite(label)
                    guess, slopes = layer.forecast(weights, part[known])
                    both = np.concatenate([slopes, (guess - label[known])[:, None]], 1)
                    total += both.T @ both
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["place", "total"])

    sums = stretches.mapInArrow(run, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toPandas()
    out = np.zeros(size * size)
    out[sums["place"]] = sums["total"]
    return out.reshape(size, size)


def fit_attention(stretches: DataFrame, layer: Attention, horizon: int, steps: int = 15, settled: float = 1e-3,
                  ridge: float = 1e-4) -> dict:
    """The weights of ``layer`` that forecast ``y`` ``horizon`` rows after each window of ``packed_series`` best.

    Starts from equal attention, the plain mean of the window, and takes only
    steps that lower the squared error, until one lowers it by less than the
    share ``settled``.  The squares of the score weights count as error, ``ridge``
    for each window, so that attention stays even where the data don't call for
    more.  Without windows all weights are zero.
    """
    weights, damping = np.zeros(layer.scored + layer.width + 1), 1e-3
    kept = np.r_[np.full(layer.scored, ridge), np.zeros(layer.width + 1)]

    def error(sums: np.ndarray, at: np.ndarray) -> float:
        return sums[-1, -1] + sums[-2, -2] * (kept * at ** 2).sum()

    sums = summed_products(stretches, layer, weights, horizon)
    n = sums[-2, -2]
    for step in range(steps if n else 0):
        products, slope = sums[:-1, :-1] + n * np.diag(kept), sums[:-1, -1] + n * kept * weights
        tried = weights - np.linalg.solve(products + np.diag(damping * np.diag(products) + 1e-9 * n), slope)
        found = summed_products(stretches, layer, tried, horizon)
        if not error(found, tried) < error(sums, weights):
            damping *= 10
            continue
        # The first step only fits the forecast to the plain mean.
        done = step > 0 and error(found, tried) > (1 - settled) * error(sums, weights)
        weights, sums, damping = tried, found, damping / 10
        if done:
            break
    return layer.named(weights)
