"""Recurrences over ordered series (exponential averages and their variants).

No DataFrame window function can read its own previous output, so the
recurrences run in one ordered pass per series inside
``groupBy(keys).applyInPandas``.  Placed after the window operators of a job,
the grouping reuses their exchange on ``keys``: the job still shuffles once.

Memory: one series (one symbol and interval) is held by one task.  A series
grows with its calendar span and bar size (about 252 daily or 1,800 hourly
bars a year), not with the number of symbols, so the group size is bounded
while the table grows by adding symbols.  Statistics of the last ``n`` rows
don't need even that: ``scan_frames`` works on blocks of a series.

A job lists its recurrences as specs; each is evaluated in order, so a spec
may read the output of an earlier one (the MACD signal reads the MACD line).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from barsmith.operators.blocks import in_blocks


@dataclass(frozen=True)
class Ema:
    """``m_t = a*x_t + (1-a)*m_{t-1}`` from row ``start``; null before it.

    The value on row ``start`` is ``x[start]`` (``seed='first'``) or the mean
    of ``x[seed_from..start]`` (``seed='mean'``).
    """

    out: str
    src: str
    alpha: float
    start: int = 0
    seed: str = "first"
    seed_from: int = 0


@dataclass(frozen=True)
class EwmVar:
    """Unadjusted exponentially weighted variance, bias-corrected.

    With ``d = x_t - m_{t-1}``: ``v_t = (1-a)*(v_{t-1} + a*d*d)`` and
    ``s_t = (1-a)^2*s_{t-1} + a^2`` from ``v_0 = 0, s_0 = 1``; the variance is
    ``v_t / (1 - s_t)``, null on row 0.
    """

    out: str
    src: str
    alpha: float


@dataclass(frozen=True)
class Frame:
    """A statistic of the last ``n`` values: mean, std, min, max, median, var, skew or kurt; null while any is missing."""

    out: str
    src: str
    n: int
    fn: str


@dataclass(frozen=True)
class Slope:
    """Sample covariance of ``src`` and ``base`` over the variance of ``base``, in the last ``n`` rows.

    Null while a value is missing, and where ``base`` is constant.
    """

    out: str
    src: str
    base: str
    n: int


@dataclass(frozen=True)
class Median:
    """The median of all values up to each row; missing ones are left out."""

    out: str
    src: str


@dataclass(frozen=True)
class Diff:
    """``out = a - b`` between recurrences."""

    out: str
    a: str
    b: str


Spec = Ema | EwmVar | Diff | Frame | Slope | Median


def ema_values(x: np.ndarray, alpha: float, start: int = 0, seed: str = "first", seed_from: int = 0) -> np.ndarray:
    """The ``Ema`` recurrence over one ordered array."""
    n = len(x)
    out = np.full(n, np.nan)
    if n <= start:
        return out
    if seed == "mean":
        first = float(np.mean(x[seed_from:start + 1]))
    else:
        first = float(x[start])
    tail = np.concatenate([[first], x[start + 1:]])
    out[start:] = pd.Series(tail).ewm(alpha=alpha, adjust=False).mean().to_numpy()
    if np.isnan(first):
        out[start:] = np.nan
    return out


def ewm_var_values(x: np.ndarray, alpha: float) -> np.ndarray:
    """The ``EwmVar`` recurrence over one ordered array."""
    return pd.Series(x).ewm(alpha=alpha, adjust=False, ignore_na=True).var().to_numpy()


# Rows whose frames are laid side by side at a time.
FRAME_ROWS = 1 << 14


def frame_values(x: np.ndarray, n: int, fn: str) -> np.ndarray:
    """A statistic of each value and the ``n - 1`` before it; NaN where one of them is missing.

    Every frame is summed up afresh, so errors don't add up along the series.
    """
    out = np.full(len(x), np.nan)
    for i in range(0, len(x) - n + 1, FRAME_ROWS):
        v = np.lib.stride_tricks.sliding_window_view(x[i:i + FRAME_ROWS + n - 1], n)
        if fn in ("mean", "min", "max", "median"):
            found = getattr(np, fn)(v, axis=1)
        elif n < {"std": 2, "var": 2, "skew": 3, "kurt": 4}[fn]:
            continue
        elif fn in ("std", "var"):
            found = getattr(np, fn)(v, axis=1, ddof=1)
        else:
            d = v - v.mean(axis=1, keepdims=True)
            m2 = np.where(v.max(axis=1) > v.min(axis=1), (d * d).mean(axis=1), np.nan)
            if fn == "skew":
                found = (d ** 3).mean(axis=1) / m2 ** 1.5 * np.sqrt(n * (n - 1)) / (n - 2)
            else:
                found = ((n + 1) * ((d ** 4).mean(axis=1) / m2 ** 2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3))
        out[i + n - 1:i + n - 1 + len(found)] = found
    return out


def slope_values(y: np.ndarray, x: np.ndarray, n: int) -> np.ndarray:
    """The ``Slope`` of each row over ordered arrays; every frame is summed up afresh."""
    out = np.full(len(x), np.nan)
    for i in range(0, len(x) - n + 1, FRAME_ROWS):
        u, v = (np.lib.stride_tricks.sliding_window_view(a[i:i + FRAME_ROWS + n - 1], n) for a in (x, y))
        d = u - u.mean(axis=1, keepdims=True)
        spread = np.where(u.max(axis=1) > u.min(axis=1), np.einsum("ij,ij->i", d, d), np.nan)
        out[i + n - 1:i + n - 1 + len(u)] = np.einsum("ij,ij->i", d, v - v.mean(axis=1, keepdims=True)) / spread
    return out


def _apply_specs(pdf: pd.DataFrame, ts: str, specs: Sequence[Spec]) -> pd.DataFrame:
    pdf = pdf.sort_values(ts, kind="mergesort").reset_index(drop=True)
    for spec in specs:
        if isinstance(spec, Ema):
            x = pdf[spec.src].to_numpy(dtype="float64", na_value=np.nan)
            pdf[spec.out] = ema_values(x, spec.alpha, spec.start, spec.seed, spec.seed_from)
        elif isinstance(spec, EwmVar):
            x = pdf[spec.src].to_numpy(dtype="float64", na_value=np.nan)
            pdf[spec.out] = ewm_var_values(x, spec.alpha)
        elif isinstance(spec, Frame):
            x = pdf[spec.src].to_numpy(dtype="float64", na_value=np.nan)
            pdf[spec.out] = frame_values(x, spec.n, spec.fn)
        elif isinstance(spec, Slope):
            y, x = (pdf[c].to_numpy(dtype="float64", na_value=np.nan) for c in (spec.src, spec.base))
            pdf[spec.out] = slope_values(y, x, spec.n)
        elif isinstance(spec, Median):
            pdf[spec.out] = pdf[spec.src].astype("float64").expanding(1).median()
        else:
            pdf[spec.out] = pdf[spec.a].astype("float64") - pdf[spec.b].astype("float64")
    return pdf


def scan_frames(df: DataFrame, specs: Sequence[Frame | Slope], keys: Sequence[str] = ("symbol",), ts: str = "ts") -> DataFrame:
    """``scan`` for statistics that look back a bounded number of rows, in blocks of each series instead of all of it."""
    blocks = in_blocks(df, max(spec.n for spec in specs) - 1, keys, ts)
    return scan(blocks, specs, (*keys, "_block"), ts).where("_own").drop("_own", "_block")


def scan(df: DataFrame, specs: Sequence[Spec], keys: Sequence[str] = ("symbol",), ts: str = "ts",
         drop: Sequence[str] = ()) -> DataFrame:
    """Add one double column per spec, computed in one ordered pass per series.

    All input columns pass through; ``drop`` names helper columns to leave out.
    """
    fields = [f for f in df.schema.fields if f.name not in drop]
    for spec in specs:
        fields.append(T.StructField(spec.out, T.DoubleType(), True))
    schema = T.StructType(fields)
    names = [f.name for f in fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = _apply_specs(pdf, ts, specs)
        return out[names]

    return df.groupBy(*keys).applyInPandas(run, schema)
