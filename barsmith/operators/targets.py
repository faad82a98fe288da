"""Labels, sample windows and time-ordered splits for model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.windows import KEYS, TS, lag, lead, ratio_change, row_index, series, whole
from barsmith.operators.indicators import _add


def _drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def forward_targets(df: DataFrame, horizon: int = 5, keys: Sequence[str] = KEYS, ts: str = TS) -> DataFrame:
    """``target_{h}d_return``, ``_direction`` and ``_volatility`` (these read the future by design).

    Direction is 0 where the future return is unknown, as the labelling rule
    has it; training helpers drop those rows.  Volatility is the sample std
    of the ``h``-row returns at rows t+1..t+h, so it reads 2h rows ahead.
    """
    h = horizon
    df = _add(df, {f"target_{h}d_return": ratio_change(lead("close", h, keys, ts), F.col("close")),
                   "_hret": ratio_change(F.col("close"), lag("close", h, keys, ts))})
    w = series(keys, ts).rowsBetween(1, h)
    vol = F.when(F.count("_hret").over(w) == h, F.stddev_samp("_hret").over(w))
    r = F.col(f"target_{h}d_return")
    return _drop_helpers(_add(df, {f"target_{h}d_direction": F.when(r > 0, 1).otherwise(0),
                                   f"target_{h}d_volatility": vol}))


def sequence_windows(df: DataFrame, features: Sequence[str] = ("open", "high", "low", "close", "volume"),
                     length: int = 60, horizon: int = 7, target: str = "close", keys: Sequence[str] = KEYS,
                     ts: str = TS) -> DataFrame:
    """Input windows of ``length`` rows labelled with ``target`` ``horizon`` rows after the last one.

    One row per sample: ``x`` is ``array<array<double>>`` in time order, ``y``
    the label and ``ts`` the label's time.  A series of N rows gives
    ``N - length - horizon + 1`` samples.
    """
    w = series(keys, ts)
    frame = w.rowsBetween(-(length - 1), 0)
    vec = F.array(*[F.col(c).cast("double") for c in features])
    df = _add(df, {"_rn": row_index(keys, ts), "_x": F.collect_list(vec).over(frame),
                   "_y": F.lead(F.col(target).cast("double"), horizon).over(w), "_yts": F.lead(ts, horizon).over(w)})
    out = df.where((F.col("_rn") >= length - 1) & F.col("_yts").isNotNull())
    return out.select(*keys, F.col("_yts").alias(ts), F.col("_x").alias("x"), F.col("_y").alias("y"))


def multistep_windows(df: DataFrame, features: Sequence[str] = ("open", "high", "low", "close", "volume"),
                      length: int = 60, horizon: int = 5, target: str = "close", keys: Sequence[str] = KEYS,
                      ts: str = TS) -> DataFrame:
    """Input windows of ``length`` rows labelled with the next ``horizon`` values of ``target``.

    ``y`` is ``array<double>`` of the rows after the window's last row, and
    ``ts`` the window's last time; a series of N rows gives
    ``N - length - horizon + 1`` samples.
    """
    w = series(keys, ts)
    vec = F.array(*[F.col(c).cast("double") for c in features])
    ahead = w.rowsBetween(1, horizon)
    df = _add(df, {"_rn": row_index(keys, ts), "_x": F.collect_list(vec).over(w.rowsBetween(-(length - 1), 0)),
                   "_y": F.collect_list(F.col(target).cast("double")).over(ahead),
                   "_n": F.count(F.lit(1)).over(ahead)})
    out = df.where((F.col("_rn") >= length - 1) & (F.col("_n") == horizon) & (F.size("_y") == horizon))
    return out.select(*keys, ts, F.col("_x").alias("x"), F.col("_y").alias("y"))


def chronological_split(df: DataFrame, validation: float = 0.2, keys: Sequence[str] = KEYS,
                        ts: str = TS) -> DataFrame:
    """``role``: the first ``floor(n*(1-validation))`` rows of each series train, the rest validate."""
    df = _add(df, {"_i": row_index(keys, ts), "_n": F.count(F.lit(1)).over(whole(keys))})
    cut = F.floor(F.col("_n") * F.lit(1.0 - validation))
    return _drop_helpers(_add(df, {"role": F.when(F.col("_i") < cut, "train").otherwise("validate")}))


def date_cuts(df: DataFrame, shares: Sequence[float], ts: str = TS) -> list:
    """The dates of ``df`` before which the given shares of all its distinct dates lie."""
    days = df.select(ts).distinct()
    place = F.row_number().over(Window.orderBy(ts)) - 1  # one row for each date
    n = days.count()
    wanted = [min(n - 1, int(n * s)) for s in shares] if n else []
    found = {r["_i"]: r[ts] for r in days.withColumn("_i", place).where(F.col("_i").isin(wanted)).collect()}
    return [found[i] for i in wanted]


def split_at(df: DataFrame, start: Column, end: Column | None = None, held: str = "validate", label_end: str = "label_end",
             ts: str = TS) -> DataFrame:
    """``role`` for series pooled in one model: rows from ``start`` (to before ``end``) are ``held``, earlier ones train.

    Rows before ``start`` whose label is only known from ``start`` on are dropped,
    so that nothing held out is seen in training, whatever the series.
    """
    inside = F.col(ts) >= start if end is None else (F.col(ts) >= start) & (F.col(ts) < end)
    role = F.when(inside, held).when(F.col(label_end) < start, "train")
    return df.withColumn("role", role).where(F.col("role").isNotNull())


def time_series_folds(df: DataFrame, folds: int = 5, keys: Sequence[str] = KEYS, ts: str = TS) -> DataFrame:
    """Expanding folds: fold k tests the k-th of ``folds`` blocks of ``n // (folds+1)`` rows from the end.

    One row per (row, fold) for rows in the fold, with ``role`` ``train``
    (rows before the block) or ``test``.
    """
    df = _add(df, {"_i": row_index(keys, ts), "_n": F.count(F.lit(1)).over(whole(keys))})
    b = F.floor(F.col("_n") / (folds + 1))
    df = df.where(b > 0).select("*", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("fold"))
    start = F.col("_n") - (folds - F.col("fold")) * b
    end = F.col("_n") - (folds - 1 - F.col("fold")) * b
    role = F.when(F.col("_i") < start, "train").when(F.col("_i") < end, "test")
    return _drop_helpers(_add(df, {"role": role}).where(F.col("role").isNotNull()))


def fit_minmax(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """Per-series min and max of each column: the stored scaling statistics."""
    aggs = []
    for c in columns:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}_min"), F.max(F.col(c).cast("double")).alias(f"{c}_max")]
    return df.groupBy(*keys).agg(*aggs)


def apply_minmax(df: DataFrame, stats: DataFrame, columns: Sequence[str], keys: Sequence[str] = KEYS,
                 suffix: str = "scaled") -> DataFrame:
    """``{col}_{suffix} = (x - min)/(max - min)`` with stored statistics; 0 when max = min.

    The statistics table has one row per series, so this join shuffles only
    that small table against the rows' existing partitioning on ``keys``.
    """
    joined = df.join(stats, list(keys), "left")
    cols = []
    for c in columns:
        lo, hi = F.col(f"{c}_min"), F.col(f"{c}_max")
        cols.append(F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c).cast("double") - lo) / (hi - lo))
                    .alias(f"{c}_{suffix}"))
    return joined.select(*df.columns, *cols)


def invert_minmax(scaled, lo, hi):
    """Undo min-max scaling of a target column."""
    return scaled * (hi - lo) + lo
