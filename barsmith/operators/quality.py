"""Data quality: validation reports, bar cleaning, outlier rules and normalisers.

Per-series statistics (mean, std, quartiles) are window aggregates over the
whole series partition: evaluated once per partition and shared by its rows,
with no join back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.windows import KEYS, TS, bfill, ffill, floor_at, whole
from barsmith.operators.indicators import _add
from barsmith.sources.bars import OHLCV, pick_versions
from barsmith.sources.tables import require_columns

PRICES = ("open", "high", "low", "close")


def validate_bars(bars: DataFrame, keys: Sequence[str] = ("symbol", "interval"), ts: str = TS) -> DataFrame:
    """Quality report per series: null counts, repeated times, non-positive prices, negative volumes.

    A set of bars is invalid only when it is empty or lacks a column; the
    counts are warnings.  Repeated rows count every time.
    """
    require_columns(bars, tuple(keys) + (ts,) + OHLCV, "bars")
    nonpos = F.lit(False)
    for p in PRICES:
        nonpos = nonpos | (F.col(p) <= 0)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in OHLCV]
    aggs += [(F.count(F.lit(1)) - F.count_distinct(ts)).alias("duplicate_ts"),
             F.count_if(nonpos).alias("nonpositive_price"), F.count_if(F.col("volume") < 0).alias("negative_volume")]
    return bars.groupBy(*keys).agg(*aggs).withColumn("valid", F.col("rows") > 0)


def news_report(news: DataFrame, required: Sequence[str] = ("title", "published", "url"), not_null: Sequence[str] = ("title", "published")) -> DataFrame:
    """One row with the rows of ``news``, the nulls in its required columns, and ``valid``: some rows, and none of them without title or time.

    These are plain counts.  An ``Observation`` would stay with the session,
    and classifiers fitted later in it could not be sent to the executors.
    """
    require_columns(news, required, "news")
    counts = news.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in required])
    valid = F.col("rows") > 0
    for c in not_null:
        valid = valid & (F.col(f"null_{c}") == 0)
    return counts.withColumn("valid", valid)


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename capitalised OHLCV columns (``Close``, else ``Adj Close``) to lower case."""
    present = {c.lower(): c for c in df.columns}
    renames = {}
    for c in OHLCV:
        if c in df.columns:
            continue
        if c in present:
            renames[present[c]] = c
        elif c == "close" and "adj close" in present:
            renames[present["adj close"]] = c
    return df.withColumnsRenamed(renames) if renames else df


def clean_bars(bars: DataFrame, keys: Sequence[str] = ("symbol", "interval"), ts: str = TS,
               min_price: float = 0.01) -> DataFrame:
    """One row per ``(keys, ts)``, gaps filled, bad values floored.

    Keeps the earliest-fetched version (ties: greatest close, then volume);
    fills each null value from the last earlier value, else the first later
    one; then floors volume at 0 and prices at ``min_price``.  Spikes and
    weekend bars are kept.  Fills read the future (backward fill).
    """
    bars = standardize_columns(bars)
    require_columns(bars, tuple(keys) + (ts, "fetched_at") + OHLCV, "bars")
    kept = pick_versions(bars, list(keys), ts, newest=False)
    filled = {c: F.coalesce(ffill(c, keys, ts), bfill(c, keys, ts)) for c in OHLCV}
    out = kept.select(*keys, ts, *[filled[c].alias(c) for c in OHLCV], "provider", "fetched_at")
    cleaned = [floor_at(F.col(c), min_price).alias(c) for c in PRICES]
    vol = F.when(F.col("volume") < 0, F.lit(0).cast("bigint")).otherwise(F.col("volume")).alias("volume")
    return out.select(*keys, ts, *cleaned, vol, "provider", "fetched_at")


def _stats(c: str, keys: Sequence[str]) -> dict[str, Column]:
    w = whole(keys)
    x = F.col(c).cast("double")
    return {"mean": F.avg(x).over(w), "std": F.stddev_samp(x).over(w), "min": F.min(x).over(w),
            "max": F.max(x).over(w), "q1": F.percentile(x, 0.25).over(w), "q3": F.percentile(x, 0.75).over(w),
            "median": F.percentile(x, 0.5).over(w)}


def with_stats(df: DataFrame, columns: Sequence[str], stats: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """Append ``_{col}_{stat}`` per-series statistics as window aggregates."""
    cols = {}
    for c in columns:
        s = _stats(c, keys)
        for name in stats:
            cols[f"_{c}_{name}"] = s[name]
    return _add(df, cols)


def _drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def zscore_flag(c: str, threshold: float = 3.0) -> Column:
    x, m, s = F.col(c).cast("double"), F.col(f"_{c}_mean"), F.col(f"_{c}_std")
    return F.coalesce((s > 0) & (F.abs(x - m) / s > threshold), F.lit(False))


def iqr_flag(c: str, k: float = 3.0) -> Column:
    x, q1, q3 = F.col(c).cast("double"), F.col(f"_{c}_q1"), F.col(f"_{c}_q3")
    iqr = q3 - q1
    return F.coalesce((x < q1 - k * iqr) | (x > q3 + k * iqr), F.lit(False))


def outliers_zscore(df: DataFrame, columns: Sequence[str] = ("close", "volume"), threshold: float = 3.0,
                    keys: Sequence[str] = KEYS) -> DataFrame:
    """``{col}_outlier``: more than ``threshold`` sample std from the series mean; false when std is 0."""
    df = with_stats(df, columns, ("mean", "std"), keys)
    return _drop_helpers(_add(df, {f"{c}_outlier": zscore_flag(c, threshold) for c in columns}))


def outliers_iqr(df: DataFrame, columns: Sequence[str] = ("close", "volume"), k: float = 3.0,
                 keys: Sequence[str] = KEYS) -> DataFrame:
    """``{col}_outlier``: outside ``[q1 - k*IQR, q3 + k*IQR]`` (linear-interpolation quartiles)."""
    df = with_stats(df, columns, ("q1", "q3"), keys)
    return _drop_helpers(_add(df, {f"{c}_outlier": iqr_flag(c, k) for c in columns}))


def outliers_clip(df: DataFrame, column: str = "close", threshold: float = 3.0, fence: float = 1.5,
                  keys: Sequence[str] = KEYS) -> DataFrame:
    """``{col}_clipped``: z-score-flagged values clipped to the ``fence`` IQR fences; others unchanged."""
    df = with_stats(df, (column,), ("mean", "std", "q1", "q3"), keys)
    q1, q3 = F.col(f"_{column}_q1"), F.col(f"_{column}_q3")
    lo, hi = q1 - fence * (q3 - q1), q3 + fence * (q3 - q1)
    x = F.col(column)
    clipped = F.when(zscore_flag(column, threshold), F.least(F.greatest(x, lo), hi)).otherwise(x)
    return _drop_helpers(_add(df, {f"{column}_clipped": clipped}))


def outliers_impute(df: DataFrame, column: str = "close", threshold: float = 3.0,
                    keys: Sequence[str] = KEYS) -> DataFrame:
    """Flagged values replaced by the series mean and by its median (outliers included in both)."""
    df = with_stats(df, (column,), ("mean", "std", "median"), keys)
    flag = zscore_flag(column, threshold)
    x = F.col(column)
    return _drop_helpers(_add(df, {
        f"{column}_mean_imputed": F.when(flag, F.col(f"_{column}_mean")).otherwise(x),
        f"{column}_median_imputed": F.when(flag, F.col(f"_{column}_median")).otherwise(x)}))


def outliers_remove(df: DataFrame, columns: Sequence[str] = ("close", "volume"), threshold: float = 3.0,
                    keys: Sequence[str] = KEYS) -> DataFrame:
    """Rows flagged in no column (each row is dropped once however many flags it has)."""
    df = with_stats(df, columns, ("mean", "std"), keys)
    any_flag = F.lit(False)
    for c in columns:
        any_flag = any_flag | zscore_flag(c, threshold)
    return _drop_helpers(df.where(~any_flag))


def normalize(df: DataFrame, columns: Sequence[str], method: str = "zscore", keys: Sequence[str] = KEYS,
              suffix: str | None = None) -> DataFrame:
    """Scale columns per series: ``zscore``, ``minmax`` or ``robust`` (centred on q1).

    A column whose scale is 0 (or undefined) is passed unchanged.  The
    statistics cover the whole series, so this reads the future.
    """
    needs = {"zscore": ("mean", "std"), "minmax": ("min", "max"), "robust": ("q1", "q3")}[method]
    suffix = suffix or {"zscore": "z", "minmax": "mm", "robust": "robust"}[method]
    df = with_stats(df, columns, needs, keys)
    cols = {}
    for c in columns:
        x = F.col(c).cast("double")
        a, b = (F.col(f"_{c}_{n}") for n in needs)
        if method == "zscore":
            centre, scale = a, b
        else:
            centre, scale = a, b - a
        cols[f"{c}_{suffix}"] = F.when(scale.isNotNull() & (scale != 0), (x - centre) / scale).otherwise(x)
    return _drop_helpers(_add(df, cols))
