"""Per-series summaries: prices, returns, extents and counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.windows import KEYS, TS, lag, ratio_change


def price_summary(df: DataFrame, keys: Sequence[str] = KEYS, ts: str = TS, column: str = "close") -> DataFrame:
    """Mean, highest, lowest and latest value per series (partial aggregation before the shuffle)."""
    c = F.col(column)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bars"),
        F.avg(c).alias(f"mean_{column}"),
        F.max(c).alias(f"max_{column}"),
        F.min(c).alias(f"min_{column}"),
        F.max_by(c, F.col(ts)).alias(f"latest_{column}"),
    )


def market_summary(df: DataFrame, keys: Sequence[str] = KEYS, ts: str = TS) -> DataFrame:
    """Price summary plus mean and sample volatility of one-row returns, in percent."""
    r = ratio_change(F.col("close"), lag("close", 1, keys, ts))
    with_r = df.select(*keys, ts, "close", r.alias("_r"))
    return with_r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bars"),
        F.avg("close").alias("mean_close"),
        F.max("close").alias("max_close"),
        F.min("close").alias("min_close"),
        F.max_by("close", F.col(ts)).alias("latest_close"),
        (F.avg("_r") * 100).alias("mean_return_pct"),
        (F.stddev_samp("_r") * 100).alias("volatility_pct"),
    )


def series_extent(df: DataFrame, keys: Sequence[str] = ("symbol", "interval"), ts: str = TS) -> DataFrame:
    """First and last time and distinct time count per series."""
    return df.groupBy(*keys).agg(F.min(ts).alias(f"first_{ts}"), F.max(ts).alias(f"last_{ts}"),
                                 F.count_distinct(ts).alias("bars"))


def count_rows(df: DataFrame, condition: str | None = None) -> DataFrame:
    """Row count under an optional SQL predicate, as a one-row table."""
    if condition:
        df = df.where(F.expr(condition))
    return df.agg(F.count(F.lit(1)).alias("count"))
