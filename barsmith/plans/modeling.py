"""Model inputs over the daily bar series: candidate features, feature ranking and nearest-neighbour votes.

``candidate_features`` computes every plain indicator column in one job
(the windows share one exchange on ``symbol``; EMA and MACD come from one
ordered scan).  Rankings pool all symbols and reduce each column to a few
sums in a single aggregation with map-side partial aggregates, so only one
row per task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions.windows import safe_div
from barsmith.operators import indicators as ind
from barsmith.operators import price_features as pf
from barsmith.operators import returns as rt
from barsmith.operators import targets as tg
from barsmith.operators.indicators import _add
from barsmith.operators.neighbors import knn_vote
from barsmith.session import checkpointed
from barsmith.sources.bars import daily_series, daily_series_sql

SMA_PERIODS = (5, 10, 20, 50, 200)
DISTANCE_COLUMNS = tuple(f"dist_sma_{n}" for n in SMA_PERIODS)
VOLUME_COLUMNS = ("volume_sma_5", "volume_ratio_5", "volume_sma_10", "volume_ratio_10", "volume_sma_20",
                  "volume_ratio_20", "volume_oscillator")
# The plain indicator columns ranked by the selection jobs.
CANDIDATES = tuple(ind.INDICATOR_SET_COLUMNS) + DISTANCE_COLUMNS + VOLUME_COLUMNS


def candidate_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per daily bar: close, volume, the candidate columns, ``return_1d`` and ``momentum_10``."""
    s = daily_series(spark, root, columns=("close", "volume"))
    df = ind.indicator_set(s)
    df = _add(df, {**{f"dist_sma_{n}": safe_div(F.col("close") - F.col(f"sma_{n}"), F.col(f"sma_{n}"))
                      for n in SMA_PERIODS},
                   "return_1d": rt.daily_return("close")})
    df = pf.volume_ma(df)
    df = pf.momentum(df, (10,))
    return df.select("symbol", "ts", "close", "volume", *CANDIDATES, "return_1d", "momentum_10")


def _ranked(stats: DataFrame, value: str, top_n: int) -> DataFrame:
    order = Window.orderBy(F.col(value).desc_nulls_last(), F.col("feature"))
    return (stats.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= top_n).select("feature", value, "rank"))


def _unpivot_row(row_df: DataFrame, features: Sequence[str], value: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias(value)) for f in features])
    return row_df.select(F.inline(pairs))


def rank_by_correlation(df: DataFrame, features: Sequence[str], target: str, top_n: int = 20) -> DataFrame:
    """Top ``top_n`` features by absolute Pearson correlation with ``target`` over complete pairs.

    A constant column has no correlation (null) and ranks last; ties go to
    the smaller column name.
    """
    stats = df.agg(*[F.abs(safe_div(F.regr_sxy(target, f), F.sqrt(F.regr_sxx(target, f) * F.regr_syy(target, f))))
                     .alias(f) for f in features])
    return _ranked(_unpivot_row(stats, features, "abs_corr"), "abs_corr", top_n)


def rank_by_variance(df: DataFrame, features: Sequence[str], top_n: int = 20) -> DataFrame:
    """Top ``top_n`` features by sample variance of their non-null values; ties to the smaller name."""
    stats = df.agg(*[F.var_samp(f).alias(f) for f in features])
    return _ranked(_unpivot_row(stats, features, "variance"), "variance", top_n)


def select_by_correlation(spark: SparkSession, root: str, top_n: int = 20) -> DataFrame:
    return rank_by_correlation(candidate_features(spark, root), CANDIDATES, "return_1d", top_n)


def select_by_variance(spark: SparkSession, root: str, top_n: int = 20) -> DataFrame:
    return rank_by_variance(candidate_features(spark, root), CANDIDATES, top_n)


# knn_predict in SQL (DuckDB dialect) by brute force over all training rows, used by the tests.
KNN_PREDICT_SQL = f"""
WITH s AS ({daily_series_sql()}),
d AS (
  SELECT symbol, ts, close, close - lag(close) OVER w AS delta, lag(close) OVER w AS c1,
         lag(close, 10) OVER w AS c10, lead(close, 5) OVER w AS c5
  FROM s WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
g AS (
  SELECT *, CASE WHEN delta IS NULL THEN NULL WHEN delta > 0 THEN delta ELSE 0 END AS gain,
            CASE WHEN delta IS NULL THEN NULL WHEN delta < 0 THEN -delta ELSE 0 END AS loss
  FROM d
),
m AS (
  SELECT *, CASE WHEN count(gain) OVER w14 = 14 THEN avg(gain) OVER w14 END AS gm,
            CASE WHEN count(loss) OVER w14 = 14 THEN avg(loss) OVER w14 END AS lm
  FROM g WINDOW w14 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
f AS (
  SELECT symbol, ts, CASE WHEN gm + lm > 0 THEN gm / (gm + lm) END AS rsi,
         close / NULLIF(c1, 0) - 1 AS return_1d, close / NULLIF(c10, 0) - 1 AS momentum_10,
         CASE WHEN c5 / NULLIF(close, 0) - 1 > 0 THEN 1 ELSE 0 END AS y
  FROM m
),
c AS (SELECT * FROM f WHERE rsi IS NOT NULL AND return_1d IS NOT NULL AND momentum_10 IS NOT NULL),
t AS (SELECT * FROM c WHERE ts < TIMESTAMP '2024-01-01'),
q AS (SELECT * FROM c WHERE ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2025-01-01'),
p AS (
  SELECT q.symbol, q.ts, t.y,
         row_number() OVER (PARTITION BY q.symbol, q.ts
                            ORDER BY (q.rsi - t.rsi) ^ 2 + (q.return_1d - t.return_1d) ^ 2
                                     + (q.momentum_10 - t.momentum_10) ^ 2, t.symbol, t.ts) AS r
  FROM q, t
)
SELECT symbol, ts, CASE WHEN sum(y) >= 3 THEN 1 ELSE 0 END::INTEGER AS prediction
FROM p WHERE r <= 5 GROUP BY symbol, ts
"""


NEIGHBOUR_FEATURES = ("rsi", "return_1d", "momentum_10")


def short_features(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars with ``rsi_14 / 100``, ``return_1d`` and ``momentum_10``, their 5-day targets and when those are known."""
    df = ind.rsi(daily_series(spark, root, columns=("close",)), 14)
    df = tg.forward_targets(pf.momentum(rt.with_daily_return(df), (10,)), 5)
    return df.select("symbol", "ts", (F.col("rsi_14") / 100).alias("rsi"), "return_1d", "momentum_10", "target_5d_return",
                     "target_5d_direction", F.lead("ts", 5).over(Window.partitionBy("symbol").orderBy("ts")).alias("label_end"))


def knn_predict(spark: SparkSession, root: str, k: int = 5, split: str = "2024-01-01",
                until: str = "2025-01-01") -> DataFrame:
    """5-day direction of each bar from ``split`` to ``until`` by vote of its ``k`` nearest earlier bars.

    Features are ``rsi_14 / 100``, ``return_1d`` and ``momentum_10``;
    training rows are all bars before ``split``, of every symbol.
    """
    df = short_features(spark, root).drop("target_5d_return", "label_end").where(F.col("target_5d_direction").isNotNull())
    df = checkpointed(df)
    lo, hi = F.lit(split).cast("timestamp_ntz"), F.lit(until).cast("timestamp_ntz")
    train = df.where(F.col("ts") < lo)
    queries = df.where((F.col("ts") >= lo) & (F.col("ts") < hi))
    votes = knn_vote(train, queries, NEIGHBOUR_FEATURES, "target_5d_direction", k)
    return votes.select("symbol", "ts", F.col("prediction").cast("int").alias("prediction"))
