"""Label, split and evaluation jobs over the daily bar series.

The evaluation jobs score a stand-in forecast (yesterday's close or
direction) so that the metric plans run over every symbol's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.windows import lag, row_index, series
from barsmith.operators import metrics as mt
from barsmith.operators import returns as rt
from barsmith.operators import targets as tg
from barsmith.operators.indicators import _add
from barsmith.sources.bars import OHLCV, daily_series, daily_series_sql
from barsmith.store import name_for, write_table

# The results of forward_targets, chronological_split and time_series_folds in SQL (DuckDB dialect).
FORWARD_TARGETS_SQL = f"""
WITH s AS ({daily_series_sql()}),
r AS (SELECT symbol, ts, close, lead(close, 5) OVER w / NULLIF(close, 0) - 1 AS target_5d_return,
             close / NULLIF(lag(close, 5) OVER w, 0) - 1 AS r5
      FROM s WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
v AS (SELECT *, CASE WHEN count(r5) OVER f = 5 THEN stddev_samp(r5) OVER f END AS target_5d_volatility
      FROM r WINDOW f AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING))
SELECT symbol, ts, target_5d_return, (CASE WHEN target_5d_return > 0 THEN 1 ELSE 0 END)::INTEGER AS target_5d_direction,
       target_5d_volatility
FROM v
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH s AS ({daily_series_sql()}),
r AS (SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i,
             count(*) OVER (PARTITION BY symbol) AS n FROM s)
SELECT symbol, ts, CASE WHEN i < floor(n * 0.8) THEN 'train' ELSE 'validate' END AS role FROM r
"""

TIME_SERIES_FOLDS_SQL = f"""
WITH s AS ({daily_series_sql()}),
r AS (SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i,
             count(*) OVER (PARTITION BY symbol) // 6 AS b, count(*) OVER (PARTITION BY symbol) AS n FROM s),
f AS (SELECT r.*, k::INTEGER AS fold FROM r, range(5) t(k) WHERE b > 0)
SELECT symbol, ts, fold, CASE WHEN i < n - (5 - fold) * b THEN 'train' ELSE 'test' END AS role
FROM f WHERE i < n - (4 - fold) * b
"""


STAND_IN_SQL = f"""
WITH s AS ({daily_series_sql()})
SELECT * FROM (SELECT symbol, ts, close AS actual, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS predicted FROM s)
WHERE predicted IS NOT NULL
"""

REGRESSION_METRICS_SQL = f"""
WITH p AS ({STAND_IN_SQL})
SELECT symbol, count(*)::BIGINT AS n, avg((actual - predicted) ^ 2) AS mse, sqrt(avg((actual - predicted) ^ 2)) AS rmse,
       avg(abs(actual - predicted)) AS mae,
       1 - sum((actual - predicted) ^ 2) / NULLIF(var_pop(actual) * count(*), 0) AS r2,
       avg(CASE WHEN actual <> 0 THEN abs(actual - predicted) / abs(actual) END) AS mape
FROM p GROUP BY symbol
"""

PREDICTION_ERROR_SQL = f"""
WITH p AS ({STAND_IN_SQL})
SELECT symbol, ts, actual, predicted, abs(actual - predicted) AS error, predicted - abs(actual - predicted) AS lower,
       predicted + abs(actual - predicted) AS upper
FROM p
"""


CLASSIFICATION_METRICS_SQL = f"""
WITH s AS ({daily_series_sql()}),
r AS (SELECT symbol, ts, close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS r FROM s),
p AS (SELECT symbol, (CASE WHEN r > 0 THEN 1 ELSE 0 END) AS y,
             (CASE WHEN lag(r) OVER (PARTITION BY symbol ORDER BY ts) > 0 THEN 1 ELSE 0 END) AS yhat,
             lag(r) OVER (PARTITION BY symbol ORDER BY ts) AS prev_r, r FROM r),
q AS (SELECT * FROM p WHERE r IS NOT NULL AND prev_r IS NOT NULL),
c AS (SELECT symbol, k AS c, count(*) FILTER (WHERE y = k AND yhat = k) AS tp, count(*) FILTER (WHERE yhat = k) AS pc,
             count(*) FILTER (WHERE y = k) AS ac
      FROM q, (VALUES (0), (1)) t(k) GROUP BY symbol, k),
m AS (SELECT *, CASE WHEN pc > 0 THEN tp / pc ELSE 0 END AS pr, CASE WHEN ac > 0 THEN tp / ac ELSE 0 END AS re FROM c),
g AS (SELECT symbol, sum(ac * pr) AS wp, sum(ac * re) AS wr,
             sum(ac * CASE WHEN pr + re > 0 THEN 2 * pr * re / (pr + re) ELSE 0 END) AS wf, sum(tp) AS hits FROM m
      GROUP BY symbol),
n AS (SELECT symbol, count(*) AS n FROM q GROUP BY symbol)
SELECT symbol, n::BIGINT AS n, hits / n AS accuracy, wp / n AS precision, wr / n AS recall, wf / n AS f1
FROM g JOIN n USING (symbol)
"""

ROC_AUC_SQL = f"""
WITH s AS ({daily_series_sql()}),
r AS (SELECT symbol, ts, close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS r FROM s),
p AS (SELECT symbol, r, lag(r) OVER (PARTITION BY symbol ORDER BY ts) AS score FROM r),
q AS (SELECT symbol, CASE WHEN r > 0 THEN 1 ELSE 0 END AS y, score FROM p WHERE r IS NOT NULL AND score IS NOT NULL),
k AS (SELECT symbol, y, rank() OVER (PARTITION BY symbol ORDER BY score)
                        + (count(*) OVER (PARTITION BY symbol, score) - 1) / 2.0 AS mid FROM q),
g AS (SELECT symbol, count(*) FILTER (WHERE y = 1)::DOUBLE AS pos, count(*) FILTER (WHERE y = 0)::DOUBLE AS neg,
             sum(mid) FILTER (WHERE y = 1) AS rs FROM k GROUP BY symbol)
SELECT symbol, CASE WHEN pos > 0 AND neg > 0 THEN (rs - pos * (pos + 1) / 2) / (pos * neg) END AS auc FROM g
"""

FORECAST_PATH_METRICS_SQL = f"""
WITH s AS ({daily_series_sql()}),
t AS (SELECT * FROM (SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS k FROM s)
      WHERE k <= 60),
r AS (SELECT symbol, ts, close, close / NULLIF(lag(close) OVER w, 0) - 1 AS ret,
             max(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
      FROM t WINDOW w AS (PARTITION BY symbol ORDER BY ts))
SELECT symbol, CASE WHEN stddev_pop(ret) <> 0 THEN avg(ret) / stddev_pop(ret) * sqrt(252) END AS sharpe_ratio,
       greatest(max((peak - close) / NULLIF(peak, 0)), 0) AS max_drawdown
FROM r GROUP BY symbol
"""

def forward_targets(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("close",))
    return tg.forward_targets(s, 5).select("symbol", "ts", "target_5d_return", "target_5d_direction",
                                           "target_5d_volatility")


def complete_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars with no null among the OHLCV values (model inputs)."""
    return daily_series(spark, root, columns=OHLCV).dropna(subset=list(OHLCV))


def sequence_windows(spark: SparkSession, root: str) -> DataFrame:
    return tg.sequence_windows(complete_bars(spark, root), OHLCV, 60, 7)


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("close",))
    return tg.chronological_split(s, 0.2).select("symbol", "ts", "role")


def time_series_folds(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("close",))
    return tg.time_series_folds(s, 5).select("symbol", "ts", "fold", "role")


def scale_for_model(spark: SparkSession, root: str, stats_table: str = "model_scaling") -> DataFrame:
    """Min-max scale model inputs per symbol with statistics of the training rows; store the statistics."""
    s = tg.chronological_split(complete_bars(spark, root), 0.2)
    stats = write_table(tg.fit_minmax(s.where(F.col("role") == "train"), OHLCV), name_for(root, stats_table))
    scaled = tg.apply_minmax(s, stats, OHLCV)
    return scaled.select("symbol", "ts", *[f"{c}_scaled" for c in OHLCV],
                         F.col("close_scaled").alias("target_scaled"))


def _stand_in(spark, root):
    s = daily_series(spark, root, columns=("close",))
    pairs = s.select("symbol", "ts", F.col("close").alias("actual"), lag("close").alias("predicted"))
    return pairs.where(F.col("predicted").isNotNull())


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return mt.regression_metrics(_stand_in(spark, root))


def prediction_error(spark: SparkSession, root: str) -> DataFrame:
    pairs = _stand_in(spark, root)
    return mt.prediction_error(pairs.select("symbol", "ts", "actual"), pairs.select("symbol", "ts", "predicted"))


def _direction_pairs(spark, root):
    s = rt.with_daily_return(daily_series(spark, root, columns=("close",)), "r")
    s = _add(s, {"prev_r": lag("r")})
    s = s.where(F.col("r").isNotNull() & F.col("prev_r").isNotNull())
    return s.select("symbol", "ts", F.when(F.col("r") > 0, 1).otherwise(0).alias("label"),
                    F.when(F.col("prev_r") > 0, 1).otherwise(0).alias("prediction"), F.col("prev_r").alias("score"))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return mt.classification_metrics(_direction_pairs(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return mt.roc_auc(_direction_pairs(spark, root))


def forecast_path_metrics(spark: SparkSession, root: str, length: int = 60) -> DataFrame:
    """Sharpe ratio and maximum drawdown of each symbol's last ``length`` closes."""
    s = daily_series(spark, root, columns=("close",))
    newest = series().orderBy(F.col("ts").desc())
    path = s.select("*", F.row_number().over(newest).alias("_k")).where(F.col("_k") <= length).drop("_k")
    return mt.path_metrics(path)
