"""Indicator jobs over the daily bar series of every listed symbol.

Each job reads ``price_bars`` under ``root``, keeps one version per
``(symbol, ts)`` of the daily bars (earliest arrival; index symbols left out)
and returns one row per bar with the indicator columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import indicators as ind
from barsmith.operators import summary
from barsmith.sources.bars import daily_series, daily_series_sql

# The results of rsi, bollinger, obv, market_summary and sma in SQL (DuckDB
# dialect), used by the tests.
RSI_SQL = f"""
WITH s AS ({daily_series_sql()}),
d AS (SELECT symbol, ts, close - lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS delta FROM s),
g AS (SELECT symbol, ts, CASE WHEN delta IS NULL THEN NULL WHEN delta > 0 THEN delta ELSE 0 END AS gain,
             CASE WHEN delta IS NULL THEN NULL WHEN delta < 0 THEN -delta ELSE 0 END AS loss FROM d),
m AS (SELECT symbol, ts, CASE WHEN count(gain) OVER w = 14 THEN avg(gain) OVER w END AS gm,
             CASE WHEN count(loss) OVER w = 14 THEN avg(loss) OVER w END AS lm
      FROM g WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol, ts, CASE WHEN gm + lm > 0 THEN 100 * gm / (gm + lm) END AS rsi_14 FROM m
"""

BOLLINGER_SQL = f"""
WITH s AS ({daily_series_sql()}),
m AS (SELECT symbol, ts, close, CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS mid,
             CASE WHEN count(close) OVER w = 20 THEN stddev_samp(close) OVER w END AS sd
      FROM s WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT symbol, ts, mid AS bb_middle, mid + 2 * sd AS bb_upper, mid - 2 * sd AS bb_lower,
       (4 * sd) / NULLIF(mid, 0) AS bb_bandwidth, (close - (mid - 2 * sd)) / NULLIF(4 * sd, 0) AS bb_percent_b
FROM m
"""

OBV_SQL = f"""
WITH s AS ({daily_series_sql()}),
d AS (SELECT symbol, ts, close, coalesce(volume, 0) AS v, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev,
             row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn FROM s)
SELECT symbol, ts, sum(CASE WHEN rn = 1 THEN v WHEN close > prev THEN v WHEN close < prev THEN -v ELSE 0 END)
       OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE AS obv
FROM d
"""

ATR_SQL = f"""
WITH s AS ({daily_series_sql()}),
t AS (SELECT symbol, ts, CASE WHEN lag(close) OVER w IS NULL THEN abs(high - low)
                              ELSE greatest(abs(high - low), abs(high - lag(close) OVER w), abs(low - lag(close) OVER w))
                         END AS tr
      FROM s WINDOW w AS (PARTITION BY symbol ORDER BY ts))
SELECT symbol, ts, CASE WHEN count(tr) OVER w = 14 THEN avg(tr) OVER w END AS atr_14
FROM t WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
"""

STOCHASTIC_SQL = f"""
WITH s AS ({daily_series_sql()}),
k AS (SELECT symbol, ts,
             CASE WHEN count(high) OVER w = 14 AND count(low) OVER w = 14
                  THEN 100 * (close - min(low) OVER w) / NULLIF(max(high) OVER w - min(low) OVER w, 0) END AS stoch_k
      FROM s WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol, ts, stoch_k, CASE WHEN count(stoch_k) OVER w = 3 THEN avg(stoch_k) OVER w END AS stoch_d
FROM k WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

ICHIMOKU_SQL = f"""
WITH s AS ({daily_series_sql()}),
m AS (SELECT symbol, ts, close, CASE WHEN count(high) OVER w9 = 9 AND count(low) OVER w9 = 9 THEN (max(high) OVER w9 + min(low) OVER w9) / 2 END AS mid9, CASE WHEN count(high) OVER w26 = 26 AND count(low) OVER w26 = 26 THEN (max(high) OVER w26 + min(low) OVER w26) / 2 END AS mid26, CASE WHEN count(high) OVER w52 = 52 AND count(low) OVER w52 = 52 THEN (max(high) OVER w52 + min(low) OVER w52) / 2 END AS mid52
      FROM s WINDOW w9 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 8 PRECEDING AND CURRENT ROW), w26 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 25 PRECEDING AND CURRENT ROW), w52 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 51 PRECEDING AND CURRENT ROW))
SELECT symbol, ts, mid9 AS ichimoku_tenkan_sen, mid26 AS ichimoku_kijun_sen,
       lag((mid9 + mid26) / 2, 26) OVER w AS ichimoku_senkou_span_a, lag(mid52, 26) OVER w AS ichimoku_senkou_span_b,
       lead(close, 26) OVER w AS ichimoku_chikou_span
FROM m WINDOW w AS (PARTITION BY symbol ORDER BY ts)
"""

MARKET_SUMMARY_SQL = f"""
WITH s AS ({daily_series_sql(True)}),
r AS (
  SELECT *, close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS r FROM s
)
SELECT symbol, count(*)::BIGINT AS bars, avg(close) AS mean_close, max(close) AS max_close,
       min(close) AS min_close, arg_max(close, ts) AS latest_close,
       100 * avg(r) AS mean_return_pct, 100 * stddev_samp(r) AS volatility_pct
FROM r GROUP BY symbol
"""

SMA_SQL = f"""
WITH s AS ({daily_series_sql()})
SELECT symbol, ts,
""" + ",\n".join(
    f"  CASE WHEN count(close) OVER w{n} = {n} THEN avg(close) OVER w{n} END AS sma_{n}" for n in (5, 10, 20, 50, 200)
) + "\nFROM s WINDOW " + ", ".join(
    f"w{n} AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    for n in (5, 10, 20, 50, 200))


def market_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol (index symbols included): close statistics and daily-return mean and volatility in percent."""
    s = daily_series(spark, root, include_index=True, columns=("close",))
    return summary.market_summary(s).select(
        "symbol", "bars", "mean_close", "max_close", "min_close", "latest_close",
        "mean_return_pct", "volatility_pct")


def sma(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("close",))
    return ind.sma(s).select("symbol", "ts", "sma_5", "sma_10", "sma_20", "sma_50", "sma_200")


def ema(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("close",))
    return ind.ema(s).select("symbol", "ts", "ema_12", "ema_26")


def rsi(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("close",))
    return ind.rsi(s).select("symbol", "ts", "rsi_14")


def macd(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("close",))
    return ind.macd(s).select("symbol", "ts", "macd_line", "macd_signal", "macd_histogram")


def bollinger(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("close",))
    return ind.bollinger(s).select("symbol", "ts", "bb_middle", "bb_upper", "bb_lower", "bb_bandwidth",
                                   "bb_percent_b")


def atr(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("high", "low", "close"))
    return ind.atr(s).select("symbol", "ts", "atr_14")


def adx(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("high", "low", "close"))
    return ind.adx(s).select("symbol", "ts", "plus_di_14", "minus_di_14", "adx_14", "atr_14")


def stochastic(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("high", "low", "close"))
    return ind.stochastic(s).select("symbol", "ts", "stoch_k", "stoch_d")


def obv(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("close", "volume"))
    return ind.obv(s).select("symbol", "ts", "obv")


def ichimoku(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("high", "low", "close"))
    return ind.ichimoku(s).select("symbol", "ts", "ichimoku_tenkan_sen", "ichimoku_kijun_sen",
                                  "ichimoku_senkou_span_a", "ichimoku_senkou_span_b", "ichimoku_chikou_span")


def indicator_set(spark: SparkSession, root: str, table: str | None = "indicators") -> DataFrame:
    """The configured indicator job, written to the catalog table ``table`` and read back."""
    from barsmith.store import name_for, write_table

    s = daily_series(spark, root, columns=("close",))
    out = ind.indicator_set(s).select("symbol", "ts", "close", *ind.INDICATOR_SET_COLUMNS)
    if table is None:
        return out
    return write_table(out, name_for(root, table))
