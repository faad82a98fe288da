"""Feature-pipeline indicator jobs over the daily bar series of every listed symbol.

Each job returns one row per daily bar (index symbols left out) with the
indicator columns of its operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import price_features as pf
from barsmith.sources.bars import bar_series, bar_series_sql, daily_series, daily_series_sql, read_bars


# The results of momentum, volume_ma and sma_distance in SQL (DuckDB dialect), used by the tests.
MOMENTUM_SQL = f"""
WITH s AS ({daily_series_sql()})
SELECT symbol, ts, close / NULLIF(lag(close, 10) OVER w, 0) - 1 AS momentum_10,
       close / NULLIF(lag(close, 20) OVER w, 0) - 1 AS momentum_20
FROM s WINDOW w AS (PARTITION BY symbol ORDER BY ts)
"""

VOLUME_MA_SQL = f"""
WITH s AS ({daily_series_sql()}),
m AS (SELECT symbol, ts, volume::DOUBLE AS v,
""" + ",\n".join(
    f"  CASE WHEN count(volume) OVER w{n} = {n} THEN avg(volume::DOUBLE) OVER w{n} END AS volume_sma_{n}"
    for n in (5, 10, 20)) + "\n  FROM s WINDOW " + ", ".join(
    f"w{n} AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)" for n in (5, 10, 20)
) + """)
SELECT symbol, ts, volume_sma_5, v / NULLIF(volume_sma_5, 0) AS volume_ratio_5, volume_sma_10,
       v / NULLIF(volume_sma_10, 0) AS volume_ratio_10, volume_sma_20, v / NULLIF(volume_sma_20, 0) AS volume_ratio_20,
       100 * (volume_sma_5 - volume_sma_10) / NULLIF(volume_sma_10, 0) AS volume_oscillator
FROM m
"""

PRICE_CHANNEL_SQL = f"""
WITH s AS ({daily_series_sql()}),
m AS (SELECT symbol, ts, close,
             CASE WHEN count(high) OVER w20 = 20 THEN max(high) OVER w20 END AS highest_high_20,
             CASE WHEN count(low) OVER w20 = 20 THEN min(low) OVER w20 END AS lowest_low_20,
             CASE WHEN count(high) OVER w50 = 50 THEN max(high) OVER w50 END AS highest_high_50,
             CASE WHEN count(low) OVER w50 = 50 THEN min(low) OVER w50 END AS lowest_low_50
      FROM s WINDOW w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
                    w50 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
SELECT symbol, ts, highest_high_20, lowest_low_20, (highest_high_20 - lowest_low_20) / NULLIF(close, 0) AS channel_width_20,
       highest_high_50, lowest_low_50, (highest_high_50 - lowest_low_50) / NULLIF(close, 0) AS channel_width_50
FROM m
"""

MONEY_FLOW_INDEX_SQL = f"""
WITH s AS ({daily_series_sql()}),
t AS (SELECT symbol, ts, (high + low + close) / 3 AS tp, volume, row_number() OVER w - 1 AS rn,
             lag((high + low + close) / 3) OVER w AS prev_tp
      FROM s WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
f AS (SELECT symbol, ts, rn, coalesce(CASE WHEN rn >= 1 AND tp > prev_tp THEN tp * volume END, 0) AS pos,
             coalesce(CASE WHEN rn >= 1 AND tp < prev_tp THEN tp * volume END, 0) AS neg FROM t),
m AS (SELECT symbol, ts, rn, sum(pos) OVER w AS p, sum(neg) OVER w AS n FROM f WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol, ts, CASE WHEN rn >= 14 THEN CASE WHEN p + n = 0 THEN 0 ELSE 100 * p / (p + n) END END AS mfi_14 FROM m
"""

ACCUMULATION_DISTRIBUTION_SQL = f"""
WITH s AS ({daily_series_sql()}),
f AS (SELECT symbol, ts, coalesce(CASE WHEN high <> low THEN ((close - low) - (high - close)) / (high - low) * volume END, 0)
             AS flow FROM s),
a AS (SELECT symbol, ts, sum(flow) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             AS ad FROM f)
SELECT symbol, ts, ad, ad / NULLIF(lag(ad, 10) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS ad_roc FROM a
"""

OBV_ROC_SQL = f"""
WITH s AS ({daily_series_sql()}),
d AS (SELECT symbol, ts, close, coalesce(volume, 0) AS v, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev,
             row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn FROM s),
o AS (SELECT symbol, ts, sum(CASE WHEN rn = 1 THEN v WHEN close > prev THEN v WHEN close < prev THEN -v ELSE 0 END)
             OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE AS obv FROM d)
SELECT symbol, ts, obv, obv / NULLIF(lag(obv, 10) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS obv_roc FROM o
"""

VWAP_INTRADAY_SQL = f"""
WITH h AS ({bar_series_sql("1h", include_index=True, keep_null_close=True)}),
t AS (SELECT symbol, ts, (high + low + close) / 3 AS tp, volume::DOUBLE AS v FROM h),
r AS (SELECT symbol, ts, sum(CASE WHEN tp IS NOT NULL AND v IS NOT NULL THEN tp * v END) OVER w AS pv,
             sum(CASE WHEN tp IS NOT NULL AND v IS NOT NULL THEN v END) OVER w AS vv
      FROM t WINDOW w AS (PARTITION BY symbol, ts::DATE ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT symbol, ts, pv / NULLIF(vv, 0) AS vwap FROM r
"""

STOCHASTIC_SLOW_SQL = f"""
WITH s AS ({daily_series_sql()}),
f AS (SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS rn,
             CASE WHEN count(high) OVER w = 14 AND count(low) OVER w = 14 THEN
             CASE WHEN max(high) OVER w = min(low) OVER w THEN 0
                  ELSE 100 * (close - min(low) OVER w) / (max(high) OVER w - min(low) OVER w) END END AS fast_k
      FROM s WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
k AS (SELECT symbol, ts, rn, CASE WHEN count(fast_k) OVER w = 3 THEN avg(fast_k) OVER w END AS k
      FROM f WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)),
d AS (SELECT symbol, ts, CASE WHEN rn >= 17 THEN k END AS stoch_k_14,
             CASE WHEN rn >= 17 AND count(k) OVER w = 3 THEN avg(k) OVER w END AS stoch_d_14
      FROM k WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT symbol, ts, stoch_k_14, stoch_d_14, (CASE WHEN stoch_k_14 > stoch_d_14 THEN 1 ELSE -1 END)::INTEGER AS stoch_crossover_14
FROM d
"""

BOLLINGER_POPULATION_SQL = f"""
WITH s AS ({daily_series_sql()}),
m AS (SELECT symbol, ts, close, CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS m5, CASE WHEN count(close) OVER w5 = 5 THEN stddev_pop(close) OVER w5 END AS sd5, CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS m20, CASE WHEN count(close) OVER w20 = 20 THEN stddev_pop(close) OVER w20 END AS sd20
      FROM s WINDOW w5 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT symbol, ts, m5 + 2 * sd5 AS bbands_upper_5, m5 AS bbands_middle_5, m5 - 2 * sd5 AS bbands_lower_5, 4 * sd5 / NULLIF(m5, 0) AS bbands_width_5, (close - (m5 - 2 * sd5)) / NULLIF(4 * sd5, 0) AS bbands_pos_5, m20 + 2 * sd20 AS bbands_upper_20, m20 AS bbands_middle_20, m20 - 2 * sd20 AS bbands_lower_20, 4 * sd20 / NULLIF(m20, 0) AS bbands_width_20, (close - (m20 - 2 * sd20)) / NULLIF(4 * sd20, 0) AS bbands_pos_20
FROM m
"""

SMA_DISTANCE_SQL = f"""
WITH s AS ({daily_series_sql()}),
m AS (SELECT symbol, ts, close,
""" + ",\n".join(
    f"  CASE WHEN count(close) OVER w{n} = {n} THEN avg(close) OVER w{n} END AS sma_{n}" for n in (5, 10, 20, 50, 200)
) + "\n  FROM s WINDOW " + ", ".join(
    f"w{n} AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    for n in (5, 10, 20, 50, 200)) + """)
SELECT symbol, ts, """ + ", ".join(
    f"sma_{n}, (close - sma_{n}) / NULLIF(sma_{n}, 0) AS dist_sma_{n}" for n in (5, 10, 20, 50, 200)) + """
FROM m
"""

HLC = ("high", "low", "close")
HLCV = ("high", "low", "close", "volume")


def _cols(prefixes, periods):
    return [f"{p}_{n}" for n in periods for p in prefixes]


def sma_distance(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("close",))
    return pf.sma_distance(s).select("symbol", "ts", *_cols(("sma", "dist_sma"), (5, 10, 20, 50, 200)))


def ema_seeded(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("close",))
    return pf.ema_seeded(s).select("symbol", "ts", *_cols(("ema", "dist_ema"), (5, 10, 20, 50, 200)))


def rsi_wilder(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("close",))
    return pf.rsi_wilder(s).select("symbol", "ts", "rsi_7", "rsi_14", "rsi_21")


def macd_seeded(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("close",))
    return pf.macd_seeded(s).select("symbol", "ts", "macd", "macd_signal", "macd_hist", "macd_crossover")


def bollinger_population(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("close",))
    names = [f"bbands_{p}_{n}" for n in (5, 20) for p in ("upper", "middle", "lower", "width", "pos")]
    return pf.bollinger_population(s).select("symbol", "ts", *names)


def atr_wilder(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=HLC)
    return pf.atr_wilder(s).select("symbol", "ts", *_cols(("atr", "atr_pct"), (7, 14, 21)))


def stochastic_slow(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=HLC)
    return pf.stochastic_slow(s).select("symbol", "ts", "stoch_k_14", "stoch_d_14", "stoch_crossover_14")


def price_channel(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=HLC)
    return pf.price_channel(s).select("symbol", "ts", *_cols(("highest_high", "lowest_low", "channel_width"),
                                                             (20, 50)))


def momentum(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("close",))
    return pf.momentum(s).select("symbol", "ts", "momentum_10", "momentum_20")


def vwap_intraday(spark: SparkSession, root: str) -> DataFrame:
    """Running VWAP over hourly bars, restarting each calendar day."""
    bars = read_bars(spark, root, ("symbol", "interval", "ts", "high", "low", "close", "volume", "fetched_at"))
    h = bar_series(bars, interval="1h", include_index=True, keep_null_close=True, columns=HLCV)
    return pf.vwap(h).select("symbol", "ts", "vwap")


def obv_roc(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("close", "volume"))
    return pf.obv_roc(s).select("symbol", "ts", "obv", "obv_roc")


def accumulation_distribution(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=HLCV)
    return pf.accumulation_distribution(s).select("symbol", "ts", "ad", "ad_roc")


def volume_ma(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("close", "volume"))
    return pf.volume_ma(s).select("symbol", "ts", *_cols(("volume_sma", "volume_ratio"), (5, 10, 20)),
                                  "volume_oscillator")


def money_flow_index(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=HLCV)
    return pf.money_flow_index(s).select("symbol", "ts", "mfi_14")


def chaikin_oscillator(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=HLCV)
    return pf.chaikin_oscillator(s).select("symbol", "ts", "chaikin_ad")
