"""General time-series jobs over the daily bar series of every listed symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.windows import series
from barsmith.operators import returns as rt
from barsmith.operators import summary
from barsmith.operators import timeseries as tsops
from barsmith.sources.bars import OHLCV, bar_series_sql, daily_series, daily_series_sql, read_bars


# lag_features in SQL (DuckDB dialect), used by the tests.
LAG_FEATURES_SQL = f"""
WITH s AS ({daily_series_sql()}),
r AS (SELECT symbol, ts, close, volume, close / NULLIF(lag(close) OVER w, 0) - 1 AS return_1d
      FROM s WINDOW w AS (PARTITION BY symbol ORDER BY ts))
SELECT symbol, ts, """ + ", ".join(
    f"lag({c}, {k}) OVER w AS {c}_lag_{k}" for c in ("close", "volume", "return_1d") for k in (1, 5, 10, 20)
) + """
FROM r WINDOW w AS (PARTITION BY symbol ORDER BY ts)
"""


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    s = rt.with_daily_return(daily_series(spark, root, columns=("close", "volume")))
    out = tsops.lag_features(s, ("close", "volume", "return_1d"))
    return out.select("symbol", "ts", *[f"{c}_lag_{k}" for c in ("close", "volume", "return_1d")
                                        for k in (1, 5, 10, 20)])


def rolling_features(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("close",))
    names = [f"close_rolling_{n}_{fn}" for n in (5, 20, 60) for fn in tsops.ROLLING_FUNCTIONS]
    return tsops.rolling_features(s, ("close",)).select("symbol", "ts", *names)


def expanding_features(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("close",))
    names = [f"close_expanding_{fn}" for fn in ("mean", "std", "min", "max", "median")]
    return tsops.expanding_features(s, ("close",)).select("symbol", "ts", *names)


def ewm_features(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("close",))
    names = [f"close_ewm_{sp}_{fn}" for sp in (10, 30) for fn in ("mean", "std", "var")]
    return tsops.ewm_features(s, ("close",)).select("symbol", "ts", *names)


def align_business_days(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, keep_null_close=True, columns=OHLCV)
    return tsops.align_business_days(s).select("symbol", "ts", *OHLCV)


def rolling_anomalies(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("close",))
    return tsops.rolling_anomalies(s).select("symbol", "ts", "anomaly")


def seasonal_decompose(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("close",))
    return tsops.seasonal_decompose(s, "close", 5).select("symbol", "ts", "close_trend", "close_seasonal",
                                                          "close_residual")


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, columns=("close",))
    out = tsops.calendar_features(s)
    return out.drop("close")


# The results of series_extent and latest_rows in SQL (DuckDB dialect), used by the tests.
SERIES_EXTENT_SQL = """
SELECT symbol, interval, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts)::BIGINT AS bars
FROM price_bars GROUP BY symbol, interval
"""

LATEST_ROWS_SQL = f"""
WITH s AS ({daily_series_sql(True)}),
r AS (SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC)::INTEGER AS rank FROM s)
SELECT * FROM r WHERE rank <= 10
"""


ROLLING_ANOMALIES_SQL = f"""
WITH s AS ({daily_series_sql()}),
m AS (SELECT symbol, ts, close, count(close) OVER w AS n, avg(close) OVER w AS m, stddev_samp(close) OVER w AS sd
      FROM s WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT symbol, ts, coalesce(n = 20 AND sd > 0 AND abs(close - m) > 3 * sd, false) AS anomaly FROM m
"""


CALENDAR_FEATURES_SQL = f"""
WITH s AS ({daily_series_sql()}),
d AS (SELECT symbol, ts, ts::DATE AS d FROM s)
SELECT symbol, ts, (isodow(d) - 1)::INTEGER AS day_of_week, day(d)::INTEGER AS day_of_month,
       dayofyear(d)::INTEGER AS day_of_year, week(d)::INTEGER AS week_of_year, month(d)::INTEGER AS month,
       quarter(d)::INTEGER AS quarter, year(d)::INTEGER AS year,
       (day(d) = 1)::INTEGER AS is_month_start, (d = last_day(d))::INTEGER AS is_month_end,
       (day(d) = 1 AND month(d) IN (1, 4, 7, 10))::INTEGER AS is_quarter_start,
       (d = last_day(d) AND month(d) IN (3, 6, 9, 12))::INTEGER AS is_quarter_end,
       (day(d) = 1 AND month(d) = 1)::INTEGER AS is_year_start, (day(d) = 31 AND month(d) = 12)::INTEGER AS is_year_end,
       (isodow(d) >= 6)::INTEGER AS is_weekend,
       sin(2 * pi() * (isodow(d) - 1) / 7) AS day_of_week_sin, cos(2 * pi() * (isodow(d) - 1) / 7) AS day_of_week_cos,
       sin(2 * pi() * month(d) / 12) AS month_sin, cos(2 * pi() * month(d) / 12) AS month_cos
FROM d
"""

ALIGN_BUSINESS_DAYS_SQL = f"""
WITH s AS ({bar_series_sql("1d", keep_null_close=True)}),
span AS (SELECT symbol, min(ts)::DATE AS lo, max(ts)::DATE AS hi FROM s GROUP BY symbol),
days AS (SELECT symbol, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::TIMESTAMP AS ts FROM span)
SELECT d.symbol, d.ts, s.open, s.high, s.low, s.close, s.volume
FROM days d LEFT JOIN s ON s.symbol = d.symbol AND s.ts = d.ts
WHERE isodow(d.ts) <= 5
"""


EXPANDING_FEATURES_SQL = f"""
WITH s AS ({daily_series_sql()})
SELECT symbol, ts, CASE WHEN count(close) OVER w >= 20 THEN avg(close) OVER w END AS close_expanding_mean, CASE WHEN count(close) OVER w >= 20 THEN stddev_samp(close) OVER w END AS close_expanding_std, CASE WHEN count(close) OVER w >= 20 THEN min(close) OVER w END AS close_expanding_min, CASE WHEN count(close) OVER w >= 20 THEN max(close) OVER w END AS close_expanding_max, CASE WHEN count(close) OVER w >= 20 THEN quantile_cont(close, 0.5) OVER w END AS close_expanding_median
FROM s WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


SEASONAL_DECOMPOSE_SQL = f"""
WITH s AS ({daily_series_sql()}),
t AS (SELECT symbol, ts, close, (row_number() OVER w - 1) % 5 AS phase, count(*) OVER (PARTITION BY symbol) AS n,
             CASE WHEN count(close) OVER c = 5 THEN avg(close) OVER c END AS trend
      FROM s WINDOW w AS (PARTITION BY symbol ORDER BY ts),
                    c AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)),
ph AS (SELECT symbol, phase, avg(close - trend) AS pm FROM t GROUP BY symbol, phase),
ctr AS (SELECT symbol, phase, pm - avg(pm) OVER (PARTITION BY symbol) AS seasonal FROM ph)
SELECT t.symbol, t.ts, CASE WHEN n >= 10 THEN trend END AS close_trend,
       CASE WHEN n >= 10 THEN seasonal END AS close_seasonal,
       CASE WHEN n >= 10 THEN close - trend - seasonal END AS close_residual
FROM t JOIN ctr USING (symbol, phase)
"""


def series_extent(spark: SparkSession, root: str) -> DataFrame:
    """First and last bar time and distinct bar count per symbol and interval, over all landed rows."""
    bars = read_bars(spark, root, ("symbol", "interval", "ts"))
    return summary.series_extent(bars, ("symbol", "interval"))


def latest_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` newest daily bars of each symbol, ranked 1 for the newest."""
    s = daily_series(spark, root, include_index=True, columns=("close",))
    w = series(("symbol",), "ts")
    ranked = s.select("symbol", "ts", "close", F.row_number().over(
        w.orderBy(F.col("ts").desc())).alias("rank"))
    return ranked.where(F.col("rank") <= n)
