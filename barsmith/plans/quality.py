"""Bar quality jobs: validation report, cleaning into the stored bar table, outliers and normalisers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import quality as q
from barsmith.sources.bars import BAR_COLUMNS, daily_series, daily_series_sql, read_bars
from barsmith.store import name_for, write_table

CLEAN_COLUMNS = ("symbol", "interval", "ts", "open", "high", "low", "close", "volume", "provider", "fetched_at")
REPORT_COLUMNS = ("symbol", "interval", "rows", "null_open", "null_high", "null_low", "null_close", "null_volume",
                  "duplicate_ts", "nonpositive_price", "negative_volume", "valid")


def bars_validate(spark: SparkSession, root: str) -> DataFrame:
    """Quality report per symbol and interval over all landed bars."""
    return q.validate_bars(read_bars(spark, root)).select(*REPORT_COLUMNS)


# bars_ingest_clean in SQL (DuckDB dialect), used by the tests.
BARS_INGEST_CLEAN_SQL = """
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, interval, ts
                                 ORDER BY fetched_at ASC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST,
                                          open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                                          provider ASC NULLS LAST) AS k
    FROM price_bars) WHERE k = 1
),
f AS (
  SELECT symbol, interval, ts, provider, fetched_at, """ + ", ".join(
    f"coalesce(last_value({c} IGNORE NULLS) OVER fw, first_value({c} IGNORE NULLS) OVER bw) AS {c}"
    for c in ("open", "high", "low", "close", "volume")) + """
  FROM v WINDOW fw AS (PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                bw AS (PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT symbol, interval, ts, """ + ", ".join(
    f"CASE WHEN {c} < 0.01 THEN 0.01 ELSE {c} END AS {c}" for c in ("open", "high", "low", "close")) + """,
       CASE WHEN volume < 0 THEN 0 ELSE volume END::BIGINT AS volume, provider, fetched_at
FROM f
"""


def bars_ingest_clean(spark: SparkSession, root: str, table: str = "bars_clean",
                      report_table: str = "bars_clean_report") -> DataFrame:
    """Clean landed bars into the stored bar table (partitioned by interval) and store its report.

    A landed table lacking an OHLCV column fails the job before any write.
    """
    bars = read_bars(spark, root, BAR_COLUMNS)
    cleaned = q.clean_bars(bars)
    stored = write_table(cleaned, name_for(root, table), partition_by=("interval",), sort_within=("symbol", "ts"))
    write_table(q.validate_bars(stored).select(*REPORT_COLUMNS), name_for(root, report_table))
    return stored.select(*CLEAN_COLUMNS)


def _close_volume(spark, root):
    return daily_series(spark, root, columns=("close", "volume"))


# The results of outliers_zscore, normalize_zscore and normalize_minmax in SQL (DuckDB dialect), used by the tests.
OUTLIERS_ZSCORE_SQL = f"""
WITH s AS ({daily_series_sql()}),
m AS (SELECT symbol, ts, close, volume::DOUBLE AS volume, avg(close) OVER a AS mc, stddev_samp(close) OVER a AS sc,
             avg(volume::DOUBLE) OVER a AS mv, stddev_samp(volume::DOUBLE) OVER a AS sv
      FROM s WINDOW a AS (PARTITION BY symbol))
SELECT symbol, ts, coalesce(sc > 0 AND abs(close - mc) / sc > 3, false) AS close_outlier,
       coalesce(sv > 0 AND abs(volume - mv) / sv > 3, false) AS volume_outlier
FROM m
"""

NORMALIZE_ZSCORE_SQL = f"""
WITH s AS ({daily_series_sql()}),
m AS (SELECT symbol, ts, close, volume::DOUBLE AS volume, avg(close) OVER a AS mc, stddev_samp(close) OVER a AS sc,
             avg(volume::DOUBLE) OVER a AS mv, stddev_samp(volume::DOUBLE) OVER a AS sv
      FROM s WINDOW a AS (PARTITION BY symbol))
SELECT symbol, ts, CASE WHEN sc > 0 THEN (close - mc) / sc ELSE close END AS close_z,
       CASE WHEN sv > 0 THEN (volume - mv) / sv ELSE volume END AS volume_z
FROM m
"""

NORMALIZE_MINMAX_SQL = f"""
WITH s AS ({daily_series_sql()}),
m AS (SELECT symbol, ts, close, volume::DOUBLE AS volume, min(close) OVER a AS lc, max(close) OVER a AS hc,
             min(volume::DOUBLE) OVER a AS lv, max(volume::DOUBLE) OVER a AS hv
      FROM s WINDOW a AS (PARTITION BY symbol))
SELECT symbol, ts, CASE WHEN hc > lc THEN (close - lc) / (hc - lc) ELSE close END AS close_mm,
       CASE WHEN hv > lv THEN (volume - lv) / (hv - lv) ELSE volume END AS volume_mm
FROM m
"""


BARS_VALIDATE_SQL = """
SELECT symbol, interval, count(*)::BIGINT AS rows, count(*) FILTER (WHERE open IS NULL)::BIGINT AS null_open,
       count(*) FILTER (WHERE high IS NULL)::BIGINT AS null_high, count(*) FILTER (WHERE low IS NULL)::BIGINT AS null_low,
       count(*) FILTER (WHERE close IS NULL)::BIGINT AS null_close,
       count(*) FILTER (WHERE volume IS NULL)::BIGINT AS null_volume,
       (count(*) - count(DISTINCT ts))::BIGINT AS duplicate_ts,
       count(*) FILTER (WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0)::BIGINT AS nonpositive_price,
       count(*) FILTER (WHERE volume < 0)::BIGINT AS negative_volume, true AS valid
FROM price_bars GROUP BY symbol, interval
"""

QUARTILES_SQL = f"""WITH s AS ({daily_series_sql()}),
q AS (SELECT symbol, ts, close, volume::DOUBLE AS volume,
             quantile_cont(close, 0.25) OVER a AS c1, quantile_cont(close, 0.75) OVER a AS c3,
             quantile_cont(volume::DOUBLE, 0.25) OVER a AS v1, quantile_cont(volume::DOUBLE, 0.75) OVER a AS v3,
             avg(close) OVER a AS mc, stddev_samp(close) OVER a AS sc, median(close) OVER a AS medc,
             avg(volume::DOUBLE) OVER a AS mv, stddev_samp(volume::DOUBLE) OVER a AS sv
      FROM s WINDOW a AS (PARTITION BY symbol)),
f AS (SELECT *, coalesce(sc > 0 AND abs(close - mc) / sc > 3, false) AS zc,
             coalesce(sv > 0 AND abs(volume - mv) / sv > 3, false) AS zv FROM q)
"""

OUTLIERS_IQR_SQL = f"""
{QUARTILES_SQL}
SELECT symbol, ts, coalesce(close < c1 - 3 * (c3 - c1) OR close > c3 + 3 * (c3 - c1), false) AS close_outlier,
       coalesce(volume < v1 - 3 * (v3 - v1) OR volume > v3 + 3 * (v3 - v1), false) AS volume_outlier
FROM f
"""

NORMALIZE_ROBUST_SQL = f"""
{QUARTILES_SQL}
SELECT symbol, ts, CASE WHEN c3 <> c1 THEN (close - c1) / (c3 - c1) ELSE close END AS close_robust,
       CASE WHEN v3 <> v1 THEN (volume - v1) / (v3 - v1) ELSE volume END AS volume_robust
FROM f
"""

OUTLIERS_CLIP_SQL = f"""
{QUARTILES_SQL}
SELECT symbol, ts, CASE WHEN zc THEN least(greatest(close, c1 - 1.5 * (c3 - c1)), c3 + 1.5 * (c3 - c1)) ELSE close END
       AS close_clipped
FROM f
"""

OUTLIERS_IMPUTE_SQL = f"""
{QUARTILES_SQL}
SELECT symbol, ts, CASE WHEN zc THEN mc ELSE close END AS close_mean_imputed,
       CASE WHEN zc THEN medc ELSE close END AS close_median_imputed
FROM f
"""

OUTLIERS_REMOVE_SQL = f"""
{QUARTILES_SQL}
SELECT symbol, ts, close, volume::BIGINT AS volume FROM f WHERE NOT zc AND NOT zv
"""


def outliers_zscore(spark: SparkSession, root: str) -> DataFrame:
    return q.outliers_zscore(_close_volume(spark, root)).select("symbol", "ts", "close_outlier", "volume_outlier")


def outliers_iqr(spark: SparkSession, root: str) -> DataFrame:
    return q.outliers_iqr(_close_volume(spark, root)).select("symbol", "ts", "close_outlier", "volume_outlier")


def outliers_clip(spark: SparkSession, root: str) -> DataFrame:
    return q.outliers_clip(_close_volume(spark, root)).select("symbol", "ts", "close_clipped")


def outliers_impute(spark: SparkSession, root: str) -> DataFrame:
    return q.outliers_impute(_close_volume(spark, root)).select("symbol", "ts", "close_mean_imputed",
                                                                "close_median_imputed")


def outliers_remove(spark: SparkSession, root: str) -> DataFrame:
    return q.outliers_remove(_close_volume(spark, root)).select("symbol", "ts", "close", "volume")


def normalize_zscore(spark: SparkSession, root: str) -> DataFrame:
    return q.normalize(_close_volume(spark, root), ("close", "volume"), "zscore").select(
        "symbol", "ts", "close_z", "volume_z")


def normalize_minmax(spark: SparkSession, root: str) -> DataFrame:
    return q.normalize(_close_volume(spark, root), ("close", "volume"), "minmax").select(
        "symbol", "ts", "close_mm", "volume_mm")


def normalize_robust(spark: SparkSession, root: str) -> DataFrame:
    return q.normalize(_close_volume(spark, root), ("close", "volume"), "robust").select(
        "symbol", "ts", "close_robust", "volume_robust")
