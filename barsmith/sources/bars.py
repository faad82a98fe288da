"""Bar series built from landed bars.

Landed bars hold several versions of a bar (re-fetches with revised values)
and exact repeats.  ``bar_series`` keeps one version per ``(symbol, ts)`` of
one interval and is the input of every ordered market operator.

The version pick is a window over ``partitionBy(symbol)`` ordered by
``(ts, fetched_at, close desc, ...)``: it shares the exchange on ``symbol``
with every window that follows, so a whole indicator job shuffles once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.sources.tables import read_table, require_columns

OHLCV = ("open", "high", "low", "close", "volume")
BAR_COLUMNS = ("symbol", "interval", "ts") + OHLCV + ("provider", "fetched_at")


def read_bars(spark: SparkSession, root: str, columns: Sequence[str] = BAR_COLUMNS) -> DataFrame:
    return read_table(spark, root, "price_bars", list(columns))


def version_order(newest: bool, available: Sequence[str] = BAR_COLUMNS) -> list[Column]:
    """Order of bar versions: by arrival, then greatest close, then volume.

    ``newest=False`` puts the earliest arrival first (first-landed wins);
    ``newest=True`` puts the latest first (revisions win).  The remaining
    value columns only make the pick deterministic.
    """
    arrival = F.col("fetched_at").desc_nulls_last() if newest else F.col("fetched_at").asc_nulls_last()
    order = [arrival]
    for c in ("close", "volume", "open", "high", "low"):
        if c in available:
            order.append(F.col(c).desc_nulls_last())
    if "provider" in available:
        order.append(F.col("provider").asc_nulls_last())
    return order


def pick_versions(df: DataFrame, keys: Sequence[str], ts: str = "ts", newest: bool = False) -> DataFrame:
    """One row per ``(keys, ts)``: the first version in ``version_order``.

    The window partitions by ``keys`` only (not ``ts``), so a later ordered
    window on the same keys needs no second exchange.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(ts), *version_order(newest, df.columns))
    prev = F.lag(ts).over(w)
    return (df.withColumn("_prev_ts", prev)
            .where(F.col("_prev_ts").isNull() | (F.col("_prev_ts") != F.col(ts)))
            .drop("_prev_ts"))


def bar_series(bars: DataFrame, interval: str = "1d", include_index: bool = False,
               keep_null_close: bool = False, columns: Sequence[str] = OHLCV) -> DataFrame:
    """The cleaned-for-analysis series of one interval.

    One row per ``(symbol, ts)``: the earliest-fetched version, ties to the
    greatest close.  Index symbols (``^...``) are left out unless
    ``include_index``; rows whose kept version has a null close are dropped
    unless ``keep_null_close``.  Columns: ``symbol, ts`` and ``columns``.
    """
    require_columns(bars, ("symbol", "interval", "ts", "fetched_at") + tuple(columns), "price_bars")
    need = ["symbol", "ts", "fetched_at"] + [c for c in OHLCV if c in columns or c in ("close", "volume")]
    df = bars.where(F.col("interval") == interval)
    if not include_index:
        df = df.where(~F.col("symbol").startswith("^"))
    df = pick_versions(df.select(*need), ["symbol"], newest=False)
    if not keep_null_close:
        df = df.where(F.col("close").isNotNull())
    return df.select("symbol", "ts", *columns)


def daily_series(spark: SparkSession, root: str, include_index: bool = False,
                 keep_null_close: bool = False, columns: Sequence[str] = OHLCV) -> DataFrame:
    """``bar_series`` of the daily bars read from ``root``."""
    cols = ("symbol", "interval", "ts", "fetched_at") + tuple(dict.fromkeys(tuple(columns) + ("close", "volume")))
    bars = read_bars(spark, root, cols)
    return bar_series(bars, "1d", include_index, keep_null_close, columns)


# A bar series in SQL (DuckDB dialect, landed tables as views under their own
# names): one version per (symbol, ts) of one interval, earliest arrival first,
# ties to the greatest close.  Index symbols and rows whose kept close is null
# are left out unless asked for.
BAR_SERIES_SQL = """
WITH v AS (
  SELECT symbol, ts, open, high, low, close, volume,
         row_number() OVER (PARTITION BY symbol, ts
                            ORDER BY fetched_at ASC NULLS LAST, close DESC NULLS LAST,
                                     volume DESC NULLS LAST, open DESC NULLS LAST,
                                     high DESC NULLS LAST, low DESC NULLS LAST) AS k
  FROM price_bars WHERE interval = '{interval}' {index_filter}
)
SELECT symbol, ts, open, high, low, close, volume FROM v WHERE k = 1 {close_filter}
"""


def bar_series_sql(interval: str = "1d", include_index: bool = False, keep_null_close: bool = False) -> str:
    return BAR_SERIES_SQL.format(interval=interval,
                                 index_filter="" if include_index else "AND NOT starts_with(symbol, '^')",
                                 close_filter="" if keep_null_close else "AND close IS NOT NULL")


def daily_series_sql(include_index: bool = False) -> str:
    return bar_series_sql("1d", include_index)
