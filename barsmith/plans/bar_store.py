"""The stored bar table: merging later batches and serving reads through it.

The store holds one row per ``(symbol, interval, ts)``: the newest version
(latest ``fetched_at``, ties to the greatest close, then volume).  It is a
Parquet table partitioned by ``interval`` and the month of ``ts``: new bars
land in the latest months, so a batch rewrites only the months it touches
(late rows add a few more), and date-range reads prune whole months.  Files
are sorted by symbol and time, so a read of one symbol skips row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.sources.bars import BAR_COLUMNS, read_bars
from barsmith.store import create_keyed_table, merge_latest, name_for, read_stored, record_batch, table_location, write_table

STORE_SCHEMA = ("symbol STRING, ts TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
                "volume BIGINT, provider STRING, fetched_at TIMESTAMP_NTZ, interval STRING, month DATE")
STORE_KEY = ("symbol", "interval", "ts")
STORE_PARTITIONS = ("interval", "month")


# The results of bars_upsert and bars_read_through in SQL (DuckDB dialect), used by the tests.
NEWEST_VERSION_SQL = """
SELECT symbol, interval, ts, open, high, low, close, volume, provider, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, interval, ts
                               ORDER BY fetched_at DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST,
                                        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                                        provider ASC NULLS LAST) AS k
  FROM price_bars) WHERE k = 1
"""

READ_THROUGH_SQL = """
WITH stored AS (SELECT * FROM price_bars WHERE fetched_at < TIMESTAMP '2024-07-01 00:00:00'),
landed AS (SELECT * FROM price_bars WHERE fetched_at >= TIMESTAMP '2024-07-01 00:00:00'),
s AS (SELECT * FROM stored WHERE ts BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-12-31 23:59:59.999999'),
have AS (SELECT DISTINCT symbol, interval FROM s)
SELECT symbol, interval, ts, open, high, low, close, volume, provider, fetched_at, 'stored' AS origin FROM s
UNION ALL
SELECT l.symbol, l.interval, l.ts, l.open, l.high, l.low, l.close, l.volume, l.provider, l.fetched_at, 'landed'
FROM landed l ANTI JOIN have USING (symbol, interval)
WHERE l.ts BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-12-31 23:59:59.999999'
"""


def newest_first() -> list:
    """Version order: latest arrival, then greatest close and volume; the rest only make it deterministic."""
    return [F.col("fetched_at").desc_nulls_last(), F.col("close").desc_nulls_last(),
            F.col("volume").desc_nulls_last(), F.col("open").desc_nulls_last(),
            F.col("high").desc_nulls_last(), F.col("low").desc_nulls_last(), F.col("provider").asc_nulls_last()]


# Batch boundary of the demonstration jobs: bars fetched before it form the
# stored table, the rest arrive later.
SPLIT_AT = "2024-07-01 00:00:00"


def with_month(bars: DataFrame) -> DataFrame:
    return bars.withColumn("month", F.trunc(F.to_date("ts"), "month"))


def upsert_bars(batch: DataFrame, table: str, batch_id: str | None = None) -> bool:
    """Merge landed ``batch`` rows into the bar store ``table`` (created when absent).

    The newest version of each bar wins and a null in it stays null.  See
    ``merge_latest`` for the restart and repeat guarantees.
    """
    spark = batch.sparkSession
    create_keyed_table(spark, table, STORE_SCHEMA, STORE_PARTITIONS)
    rows = with_month(batch.select(*BAR_COLUMNS))
    return merge_latest(rows, table, STORE_SCHEMA, STORE_KEY, newest_first(), STORE_PARTITIONS, batch_id)


def build_store(bars: DataFrame, table: str, batch_id: str = "initial") -> DataFrame:
    """Replace the bar store ``table`` with the newest version of each bar in ``bars``.

    Starts a new record of applied batches holding ``batch_id``.
    """
    spark = bars.sparkSession
    w = Window.partitionBy(*STORE_KEY).orderBy(*newest_first())
    winners = with_month(bars.select(*BAR_COLUMNS)).withColumn("_k", F.row_number().over(w))
    winners = winners.where(F.col("_k") == 1).drop("_k")
    (winners.select(*[c.split()[0] for c in STORE_SCHEMA.split(", ")])
     .sortWithinPartitions(*STORE_PARTITIONS, "symbol", "ts")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*STORE_PARTITIONS)
     .parquet(table_location(spark, table)))
    record_batch(spark, table, batch_id, bars.count(), mode="replace")
    return stored_bars(spark, table)


def stored_bars(spark: SparkSession, table: str) -> DataFrame:
    return read_stored(spark, table, STORE_SCHEMA).select(*BAR_COLUMNS)


def bars_upsert(spark: SparkSession, root: str, table: str = "bars_store", split_at: str = SPLIT_AT) -> DataFrame:
    """Build the store from bars fetched before ``split_at``, then merge the later ones.

    The later batch is applied twice; the second application is recorded as
    done and leaves the table as it is.
    """
    table = name_for(root, table)
    bars = read_bars(spark, root)
    cut = F.lit(split_at).cast("timestamp_ntz")
    build_store(bars.where(F.col("fetched_at") < cut), table)
    later = bars.where(F.col("fetched_at") >= cut)
    upsert_bars(later, table, f"since {split_at}")
    upsert_bars(later, table, f"since {split_at}")
    return stored_bars(spark, table)


def read_through(landed: DataFrame, store: str, start: str, end: str, served_table: str) -> DataFrame:
    """Bars in ``[start, end]`` from the store where a series has stored rows in range, else from ``landed``.

    A series is ``(symbol, interval)``.  Rows pass unchanged, repeats
    included, tagged ``origin`` ``stored`` or ``landed``.  The served rows
    are written to ``served_table`` first, and then the landed rows served
    are appended to the store, so the result does not change afterwards.
    """
    spark = landed.sparkSession
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    stored = read_stored(spark, store).select(*BAR_COLUMNS).where(F.col("ts").between(lo, hi))
    have = stored.select("symbol", "interval").distinct()
    fresh = landed.select(*BAR_COLUMNS).where(F.col("ts").between(lo, hi)).join(have, ["symbol", "interval"],
                                                                                "left_anti")
    served = stored.withColumn("origin", F.lit("stored")).unionByName(fresh.withColumn("origin", F.lit("landed")))
    out = write_table(served, served_table)
    write_table(out.where(F.col("origin") == "landed").select(*BAR_COLUMNS), store, mode="append")
    return out


def bars_read_through(spark: SparkSession, root: str, table: str = "bars_raw_store",
                      start: str = "2024-03-01 00:00:00", end: str = "2024-12-31 23:59:59.999999",
                      split_at: str = SPLIT_AT) -> DataFrame:
    """Serve a date range through a raw store of the bars fetched before ``split_at``."""
    table = name_for(root, table)
    bars = read_bars(spark, root)
    cut = F.lit(split_at).cast("timestamp_ntz")
    write_table(bars.where(F.col("fetched_at") < cut), table)
    return read_through(bars.where(F.col("fetched_at") >= cut), table, start, end, f"{table}_served")
