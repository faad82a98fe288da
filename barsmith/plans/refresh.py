"""The daily run: merge newly landed bars, bring the stored indicators up to date and report what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.operators import indicators as ind
from barsmith.plans.bar_store import SPLIT_AT, build_store, newest_first, stored_bars, upsert_bars
from barsmith.sources.bars import BAR_COLUMNS, OHLCV, read_bars
from barsmith.store import name_for, read_stored, table_exists, table_location, write_table

REPORTED = ("sma_20", "ema_12", "rsi_14", "macd_histogram")


def _listed_daily(bars: DataFrame) -> DataFrame:
    return bars.where((F.col("interval") == "1d") & ~F.col("symbol").startswith("^"))


def batch_changes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """What merging ``batch`` into ``stored`` changes, per symbol of the batch: bars added, revised, the first of them.

    A bar is revised when one of its prices or its volume differs after the merge.
    """
    values = F.struct(*OHLCV)
    old = stored.select(*BAR_COLUMNS, values.alias("_old"), F.lit(False).alias("_landed"))
    new = batch.select(*BAR_COLUMNS).withColumn("_old", F.lit(None).cast(old.schema["_old"].dataType)).withColumn("_landed", F.lit(True))
    bar = Window.partitionBy("symbol", "ts")
    merged = old.unionByName(new).select(
        "symbol", "ts", values.alias("_new"), F.row_number().over(bar.orderBy(*newest_first())).alias("_k"),
        F.first("_old", ignorenulls=True).over(bar).alias("_old"), F.max("_landed").over(bar).alias("_landed"))
    added, revised = F.col("_old").isNull(), F.col("_old").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new"))
    return merged.where("_k = 1 AND _landed").groupBy("symbol").agg(
        F.count_if(added).alias("bars_added"), F.count_if(revised).alias("bars_revised"),
        F.min(F.when(added | revised, F.col("ts"))).alias("first_changed"))


def refresh_indicators(bars: DataFrame, table: str, since=None) -> DataFrame:
    """Bring stored indicators up to date with ``bars``, of which none before ``since`` has changed.

    Averages carry changes forward, so the months from ``since`` on are
    replaced for all symbols.  All months are written when ``since`` is not given,
    earlier ones are missing, or a stored month has no rows any more.  Repeating
    it changes nothing.
    """
    spark = bars.sparkSession
    month = F.trunc(F.to_date("ts"), "month").alias("month")
    series = _listed_daily(bars).where(F.col("close").isNotNull()).select("symbol", "ts", "close")
    rows = ind.indicator_set(series).select("symbol", "ts", "close", *ind.INDICATOR_SET_COLUMNS, month)
    mode = "dynamic"
    if since is not None and table_exists(spark, table):
        first = F.trunc(F.to_date(F.lit(since)), "month")
        had, has = read_stored(spark, table).select("month").distinct(), series.select(month).distinct()
        if had.join(has, "month", "left_anti").count() > 0:
            mode = "static"
        elif has.where(F.col("month") < first).join(had, "month", "left_anti").count() == 0:
            rows = rows.where(F.col("month") >= first)
    (rows.hint("rebalance", "month").sortWithinPartitions("month", "symbol", "ts").write.mode("overwrite")
     .option("partitionOverwriteMode", mode).partitionBy("month").parquet(table_location(spark, table)))
    return read_stored(spark, table)


def apply_batch(batch: DataFrame, store: str, indicators: str, batch_id: str) -> DataFrame:
    """Merge landed bars into ``store``, refresh ``indicators`` and report per symbol of the batch.

    What changes is noted in a table of the batch before the merge begins, and
    later steps can be repeated, so a rerun after a stop at any point ends in the
    same tables and report.  ``noted`` marks a complete note.
    """
    spark = batch.sparkSession
    note, noted = f"{store}-changes-{batch_id}", f"{store}-noted-{batch_id}"
    if not table_exists(spark, noted):
        write_table(batch_changes(_listed_daily(stored_bars(spark, store)), _listed_daily(batch)), note)
        write_table(spark.range(1).coalesce(1), noted)
    changes = read_stored(spark, note)
    upsert_bars(batch, store, batch_id)
    since = changes.agg(F.min("first_changed")).first()[0]
    current = read_stored(spark, indicators) if since is None else refresh_indicators(stored_bars(spark, store), indicators, since)
    last = current.groupBy("symbol").agg(F.max_by(F.struct("ts", "close", *REPORTED), "ts").alias("l"))
    return changes.join(last, "symbol", "left").select(
        "symbol", "bars_added", "bars_revised", "first_changed", F.col("l.ts").alias("latest_ts"),
        F.col("l.close").alias("latest_close"), *[f"l.{c}" for c in REPORTED])


def daily_refresh(spark: SparkSession, root: str, table: str = "daily_bars", split_at: str = SPLIT_AT) -> DataFrame:
    """Store the bars fetched before ``split_at`` with their indicators, then run the later ones as one day's batch."""
    store = name_for(root, table, fresh=True)
    bars, cut = read_bars(spark, root), F.lit(split_at).cast("timestamp_ntz")
    refresh_indicators(build_store(bars.where(F.col("fetched_at") < cut), store), f"{store}-indicators")
    return apply_batch(bars.where(F.col("fetched_at") >= cut), store, f"{store}-indicators", "later")
