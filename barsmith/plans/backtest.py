"""Walk-forward backtest of a return forecaster for each symbol."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions.windows import lead, ratio_change, whole
from barsmith.operators import metrics as mt
from barsmith.operators import returns as rt
from barsmith.operators.learners import gram_sums, solve_linear
from barsmith.sources.bars import daily_series

INPUTS = ("return_1d", "return_5d", "return_20d")
FOLD = ("symbol", "fold")


def _fold_at(ts: str, warmup_days: int, step_days: int):
    """Number of the fold whose test period holds ``ts``; negative before the first."""
    seconds = F.unix_micros(F.col(ts).cast("timestamp")) - F.unix_micros(F.col("_start").cast("timestamp"))
    return F.floor((seconds - warmup_days * 86_400_000_000) / (step_days * 86_400_000_000)).cast("int")


def walk_forward(bars: DataFrame, horizon: int = 7, warmup_days: int = 730, step_days: int = 30) -> DataFrame:
    """Ridge forecasts of the close ``horizon`` rows ahead, refitted every ``step_days``, and their errors.

    A row adds to the sums of the first fold by whose cutoff its outcome is
    known; running totals of those sums over the folds give each expanding
    training set, so no row is copied into the folds that it trains.
    """
    df = rt.period_returns(bars, (1, 5, 20))
    df = df.select("symbol", "ts", "close", *INPUTS, lead("close", horizon).alias("actual"),
                   lead("ts", horizon).alias("_known"), F.min("ts").over(whole()).alias("_start"))
    df = df.withColumn("y", ratio_change(F.col("actual"), F.col("close"))).dropna(subset=[*INPUTS, "y"])
    # An outcome dated exactly on a cutoff belongs to the next fold, which the floor gives.
    joins = F.greatest(F.lit(0), _fold_at("_known", warmup_days, step_days) + 1)
    sums = gram_sums(df.withColumn("fold", joins), INPUTS, "y", FOLD)
    test = df.withColumn("fold", _fold_at("ts", warmup_days, step_days)).where(F.col("fold") >= 0)
    tested = test.groupBy(*FOLD).agg(F.first("_start").alias("_start"))
    upto = Window.partitionBy("symbol").orderBy("fold").rowsBetween(Window.unboundedPreceding, 0)
    totals = [F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c) for c in sums.columns if c not in FOLD]
    training = sums.join(tested, list(FOLD), "full").select(*FOLD, "_start", *totals).where("_start IS NOT NULL AND n > 0")

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                fits = solve_linear(batch, len(INPUTS), FOLD, (("ridge", 1.0, 0.0),))
                yield fits.merge(batch[[*FOLD, "_start", "n"]], on=list(FOLD))[[*FOLD, "_start", "n", "intercept", "w0", "w1", "w2"]]

    fits = training.mapInPandas(solve, "symbol string, fold int, _start timestamp_ntz, n bigint, intercept double, w0 double, w1 double, w2 double")
    change = F.col("intercept") + sum((F.col(f"w{i}") * F.col(x) for i, x in enumerate(INPUTS)), F.lit(0.0))
    scored = test.drop("_start").join(fits, list(FOLD)).withColumn("predicted", F.col("close") * (1 + change))
    errors = mt.regression_metrics(scored.withColumnRenamed("n", "train_rows"), keys=(*FOLD, "_start", "train_rows"))
    path = mt.path_metrics(scored.select(*FOLD, "ts", "predicted"), "predicted", keys=FOLD)
    cutoff = F.timestamp_add("DAY", warmup_days + step_days * F.col("fold"), F.col("_start"))
    return errors.join(path, list(FOLD)).select(*FOLD, cutoff.alias("cutoff"), "train_rows", F.col("n").alias("test_rows"),
                                                "mse", "mae", "mape", "r2", "sharpe_ratio", "max_drawdown")


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Errors of a 7-row return forecast per symbol and 30-day fold, each fitted on all that was known before."""
    return walk_forward(daily_series(spark, root, columns=("close",)))
