"""Evaluation metrics as aggregates: regression, classification, ROC AUC and path metrics.

All metrics group by the series keys (map-side partial aggregation), so a
metric table has one row per series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.windows import KEYS, TS, running, series
from barsmith.operators.indicators import _add


def regression_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted",
                       keys: Sequence[str] = KEYS) -> DataFrame:
    """``n, mse, rmse, mae, r2, mape`` per series (mape as a fraction over non-zero actuals)."""
    a, p = F.col(actual), F.col(predicted)
    e = a - p
    g = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"), F.var_pop(a).alias("_vp"),
        F.avg(F.when(a != 0, F.abs(e) / F.abs(a))).alias("mape"))
    sst = F.col("_vp") * F.col("n")
    return g.select(*keys, "n", "mse", F.sqrt("mse").alias("rmse"), "mae",
                    F.when(sst != 0, 1 - F.col("_sse") / sst).alias("r2"), "mape")


def classification_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction",
                           classes: Sequence[int] = (0, 1), keys: Sequence[str] = KEYS) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 per series (0 for an empty denominator)."""
    y, p = F.col(label), F.col(prediction)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg((y == p).cast("double")).alias("accuracy")]
    for c in classes:
        aggs += [F.count_if((y == c) & (p == c)).alias(f"_tp{c}"), F.count_if(p == c).alias(f"_pp{c}"),
                 F.count_if(y == c).alias(f"_ap{c}")]
    g = df.groupBy(*keys).agg(*aggs)
    prec = recall = f1 = F.lit(0.0)
    for c in classes:
        tp, pp, ap = (F.col(f"_{k}{c}").cast("double") for k in ("tp", "pp", "ap"))
        pc = F.when(pp > 0, tp / pp).otherwise(0.0)
        rc = F.when(ap > 0, tp / ap).otherwise(0.0)
        fc = F.when(pc + rc > 0, 2 * pc * rc / (pc + rc)).otherwise(0.0)
        wgt = ap / F.col("n")
        prec, recall, f1 = prec + wgt * pc, recall + wgt * rc, f1 + wgt * fc
    return g.select(*keys, "n", "accuracy", prec.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def roc_auc(df: DataFrame, label: str = "label", score: str = "score", keys: Sequence[str] = KEYS) -> DataFrame:
    """AUC per series by the rank-sum (Mann-Whitney) form, ties counting one half; null with one class.

    Mid-ranks come from ``rank`` plus half the tie count, both windows on the
    series keys, so the whole metric shuffles once.
    """
    w = Window.partitionBy(*keys).orderBy(score)
    ties = Window.partitionBy(*keys, score)
    ranked = _add(df, {"_r": F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0})
    g = ranked.groupBy(*keys).agg(F.count_if(F.col(label) == 1).alias("_pos"),
                                  F.count_if(F.col(label) == 0).alias("_neg"),
                                  F.sum(F.when(F.col(label) == 1, F.col("_r"))).alias("_rs"))
    pos, neg = F.col("_pos").cast("double"), F.col("_neg").cast("double")
    auc = F.when((pos > 0) & (neg > 0), (F.col("_rs") - pos * (pos + 1) / 2) / (pos * neg))
    return g.select(*keys, auc.alias("auc"))


def path_metrics(df: DataFrame, column: str = "close", periods_per_year: int = 252, keys: Sequence[str] = KEYS,
                 ts: str = TS) -> DataFrame:
    """Annualised Sharpe (mean over population std of path returns) and maximum drawdown per path."""
    w = series(keys, ts)
    df = _add(df, {"_ret": F.try_divide(F.col(column), F.nullif(F.lag(column).over(w), F.lit(0.0))) - 1,
                   "_peak": F.max(column).over(running(keys, ts))})
    df = _add(df, {"_dd": F.try_divide(F.col("_peak") - F.col(column), F.when(F.col("_peak") != 0, F.col("_peak")))})
    g = df.groupBy(*keys).agg(F.avg("_ret").alias("_m"), F.stddev_pop("_ret").alias("_s"),
                              F.max("_dd").alias("max_drawdown"))
    sharpe = F.when(F.col("_s") != 0, F.col("_m") / F.col("_s") * math.sqrt(periods_per_year))
    return g.select(*keys, sharpe.alias("sharpe_ratio"), F.greatest(F.col("max_drawdown"), F.lit(0.0))
                    .alias("max_drawdown"))


def prediction_error(actual: DataFrame, predicted: DataFrame, keys: Sequence[str] = KEYS, ts: str = TS) -> DataFrame:
    """Actual and predicted on common times, ``error = |a - p|`` and the band ``p ± error``."""
    j = actual.join(predicted, [*keys, ts], "inner")
    e = F.abs(F.col("actual") - F.col("predicted"))
    return j.select(*keys, ts, "actual", "predicted", e.alias("error"), (F.col("predicted") - e).alias("lower"),
                    (F.col("predicted") + e).alias("upper"))
