"""Forecast jobs: the next closes from the last ones, and returns from several kinds of factors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.windows import lead, ratio_change
from barsmith.operators import metrics as mt
from barsmith.operators import returns as rt
from barsmith.operators.forecasts import forecast_steps
from barsmith.operators.learners import gram_sums
from barsmith.plans.feature_table import with_economic, with_sentiment
from barsmith.plans.market_data import NATIONAL, econ_series
from barsmith.plans.social import sentiment_by_day
from barsmith.session import checkpointed
from barsmith.sources.bars import daily_series

PRICE = ("return_1d", "return_5d", "return_20d")


def multistep_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's next seven closes from its last 60, with held-out errors beside those of a naive forecast."""
    return forecast_steps(daily_series(spark, root, columns=("close",)))


def compare_factors(rows: DataFrame, sets: dict[str, Sequence[str]], target: str = "y", penalty: float = 1.0) -> DataFrame:
    """Ridge forecasts of ``target`` from each set of columns, pooled over all series, with their held-out errors.

    ``rows`` has ``role`` (``train`` or ``test``) and no nulls.  Columns are standardised by the training
    rows (a constant one is 0).  All sets are solved from one set of summed cross products.
    """
    columns = list(dict.fromkeys(c for used in sets.values() for c in used))
    train = rows.where("role = 'train'")
    stats = train.agg(*[f(c) for c in columns for f in (F.avg, F.stddev_samp)]).first()
    scaled = [((F.col(c) - F.lit(stats[2 * i] or 0.0)) / F.lit(stats[2 * i + 1])) if stats[2 * i + 1] else F.lit(0.0) for i, c in enumerate(columns)]
    rows = rows.select("role", target, *[x.alias(c) for x, c in zip(scaled, columns)])
    sums = gram_sums(rows.where("role = 'train'"), columns, target, ()).first()
    if not sums["n"]:
        raise ValueError("no training rows")
    mean = np.array([sums[f"s{i}"] for i in range(len(columns))]) / sums["n"]
    middle = sums["sy"] / sums["n"]
    cross = np.array([[sums[f"s{min(i, j)}_{max(i, j)}"] for j in range(len(columns))] for i in range(len(columns))]) - sums["n"] * np.outer(mean, mean)
    toward = np.array([sums[f"sy{i}"] for i in range(len(columns))]) - sums["n"] * mean * middle
    forecasts = []
    for name, used in sets.items():
        at = [columns.index(c) for c in used]
        weights = np.linalg.solve(cross[np.ix_(at, at)] + penalty * np.eye(len(at)), toward[at])
        predicted = sum((F.lit(float(w)) * F.col(c) for w, c in zip(weights, used)), F.lit(float(middle - mean[at] @ weights)))
        forecasts.append(F.struct(F.lit(name).alias("factor_set"), F.lit(len(at)).alias("features"), predicted.alias("predicted")))
    scored = rows.where("role = 'test'").select(F.col(target).alias("actual"), F.inline(F.array(*forecasts)))
    keys = ("factor_set", "features")
    right = scored.groupBy(*keys).agg(F.avg(((F.col("predicted") > 0) == (F.col("actual") > 0)).cast("double")).alias("direction_accuracy"))
    return mt.regression_metrics(scored, keys=keys).join(right, list(keys)).select(
        *keys, F.lit(sums["n"]).cast("long").alias("train_rows"), F.col("n").alias("test_rows"), "mse", "mae", "r2", "direction_accuracy")


def multifactor_forecast(spark: SparkSession, root: str, horizon: int = 7, held_from: str = "2024-01-01") -> DataFrame:
    """What economic values and social sentiment add to prices in forecasting the return over ``horizon`` rows."""
    df = rt.period_returns(daily_series(spark, root, columns=("close",)), (1, 5, 20))
    df = df.select("symbol", "ts", *PRICE, ratio_change(lead("close", horizon), F.col("close")).alias("y"), lead("ts", horizon).alias("label_end"))
    series, _ = econ_series(spark, root)
    known = {r[0] for r in series.where("value IS NOT NULL").select("indicator").distinct().collect()}  # a few names
    economic = tuple(f"{i.lower()}_value" for i in NATIONAL if i in known)
    df = with_sentiment(with_economic(df, series), sentiment_by_day(spark, root)).withColumn("sentiment", F.coalesce("social_mean", F.lit(0.0)))
    cut = F.lit(held_from).cast("timestamp_ntz")
    role = F.when(F.col("ts") >= cut, "test").when(F.col("label_end") < cut, "train")
    df = df.select(role.alias("role"), "y", *PRICE, *economic, "sentiment").dropna()
    return compare_factors(checkpointed(df), {"price": PRICE, "price+economic": PRICE + economic, "price+sentiment": (*PRICE, "sentiment"), "all": (*PRICE, *economic, "sentiment")})
