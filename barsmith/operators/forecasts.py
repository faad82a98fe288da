"""Linear forecasts of several steps at once, fitted per series from one set of summed cross products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.windows import row_index, series, whole


def closing_windows(bars: DataFrame, length: int = 60, steps: int = 7, validation: float = 0.2) -> DataFrame:
    """Each row's last ``length`` closes as ``x``, scaled by the training rows' range, and the next closes as ``ahead``.

    ``use`` is ``train`` if all next ``steps`` rows are training rows (the first ``1 - validation`` of the series),
    ``test`` if all are validation rows and ``last`` for the last row; other rows are left out.
    ``low`` and ``span`` undo the scaling; a series without range is scaled to 0.
    """
    df = bars.select("symbol", "ts", "close", row_index().alias("i"), F.count("*").over(whole()).alias("n"))
    cut = F.floor(F.col("n") * F.lit(1.0 - validation))
    trained = F.when(F.col("i") < cut, F.col("close"))
    df = df.withColumns({"cut": cut, "low": F.min(trained).over(whole()), "span": F.max(trained).over(whole()) - F.min(trained).over(whole())})
    df = df.withColumn("z", F.when(F.col("span") == 0, 0.0).otherwise((F.col("close") - F.col("low")) / F.col("span")))
    use = F.when(F.col("i") == F.col("n") - 1, "last").when(F.col("i") + steps < F.col("cut"), "train").when(
        (F.col("i") + 1 >= F.col("cut")) & (F.col("i") + steps < F.col("n")), "test")
    df = df.select("symbol", "ts", "close", "i", "low", "span", use.alias("use"), F.collect_list("z").over(series().rowsBetween(1 - length, 0)).alias("x"),
                   F.collect_list("z").over(series().rowsBetween(1, steps)).alias("y"), F.collect_list("close").over(series().rowsBetween(1, steps)).alias("ahead"))
    return df.where((F.col("i") >= length - 1) & F.col("use").isNotNull()).drop("i")


def fit_steps(samples: DataFrame, penalty: float = 1.0) -> DataFrame:
    """One linear model per series and step from ``samples(symbol, x, y)``, two arrays: inputs and the values to forecast.

    Minimises the squared errors plus ``penalty`` times the squared coefficients, not
    the intercept.  Cross products are summed within each task, then over
    tasks, so no series is gathered; all steps are solved from the same sums.
    Returns ``symbol, samples, step`` (from 1), ``intercept`` and ``weights``.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = batch.column(0).to_numpy(zero_copy_only=False)
            values = [np.stack(batch.column(i).to_numpy(zero_copy_only=False)) for i in (1, 2)] if len(symbols) else []
            found = []
            for symbol in pd.unique(symbols):
                own = symbols == symbol
                rows = np.hstack([np.ones((own.sum(), 1)), *[v[own] for v in values]])
                found.append((symbol, len(values[0][0]), (rows.T @ rows).ravel()))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.int32(), pa.list_(pa.float64())))], ["symbol", "inputs", "sums"])

    def solve(parts: pd.DataFrame) -> pd.DataFrame:
        k = int(parts["inputs"].iloc[0])
        total = np.sum(np.stack(parts["sums"]), axis=0)
        total = total.reshape(int(len(total) ** 0.5), -1)
        n, mean = total[0, 0], total[0] / total[0, 0]
        centred = total - n * np.outer(mean, mean)
        weights = np.linalg.solve(centred[1:k + 1, 1:k + 1] + penalty * np.eye(k), centred[1:k + 1, k + 1:])
        intercepts = mean[k + 1:] - mean[1:k + 1] @ weights
        return pd.DataFrame({"symbol": parts["symbol"].iloc[0], "samples": int(n), "step": range(1, len(intercepts) + 1), "intercept": intercepts, "weights": list(weights.T)})

    sums = samples.select("symbol", "x", "y").mapInArrow(add_up, "symbol string, inputs int, sums array<double>")
    return sums.groupBy("symbol").applyInPandas(solve, "symbol string, samples long, step int, intercept double, weights array<double>")


def forecast_steps(bars: DataFrame, length: int = 60, steps: int = 7, validation: float = 0.2) -> DataFrame:
    """Forecast the next ``steps`` closes of each series from its last ``length`` ones, with held-out errors.

    Per symbol and step: ``train_samples, test_samples``, the mean absolute error ``mae`` over the
    held-out samples beside ``baseline_mae`` (the last close as forecast), and
    ``forecast``, the close expected that many rows after the last one.
    Series too short to train are left out.
    """
    windows = closing_windows(bars, length, steps, validation)
    fits = fit_steps(windows.where("use = 'train'"))
    scored = windows.where("use <> 'train'").join(fits, "symbol")
    dot = F.aggregate(F.zip_with("x", "weights", lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)
    predicted = F.col("low") + F.col("span") * (F.col("intercept") + dot)
    actual = F.try_element_at("ahead", F.col("step"))  # null after the last row
    scored = scored.select("symbol", "step", "samples", "use", "close", predicted.alias("predicted"), actual.alias("actual"))
    test = F.col("use") == "test"
    return scored.groupBy("symbol", "step", F.col("samples").alias("train_samples")).agg(
        F.count_if(test).alias("test_samples"), F.avg(F.when(test, F.abs(F.col("predicted") - F.col("actual")))).alias("mae"),
        F.avg(F.when(test, F.abs(F.col("close") - F.col("actual")))).alias("baseline_mae"),
        F.max(F.when(~test, F.col("predicted"))).alias("forecast")).select("symbol", "step", "train_samples", "test_samples", "mae", "baseline_mae", "forecast")
