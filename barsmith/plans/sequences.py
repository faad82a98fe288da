"""Sequence jobs over the daily bars: attention pooling of input windows and recursive forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions.windows import lag, series
from barsmith.operators import targets as tg
from barsmith.operators.attention import Attention, fit_attention, packed_series
from barsmith.operators.indicators import _add
from barsmith.operators.learners import fit_linear_per_series
from barsmith.operators.sequences import additive_attention, bilinear_attention, roll_forward
from barsmith.plans.evaluation import complete_bars
from barsmith.session import checkpointed
from barsmith.sources.bars import OHLCV, daily_series


# Penalties of the score weights. Bilinear scores grow with the square of the values, so prices beyond the
# range seen in training need a firmer hold.
ATTENTION_RIDGE = {"additive": 1e-6, "bilinear": 1e-3}


def attention_pool(spark: SparkSession, root: str, length: int = 60, horizon: int = 7, validation: float = 0.2) -> DataFrame:
    """Each window of scaled bars pooled to one vector by additive and by bilinear attention.

    The weights are learnt with the forecast that they serve: the scaled close
    ``horizon`` rows after the window, as a linear function of the pooled vector.
    They are fitted on bars before one date for all symbols; bars are scaled by
    each symbol's first ``1 - validation`` rows.  ``role`` is ``validate`` for
    labels later than all of these, and null for the few between.
    """
    bars = tg.chronological_split(complete_bars(spark, root), validation)
    cuts = tg.date_cuts(bars, [1 - validation])
    late = F.col("ts") >= F.lit(cuts[0] if cuts else None).cast("timestamp_ntz")
    stats = tg.fit_minmax(bars.where(F.col("role") == "train"), OHLCV)
    names = [f"{c}_scaled" for c in OHLCV]
    role = F.when(late & (F.col("role") == "validate"), "validate").when(~late & (F.col("role") == "train"), "train")
    scaled = checkpointed(tg.apply_minmax(bars.withColumn("role", role), stats, OHLCV).select("symbol", "ts", "role", *names))
    known = packed_series(scaled.where(F.col("role") == "train"), names, "close_scaled", length, horizon)
    fits = {kind: fit_attention(known, Attention(kind, length, len(names)), horizon, ridge=ridge) for kind, ridge in ATTENTION_RIDGE.items()}
    pooled = tg.sequence_windows(scaled, names, length, horizon, target="close_scaled")
    pooled = additive_attention(pooled, "x", fits["additive"]["w"], fits["additive"]["bias"])
    pooled = bilinear_attention(pooled, "x", fits["bilinear"]["w"])
    columns = []
    for kind, fit in fits.items():
        forecast = sum((F.lit(v) * F.col(f"{kind}_pooled")[i] for i, v in enumerate(fit["head"])), F.lit(fit["intercept"]))
        columns += [F.col(f"{kind}_pooled"), F.array_max(f"{kind}_weights").alias(f"{kind}_max_weight"), forecast.alias(f"{kind}_forecast")]
    # Reduced before the join, which would shuffle the weights of every row of a window.
    pooled = pooled.select("symbol", "ts", F.col("y").alias("close_scaled"), *columns)
    return scaled.select("symbol", "ts", "role").join(pooled, ["symbol", "ts"])


def recursive_forecast(spark: SparkSession, root: str, days: int = 30, context: int = 60, order: int = 5,
                       ridge: float = 1e-3, band: float = 0.15) -> DataFrame:
    """Roll a per-symbol autoregression of the scaled close forward ``days`` calendar days from the last rows.

    The model is a ridge autoregression on the last ``order`` scaled closes,
    fitted per symbol from summed cross products.  From each symbol's last
    ``context`` closes, each prediction is appended and fed back; dates
    advance one calendar day per step, weekends included.  ``lower`` and
    ``upper`` are a fixed ``band`` either side of the prediction, not a
    statistical interval.
    """
    s = daily_series(spark, root, columns=("close",))
    stats = s.groupBy("symbol").agg(F.min("close").alias("lo"), F.max("close").alias("hi"))
    s = s.join(stats, "symbol").withColumn(
        "x", F.when(F.col("hi") > F.col("lo"), (F.col("close") - F.col("lo")) / (F.col("hi") - F.col("lo")))
        .otherwise(F.lit(0.0)))
    lags = [f"x_lag_{k}" for k in range(1, order + 1)]
    s = _add(s, {f"x_lag_{k}": lag("x", k) for k in range(1, order + 1)})
    coefs = fit_linear_per_series(s.dropna(subset=lags), lags, "x", models=(("ridge", ridge, 0.0),))
    newest = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    tail = s.select("symbol", "ts", "x", "lo", "hi", F.row_number().over(newest).alias("_k")).where(
        F.col("_k") <= context)
    hist = tail.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("ts", "x"))).alias("_h"),
                                      F.max("ts").alias("last_ts"), F.first("lo").alias("lo"),
                                      F.first("hi").alias("hi"))
    j = hist.join(coefs, "symbol")
    weights = F.array(*[F.col(f"w{k}") for k in range(order)])
    path = roll_forward(F.col("_h.x"), F.col("intercept"), weights, order, days)
    out = j.select("symbol", "last_ts", "lo", "hi", F.posexplode(path).alias("_i", "_v"))
    pred = F.col("_v") * (F.col("hi") - F.col("lo")) + F.col("lo")
    return out.select("symbol", (F.col("last_ts") + F.make_interval(days=F.col("_i") + 1)).alias("ts"),
                      (F.col("_i") + 1).alias("step"), pred.alias("prediction"),
                      (pred * (1 - band)).alias("lower"), (pred * (1 + band)).alias("upper"))
