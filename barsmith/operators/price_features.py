"""Technical indicators, feature-pipeline family.

These share some column names with the plain family but follow the seeding,
warm-up and zero rules of the classic library definitions: averages seeded
with the mean of their first ``n`` inputs, Wilder smoothing (``a = 1/n``),
population bands, slow stochastics and volume indicators.

Inputs are bar series with ``keys``, ``ts`` and OHLCV; outputs append
columns.  Helper columns start with ``_`` and are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.windows import KEYS, TS, lag, ratio_change, roll, row_index, running, safe_div, series
from barsmith.operators.indicators import _add, _layers, true_range
from barsmith.operators.recurrence import Diff, Ema, scan


def _helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def sma_distance(df: DataFrame, periods: Sequence[int] = (5, 10, 20, 50, 200), keys: Sequence[str] = KEYS,
                 ts: str = TS) -> DataFrame:
    """``sma_{n}`` and ``dist_sma_{n} = (close - sma)/sma``."""
    df = _add(df, {f"sma_{n}": roll(F.avg, "close", n, keys, ts) for n in periods})
    return _add(df, {f"dist_sma_{n}": safe_div(F.col("close") - F.col(f"sma_{n}"), F.col(f"sma_{n}"))
                     for n in periods})


def ema_seeded(df: DataFrame, periods: Sequence[int] = (5, 10, 20, 50, 200), keys: Sequence[str] = KEYS,
               ts: str = TS) -> DataFrame:
    """``ema_{n}`` seeded on row ``n-1`` with the mean of the first ``n`` closes; ``dist_ema_{n}``."""
    specs = [Ema(f"ema_{n}", "close", 2.0 / (n + 1), start=n - 1, seed="mean", seed_from=0) for n in periods]
    df = scan(df, specs, keys, ts)
    return _add(df, {f"dist_ema_{n}": safe_div(F.col("close") - F.col(f"ema_{n}"), F.col(f"ema_{n}"))
                     for n in periods})


def _gain_loss_layers(keys: Sequence[str], ts: str) -> list[dict[str, Column]]:
    d = F.col("_d")
    return [{"_d": F.col("close") - lag("close", 1, keys, ts)},
            {"_gain": F.when(d > 0, d).when(d.isNotNull(), F.lit(0.0)),
             "_loss": F.when(d < 0, -d).when(d.isNotNull(), F.lit(0.0))}]


def rsi_wilder(df: DataFrame, periods: Sequence[int] = (7, 14, 21), keys: Sequence[str] = KEYS,
               ts: str = TS) -> DataFrame:
    """``rsi_{n} = 100*G/(G+L)`` with Wilder-smoothed G and L seeded on row ``n``; 0 when flat."""
    df = _layers(df, _gain_loss_layers(keys, ts))
    specs = []
    for n in periods:
        specs.append(Ema(f"_g{n}", "_gain", 1.0 / n, start=n, seed="mean", seed_from=1))
        specs.append(Ema(f"_l{n}", "_loss", 1.0 / n, start=n, seed="mean", seed_from=1))
    df = scan(df, specs, keys, ts)
    cols = {}
    for n in periods:
        g, los = F.col(f"_g{n}"), F.col(f"_l{n}")
        cols[f"rsi_{n}"] = F.when(g + los == 0, F.lit(0.0)).otherwise(100 * g / (g + los))
    return _helpers(_add(df, cols))


def macd_seeded(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9, keys: Sequence[str] = KEYS,
                ts: str = TS) -> DataFrame:
    """MACD with seeded averages.

    Both averages start on row ``slow-1``, each seeded with the mean of its own
    trailing ``n`` closes; the signal starts ``signal-1`` rows later, seeded
    with the mean MACD since row ``slow-1``.  ``macd_crossover`` is +1 while
    MACD is above the signal, else -1 (also during warm-up).
    """
    s0 = slow - 1
    s1 = s0 + signal - 1
    df = _add(df, {"_rn": row_index(keys, ts)})
    specs = [
        Ema("_slow", "close", 2.0 / (slow + 1), start=s0, seed="mean", seed_from=0),
        Ema("_fast", "close", 2.0 / (fast + 1), start=s0, seed="mean", seed_from=s0 - fast + 1),
        Diff("_line", "_fast", "_slow"),
        Ema("macd_signal", "_line", 2.0 / (signal + 1), start=s1, seed="mean", seed_from=s0),
    ]
    df = scan(df, specs, keys, ts)
    df = _add(df.withColumnRenamed("macd_signal", "_sig"),
              {"macd": F.when(F.col("_rn") >= s1, F.col("_line")), "macd_signal": F.col("_sig")})
    df = _add(df, {"macd_hist": F.col("macd") - F.col("macd_signal"),
                   "macd_crossover": F.when(F.col("macd") > F.col("macd_signal"), 1).otherwise(-1)})
    return _helpers(df)


def bollinger_population(df: DataFrame, periods: Sequence[int] = (5, 20), k: float = 2.0,
                         keys: Sequence[str] = KEYS, ts: str = TS) -> DataFrame:
    """``bbands_{upper,middle,lower,width,pos}_{n}`` at ``k`` population standard deviations."""
    first, second, third = {}, {}, {}
    for n in periods:
        first[f"bbands_middle_{n}"] = roll(F.avg, "close", n, keys, ts)
        first[f"_sd{n}"] = roll(F.stddev_pop, "close", n, keys, ts)
        m, sd = F.col(f"bbands_middle_{n}"), F.col(f"_sd{n}")
        second[f"bbands_upper_{n}"] = m + k * sd
        second[f"bbands_lower_{n}"] = m - k * sd
        up, lo = F.col(f"bbands_upper_{n}"), F.col(f"bbands_lower_{n}")
        third[f"bbands_width_{n}"] = safe_div(up - lo, m)
        third[f"bbands_pos_{n}"] = safe_div(F.col("close") - lo, up - lo)
    return _helpers(_layers(df, [first, second, third]))


def atr_wilder(df: DataFrame, periods: Sequence[int] = (7, 14, 21), keys: Sequence[str] = KEYS,
               ts: str = TS) -> DataFrame:
    """``atr_{n}`` seeded on row ``n`` with the mean true range of rows 1..n, then Wilder smoothing."""
    df = _layers(df, [{"_pc": lag("close", 1, keys, ts)}, {"_tr": F.when(F.col("_pc").isNotNull(),
                                                                         true_range(prev_close="_pc"))}])
    specs = [Ema(f"atr_{n}", "_tr", 1.0 / n, start=n, seed="mean", seed_from=1) for n in periods]
    df = scan(df, specs, keys, ts)
    return _helpers(_add(df, {f"atr_pct_{n}": safe_div(F.col(f"atr_{n}"), F.col("close")) for n in periods}))


def stochastic_slow(df: DataFrame, k_period: int = 14, smooth: int = 3, d_period: int = 3,
                    keys: Sequence[str] = KEYS, ts: str = TS) -> DataFrame:
    """Slow stochastic: ``stoch_k_{n}`` (smoothed fast K, 0 on a zero range) and ``stoch_d_{n}``."""
    n = k_period
    start = n - 1 + smooth - 1 + d_period - 1
    hh, ll = F.col("_hh"), F.col("_ll")
    df = _layers(df, [
        {"_rn": row_index(keys, ts), "_hh": roll(F.max, "high", n, keys, ts), "_ll": roll(F.min, "low", n, keys, ts)},
        {"_fk": F.when(hh - ll == 0, F.lit(0.0)).otherwise(100 * (F.col("close") - ll) / (hh - ll))},
        {"_k": roll(F.avg, "_fk", smooth, keys, ts)},
        {"_d": roll(F.avg, "_k", d_period, keys, ts)},
    ])
    late = F.col("_rn") >= start
    df = _add(df, {f"stoch_k_{n}": F.when(late, F.col("_k")), f"stoch_d_{n}": F.when(late, F.col("_d"))})
    df = _add(df, {f"stoch_crossover_{n}": F.when(F.col(f"stoch_k_{n}") > F.col(f"stoch_d_{n}"), 1).otherwise(-1)})
    return _helpers(df)


def price_channel(df: DataFrame, periods: Sequence[int] = (20, 50), keys: Sequence[str] = KEYS,
                  ts: str = TS) -> DataFrame:
    """``highest_high_{n}``, ``lowest_low_{n}``, ``channel_width_{n} = (HH-LL)/close``."""
    first = {}
    for n in periods:
        first[f"highest_high_{n}"] = roll(F.max, "high", n, keys, ts)
        first[f"lowest_low_{n}"] = roll(F.min, "low", n, keys, ts)
    df = _add(df, first)
    return _add(df, {f"channel_width_{n}": safe_div(F.col(f"highest_high_{n}") - F.col(f"lowest_low_{n}"),
                                                     F.col("close")) for n in periods})


def momentum(df: DataFrame, periods: Sequence[int] = (10, 20), keys: Sequence[str] = KEYS, ts: str = TS) -> DataFrame:
    """``momentum_{n} = close / close n rows earlier - 1``."""
    return _add(df, {f"momentum_{n}": ratio_change(F.col("close"), lag("close", n, keys, ts)) for n in periods})


def vwap(df: DataFrame, daily_reset: bool = True, keys: Sequence[str] = KEYS, ts: str = TS) -> DataFrame:
    """Running ``sum(tp*v)/sum(v)`` with ``tp = (h+l+c)/3``, restarting each calendar day.

    The day is added to the window partition, which the exchange on ``keys``
    already satisfies, so the reset costs no shuffle.
    """
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3
    v = F.col("volume").cast("double")
    ok = tp.isNotNull() & v.isNotNull()
    part = list(keys) + (["_day"] if daily_reset else [])
    df = _add(df, {"_day": F.to_date(F.col(ts)), "_pv": F.when(ok, tp * v), "_v": F.when(ok, v)})
    w = running(part, ts)
    df = _add(df, {"vwap": safe_div(F.sum("_pv").over(w), F.sum("_v").over(w))})
    return _helpers(df)


def obv_roc(df: DataFrame, period: int = 10, keys: Sequence[str] = KEYS, ts: str = TS) -> DataFrame:
    """``obv`` and ``obv_roc``, its fractional change over ``period`` rows."""
    from barsmith.operators.indicators import obv_layers

    df = _layers(df, obv_layers(keys, ts))
    return _helpers(_add(df, {"obv_roc": ratio_change(F.col("obv"), lag("obv", period, keys, ts))}))


def ad_layers(keys: Sequence[str], ts: str) -> list[dict[str, Column]]:
    h, lo, c, v = F.col("high"), F.col("low"), F.col("close"), F.col("volume").cast("double")
    flow = F.when(h == lo, F.lit(0.0)).otherwise(((c - lo) - (h - c)) / (h - lo) * v)
    return [{"_flow": F.coalesce(flow, F.lit(0.0))}, {"ad": F.sum("_flow").over(running(keys, ts))}]


def accumulation_distribution(df: DataFrame, period: int = 10, keys: Sequence[str] = KEYS,
                              ts: str = TS) -> DataFrame:
    """``ad``: running money-flow volume (0 on a flat bar); ``ad_roc``: its ``period``-row change."""
    df = _layers(df, ad_layers(keys, ts))
    return _helpers(_add(df, {"ad_roc": ratio_change(F.col("ad"), lag("ad", period, keys, ts))}))


def volume_ma(df: DataFrame, periods: Sequence[int] = (5, 10, 20), oscillator: tuple[int, int] = (5, 10),
              keys: Sequence[str] = KEYS, ts: str = TS) -> DataFrame:
    """``volume_sma_{n}``, ``volume_ratio_{n}`` and the ``100*(fast-slow)/slow`` volume oscillator."""
    v = F.col("volume").cast("double")
    df = _add(df, {f"volume_sma_{n}": roll(F.avg, v, n, keys, ts) for n in periods})
    cols = {f"volume_ratio_{n}": safe_div(v, F.col(f"volume_sma_{n}")) for n in periods}
    fast, slow = (F.col(f"volume_sma_{n}") for n in oscillator)
    cols["volume_oscillator"] = safe_div(100 * (fast - slow), slow)
    return _add(df, cols)


def money_flow_index(df: DataFrame, period: int = 14, keys: Sequence[str] = KEYS, ts: str = TS) -> DataFrame:
    """``mfi_{n} = 100*P/(P+N)`` over ``n`` rows of positive and negative money flow; 0 with no flow."""
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3
    df = _layers(df, [
        {"_rn": row_index(keys, ts), "_tp": tp},
        {"_ptp": lag("_tp", 1, keys, ts), "_mf": F.col("_tp") * F.col("volume").cast("double")},
    ])
    df = _add(df, {"_pos": F.when(F.col("_tp") > F.col("_ptp"), F.col("_mf")),
                   "_neg": F.when(F.col("_tp") < F.col("_ptp"), F.col("_mf"))})
    w = series(keys, ts).rowsBetween(-(period - 1), 0)
    df = _add(df, {"_p": F.coalesce(F.sum("_pos").over(w), F.lit(0.0)),
                   "_n": F.coalesce(F.sum("_neg").over(w), F.lit(0.0))})
    p, n = F.col("_p"), F.col("_n")
    df = _add(df, {f"mfi_{period}": F.when(F.col("_rn") >= period,
                                          F.when(p + n == 0, F.lit(0.0)).otherwise(100 * p / (p + n)))})
    return _helpers(df)


def chaikin_oscillator(df: DataFrame, fast: int = 3, slow: int = 10, keys: Sequence[str] = KEYS,
                       ts: str = TS) -> DataFrame:
    """``chaikin_ad``: fast minus slow exponential average of ``ad``; given from row ``slow - 1``."""
    df = _layers(df, ad_layers(keys, ts) + [{"_rn": row_index(keys, ts)}])
    df = scan(df, [Ema("_ef", "ad", 2.0 / (fast + 1)), Ema("_es", "ad", 2.0 / (slow + 1))], keys, ts)
    return _helpers(_add(df, {"chaikin_ad": F.when(F.col("_rn") >= slow - 1, F.col("_ef") - F.col("_es"))}))
