"""Technical indicators, plain family.

Simple-mean and unseeded-exponential definitions: ``sma``, ``ema``, ``rsi``
(simple means of gains and losses), ``macd``, ``bollinger`` (sample std),
``atr`` (simple mean), ``adx``, ``stochastic`` (fast), ``obv`` and
``ichimoku``.  ``indicator_set`` applies the configured list in one plan.

Each operator takes a bar series with ``keys``, ``ts`` and OHLCV columns and
returns it with indicator columns appended.  Window columns are added a layer
at a time with ``select``; exponential averages run in one ``scan`` at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.windows import KEYS, TS, lag, lead, roll, running, safe_div, series
from barsmith.operators.recurrence import Diff, Ema, scan


def _add(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Append columns in one projection (a layer of the plan)."""
    return df.select("*", *[c.alias(n) for n, c in cols.items()])


def sma_columns(column: str = "close", periods: Sequence[int] = (5, 10, 20, 50, 200),
                keys: Sequence[str] = KEYS, ts: str = TS, prefix: str = "sma") -> dict[str, Column]:
    return {f"{prefix}_{n}": roll(F.avg, column, n, keys, ts) for n in periods}


def sma(df: DataFrame, periods: Sequence[int] = (5, 10, 20, 50, 200), column: str = "close",
        keys: Sequence[str] = KEYS, ts: str = TS) -> DataFrame:
    """``sma_{n}``: mean of the trailing ``n`` values; null before a full frame."""
    return _add(df, sma_columns(column, periods, keys, ts))


def ema_specs(column: str = "close", periods: Sequence[int] = (12, 26), prefix: str = "ema") -> list[Ema]:
    return [Ema(f"{prefix}_{n}", column, 2.0 / (n + 1)) for n in periods]


def ema(df: DataFrame, periods: Sequence[int] = (12, 26), column: str = "close",
        keys: Sequence[str] = KEYS, ts: str = TS) -> DataFrame:
    """``ema_{n}``, ``a = 2/(n+1)``, seeded with the first value, no warm-up."""
    return scan(df, ema_specs(column, periods), keys, ts)


def rsi_layers(period: int = 14, column: str = "close", keys: Sequence[str] = KEYS,
               ts: str = TS) -> list[dict[str, Column]]:
    """Layers of the simple-mean RSI: change, gain/loss, their means, the index."""
    d = F.col("_rsi_d")
    g, los = F.col("_rsi_g"), F.col("_rsi_l")
    return [
        {"_rsi_d": F.col(column) - lag(column, 1, keys, ts)},
        {"_gain": F.when(d > 0, d).when(d.isNotNull(), F.lit(0.0)),
         "_loss": F.when(d < 0, -d).when(d.isNotNull(), F.lit(0.0))},
        {"_rsi_g": roll(F.avg, "_gain", period, keys, ts), "_rsi_l": roll(F.avg, "_loss", period, keys, ts)},
        {f"rsi_{period}": F.when((los == 0) & (g > 0), F.lit(100.0))
         .when(los != 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / los))},
    ]


RSI_HELPERS = ("_rsi_d", "_gain", "_loss", "_rsi_g", "_rsi_l")


def _layers(df: DataFrame, layers: list[dict[str, Column]]) -> DataFrame:
    for layer in layers:
        df = _add(df, layer)
    return df


def rsi(df: DataFrame, period: int = 14, column: str = "close", keys: Sequence[str] = KEYS,
        ts: str = TS) -> DataFrame:
    """``rsi_{n} = 100 - 100/(1 + G/L)`` with simple means G, L; first value on row n."""
    return _layers(df, rsi_layers(period, column, keys, ts)).drop(*RSI_HELPERS)


def macd_specs(fast: int = 12, slow: int = 26, signal: int = 9, column: str = "close") -> list:
    return [
        Ema("_macd_fast", column, 2.0 / (fast + 1)),
        Ema("_macd_slow", column, 2.0 / (slow + 1)),
        Diff("macd_line", "_macd_fast", "_macd_slow"),
        Ema("macd_signal", "macd_line", 2.0 / (signal + 1)),
        Diff("macd_histogram", "macd_line", "macd_signal"),
    ]


def macd(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9, column: str = "close",
         keys: Sequence[str] = KEYS, ts: str = TS) -> DataFrame:
    """MACD line, signal and histogram from unseeded exponential averages."""
    return scan(df, macd_specs(fast, slow, signal, column), keys, ts).drop("_macd_fast", "_macd_slow")


def bollinger_layers(period: int = 20, k: float = 2.0, column: str = "close",
                     keys: Sequence[str] = KEYS, ts: str = TS) -> list[dict[str, Column]]:
    m, sd = F.col("bb_middle"), F.col("_bb_sd")
    up, lo = F.col("bb_upper"), F.col("bb_lower")
    return [
        {"bb_middle": roll(F.avg, column, period, keys, ts), "_bb_sd": roll(F.stddev_samp, column, period, keys, ts)},
        {"bb_upper": m + F.lit(k) * sd, "bb_lower": m - F.lit(k) * sd},
        {"bb_bandwidth": safe_div(up - lo, m), "bb_percent_b": safe_div(F.col(column) - lo, up - lo)},
    ]


def bollinger(df: DataFrame, period: int = 20, k: float = 2.0, column: str = "close",
              keys: Sequence[str] = KEYS, ts: str = TS) -> DataFrame:
    """Bands at ``k`` sample standard deviations around the ``period``-row mean."""
    return _layers(df, bollinger_layers(period, k, column, keys, ts)).drop("_bb_sd")


def true_range(keys: Sequence[str] = KEYS, ts: str = TS, prev_close: str | None = None) -> Column:
    """Largest of ``|h-l|``, ``|h-prev c|``, ``|l-prev c|``; null terms are skipped."""
    pc = F.col(prev_close) if prev_close else lag("close", 1, keys, ts)
    return F.greatest(F.abs(F.col("high") - F.col("low")), F.abs(F.col("high") - pc), F.abs(F.col("low") - pc))


def atr(df: DataFrame, period: int = 14, keys: Sequence[str] = KEYS, ts: str = TS) -> DataFrame:
    """``atr_{n}``: simple mean of the true range over ``n`` rows."""
    df = _layers(df, [{"_pc": lag("close", 1, keys, ts)}, {"_tr": true_range(prev_close="_pc")}])
    return _add(df, {f"atr_{period}": roll(F.avg, "_tr", period, keys, ts)}).drop("_tr", "_pc")


def adx(df: DataFrame, period: int = 14, causal: bool = False, keys: Sequence[str] = KEYS,
        ts: str = TS) -> DataFrame:
    """Directional movement: ``plus_di_{n}``, ``minus_di_{n}``, ``adx_{n}``, ``atr_{n}``.

    The down move is ``|low - next low|`` as the original definition has it,
    so this reads one bar ahead; ``causal=True`` uses ``prev low - low``.
    """
    n = period
    up = F.col("high") - lag("high", 1, keys, ts)
    down = (lag("low", 1, keys, ts) - F.col("low")) if causal else F.abs(F.col("low") - lead("low", 1, keys, ts))
    df = _layers(df, [{"_pc": lag("close", 1, keys, ts), "_up": up, "_down": down},
                      {"_tr": true_range(prev_close="_pc")}])
    missing = F.col("_up").isNull() | F.col("_down").isNull()
    plus = F.when(missing, 0.0).when((F.col("_up") > F.col("_down")) & (F.col("_up") > 0), F.col("_up")).otherwise(0.0)
    minus = (F.when(missing, 0.0).when((F.col("_down") > F.col("_up")) & (F.col("_down") > 0), F.col("_down"))
             .otherwise(0.0))
    df = _add(df, {"_plus": plus, "_minus": minus, f"atr_{n}": roll(F.avg, "_tr", n, keys, ts)})
    a = F.col(f"atr_{n}")
    df = _add(df, {f"plus_di_{n}": safe_div(100 * roll(F.avg, "_plus", n, keys, ts), a),
                   f"minus_di_{n}": safe_div(100 * roll(F.avg, "_minus", n, keys, ts), a)})
    p, m = F.col(f"plus_di_{n}"), F.col(f"minus_di_{n}")
    df = _add(df, {"_dx": safe_div(100 * F.abs(p - m), p + m)})
    df = _add(df, {f"adx_{n}": roll(F.avg, "_dx", n, keys, ts)})
    return df.drop("_pc", "_tr", "_up", "_down", "_plus", "_minus", "_dx")


def stochastic(df: DataFrame, k_period: int = 14, d_period: int = 3, keys: Sequence[str] = KEYS,
               ts: str = TS) -> DataFrame:
    """Fast stochastic: ``stoch_k`` over ``k_period`` rows, ``stoch_d`` its mean."""
    df = _add(df, {"_hh": roll(F.max, "high", k_period, keys, ts), "_ll": roll(F.min, "low", k_period, keys, ts)})
    hh, ll = F.col("_hh"), F.col("_ll")
    df = _add(df, {"stoch_k": safe_div(100 * (F.col("close") - ll), hh - ll)})
    return _add(df, {"stoch_d": roll(F.avg, "stoch_k", d_period, keys, ts)}).drop("_hh", "_ll")


def obv_layers(keys: Sequence[str] = KEYS, ts: str = TS) -> list[dict[str, Column]]:
    """On-balance volume: first volume, then signed volume by the close's move."""
    pc = F.col("_obv_pc")
    v = F.col("volume").cast("double")
    step = (F.when(pc.isNull(), v).when(F.col("close") > pc, v).when(F.col("close") < pc, -v)
            .otherwise(F.lit(0.0)))
    return [{"_obv_pc": lag("close", 1, keys, ts)},
            {"_obv_step": F.coalesce(step, F.lit(0.0))},
            {"obv": F.sum("_obv_step").over(running(keys, ts))}]


def obv(df: DataFrame, keys: Sequence[str] = KEYS, ts: str = TS) -> DataFrame:
    """``obv``: running sum of volume signed by the close's direction."""
    return _layers(df, obv_layers(keys, ts)).drop("_obv_pc", "_obv_step")


def ichimoku(df: DataFrame, tenkan: int = 9, kijun: int = 26, senkou_b: int = 52, keys: Sequence[str] = KEYS,
             ts: str = TS) -> DataFrame:
    """Ichimoku lines.  The chikou span is the close ``kijun`` rows ahead (reads the future)."""
    def mid(n: int) -> Column:
        return (roll(F.max, "high", n, keys, ts) + roll(F.min, "low", n, keys, ts)) / 2

    df = _add(df, {"ichimoku_tenkan_sen": mid(tenkan), "ichimoku_kijun_sen": mid(kijun), "_span_b": mid(senkou_b)})
    w = series(keys, ts)
    return _add(df, {
        "ichimoku_senkou_span_a": F.lag((F.col("ichimoku_tenkan_sen") + F.col("ichimoku_kijun_sen")) / 2,
                                        kijun).over(w),
        "ichimoku_senkou_span_b": F.lag("_span_b", kijun).over(w),
        "ichimoku_chikou_span": F.lead("close", kijun).over(w),
    }).drop("_span_b")


INDICATOR_SET_COLUMNS = (
    "sma_5", "sma_10", "sma_20", "sma_50", "sma_200", "ema_12", "ema_26", "rsi_14",
    "macd_line", "macd_signal", "macd_histogram",
    "bb_middle", "bb_upper", "bb_lower", "bb_bandwidth", "bb_percent_b",
)


def indicator_set(df: DataFrame, sma_periods: Sequence[int] = (5, 10, 20, 50, 200),
                  ema_periods: Sequence[int] = (12, 26), rsi_period: int = 14,
                  macd_periods: tuple[int, int, int] = (12, 26, 9), bands: tuple[int, float] = (20, 2.0),
                  keys: Sequence[str] = KEYS, ts: str = TS) -> DataFrame:
    """The configured indicator job: all windows in layered projections, then one scan."""
    rsi_l = rsi_layers(rsi_period, "close", keys, ts)
    bb_l = bollinger_layers(bands[0], bands[1], "close", keys, ts)
    layers = [{**sma_columns("close", sma_periods, keys, ts), **rsi_l[0], **bb_l[0]},
              {**rsi_l[1], **bb_l[1]}, {**rsi_l[2], **bb_l[2]}, rsi_l[3]]
    df = _layers(df, layers).drop(*RSI_HELPERS, "_bb_sd")
    specs = ema_specs("close", ema_periods) + macd_specs(*macd_periods)
    return scan(df, specs, keys, ts, drop=()).drop("_macd_fast", "_macd_slow")
