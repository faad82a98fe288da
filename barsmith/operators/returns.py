"""Returns and risk over bar series: period returns, volatility, beta, Sharpe, drawdown, moments."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.windows import KEYS, TS, lag, log_ratio, ratio_change, roll, row_index, running, trailing
from barsmith.functions.sizing import broadcast_if_small
from barsmith.operators.indicators import _add
from barsmith.operators.recurrence import Slope, scan_frames

TRADING_DAYS = 252


def _drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def daily_return(column: str = "close", keys: Sequence[str] = KEYS, ts: str = TS):
    """One-row fractional change; null on the first row or a zero base."""
    return ratio_change(F.col(column), lag(column, 1, keys, ts))


def with_daily_return(df: DataFrame, name: str = "return_1d", keys: Sequence[str] = KEYS,
                      ts: str = TS) -> DataFrame:
    return _add(df, {name: daily_return("close", keys, ts)})


def period_returns(df: DataFrame, periods: Sequence[int] = (1, 5, 20, 60, 252), keys: Sequence[str] = KEYS,
                   ts: str = TS) -> DataFrame:
    """``return_{p}d``, ``log_return_{p}d`` and ``cum_return``.

    ``cum_return`` is the running product of ``1 + return_1d`` minus 1; null
    on the first row and from the first null one-row return onward.
    """
    cols = {}
    for p in periods:
        base = lag("close", p, keys, ts)
        cols[f"return_{p}d"] = ratio_change(F.col("close"), base)
        cols[f"log_return_{p}d"] = log_ratio(F.col("close"), base)
    if 1 not in periods:
        cols["return_1d"] = daily_return("close", keys, ts)
    df = _add(df, {**cols, "_rn": row_index(keys, ts)})
    r = F.col("return_1d")
    w = running(keys, ts)
    df = _add(df, {"_gap": F.sum(F.when((F.col("_rn") >= 1) & r.isNull(), 1).otherwise(0)).over(w),
                   "_prod": F.product(F.when(F.col("_rn") >= 1, 1 + r)).over(w)})
    df = _add(df, {"cum_return": F.when((F.col("_rn") >= 1) & (F.col("_gap") == 0), F.col("_prod") - 1)})
    return _drop_helpers(df)


def volatility(df: DataFrame, annualized: Sequence[int] = (20, 60, 252), plain: Sequence[int] = (5, 10, 20),
               keys: Sequence[str] = KEYS, ts: str = TS) -> DataFrame:
    """``volatility_{n}d`` (sample std of daily returns times sqrt(252)) and plain ``volatility_{n}``."""
    df = _add(df, {"_r": daily_return("close", keys, ts)})
    cols = {f"volatility_{n}d": roll(F.stddev_samp, "_r", n, keys, ts) * math.sqrt(TRADING_DAYS) for n in annualized}
    cols.update({f"volatility_{n}": roll(F.stddev_samp, "_r", n, keys, ts) for n in plain})
    return _drop_helpers(_add(df, cols))


def rolling_sharpe(df: DataFrame, periods: Sequence[int] = (20, 60), risk_free: float = 0.02,
                   keys: Sequence[str] = KEYS, ts: str = TS) -> DataFrame:
    """``sharpe_{n} = mean(r - rf/252) / sample std(r) * sqrt(252)`` over ``n`` rows."""
    df = _add(df, {"_r": daily_return("close", keys, ts)})
    df = _add(df, {"_ex": F.col("_r") - risk_free / TRADING_DAYS})
    cols = {}
    for n in periods:
        sd = roll(F.stddev_samp, "_r", n, keys, ts)
        cols[f"_m{n}"] = roll(F.avg, "_ex", n, keys, ts)
        cols[f"_s{n}"] = sd
    df = _add(df, cols)
    return _drop_helpers(_add(df, {f"sharpe_{n}": F.when(F.col(f"_s{n}") != 0,
                                                          F.col(f"_m{n}") / F.col(f"_s{n}") * math.sqrt(TRADING_DAYS))
                                   for n in periods}))


def rolling_drawdown(df: DataFrame, periods: Sequence[int] = (20, 60), keys: Sequence[str] = KEYS,
                     ts: str = TS) -> DataFrame:
    """``drawdown_{n} = close / rolling max - 1``."""
    df = _add(df, {f"_mx{n}": roll(F.max, "close", n, keys, ts) for n in periods})
    return _drop_helpers(_add(df, {f"drawdown_{n}": ratio_change(F.col("close"), F.col(f"_mx{n}"))
                                   for n in periods}))


def return_moments(df: DataFrame, periods: Sequence[int] = (20, 60), keys: Sequence[str] = KEYS,
                   ts: str = TS) -> DataFrame:
    """Rolling population skewness and excess kurtosis of daily returns (no bias correction)."""
    df = _add(df, {"_r": daily_return("close", keys, ts)})
    cols = {}
    for n in periods:
        w = trailing(n, keys, ts)
        full = (F.count("_r").over(w) == n) & (F.var_pop("_r").over(w) > 0)
        cols[f"returns_skew_{n}"] = F.when(full, F.skewness("_r").over(w))
        cols[f"returns_kurt_{n}"] = F.when(full, F.kurtosis("_r").over(w))
    df = _add(df, cols)
    return _drop_helpers(df)


def updown_volatility(df: DataFrame, period: int = 20, keys: Sequence[str] = KEYS, ts: str = TS) -> DataFrame:
    """Sample std of positive-only and negative-only returns and their ratio."""
    df = _add(df, {"_r": daily_return("close", keys, ts)})
    r = F.col("_r")
    df = _add(df, {"_up": F.when(r > 0, r).when(r.isNotNull(), F.lit(0.0)),
                   "_dn": F.when(r < 0, r).when(r.isNotNull(), F.lit(0.0))})
    n = period
    df = _add(df, {f"upside_vol_{n}": roll(F.stddev_samp, "_up", n, keys, ts),
                   f"downside_vol_{n}": roll(F.stddev_samp, "_dn", n, keys, ts)})
    up, dn = F.col(f"upside_vol_{n}"), F.col(f"downside_vol_{n}")
    return _drop_helpers(_add(df, {f"volatility_ratio_{n}": F.try_divide(up, F.when(dn != 0, dn))}))


def rolling_beta(stocks: DataFrame, market: DataFrame, window: int = TRADING_DAYS, risk_free: float = 0.02,
                 keys: Sequence[str] = KEYS, ts: str = TS) -> DataFrame:
    """Rolling beta and daily Jensen alpha of each series against one market series.

    Returns are taken in each series' own order, then paired on common times.
    The market side holds one row per time of a single series, so it is
    broadcast when its measured size allows; otherwise the planner joins.
    """
    r = stocks.select(*keys, ts, daily_return("close", keys, ts).alias("_r"))
    m = market.select(ts, daily_return("close", keys, ts).alias("_m"))
    pairs = r.join(broadcast_if_small(m), ts, "inner")
    df = scan_frames(pairs, [Slope("beta", "_r", "_m", window)], keys, ts)
    f = (1 + risk_free) ** (1.0 / TRADING_DAYS) - 1
    df = _add(df, {"alpha": F.col("_r") - (F.lit(f) + F.col("beta") * (F.col("_m") - f))})
    return df.select(*keys, ts, "beta", "alpha")
