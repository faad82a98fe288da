"""Brute-force pandas versions of the bar operators, written from their definitions.

They loop per symbol in plain pandas/NumPy and serve only as references for
the Spark jobs in the tests.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def series(bars: pd.DataFrame, interval: str = "1d", include_index: bool = False,
           keep_null_close: bool = False) -> pd.DataFrame:
    b = bars[bars["interval"] == interval]
    if not include_index:
        b = b[~b["symbol"].str.startswith("^")]
    b = b.sort_values(["symbol", "ts", "fetched_at", "close", "volume", "open", "high", "low"],
                      ascending=[True, True, True, False, False, False, False, False], na_position="last")
    b = b.drop_duplicates(["symbol", "ts"], keep="first")
    if not keep_null_close:
        b = b[b["close"].notna()]
    return b.sort_values(["symbol", "ts"]).reset_index(drop=True)


def per_symbol(s: pd.DataFrame, fn) -> pd.DataFrame:
    parts = []
    for _, g in s.groupby("symbol", sort=True):
        g = g.sort_values("ts").reset_index(drop=True)
        out = fn(g)
        out.insert(0, "ts", g["ts"].values)
        out.insert(0, "symbol", g["symbol"].values)
        parts.append(out)
    return pd.concat(parts, ignore_index=True)


def ret1(c: pd.Series) -> pd.Series:
    prev = c.shift(1)
    return pd.Series(np.where(prev.isna() | (prev == 0), np.nan, c / prev.where(prev != 0) - 1), index=c.index)


def ema_loop(x, a, start=0, seed=None):
    out = np.full(len(x), np.nan)
    if len(x) <= start:
        return out
    m = x[start] if seed is None else seed
    out[start] = m
    for t in range(start + 1, len(x)):
        m = a * x[t] + (1 - a) * m
        out[t] = m
    return out


def sma(g):
    return pd.DataFrame({f"sma_{n}": g["close"].rolling(n).mean() for n in (5, 10, 20, 50, 200)})


def ema(g):
    x = g["close"].to_numpy()
    return pd.DataFrame({f"ema_{n}": ema_loop(x, 2 / (n + 1)) for n in (12, 26)})


def rsi(g):
    d = g["close"].diff()
    gain = d.where(d > 0, 0.0).where(d.notna())
    loss = (-d).where(d < 0, 0.0).where(d.notna())
    G, L = gain.rolling(14).mean(), loss.rolling(14).mean()
    out = []
    for gv, lv in zip(G, L):
        if np.isnan(gv) or np.isnan(lv):
            out.append(np.nan)
        elif lv == 0:
            out.append(100.0 if gv > 0 else np.nan)
        else:
            out.append(100 - 100 / (1 + gv / lv))
    return pd.DataFrame({"rsi_14": out})


def macd(g):
    x = g["close"].to_numpy()
    line = ema_loop(x, 2 / 13) - ema_loop(x, 2 / 27)
    sig = ema_loop(line, 0.2)
    return pd.DataFrame({"macd_line": line, "macd_signal": sig, "macd_histogram": line - sig})


def true_range(g):
    pc = g["close"].shift(1)
    terms = pd.concat([(g["high"] - g["low"]).abs(), (g["high"] - pc).abs(), (g["low"] - pc).abs()], axis=1)
    return terms.max(axis=1, skipna=True)


def atr(g):
    return pd.DataFrame({"atr_14": true_range(g).rolling(14).mean()})


def stochastic(g):
    hh, ll = g["high"].rolling(14).max(), g["low"].rolling(14).min()
    k = (100 * (g["close"] - ll) / (hh - ll)).where(hh != ll)
    return pd.DataFrame({"stoch_k": k, "stoch_d": k.rolling(3).mean()})


def obv(g):
    c, v = g["close"].to_numpy(), g["volume"].astype("float64").to_numpy()
    out = np.zeros(len(c))
    out[0] = 0.0 if np.isnan(v[0]) else v[0]
    for t in range(1, len(c)):
        step = 0.0
        if not np.isnan(v[t]):
            step = v[t] if c[t] > c[t - 1] else (-v[t] if c[t] < c[t - 1] else 0.0)
        out[t] = out[t - 1] + step
    return pd.DataFrame({"obv": out})


def ema_seeded(g):
    x = g["close"].to_numpy()
    cols = {}
    for n in (5, 10, 20, 50, 200):
        e = ema_loop(x, 2 / (n + 1), n - 1, x[:n].mean()) if len(x) >= n else np.full(len(x), np.nan)
        cols[f"ema_{n}"] = e
    return pd.DataFrame(cols)


def wilder(x, n, start, seed_from):
    out = np.full(len(x), np.nan)
    if len(x) <= start:
        return out
    m = x[seed_from:start + 1].mean()
    out[start] = m
    for t in range(start + 1, len(x)):
        m = (m * (n - 1) + x[t]) / n
        out[t] = m
    return out


def rsi_wilder(g):
    d = g["close"].diff().to_numpy()
    gain, loss = np.where(d > 0, d, 0.0), np.where(d < 0, -d, 0.0)
    cols = {}
    for n in (7, 14, 21):
        G, L = wilder(gain, n, n, 1), wilder(loss, n, n, 1)
        with np.errstate(invalid="ignore", divide="ignore"):
            cols[f"rsi_{n}"] = np.where(np.isnan(G), np.nan, np.where(G + L == 0, 0.0, 100 * G / (G + L)))
    return pd.DataFrame(cols)


def atr_wilder(g):
    tr = true_range(g).to_numpy()
    return pd.DataFrame({f"atr_{n}": wilder(tr, n, n, 1) for n in (7, 14, 21)})


def macd_seeded(g):
    x = g["close"].to_numpy()
    n = len(x)
    if n <= 25:
        nan = np.full(n, np.nan)
        return pd.DataFrame({"macd": nan, "macd_signal": nan, "macd_hist": nan, "macd_crossover": np.full(n, -1)})
    e26 = ema_loop(x, 2 / 27, 25, x[0:26].mean())
    e12 = ema_loop(x, 2 / 13, 25, x[14:26].mean())
    line = e12 - e26
    sig = ema_loop(line, 0.2, 33, line[25:34].mean()) if n > 33 else np.full(n, np.nan)
    m = np.where(np.arange(n) >= 33, line, np.nan)
    cross = np.where(m > sig, 1, -1)
    return pd.DataFrame({"macd": m, "macd_signal": sig, "macd_hist": m - sig, "macd_crossover": cross})


def stochastic_slow(g):
    hh, ll = g["high"].rolling(14).max(), g["low"].rolling(14).min()
    rng = hh - ll
    fk = (100 * (g["close"] - ll) / rng.where(rng != 0)).where(rng != 0, 0.0).where(rng.notna())
    k = fk.rolling(3).mean()
    d = k.rolling(3).mean()
    idx = np.arange(len(g))
    k = k.where(idx >= 17)
    d = d.where(idx >= 17)
    return pd.DataFrame({"stoch_k_14": k, "stoch_d_14": d, "stoch_crossover_14": np.where(k > d, 1, -1)})


def money_flow_index(g):
    tp = (g["high"] + g["low"] + g["close"]) / 3
    mf = tp * g["volume"].astype("float64")
    ptp = tp.shift(1)
    pos = mf.where(tp > ptp)
    neg = mf.where(tp < ptp)
    P = pos.rolling(14, min_periods=1).sum().fillna(0.0)
    N = neg.rolling(14, min_periods=1).sum().fillna(0.0)
    idx = np.arange(len(g))
    with np.errstate(invalid="ignore", divide="ignore"):
        v = np.where(P + N == 0, 0.0, 100 * P / (P + N))
    return pd.DataFrame({"mfi_14": np.where(idx >= 14, v, np.nan)})


def ad(g):
    h, lo, c, v = g["high"], g["low"], g["close"], g["volume"].astype("float64")
    flow = (((c - lo) - (h - c)) / (h - lo) * v).where(h != lo, 0.0).fillna(0.0)
    return flow.cumsum()


def chaikin(g):
    a = ad(g).to_numpy()
    out = ema_loop(a, 0.5) - ema_loop(a, 2 / 11)
    out[:9] = np.nan
    return pd.DataFrame({"chaikin_ad": out})


def period_returns(g):
    c = g["close"]
    cols = {}
    for p in (1, 5, 20, 60, 252):
        base = c.shift(p)
        r = (c / base.where(base != 0)) - 1
        cols[f"return_{p}d"] = r
        ratio = c / base.where(base != 0)
        cols[f"log_return_{p}d"] = np.log(ratio.where(ratio > 0))
    r1 = cols["return_1d"].to_numpy()
    cum = np.full(len(c), np.nan)
    prod = 1.0
    for t in range(1, len(c)):
        if np.isnan(r1[t]):
            break
        prod *= 1 + r1[t]
        cum[t] = prod - 1
    cols["cum_return"] = cum
    return pd.DataFrame(cols)


def volatility(g):
    r = ret1(g["close"])
    cols = {f"volatility_{n}d": r.rolling(n).std() * math.sqrt(252) for n in (20, 60, 252)}
    cols.update({f"volatility_{n}": r.rolling(n).std() for n in (5, 10, 20)})
    return pd.DataFrame(cols)


def rolling_features(g):
    c = g["close"]
    cols = {}
    for n in (5, 20, 60):
        r = c.rolling(n)
        cols[f"close_rolling_{n}_mean"] = r.mean()
        cols[f"close_rolling_{n}_std"] = r.std()
        cols[f"close_rolling_{n}_min"] = r.min()
        cols[f"close_rolling_{n}_max"] = r.max()
        cols[f"close_rolling_{n}_median"] = r.median()
        cols[f"close_rolling_{n}_var"] = r.var()
        skew, kurt = exact_moments(c.to_numpy(dtype="float64"), n)
        cols[f"close_rolling_{n}_skew"] = skew
        cols[f"close_rolling_{n}_kurt"] = kurt
    return pd.DataFrame(cols)


def exact_moments(x: np.ndarray, n: int):
    """Bias-corrected skew and excess kurtosis per full window, by a two-pass formula.

    pandas' rolling moments use an online update that drifts by ~1e-7; this
    recomputes each window from scratch.
    """
    skew = np.full(len(x), np.nan)
    kurt = np.full(len(x), np.nan)
    for t in range(n - 1, len(x)):
        w = x[t - n + 1:t + 1]
        if np.isnan(w).any():
            continue
        d = w - w.mean()
        m2, m3, m4 = (d ** 2).mean(), (d ** 3).mean(), (d ** 4).mean()
        if m2 == 0:
            continue
        g1, g2 = m3 / m2 ** 1.5, m4 / m2 ** 2 - 3
        if n > 2:
            skew[t] = g1 * math.sqrt(n * (n - 1)) / (n - 2)
        if n > 3:
            kurt[t] = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
    return skew, kurt


def ewm_features(g):
    c = g["close"]
    cols = {}
    for s in (10, 30):
        e = c.ewm(span=s, adjust=False)
        cols[f"close_ewm_{s}_mean"] = e.mean()
        cols[f"close_ewm_{s}_std"] = e.std()
        cols[f"close_ewm_{s}_var"] = e.var()
    return pd.DataFrame(cols)


def seasonal(g):
    c = g["close"].to_numpy()
    n = len(c)
    if n < 10:
        nan = np.full(n, np.nan)
        return pd.DataFrame({"close_trend": nan, "close_seasonal": nan, "close_residual": nan})
    trend = pd.Series(c).rolling(5, center=True).mean().to_numpy()
    detr = c - trend
    phase = np.arange(n) % 5
    means = np.array([np.nanmean(detr[phase == p]) for p in range(5)])
    means = means - means.mean()
    seas = means[phase]
    return pd.DataFrame({"close_trend": trend, "close_seasonal": seas, "close_residual": c - trend - seas})


def compare(spark_df: pd.DataFrame, ref: pd.DataFrame, keys, rtol=1e-9, atol=1e-9) -> None:
    """Assert equal key sets and equal values (nulls in the same places)."""
    a = spark_df.sort_values(list(keys)).reset_index(drop=True)
    b = ref.sort_values(list(keys)).reset_index(drop=True)
    assert len(a) == len(b), (len(a), len(b))
    for k in keys:
        assert (a[k].astype(str).values == b[k].astype(str).values).all(), k
    for col in b.columns:
        if col in keys:
            continue
        x = pd.to_numeric(a[col], errors="coerce").to_numpy(dtype="float64")
        y = pd.to_numeric(b[col], errors="coerce").to_numpy(dtype="float64")
        nx, ny = np.isnan(x), np.isnan(y)
        bad = np.where(nx != ny)[0]
        assert len(bad) == 0, f"{col}: null mismatch at rows {bad[:5]} spark={x[bad[:5]]} ref={y[bad[:5]]}"
        ok = np.isclose(x[~nx], y[~ny], rtol=rtol, atol=atol)
        assert ok.all(), f"{col}: {np.sum(~ok)} values differ, e.g. {x[~nx][~ok][:3]} vs {y[~ny][~ok][:3]}"
