"""Bar-series jobs against brute-force pandas references on the landed tables."""

import pytest

import pandas_reference as ref
from conftest import read_pd


@pytest.fixture(scope="module")
def bars(root):
    return read_pd(root, "price_bars")


@pytest.fixture(scope="module")
def daily(bars):
    return ref.series(bars)


def test_market_summary(spark, root, bars):
    from barsmith.plans.indicators import market_summary

    s = ref.series(bars, include_index=True)
    rows = []
    for sym, g in s.groupby("symbol"):
        g = g.sort_values("ts")
        r = ref.ret1(g["close"].reset_index(drop=True))
        rows.append({"symbol": sym, "bars": len(g), "mean_close": g["close"].mean(), "max_close": g["close"].max(),
                     "min_close": g["close"].min(), "latest_close": g["close"].iloc[-1],
                     "mean_return_pct": 100 * r.mean(), "volatility_pct": 100 * r.std()})
    import pandas as pd

    ref.compare(market_summary(spark, root).toPandas(), pd.DataFrame(rows), ["symbol"])
