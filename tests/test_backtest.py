import numpy as np
import pandas as pd

from barsmith.plans.backtest import walk_forward


def test_folds_match_plain_refits(spark):
    rng = np.random.default_rng(5)
    rows = []
    for symbol, n in (("A", 640), ("B", 560), ("C", 30)):
        close = 50 * np.exp(np.cumsum(rng.normal(0, 0.02, n)))
        rows += [(symbol, d.to_pydatetime(), float(c)) for d, c in zip(pd.bdate_range("2020-01-01", periods=n), close)]
    got = walk_forward(spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, close double")).toPandas()
    got = got.set_index(["symbol", "fold"]).sort_index()
    want = {}
    for symbol, s in pd.DataFrame(rows, columns=["symbol", "ts", "close"]).groupby("symbol"):
        s = s.reset_index(drop=True)
        x = pd.DataFrame({k: s.close / s.close.shift(k) - 1 for k in (1, 5, 20)})
        later, known = s.close.shift(-7), s.ts.shift(-7)
        y = later / s.close - 1
        ok = x.notna().all(axis=1) & y.notna()
        for fold in range(40):
            cut = s.ts[0] + pd.Timedelta(days=730 + 30 * fold)
            train, test = ok & (known < cut), ok & (s.ts >= cut) & (s.ts < cut + pd.Timedelta(days=30))
            if train.any() and test.any():
                mx, my = x[train].mean(), y[train].mean()
                c = x[train] - mx
                b = np.linalg.solve(c.T @ c + np.eye(3), c.T @ (y[train] - my))
                p = s.close[test] * (1 + my + (x[test] - mx) @ b)
                r = p.pct_change().dropna()
                e = later[test] - p
                want[symbol, fold] = (cut, train.sum(), test.sum(), (e ** 2).mean(), r.mean() / r.std(ddof=0) * 252 ** 0.5 if len(r) > 1 else None,
                                      (1 - p / p.cummax()).max())
    assert len(want) > 5 and set(got.index) == set(want)
    for key, (cut, n_train, n_test, mse, sharpe, drawdown) in want.items():
        r = got.loc[key]
        assert (r.cutoff, r.train_rows, r.test_rows) == (cut, n_train, n_test)
        np.testing.assert_allclose([r.mse, r.max_drawdown], [mse, drawdown], rtol=1e-8, atol=1e-12)
        if sharpe is not None:
            np.testing.assert_allclose(r.sharpe_ratio, sharpe, rtol=1e-6)
