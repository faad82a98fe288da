"""Forecast jobs against plain NumPy fits, and features that must not change when later rows do."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from barsmith.operators.forecasts import forecast_steps
from barsmith.plans import forecasts


def ridge(x, y):
    a, b = x - x.mean(0), y - y.mean(0)
    w = np.linalg.solve(a.T @ a + np.eye(x.shape[1]), a.T @ b)
    return lambda new: y.mean(0) + (new - x.mean(0)) @ w


def test_each_step_equals_its_own_fit(spark):
    rng = np.random.default_rng(4)
    closes = {"A": 50 + rng.normal(size=120).cumsum(), "B": 9 + rng.random(70), "C": np.full(90, 3.0), "D": rng.random(13)}
    rows = [(s, i, float(c)) for s, values in closes.items() for i, c in enumerate(values)]
    bars = spark.createDataFrame(rows, "symbol string, i int, close double").select("symbol", F.expr("timestampadd(DAY, i, timestamp_ntz'2024-01-01')").alias("ts"), "close")
    got = {(r.symbol, r.step): r for r in forecast_steps(bars, length=10, steps=3).collect()}
    assert {s for s, _ in got} == {"A", "B", "C"} and len(got) == 9
    for s in "ABC":
        c, cut = closes[s], int(len(closes[s]) * 0.8)
        low, span = c[:cut].min(), np.ptp(c[:cut])
        z = (c - low) / span if span else c * 0
        past = {t: z[t - 9:t + 1] for t in range(9, len(c))}
        for h in (1, 2, 3):
            train, test = range(9, cut - 3), range(cut - 1, len(c) - 3)
            say = ridge(np.array([past[t] for t in train]), np.array([z[t + h] for t in train]))
            error = np.mean([abs(low + span * say(past[t]) - c[t + h]) for t in test])
            want = (len(train), len(test), error, np.mean([abs(c[t] - c[t + h]) for t in test]), low + span * say(past[len(c) - 1]))
            assert tuple(got[s, h])[2:] == pytest.approx(want, rel=1e-8), (s, h)


def test_factor_sets_equal_single_fits(spark):
    rng = np.random.default_rng(8)
    data = pd.DataFrame(rng.normal(size=(300, 3)) * [1, 50, 0], columns=["a", "b", "same"])
    data["y"] = data.a * 0.3 + data.b * 0.01 + rng.normal(size=300)
    data["role"] = np.where(np.arange(300) < 200, "train", "test")
    sets = {"one": ["a"], "all": ["b", "a", "same"]}
    got = {r.factor_set: r for r in forecasts.compare_factors(spark.createDataFrame(data), sets).collect()}
    train, test = data[:200], data[200:]
    for name, used in sets.items():
        scale = lambda d: ((d[used] - train[used].mean()) / train[used].std().replace(0, 1)).to_numpy()
        said = ridge(scale(train), train.y.to_numpy())(scale(test))
        r = got[name]
        assert (r.features, r.train_rows, r.test_rows) == (len(used), 200, 100)
        assert (r.mse, r.mae) == pytest.approx((np.mean((said - test.y) ** 2), np.mean(abs(said - test.y))))
        assert r.direction_accuracy == pytest.approx(np.mean((said > 0) == (test.y > 0)))
