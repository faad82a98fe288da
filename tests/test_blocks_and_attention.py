import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsmith.operators.attention import Attention, fit_attention, packed_series
from barsmith.operators.blocks import in_blocks
from barsmith.operators.recurrence import Frame, Slope, scan_frames
from barsmith.operators.sequences import additive_attention, bilinear_attention


@pytest.fixture(scope="module")
def walks():
    """Made-up series: one long enough for several blocks, one shorter than a frame, one with a gap and a constant stretch."""
    rng = np.random.default_rng(4)
    frames = []
    for symbol, n in (("LONG", 9000), ("TINY", 3), ("GAPS", 400)):
        x = rng.normal(size=n).cumsum()
        y = 2 * x + rng.normal(size=n)
        if symbol == "GAPS":
            y[100], x[200:300] = np.nan, 1.0
        frames.append(pd.DataFrame({"symbol": symbol, "ts": pd.date_range("2000-01-01", periods=n), "x": x, "y": y}))
    return pd.concat(frames, ignore_index=True)


def spark_rows(spark, frame):
    df = spark.createDataFrame(frame, "symbol string, ts timestamp_ntz, x double, y double")
    return df.withColumn("y", F.nanvl("y", F.lit(None).cast("double")))


def test_blocks_hold_each_row_once_and_the_rows_before(spark, walks):
    got = in_blocks(spark_rows(spark, walks), 19, size=100).toPandas()
    own = got[got._own]
    assert len(own) == len(walks) and not own.duplicated(["symbol", "ts"]).any()
    for (_, block), rows in got.groupby(["symbol", "_block"]):
        assert (~rows._own).sum() == (19 if block else 0)
        assert len(rows) <= 119 and rows.ts.max() - rows.ts.min() == pd.Timedelta(days=len(rows) - 1)


def test_frames_over_blocks_equal_pandas(spark, walks):
    got = scan_frames(spark_rows(spark, walks), [Frame("mean", "y", 20, "mean"), Slope("beta", "y", "x", 60)]).toPandas()
    got = got.sort_values(["symbol", "ts"]).reset_index(drop=True)
    for symbol, rows in walks.groupby("symbol"):
        own = got[got.symbol == symbol]
        assert np.allclose(own["mean"], rows.y.rolling(20).mean(), equal_nan=True)
        known = rows.x.where(rows.y.notna())
        flat = rows.x.rolling(60).max() == rows.x.rolling(60).min()
        want = (rows.y.rolling(60).cov(known) / known.rolling(60).var()).where(~flat)
        assert np.allclose(own["beta"], want, rtol=1e-6, equal_nan=True)


@pytest.mark.parametrize("kind", ["additive", "bilinear"])
def test_attention_derivatives_equal_differences(kind):
    rng = np.random.default_rng(2)
    layer = Attention(kind, 7, 3)
    x, weights = rng.normal(size=(5, 7, 3)), rng.normal(size=layer.scored + 4)
    slopes = layer.forecast(weights, x)[1]
    for i in range(len(weights)):
        step = np.eye(len(weights))[i] * 1e-6
        assert np.allclose(slopes[:, i], (layer.forecast(weights + step, x)[0] - layer.forecast(weights - step, x)[0]) / 2e-6, atol=1e-6)


@pytest.mark.parametrize("kind", ["additive", "bilinear"])
def test_learnt_attention_beats_the_plain_mean_on_held_out_windows(spark, kind):
    rng = np.random.default_rng(5)
    n, length, horizon = 3000, 8, 2
    # Made up: rows with a high first value tell the target; a window's plain mean blurs them.
    x = np.c_[rng.random((n, 1)) < 0.2, rng.normal(size=(n, 1)), np.ones(n)].astype(float)
    windows = np.lib.stride_tricks.sliding_window_view(x, length, axis=0).transpose(0, 2, 1)
    told = (windows[..., 0] * windows[..., 1]).sum(1) / np.maximum(1, windows[..., 0].sum(1))
    y = np.r_[np.zeros(length + horizon - 1), told[:n - length - horizon + 1]]
    rows = [("A", i, *map(float, r), float(v)) for i, (r, v) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "symbol string, ts long, a double, b double, c double, y double")
    layer = Attention(kind, length, 3)
    fit = fit_attention(packed_series(df.where("ts < 2000"), ["a", "b", "c"], "y", length, horizon), layer, horizon, steps=30, ridge=1e-6)
    weights = np.r_[np.ravel(fit["w"]), fit.get("bias", []), fit["head"], fit["intercept"]]
    held, want = windows[2000:-horizon], y[2000 + length + horizon - 1:]
    means = np.c_[windows.mean(1), np.ones(len(windows))]
    plain = means[2000:-horizon] @ np.linalg.lstsq(means[:1990], y[length + horizon - 1:][:1990], rcond=None)[0]
    error = ((layer.forecast(weights, held)[0] - want) ** 2).mean()
    assert error < 0.8 * ((plain - want) ** 2).mean()


def test_attention_without_windows_is_even(spark):
    none = spark.createDataFrame([("A", 1, 1.0, 2.0)], "symbol string, ts long, a double, y double")
    fit = fit_attention(packed_series(none, ["a"], "y", 5, 1), Attention("additive", 5, 1), 1)
    assert fit["w"] == [0.0] and fit["bias"] == [0.0] * 5 and fit["intercept"] == 0.0


def test_windows_of_any_length_are_pooled_together(spark):
    x = {1: [[1.0, 2.0], [3.0, 0.5], [0.0, 1.0]], 2: [[4.0, 5.0]], 3: [], 4: [[1.0, None], [2.0, 2.0]], 5: None}
    df = spark.createDataFrame(list(x.items()), "id int, x array<array<double>>").coalesce(1)
    w, bias, W = np.array([0.3, -0.2]), np.array([0.1, 0.0, -0.1]), np.array([[0.5, 0.1], [-0.3, 0.2]])
    got = {r.id: r for r in bilinear_attention(additive_attention(df, "x", w, bias), "x", W).collect()}
    for i in (1, 2):
        h = np.array(x[i])
        for kind, score in (("additive", np.tanh(h @ w + bias[:len(h)])), ("bilinear", h[-1] @ W @ h.T)):
            share = np.exp(score) / np.exp(score).sum()
            assert np.allclose(got[i][f"{kind}_weights"], share) and np.allclose(got[i][f"{kind}_pooled"], share @ h)
    assert got[3].additive_weights == [] and got[3].bilinear_pooled == [0.0, 0.0]
    assert got[4].additive_weights == [None, None] and got[4].bilinear_pooled == [None, None]
    assert got[5].additive_weights is None and got[5].bilinear_pooled == [None, None]
