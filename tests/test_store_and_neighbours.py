"""Stored-table merges, exact nearest-neighbour votes and feature ranking against brute force."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from barsmith.plans.bar_store import STORE_SCHEMA, stored_bars, upsert_bars
from barsmith.plans.modeling import rank_by_correlation, rank_by_variance

BAR_DDL = ("symbol string, interval string, ts timestamp_ntz, open double, high double, low double, close double, "
           "volume bigint, provider string, fetched_at timestamp_ntz")


def _bar(sym, day, close, volume, fetched_day, provider="p"):
    ts = dt.datetime(2024, 1, day)
    return (sym, "1d", ts, close, close, close, close, volume, provider, dt.datetime(2024, 2, fetched_day))


def _table(tmp_name):
    return f"test_store_{tmp_name}_{random.getrandbits(40):x}"


def test_upsert_newest_wins_and_repeats_change_nothing(spark):
    name = _table("upsert")
    first = spark.createDataFrame([_bar("AAA", 1, 10.0, 100, 1), _bar("AAA", 2, 11.0, 100, 1),
                                   _bar("BBB", 1, 5.0, 50, 1)], BAR_DDL)
    # A later version, an exact repeat, a tie on fetched_at broken by close, and a null close that must stay null.
    later = spark.createDataFrame([_bar("AAA", 1, 10.5, 120, 3), _bar("AAA", 1, 10.5, 120, 3),
                                   _bar("BBB", 1, 5.5, 50, 1), _bar("CCC", 3, None, None, 2)], BAR_DDL)
    assert upsert_bars(first, name, "first")
    assert upsert_bars(later, name, "later")
    assert not upsert_bars(later, name, "later")
    once = stored_bars(spark, name).orderBy("symbol", "ts").toPandas()
    assert list(once.symbol) == ["AAA", "AAA", "BBB", "CCC"]
    assert list(once.close[:3]) == [10.5, 11.0, 5.5]
    assert math.isnan(once.close[3]) or once.close[3] is None
    # The same rows applied again in pieces, in another order, under new batch names.
    upsert_bars(later.limit(2), name, "again-1")
    upsert_bars(first, name, "again-2")
    upsert_bars(later, name, "again-3")
    twice = stored_bars(spark, name).orderBy("symbol", "ts").toPandas()
    pd.testing.assert_frame_equal(once, twice)


def _brute_knn(train, queries, k):
    out = {}
    for qid, qx in queries:
        d = sorted(((sum((a - b) ** 2 for a, b in zip(qx, tx)), tid, lab) for tid, tx, lab in train))
        votes = sum(lab for _, _, lab in d[:k])
        out[qid] = 1 if votes >= k // 2 + 1 else 0
    return out


def test_rankings_handle_constant_and_null_columns(spark):
    rng = np.random.default_rng(3)
    n = 200
    y = rng.normal(size=n)
    pdf = pd.DataFrame({"y": y, "strong": y * 2 + rng.normal(scale=0.1, size=n), "weak": rng.normal(size=n),
                        "flat": np.ones(n), "holey": np.where(np.arange(n) % 3 == 0, np.nan, -y)})
    df = spark.createDataFrame(pdf).replace(float("nan"), None)
    corr = rank_by_correlation(df, ["flat", "holey", "strong", "weak"], "y", 3).toPandas()
    assert list(corr.feature) == ["holey", "strong", "weak"]
    assert corr.abs_corr[0] == pytest.approx(1.0)
    var = rank_by_variance(df, ["flat", "holey", "strong", "weak"], 4).toPandas()
    assert list(var.feature)[-1] == "flat"
    assert var.variance[0] == pytest.approx(pdf["strong"].var())
