"""Return and diff features, multistep labels, list codec, finite guard, bar payloads, SQL runner, raw join."""

import datetime as dt
import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsmith.functions.text import join_list, split_list
from barsmith.functions.windows import finite_or_null
from barsmith.operators.targets import multistep_windows

DAY = dt.datetime(2024, 1, 1)


def _series(spark, closes):
    rows = [("A", DAY + dt.timedelta(days=i), c) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, close double")


def test_multistep_windows(spark):
    df = _series(spark, [float(i) for i in range(8)])
    got = multistep_windows(df, ["close"], length=3, horizon=2).orderBy("ts").collect()
    assert len(got) == 8 - 3 - 2 + 1
    assert got[0]["x"] == [[0.0], [1.0], [2.0]] and got[0]["y"] == [3.0, 4.0]
    assert got[-1]["y"] == [6.0, 7.0]


def test_list_codec_round_trip(spark):
    df = spark.createDataFrame([(["AAA", "BBB"],), ([],), (None,)], "a array<string>")
    rows = df.select(join_list(F.col("a")).alias("t")).select("t", split_list(F.col("t")).alias("b")).collect()
    assert [r["t"] for r in rows] == ["AAA,BBB", "", ""]
    assert [r["b"] for r in rows] == [["AAA", "BBB"], [], []]


def test_finite_or_null(spark):
    df = spark.createDataFrame([(1.5,), (float("nan"),), (float("inf"),), (float("-inf"),), (None,)], "x double")
    assert [r[0] for r in df.select(finite_or_null(F.col("x"))).collect()] == [1.5, None, None, None, None]


def test_run_query_binds_parameters(spark):
    from barsmith.store import count_stored, run_query, write_table

    name = f"test_query_{np.random.default_rng().integers(1 << 40):x}"
    write_table(spark.createDataFrame([("A", 1.0), ("B", 2.0), ("A", 3.0)], "symbol string, v double"), name)
    out = run_query(spark, f"SELECT sum(v) AS s FROM {name} WHERE symbol = :sym", [name], {"sym": "A"}).first()
    assert out["s"] == 4.0
    assert count_stored(spark, name, "v > 1") == 2
