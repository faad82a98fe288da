"""Coverage of stored tables, SQL over them, and tables of different age read as one."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsmith import store
from barsmith.plans import market_data


def test_news_tables_of_different_age_read_as_one(spark, tmp_path):
    old = spark.createDataFrame([("a", "2022-08-01T10:00:00Z"), ("b", "unknown"), ("c", "2022-06-30T23:59:59Z")], "url string, published_at string")
    new = spark.createDataFrame([("d", "2024-06-30 23:59:59", "en"), ("e", "2024-07-01 00:00:00", None), ("d", "2024-06-30 23:59:59", "en")], "url string, t string, lang string")
    places = {"old": str(tmp_path / "old"), "new": str(tmp_path / "new")}
    store.write_table(old, places["old"])
    store.write_table(new.select("url", F.to_timestamp_ntz("t").alias("published"), "lang"), places["new"])
    both = market_data.union_news(spark, places, "2022-07-01", "2024-06-30")
    assert both.columns == ["table_name", *market_data.NEWS_TYPES]
    assert sorted((r.table_name, r.url, r.lang) for r in both.collect()) == [("new", "d", "en"), ("new", "d", "en"), ("old", "a", None)]
    assert market_data.union_news(spark, places).count() == 6 and market_data.union_news(spark, {"new": places["new"]}).count() == 3
    plan = both._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(published" in plan
