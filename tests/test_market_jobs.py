"""Jobs over news, sentiment and model inputs against plain pandas over the same landed tables."""

import re

import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

import pandas_reference as ref
from barsmith import store
from barsmith.plans import evaluation, indicators, market_data, social
from conftest import data_root, read_pd


def same(got, want, keys):
    got, want = (x.sort_values(keys).reset_index(drop=True) for x in (got, want))
    pd.testing.assert_frame_equal(got, want[list(got.columns)], check_dtype=False, rtol=1e-9)


def test_report_counts_the_stored_news(spark):
    root = data_root("sf0.001")
    stored = market_data.news_ingest(spark, root).toPandas()
    report = store.read_stored(spark, store.name_for(root, "news_report")).collect()
    assert [tuple(r) for r in report] == [(len(stored), 0, 0, 0, True)] and len(stored) > 10


def test_classifiers_predict_in_a_session_that_stored_news(spark):
    market_data.news_ingest(spark, data_root("sf0.001"))
    rows = VectorAssembler(inputCols=["x"], outputCol="features").transform(spark.range(10).selectExpr("double(id) AS x", "int(id > 4) AS label"))
    model = LogisticRegression().fit(rows)
    assert all(r.prediction == r.label for r in model.transform(rows).collect())


def test_articles_belong_to_symbols_named_in_them(spark, root):
    news, _ = market_data.news_articles(spark, root)
    rows = news.select("url", "published", "title", "description").toPandas()
    want = set()
    for t in read_pd(root, "tickers").itertuples():
        terms = [x.rstrip(" ") for x in [t.symbol, *(t.aliases if t.aliases is not None else [])]]
        pattern = re.compile("|".join(rf"(?<!\w){re.escape(x)}(?!\w)" for x in terms if x), re.IGNORECASE)
        want |= {(t.symbol, r.url) for r in rows.itertuples() if any(x and pattern.search(x) for x in (r.title, r.description))}
    got = market_data.company_news(spark, root).toPandas()
    assert len(got) == len(want) > 50 and set(zip(got.symbol, got.url)) == want


def test_bars_carry_daily_sentiment_over_gaps(spark):
    root = data_root("sf0.001")
    daily = social.sentiment_by_day(spark, root).toPandas().rename(columns=lambda c: c if c in ("symbol", "day") else f"social_{c}")
    bars = ref.series(read_pd(root, "price_bars"))[["symbol", "ts"]]
    bars["day"] = bars.ts.dt.date
    want = bars.merge(daily, on=["symbol", "day"], how="left").sort_values(["symbol", "ts"]).drop(columns="day")
    columns = [c for c in want if c.startswith("social_")]
    want[columns] = want.groupby("symbol")[columns].transform(lambda s: s.ffill().bfill())
    same(social.join_sentiment_daily(spark, root).toPandas(), want, ["symbol", "ts"])


def test_inputs_are_scaled_by_the_training_rows(spark, root):
    bars = ref.series(read_pd(root, "price_bars")).dropna(subset=["open", "high", "low", "close", "volume"]).sort_values(["symbol", "ts"])
    parts = []
    for symbol, s in bars.groupby("symbol"):
        out = s[["symbol", "ts"]].copy()
        train = s.iloc[:int(len(s) * 0.8)]
        for c in ("open", "high", "low", "close", "volume"):
            low, high = train[c].min(), train[c].max()
            out[f"{c}_scaled"] = 0.0 if low == high else (s[c] - low) / (high - low)
        parts.append(out.assign(target_scaled=out.close_scaled))
    same(evaluation.scale_for_model(spark, root).toPandas(), pd.concat(parts), ["symbol", "ts"])


@pytest.mark.parametrize("name", ["sma", "ema", "rsi", "macd", "bollinger"])
def test_indicator_set_equals_the_single_indicators(spark, root, name):
    alone = getattr(indicators, name)(spark, root).toPandas()
    both = indicators.indicator_set(spark, root, table=None).toPandas()
    same(both[list(alone.columns)], alone, ["symbol", "ts"])
