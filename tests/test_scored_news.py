import re

import pandas as pd

from barsmith.plans import market_data, social
from conftest import read_pd


def test_one_row_per_url_with_all_searches(spark, root):
    landed = read_pd(root, "news_articles")
    iso = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)")
    valid = landed[landed.title.notna() & landed.published_at.map(lambda x: bool(isinstance(x, str) and iso.fullmatch(x)))]
    got = market_data.news_ingest(spark, root, table=None, quarantine_table=None).toPandas().set_index("url")
    assert set(got.index) == set(valid.url)
    for url, rows in valid.groupby("url"):
        first = rows.sort_values(["fetched_at", "keywords"]).iloc[0]
        assert got.loc[url, "title"] == first.title and list(got.loc[url, "keywords"]) == sorted(set(rows.keywords))
        assert got.loc[url, "published"] == pd.Timestamp(first.published_at).tz_convert("UTC").tz_localize(None)


def test_each_article_is_scored_as_its_texts_are(spark, root):
    rows = market_data.news_sentiment(spark, root, table=None).toPandas()
    assert not rows.duplicated(["url", "symbol"]).any()
    assert ((0.7 * rows.title_compound + 0.3 * rows.summary_compound) - rows.combined_compound).abs().max() < 1e-12
    news = market_data.news_ingest(spark, root, table=None, quarantine_table=None)
    assert set(rows.url) == {r.url for r in news.select("url").collect()}
    empty = {r.url for r in news.where("description is null").select("url").collect()}
    assert empty and (rows[rows.url.isin(empty)][["summary_compound", "summary_neutral"]] == 0).all(axis=None)


def test_every_short_post_has_scores(spark, root):
    rows = social.valence_sentiment(spark, root).toPandas()
    assert rows.tweet_id.is_unique and set(rows.tweet_id) == set(read_pd(root, "tweets").tweet_id) and rows.notna().all(axis=None)
    total = rows.positive + rows.negative + rows.neutral
    assert ((total - 1).abs() < 0.0021).mean() > 0.9 and rows.compound.between(-1, 1).all()
