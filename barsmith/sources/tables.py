"""Readers for the landed tables.

Each reader selects only the columns a job asks for, so the Parquet scan
reads just those (``ReadSchema`` in the plan) and filters reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Columns every landed table must carry; a missing one fails the job early.
REQUIRED = {
    "price_bars": ("symbol", "interval", "ts", "open", "high", "low", "close", "volume", "provider", "fetched_at"),
    "tickers": ("symbol", "company_name", "aliases", "sector", "exchange", "on_watchlist", "listed_on"),
    "econ_payloads": ("indicator", "fetched_at", "payload"),
    "news_articles": ("url", "source_name", "title", "description", "published_at", "content", "full_text",
                      "keywords", "lang", "fetched_at"),
    "forum_posts": ("post_id", "subreddit", "title", "body", "score", "created_utc", "fetched_at"),
    "forum_comments": ("comment_id", "post_id", "subreddit", "body", "score", "created_utc", "parent_id",
                       "fetched_at"),
    "tweets": ("tweet_id", "author_id", "text", "created_at", "lang", "public_metrics", "fetched_at"),
    "tweet_users": ("author_id", "username", "display_name", "followers_count", "fetched_at"),
    "sentiment_terms": ("term", "valence", "list_name"),
    "pattern_terms": ("term", "polarity", "subjectivity", "intensity"),
    "listing_profiles": ("source", "card", "title", "link", "summary", "time", "base_url"),
    "listing_pages": ("listing_id", "source", "html"),
    "article_pages": ("url", "html", "fetched_at"),
}


class SchemaError(ValueError):
    """A landed table lacks a column that a job needs."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, columns: Sequence[str], what: str = "input") -> DataFrame:
    present = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise SchemaError(f"{what} lacks column(s): {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one landed table from ``root``; check and prune its columns."""
    df = spark.read.parquet(table_path(root, name))
    require_columns(df, REQUIRED.get(name, ()) if columns is None else columns, name)
    return df.select(*columns) if columns is not None else df
