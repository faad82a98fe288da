"""Landed social and news rows, reduced to one current row per item.

Every "newest copy" pick is a ``groupBy(id).agg(max_by(row, order))``: a
partial aggregate runs before the shuffle, so repeated scrapes of one item
collapse map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.sizing import broadcast_if_small
from barsmith.functions.text import parse_iso_utc
from barsmith.sources.tables import read_table

METRICS = ("retweet_count", "reply_count", "like_count", "quote_count")


def newest(df: DataFrame, key: str, order: Column) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (a struct compares field by field)."""
    cols = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*cols), order).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Symbols on the watchlist used by mention filters."""
    return read_table(spark, root, "tickers", ["symbol", "on_watchlist"]).where(F.col("on_watchlist")).select("symbol")


def latest_posts(spark: SparkSession, root: str) -> DataFrame:
    """One row per post: the latest scrape (ties: greatest score); ``created`` as UTC time."""
    p = read_table(spark, root, "forum_posts", ["post_id", "subreddit", "title", "body", "score", "created_utc",
                                                "fetched_at"])
    p = newest(p, "post_id", F.struct("fetched_at", "score"))
    return p.select("post_id", "subreddit", "title", "body", "score",
                    F.timestamp_seconds("created_utc").cast("timestamp_ntz").alias("created"))


def distinct_comments(spark: SparkSession, root: str) -> DataFrame:
    """One row per comment (copies of a comment are equal); ``created`` as UTC time."""
    c = read_table(spark, root, "forum_comments", ["comment_id", "post_id", "parent_id", "body", "score",
                                                   "created_utc"])
    c = newest(c, "comment_id", F.struct("post_id", "parent_id", "body", "score", "created_utc"))
    return c.select("comment_id", "post_id", "parent_id", "body", "score",
                    F.timestamp_seconds("created_utc").cast("timestamp_ntz").alias("created"))


def latest_users(spark: SparkSession, root: str) -> DataFrame:
    """One row per author: the latest lookup (ties: greatest follower count)."""
    u = read_table(spark, root, "tweet_users", ["author_id", "username", "display_name", "followers_count",
                                                "fetched_at"])
    return newest(u, "author_id", F.struct("fetched_at", "followers_count")).drop("fetched_at")


def flatten_tweets(spark: SparkSession, root: str) -> DataFrame:
    """One row per tweet: newest copy, metrics defaulting to 0, author fields with defaults.

    The author table is joined by ``author_id``.  One automated account
    writes a large share of tweets, so the join key is skewed: the author
    side is broadcast when its measured size allows, and otherwise adaptive
    execution splits the hot partition of the sort-merge join.
    """
    t = read_table(spark, root, "tweets", ["tweet_id", "author_id", "text", "created_at", "public_metrics",
                                           "fetched_at"])
    t = t.select("tweet_id", "author_id", "text", "created_at", "fetched_at",
                 *[F.col(f"public_metrics.{m}").alias(m) for m in METRICS])
    t = newest(t, "tweet_id", F.struct("fetched_at", "like_count"))
    users = latest_users(spark, root)
    j = t.join(broadcast_if_small(users), "author_id", "left")
    return j.select(
        "tweet_id", "author_id", parse_iso_utc(F.col("created_at")).alias("created"), "text",
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in METRICS],
        F.coalesce("username", F.lit("")).alias("username"), F.coalesce("display_name", F.lit("")).alias("name"),
        F.coalesce("followers_count", F.lit(0)).cast("bigint").alias("followers_count"))


def sentiment_terms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sentiment_terms", ["term", "valence", "list_name"])
