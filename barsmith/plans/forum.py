"""The top posts of every forum for several periods, each with its first comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.operators.graph import reply_depth
from barsmith.plans.social import COMMENT_REPLY_DEPTH_SQL, POSTS_SQL
from barsmith.sources import social as src

# Days before the latest post that a period goes back; None: all posts.
PERIODS = {"day": 1, "week": 7, "month": 30, "year": 365, "all": None}

# The result of forum_top_posts in SQL (DuckDB dialect).
FORUM_TOP_POSTS_SQL = f"""
WITH p AS ({POSTS_SQL}),
t(period, days) AS (VALUES ('day', 1), ('week', 7), ('month', 30), ('year', 365), ('all', NULL)),
r AS (SELECT period, p.*, row_number() OVER (PARTITION BY period, subreddit ORDER BY score DESC, created_utc DESC, post_id) AS rank
      FROM p, t WHERE days IS NULL OR (SELECT max(created_utc) FROM p) - created_utc < days * 86400),
d AS ({COMMENT_REPLY_DEPTH_SQL}),
s AS (SELECT DISTINCT comment_id, score FROM forum_comments),
c AS (SELECT post_id, comment_id, row_number() OVER (PARTITION BY post_id ORDER BY depth NULLS LAST, score DESC, comment_id) AS k FROM d JOIN s USING (comment_id)),
l AS (SELECT post_id, list(comment_id ORDER BY k) AS comments FROM c WHERE k <= 50 GROUP BY post_id)
SELECT period, subreddit, post_id, rank::INTEGER AS rank, score, (to_timestamp(created_utc) AT TIME ZONE 'UTC') AS created, coalesce(comments, []::VARCHAR[]) AS comments
FROM r LEFT JOIN l USING (post_id) WHERE rank <= 100
"""


def top_posts(posts: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` posts of greatest score per period and forum, with their ``rank``; later posts first among equals.

    Spark keeps each task's own best rows before it shuffles them, so a forum with
    a large share of all posts doesn't gather in one task.
    """
    latest = posts.agg(F.max("created")).first()[0]
    since = {p: F.lit(latest).cast("timestamp_ntz") - F.expr(f"INTERVAL {days} DAYS") for p, days in PERIODS.items() if days}
    within = F.array_compact(F.array(*[F.when(F.col("created") > since[p], F.lit(p)) if p in since else F.lit(p) for p in PERIODS]))
    order = Window.partitionBy("period", "subreddit").orderBy(F.desc("score"), F.desc("created"), "post_id")
    ranked = posts.select("post_id", "subreddit", "score", "created", F.explode(within).alias("period")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= limit)


def first_comments(comments: DataFrame, limit: int = 50) -> DataFrame:
    """``post_id`` and its first ``limit`` comments' ids: nearest to the post, then greatest score."""
    order = Window.partitionBy("post_id").orderBy(F.asc_nulls_last("depth"), F.desc("score"), "comment_id")
    first = comments.withColumn("place", F.row_number().over(order)).where(F.col("place") <= limit)
    listed = first.groupBy("post_id").agg(F.array_sort(F.collect_list(F.struct("place", "comment_id"))).alias("listed"))
    return listed.select("post_id", F.col("listed.comment_id").alias("comments"))


def forum_top_posts(spark: SparkSession, root: str, posts: int = 100, comments: int = 50) -> DataFrame:
    """The top posts of the last day, week, month, year and of all time per forum, each with its first comments."""
    top = top_posts(src.latest_posts(spark, root), posts)
    landed = src.distinct_comments(spark, root).select("comment_id", "post_id", "parent_id", "score")
    replies = landed.join(reply_depth(landed), "comment_id").join(top.select("post_id").distinct(), "post_id", "left_semi")
    found = top.join(first_comments(replies, comments), "post_id", "left")
    return found.select("period", "subreddit", "post_id", "rank", "score", "created", F.coalesce("comments", F.array().cast("array<string>")).alias("comments"))
