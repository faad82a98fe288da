"""Social jobs: watchlist filters with keyword hits, text cleaning, valence scores,
per-symbol sentiment tables and the comment reply tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions.text import clean_text as clean_text_col
from barsmith.operators import text as tx
from barsmith.operators.polarity import polarity_subjectivity as score_polarity
from barsmith.sources import social as src
from barsmith.sources.tables import read_table
from barsmith.session import checkpointed
from barsmith.store import name_for, write_table

KEYWORD_COLUMNS = ("mentioned_symbols", "positive_keywords", "negative_keywords", "positive_keyword_count",
                   "negative_keyword_count", "keyword_sentiment_score")


def _dictionary(spark, root):
    return tx.term_dictionary(src.watchlist(spark, root), src.sentiment_terms(spark, root))


def _stored(df: DataFrame, table: str | None, columns) -> DataFrame:
    if table is None:
        return df.select(*columns)
    return write_table(df.select(*columns), table).select(*columns)


def posts_watchlist_rows(spark: SparkSession, root: str) -> DataFrame:
    posts = src.latest_posts(spark, root)
    text = F.concat_ws(" ", F.col("title"), F.col("body"))
    return tx.mention_columns(posts, "post_id", text, _dictionary(spark, root))


def posts_watchlist(spark: SparkSession, root: str, table: str | None = "social_posts") -> DataFrame:
    """Posts mentioning watchlist symbols, with the symbols and finance keyword hits; stored."""
    rows = posts_watchlist_rows(spark, root)
    return _stored(rows, table and name_for(root, table), ["post_id", "subreddit", "created", "score", *KEYWORD_COLUMNS])


def comments_watchlist_rows(spark: SparkSession, root: str) -> DataFrame:
    posts = posts_watchlist_rows(spark, root).select("post_id")
    comments = src.distinct_comments(spark, root).join(posts, "post_id", "left_semi")
    return tx.mention_columns(comments, "comment_id", F.col("body"), _dictionary(spark, root))


def comments_watchlist(spark: SparkSession, root: str, table: str | None = "social_comments") -> DataFrame:
    """Comments on watchlist posts that mention a watchlist symbol themselves; stored."""
    rows = comments_watchlist_rows(spark, root)
    return _stored(rows, table and name_for(root, table), ["comment_id", "post_id", "parent_id", "created", "score", *KEYWORD_COLUMNS])


# tweets_flatten in SQL (DuckDB dialect), used by the tests.
TWEETS_FLATTEN_SQL = r"""
WITH t AS (
  SELECT * FROM (
    SELECT tweet_id, author_id, text, created_at, public_metrics AS m,
           row_number() OVER (PARTITION BY tweet_id ORDER BY fetched_at DESC, public_metrics.like_count DESC NULLS LAST) AS k
    FROM tweets) WHERE k = 1
),
u AS (
  SELECT * FROM (
    SELECT author_id, username, display_name, followers_count,
           row_number() OVER (PARTITION BY author_id ORDER BY fetched_at DESC, followers_count DESC NULLS LAST) AS k
    FROM tweet_users) WHERE k = 1
)
SELECT t.tweet_id, t.author_id,
       CASE WHEN regexp_full_match(t.created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)')
            THEN (try_cast(t.created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS created,
       t.text, coalesce(t.m.retweet_count, 0) AS retweet_count, coalesce(t.m.reply_count, 0) AS reply_count,
       coalesce(t.m.like_count, 0) AS like_count, coalesce(t.m.quote_count, 0) AS quote_count,
       coalesce(u.username, '') AS username, coalesce(u.display_name, '') AS name,
       coalesce(u.followers_count, 0) AS followers_count
FROM t LEFT JOIN u ON t.author_id = u.author_id
"""


# The watchlist jobs and the lexicon overlay in SQL (DuckDB dialect), used by
# the tests: every text is tried against every symbol and term by a regular
# expression, the brute-force form of the candidate join the jobs use.
WORD_CLASS = r"[\p{L}\p{N}_]"
_MENTIONS = r"""
w AS (SELECT symbol, regexp_replace(symbol, '([.^$*+?()\[\]{}|\\])', '\\\1', 'g') AS pat FROM tickers WHERE on_watchlist),
kw AS (SELECT DISTINCT term, list_name, regexp_replace(term, '([.^$*+?()\[\]{}|\\])', '\\\1', 'g') AS pat
       FROM sentiment_terms WHERE list_name IN ('finance_positive', 'finance_negative')),
m AS (SELECT x.id, list_sort(list_distinct(list(w.symbol))) AS mentioned_symbols FROM x, w
      WHERE CASE WHEN contains(lower(x.txt), lower(w.symbol))
                 THEN regexp_matches(x.txt, '(?i)(^|[^\p{L}\p{N}_])' || w.pat || '($|[^\p{L}\p{N}_])') END
      GROUP BY x.id),
k AS (SELECT x.id, list_sort(list_distinct(list(kw.term) FILTER (WHERE kw.list_name = 'finance_positive'))) AS pos,
             list_sort(list_distinct(list(kw.term) FILTER (WHERE kw.list_name = 'finance_negative'))) AS neg
      FROM x, kw
      WHERE CASE WHEN contains(lower(x.txt), kw.term)
                 THEN regexp_matches(x.txt, '(?i)(^|[^\p{L}\p{N}_])' || kw.pat || '($|[^\p{L}\p{N}_])') END
      GROUP BY x.id),
j AS (SELECT m.id, m.mentioned_symbols, coalesce(k.pos, []::VARCHAR[]) AS positive_keywords,
             coalesce(k.neg, []::VARCHAR[]) AS negative_keywords FROM m LEFT JOIN k USING (id))
"""
_KEYWORD_COLUMNS = """mentioned_symbols, positive_keywords, negative_keywords,
       len(positive_keywords)::INTEGER AS positive_keyword_count, len(negative_keywords)::INTEGER AS negative_keyword_count,
       (len(positive_keywords) - len(negative_keywords))::INTEGER AS keyword_sentiment_score"""

POSTS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, score DESC) AS k FROM forum_posts)
WHERE k = 1
"""

POSTS_WATCHLIST_SQL = f"""
WITH p AS ({POSTS_SQL}),
x AS (SELECT post_id AS id, title || ' ' || body AS txt FROM p),
{_MENTIONS}
SELECT p.post_id, p.subreddit, (to_timestamp(p.created_utc) AT TIME ZONE 'UTC') AS created, p.score, {_KEYWORD_COLUMNS}
FROM j JOIN p ON p.post_id = j.id
"""

COMMENTS_WATCHLIST_SQL = f"""
WITH p AS ({POSTS_SQL}),
x AS (SELECT post_id AS id, title || ' ' || body AS txt FROM p),
{_MENTIONS},
kept_posts AS (SELECT id AS post_id FROM j),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY comment_id) AS r FROM forum_comments) WHERE r = 1
      AND post_id IN (SELECT post_id FROM kept_posts)),
x2 AS (SELECT comment_id AS id, body AS txt FROM c),
m2 AS (SELECT x2.id, list_sort(list_distinct(list(w.symbol))) AS mentioned_symbols FROM x2, w
       WHERE CASE WHEN contains(lower(x2.txt), lower(w.symbol))
                  THEN regexp_matches(x2.txt, '(?i)(^|[^\\p{{L}}\\p{{N}}_])' || w.pat || '($|[^\\p{{L}}\\p{{N}}_])') END
       GROUP BY x2.id),
k2 AS (SELECT x2.id, list_sort(list_distinct(list(kw.term) FILTER (WHERE kw.list_name = 'finance_positive'))) AS pos,
              list_sort(list_distinct(list(kw.term) FILTER (WHERE kw.list_name = 'finance_negative'))) AS neg
       FROM x2, kw
       WHERE CASE WHEN contains(lower(x2.txt), kw.term)
                  THEN regexp_matches(x2.txt, '(?i)(^|[^\\p{{L}}\\p{{N}}_])' || kw.pat || '($|[^\\p{{L}}\\p{{N}}_])') END
       GROUP BY x2.id),
j2 AS (SELECT m2.id, m2.mentioned_symbols, coalesce(k2.pos, []::VARCHAR[]) AS positive_keywords,
              coalesce(k2.neg, []::VARCHAR[]) AS negative_keywords FROM m2 LEFT JOIN k2 USING (id))
SELECT c.comment_id, c.post_id, c.parent_id, (to_timestamp(c.created_utc) AT TIME ZONE 'UTC') AS created, c.score,
       {_KEYWORD_COLUMNS}
FROM j2 JOIN c ON c.comment_id = j2.id
"""

LEXICON_OVERRIDE_SQL = """
SELECT term,
       coalesce(max(valence) FILTER (WHERE list_name = 'finance_negative'),
                max(valence) FILTER (WHERE list_name = 'finance_positive'),
                max(valence) FILTER (WHERE list_name = 'base')) AS valence,
       CASE WHEN count(*) FILTER (WHERE list_name = 'finance_negative') > 0 THEN 'finance_negative'
            WHEN count(*) FILTER (WHERE list_name = 'finance_positive') > 0 THEN 'finance_positive'
            ELSE 'base' END AS origin
FROM sentiment_terms GROUP BY term
"""


TWEETS_WATCHLIST_SQL = f"""
WITH t AS ({TWEETS_FLATTEN_SQL}),
x AS (SELECT tweet_id AS id, text AS txt FROM t),
{_MENTIONS}
SELECT t.tweet_id, t.author_id, t.username, t.created, t.like_count, {_KEYWORD_COLUMNS}
FROM j JOIN t ON t.tweet_id = j.id
"""


def tweets_flatten(spark: SparkSession, root: str) -> DataFrame:
    return src.flatten_tweets(spark, root)


def tweets_watchlist_rows(spark: SparkSession, root: str) -> DataFrame:
    return tx.mention_columns(src.flatten_tweets(spark, root), "tweet_id", F.col("text"), _dictionary(spark, root))


def tweets_watchlist(spark: SparkSession, root: str, table: str | None = "social_tweets") -> DataFrame:
    """Tweets mentioning watchlist symbols, flattened with author fields and keyword hits; stored."""
    rows = tweets_watchlist_rows(spark, root)
    return _stored(rows, table and name_for(root, table), ["tweet_id", "author_id", "username", "created", "like_count", *KEYWORD_COLUMNS])


def social_filter(spark: SparkSession, root: str, start: str = "2024-06-01", end: str = "2024-06-30",
                  symbols=("KVX", "NOZ")) -> DataFrame:
    """Watchlist tweets created within ``[start, end]`` (whole days) mentioning any of ``symbols``."""
    rows = tweets_watchlist_rows(spark, root)
    lo = F.lit(start).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    wanted = F.array(*[F.lit(s) for s in symbols])
    out = rows.where((F.col("created") >= lo) & (F.col("created") < hi) & F.arrays_overlap("mentioned_symbols", wanted))
    return out.select("tweet_id", "created", "mentioned_symbols")


def latest_tweet_texts(spark, root):
    t = src.read_table(spark, root, "tweets", ["tweet_id", "text", "fetched_at"])
    return src.newest(t, "tweet_id", F.struct("fetched_at", "text")).select("tweet_id", "text")


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned text of every tweet (newest copy)."""
    return latest_tweet_texts(spark, root).select("tweet_id", clean_text_col(F.col("text")).alias("cleaned"))


def lexicon_override(spark: SparkSession, root: str) -> DataFrame:
    return tx.lexicon_override(src.sentiment_terms(spark, root))


def valence_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Valence scores of every tweet's cleaned text with the merged lexicon."""
    lex = tx.lexicon_override(src.sentiment_terms(spark, root))
    return tx.valence_scores(latest_tweet_texts(spark, root), "tweet_id", F.col("text"), lex)


def social_items(spark: SparkSession, root: str) -> DataFrame:
    """Watchlist posts, comments and tweets as ``(source, item_id, ts, text, mentioned_symbols)``."""
    posts = posts_watchlist_rows(spark, root).select(
        F.lit("post").alias("source"), F.col("post_id").alias("item_id"), F.col("created").alias("ts"),
        F.concat_ws(" ", "title", "body").alias("text"), "mentioned_symbols")
    comments = comments_watchlist_rows(spark, root).select(
        F.lit("comment").alias("source"), F.col("comment_id").alias("item_id"), F.col("created").alias("ts"),
        F.col("body").alias("text"), "mentioned_symbols")
    tweets = tweets_watchlist_rows(spark, root).select(
        F.lit("tweet").alias("source"), F.col("tweet_id").cast("string").alias("item_id"),
        F.col("created").alias("ts"), "text", "mentioned_symbols")
    return posts.unionByName(comments).unionByName(tweets)


def social_sentiment(spark: SparkSession, root: str, table: str | None = "sentiment_social") -> DataFrame:
    """One scored row per social item and mentioned symbol; stored as the social sentiment table."""
    # Scored and joined back: materialised once instead of computed twice.
    items = checkpointed(social_items(spark, root).withColumn("_uid", F.concat_ws(":", "source", "item_id")))
    lex = tx.lexicon_override(src.sentiment_terms(spark, root))
    scores = tx.valence_scores(items, "_uid", F.col("text"), lex, prefix="text_")
    out = (items.join(scores, "_uid", "inner")
           .select("source", "item_id", F.explode("mentioned_symbols").alias("symbol"), "ts",
                   "text_compound", "text_positive", "text_negative", "text_neutral"))
    return _stored(out, table and name_for(root, table), ["source", "item_id", "symbol", "ts", "text_compound", "text_positive",
                                "text_negative", "text_neutral"])


def sentiment_by_day(spark: SparkSession, root: str, scores: DataFrame | None = None) -> DataFrame:
    from barsmith.operators.sentiment import sentiment_by_day as by_day

    scores = scores if scores is not None else social_sentiment(spark, root, table=None)
    return by_day(scores.where(F.col("ts").isNotNull()), "text_compound")


def sentiment_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    from barsmith.operators.sentiment import sentiment_by_symbol as by_symbol

    return by_symbol(social_sentiment(spark, root, table=None), "text_compound")


# comment_reply_depth in SQL (DuckDB dialect), walked down from the top-level comments by a recursive query.
COMMENT_REPLY_DEPTH_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT comment_id, post_id, parent_id FROM forum_comments),
d(comment_id, depth) AS (
  SELECT comment_id, 1 FROM c WHERE starts_with(parent_id, 't3_')
  UNION ALL
  SELECT c.comment_id, d.depth + 1 FROM c JOIN d ON c.parent_id = 't1_' || d.comment_id
)
SELECT c.comment_id, c.post_id, d.depth::INTEGER AS depth, count(*) OVER (PARTITION BY c.post_id)::BIGINT AS post_comments
FROM c LEFT JOIN d USING (comment_id)
"""


def comment_reply_depth(spark: SparkSession, root: str) -> DataFrame:
    """Depth of every comment in its reply tree and the number of comments per post."""
    from barsmith.operators.graph import reply_depth

    c = read_table(spark, root, "forum_comments", ["comment_id", "post_id", "parent_id"])
    c = src.newest(c, "comment_id", F.struct("post_id", "parent_id"))
    depth = reply_depth(c)
    counts = c.groupBy("post_id").agg(F.count(F.lit(1)).alias("post_comments"))
    return depth.join(c.select("comment_id", "post_id"), "comment_id").join(counts, "post_id").select(
        "comment_id", "post_id", "depth", "post_comments")


def join_sentiment_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars with the symbol's daily social sentiment statistics, gaps carried over."""
    from barsmith.operators.sentiment import join_sentiment_daily as attach
    from barsmith.sources.bars import daily_series

    bars = daily_series(spark, root, columns=("close",)).select("symbol", "ts")
    return attach(bars, sentiment_by_day(spark, root)).select("symbol", "ts", "social_mean", "social_median",
                                                              "social_count", "social_std")


def polarity_subjectivity(spark: SparkSession, root: str) -> DataFrame:
    """Polarity and subjectivity of every short post's cleaned text by the landed pattern lexicon."""
    lexicon = read_table(spark, root, "pattern_terms", ["term", "polarity", "subjectivity", "intensity"])
    return score_polarity(latest_tweet_texts(spark, root), "tweet_id", F.col("text"), lexicon)
