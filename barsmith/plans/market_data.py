"""Economic series and news jobs: ingest, joins onto bars, search, sentiment and company assignment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.sizing import broadcast_if_small
from barsmith.functions.text import WORD_RUN, parse_iso_utc
from barsmith.functions.windows import bfill, ffill
from barsmith.operators import ingest
from barsmith.operators import text as tx
from barsmith.operators.pages import attach_text, headline_cards
from barsmith.operators.quality import news_report
from barsmith.sources.bars import daily_series, daily_series_sql
from barsmith.sources.social import sentiment_terms
from barsmith.sources.tables import read_table
from barsmith.store import name_for, read_together, write_table

NATIONAL = ("FEDFUNDS", "UNRATE", "CPI", "GDP", "RETAILSALES", "T10Y")
ECON_COLUMNS = tuple(f"{i.lower()}_value" for i in NATIONAL)


# econ_ingest in SQL (DuckDB dialect), used by the tests.
ECON_INGEST_SQL = """
WITH p AS (
  SELECT indicator, fetched_at, payload::JSON AS j FROM econ_payloads
  WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
),
ok AS (
  SELECT * FROM p
  WHERE NOT list_contains(json_keys(j), 'Error Message') AND NOT list_contains(json_keys(j), 'Information')
    AND json_type(j -> 'data') = 'ARRAY'
),
e AS (SELECT indicator, fetched_at, unnest(from_json(j -> 'data', '["JSON"]')) AS el FROM ok),
v AS (SELECT indicator, try_cast(el ->> 'date' AS DATE) AS ts, try_cast(el ->> 'value' AS DOUBLE) AS value, fetched_at
      FROM e)
SELECT indicator, ts, value, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY indicator, ts ORDER BY fetched_at DESC, value DESC NULLS LAST) AS k
  FROM v WHERE ts IS NOT NULL) WHERE k = 1
"""


JOIN_ECONOMIC_SQL = f"""
WITH s AS ({daily_series_sql()}),
e AS ({ECON_INGEST_SQL}),
w AS (SELECT ts AS day, """ + ", ".join(
    f"max(value) FILTER (WHERE indicator = '{i}') AS {i.lower()}_value" for i in NATIONAL) + """
      FROM e GROUP BY ts)
SELECT s.symbol, s.ts, """ + ", ".join(f"w.{i.lower()}_value" for i in NATIONAL) + """
FROM s LEFT JOIN w ON w.day = s.ts::DATE
"""


def econ_series(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    payloads = read_table(spark, root, "econ_payloads", ["indicator", "fetched_at", "payload"])
    accepted, rejected = ingest.parse_econ_payloads(payloads)
    return ingest.latest_vintage(accepted), rejected


def econ_ingest(spark: SparkSession, root: str, table: str | None = "econ_series",
                quarantine_table: str | None = "econ_quarantine") -> DataFrame:
    """One value per indicator and date, newest vintage winning; rejected payloads stored with the reason."""
    series, rejected = econ_series(spark, root)
    cols = ["indicator", "ts", "value", "fetched_at"]
    if quarantine_table:
        write_table(rejected, name_for(root, quarantine_table))
    if table is None:
        return series.select(*cols)
    return write_table(series.select(*cols), name_for(root, table)).select(*cols)


def join_economic(spark: SparkSession, root: str, indicators=NATIONAL) -> DataFrame:
    """Daily bars with one ``{indicator}_value`` column per indicator, matched on the exact date.

    The series are pivoted to one row per date before the join, so the bars
    join once; that table has one row per observed date, so it is broadcast
    when its measured size allows.
    """
    series, _ = econ_series(spark, root)
    wide = (series.where(F.col("indicator").isin(*indicators)).groupBy("ts").pivot("indicator", list(indicators))
            .agg(F.first("value")))
    wide = wide.select(F.col("ts").alias("_day"), *[F.col(i).alias(f"{i.lower()}_value") for i in indicators])
    s = daily_series(spark, root, columns=("close",))
    j = s.withColumn("_day", F.to_date("ts")).join(broadcast_if_small(wide), "_day", "left")
    return j.select("symbol", "ts", *[f"{i.lower()}_value" for i in indicators])


def interpolate_time(df: DataFrame, columns, keys=("symbol",), ts: str = "ts") -> DataFrame:
    """Linear interpolation in elapsed time between known values; leading nulls stay, trailing repeat.

    Both neighbours come from running windows (forward over ascending and
    descending time), so no join is needed.  Reads the future.
    """
    t = F.unix_micros(F.col(ts).cast("timestamp")).cast("double")
    df = df.withColumn("_t", t)
    layer = []
    for c in columns:
        known_t = F.when(F.col(c).isNotNull(), F.col("_t"))
        layer += [ffill(c, keys, ts).alias(f"_v0_{c}"), ffill(known_t, keys, ts).alias(f"_t0_{c}"),
                  bfill(c, keys, ts).alias(f"_v1_{c}"), bfill(known_t, keys, ts).alias(f"_t1_{c}")]
    df = df.select("*", *layer)
    out = []
    for c in columns:
        v0, t0, v1, t1 = (F.col(f"_{p}_{c}") for p in ("v0", "t0", "v1", "t1"))
        inner = v0 + (v1 - v0) * (F.col("_t") - t0) / (t1 - t0)
        val = (F.when(F.col(c).isNotNull(), F.col(c)).when(v0.isNull(), F.lit(None))
               .when(v1.isNull(), v0).otherwise(inner))
        out.append(val.alias(c))
    return df.select(*[c for c in df.columns if c not in columns and not c.startswith("_")], *out)


def econ_interpolate(spark: SparkSession, root: str) -> DataFrame:
    """Economic columns of the bars filled by linear interpolation in time after the exact-date join."""
    return interpolate_time(join_economic(spark, root), ECON_COLUMNS).select("symbol", "ts", *ECON_COLUMNS)


def news_articles(spark: SparkSession, root: str, text: Sequence[str] = ingest.NEWS_TEXT) -> tuple[DataFrame, DataFrame]:
    a = read_table(spark, root, "news_articles", ["url", "source_name", *text, "published_at", "keywords", "fetched_at"])
    return ingest.ingest_news(a, text)


NEWS_COLUMNS = ("url", "source", "title", "description", "published", "content", "full_text", "lang", "keywords",
                "fetched_at")


def news_ingest(spark: SparkSession, root: str, table: str | None = "news",
                quarantine_table: str | None = "news_quarantine", report_table: str | None = "news_report") -> DataFrame:
    """Valid articles, one per url with every search that found it; invalid rows stored in quarantine.

    The report counts the stored rows, reading only the columns that it names.
    """
    news, quarantine = news_articles(spark, root)
    if quarantine_table:
        write_table(quarantine, name_for(root, quarantine_table))
    if table is None:
        return news.select(*NEWS_COLUMNS)
    stored = write_table(news.select(*NEWS_COLUMNS), name_for(root, table)).select(*NEWS_COLUMNS)
    if report_table:
        write_table(news_report(stored), name_for(root, report_table))
    return stored


def news_search(spark: SparkSession, root: str, keywords=("KVX", "rally"), end: str = "2024-12-31 23:59:59",
                days: int = 7, limit: int = 20) -> DataFrame:
    """The newest English articles whose title or description holds any keyword as a whole word.

    The top-k is the feature: ``limit`` rows ranked by time (ties by url).
    """
    a = read_table(spark, root, "news_articles", ["url", "title", "description", "published_at", "lang",
                                                  "fetched_at"])
    from barsmith.functions.text import parse_iso_utc, whole_word_pattern

    a = a.select("url", "title", "description", "lang", "fetched_at",
                 parse_iso_utc(F.col("published_at")).alias("published"))
    hi = F.lit(end).cast("timestamp_ntz")
    lo = hi - F.expr(f"INTERVAL {days} DAYS")
    hit = F.lit(False)
    for kw in keywords:
        pat = whole_word_pattern(kw)
        hit = hit | F.coalesce(F.col("title").rlike(pat), F.lit(False)) | \
            F.coalesce(F.col("description").rlike(pat), F.lit(False))
    first = a.groupBy("url").agg(F.min_by(F.struct("title", "description", "lang", "published"),
                                          F.col("fetched_at")).alias("_r"))
    a = first.select("url", "_r.title", "_r.description", "_r.lang", "_r.published")
    q = a.where((F.col("lang") == "en") & hit & (F.col("published") > lo) & (F.col("published") <= hi))
    top = q.orderBy(F.col("published").desc(), F.col("url")).limit(limit)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("published").desc(), F.col("url"))
    return top.select("url", "title", "published", F.row_number().over(w).alias("rank"))


def news_sentiment(spark: SparkSession, root: str, weight: float = 0.7,
                   table: str | None = "sentiment_news") -> DataFrame:
    """Title and summary valence of each article, combined ``weight : 1 - weight``, per search symbol."""
    news, _ = news_articles(spark, root, ("title", "description"))
    lex = tx.lexicon_override(sentiment_terms(spark, root))
    title = tx.valence_scores(news, "url", F.col("title"), lex, prefix="title_")
    summary = tx.valence_scores(news, "url", F.col("description"), lex, prefix="summary_")
    tickers = read_table(spark, root, "tickers", ["symbol"])
    first_words = news.select("url", F.explode("keywords").alias("_k")).select(
        "url", F.split(F.trim("_k"), " ")[0].alias("symbol")).distinct()
    sym = first_words.join(broadcast_if_small(tickers), "symbol", "inner")
    base = news.select("url", F.col("published").alias("ts")).join(sym, "url", "left")
    out = base.join(title, "url").join(summary, "url")
    out = out.select("url", "symbol", "ts", "title_compound", "title_positive", "title_negative", "title_neutral",
                     "summary_compound", "summary_positive", "summary_negative", "summary_neutral",
                     (F.lit(weight) * F.col("title_compound") + F.lit(1 - weight) * F.col("summary_compound"))
                     .alias("combined_compound"))
    if table is None:
        return out
    return write_table(out, name_for(root, table)).select(*out.columns)


def company_news(spark: SparkSession, root: str) -> DataFrame:
    """Articles assigned to symbols through the symbol or any alias found as a whole phrase."""
    from barsmith.operators.phrases import match_phrases

    news, _ = news_articles(spark, root)
    tickers = read_table(spark, root, "tickers", ["symbol", "aliases"])
    terms = tickers.select("symbol", F.explode(F.array_union(F.array("symbol"), F.coalesce(
        "aliases", F.array().cast("array<string>")))).alias("term"))
    terms = terms.select("symbol", F.rtrim("term").alias("term")).where(F.length("term") > 0).distinct()
    text = F.concat_ws("\n", F.col("title"), F.col("description"))
    hits = match_phrases(news.select("url", text.alias("_text")), "url", "_text", terms)
    return hits.join(news.select("url", "published", "title"), "url").select("symbol", "url", "published", "title")


def extract_headlines(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """The first ``limit`` article cards of every landed listing page: title, link, summary and time."""
    pages = read_table(spark, root, "listing_pages", ["listing_id", "source", "html"])
    return headline_cards(pages, read_table(spark, root, "listing_profiles"), limit)


def extract_article_text(spark: SparkSession, root: str) -> DataFrame:
    """Ingested news rows with the main text of their fetched article pages as ``full_text``."""
    news, _ = news_articles(spark, root, ("title",))
    pages = read_table(spark, root, "article_pages", ["url", "html", "fetched_at"])
    return attach_text(news.select("url", "title", "published"), pages)


def land_bar_responses(responses: DataFrame, table: str, quarantine_table: str) -> DataFrame:
    """Store the bars of price responses ``(symbol, interval, fetched_on, payload)``, and unusable responses with the reason."""
    keys = ("symbol", "interval", "fetched_on")
    bars, rejected = ingest.parse_bar_payloads(responses, keys=keys)
    write_table(rejected, quarantine_table)
    return write_table(bars, table, sort_within=("symbol", "ts")).select(*keys, "ts", "open", "high", "low", "close", "volume")


# Columns of news rows, of which older tables lack some.
NEWS_TYPES = {"url": "string", "source_name": "string", "source_id": "string", "author": "string", "title": "string", "description": "string", "content": "string",
              "full_text": "string", "published": "timestamp_ntz", "keywords": "string", "lang": "string", "fetched_at": "timestamp_ntz"}


def union_news(spark: SparkSession, tables: Mapping[str, str], start: str | None = None, end: str | None = None) -> DataFrame:
    """Stored news tables of different age as one; old ones hold ``published_at`` as landed text instead of ``published``."""
    given = {"published": ("published_at", parse_iso_utc(F.col("published_at")))}
    return read_together(spark, tables, NEWS_TYPES, given, start, end, "published")
