"""Article cards of listing pages and main text of article pages.

Each page is one row and is parsed inside the task that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from barsmith.functions.html import NOT_CONTENT, parse_page

CARD = "struct<title:string,link:string,summary:string,time:string>"


def page_cards(html: str, card: str, title: str, link: str, summary: str | None, time: str | None,
               base_url: str | None, limit: int, default_title: str) -> list[dict]:
    """The first ``limit`` cards of one page, their parts found by selectors."""
    out = []
    for element in parse_page(html).select(card):
        if len(out) == limit:
            break
        found = {name: next(element.select(s), None) if s else None
                 for name, s in (("title", title), ("link", link), ("summary", summary), ("time", time))}
        text = {name: e.text() if e else None for name, e in found.items()}
        href = ((found["link"].attrs.get("href") if found["link"] else None) or "").strip() or None
        stamp = found["time"].attrs.get("datetime") if found["time"] else None
        out.append({"title": text["title"] or default_title, "link": urljoin(base_url or "", href) if href else None,
                    "summary": text["summary"], "time": stamp or text["time"]})
    return out


def headline_cards(pages: DataFrame, profiles: DataFrame, limit: int = 10, default_title: str = "No title") -> DataFrame:
    """The first ``limit`` article cards of each listing page, numbered from 0 in ``card``.

    ``profiles`` names, for each ``source``, the selectors of the card and its
    parts.  ``title`` is ``default_title`` where a card has none; ``link`` is
    absolute; ``time`` is the element's ``datetime``, or its text.  Parts that a
    card or its profile lacks are null.  Pages without a profile, without HTML
    or without cards give no rows.
    """
    @pandas_udf(f"array<{CARD}>")
    def cards(html: pd.Series, profile: pd.DataFrame) -> pd.Series:
        places = profile.astype(object).where(profile.notna(), None).to_dict("records")
        return pd.Series([page_cards(h, **p, limit=limit, default_title=default_title) for h, p in zip(html, places)])

    places = F.struct("profile.card", "profile.title", "profile.link", "profile.summary", "profile.time", "profile.base_url")
    known = profiles.select("source", F.struct(*[c for c in profiles.columns if c != "source"]).alias("profile"))
    found = pages.where(F.col("html").isNotNull()).join(known, "source").select("listing_id", "source", cards("html", places).alias("cards"))
    return found.select("listing_id", "source", F.posexplode("cards").alias("card", "c")).select("listing_id", "source", "card", "c.*")


def page_text(html: str) -> str | None:
    """Paragraphs of the page's ``article``, else of its ``main`` element, else of the page, one a line."""
    page = parse_page(html)
    for place in [*page.select("article", NOT_CONTENT)][:1] + [*page.select("main", NOT_CONTENT)][:1] + [page]:
        lines = [p.text() for p in place.select("p", NOT_CONTENT)]
        if any(lines):
            return "\n".join(line for line in lines if line)
    return None


@pandas_udf(StringType())
def article_text(html: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """``page_text`` of each page; null for null."""
    for batch in html:
        yield batch.map(page_text, na_action="ignore").astype(object)


def latest_pages(pages: DataFrame) -> DataFrame:
    """The page of each url that was fetched last; failed fetches don't count, equal times go to the greater HTML."""
    return (pages.where(F.col("html").isNotNull()).groupBy("url")
            .agg(F.max_by("html", F.struct("fetched_at", "html")).alias("html")))


def attach_text(news: DataFrame, pages: DataFrame) -> DataFrame:
    """``news`` with ``full_text`` from the page of the same ``url``; null where none was fetched or it has no text."""
    texts = latest_pages(pages).select("url", article_text("html").alias("full_text"))
    return news.drop("full_text").join(texts, "url", "left")
