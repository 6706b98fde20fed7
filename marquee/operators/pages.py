"""Stored page fetches: the current copy of each url and what kind of page it is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Path part of an absolute or root-relative url.
URL_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)"
WEEKEND_PATH = r"^/weekend/([0-9]{4}W[0-9]{2})/$"
RELEASE_PATH = r"^/release/([^/]+)/$"
LIFETIME_PATH = "/chart/top_lifetime_gross/"
OFFSET_PARAM = r"\?(?:[^#]*&)?offset=([0-9]+)(?:[&#]|$)"
# Size of stored page files up to which whole pages are shuffled.
SMALL_STORE = 64 << 20


def url_path(url):
    return F.regexp_extract(url, URL_PATH, 1)


def current_pages(pages: DataFrame) -> DataFrame:
    """Per url, the fetch with the latest ``fetched_at``.

    Rows equal in url and fetched_at are stored copies of one fetch, so any
    of them stands for it.  The top-1 filter is planned as a partial window
    group limit before the shuffle by url, so copies and older fetches of a
    url are dropped map-side: a url holding a large share of all fetches
    costs one row per map task, not one task.  Filters on the url (page kind)
    are pushed below it.  The shuffle carries the columns that are used later,
    so select what is needed of a page's HTML first.
    """
    latest = Window.partitionBy("url").orderBy(F.col("fetched_at").desc())
    return (pages.withColumn("_fetch_order", F.row_number().over(latest))
            .where(F.col("_fetch_order") == 1)
            .drop("_fetch_order"))


def pages_to_cut(fetches: DataFrame, small: int = SMALL_STORE) -> DataFrame:
    """Stored fetches as the extraction should read them.

    Pages are cut by the tasks that scan them, and their HTML is never shuffled.
    Only a store of at most ``small`` bytes, whose one or two row groups would
    leave most cores idle, is first dealt out by url, as current pages.
    """
    stored = fetches._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return current_pages(fetches) if stored <= small else fetches


def weekend_pages(pages: DataFrame) -> DataFrame:
    """Weekend chart pages with their week: url path /weekend/<YYYYWww>/."""
    week = F.regexp_extract(url_path(F.col("url")), WEEKEND_PATH, 1)
    return (pages.withColumn("yr_week", week)
            .where(F.col("yr_week") != ""))


def release_pages(pages: DataFrame) -> DataFrame:
    """Release pages with their id: url path /release/<release_id>/."""
    rid = F.regexp_extract(url_path(F.col("url")), RELEASE_PATH, 1)
    return (pages.withColumn("release_id", rid)
            .where(F.col("release_id") != ""))


def lifetime_pages(pages: DataFrame) -> DataFrame:
    """Lifetime chart pages with their ``offset`` query value."""
    offset = F.regexp_extract(F.col("url"), OFFSET_PARAM, 1)
    return (pages
            .where(url_path(F.col("url")) == LIFETIME_PATH)
            .withColumn("offset", F.nullif(offset, F.lit("")).try_cast("bigint"))
            .where(F.col("offset").isNotNull()))
