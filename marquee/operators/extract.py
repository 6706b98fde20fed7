"""Chart tables out of stored pages.

Each stored fetch of a page is cut into rows and cells by expressions that run
where it is stored, and the latest fetch of each url is picked from the cells,
so that no shuffle carries HTML.  A chart row keeps its cells as an array:
picking the visible cells and their fields needs no grouping.  Weekend rows
get their film id through the release pages by one join on the release id.

Functions that take ``pages`` read stored fetches, older ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import integer_of, week_key
from marquee.functions.html import (anchor_hrefs, decode_href, decode_text, decode_texts,
                                    link_segment, row_cells, table_rows)
from marquee.operators.joins import left_join_on_key
from marquee.operators.pages import (LIFETIME_PATH, current_pages, lifetime_pages,
                                     release_pages, url_path, weekend_pages)
from marquee.sources.store import materialize

# Fields of a weekend chart row, one per visible cell in page order.
WEEKEND_FIELDS = ("rank", "last_week", "title", "gross", "change_lastweek", "theaters",
                  "thtr_chg", "thtr_avg", "total_gross", "weeks", "distributor")
# Fields of a lifetime chart row, one per cell in page order.
LIFETIME_FIELDS = ("rank", "title", "lifetimegross", "year")

WEEKLY_COLUMNS = ("rank", "last_week", "filmid", "title", "gross", "change_lastweek",
                  "theaters", "thtr_chg", "thtr_avg", "total_gross", "weeks",
                  "distributor", "yr_week")
LIFETIME_COLUMNS = ("rank", "filmid", "title", "lifetimegross", "year")

WEEKEND_TOP_N = 10
FIRST_YEAR, LAST_YEAR = 1977, 2020
WEEKS_PER_YEAR = 53
LIFETIME_PAGE_ROWS = 200
# Answers that settle a page: it was fetched, or the site has none.
SETTLED_STATUS = (200, 404)


def _cut_pages(pages: DataFrame, *keep: str, top_n: int | None = None) -> DataFrame:
    """The latest fetch of each url: url, ``keep`` and ``rows``, the cells of every
    <tr> that holds a <td>.  Only the first ``top_n`` rows are cut."""
    rows = table_rows("html")
    if top_n is not None:
        rows = F.slice(rows, 1, top_n)
    return current_pages(pages.select("url", "fetched_at", *keep,
                                      F.transform(rows, row_cells).alias("rows")))


def _row_cells(cut: DataFrame, *keep: str) -> DataFrame:
    """One row per cell of cut pages: ``keep``, row_pos, cell_pos and the cell."""
    rows = cut.select(*keep, F.posexplode("rows").alias("_row", "_cells"))
    return rows.select(*keep, (F.col("_row") + 1).cast("int").alias("row_pos"),
                       F.posexplode("_cells").alias("_cell", "cell")).select(
        *keep, "row_pos", (F.col("_cell") + 1).cast("int").alias("cell_pos"), "cell")


def page_cells(pages: DataFrame) -> DataFrame:
    """Every <td> of every current page: url, row_pos, cell_pos, text, href, classes."""
    return _row_cells(_cut_pages(pages), "url").select(
        "url", "row_pos", "cell_pos",
        decode_text(F.col("cell.text")).alias("text"),
        decode_href(F.col("cell.href")).alias("href"),
        F.col("cell.classes").alias("classes"),
    )


def visible_weekend_cells(pages: DataFrame) -> DataFrame:
    """Cells of weekend pages without the class token ``hidden``, with their week;
    cell_pos keeps the position among all cells of the row."""
    cells = _row_cells(_cut_pages(weekend_pages(pages), "yr_week"), "url", "yr_week")
    return (cells.where(~F.col("cell.hidden"))
            .select("url", "yr_week", "row_pos", "cell_pos",
                    decode_text(F.col("cell.text")).alias("text"),
                    decode_href(F.col("cell.href")).alias("href")))


def week_labels(spark: SparkSession, first_year: int = FIRST_YEAR,
                last_year: int = LAST_YEAR) -> DataFrame:
    """``yr_week`` of weeks 1 to 53 of every year."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").alias("year"))
    weeks = years.select("year", F.explode(F.sequence(F.lit(1), F.lit(WEEKS_PER_YEAR)))
                         .alias("week"))
    return weeks.select(week_key("year", "week").alias("yr_week"))


def weekend_page_index(pages: DataFrame, first_year: int = FIRST_YEAR,
                       last_year: int = LAST_YEAR) -> DataFrame:
    """Every week label of the year range (weeks 1..53), with the url, fetch
    time and status of its current weekend page, or NULLs."""
    labels = week_labels(pages.sparkSession, first_year, last_year)
    # A week can be stored under several urls; its latest fetch counts.
    stored = weekend_pages(current_pages(pages)).groupBy("yr_week").agg(
        F.max(F.struct("fetched_at", "url", "status")).alias("page")).select(
        "yr_week", "page.url", "page.fetched_at", "page.status")
    return labels.join(stored, "yr_week", "left").select(
        "yr_week", "url", "fetched_at", "status")


def release_film_ids(pages: DataFrame, *keep: str) -> DataFrame:
    """Film id named by each current release page: the id in the first link
    to ``title/<id>/``; NULL when there is none.  ``keep`` names page columns to keep."""
    title_link = r"title/([^/?]+)/"
    title_links = F.filter(anchor_hrefs("html"), lambda h: h.rlike(title_link))
    named = release_pages(pages).withColumn(
        "filmid", F.regexp_extract(F.get(title_links, 0), title_link, 1))
    return current_pages(named).select(*keep, "release_id", "filmid")


def weekend_rows(pages: DataFrame, top_n: int | None = WEEKEND_TOP_N) -> DataFrame:
    """Chart rows of the current weekend pages, the first ``top_n`` per page
    (all when None), whatever their cell count.

    Columns: url, yr_week, row_pos, cells (visible cell count), release_id
    (from the first link of visible cell 3) and the eleven text fields.
    """
    cut = _cut_pages(weekend_pages(pages), "yr_week", top_n=top_n)
    rows = cut.select("url", "yr_week", F.posexplode("rows").alias("_pos", "_all")).withColumn(
        "_cells", F.filter("_all", lambda c: ~c["hidden"]))
    parsed = rows.select(
        "url", "yr_week", (F.col("_pos") + 1).cast("int").alias("row_pos"),
        F.size("_cells").cast("int").alias("cells"),
        link_segment(F.get("_cells", 2)["href"], "release/").alias("release_id"),
        decode_texts("_cells.text").alias("_texts"))
    fields = [F.get(F.col("_texts"), i).alias(name) for i, name in enumerate(WEEKEND_FIELDS)]
    return parsed.select("url", "yr_week", "row_pos", "cells", "release_id", *fields)


def resolve_weekend_rows(rows: DataFrame, release_ids: DataFrame) -> DataFrame:
    """Readable weekend rows (exactly 11 visible cells) typed as chart rows,
    with the film id of their release page.

    Release pages are reduced to one film id per release id first, so the
    join never repeats a chart row; adaptive execution broadcasts that side
    when it measures small and keeps a shuffle join when it does not.
    """
    ids = release_ids.groupBy("release_id").agg(F.min("filmid").alias("filmid"))
    good = rows.where(F.col("cells") == len(WEEKEND_FIELDS))
    joined = left_join_on_key(good, ids, key="release_id", spread_by=["url", "row_pos"])
    return joined.select(
        "url", "row_pos", "release_id",
        integer_of("rank").alias("rank"),
        "last_week", "filmid", "title", "gross", "change_lastweek", "theaters",
        "thtr_chg", "thtr_avg", "total_gross",
        integer_of("weeks", "smallint").alias("weeks"),
        F.regexp_replace("distributor", "\n", "").alias("distributor"),
        "yr_week",
    )


def chart_columns(resolved: DataFrame) -> DataFrame:
    """The 13 weekly chart columns of resolved weekend rows."""
    return resolved.select(*WEEKLY_COLUMNS)


def weekend_row_rejects(rows: DataFrame) -> DataFrame:
    """Weekend rows whose visible cell count is not 11."""
    return (rows.where(F.col("cells") != len(WEEKEND_FIELDS))
            .select(F.lit("weekend").alias("source"), "url", "row_pos", "cells",
                    F.lit("cell_count").alias("reason")))


def lifetime_page_range(pages: DataFrame) -> DataFrame:
    """Current lifetime pages: url, offset, has_rows and whether the page is
    used, i.e. lies before the first page without rows."""
    current = _lifetime_offsets(pages)
    first_empty = current.where(~F.col("has_rows")).agg(F.min("offset"))
    used = F.coalesce(F.col("offset") < first_empty.scalar(), F.lit(True))
    return current.select("url", "offset", "has_rows", used.alias("used"))


def _lifetime_offsets(pages: DataFrame) -> DataFrame:
    """url, offset, status and has_rows of the current lifetime pages."""
    return current_pages(lifetime_pages(pages).select(
        "url", "fetched_at", "offset", "status",
        (F.size(table_rows("html")) > 0).alias("has_rows")))


def lifetime_rows(pages: DataFrame) -> DataFrame:
    """Rows of the used lifetime pages with all their cells: url, row_pos,
    cells (count), filmid (from the first link of cell 2) and the four text fields.

    Every page is cut once: the rows are landed, with an empty row for a page that
    has none, and then tell which pages are used.
    """
    rows = _cut_pages(lifetime_pages(pages), "offset").select(
        "url", "offset", F.posexplode_outer("rows").alias("_pos", "_cells"))
    parsed = rows.select(
        "url", "offset", (F.col("_pos") + 1).cast("int").alias("row_pos"),
        F.size("_cells").cast("int").alias("cells"),
        link_segment(F.get("_cells", 1)["href"], "title/", "/").alias("filmid"),
        decode_texts("_cells.text").alias("_texts"))
    fields = [F.get(F.col("_texts"), i).alias(n) for i, n in enumerate(LIFETIME_FIELDS)]
    landed = materialize(parsed.select("url", "offset", "row_pos", "cells", "filmid", *fields),
                         "lifetime-rows")
    first_empty = landed.where(F.col("row_pos").isNull()).agg(F.min("offset"))
    return landed.where(F.col("row_pos").isNotNull() & F.coalesce(
        F.col("offset") < first_empty.scalar(), F.lit(True))).drop("offset")


def lifetime_chart(rows: DataFrame) -> DataFrame:
    """Lifetime rows with exactly four cells, typed; repeats stay."""
    return (rows.where(F.col("cells") == len(LIFETIME_FIELDS))
            .select("rank", "filmid", "title", "lifetimegross",
                    integer_of("year").alias("year")))


def lifetime_row_rejects(rows: DataFrame) -> DataFrame:
    """Lifetime rows whose cell count is not 4."""
    return (rows.where(F.col("cells") != len(LIFETIME_FIELDS))
            .select(F.lit("lifetime").alias("source"), "url", "row_pos", "cells",
                    F.lit("cell_count").alias("reason")))


def missing_release_pages(pages: DataFrame) -> DataFrame:
    """Release ids linked from any weekend chart row (no top-ten cut) that have
    no stored release page: release_id, first_week, links."""
    linked = (weekend_rows(pages, top_n=None)
              .where(F.col("release_id").isNotNull())
              .groupBy("release_id")
              .agg(F.min("yr_week").alias("first_week"),
                   F.count(F.lit(1)).alias("links")))
    stored = release_pages(pages).select("release_id")
    return linked.join(stored, "release_id", "left_anti")


def crawl_queue(pages: DataFrame) -> DataFrame:
    """Pages still to fetch: path and reason ('failed' if any fetch is stored, else 'new').

    Wanted are the weekend page of every week, the release page of every linked
    release, and the lifetime pages up to the first that is missing or empty.
    """
    page = F.lit(f"{LIFETIME_PATH}?offset=")
    settled = F.max(F.coalesce(F.col("status").isin(*SETTLED_STATUS), F.lit(False)))
    lifetime = _lifetime_offsets(pages).groupBy("offset").agg(
        settled.alias("settled"), F.min("has_rows").alias("has_rows"))
    read = lifetime.where("settled and has_rows").select("offset")
    # The next page to read is the first one that follows a read page and is not read itself.
    start = pages.sparkSession.range(1).select(F.col("id").alias("offset"))
    following = start.unionByName(read.where(F.col("offset") % LIFETIME_PAGE_ROWS == 0)
                                  .select((F.col("offset") + LIFETIME_PAGE_ROWS).alias("offset")))
    next_page = following.join(read, "offset", "left_anti").agg(F.min("offset").alias("offset"))

    linked = weekend_rows(pages, top_n=None).where(F.col("release_id").isNotNull())
    wanted = (
        week_labels(pages.sparkSession)
        .select(F.concat(F.lit("/weekend/"), "yr_week", F.lit("/")).alias("path"))
        .unionByName(linked.select("release_id").distinct().select(
            F.concat(F.lit("/release/"), "release_id", F.lit("/")).alias("path")))
        .unionByName(next_page.select(F.concat(page, F.col("offset").cast("string")).alias("path"))))
    stored = (current_pages(pages).groupBy(url_path(F.col("url")).alias("path")).agg(settled.alias("settled"))
              .unionByName(lifetime.select(
                  F.concat(page, F.col("offset").cast("string")).alias("path"), "settled")))
    return (wanted.join(stored, "path", "left")
            .where(~F.coalesce("settled", F.lit(False)))
            .select("path", F.when(F.col("settled").isNull(), "new").otherwise("failed")
                    .alias("reason")))
