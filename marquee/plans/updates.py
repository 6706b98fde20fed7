"""Keeping stored results current, at the cost of what changed.

``apply_day`` brings the stored weekly chart up to date with one day of a crawl,
``refresh_reports`` the stored opening-weekend reports with one day of reviews.
Both write only changed rows, in one publish for all their tables, so readers
see the results after one whole day.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import film_key
from marquee.operators import extract as X
from marquee.operators import ratings as R
from marquee.operators import report as RP
from marquee.operators.joins import left_join_on_key
from marquee.operators.pages import current_pages, pages_to_cut, weekend_pages
from marquee.sources.serving import Publication, Published, publish_changes, publish_together
from marquee.sources.store import materialize

# -- the weekly chart, day by day ----------------------------------------------

CHART, PAGES, CHANGES = "weekly_chart", "pages", "chart_changes"
CHART_FIELDS = [c for c in X.WEEKLY_COLUMNS if c != "yr_week"]
CHANGE_COLUMNS = ["day", "yr_week", "row_pos", "change", *CHART_FIELDS]


def of_day(column: str, day: dt.date) -> Column:
    """True for times on one date; as a range, which scans can use to skip data."""
    return (F.col(column) >= F.lit(day)) & (F.col(column) < F.lit(day + dt.timedelta(days=1)))


def days_of(rows: DataFrame, column: str) -> list[dt.date]:
    """The dates in a column of times, in order: one for each day that data came in."""
    return [r[0] for r in rows.select(F.to_date(column).alias("day")).distinct()
            .orderBy("day").collect()]


def _new_pages(fetched: DataFrame, known: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The day's chart pages that are newer than the known fetch of their url (url,
    fetched_at, and the week or the release and film they are about), and the weekend rows."""
    fetched = pages_to_cut(fetched)
    weekends = weekend_pages(current_pages(fetched)).select("url", "fetched_at", "yr_week")
    releases = X.release_film_ids(fetched, "url", "fetched_at")
    pages = weekends.unionByName(releases, allowMissingColumns=True)
    if known is not None:
        seen = known.select("url", F.col("fetched_at").alias("_seen"))
        pages = pages.join(seen, "url", "left").where(
            F.coalesce(F.col("_seen") < F.col("fetched_at"), F.lit(True))).drop("_seen")
    pages = materialize(pages, "new-pages")
    rows = X.weekend_rows(fetched).join(pages.select("url"), "url", "left_semi")
    return pages, materialize(rows, "new-rows")


def apply_day(spark: SparkSession, pages: DataFrame, root: str, day: dt.date) -> None:
    """Bring the chart stored under ``root`` up to date with the pages fetched on one day.

    Only that day's pages are cut.  A chart row can change because its weekend
    page was fetched again, or because the page of its release came in later.
    The changes are kept too, see ``chart_changes``.  Applying a day again
    changes nothing.
    """
    stored = Published(spark, root)
    known = stored.read(PAGES)
    new_pages, new_rows = _new_pages(pages.where(of_day("fetched_at", day)), known)
    films = new_pages if known is None else known.join(
        new_pages.select("url"), "url", "left_anti").unionByName(new_pages)
    films = films.where(F.col("release_id").isNotNull()).select("release_id", "filmid")
    after = X.resolve_weekend_rows(new_rows, films).drop("url")

    if known is None:
        before = after.limit(0)
    else:
        weeks = new_pages.select("yr_week").where(F.col("yr_week").isNotNull()).distinct()
        relinked = films.join(new_pages.select("release_id"), "release_id", "left_semi").groupBy(
            "release_id").agg(F.struct(F.min("filmid").alias("filmid")).alias("_film"))
        marked = left_join_on_key(
            stored.read(CHART).drop("place").join(
                weeks.withColumn("_again", F.lit(True)), "yr_week", "left"),
            relinked, key="release_id", spread_by=["yr_week", "row_pos"])
        touched = materialize(marked.where("_again or _film is not null"), "touched-rows")
        before = touched.drop("_again", "_film")
        after = after.unionByName(touched.where("_again is null").withColumn(
            "filmid", F.col("_film.filmid")).drop("_again", "_film"))

    def as_row(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("yr_week", "row_pos", F.struct(*CHART_FIELDS).alias(name),
                           F.struct("release_id").alias(f"{name}_link"))

    both = as_row(before, "old").join(as_row(after, "new"), ["yr_week", "row_pos"], "full")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    place = F.format_string("%s#%09d", "yr_week", "row_pos")
    changed = materialize(both.withColumn("change", change).where(
        F.col("change").isNotNull() | ~F.col("old_link").eqNullSafe(F.col("new_link"))).select(
        place.alias("place"), "yr_week", "row_pos", "change", "new.*", "new_link.release_id"),
        "changed-rows")
    gone = F.coalesce(F.col("change") == "removed", F.lit(False))
    log = changed.where(F.col("change").isNotNull()).select(
        F.concat(F.lit(f"{day} "), "place").alias("day_place"), F.lit(day).alias("day"),
        *CHANGE_COLUMNS[1:])
    publish_changes(spark, {
        CHART: Publication(changed.where(~gone).drop("change"), "place",
                           removed=changed.where(gone), format="orc"),
        PAGES: Publication(new_pages, "url"),
        CHANGES: Publication(log, "day_place"),
    }, root)


def stored_chart(spark: SparkSession, root: str) -> DataFrame:
    """The weekly chart as it is after the last day that was applied."""
    return Published(spark, root).read(CHART).select(*X.WEEKLY_COLUMNS)


def chart_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every chart row that a day added, removed or changed, as it was afterwards."""
    return Published(spark, root).read(CHANGES).select(*CHANGE_COLUMNS)


# -- opening-weekend reports ---------------------------------------------------

REPORTS, COUNTERS, COUNTED_DAYS = "reports", "counters", "counted_days"
REFRESH_COLUMNS = ("filmname", "week", "rank", "title", "old_avg_rating", "old_num_votes",
                   "avg_rating", "num_votes")


def _by_film(report: DataFrame) -> Publication:
    """One row for each film's report, which holds the rows of one weekend's chart."""
    rows = F.collect_list(F.struct(*RP.REPORT_COLUMNS[1:])).alias("rows")
    return Publication(report.groupBy("filmname").agg(rows), "filmname")


def store_reports(spark: SparkSession, report: DataFrame, live: DataFrame, root: str) -> None:
    """Store the report of every film together with the counters its ratings show.

    The report is made from ``live`` too, so the counters are kept on disk until both
    are written, and all reviews are added up once.
    """
    live.persist(StorageLevel.DISK_ONLY)
    try:
        reports = _by_film(report)
        # Publishing reads its rows more than once.
        reports.rows = materialize(reports.rows, "new-reports")
        publish_together(spark, {REPORTS: reports, COUNTERS: Publication(live, "film_key")}, root)
    finally:
        live.unpersist()


def stored_reports(spark: SparkSession, root: str) -> DataFrame:
    """The stored report, with the columns and rows of ``opening_weekend_report``."""
    return Published(spark, root).read(REPORTS).select("filmname", F.inline("rows"))


def refresh_reports(spark: SparkSession, reviews: DataFrame, root: str,
                    day: dt.date) -> DataFrame:
    """Count one day's reviews (film_key, review) in the stored reports.

    Only the reports that list a reviewed film are written anew.  Returns their
    rows of reviewed films with the rating before and after.  A day counts once:
    refreshing again gives no rows and changes nothing.
    """
    stored = Published(spark, root)
    if COUNTED_DAYS in stored.layers and stored.rows(COUNTED_DAYS, [str(day)]).first():
        reviews = reviews.limit(0)
    new = materialize(R.review_totals(reviews), "new-totals")
    old = stored.read(COUNTERS).join(new.select("film_key"), "film_key", "left_semi")
    counters = materialize(R.live_ratings(old, new), "new-counters")
    shown = R.rating_display(counters).select(
        "film_key", F.struct("avg_rating", "num_votes").alias("_new"))

    rows = stored.read(REPORTS).select("filmname", F.inline("rows")).withColumn(
        "film_key", film_key("title", "startyear"))
    films = rows.join(new, "film_key", "left_semi").select("filmname").distinct()
    redone = materialize(left_join_on_key(
        rows.join(films, "filmname", "left_semi"), shown, key="film_key",
        spread_by=["filmname", "rank"]), "redone-reports")
    rated = {c: F.coalesce(f"_new.{c}", c) for c in ("avg_rating", "num_votes")}
    if redone.isEmpty() and counters.isEmpty():
        return redone.select(*[F.lit(None).cast("string").alias(c) if c.startswith("old_") else c
                               for c in REFRESH_COLUMNS])
    publish_changes(spark, {
        REPORTS: _by_film(redone.withColumns(rated)),
        COUNTERS: Publication(counters, "film_key"),
        COUNTED_DAYS: Publication(spark.createDataFrame([(str(day),)], "day string"), "day"),
    }, root)
    return redone.where(F.col("_new").isNotNull()).withColumns(
        {f"old_{c}": F.col(c) for c in rated}).withColumns(rated).select(*REFRESH_COLUMNS)
