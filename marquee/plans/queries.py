"""Every query of the library as a function of (spark, base_dir).

``base_dir`` is a folder holding the input tables as ``<name>.parquet``
(chart_pages, title_basics, title_crew, title_ratings, name_basics,
review_messages).  Each function returns a DataFrame over the whole tables;
the ones that land, publish or stream write below the session's shared
folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog as C
from marquee.operators import extract as X
from marquee.operators import ratings as R
from marquee.operators import report as RP
from marquee.operators import views as V
from marquee.functions.columns import chart_key
from marquee.plans import jobs, updates
from marquee.plans.data import FilmData
from marquee.session import fresh_dir
from marquee.sources.files import (DUMP_HEADERS, read_chart_csv, read_dump_tsv,
                                   write_chart_csv, write_dump_tsv)
from marquee.sources.serving import chart_cells_to_rows, publish, rows_to_cells
from marquee.sources.store import materialize
from marquee.sources.tables import table_glob
from marquee.streaming.reviews import (StreamFolders, message_file_stream, read_receipts,
                                       read_review_totals, run_until_caught_up, score_spread,
                                       start_review_quarantine, start_review_receipts,
                                       start_review_totals, start_score_spread)
from marquee.streaming.reviews import live_ratings as stream_live_ratings


# -- catalog ---------------------------------------------------------------

def typed_title_basics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The title dump typed: header rows dropped, \\N read as NULL."""
    return FilmData(spark, base_dir).titles


def typed_title_crew(spark: SparkSession, base_dir: str) -> DataFrame:
    """The crew dump typed: header rows dropped, \\N read as NULL."""
    return FilmData(spark, base_dir).crew


def typed_title_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ratings dump typed: exact one-decimal mean and integer votes."""
    return FilmData(spark, base_dir).ratings


def typed_name_basics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person dump typed: header rows dropped, \\N read as NULL."""
    return FilmData(spark, base_dir).names


def non_adult_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles not flagged adult (an unknown flag counts as adult)."""
    return C.non_adult_titles(FilmData(spark, base_dir).titles)


def rated_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-adult titles with a ratings row, with mean rating and votes."""
    return FilmData(spark, base_dir).rated


def crew_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """First three director and writer ids of every title."""
    return C.crew_slots(FilmData(spark, base_dir).crew)


def crew_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person names in the six crew slots of every title."""
    d = FilmData(spark, base_dir)
    return C.crew_names(d.crew, d.names)


def title_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rated non-adult titles with crew names."""
    return FilmData(spark, base_dir).details


def crew_credit_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directors and writers of every rated title as readable lists."""
    return C.crew_credit_lists(FilmData(spark, base_dir).details)


def crew_distances(spark: SparkSession, base_dir: str, person: str | None = None) -> DataFrame:
    """How many shared titles separate every director and writer from one person
    (default: the one with the most titles)."""
    d = FilmData(spark, base_dir)
    return C.crew_distances(d.crew, d.names, person)


# -- pages and charts ------------------------------------------------------

def page_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every table cell of the current pages."""
    return X.page_cells(FilmData(spark, base_dir).pages)


def visible_weekend_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible cells of the weekend pages, with their week."""
    return X.visible_weekend_cells(FilmData(spark, base_dir).pages)


def weekend_page_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every week from 1977 to 2020 with its stored weekend page, if any."""
    return X.weekend_page_index(FilmData(spark, base_dir).pages)


def release_film_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film id named by each stored release page."""
    return FilmData(spark, base_dir).release_ids


def full_weekend_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every readable row of every weekend page, with no top-ten cut."""
    return FilmData(spark, base_dir, weekend_top_n=None).chart


def weekend_release_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Release link and resolved film id of each kept weekend chart row."""
    return FilmData(spark, base_dir).resolved_rows.select(
        "yr_week", "row_pos", "release_id", "filmid")


def chart_row_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekend and lifetime chart rows that cannot be read (wrong cell count)."""
    d = FilmData(spark, base_dir)
    return X.weekend_row_rejects(d.weekend_rows).unionByName(
        X.lifetime_row_rejects(d.lifetime_rows))


def lifetime_page_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime pages and whether each counts (before the first empty page)."""
    return X.lifetime_page_range(FilmData(spark, base_dir).pages)


def missing_release_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Release ids linked from weekend charts whose page is not stored."""
    return X.missing_release_pages(FilmData(spark, base_dir).pages)


def crawl_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart pages that a crawl must still fetch, or fetch again."""
    return X.crawl_queue(FilmData(spark, base_dir).pages)


# -- views -----------------------------------------------------------------

def chart_with_lifetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly chart rows with their film's all-time rank and gross."""
    d = FilmData(spark, base_dir)
    return V.chart_with_lifetime(d.chart, d.lifetime)


def opening_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """First charted week of every chart title and film id."""
    return FilmData(spark, base_dir).openings


def film_key_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Openings that publish no film key, with the reason."""
    return FilmData(spark, base_dir).film_key_rejects


def film_chart_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each chart title and film's run in the weekly top ten."""
    return V.film_chart_runs(FilmData(spark, base_dir).chart)


def opening_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank, gross and theaters of each published film in its opening week."""
    d = FilmData(spark, base_dir)
    return V.opening_ranks(d.key_winners, d.chart)


def unmatched_chart_films(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charted film ids without catalog facts, with the reason."""
    d = FilmData(spark, base_dir)
    return V.unmatched_chart_films(d.chart, d.titles, d.ratings)


def chart_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched chart rows with a key sorting by week, then rank."""
    return V.chart_keys(FilmData(spark, base_dir).enriched)


def film_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published film keys numbered in byte order, for a picker."""
    return RP.film_list(FilmData(spark, base_dir).film_keys)


def number_one_reigns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unbroken runs of weeks that a title spent at number one."""
    return V.number_one_reigns(FilmData(spark, base_dir).chart)


def recovered_film_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film ids of chart rows without one, from the same title elsewhere in the charts."""
    d = FilmData(spark, base_dir, weekend_top_n=None)
    return V.recovered_film_ids(d.chart, d.lifetime)


def director_filmographies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every director's charted films in order of opening."""
    d = FilmData(spark, base_dir)
    winners = d.key_winners
    return V.director_filmographies(winners, d.crew, d.names, d.chart, d.lifetime)


def ordered_openings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every opening numbered in byte order of title and film id."""
    return RP.numbered(FilmData(spark, base_dir).openings, "title", "filmid")


def yearly_box_office(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films of every year ranked by the gross of their weekends."""
    d = FilmData(spark, base_dir, weekend_top_n=None)
    return V.yearly_box_office(d.chart, d.lifetime)


def chart_continuity_faults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart rows whose last-week rank the chart of the week before doesn't bear out."""
    return V.chart_continuity_faults(FilmData(spark, base_dir, weekend_top_n=None).chart)


# -- reviews and ratings ---------------------------------------------------

def parsed_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countable review messages, one row per message."""
    return FilmData(spark, base_dir).reviews


def review_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review messages that cannot be counted, with the reason."""
    return R.review_rejects(FilmData(spark, base_dir).messages)


def review_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of scores and number of reviews per film key."""
    return FilmData(spark, base_dir).review_totals


def misnamed_review_films(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews that miss their film's key only by letter case or spaces."""
    d = FilmData(spark, base_dir)
    return V.misnamed_review_films(d.review_totals, d.film_keys)


def live_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seed counters plus all counted reviews, per film key."""
    return FilmData(spark, base_dir).live


def rating_display(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live mean rating to one decimal and votes with separators."""
    return R.rating_display(FilmData(spark, base_dir).live)


def chart_with_live_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched chart rows with the live rating of their own film key."""
    d = FilmData(spark, base_dir)
    return RP.chart_with_live_ratings(d.enriched, d.live)


# -- the report and lookups ------------------------------------------------

def opening_weekend_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opening-weekend top-ten chart of every published film."""
    d = FilmData(spark, base_dir)
    return RP.opening_weekend_report(d.film_keys, d.enriched, d.live)


def first_film_key(d: FilmData):
    """The first published film key in byte order (what a picker lists first),
    as a scalar subquery: the default film of the single-film lookups."""
    return d.film_keys.agg(F.min("film_key")).scalar()


def opening_weekend_report_for_film(spark: SparkSession, base_dir: str,
                                    film: str | None = None) -> DataFrame:
    """Opening-weekend report for one film key (default: the first listed).

    The film's week comes first; only that week's chart rows are enriched, and
    only the counters of their films are added up."""
    d = FilmData(spark, base_dir)
    key = F.lit(film) if film is not None else first_film_key(d)
    request = d.film_keys.where(F.col("film_key") == key)
    found = request.first()
    chart = materialize(d.week(F.lit(found.yr_week if found else None)), "week-chart")
    live = RP.live_of(chart, d.seed, d.review_totals)
    return RP.opening_weekend_report(request, chart, live)


def published_film_report(spark: SparkSession, base_dir: str,
                          film: str | None = None) -> DataFrame:
    """Opening-weekend report for one film key (default: the first listed) from
    the published serving tables alone, after publishing them."""
    d = FilmData(spark, base_dir)
    root = fresh_dir(spark, "serving")
    tables = jobs.publish_views(spark, jobs.batch_build(spark, _raw_tables(d), f"{root}/batch"),
                                f"{root}/tables")
    publish(spark, d.review_totals, f"{root}/tables", RP.REVIEW_TOTALS, "film_key")
    if film is None:
        film = tables["film_keys"].agg(F.min("film_key")).first()[0]
    return RP.served_report_for_film(spark, f"{root}/tables", film)


def film_week_lookup(spark: SparkSession, base_dir: str,
                     film: str | None = None) -> DataFrame:
    """Opening week and display label of one film key (default: first listed)."""
    d = FilmData(spark, base_dir)
    key = F.lit(film) if film is not None else first_film_key(d)
    return RP.film_week_lookup(d.film_keys, key)


def film_rating_lookup(spark: SparkSession, base_dir: str,
                       film: str | None = None) -> DataFrame:
    """Current display rating of one film key (default: first listed)."""
    d = FilmData(spark, base_dir)
    key = F.lit(film) if film is not None else first_film_key(d)
    return RP.lookup(R.rating_display(d.live), "film_key", key)


def week_chart_lookup(spark: SparkSession, base_dir: str,
                      week: str | None = None) -> DataFrame:
    """Enriched chart rows of one week by key prefix (default: the first week)."""
    d = FilmData(spark, base_dir)
    if week is None:
        week = d.chart.agg(F.min("yr_week")).first()[0]
    return RP.week_chart_lookup(V.chart_keys(d.week(F.lit(week))), week)


# -- jobs that write -------------------------------------------------------

def _raw_tables(d: FilmData) -> dict[str, DataFrame]:
    return {n: d.raw(n) for n in ("chart_pages", *jobs.CATALOG_TABLES)}


def weekend_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-ten rows of every weekend page with film ids; unreadable rows are
    written aside as rejects."""
    d = FilmData(spark, base_dir)
    return jobs.extract_weekend_chart(d.raw("chart_pages"), fresh_dir(spark, "weekend-chart"))


def lifetime_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time gross chart rows of the used lifetime pages; unreadable rows
    are written aside as rejects."""
    d = FilmData(spark, base_dir)
    return jobs.extract_lifetime_chart(d.raw("chart_pages"), fresh_dir(spark, "lifetime-chart"))


def load_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and write the four catalog tables; (table, rows)."""
    d = FilmData(spark, base_dir)
    return jobs.load_catalog(spark, _raw_tables(d), fresh_dir(spark, "catalog"))


def land_charts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract, stage and write the weekly and lifetime chart tables;
    (table, rows, rejects)."""
    d = FilmData(spark, base_dir)
    return jobs.land_charts(spark, d.raw("chart_pages"), fresh_dir(spark, "charts"))


def build_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest, then build and write the three views and the key rejects; (view, rows)."""
    d = FilmData(spark, base_dir)
    root = fresh_dir(spark, "batch")
    jobs.load_catalog(spark, _raw_tables(d), f"{root}/catalog")
    jobs.land_charts(spark, d.raw("chart_pages"), f"{root}/charts")
    weekly, lifetime = jobs.read_charts(spark, f"{root}/charts")
    return jobs.build_views(spark, weekly, lifetime, jobs.read_catalog(spark, f"{root}/catalog"),
                            f"{root}/views")


def publish_serving_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the views and publish them as key-sorted serving tables into an
    empty serving folder; (table, rows)."""
    d = FilmData(spark, base_dir)
    root = fresh_dir(spark, "serving")
    views = jobs.batch_build(spark, _raw_tables(d), f"{root}/batch")
    published = jobs.publish_views(spark, views, f"{root}/tables")
    return jobs.union_all([df.agg(F.count(F.lit(1)).alias("rows"))
                        .select(F.lit(name).alias("table"), "rows")
                        for name, df in published.items()])


def enriched_weekly_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every weekly chart row with lifetime figures, catalog facts and crew
    names, written as the combined chart view."""
    return materialize(FilmData(spark, base_dir).enriched, "box-office-combined")


def film_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published film keys with their opening week, written as a view; openings
    without a key are written aside as rejects."""
    d = FilmData(spark, base_dir)
    root = fresh_dir(spark, "film-keys")
    d.film_key_rejects.write.mode("overwrite").parquet(f"{root}/rejects")
    return materialize(d.film_keys, "film-keys", f"{root}/film_keys")


def rating_seed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Additive rating counters of every published film, written as a view."""
    return materialize(FilmData(spark, base_dir).seed, "ratings")


def daily_chart_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart rows that each day of the crawl added, removed or changed, from applying
    the stored pages day by day to a stored chart."""
    pages, root = FilmData(spark, base_dir).raw("chart_pages"), fresh_dir(spark, "daily-chart")
    for day in updates.days_of(pages, "fetched_at"):
        updates.apply_day(spark, pages, root, day)
    return updates.chart_changes(spark, root)


def _chart_rows_for_cells(d: FilmData) -> DataFrame:
    return d.enriched.withColumn("chart_key", chart_key("yr_week", "rank")).select(
        "chart_key", *V.ENRICHED_COLUMNS)


def export_serving_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chart, film key and rating views as sparse family:column cells."""
    d = FilmData(spark, base_dir)
    chart = rows_to_cells(_chart_rows_for_cells(d), "chart", "chart_key", "films",
                          counters=("num_votes",))
    keys = rows_to_cells(d.film_keys, "film_keys", "film_key", "titles")
    seed = rows_to_cells(d.seed, "ratings", "film_key", "ratings",
                         counters=("total_score", "num_votes"))
    return chart.unionByName(keys).unionByName(seed)


def cells_to_chart_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart rows rebuilt from the exported chart cells, one per chart key."""
    d = FilmData(spark, base_dir)
    rows = _chart_rows_for_cells(d)
    cells = rows_to_cells(rows, "chart", "chart_key", "films", counters=("num_votes",))
    schema = rows.drop("chart_key").schema
    return chart_cells_to_rows(cells, schema).select("chart_key", *V.ENRICHED_COLUMNS)


def chart_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekly chart written as headerless quoted CSV and read back."""
    chart = FilmData(spark, base_dir).chart
    path = fresh_dir(spark, "weekly-csv")
    write_chart_csv(chart, path)
    return read_chart_csv(spark, path, jobs.WEEKLY_SCHEMA)


def catalog_tsv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed titles written as a tab-separated dump and read back typed."""
    titles = FilmData(spark, base_dir).titles
    as_text = titles.select(
        "filmid", "titletype", "primarytitle", "originaltitle",
        F.when(F.col("adult"), "1").when(~F.col("adult"), "0").alias("adult"),
        F.col("startyear").cast("string"), "endyear",
        F.col("runtime_min").cast("string"), "genres")
    path = fresh_dir(spark, "title-dump")
    write_dump_tsv(as_text, path, DUMP_HEADERS["title_basics"])
    raw = read_dump_tsv(spark, path, len(DUMP_HEADERS["title_basics"]))
    return C.typed_title_basics(raw)


def encode_review_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted reviews encoded as the web form's JSON messages and appended to
    a topic folder."""
    reviews = FilmData(spark, base_dir).reviews
    path = fresh_dir(spark, "review-topic")
    R.encode_reviews(reviews).write.mode("append").parquet(path)
    return spark.read.parquet(path)


# -- streams ---------------------------------------------------------------

def _message_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return message_file_stream(spark, table_glob(base_dir, "review_messages"))


def running_review_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running review totals per film key, kept by a checkpointed stream over
    the review topic; the totals after all messages are processed."""
    folders = StreamFolders(fresh_dir(spark, "review-stream"))
    run_until_caught_up([start_review_totals(_message_stream(spark, base_dir), folders)])
    return read_review_totals(spark, folders)


def live_ratings_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live rating counters: the published seed plus streamed review totals,
    with rejected messages quarantined; the counters after all messages."""
    folders = StreamFolders(fresh_dir(spark, "live-ratings"))
    stream = _message_stream(spark, base_dir)
    run_until_caught_up([start_review_totals(stream, folders),
                         start_review_quarantine(stream, folders)])
    seed = materialize(FilmData(spark, base_dir).seed, "ratings", f"{folders.root}/seed")
    return stream_live_ratings(spark, seed, folders)


def review_receipts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """A receipt line per counted review, written and printed batch by batch."""
    folders = StreamFolders(fresh_dir(spark, "review-receipts"))
    run_until_caught_up([start_review_receipts(_message_stream(spark, base_dir), folders)])
    return read_receipts(spark, folders)


def score_spread_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every film's votes for each score from 1 to 10 and the median score, kept as
    the state of a checkpointed stream; as they are after all messages."""
    folders = StreamFolders(fresh_dir(spark, "score-spread"))
    run_until_caught_up([start_score_spread(_message_stream(spark, base_dir), folders)])
    return score_spread(spark, folders)


# -- added analyses --------------------------------------------------------

def review_activity_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews, score total and mean per film key and day."""
    return R.review_activity_daily(FilmData(spark, base_dir).reviews)


def distributor_weekly_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distributor's share of every week's charted weekend gross."""
    return V.distributor_weekly_share(FilmData(spark, base_dir).chart)


def chart_run_gross(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekend gross over each film's charted weeks next to its all-time gross."""
    d = FilmData(spark, base_dir)
    return V.chart_run_gross(d.chart, d.lifetime)


def weekly_holdovers(spark: SparkSession, base_dir: str) -> DataFrame:
    """New entries and holdovers of every weekly chart, with their gross."""
    return V.weekly_holdovers(FilmData(spark, base_dir).chart)


def film_weekly_trajectory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each film's weekly rank and gross next to its previous charted week."""
    return V.film_weekly_trajectory(FilmData(spark, base_dir).chart)
