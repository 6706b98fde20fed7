"""Results kept current day by day equal those computed anew."""

import datetime as dt
import random

from pyspark.sql import functions as F

from marquee.operators import ratings as R
from marquee.operators import report as RP
from marquee.plans import queries as Q
from marquee.plans import updates as U
from marquee.plans.data import FilmData
from marquee.sources.serving import Published
from marquee.sources.tables import read_table
from tests.conftest import as_bag
from tests.test_extract import SITE, page, weekend_row


def test_applying_all_days_gives_the_weekend_chart(spark, sf001, tmp_path):
    pages = read_table(spark, sf001, "chart_pages")
    days = U.days_of(pages, "fetched_at")
    for day in days:
        U.apply_day(spark, pages, str(tmp_path), day)
    assert as_bag(U.stored_chart(spark, str(tmp_path)).collect()) == as_bag(
        Q.weekend_chart(spark, sf001).collect())

    # All changes, applied in turn to an empty table, give the chart as well.
    chart = {}
    for r in sorted(U.chart_changes(spark, str(tmp_path)).collect(), key=lambda r: r.day):
        place = (r.yr_week, r.row_pos)
        assert (r.change == "added") == (place not in chart)
        chart[place] = tuple(r[c] for c in U.X.WEEKLY_COLUMNS)
        if r.change == "removed":
            del chart[place]
    assert as_bag(chart.values()) == as_bag(U.stored_chart(spark, str(tmp_path)).collect())

    version = Published(spark, str(tmp_path)).last_version
    U.apply_day(spark, pages, str(tmp_path), days[-1])
    assert Published(spark, str(tmp_path)).last_version == version


def test_changes_of_each_day(spark, tmp_path):
    def fetched(day, path, html):
        return (f"{SITE}/{path}", dt.datetime(2020, 12, day, 23, 59), 200, html)

    first = [weekend_row(i, f"Film {i}", f"rl{i}") for i in (1, 2, 3)]
    week = "weekend/1999W21/"
    pages = spark.createDataFrame([
        fetched(1, week, page(first)), fetched(2, "release/rl2/", '<a href="/title/tt2/">2</a>'),
        fetched(3, week, page(first)), fetched(4, week, page([first[0], first[2]])),
        fetched(5, "release/rl2/", '<a href="/title/tt9/">2</a>')],
        "url string, fetched_at timestamp_ntz, status int, html string")
    for day in U.days_of(pages, "fetched_at"):
        U.apply_day(spark, pages, str(tmp_path), day)
    got = sorted((r.day.day, r.row_pos, r.change, r["rank"], r.filmid)
                 for r in U.chart_changes(spark, str(tmp_path)).collect())
    assert got == [(1, 1, "added", 1, None), (1, 2, "added", 2, None), (1, 3, "added", 3, None),
                   (2, 2, "changed", 2, "tt2"), (4, 2, "changed", 3, None),
                   (4, 3, "removed", None, None)]


def test_refreshed_reports_equal_new_ones(spark, sf0001, tmp_path):
    d, root = FilmData(spark, sf0001), str(tmp_path)
    day = F.to_date("sent_at")
    last = d.reviews.agg(F.max(day)).first()[0]
    new = d.reviews.where(day == F.lit(last))
    live = R.live_ratings(d.seed, R.review_totals(d.reviews.where(day < F.lit(last))))
    before = RP.opening_weekend_report(d.film_keys, d.enriched, live)
    U.store_reports(spark, before, live, root)
    assert as_bag(U.stored_reports(spark, root).collect()) == as_bag(before.collect())

    rows = U.refresh_reports(spark, new, root, last).collect()
    after = Q.opening_weekend_report(spark, sf0001).collect()
    assert as_bag(U.stored_reports(spark, root).collect()) == as_bag(after)
    reviewed = {r.film_key for r in new.collect()}
    old = {(r.filmname, r["rank"], r.title): (r.avg_rating, r.num_votes) for r in before.collect()}
    expected = [(r.filmname, r.week, r["rank"], r.title, *old[r.filmname, r["rank"], r.title],
                 r.avg_rating, r.num_votes) for r in after
                if f"{r.title} ({r.startyear})" in reviewed]
    assert rows and as_bag(rows) == as_bag(expected)

    version = Published(spark, root).last_version
    assert U.refresh_reports(spark, new, root, last).count() == 0
    assert Published(spark, root).last_version == version


def test_stored_reports_show_the_stored_counters(spark, sf0001, tmp_path):
    # Votes made up for the test, others each time they are computed.
    votes = F.udf(lambda: random.randrange(1, 10**9), "bigint").asNondeterministic()
    d, root = FilmData(spark, sf0001), str(tmp_path)
    live = d.seed.select("film_key", "total_score", votes().alias("num_votes"))
    U.store_reports(spark, RP.opening_weekend_report(d.film_keys, d.enriched, live), live, root)
    stored = {r.film_key: f"{r.num_votes:,}"
              for r in Published(spark, root).read(U.COUNTERS).collect()}
    shown = {f"{r.title} ({r.startyear})": r.num_votes
             for r in U.stored_reports(spark, root).collect() if r.num_votes is not None}
    assert shown and shown.items() <= stored.items()
