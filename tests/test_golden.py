"""A small hand-built catalog, chart and review topic run through keys, seeds,
live ratings and the opening-weekend report.  All names are made up."""

from decimal import Decimal

import pytest

from marquee.operators import catalog as C
from marquee.operators import ratings as R
from marquee.operators import report as RP
from marquee.functions.columns import chart_key
from marquee.operators import views as V

N = "\\N"


@pytest.fixture(scope="module")
def golden(spark):
    names = spark.createDataFrame(
        [("nconst", "primaryName", "b", "d", "p", "k"),
         ("nm01", "Ada Vale", N, N, N, N), ("nm02", "Bo Reyes", N, N, N, N),
         ("nm03", "Cy Okafor", N, N, N, N), ("nm04", "Di Lund", N, N, N, N)],
        "id string, name string, birthyear string, deathyear string, profession string, "
        "knownfor string")
    titles = spark.createDataFrame(
        [("tconst", "titleType", "p", "o", "isAdult", "startYear", "e", "r", "g"),
         ("tt01", "movie", "Harbor Lights", "Harbor Lights", "0", "1999", N, "100", "Drama"),
         ("tt02", "movie", "Salt Road", "Salt Road", "0", "1999", N, "90", N),
         ("tt03", "movie", "Quiet Field", "Quiet Field", "0", "1999", N, N, N),
         ("tt04", "movie", "After Dark", "After Dark", "1", "1999", N, N, N),
         ("tt05", "movie", "Salt Road", "Salt Road", "0", "1999", N, N, N),
         ("tt06", "movie", "No Year", "No Year", "0", N, N, N, N)],
        "filmid string, titletype string, primarytitle string, originaltitle string, "
        "adult string, startyear string, endyear string, runtime_min string, genres string")
    ratings = spark.createDataFrame(
        [("tconst", "averageRating", "numVotes"), ("tt01", "8.2", "100"),
         ("tt02", "7.3", "15"), ("tt04", "5.0", "10"), ("tt05", "6.0", "20"),
         ("tt06", "4.0", "5")],
        "filmid string, avg_rating string, num_votes string")
    crew = spark.createDataFrame(
        [("tconst", "directors", "writers"), ("tt01", "nm01,nm02,nm03,nm04", "nm04"),
         ("tt02", "nm02,nm99,nm03", N), ("tt03", "nm01", "nm01"), ("tt04", "nm01", N),
         ("tt05", "nm04", N), ("tt06", N, "nm03")],
        "filmid string, directors string, writers string")
    chart_rows = [("1999W20", 1, "tt02", "Salt Road"), ("1999W20", 2, "tt04", "After Dark"),
                  ("1999W21", 1, "tt01", "Harbor Lights"), ("1999W21", 2, "tt02", "Salt Road"),
                  ("1999W21", 3, "tt03", "Quiet Field"), ("1999W21", 10, "tt06", "No Year"),
                  ("1999W30", 1, "tt05", "Salt Road"),
                  ("2009W05", 1, "tt01", "Harbor Lights Re-release")]
    chart = spark.createDataFrame(
        [(r, None, f, t, None, None, None, None, "$1", None, None, "Dist", w)
         for w, r, f, t in chart_rows],
        "rank bigint, last_week string, filmid string, title string, gross string, "
        "change_lastweek string, theaters string, thtr_chg string, thtr_avg string, "
        "total_gross string, weeks smallint, distributor string, yr_week string")
    lifetime = spark.createDataFrame(
        [("1,204", "tt01", "Harbor Lights", "$70,100,200", 1999)],
        "rank string, filmid string, title string, lifetimegross string, year bigint")
    # Review messages made up for the test; the last three cannot be counted.
    values = ['{"film":"Salt Road (1999)","review":"10"}',
              '{"film":"Salt Road (1999)","review":9}',
              '{"film":"Unlisted (1900)","review":"5"}',
              '{"film":"Harbor Lights (1999)","review":"11"}',
              '{"film":"Harbor Lights (1999)"}',
              '{"film":']
    messages = spark.createDataFrame(
        [(0, i, None, v) for i, v in enumerate(values)] + [(0, 1, None, values[1])],
        "msg_partition int, msg_offset bigint, sent_at timestamp, value string")

    t = C.typed_title_basics(titles)
    r = C.typed_title_ratings(ratings)
    rated = C.rated_titles(t, r)
    details = C.title_details(rated, C.crew_names(C.typed_title_crew(crew),
                                                  C.typed_name_basics(names)))
    enriched = V.enriched_weekly_chart(chart, lifetime, details)
    keyed = V.keyed_openings(V.opening_weeks(chart), rated)
    winners = V.key_winners(keyed)
    seed = V.rating_seed(winners, rated)
    totals = R.review_totals(R.parsed_reviews(messages))
    live = R.live_ratings(seed, totals)
    return dict(enriched=enriched, keyed=keyed, winners=winners, seed=seed, live=live,
                messages=messages, chart=chart)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_film_keys_and_rejects(golden):
    assert rows(V.film_keys(golden["winners"]), "film_key", "yr_week") == [
        ("Harbor Lights (1999)", "1999W21"), ("Harbor Lights Re-release (1999)", "2009W05"),
        ("Salt Road (1999)", "1999W20")]
    rejects = V.film_key_rejects(golden["keyed"], golden["winners"])
    assert rows(rejects, "filmid", "reason") == [
        ("tt03", "null_key"), ("tt04", "null_key"), ("tt05", "collision"), ("tt06", "null_key")]


def test_seed_and_live_counters(golden):
    assert rows(golden["seed"], "film_key", "total_score", "num_votes") == [
        ("Harbor Lights (1999)", 820, 100), ("Harbor Lights Re-release (1999)", 820, 100),
        ("Salt Road (1999)", 109, 15)]
    assert rows(golden["live"], "film_key", "total_score", "num_votes") == [
        ("Harbor Lights (1999)", 820, 100), ("Harbor Lights Re-release (1999)", 820, 100),
        ("Salt Road (1999)", 128, 17), ("Unlisted (1900)", 5, 1)]


def test_review_rejects_reasons(golden):
    assert rows(R.review_rejects(golden["messages"]), "msg_offset", "reason") == [
        (3, "bad_score"), (4, "bad_score"), (5, "malformed")]


def test_enriched_chart_keeps_every_row(golden):
    assert golden["enriched"].count() == golden["chart"].count()
    tt01 = golden["enriched"].where("filmid = 'tt01' and yr_week = '1999W21'").first()
    assert tt01.lifetime_rank == "1,204" and tt01.avg_rating == Decimal("8.2")
    assert (tt01.director1, tt01.director2, tt01.director3) == ("Ada Vale", "Bo Reyes", "Cy Okafor")


def test_report_for_one_film(spark, golden):
    requests = V.film_keys(golden["winners"]).where("film_key = 'Harbor Lights (1999)'")
    report = RP.opening_weekend_report(requests, golden["enriched"], golden["live"])
    got = sorted((r.rank, r.title, r.directors, r.writers, r.lifetime_gross, r.lifetime_rank,
                  r.avg_rating, r.num_votes, r.startyear, r.week, r.filmname)
                 for r in report.collect())
    week, film = "1999 Week 21", "Harbor Lights (1999)"
    assert got == [
        (1, "Harbor Lights", "Ada Vale, Bo Reyes, Cy Okafor", "Di Lund", "$70,100,200", "1,204",
         "8.2", "100", 1999, week, film),
        (2, "Salt Road", "Bo Reyes, Cy Okafor", None, None, None, "7.5", "17", 1999, week, film),
        (3, "Quiet Field", None, None, None, None, None, None, None, week, film),
        (10, "No Year", None, "Cy Okafor", None, None, None, None, None, week, film)]


def test_unknown_film_gives_no_rows(spark, golden):
    requests = V.film_keys(golden["winners"]).where("film_key = 'Unlisted (1900)'")
    report = RP.opening_weekend_report(requests, golden["enriched"], golden["live"])
    assert report.count() == 0


def test_rating_display_rounds_half_up(spark):
    live = spark.createDataFrame([("a", 167, 20), ("b", 33, 4), ("c", 0, 0),
                                  ("d", 12345670, 1234567)],
                                 "film_key string, total_score bigint, num_votes bigint")
    shown = {r.film_key: (r.avg_rating, r.num_votes) for r in R.rating_display(live).collect()}
    assert shown == {"a": ("8.4", "20"), "b": ("8.3", "4"), "c": (None, "0"),
                     "d": ("10.0", "1,234,567")}


def test_chart_key_sorts_by_week_then_rank(spark):
    df = spark.createDataFrame([("1999W21", 3), ("1999W21", 101), ("1999W21", None),
                                ("1999W21", 2**63 - 1)], "yr_week string, rank bigint")
    keys = [r.k for r in df.select(chart_key("yr_week", "rank").alias("k")).collect()]
    assert keys == ["1999W211000003", "1999W211000101", None, "1999W219223372036855775807"]


def test_distributor_weekly_share(spark):
    rows = [("1999W21", "A", "$600"), ("1999W21", "A", "$100"), ("1999W21", "B", "$300"),
            ("1999W22", "B", "n/a"), ("1999W22", None, "$1,000")]
    chart = spark.createDataFrame(rows, "yr_week string, distributor string, gross string")
    got = sorted((r.yr_week, r.distributor or "", r.films, r.gross, r.week_gross,
                  None if r.share is None else str(r.share))
                 for r in V.distributor_weekly_share(chart).collect())
    assert got == [("1999W21", "A", 2, 700, 1000, "0.7000"),
                   ("1999W21", "B", 1, 300, 1000, "0.3000"),
                   ("1999W22", "", 1, 1000, 1000, "1.0000"),
                   ("1999W22", "B", 1, None, 1000, None)]


def test_chart_run_gross(spark):
    chart = spark.createDataFrame(
        [("A", "tt1", "1999W01", "$100", "$100"), ("A", "tt1", "1999W02", "$50", "$150"),
         ("A", "tt1", "1999W02", "$50", "$150"), ("B", None, "1999W01", "$7", "$7"),
         ("C", "tt3", "1999W01", "n/a", "$9")],
        "title string, filmid string, yr_week string, gross string, total_gross string")
    lifetime = spark.createDataFrame(
        [("2", "tt1", "A", "$400", 1999), ("1", "tt1", "A", "$500", 1999)],
        "rank string, filmid string, title string, lifetimegross string, year bigint")
    got = sorted((r.title, r.weeks_charted, r.charted_gross, r.last_total_gross,
                  r.lifetime_gross, None if r.share_of_lifetime is None else str(r.share_of_lifetime))
                 for r in V.chart_run_gross(chart, lifetime).collect())
    assert got == [("A", 2, 200, 150, 500, "0.4000"), ("B", 1, 7, 7, None, None),
                   ("C", 1, None, 9, None, None)]


def test_weekly_holdovers(spark):
    chart = spark.createDataFrame(
        [("1999W21", "-", "$100"), ("1999W21", "3", "$50"), ("1999W21", " 1 ", "n/a"),
         ("1999W22", "-", "$7")],
        "yr_week string, last_week string, gross string")
    got = sorted(tuple(r) for r in V.weekly_holdovers(chart).collect())
    assert got == [("1999W21", 3, 1, 2, 100, 50), ("1999W22", 1, 1, 0, 7, None)]


def test_film_weekly_trajectory(spark):
    chart = spark.createDataFrame(
        [("A", "tt1", "1999W21", 3, "$100"), ("A", "tt1", "1999W22", 1, "$150"),
         ("A", "tt1", "1999W24", 5, "n/a"), ("B", None, "1999W21", 2, "$7")],
        "title string, filmid string, yr_week string, rank bigint, gross string")
    got = sorted(tuple(r) for r in V.film_weekly_trajectory(chart).collect())
    assert got == [("A", "tt1", "1999W21", 3, 100, None, None, None),
                   ("A", "tt1", "1999W22", 1, 150, "1999W21", 3, 50),
                   ("A", "tt1", "1999W24", 5, None, "1999W22", 1, None),
                   ("B", None, "1999W21", 2, 7, None, None, None)]
