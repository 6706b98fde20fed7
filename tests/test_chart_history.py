"""Reigns, recovered ids, careers, stray review names and the crawl queue, on hand-built rows."""

import datetime as dt
import re

from marquee.operators import extract, report, views
from marquee.plans.data import FilmData
from tests.conftest import as_bag

SITE = "https://charts.example.com"
CHART = "title string, filmid string, yr_week string, rank long"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_number_one_reigns(spark):
    chart = spark.createDataFrame(
        [("A", "tt1", "1999W01", 1), ("A", "tt2", "1999W02", 1), ("A", "tt2", "1999W02", 1),
         ("B", "tt3", "1999W02", 1), ("A", "tt1", "1999W05", 1), ("B", "tt3", "1999W06", 1),
         ("a", None, "1999W06", 2), ("A", "tt1", "2000W01", 1)], CHART)
    assert rows(views.number_one_reigns(chart)) == [
        ("A", "1999W01", "1999W05", 3), ("A", "2000W01", "2000W01", 1),
        ("B", "1999W02", "1999W02", 1), ("B", "1999W06", "1999W06", 1)]


def test_recovered_film_ids(spark):
    chart = spark.createDataFrame(
        [("A", None, "1999W01", 1), ("A", None, "1999W01", 2), ("A", "tt1", "2000W01", 1),
         ("A", "tt9", "2001W01", 1), ("A", None, "2000W07", 1), ("a", None, "1999W01", 1),
         ("B", None, "1999W01", 1), (None, None, "1999W01", 1)], CHART)
    lifetime = spark.createDataFrame(
        [("B", "tt2", 1998), ("B", "tt3", None), ("B", "tt4", 2001), ("B", None, 1999)],
        "title string, filmid string, year long")
    assert rows(views.recovered_film_ids(chart, lifetime)) == [
        ("1999W01", "A", 1, "tt1"), ("1999W01", "B", 1, "tt2"), ("1999W01", "a", 0, None),
        ("1999W01", None, 0, None), ("2000W07", "A", 2, None)]


def test_director_filmographies(spark):
    chart = spark.createDataFrame(
        [("A", "tt1", "1999W01", 4, "$1", "1", "D"), ("B", "tt2", "1999W01", 2, "$1", "1", "D"),
         ("A again", "tt1", "2005W01", 9, "$1", "1", "D")],
        CHART + ", gross string, theaters string, distributor string")
    winners = spark.createDataFrame(
        [("A (1999)", "1999W01", "tt1", "A"), ("B (1999)", "1999W01", "tt2", "B"),
         ("A again (1999)", "2005W01", "tt1", "A again")],
        "film_key string, yr_week string, filmid string, title string")
    crew = spark.createDataFrame(
        [("tt1", "nm1,nm2,nm3,nm4,nm1,"), ("tt2", "nm4"), ("tt3", "nm4")],
        "filmid string, directors string")
    names = spark.createDataFrame([("nm1", "Ada Vale"), ("nm4", "Ada Vale")],
                                  "id string, name string")
    lifetime = spark.createDataFrame([("1", "A", "tt1", "$9")],
                                     "rank string, title string, filmid string, lifetimegross string")
    a = ("A (1999)", "1999W01", 4, "$9")
    assert rows(views.director_filmographies(winners, crew, names, chart, lifetime)) == [
        ("nm1", "Ada Vale", 1, *a), ("nm2", None, 1, *a), ("nm3", None, 1, *a),
        ("nm4", "Ada Vale", 1, *a), ("nm4", "Ada Vale", 2, "B (1999)", "1999W01", 2, None)]


def test_misnamed_review_films(spark):
    keys = spark.createDataFrame([("Salt Road (1999)",), ("Up (2001)",), ("UP (2001)",),
                                  ("Été (2000)",)], "film_key string")
    totals = spark.createDataFrame(
        [(k, 7, 1) for k in ("Salt Road (1999)", "\tsalt  ROAD\n(1999) ", "up (2001)", "ÉTÉ (2000)",
                             "Ete (2000)", "Salt\u00a0Road (1999)")],
        "film_key string, total_score long, num_votes long")
    assert {r.film_key: (r.matches, r.published_key)
            for r in views.misnamed_review_films(totals, keys).collect()} == {
        "\tsalt  ROAD\n(1999) ": (1, "Salt Road (1999)"), "up (2001)": (2, None),
        "ÉTÉ (2000)": (1, "Été (2000)"), "Ete (2000)": (0, None),
        "Salt\u00a0Road (1999)": (0, None)}


def test_crawl_queue(spark):
    when = dt.datetime(2020, 1, 1)
    cells = "<td>1</td><td>-</td>{}" + "<td>x</td>" * 8
    chart = "<table><tr>" + cells.format('<td><a href="/release/rl{}/?a=1">A</a></td>') + "</tr></table>"
    life = "/chart/top_lifetime_gross/?offset="
    pages = [("/weekend/1999W01/", 200, chart.format(1)), ("/weekend/1999W02/", 503, "busy"),
             ("/weekend/1999W03/", 404, "none"), ("/weekend/1999W04/?ref_=a", 200, chart.format(2)),
             ("/weekend/1999W04/", 503, "busy"), ("/weekend/1999W05/", 200, chart.format(3)),
             ("/release/rl2/", 200, ""), ("/release/rl3/", 503, ""), (life + "0", 200, chart),
             (life + "200", 200, chart), (life + "600", 200, chart)]

    def queue(more=()):
        table = spark.createDataFrame([(SITE + u, when, s, h) for u, s, h in [*pages, *more]],
                                      "url string, fetched_at timestamp, status int, html string")
        return {r.path: r.reason for r in extract.crawl_queue(table).collect()}

    got = queue()
    assert len(got) == 44 * 53 - 4 + 3
    assert got["/weekend/1999W02/"] == got["/release/rl3/"] == "failed"
    assert got["/release/rl1/"] == got[life + "400"] == got["/weekend/2020W53/"] == "new"
    assert {p for p in got if p.startswith("/chart")} == {life + "400"}
    assert not any(p.startswith("/chart") for p in queue([(life + "400", 200, "<p>end</p>")]))
    assert queue([(life + "400", 503, "busy")])[life + "400"] == "failed"


def films_by_year(rows, recovered):
    """Yearly film totals by a plain loop over chart rows."""
    films = {}
    for r in rows:
        filmid = r.filmid or recovered.get((r.yr_week, r.title))
        key = (int(r.yr_week[:4]), filmid, None if filmid else r.title)
        digits = re.sub(r"[$,\s]", "", r.gross or "")
        gross, weeks = films.setdefault(key, [0, set()])
        films[key][0] = gross + (int(digits) if re.fullmatch("[0-9]+", digits) else 0)
        weeks.add((r.yr_week, r.title))
    out = []
    for (year, filmid, _), (gross, weeks) in films.items():
        above = sum(g > gross for (y, *_), (g, _) in films.items() if y == year)
        out.append((year, 1 + above, filmid, min(weeks)[1], gross, len({w for w, _ in weeks})))
    return out


def test_yearly_box_office_matches_a_plain_loop(spark, sf001):
    d = FilmData(spark, sf001, weekend_top_n=None)
    recovered = {(r.yr_week, r.title): r.filmid
                 for r in views.recovered_film_ids(d.chart, d.lifetime).collect()}
    expected = films_by_year(d.chart.collect(), recovered)
    assert any(recovered.values())
    assert as_bag(views.yearly_box_office(d.chart, d.lifetime).collect()) == as_bag(expected)


def test_continuity_faults(spark):
    rows = [("1999W51", 1, "-", "A"), ("1999W52", 1, "1", "A"), ("1999W52", 2, " 3 ", "B"),
            ("2000W01", 2, "1", "A"), ("2000W01", 1, "2", "b"), ("2000W01", 3, "-", "C"),
            ("2000W03", 1, "9", "A"), ("2004W52", 1, "-", "A"), ("2004W53", 2, "1", "A"),
            ("2005W01", 1, "1", "A"), ("2005W01", 1, "1", "A"), ("2005W01", None, "2", "A")]
    chart = spark.createDataFrame(rows, "yr_week string, rank bigint, last_week string, title string")
    got = [tuple(r) for r in views.chart_continuity_faults(chart).collect()]
    assert as_bag(got) == as_bag([("1999W52", "B", 2, 3, None), ("2000W01", "b", 1, 2, None),
                                  ("2005W01", "A", 1, 1, 2)])


def test_openings_are_numbered_in_byte_order(spark):
    rows = [("b", "tt1"), ("B", "tt2"), ("é", None), ("b", None), ("a ", "tt1"), ("a", "tt9"),
            ("\U0001f600", "x"), ("￮", "x")]
    table = spark.createDataFrame([(*r, "1999W01") for r in rows],
                                  "title string, filmid string, yr_week string").repartition(3)
    got = sorted(report.numbered(table, "title", "filmid").collect())
    order = sorted(rows, key=lambda r: (r[0].encode(), r[1] is not None, r[1] or ""))
    assert [(r.pos, r.title, r.filmid) for r in got] == [(i, *r) for i, r in enumerate(order, 1)]
