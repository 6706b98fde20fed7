"""Values of queries over the stored tables, against plain loops over their inputs."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from marquee.operators import catalog as C
from marquee.plans import queries as Q
from marquee.plans.data import FilmData
from marquee.sources.tables import read_table, table_glob
from marquee.streaming import reviews as S
from tests.conftest import as_bag


@pytest.fixture(scope="module")
def d(spark, sf0001):
    return FilmData(spark, sf0001)


def test_film_list_is_numbered_in_byte_order(spark, sf0001, d):
    keys = sorted((r.film_key for r in d.film_keys.collect()), key=str.encode)
    assert sorted(tuple(r) for r in Q.film_list(spark, sf0001).collect()) == list(enumerate(keys, 1))


def test_film_chart_runs(spark, sf0001, d):
    runs = defaultdict(list)
    for r in d.chart.collect():
        runs[r.title, r.filmid].append((r.yr_week, r["rank"]))
    expected = [(*film, min(w for w, _ in run), max(w for w, _ in run), len({w for w, _ in run}),
                 min((n for _, n in run if n is not None), default=None), len(run))
                for film, run in runs.items()]
    assert as_bag(Q.film_chart_runs(spark, sf0001).collect()) == as_bag(expected)


def test_unmatched_chart_films(spark, sf0001, d):
    adult = {r.filmid: r.adult for r in d.titles.collect()}
    rated = {r.filmid for r in d.ratings.collect()}
    expected = []
    for film, rows in Counter(r.filmid for r in d.chart.collect()).items():
        reason = ("no_id" if film is None else "not_in_catalog" if film not in adult else
                  "adult" if adult[film] is not False else None if film in rated else "unrated")
        if reason:
            expected.append((film, rows, reason))
    assert as_bag(Q.unmatched_chart_films(spark, sf0001).collect()) == as_bag(expected)


def test_chart_rows_show_their_own_films_live_rating(spark, sf0001, d):
    live = {r.film_key: (r.total_score, r.num_votes) for r in d.live.collect()}
    expected = []
    for r in d.enriched.collect():
        key = None if r.startyear is None else f"{r.title} ({r.startyear})"
        total, votes = live.get(key, (None, None))
        mean = str((Decimal(total) / votes).quantize(Decimal("0.1"), ROUND_HALF_UP)) if votes else None
        expected.append((None if r["rank"] is None else f"{r.yr_week}{r['rank'] + 1000000}", r.yr_week,
                         r["rank"], r.title, key, mean, None if votes is None else f"{votes:,}"))
    assert as_bag(Q.chart_with_live_ratings(spark, sf0001).collect()) == as_bag(expected)


def test_visible_cells_and_release_links(spark, sf0001, d):
    week = F.regexp_extract("url", "/weekend/([0-9]{4}W[0-9]{2})/", 1)
    cells = Q.page_cells(spark, sf0001).withColumn("yr_week", week).where("yr_week <> ''").collect()
    visible = [(r.url, r.yr_week, r.row_pos, r.cell_pos, r.text, r.href)
               for r in cells if "hidden" not in r.classes]
    assert as_bag(Q.visible_weekend_cells(spark, sf0001).collect()) == as_bag(visible)
    film_of = {r.release_id: r.filmid for r in d.release_ids.collect()}
    rows = defaultdict(list)
    for _, yr_week, row, cell, _, href in visible:
        rows[yr_week, row].append((cell, href))
    expected = []
    for place, row in rows.items():
        if place[1] <= 10 and len(row) == 11:
            link = (sorted(row)[2][1] or "").split("release/")[1:]
            release = link[0].split("/")[0].split("?")[0] if link else None
            expected.append((*place, release, film_of.get(release)))
    assert as_bag(Q.weekend_release_links(spark, sf0001).collect()) == as_bag(expected)


def test_exported_cells_hold_every_value(spark, sf0001, d):
    cells = {(r.table, r.key, r.column): bytes(r.value)
             for r in Q.export_serving_cells(spark, sf0001).collect()}
    expected = {}
    for r in d.film_keys.collect():
        expected["film_keys", r.film_key, "titles:yr_week"] = r.yr_week.encode()
    for r in d.seed.collect():
        for c in ("total_score", "num_votes"):
            if r[c] is not None:
                expected["ratings", r.film_key, f"ratings:{c}"] = r[c].to_bytes(8, "big")
    assert {k: v for k, v in cells.items() if k[0] != "chart"} == expected
    titles = Counter(v for k, v in cells.items() if k[0] == "chart" and k[2] == "films:title")
    assert titles == Counter(r.title.encode() for r in d.enriched.where("rank is not null").collect())


def test_jobs_report_the_rows_they_wrote(spark, sf0001, d):
    assert as_bag(Q.load_catalog(spark, sf0001).collect()) == as_bag(
        [("title_basics", d.titles.count()), ("title_crew", d.crew.count()),
         ("title_ratings", d.ratings.count()), ("name_basics", d.names.count())])
    rejects = Counter(r.source for r in Q.chart_row_rejects(spark, sf0001).collect())
    assert as_bag(Q.land_charts(spark, sf0001).collect()) == as_bag(
        [("weekly_box_office", d.chart.count(), rejects["weekend"]),
         ("lifetime_box_office", d.lifetime.count(), rejects["lifetime"])])
    assert as_bag(Q.build_views(spark, sf0001).collect()) == as_bag(
        [("box_office_combined", d.chart.count()), ("film_keys", d.film_keys.count()),
         ("ratings", d.film_keys.count()), ("film_key_rejects", d.film_key_rejects.count())])


def test_a_brokers_records_are_counted_like_stored_messages(spark, sf0001, d, tmp_path):
    stored = S.message_file_stream(spark, table_glob(sf0001, "review_messages"))
    records = stored.select(
        F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"),
        F.col("msg_partition").alias("partition"), F.col("msg_offset").alias("offset"),
        F.col("sent_at").alias("timestamp"))
    folders = S.StreamFolders(str(tmp_path))
    S.count_topic(spark, S.broker_messages(records), folders)
    assert as_bag(S.read_review_totals(spark, folders).collect()) == as_bag(d.review_totals.collect())
    rejected = S.read_rejects(spark, folders).select("msg_partition", "msg_offset", "value", "reason")
    assert as_bag(rejected.collect()) == as_bag(Q.review_rejects(spark, sf0001).collect())


def test_crew_distances_match_a_plain_search(spark, sf0001):
    titles, of = [], defaultdict(set)
    for r in FilmData(spark, sf0001).crew.collect():
        people = {p for c in (r.directors, r.writers) for p in (c or "").split(",") if p}
        titles.append(people)
        for p in people:
            of[p].add(len(titles) - 1)
    names = {r.id: r.name for r in read_table(spark, sf0001, "name_basics").collect()}
    start = min(of, key=lambda p: (-len(of[p]), p))
    distance, last = {start: 0}, [start]
    while last:
        met = {q for p in last for t in of[p] for q in titles[t]} - set(distance)
        distance |= dict.fromkeys(met, distance[last[0]] + 1)
        last = list(met)
    got = Q.crew_distances(spark, sf0001).collect()
    assert {r.person_id: r.distance for r in got} == distance and len(got) == len(distance) > 1
    assert all(r.name == names.get(r.person_id) or names[r.person_id] == "\\N" for r in got)
    d = FilmData(spark, sf0001)
    assert C.crew_distances(d.crew, d.names, "nobody").count() == 0
    far = max(distance, key=distance.get)
    back = C.crew_distances(d.crew, d.names, far).where(F.col("person_id") == start).first()
    assert back.distance == distance[far]
