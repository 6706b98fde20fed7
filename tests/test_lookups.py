"""Single-film and single-week lookups with explicit parameters."""

import pytest
from pyspark.sql import functions as F

from marquee.plans import queries as Q
from marquee.plans.data import FilmData


@pytest.fixture(scope="module")
def known(spark, sf0001):
    d = FilmData(spark, sf0001)
    key = d.film_keys.orderBy("film_key").first()
    reviewed_only = (d.review_totals.join(d.film_keys, "film_key", "left_anti")
                     .orderBy("film_key").first())
    return key, reviewed_only


def test_film_week_lookup(spark, sf0001, known):
    key, _ = known
    rows = Q.film_week_lookup(spark, sf0001, film=key.film_key).collect()
    assert [(r.film_key, r.yr_week, r.week) for r in rows] == [
        (key.film_key, key.yr_week, f"{key.yr_week[:4]} Week {key.yr_week[-2:]}")]
    assert Q.film_week_lookup(spark, sf0001, film=key.film_key.lower()).count() == 0


def test_film_rating_lookup_finds_review_only_films(spark, sf0001, known):
    _, reviewed_only = known
    if reviewed_only is None:
        pytest.skip("every reviewed film is published")
    rows = Q.film_rating_lookup(spark, sf0001, film=reviewed_only.film_key).collect()
    assert len(rows) == 1 and rows[0].num_votes is not None
    assert Q.film_rating_lookup(spark, sf0001, film="No Such Film (1900)").count() == 0


def test_week_chart_lookup(spark, sf0001, known):
    key, _ = known
    rows = Q.week_chart_lookup(spark, sf0001, week=key.yr_week)
    assert rows.count() > 0
    assert rows.where(F.col("yr_week") != key.yr_week).count() == 0
    assert Q.week_chart_lookup(spark, sf0001, week="1900W01").count() == 0


def test_report_for_film_matches_its_week(spark, sf0001, known):
    key, _ = known
    report = Q.opening_weekend_report_for_film(spark, sf0001, film=key.film_key)
    weeks = {r.week for r in report.select("week").distinct().collect()}
    assert weeks == {f"{key.yr_week[:4]} Week {key.yr_week[-2:]}"}
    assert Q.opening_weekend_report_for_film(spark, sf0001, film="Nope (1900)").count() == 0
