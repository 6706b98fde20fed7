"""Properties that hold for any input: row counts kept by enrichment, unique
published keys, every film in its own report, partition-count independence
and the NULL-spreading join agreeing with a plain left join."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.operators import report as RP
from marquee.operators.joins import left_join_on_key
from marquee.plans.data import FilmData
from tests.conftest import as_bag


@pytest.fixture(scope="module")
def films(spark, sf001):
    return FilmData(spark, sf001)


def test_enrichment_keeps_chart_rows(films):
    assert films.enriched.count() == films.chart.count()


def test_published_keys_unique_and_present(films):
    keys = films.film_keys
    assert keys.where(F.col("film_key").isNull()).count() == 0
    assert keys.count() == keys.select("film_key").distinct().count()
    assert films.seed.count() == keys.count()


def test_every_film_is_in_its_own_report(films):
    report = RP.opening_weekend_report(films.film_keys, films.enriched,
                                       films.live)
    winners = films.key_winners.select("film_key", "title")
    own = report.join(winners, (report.filmname == winners.film_key)
                      & (report.title == winners.title), "left_semi")
    assert own.select("filmname").distinct().count() == films.film_keys.count()


def test_results_do_not_depend_on_partition_count(spark, sf001):
    def chart_with(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            return as_bag(FilmData(spark, sf001).enriched.collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert chart_with(1) == chart_with(7)


keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"]))


@settings(max_examples=15, deadline=None)
@given(left=st.lists(st.tuples(keys, st.integers(0, 5)), max_size=12),
       right=st.lists(keys, max_size=4, unique=True))
def test_spread_join_equals_left_join(spark, left, right):
    l_df = spark.createDataFrame(left, "k string, v int")
    r_df = spark.createDataFrame([(k, f"r{k}") for k in right if k is not None],
                                 "k string, w string")
    got = left_join_on_key(l_df, r_df, key="k", spread_by=["v"]).select("k", "v", "w")
    expected = l_df.join(r_df, "k", "left").select("k", "v", "w")
    assert as_bag(got.collect()) == as_bag(expected.collect())
