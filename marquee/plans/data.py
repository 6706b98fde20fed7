"""The film data of one folder of input tables, as lazily built DataFrames.

Each property is a plan, built once per ``FilmData`` and shared by the
queries that use it.  Nothing is computed until an action runs, except the
weekly chart and the film keys of its openings, which are landed on first use
so that plans reading them several times build them once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog as C
from marquee.operators import extract as X
from marquee.operators import ratings as R
from marquee.operators import views as V
from marquee.operators.pages import pages_to_cut
from marquee.sources.store import materialize
from marquee.sources.tables import read_table


class FilmData:
    def __init__(self, spark: SparkSession, base_dir: str, weekend_top_n: int | None = 10):
        self.spark = spark
        self.base_dir = base_dir
        self.weekend_top_n = weekend_top_n

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    # -- pages and charts --------------------------------------------------
    @cached_property
    def pages(self) -> DataFrame:
        return pages_to_cut(self.raw("chart_pages"))

    @cached_property
    def weekend_rows(self) -> DataFrame:
        return X.weekend_rows(self.pages, self.weekend_top_n)

    @cached_property
    def release_ids(self) -> DataFrame:
        return X.release_film_ids(self.pages)

    @cached_property
    def resolved_rows(self) -> DataFrame:
        """Readable weekend rows with film ids, landed once below the shared
        folder: the chart feeds several branches of most plans (openings,
        keys, enrichment), and each would otherwise cut the pages again with
        its own column pruning."""
        return materialize(X.resolve_weekend_rows(self.weekend_rows, self.release_ids),
                           "weekend-chart")

    @cached_property
    def chart(self) -> DataFrame:
        return X.chart_columns(self.resolved_rows)

    @cached_property
    def lifetime_rows(self) -> DataFrame:
        return X.lifetime_rows(self.pages)

    @cached_property
    def lifetime(self) -> DataFrame:
        return X.lifetime_chart(self.lifetime_rows)

    # -- catalog -----------------------------------------------------------
    @cached_property
    def titles(self) -> DataFrame:
        return C.typed_title_basics(self.raw("title_basics"))

    @cached_property
    def crew(self) -> DataFrame:
        return C.typed_title_crew(self.raw("title_crew"))

    @cached_property
    def ratings(self) -> DataFrame:
        return C.typed_title_ratings(self.raw("title_ratings"))

    @cached_property
    def names(self) -> DataFrame:
        return C.typed_name_basics(self.raw("name_basics"))

    @cached_property
    def rated(self) -> DataFrame:
        return C.rated_titles(self.titles, self.ratings)

    @cached_property
    def details(self) -> DataFrame:
        """Title details of every rated non-adult title; crew rows of other
        titles are cut before the person join."""
        crew = self.crew.join(self.rated.select("filmid"), "filmid", "left_semi")
        return C.title_details(self.rated, C.crew_names(crew, self.names))

    def details_of(self, chart: DataFrame) -> DataFrame:
        """Title details of a chart's films only: the catalog is cut to the
        chart's film ids before crew names are looked up."""
        ids = V.charted_film_ids(chart)
        rated = self.rated.join(ids, "filmid", "left_semi")
        crew = self.crew.join(ids, "filmid", "left_semi")
        return C.title_details(rated, C.crew_names(crew, self.names))

    # -- views -------------------------------------------------------------
    @cached_property
    def enriched(self) -> DataFrame:
        return self.enriched_of(self.chart)

    def enriched_of(self, chart: DataFrame) -> DataFrame:
        """Rows of the weekly chart, enriched."""
        return V.enriched_weekly_chart(chart, self.lifetime, self.details_of(chart))

    def week(self, yr_week: str | Column) -> DataFrame:
        """The enriched chart of one week; other weeks are left out before any join."""
        return self.enriched_of(self.chart.where(F.col("yr_week") == yr_week))

    @cached_property
    def openings(self) -> DataFrame:
        return V.opening_weeks(self.chart)

    @cached_property
    def keyed_openings(self) -> DataFrame:
        return materialize(V.keyed_openings(self.openings, self.rated), "keyed-openings")

    @cached_property
    def key_winners(self) -> DataFrame:
        return V.key_winners(self.keyed_openings)

    @cached_property
    def film_keys(self) -> DataFrame:
        return V.film_keys(self.key_winners)

    @cached_property
    def film_key_rejects(self) -> DataFrame:
        return V.film_key_rejects(self.keyed_openings, self.key_winners)

    @cached_property
    def seed(self) -> DataFrame:
        return V.rating_seed(self.key_winners, self.rated)

    # -- reviews -----------------------------------------------------------
    @cached_property
    def messages(self) -> DataFrame:
        return self.raw("review_messages")

    @cached_property
    def reviews(self) -> DataFrame:
        return R.parsed_reviews(self.messages)

    @cached_property
    def review_totals(self) -> DataFrame:
        return R.review_totals(self.reviews)

    @cached_property
    def live(self) -> DataFrame:
        return R.live_ratings(self.seed, self.review_totals)
