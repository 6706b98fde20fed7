"""The opening-weekend report and the lookups behind it.

One plan answers the report for one film or for every film at once: the
requested keys are joined to their opening week, the week to its chart rows,
and each row to the live counters of its own film key.  There is no loop
over films and no per-row lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import chart_key, film_key, name_list, week_label
from marquee.operators.catalog import DIRECTOR_SLOTS, WRITER_SLOTS
from marquee.operators.joins import left_join_on_key
from marquee.operators.ratings import live_ratings, rating_display
from marquee.sources.serving import Published
from marquee.sources.store import materialize

# The serving table of review totals, kept beside the published views.
REVIEW_TOTALS = "review_totals"
REPORT_COLUMNS = ("filmname", "week", "rank", "title", "directors", "writers",
                  "lifetime_gross", "lifetime_rank", "thtr_avg", "runtime_min",
                  "avg_rating", "num_votes", "startyear", "genres", "distributor")


def with_live_rating(enriched: DataFrame, live: DataFrame) -> DataFrame:
    """Enriched chart rows with ``own_key`` (the row's own title and start
    year) and the display rating of that key's live counters, replacing the
    catalog rating; NULL when the key is NULL or has no counters."""
    shown = rating_display(live).select(
        "film_key", F.col("avg_rating").alias("live_avg_rating"),
        F.col("num_votes").alias("live_num_votes"))
    rows = enriched.withColumn("own_key", film_key("title", "startyear"))
    spread = ["yr_week", "rank", "title", "filmid", "gross"]
    joined = left_join_on_key(rows.withColumn("film_key", F.col("own_key")), shown,
                              key="film_key", spread_by=spread)
    return joined.drop("avg_rating", "num_votes").withColumnsRenamed(
        {"live_avg_rating": "avg_rating", "live_num_votes": "num_votes"})


def chart_with_live_ratings(enriched: DataFrame, live: DataFrame) -> DataFrame:
    rated = with_live_rating(enriched, live)
    return rated.select(chart_key("yr_week", "rank").alias("chart_key"), "yr_week", "rank",
                        "title", "own_key", "avg_rating", "num_votes")


def opening_weekend_report(requests: DataFrame, enriched: DataFrame,
                           live: DataFrame) -> DataFrame:
    """For each requested film: every chart row of its opening week, with crew
    lists, lifetime figures and live rating.  ``requests`` are rows of the
    published film keys (film_key, yr_week)."""
    rows = with_live_rating(enriched, live).drop("film_key")
    report = requests.select("film_key", "yr_week").join(rows, "yr_week", "inner")
    return report.select(
        F.col("film_key").alias("filmname"),
        week_label("yr_week").alias("week"),
        "rank", "title",
        name_list(*DIRECTOR_SLOTS).alias("directors"),
        name_list(*WRITER_SLOTS).alias("writers"),
        "lifetime_gross", "lifetime_rank", "thtr_avg", "runtime_min",
        "avg_rating", "num_votes", "startyear", "genres", "distributor")


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with ``pos``, their 1-based position in the order of some columns.

    Rows are range-sorted over all partitions, landed with an id that encodes
    (sort partition, place in it), and numbered by adding the row counts of
    earlier partitions.  No step pulls all rows into one task; only the
    per-partition counts, one row per partition, are broadcast.
    """
    landed = materialize(rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()),
                         "numbered")
    part = F.shiftright(F.col("_id"), 33)
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    indexed = landed.select(*rows.columns, part.alias("_part"), place.alias("_place"))
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0))
                           .alias("_offset"))
    return (indexed.join(F.broadcast(offsets), "_part")
            .select((F.col("_offset") + F.col("_place") + 1).cast("bigint").alias("pos"),
                    *rows.columns))


def film_list(film_keys: DataFrame) -> DataFrame:
    """Every published film key with its 1-based position in byte order."""
    return numbered(film_keys.select("film_key"), "film_key")


def lookup(df: DataFrame, column: str, value: str | Column) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (pushed to the scan for a literal)."""
    v = value if isinstance(value, Column) else F.lit(value)
    return df.where(F.col(column) == v)


def film_week_lookup(film_keys: DataFrame, film: str | Column) -> DataFrame:
    return lookup(film_keys, "film_key", film).select(
        "film_key", "yr_week", week_label("yr_week").alias("week"))


def week_chart_lookup(keys: DataFrame, week: str | Column) -> DataFrame:
    """Chart rows whose chart key starts with the week label."""
    w = week if isinstance(week, Column) else F.lit(week)
    return keys.where(F.col("chart_key").startswith(w))


def served_report_for_film(spark: SparkSession, serving_root: str, film: str,
                           totals: DataFrame | None = None) -> DataFrame:
    """The opening-weekend report of one film from published tables alone.

    A key lookup gives the film's week, a prefix scan that week's chart rows,
    and lookups of those rows' own film keys the counters to add up: the published
    seed and the review totals, which are the published ones unless given.
    """
    tables = Published(spark, serving_root)
    week_rows = tables.rows("film_keys", [film]).select("film_key", "yr_week")
    week = week_rows.first()
    if week is None:
        return opening_weekend_report(week_rows, tables.read("chart").limit(0),
                                      tables.read("ratings").limit(0))
    chart = tables.rows_from("chart", week.yr_week).drop("chart_key")
    # The films of one weekend's chart.
    keys = [r[0] for r in chart.select(film_key("title", "startyear")).collect() if r[0]]
    if totals is None and REVIEW_TOTALS in tables.layers:
        totals = tables.rows(REVIEW_TOTALS, keys)
    return opening_weekend_report(week_rows, chart,
                                  live_of(chart, tables.rows("ratings", keys), totals))


def live_of(chart: DataFrame, seed: DataFrame, totals: DataFrame | None) -> DataFrame:
    """Live counters of the film keys of a few chart rows."""
    keys = chart.select(film_key("title", "startyear").alias("film_key")).distinct()
    seed = seed.join(keys, "film_key", "left_semi")
    return live_ratings(seed, seed.limit(0) if totals is None
                        else totals.join(keys, "film_key", "left_semi"))
