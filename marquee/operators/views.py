"""The batch views: enriched weekly chart, film keys and rating seed, and the
chart summaries built on them.

Chart rows always stay: every enrichment is a left join against a side that
is made unique on its key first, so no chart row is lost or repeated.
Winners among several candidates are picked by aggregation (partial
aggregation before the shuffle), not by sorting whole groups, so one very
large group does not become one slow task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import (chart_key, film_key, integer_of, total_score,
                                       week_key)
from marquee.operators.catalog import CREW_NAME_COLUMNS
from marquee.operators.extract import WEEKLY_COLUMNS
from marquee.operators.joins import left_join_on_key

CATALOG_FACTS = ("startyear", "runtime_min", "genres", "avg_rating", "num_votes")
ENRICHED_COLUMNS = (WEEKLY_COLUMNS + ("lifetime_rank", "lifetime_gross") + CATALOG_FACTS
                    + CREW_NAME_COLUMNS)


def charted_film_ids(chart: DataFrame) -> DataFrame:
    """Distinct non-NULL film ids of a chart, to cut catalog work down to
    charted films before the expensive crew-name joins."""
    return chart.select("filmid").where(F.col("filmid").isNotNull()).distinct()


def lifetime_by_film(lifetime: DataFrame) -> DataFrame:
    """One lifetime row per film id: the lowest numeric rank (digits with
    commas removed), then the smallest title, then lifetime gross."""
    numeric_rank = F.regexp_replace("rank", ",", "").try_cast("bigint")
    best = Window.partitionBy("filmid").orderBy(
        numeric_rank.asc_nulls_last(), F.col("title").asc_nulls_last(),
        F.col("lifetimegross").asc_nulls_last())
    return (lifetime.where(F.col("filmid").isNotNull())
            .withColumn("_n", F.row_number().over(best))
            .where(F.col("_n") == 1)
            .select("filmid", F.col("rank").alias("lifetime_rank"),
                    F.col("lifetimegross").alias("lifetime_gross")))


def chart_with_lifetime(chart: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Each weekly chart row with its film's all-time rank and gross."""
    spread = [F.col(c) for c in WEEKLY_COLUMNS]
    joined = left_join_on_key(chart, lifetime_by_film(lifetime), key="filmid", spread_by=spread)
    return joined.select(*WEEKLY_COLUMNS, "lifetime_rank", "lifetime_gross")


def enriched_weekly_chart(chart: DataFrame, lifetime: DataFrame,
                          details: DataFrame) -> DataFrame:
    """Every weekly chart row with lifetime figures, catalog facts, rating and
    crew names; catalog columns are NULL for unknown, unrated or adult films.

    Both lookups share one join key, so the chart is shuffled by film id once.
    """
    facts = details.select("filmid", *CATALOG_FACTS, *CREW_NAME_COLUMNS)
    spread = [F.col(c) for c in WEEKLY_COLUMNS]
    joined = left_join_on_key(chart, lifetime_by_film(lifetime), facts, key="filmid",
                              spread_by=spread)
    return joined.select(*ENRICHED_COLUMNS)


def opening_weeks(chart: DataFrame) -> DataFrame:
    """First charted week of every (title, filmid) pair; NULL filmid is one value."""
    return chart.groupBy("title", "filmid").agg(F.min("yr_week").alias("yr_week"))


def keyed_openings(openings: DataFrame, rated: DataFrame) -> DataFrame:
    """Openings with the film key formed from the chart title and the rated
    title's start year (NULL when no key can be formed)."""
    years = rated.select("filmid", "startyear")
    joined = left_join_on_key(openings, years, key="filmid", spread_by=["title"])
    return joined.select("title", "filmid", "yr_week",
                         film_key("title", "startyear").alias("film_key"))


def key_winners(keyed: DataFrame) -> DataFrame:
    """Per film key, the opening with the smallest (yr_week, filmid)."""
    win = (keyed.where(F.col("film_key").isNotNull())
           .groupBy("film_key")
           .agg(F.min(F.struct("yr_week", "filmid", "title")).alias("w")))
    return win.select("film_key", "w.yr_week", "w.filmid", "w.title")


def film_keys(winners: DataFrame) -> DataFrame:
    return winners.select("film_key", "yr_week")


def film_key_rejects(keyed: DataFrame, winners: DataFrame) -> DataFrame:
    """Openings that publish no key: 'null_key' without one, 'collision' when
    another opening with the same key wins."""
    null_keys = (keyed.where(F.col("film_key").isNull())
                 .select("title", "filmid", "yr_week", "film_key",
                         F.lit("null_key").alias("reason")))
    won = winners.select("film_key", F.col("yr_week").alias("_wy"),
                         F.col("filmid").alias("_wf"), F.col("title").alias("_wt"))
    lost = (keyed.where(F.col("film_key").isNotNull())
            .join(won, "film_key", "inner")
            .where(~((F.col("yr_week") == F.col("_wy")) & (F.col("filmid") == F.col("_wf"))
                     & (F.col("title") == F.col("_wt"))))
            .select("title", "filmid", "yr_week", "film_key",
                    F.lit("collision").alias("reason")))
    return null_keys.unionByName(lost)


def rating_seed(winners: DataFrame, rated: DataFrame) -> DataFrame:
    """Additive counters per published film: floor(mean x votes) and votes,
    from the rated title of the winning opening's film id."""
    r = rated.select("filmid", "avg_rating", "num_votes")
    joined = winners.join(r, "filmid", "left")
    has_both = F.col("avg_rating").isNotNull() & F.col("num_votes").isNotNull()
    return joined.select(
        "film_key",
        F.when(has_both, total_score("avg_rating", "num_votes")).alias("total_score"),
        F.when(has_both, F.col("num_votes")).alias("num_votes"))


def chart_keys(enriched: DataFrame) -> DataFrame:
    """Each enriched chart row with a key that sorts by week, then rank."""
    return enriched.select(chart_key("yr_week", "rank").alias("chart_key"),
                           "yr_week", "rank", "title", "filmid")


def film_chart_runs(chart: DataFrame) -> DataFrame:
    """Each (title, filmid) pair's run in the chart: opening and last week,
    distinct weeks charted, best rank and chart rows."""
    return chart.groupBy("title", "filmid").agg(
        F.min("yr_week").alias("opening_week"),
        F.max("yr_week").alias("last_charted_week"),
        F.countDistinct("yr_week").alias("weeks_charted"),
        F.min("rank").alias("best_rank"),
        F.count(F.lit(1)).alias("chart_rows"))


def opening_ranks(winners: DataFrame, chart: DataFrame) -> DataFrame:
    """How each published film opened: its own chart row in its opening week
    (the smallest rank when there are several)."""
    rows = chart.select(
        "title", "filmid", "yr_week",
        F.struct(F.col("rank").isNull().alias("_no_rank"), "rank", "gross", "theaters",
                 "distributor").alias("r"))
    joined = winners.join(rows, ["title", "filmid", "yr_week"], "inner")
    best = joined.groupBy("film_key", "yr_week").agg(F.min("r").alias("r"))
    return best.select("film_key", "yr_week", "r.rank", "r.gross", "r.theaters",
                       "r.distributor")


def unmatched_chart_films(chart: DataFrame, titles: DataFrame,
                          ratings: DataFrame) -> DataFrame:
    """Chart film ids with no catalog facts, with the first reason that applies:
    no_id, not_in_catalog, adult (flag true or unknown) or unrated."""
    per_film = chart.groupBy("filmid").agg(F.count(F.lit(1)).alias("chart_rows"))
    t = titles.select("filmid", F.lit(True).alias("_in_catalog"), "adult")
    r = ratings.select("filmid", F.lit(True).alias("_rated")).distinct()
    joined = (left_join_on_key(per_film, t, key="filmid", spread_by=["chart_rows"])
              .join(r, "filmid", "left"))
    reason = (F.when(F.col("filmid").isNull(), "no_id")
              .when(F.col("_in_catalog").isNull(), "not_in_catalog")
              .when(F.coalesce(F.col("adult"), F.lit(True)), "adult")
              .when(F.col("_rated").isNull(), "unrated"))
    return (joined.select("filmid", "chart_rows", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def money(text):
    """Whole dollars of a money text like '$42,600,832'; NULL if not one."""
    digits = F.regexp_replace(text, r"^\s*\$|,", "")
    return F.when(digits.rlike(r"^[0-9]+$"), digits.try_cast("bigint"))


def distributor_weekly_share(chart: DataFrame) -> DataFrame:
    """Per week and distributor: charted films, their weekend gross and its
    share of the week's charted gross (4 decimals; NULL without gross)."""
    rows = chart.select("yr_week", "distributor", money(F.col("gross")).alias("g"))
    per = rows.groupBy("yr_week", "distributor").agg(
        F.count(F.lit(1)).alias("films"), F.sum("g").alias("gross"))
    weeks = rows.groupBy("yr_week").agg(F.sum("g").alias("week_gross"))
    share = F.round(F.col("gross").cast("decimal(38,6)")
                    / F.nullif(F.col("week_gross"), F.lit(0)).cast("decimal(38,6)"), 4)
    return per.join(weeks, "yr_week").select(
        "yr_week", "distributor", "films", "gross", "week_gross",
        share.cast("decimal(7,4)").alias("share"))


def chart_run_gross(chart: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Per chart title and film id: weeks charted, weekend gross summed over
    its chart rows, the highest running total shown on the chart, and the
    film's all-time gross with the share of it the chart rows account for."""
    runs = chart.groupBy("title", "filmid").agg(
        F.countDistinct("yr_week").alias("weeks_charted"),
        F.sum(money(F.col("gross"))).alias("charted_gross"),
        F.max(money(F.col("total_gross"))).alias("last_total_gross"))
    all_time = lifetime_by_film(lifetime).select(
        "filmid", money(F.col("lifetime_gross")).alias("lifetime_gross"))
    joined = left_join_on_key(runs, all_time, key="filmid", spread_by=["title"])
    share = F.round(F.col("charted_gross").cast("decimal(38,6)")
                    / F.nullif(F.col("lifetime_gross"), F.lit(0)).cast("decimal(38,6)"), 4)
    return joined.select("title", "filmid", "weeks_charted", "charted_gross",
                         "last_total_gross", "lifetime_gross",
                         share.cast("decimal(12,4)").alias("share_of_lifetime"))


def weekly_holdovers(chart: DataFrame) -> DataFrame:
    """Per week: chart rows, new entries and holdovers (rows whose last-week
    rank is a number, so the film charted the week before), and the weekend
    gross of each group, to follow how fast the chart turns over."""
    held = integer_of(F.col("last_week")).isNotNull()
    g = money(F.col("gross"))
    return chart.groupBy("yr_week").agg(
        F.count(F.lit(1)).alias("films"),
        F.count(F.when(~held, 1)).alias("new_entries"),
        F.count(F.when(held, 1)).alias("holdovers"),
        F.sum(F.when(~held, g)).alias("new_gross"),
        F.sum(F.when(held, g)).alias("holdover_gross"))


def film_weekly_trajectory(chart: DataFrame) -> DataFrame:
    """Each chart row of a (title, filmid) run, one a week, with the previous charted week's
    rank and gross and the gross change.  A window per run: a run has at most
    one row per charted week (a few more if rows are stored twice), so its
    group is bounded by the number of weeks, not by the data."""
    run = Window.partitionBy("title", "filmid").orderBy("yr_week", "rank")
    g = money(F.col("gross"))
    # A film charts once a week: of repeated rows the best rank counts.
    rows = chart.groupBy("title", "filmid", "yr_week").agg(
        F.min(F.struct("rank", g.alias("gross"))).alias("row")).select(
        "title", "filmid", "yr_week", "row.rank", "row.gross")
    return rows.select(
        "title", "filmid", "yr_week", "rank", "gross",
        F.lag("yr_week").over(run).alias("previous_week"),
        F.lag("rank").over(run).alias("previous_rank"),
        (F.col("gross") - F.lag("gross").over(run)).alias("gross_change"))


def number_one_reigns(chart: DataFrame) -> DataFrame:
    """Every unbroken run of charted weeks that a title spent at rank 1: title,
    first_week, last_week and weeks.

    Weeks are numbered in order, so a week without a chart breaks no run.  Both
    windows sort weeks, of which there are 53 a year however large the data.
    """
    weeks = (chart.where(F.col("yr_week").isNotNull()).select("yr_week").distinct()
             .withColumn("_week_no", F.row_number().over(Window.orderBy("yr_week"))))
    held = (chart.where((F.col("rank") == 1) & F.col("title").isNotNull())
            .select("title", "yr_week").distinct().join(weeks, "yr_week"))
    place = F.row_number().over(Window.partitionBy("title").orderBy("_week_no"))
    # Within one run the week number and the place in the title's list grow alike.
    return (held.withColumn("_run", F.col("_week_no") - place)
            .groupBy("title", "_run")
            .agg(F.min("yr_week").alias("first_week"), F.max("yr_week").alias("last_week"),
                 F.count(F.lit(1)).alias("weeks"))
            .drop("_run"))


def recovered_film_ids(chart: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Chart titles without a film id, with the id that stands beside the same
    title in either chart within a year: yr_week, title, candidates and filmid.

    ``filmid`` is NULL unless there is exactly one candidate.
    """
    year = F.substring("yr_week", 1, 4).try_cast("bigint")
    lacking = chart.where(F.col("filmid").isNull()).select("yr_week", "title").distinct()
    known = (chart.select("title", "filmid", year.alias("year"))
             .unionByName(lifetime.select("title", "filmid", "year"))
             .where("title is not null and filmid is not null and year is not null").distinct())
    near = known.select("title", "filmid", F.explode(F.array(
        F.col("year") - 1, F.col("year"), F.col("year") + 1)).alias("_year"))
    found = near.groupBy("title", "_year").agg(
        F.countDistinct("filmid").alias("candidates"), F.min("filmid").alias("filmid"))
    joined = lacking.withColumn("_year", year).join(found, ["title", "_year"], "left")
    return joined.select("yr_week", "title",
                         F.coalesce("candidates", F.lit(0)).alias("candidates"),
                         F.when(F.col("candidates") == 1, F.col("filmid")).alias("filmid"))


def yearly_box_office(chart: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Films of every year ranked by what their weekends grossed: year, pos, filmid,
    title, gross and weeks.

    Rows without a film id take the recovered one; without that, a title is a film
    of its own.  The window sorts the films of one year.
    """
    found = recovered_film_ids(chart, lifetime).select(
        "yr_week", "title", F.col("filmid").alias("_found"))
    rows = chart.join(found, ["yr_week", "title"], "left").withColumn(
        "filmid", F.coalesce("filmid", "_found"))
    dollars = F.regexp_replace("gross", r"[$,\s]", "").try_cast("bigint")
    films = rows.groupBy(
        F.substring("yr_week", 1, 4).cast("int").alias("year"), "filmid",
        F.when(F.col("filmid").isNull(), F.col("title")).alias("_title")).agg(
        F.min(F.struct("yr_week", "title")).alias("_first"),
        F.coalesce(F.sum(dollars), F.lit(0)).alias("gross"),
        F.countDistinct("yr_week").alias("weeks"))
    place = F.rank().over(Window.partitionBy("year").orderBy(F.desc("gross")))
    return films.select("year", place.cast("bigint").alias("pos"), "filmid", "_first.title",
                        "gross", "weeks")


def chart_continuity_faults(chart: DataFrame) -> DataFrame:
    """Chart rows whose last-week rank the chart of the week before doesn't bear out:
    yr_week, title, rank, last_week and found_rank, the title's best rank in that chart.

    Rows are checked where the week before has any.  Before a year's first week
    comes week 53 of the last year, or week 52 if that has no rows.
    """
    year, week = F.substring("yr_week", 1, 4).cast("int"), F.substring("yr_week", 6, 2).cast("int")
    following = F.array(week_key(year, week + 1), F.when(week >= 52, week_key(year + 1, F.lit(1))))
    weeks = chart.select("yr_week").distinct().select(
        F.explode(following).alias("_next"), F.col("yr_week").alias("_before")).groupBy(
        "_next").agg(F.max("_before").alias("_before"))
    said = integer_of("last_week")
    rows = chart.where(said.isNotNull()).select(
        "yr_week", "title", "rank", said.alias("last_week")).distinct()
    ranks = chart.groupBy(F.col("yr_week").alias("_before"), "title").agg(
        F.collect_set("rank").alias("_ranks"), F.min("rank").alias("found_rank"))
    checked = rows.join(weeks, rows["yr_week"] == weeks["_next"]).join(
        ranks, ["_before", "title"], "left")
    borne_out = F.coalesce(F.array_contains("_ranks", F.col("last_week")), F.lit(False))
    return checked.where(~borne_out).select("yr_week", "title", "rank", "last_week", "found_rank")


def director_filmographies(winners: DataFrame, crew: DataFrame, names: DataFrame,
                           chart: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Every director's published films in order of opening, with opening rank
    and lifetime gross.

    A film published under several keys counts once, under its earliest.  All
    listed directors count; the window sorts one person's films.
    """
    films = winners.where(F.col("filmid").isNotNull()).groupBy("filmid").agg(
        F.min(F.struct("yr_week", "film_key")).alias("k")).select(
        "filmid", "k.film_key", "k.yr_week")
    people = F.array_distinct(F.filter(F.split("directors", ",", -1), lambda p: p != ""))
    directed = crew.select("filmid", F.explode(people).alias("person_id")).distinct()
    ranks = opening_ranks(winners, chart).select("film_key", "rank")
    gross = lifetime_by_film(lifetime).select("filmid", "lifetime_gross")
    credits = (films.join(gross, "filmid", "left").join(directed, "filmid")
               .join(ranks, "film_key", "left")
               .join(names.select(F.col("id").alias("person_id"), "name"), "person_id", "left"))
    career = Window.partitionBy("person_id").orderBy("yr_week", "film_key")
    return credits.select(
        "person_id", "name", F.row_number().over(career).cast("bigint").alias("film_no"),
        "film_key", "yr_week", "rank", "lifetime_gross")


def misnamed_review_films(totals: DataFrame, film_keys: DataFrame) -> DataFrame:
    """Review totals of unpublished film keys, with the published key that differs
    only in letter case or white space: film_key, total_score, num_votes, matches
    (how many published keys are alike) and published_key (if it is one)."""
    space = " \\t\\r\\n"
    alike = F.lower(F.regexp_replace(
        F.regexp_replace("film_key", f"^[{space}]+|[{space}]+$", ""), f"[{space}]+", " "))
    published = film_keys.groupBy(alike.alias("_alike")).agg(
        F.count(F.lit(1)).alias("matches"), F.min("film_key").alias("published_key"))
    astray = totals.join(film_keys.select("film_key"), "film_key", "left_anti")
    return astray.withColumn("_alike", alike).join(published, "_alike", "left").select(
        "film_key", "total_score", "num_votes",
        F.coalesce("matches", F.lit(0)).alias("matches"),
        F.when(F.col("matches") == 1, F.col("published_key")).alias("published_key"))
