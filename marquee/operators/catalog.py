"""Typing the catalog dumps and joining titles, ratings and crew names.

Dump columns are bound by position, since the dumps' own header names differ
from ours (``tconst`` for ``filmid``).  A header line read as data is dropped
by value, and the two characters ``\\N`` become NULL; nothing else is trimmed
or changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import left_join_on_key
from marquee.functions.columns import (exact_decimal_of, flag_of, integer_of, list_slot,
                                       name_list, null_marker_to_null)
from marquee.sources.store import materialize

TITLE_BASICS_COLUMNS = ("filmid", "titletype", "primarytitle", "originaltitle", "adult",
                        "startyear", "endyear", "runtime_min", "genres")
TITLE_CREW_COLUMNS = ("filmid", "directors", "writers")
TITLE_RATINGS_COLUMNS = ("filmid", "avg_rating", "num_votes")
NAME_BASICS_COLUMNS = ("id", "name", "birthyear", "deathyear", "profession", "knownfor")

# First-column values of the dumps' header lines.
TITLE_HEADER_ID = "tconst"
NAME_HEADER_ID = "nconst"

SLOTS = 3
DIRECTOR_SLOTS = tuple(f"director{i}" for i in range(1, SLOTS + 1))
WRITER_SLOTS = tuple(f"writer{i}" for i in range(1, SLOTS + 1))
CREW_NAME_COLUMNS = DIRECTOR_SLOTS + WRITER_SLOTS


def bind_by_position(raw: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Name the first ``len(names)`` columns of ``raw`` by position, as strings."""
    if len(raw.columns) < len(names):
        raise ValueError(f"expected {len(names)} columns, got {raw.columns}")
    return raw.select([F.col(f"`{c}`").cast("string").alias(n)
                       for c, n in zip(raw.columns, names)])


def _untyped(raw: DataFrame, names: tuple[str, ...], header_id: str) -> DataFrame:
    bound = bind_by_position(raw, names)
    key = names[0]
    not_header = F.coalesce(F.col(key) != F.lit(header_id), F.lit(True))
    return bound.where(not_header).select(
        [null_marker_to_null(n).alias(n) for n in names])


def typed_title_basics(raw: DataFrame) -> DataFrame:
    t = _untyped(raw, TITLE_BASICS_COLUMNS, TITLE_HEADER_ID)
    return t.select(
        "filmid", "titletype", "primarytitle", "originaltitle",
        flag_of("adult").alias("adult"),
        integer_of("startyear", "smallint").alias("startyear"),
        "endyear",
        integer_of("runtime_min").alias("runtime_min"),
        "genres")


def typed_title_crew(raw: DataFrame) -> DataFrame:
    return _untyped(raw, TITLE_CREW_COLUMNS, TITLE_HEADER_ID)


def typed_title_ratings(raw: DataFrame) -> DataFrame:
    t = _untyped(raw, TITLE_RATINGS_COLUMNS, TITLE_HEADER_ID)
    return t.select("filmid",
                    exact_decimal_of("avg_rating", 3, 1).alias("avg_rating"),
                    integer_of("num_votes").alias("num_votes"))


def typed_name_basics(raw: DataFrame) -> DataFrame:
    return _untyped(raw, NAME_BASICS_COLUMNS, NAME_HEADER_ID)


def non_adult_titles(titles: DataFrame) -> DataFrame:
    """Titles whose adult flag is false; an unknown flag counts as adult."""
    return titles.where(F.col("adult") == F.lit(False))


def rated_titles(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Non-adult titles that have a ratings row, with mean rating and votes."""
    return non_adult_titles(titles).join(ratings, "filmid", "inner").select(
        "filmid", "titletype", "primarytitle", "startyear", "runtime_min", "genres",
        "avg_rating", "num_votes")


def crew_slots(crew: DataFrame) -> DataFrame:
    """The first three director ids and writer ids of each title."""
    return crew.select(
        "filmid",
        *[list_slot("directors", i).alias(f"dir{i + 1}") for i in range(SLOTS)],
        *[list_slot("writers", i).alias(f"writer{i + 1}") for i in range(SLOTS)])


def crew_names(crew: DataFrame, names: DataFrame) -> DataFrame:
    """Person names in the six crew slots of each title.

    Rather than one join per slot, the slots are unpivoted into one
    (filmid, slot, id) table, joined once with the person table and folded
    back per title: two shuffles instead of six joins.  A missing id or an
    unknown person leaves only its own slot NULL.
    """
    slots = crew_slots(crew)
    slot_ids = ["dir1", "dir2", "dir3", "writer1", "writer2", "writer3"]
    filled = F.filter(F.array(*[
        F.struct(F.lit(out).alias("slot"), F.col(src).alias("id"))
        for src, out in zip(slot_ids, CREW_NAME_COLUMNS)]), lambda s: s["id"].isNotNull())
    # explode_outer keeps one (NULL, NULL) row for a title with no crew ids.
    long = slots.select("filmid", F.explode_outer(filled).alias("s")).select(
        "filmid", "s.slot", "s.id")
    people = names.select("id", "name").where(F.col("id").isNotNull())
    named = left_join_on_key(long, people, key="id", spread_by=["filmid", "slot"])
    return named.groupBy("filmid").agg(*[
        F.max(F.when(F.col("slot") == s, F.col("name"))).alias(s) for s in CREW_NAME_COLUMNS])


def title_details(rated: DataFrame, crew_named: DataFrame) -> DataFrame:
    """Rated non-adult titles with the six crew names (NULL without a crew row)."""
    return rated.join(crew_named, "filmid", "left").select(
        "filmid", "titletype", "primarytitle", "startyear", "runtime_min", "genres",
        "avg_rating", "num_votes", *CREW_NAME_COLUMNS)


def crew_credit_lists(details: DataFrame) -> DataFrame:
    """Directors and writers of each title as one readable comma list each."""
    return details.select(
        "filmid",
        name_list(*DIRECTOR_SLOTS).alias("directors"),
        name_list(*WRITER_SLOTS).alias("writers"))


def crew_distances(crew: DataFrame, names: DataFrame, person: str | None = None) -> DataFrame:
    """How many shared titles separate each person from one: person_id, name and distance.

    By default that one is in the crew of the most titles (the smallest id of
    several).  Persons are reached step by step through the titles of those reached
    last, so pairs of colleagues are never formed.  Who is met again was reached in
    the last step or the one before, which is all that a step has to leave out.
    """
    ids = F.concat(*[F.coalesce(F.split(c, ",", -1), F.array().cast("array<string>"))
                     for c in ("directors", "writers")])
    credits = materialize(crew.select("filmid", F.explode(F.array_distinct(ids)).alias("person_id"))
                          .where(F.col("person_id") != "").distinct(), "credits")
    if person is None:
        busiest = credits.groupBy("person_id").count().orderBy(F.desc("count"), "person_id").first()
        person = busiest.person_id if busiest else None
    last = materialize(credits.where(F.col("person_id") == F.lit(person)).select("person_id")
                       .distinct(), "reached")
    before, steps = last.limit(0), []
    while not last.isEmpty():
        steps.append(last.withColumn("distance", F.lit(len(steps)).cast("bigint")))
        titles = credits.join(last, "person_id", "left_semi").select("filmid").distinct()
        met = credits.join(titles, "filmid", "left_semi").select("person_id").distinct()
        before, last = last, materialize(
            met.join(last.unionByName(before), "person_id", "left_anti"), "reached")
    reached = reduce(DataFrame.unionByName, steps or [last.withColumn(
        "distance", F.lit(0).cast("bigint"))])
    known = names.select(F.col("id").alias("person_id"), "name")
    return reached.join(known, "person_id", "left").select("person_id", "name", "distance")
