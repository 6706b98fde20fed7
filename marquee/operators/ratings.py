"""Review messages and rating counters.

A rating is kept as two additive counters per film key, total score and vote
count, so batch seeds and streamed review totals combine by summing and the
mean is formed only for display.  The same parsing and totals serve the
batch jobs and the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import average_rating, thousands

MESSAGE_ID = ("msg_partition", "msg_offset")
MIN_SCORE, MAX_SCORE = 1, 10
# Variant types of a JSON number written without fraction or exponent.
JSON_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
SCORE_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# A countable review as the web form writes it: no white space, the film before the
# score, and no character in the film that JSON escapes.  Its first group is the film.
FORM_MESSAGE = (r'^\{"film":"([^"\\\x00-\x1f]{1,1000})","review":("?)('
                + "|".join(str(n) for n in range(MIN_SCORE, MAX_SCORE + 1)) + r')\2\}\z')


def decode_messages(messages: DataFrame) -> DataFrame:
    """Each message with ``film_key``, ``review`` and ``reason``.

    reason is NULL for a countable review, else the first that applies:
    'malformed' (not one JSON object), 'no_film' (film missing, not a string
    or empty) or 'bad_score' (review not an integer, or a string spelling
    one, from 1 to 10).  A message in the form that the web form writes is read
    by one pattern, at a third of the cost of parsing it; every other one is
    parsed on the JVM into a variant.  The text becomes the first item of an
    array that ends with the text's digest: text after the object cannot close
    that array early and still end in the digest.
    """
    # A repeated member is no error, also in sessions that were set up elsewhere.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # In that form the score is what follows the last colon, which costs less than another match.
    matched = _with_once(messages, _form_film=F.regexp_extract("value", FORM_MESSAGE, 1),
                         _form_score=F.translate(F.substring_index("value", ":", -1), '"}', ""))
    in_form = F.col("_form_film") != ""
    digest = F.sha2("value", 256)
    wrapped = F.concat(F.lit("["), F.col("value"), F.lit(',"'), digest, F.lit('"]'))
    parsed = _with_once(matched, _items=F.when(~in_form, F.try_parse_json(wrapped)))

    def item(path: str, dtype: str) -> Column:
        return F.try_variant_get("_items", path, dtype)

    film_type, score_type = (F.schema_of_variant(item(f"$[0].{member}", "variant"))
                             for member in ("film", "review"))
    score = (F.when(score_type == "STRING", F.regexp_extract(
                 item("$[0].review", "string"), SCORE_TEXT, 1).try_cast("bigint"))
             .when(score_type.isin(*JSON_INTEGER_TYPES), item("$[0].review", "bigint")))
    read = _with_once(
        parsed,
        _is_object=(item("$[1]", "string") == digest)
        & F.schema_of_variant(item("$[0]", "variant")).startswith("OBJECT<"),
        _film=F.when(film_type == "STRING", item("$[0].film", "string")),
        _score=score)

    is_object = F.coalesce(in_form | F.col("_is_object"), F.lit(False))
    film = F.when(in_form, F.col("_form_film")).when(is_object, F.col("_film"))
    score = F.when(in_form, F.col("_form_score").try_cast("bigint")).when(is_object, F.col("_score"))
    has_film = F.coalesce(film != "", F.lit(False))
    good_score = F.coalesce(score.between(MIN_SCORE, MAX_SCORE), F.lit(False))
    reason = (F.when(~is_object, "malformed")
              .when(~has_film, "no_film")
              .when(~good_score, "bad_score"))
    return read.select(
        *messages.columns,
        F.when(has_film, film).alias("film_key"),
        F.when(good_score, score).alias("review"),
        reason.alias("reason"))


def _with_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Rows with more columns, each computed once a row.

    A plain projection is merged into what uses it, which repeats an expression for
    each use, and the JSON parse with it; a generator is not merged.  Filters on the
    columns that were there before still apply first.
    """
    return rows.select("*", F.inline(F.array(F.struct(
        *[c.alias(name) for name, c in columns.items()]))))


def unique_messages(messages: DataFrame) -> DataFrame:
    """One row per message id: stored copies of a message count once, while
    the same value under another offset stays a separate message, and so does
    every message without an id."""
    no_id = F.col("msg_partition").isNull() | F.col("msg_offset").isNull()
    own = messages.withColumn("_own", F.when(no_id, F.monotonically_increasing_id()))
    return own.dropDuplicates([*MESSAGE_ID, "_own"]).drop("_own")


def decoded_unique_messages(messages: DataFrame) -> DataFrame:
    """Each message once, decoded.  Copies are dropped first, so every message
    is decoded once, in parallel over the de-duplicating shuffle's partitions
    however few files the topic was stored in."""
    return decode_messages(unique_messages(messages.select(*MESSAGE_ID, "sent_at", "value")))


def parsed_reviews(messages: DataFrame) -> DataFrame:
    """Countable reviews: msg_partition, msg_offset, film_key, review, sent_at."""
    return (decoded_unique_messages(messages).where(F.col("reason").isNull())
            .select(*MESSAGE_ID, "film_key", "review", "sent_at"))


def review_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be counted: msg_partition, msg_offset, value, reason."""
    return (decoded_unique_messages(messages).where(F.col("reason").isNotNull())
            .select(*MESSAGE_ID, "value", "reason"))


def review_totals(reviews: DataFrame) -> DataFrame:
    """Sum of scores and number of reviews per film key.

    Partial sums are formed before the shuffle, so a film holding a large
    share of all reviews costs one row per map task, not one task.
    """
    return reviews.groupBy("film_key").agg(
        F.sum("review").cast("bigint").alias("total_score"),
        F.count(F.lit(1)).alias("num_votes"))


def live_ratings(seed: DataFrame, totals: DataFrame) -> DataFrame:
    """Seed counters plus review totals per film key; a side that is missing
    or NULL counts as zero, so films known only from reviews start at zero."""
    both = seed.select("film_key", "total_score", "num_votes").unionByName(
        totals.select("film_key", "total_score", "num_votes"))
    return (both.groupBy("film_key")
            .agg(F.coalesce(F.sum("total_score"), F.lit(0)).cast("bigint").alias("total_score"),
                 F.coalesce(F.sum("num_votes"), F.lit(0)).cast("bigint").alias("num_votes")))


def rating_display(live: DataFrame) -> DataFrame:
    """Mean rating to one decimal (half up) and votes with thousands separators."""
    return live.select(
        "film_key",
        average_rating("total_score", "num_votes").alias("avg_rating"),
        thousands("num_votes").alias("num_votes"))


def encode_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews as the JSON messages the web form publishes: both members are
    strings and the message has no key."""
    value = F.to_json(F.struct(F.col("film_key").alias("film"),
                               F.col("review").cast("string").alias("review")))
    return reviews.select(*MESSAGE_ID, value.alias("value"))


def review_activity_daily(reviews: DataFrame) -> DataFrame:
    """Per film key and day (UTC date of sent_at): number of reviews, their
    score total and mean (one decimal, half up), to watch ratings drift after
    a film opens."""
    daily = reviews.groupBy("film_key", F.to_date("sent_at").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("review").cast("bigint").alias("total_score"))
    return daily.select("film_key", "day", "reviews", "total_score",
                        average_rating("total_score", "reviews").alias("avg_rating"))
