"""Inputs that are rare in the sample tables: line endings, trailing text, links with '&'."""

import datetime as dt
import itertools

from marquee.functions.columns import average_rating
from marquee.operators import extract, ratings, views
from marquee.sources import files, serving
from marquee.streaming import reviews as stream


def test_cells_keep_carriage_returns_in_staged_files(spark, tmp_path):
    rows = [(1, "a\r\nb"), (2, "c\rd"), (3, None), (4, ""), (5, "\u0001"), (6, "e\nf"), (7, 'q"')]
    table = spark.createDataFrame(rows, "n int, t string").coalesce(1)
    files.write_chart_csv(table, str(tmp_path / "csv"))
    back = files.read_chart_csv(spark, str(tmp_path / "csv"), table.schema)
    assert sorted(map(tuple, back.collect())) == rows
    lines = table.where("t is null or not contains(t, '\n')").selectExpr("t", "string(n) as n")
    files.write_dump_tsv(lines, str(tmp_path / "tsv"), ("t", "n"))
    got = {tuple(r) for r in files.read_dump_tsv(spark, str(tmp_path / "tsv"), 2).collect()}
    assert got == {("t", "n"), ("c\rd", "2"), ("\\N", "3"), ("", "4"), ("\u0001", "5"), ('q"', "7")}


def test_review_json_is_read_exactly(spark):
    good, now = '{"film":"X","review":"7"', dt.datetime(2020, 11, 1)
    values = [good + "}", good + '}] garbage', good + ',"a":1,"a":2}', good + '},"x"', "[1]"]
    table = spark.createDataFrame([(0, i, now, v) for i, v in enumerate(values)],
                                  "msg_partition int, msg_offset long, sent_at timestamp, value string")
    assert {r.msg_offset for r in ratings.parsed_reviews(table).collect()} == {0, 2}


def test_the_json_of_a_message_is_parsed_once(spark):
    messages = spark.createDataFrame([(0, 1, "{}")], "msg_partition int, msg_offset long, value string")
    plan = ratings.decode_messages(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_messages_read_alike_with_and_without_spaces(spark):
    # Odd members made up for the test; only messages without spaces can have the web form's writing.
    films = ['"A"', '""', '"é"', '"a\\"b"', '"a\tb"', '"}"', "5", "null", f'"{"L" * 1001}"',
             '"A","review":"5"}']
    scores = ['"5"', "5", '"10"', "11", '"0"', '"07"', "07", "7.0", '" 7"', '"+7"', "null", '5"']
    rows = [(n, f'{{"film":{film},"review":{score}}}', f'{{ "film":{film},"review":{score}}}')
            for n, (film, score) in enumerate(itertools.product(films, scores))]
    table = spark.createDataFrame(rows, "n int, short string, spaced string")
    short, spaced = (sorted(map(tuple, ratings.decode_messages(table.select(
        "n", table[c].alias("value"))).drop("value").collect())) for c in ("short", "spaced"))
    assert short == spaced
    assert short[:4] == [(0, "A", 5, None), (1, "A", 5, None), (2, "A", 10, None),
                         (3, "A", None, "bad_score")]


def test_the_web_forms_messages_are_not_parsed(spark):
    messages = spark.createDataFrame([("{}",)], "value string")
    plan = ratings.decode_messages(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert "CASE WHEN (_form_film" in plan.split("parseJson")[0].rsplit("Generate", 1)[-1]


def test_the_web_forms_messages_are_matched_once(spark):
    messages = spark.createDataFrame([("{}",)], "value string")
    plan = ratings.decode_messages(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count('{"film"') == 1


def test_messages_of_other_days_are_not_decoded(spark):
    messages = spark.createDataFrame([(dt.datetime(2020, 11, 1), "{}")],
                                     "sent_at timestamp, value string")
    day = ratings.decode_messages(messages).where("sent_at >= '2020-11-01'")
    plan = day._jdf.queryExecution().optimizedPlan().toString()
    # Plans list their last step first.
    assert "Filter" not in plan[:plan.rindex("Generate")]


def test_ratings_are_divided_in_integers(spark):
    rows = spark.createDataFrame([(10575007, 1500001), (167, 20), (5, 0)], "t long, v long")
    assert [r[0] for r in rows.select(average_rating("t", "v")).collect()] == ["7.0", "8.4", None]


def test_links_and_weeks_of_pages(spark):
    when = dt.datetime(2020, 1, 1)
    site = "https://charts.example.com/"
    cell = '<table><tr><td><a href="/r?x=1&region=us&amp;section=2">A &amp; B</a></td></tr></table>'
    pages = spark.createDataFrame(
        [(site + "weekend/1999W21/", when, 200, cell),
         (site + "weekend/1999W21/?ref_=a", when + dt.timedelta(1), 200, cell),
         (site + "release/rl1/", when, 200, '<a href="/go?to=title/abc?x=/title/tt1/">f</a>')],
        "url string, fetched_at timestamp, status int, html string")
    assert {(r.text, r.href) for r in extract.page_cells(pages).collect()} == {
        ("A & B", "/r?x=1&region=us&section=2")}
    weeks = extract.weekend_page_index(pages)
    assert weeks.count() == 44 * 53
    assert [r.fetched_at for r in weeks.where("url is not null").collect()] == [
        when + dt.timedelta(1)]
    assert [r.filmid for r in extract.release_film_ids(pages).collect()] == ["tt1"]


def test_publishing_goes_on_after_a_publish_that_stopped(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    rows.write.parquet(str(tmp_path / "t" / "v=1"))  # written, never logged
    serving.publish(spark, rows, str(tmp_path), "t", "k")
    serving.publish(spark, spark.createDataFrame([("b", 2)], "k string, v int"), str(tmp_path),
                    "t", "k")
    assert serving.read_serving(spark, str(tmp_path), "t").count() == 2


def test_equal_new_reviews_all_count(spark, tmp_path):
    stream.publish_reviews(spark.createDataFrame([("X (1999)", 7)] * 10, "film_key string, review long"),
                           path=str(tmp_path / "topic"))
    messages = spark.read.parquet(str(tmp_path / "topic"))
    assert ratings.review_totals(ratings.parsed_reviews(messages)).first().num_votes == 10


def test_repeated_chart_rows_are_no_previous_week(spark):
    rows = [("A", "tt1", "1999W01", 1, "$10"), ("A", "tt1", "1999W02", 2, "$7")]
    chart = spark.createDataFrame(rows + rows, "title string, filmid string, yr_week string, "
                                  "rank long, gross string")
    assert [(r.yr_week, r.previous_week) for r in views.film_weekly_trajectory(chart).orderBy(
        "yr_week").collect()] == [("1999W01", None), ("1999W02", "1999W01")]
