"""Streaming totals against batch totals, restarts, and file and cell round trips."""

import tempfile

from pyspark.sql import functions as F

from marquee.functions.columns import chart_key
from marquee.operators import ratings as R
from marquee.plans import queries as Q
from marquee.sources.files import (DUMP_HEADERS, read_chart_csv, read_dump_tsv,
                                   write_chart_csv, write_dump_tsv)
from marquee.sources.serving import chart_cells_to_rows, publish, rows_to_cells
from marquee.sources.tables import read_table
from marquee.streaming.reviews import (StreamFolders, message_file_stream, read_receipts,
                                       read_review_totals, run_until_caught_up,
                                       start_review_receipts, start_review_totals)
from tests.conftest import as_bag

MESSAGES = "msg_partition int, msg_offset bigint, sent_at timestamp, value string"


def review(i, film, score, partition=0):
    # A review message made up for the test.
    return (partition, i, None, f'{{"film":"{film}","review":"{score}"}}')


def test_stream_totals_equal_batch_totals_however_split(spark, sf001):
    messages = read_table(spark, sf001, "review_messages")
    topic = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    # The same messages in four files, so the stream sees several batches.
    messages.repartition(4).write.mode("overwrite").parquet(topic)
    folders = StreamFolders(tempfile.mkdtemp(prefix="stream-", dir="/tmp"))
    stream = message_file_stream(spark, topic, max_files_per_trigger=1)
    run_until_caught_up([start_review_totals(stream, folders, interval=None)])
    batch = R.review_totals(R.parsed_reviews(messages))
    assert as_bag(read_review_totals(spark, folders).collect()) == as_bag(batch.collect())


def test_restart_counts_every_review_once(spark):
    topic = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    folders = StreamFolders(tempfile.mkdtemp(prefix="stream-", dir="/tmp"))
    first = [review(i, "Salt Road (1999)", 7) for i in range(25)]
    spark.createDataFrame(first, MESSAGES).write.mode("append").parquet(topic)
    run_until_caught_up([start_review_totals(message_file_stream(spark, topic), folders,
                                             interval=None)])
    got = read_review_totals(spark, folders).collect()
    assert [(r.total_score, r.num_votes) for r in got] == [(175, 25)]
    # A stored copy of an earlier message and one new review arrive after a restart.
    later = [review(3, "Salt Road (1999)", 7), review(25, "Salt Road (1999)", 3)]
    spark.createDataFrame(later, MESSAGES).write.mode("append").parquet(topic)
    run_until_caught_up([start_review_totals(message_file_stream(spark, topic), folders,
                                             interval=None)])
    got = read_review_totals(spark, folders).collect()
    assert [(r.total_score, r.num_votes) for r in got] == [(178, 26)]


def test_receipts_cover_every_counted_review(spark):
    topic = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    folders = StreamFolders(tempfile.mkdtemp(prefix="stream-", dir="/tmp"))
    rows = [review(i, f"Film {i % 3} (2000)", 1 + i % 10) for i in range(30)]
    rows.append((0, 99, None, "not json"))
    spark.createDataFrame(rows, MESSAGES).write.mode("append").parquet(topic)
    run_until_caught_up([start_review_receipts(message_file_stream(spark, topic), folders,
                                               interval=None)])
    receipts = read_receipts(spark, folders).collect()
    assert len(receipts) == 30
    assert all(r.message.startswith("Updated speed layer for review for Film ")
               for r in receipts)


def test_encoded_reviews_decode_back(spark):
    reviews = spark.createDataFrame([(0, 1, "Café \"Q\" (2001)", 7), (0, 2, "Plain (1999)", 10)],
                                    "msg_partition int, msg_offset bigint, film_key string, "
                                    "review bigint")
    encoded = R.encode_reviews(reviews).withColumn("sent_at", F.lit(None).cast("timestamp"))
    back = R.parsed_reviews(encoded).select("msg_partition", "msg_offset", "film_key", "review")
    assert as_bag(back.collect()) == as_bag(reviews.collect())


def test_chart_csv_round_trip_keeps_quotes_commas_and_nulls(spark):
    rows = [(1, "-", "tt1", 'The "Big", One & Co', "$10", None, " 1,000 ", "", "$5", "$30", 2,
             "Dist", "1999W21"),
            (None, None, None, "夏の Shadow\nline", None, None, None, None, None, None,
             None, None, "1999W22")]
    chart = spark.createDataFrame(rows, Q.jobs.WEEKLY_SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/weekly"
    write_chart_csv(chart, path)
    back = read_chart_csv(spark, path, Q.jobs.WEEKLY_SCHEMA)
    assert as_bag(back.collect()) == as_bag(chart.collect())


def test_title_dump_round_trip(spark):
    raw = spark.createDataFrame(
        [("tconst", "titleType", "p", "o", "isAdult", "startYear", "e", "r", "g"),
         ("tt1", "movie", '"Odd start', "x", "0", "\\N", "\\N", "90", "Drama"),
         ("tt2", "short", " spaced ", "", "1", "1999", "\\N", "\\N", "\\N")],
        "filmid string, titletype string, primarytitle string, originaltitle string, "
        "adult string, startyear string, endyear string, runtime_min string, genres string")
    path = tempfile.mkdtemp(prefix="tsv-", dir="/tmp") + "/titles"
    write_dump_tsv(raw.where("filmid != 'tconst'"), path, DUMP_HEADERS["title_basics"])
    back = read_dump_tsv(spark, path, 9)
    typed = Q.C.typed_title_basics
    assert as_bag(typed(back).collect()) == as_bag(typed(raw).collect())


def test_cells_round_trip_and_counter_bytes(spark):
    rows = spark.createDataFrame(
        [("1999W21", 1, "A", 200), ("1999W21", 101, "B", None)],
        "yr_week string, rank bigint, title string, num_votes bigint")
    keyed = rows.select(chart_key("yr_week", "rank").alias("chart_key"), "*")
    cells = rows_to_cells(keyed, "chart", "chart_key", "films", counters=("num_votes",))
    votes = cells.where("column = 'films:num_votes'").collect()
    assert [bytes(c.value).hex().upper() for c in votes] == ["00000000000000C8"]
    back = chart_cells_to_rows(cells, keyed.drop("chart_key").schema)
    assert as_bag(back.select(*keyed.columns).collect()) == as_bag(keyed.collect())


def test_publish_upserts_and_keeps_other_keys(spark):
    root = tempfile.mkdtemp(prefix="serving-", dir="/tmp")
    first = spark.createDataFrame([("a", 1), ("b", 2), (None, 9)], "k string, v bigint")
    publish(spark, first, root, "t", "k")
    second = spark.createDataFrame([("b", 20), ("c", 3)], "k string, v bigint")
    current = publish(spark, second, root, "t", "k")
    assert sorted(tuple(r) for r in current.collect()) == [("a", 1), ("b", 20), ("c", 3)]
    rejects = spark.read.parquet(f"{root}/_rejects/t/v=1").collect()
    assert [(r.k, r.reason) for r in rejects] == [(None, "null_key")]


def test_gzipped_dump_is_loaded_as_a_named_table(spark):
    import gzip
    import os

    from marquee.plans import jobs

    folder = tempfile.mkdtemp(prefix="dumps-", dir="/tmp")
    path = os.path.join(folder, "title.ratings.tsv.gz")
    # Catalog lines made up for the test, with a header line and a null marker.
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("tconst\taverageRating\tnumVotes\ntt1\t8.2\t100\ntt2\t\\N\t7\n")
    for _ in range(2):  # a second load replaces the first
        report = jobs.load_dumps(spark, {"title_ratings": path}, folder + "/tables")
        assert sorted(tuple(r) for r in report.collect()) == [
            ("title_ratings", "avg_rating", 2, "decimal(3,1)", 2, 1),
            ("title_ratings", "filmid", 1, "string", 2, 2),
            ("title_ratings", "num_votes", 3, "bigint", 2, 2)]
    assert sorted((r.filmid, str(r.avg_rating), r.num_votes)
                  for r in spark.table("title_ratings").collect()) == [
        ("tt1", "8.2", 100), ("tt2", "None", 7)]


def test_gzipped_lines_are_dealt_out_before_they_are_split(spark):
    import gzip

    path = tempfile.mkdtemp(prefix="dumps-", dir="/tmp") + "/lines.tsv.gz"
    # Equal catalog lines made up for the test.
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("tconst\taverageRating\n" + "tt1\t8.2\n" * 400)
    rows = read_dump_tsv(spark, path, 2, partitions=4).where("c0 != 'tconst'")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    reading = plan[plan.index("Exchange"):]
    assert "split(" not in reading and "RoundRobin" not in reading
    shares = rows.groupBy(F.spark_partition_id()).count().collect()
    assert len(shares) == 4 and sum(r["count"] for r in shares) == 400
    assert {tuple(r) for r in rows.collect()} == {("tt1", "8.2")}


def test_jobs_run_together_do_not_wait_for_each_other(spark):
    from threading import Barrier

    from marquee.session import run_together

    met = Barrier(2, timeout=30)
    counted = {}

    def job(name):
        met.wait()
        counted[name] = spark.range(len(name)).count()

    run_together(spark, job, ["a", "bc"])
    assert counted == {"a": 1, "bc": 2}


def test_replayed_batch_changes_nothing(spark):
    import os

    topic = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    folders = StreamFolders(tempfile.mkdtemp(prefix="stream-", dir="/tmp"))
    for part in range(3):
        rows = [review(part * 10 + i, f"Film {i % 2} (2000)", 1 + i) for i in range(10)]
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(topic)
    stream = message_file_stream(spark, topic, max_files_per_trigger=1)
    run_until_caught_up([start_review_totals(stream, folders, interval=None)])
    before = as_bag(read_review_totals(spark, folders).collect())
    # Forget that the last batch committed, as after a crash between its
    # write and its commit; the restart must run it again.
    commits = os.path.join(folders.checkpoint("totals"), "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run_until_caught_up([start_review_totals(message_file_stream(spark, topic, max_files_per_trigger=1), folders,
                                             interval=None)])
    assert as_bag(read_review_totals(spark, folders).collect()) == before
    assert sum(r[2] for r in before) == 30


def test_compaction_keeps_totals(spark):
    from marquee.streaming.reviews import compact_review_totals

    topic = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    folders = StreamFolders(tempfile.mkdtemp(prefix="stream-", dir="/tmp"))

    def add(rows):
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(topic)
        run_until_caught_up([start_review_totals(
            message_file_stream(spark, topic, max_files_per_trigger=1), folders, interval=None)])

    add([review(i, f"Film {i % 3} (2000)", 1 + i % 10) for i in range(12)])
    add([review(100 + i, "Film 0 (2000)", 5) for i in range(4)])
    before = as_bag(read_review_totals(spark, folders).collect())
    compact_review_totals(spark, folders)
    assert as_bag(read_review_totals(spark, folders).collect()) == before
    add([review(200, "Film 1 (2000)", 10), review(201, "Film 9 (2000)", 2)])
    after = {r.film_key: (r.total_score, r.num_votes)
             for r in read_review_totals(spark, folders).collect()}
    expected = {k: (t, v) for k, t, v in before}
    expected["Film 1 (2000)"] = (expected["Film 1 (2000)"][0] + 10,
                                 expected["Film 1 (2000)"][1] + 1)
    expected["Film 9 (2000)"] = (2, 1)
    assert after == expected


def test_cells_of_another_family_are_an_error(spark):
    import pytest
    from pyspark.errors import PySparkException

    cells = spark.createDataFrame([("1999W211000001", "titles:yr_week", b"1999W21")],
                                  "key string, column string, value binary")
    schema = spark.createDataFrame([], "yr_week string").schema
    with pytest.raises(PySparkException):
        chart_cells_to_rows(cells, schema).collect()


def test_quarantine_holds_each_reject_once(spark, sf001):
    from marquee.streaming.reviews import read_rejects, start_review_quarantine

    messages = read_table(spark, sf001, "review_messages")
    topic = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    messages.repartition(3).write.mode("overwrite").parquet(topic)
    folders = StreamFolders(tempfile.mkdtemp(prefix="stream-", dir="/tmp"))
    stream = message_file_stream(spark, topic, max_files_per_trigger=1)
    run_until_caught_up([start_review_quarantine(stream, folders, interval=None)])
    got = read_rejects(spark, folders).select("msg_partition", "msg_offset", "value", "reason")
    assert as_bag(got.collect()) == as_bag(R.review_rejects(messages).collect())


def test_messages_without_an_id_all_count(spark):
    topic = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    folders = StreamFolders(tempfile.mkdtemp(prefix="stream-", dir="/tmp"))
    big = (1 << 62) + 1
    rows = [(None, None, None, review(0, "A (2000)", 3)[3])] * 3 + [
        review(big, "A (2000)", 5), review(big, "A (2000)", 5), review(big + 1, "A (2000)", 6),
        review(-5, "A (2000)", 2, partition=None)]
    spark.createDataFrame(rows, MESSAGES).write.mode("append").parquet(topic)
    run_until_caught_up([start_review_totals(message_file_stream(spark, topic), folders,
                                             interval=None)])
    assert [(r.total_score, r.num_votes) for r in read_review_totals(spark, folders).collect()] == [
        (22, 6)]


def test_running_job_removes_folders_that_snapshots_cover(spark):
    import os

    from marquee.streaming.reviews import read_topic_account

    topic = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    folders = StreamFolders(tempfile.mkdtemp(prefix="stream-", dir="/tmp"))
    for part in range(7):
        # Every second offset, the first one of each file also in the file before.
        rows = [review(part * 20 + 2 * i, "Film (2000)", 5) for i in range(11)]
        rows.append((0, part * 20 + 1, None, "not json"))
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(topic)
    stream = message_file_stream(spark, topic, max_files_per_trigger=1)
    run_until_caught_up([start_review_totals(stream, folders, interval=None,
                                             batches_per_snapshot=2)])
    left = [f for f in os.listdir(folders.totals) if f.startswith("batch_id")]
    assert sorted(left) == ["batch_id=4", "batch_id=5", "batch_id=6"]
    assert [f for f in os.listdir(folders.compacted)] == ["upto=5"]
    assert [tuple(r) for r in read_review_totals(spark, folders).collect()] == [
        ("Film (2000)", 71 * 5, 71)]
    assert [tuple(r) for r in read_topic_account(spark, folders).collect()] == [
        (0, 0, 140, 78, 63, 6, 71, 7)]


def test_score_spread_matches_all_reviews_and_survives_a_restart(spark, sf001):
    from collections import Counter, defaultdict

    from marquee.streaming.reviews import score_spread, start_score_spread

    messages = read_table(spark, sf001, "review_messages")
    parts = messages.randomSplit([1.0, 1.0, 1.0], seed=3)
    topic = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    folders = StreamFolders(tempfile.mkdtemp(prefix="stream-", dir="/tmp"))

    def run(new):
        new.coalesce(1).write.mode("append").parquet(topic)
        run_until_caught_up([start_score_spread(
            message_file_stream(spark, topic, max_files_per_trigger=1), folders, interval=None)])

    run(parts[0])
    run(parts[1].unionByName(parts[0].limit(500)))  # restarted, with copies of earlier messages
    run(parts[2])
    spread = defaultdict(Counter)
    for r in R.parsed_reviews(messages).collect():
        spread[r.film_key][r.review] += 1
    expected = {}
    for film, votes in spread.items():
        scores = sorted(votes.elements())
        expected[film] = ([votes[n] for n in range(1, 11)], scores[(len(scores) - 1) // 2])
    got = {r.film_key: (r.votes, r.median_score) for r in score_spread(spark, folders).collect()}
    assert got == expected
    film = max(expected)
    assert [(r.votes, r.median_score) for r in score_spread(spark, folders, film).collect()] == [
        expected[film]]


def test_tables_are_switched_without_a_gap(spark, sf0001, tmp_path, monkeypatch):
    from marquee.plans import jobs

    pages = read_table(spark, sf0001, "chart_pages")
    expected = {}
    for load in ("first", "second"):
        some = pages if load == "second" else pages.where("url like '%release%' or url like '%1977%'")
        jobs.land_charts(spark, some, f"{tmp_path}/{load}", "orc")
        expected[load] = jobs.read_charts(spark, f"{tmp_path}/{load}", "orc")[0].collect()
    seen, sql = [], spark.sql

    def watched(text):  # what a reader finds after each step of the second load
        result = sql(text)
        seen.append(spark.catalog.tableExists("weekly_charts"))
        return result

    for load in ("first", "second"):
        monkeypatch.setattr(spark, "sql", watched)
        jobs.register_tables(spark, {"weekly_charts": f"{tmp_path}/{load}/weekly_box_office"}, "orc")
        monkeypatch.undo()
        assert as_bag(spark.table("weekly_charts").collect()) == as_bag(expected[load])
    assert seen and all(seen) and len(expected["second"]) >= len(expected["first"]) > 0
    assert as_bag(expected["second"]) == as_bag(Q.weekend_chart(spark, sf0001).collect())
