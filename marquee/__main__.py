"""Command line: run the jobs and the report over a folder of input tables.

    python -m marquee report  <tables> [--film KEY] [--out PATH]
    python -m marquee build   <tables> <warehouse>
    python -m marquee publish <tables> <warehouse>
    python -m marquee film    <warehouse> KEY
    python -m marquee stream  <warehouse> --topic-folder PATH [--interval "2 seconds"]
    python -m marquee stream  <warehouse> --brokers HOST:PORT --topic NAME
"""

from __future__ import annotations

import argparse

from marquee.operators.report import served_report_for_film
from marquee.plans import jobs
from marquee.plans import queries as q
from marquee.plans.data import FilmData
from marquee.session import build_session
from marquee.streaming import reviews as s


def _tables(d: FilmData):
    return {n: d.raw(n) for n in ("chart_pages",) + jobs.CATALOG_TABLES}


def report_of(spark, warehouse: str, film: str):
    """One film's report from the published tables and the totals that the stream keeps."""
    return served_report_for_film(
        spark, f"{warehouse}/serving", film,
        s.read_review_totals(spark, s.StreamFolders(f"{warehouse}/stream")))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee")
    parser.add_argument("--master", default=None, help="Spark master; default from spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="opening-weekend report")
    report.add_argument("tables")
    report.add_argument("--film", default=None, help="one film key; all films when left out")
    report.add_argument("--out", default=None, help="write Parquet to this new folder instead of printing")
    for name in ("build", "publish"):
        p = sub.add_parser(name, help=f"{name} the batch views")
        p.add_argument("tables")
        p.add_argument("warehouse")
    film = sub.add_parser("film", help="one film's report from the published tables")
    film.add_argument("warehouse")
    film.add_argument("film")
    stream = sub.add_parser("stream", help="keep review totals current")
    stream.add_argument("warehouse")
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--topic-folder", help="folder the review messages land in")
    source.add_argument("--brokers", help="addresses of the Kafka brokers; needs --topic")
    stream.add_argument("--topic", help="Kafka topic of the review messages")
    stream.add_argument("--interval", default=s.DEFAULT_INTERVAL)
    args = parser.parse_args(argv)
    if args.command == "stream" and bool(args.brokers) != bool(args.topic):
        parser.error("--brokers and --topic go together")

    spark = build_session(args.master)
    if args.command == "report":
        if args.film is None:
            df = q.opening_weekend_report(spark, args.tables)
        else:
            df = q.opening_weekend_report_for_film(spark, args.tables, film=args.film)
        if args.out:
            df.write.parquet(args.out)
        else:
            df.orderBy("filmname", "rank").show(50, truncate=False)
    elif args.command in ("build", "publish"):
        views = jobs.batch_build(spark, _tables(FilmData(spark, args.tables)),
                                 f"{args.warehouse}/batch")
        if args.command == "publish":
            jobs.publish_views(spark, views, f"{args.warehouse}/serving")
    elif args.command == "film":
        report_of(spark, args.warehouse, args.film).orderBy("rank").show(50, truncate=False)
    else:
        folders = s.StreamFolders(f"{args.warehouse}/stream")
        messages = (s.message_topic_stream(spark, args.brokers, args.topic) if args.brokers
                    else s.message_file_stream(spark, args.topic_folder))
        queries = [s.start_review_totals(messages, folders, args.interval),
                   s.start_review_quarantine(messages, folders, args.interval)]
        for running in queries:
            running.awaitTermination()


if __name__ == "__main__":
    main()
