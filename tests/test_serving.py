"""Published serving tables: key lookups reach the scan, and the report served
from them equals the report computed from the input tables."""

import datetime as dt
import tempfile

import pytest

from marquee.operators import report as RP
from marquee.plans import jobs
from marquee.plans import queries as Q
from marquee.plans.data import FilmData
from marquee.sources import serving
from marquee.sources.serving import (Publication, Published, fold, lookup_key, publish,
                                     publish_changes, publish_together, read_published,
                                     read_serving, replaced_folders, scan_prefix)
from tests.conftest import as_bag


@pytest.fixture(scope="module")
def served(spark, sf0001):
    root = tempfile.mkdtemp(prefix="served-", dir="/tmp")
    d = FilmData(spark, sf0001)
    tables = {n: d.raw(n) for n in ("chart_pages",) + jobs.CATALOG_TABLES}
    views = jobs.batch_build(spark, tables, f"{root}/batch")
    jobs.publish_views(spark, views, f"{root}/tables")
    publish(spark, d.review_totals, f"{root}/tables", RP.REVIEW_TOTALS, "film_key")
    return d, f"{root}/tables"


def test_lookups_are_pushed_to_the_scan(spark, served):
    d, root = served
    film = d.film_keys.agg({"film_key": "min"}).first()[0]
    plan = lookup_key(spark, root, "film_keys", film)._jdf \
        .queryExecution().executedPlan().toString()
    assert f"PushedFilters: [IsNotNull(film_key), EqualTo(film_key,{film})]" in plan
    plan = scan_prefix(spark, root, "chart", "1977W01")._jdf \
        .queryExecution().executedPlan().toString()
    assert "StringStartsWith(chart_key,1977W01)" in plan


def test_served_report_equals_computed_report(spark, served):
    d, root = served
    film = d.film_keys.orderBy("film_key").first().film_key
    served_rows = RP.served_report_for_film(spark, root, film)
    requests = d.film_keys.where(d.film_keys.film_key == film)
    computed = RP.opening_weekend_report(requests, d.enriched, d.live)
    assert served_rows.count() > 0
    assert as_bag(served_rows.collect()) == as_bag(computed.collect())
    assert as_bag(Q.opening_weekend_report_for_film(spark, d.base_dir, film).collect()) == as_bag(
        computed.collect())
    assert RP.served_report_for_film(spark, root, "No Such Film (1900)").count() == 0


def test_published_keys_are_unique_and_sorted(spark, served):
    _, root = served
    chart = read_serving(spark, root, "chart")
    keys = [r.chart_key for r in chart.select("chart_key").collect()]
    assert len(keys) == len(set(keys)) and None not in keys
    assert keys == sorted(keys)


def test_adding_the_newest_weekend_equals_publishing_all_pages(spark, served):
    d, whole = served
    newest = d.chart.agg({"yr_week": "max"}).first()[0]
    tables = {n: d.raw(n) for n in ("chart_pages",) + jobs.CATALOG_TABLES}
    earlier = tables | {"chart_pages": tables["chart_pages"].where(f"url not like '%{newest}%'")}
    root = tempfile.mkdtemp(prefix="weekly-", dir="/tmp")
    jobs.publish_views(spark, jobs.batch_build(spark, earlier, f"{root}/batch"), f"{root}/tables")
    added = jobs.add_weekend(spark, tables, f"{root}/tables", newest)
    assert added.where("table = 'chart'").count() > 0
    assert jobs.add_weekend(spark, tables, f"{root}/tables", newest).count() == 0
    expected = read_published(spark, whole)
    for name, table in read_published(spark, f"{root}/tables").items():
        assert as_bag(table.collect()) == as_bag(expected[name].collect())


def table_of(spark, rows, columns="k string, v bigint"):
    return spark.createDataFrame(rows, columns)


def test_a_publish_writes_only_its_own_rows(spark, tmp_path):
    root = str(tmp_path)
    many = table_of(spark, [(f"key{i:04d}", i) for i in range(1000)])
    publish(spark, many, root, "t", "k", partitions=8)
    new = {"t": Publication(table_of(spark, [("key0005", -5), ("key2000", 1), ("key2000", 0)]), "k",
                            removed=table_of(spark, [("key0007", 0)]))}
    assert publish_changes(spark, new, root)["t"].count() == 3
    expected = {f"key{i:04d}": i for i in range(1000)} | {"key0005": -5, "key2000": 0}
    del expected["key0007"]
    assert dict(map(tuple, read_serving(spark, root, "t").collect())) == expected
    # One of eight files of the first layer, and the only one of the second at most.
    assert len(lookup_key(spark, root, "t", "key0005").inputFiles()) == 2
    assert len(lookup_key(spark, root, "t", "key0900").inputFiles()) <= 2
    assert lookup_key(spark, root, "t", "a").inputFiles() == []
    assert [tuple(r) for r in lookup_key(spark, root, "t", "key0005").collect()] == [("key0005", -5)]
    assert lookup_key(spark, root, "t", "key0007").count() == 0
    assert scan_prefix(spark, root, "t", "key000").count() == 9
    # A removed key can come back, also when published rows are to stay.
    publish_together(spark, {"t": Publication(table_of(spark, [("key0007", 70), ("key0001", 9)]),
                                              "k")}, root, replace=False)
    expected["key0007"] = 70
    assert dict(map(tuple, read_serving(spark, root, "t").collect())) == expected


def test_folding_keeps_the_rows_and_what_is_published_meanwhile(spark, tmp_path):
    root = str(tmp_path)
    for n in range(4):
        publish(spark, table_of(spark, [("same", n), (f"k{n}", n)]), root, "t", "k")
    earlier = Published(spark, root)
    before = as_bag(earlier.read("t").collect())
    assert before == [("k0", 0), ("k1", 1), ("k2", 2), ("k3", 3), ("same", 3)]
    fold(spark, root, "t")
    publish(spark, table_of(spark, [("same", 9)]), root, "t", "k")
    assert len(Published(spark, root).layers["t"]) == 2
    assert as_bag(read_serving(spark, root, "t").collect()) == [*before[:-1], ("same", 9)]
    assert as_bag(earlier.read("t").collect()) == before  # a reader keeps what it saw
    assert replaced_folders(spark, root, dt.datetime(2000, 1, 1)).count() == 0
    assert replaced_folders(spark, root, dt.datetime(2100, 1, 1)).count() == 4


def test_two_publishes_at_once_both_count(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    publish(spark, table_of(spark, [("a", 1)]), root, "t", "k")
    write = serving._write_layer

    def interrupted(*args):  # another publish is done while this one writes
        monkeypatch.setattr(serving, "_write_layer", write)
        publish(spark, table_of(spark, [("b", 2), ("c", 2)]), root, "t", "k")
        return write(*args)

    monkeypatch.setattr(serving, "_write_layer", interrupted)
    publish(spark, table_of(spark, [("c", 3)]), root, "t", "k")
    assert as_bag(read_serving(spark, root, "t").collect()) == [("a", 1), ("b", 2), ("c", 3)]
