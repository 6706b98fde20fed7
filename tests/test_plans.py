"""Physical plans of every query: no Cartesian products or nested-loop joins,
no row-at-a-time Python, and Python only where HTML text is decoded or tables
within table cells are made flat."""

import inspect

import pytest

from marquee.functions.html import CELL_PATTERN
from marquee.plans import queries as Q

QUERIES = sorted(name for name, fn in inspect.getmembers(Q, inspect.isfunction)
                 if fn.__module__ == Q.__name__ and not name.startswith("_")
                 and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"])
STREAMS = {n for n in QUERIES if n.endswith("_stream")}


def executed_plan(df):
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in QUERIES if n not in STREAMS])
def test_plan_shape(spark, sf0001, name):
    plan = executed_plan(getattr(Q, name)(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    for line in plan.splitlines():
        if "ArrowEvalPython" in line:
            assert "decode_text" in line or "flat_rows" in line


def test_the_report_builds_its_inputs_once(spark, sf0001):
    plan = executed_plan(Q.opening_weekend_report(spark, sf0001))
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") <= 16


def test_chart_rows_are_parsed_once(spark, sf001):
    from marquee.operators import extract as X
    from marquee.plans.data import FilmData

    rows = X.weekend_rows(FilmData(spark, sf001).pages)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(CELL_PATTERN) == 1


def test_lookup_on_loaded_catalog_reaches_the_scan(spark, sf0001):
    import tempfile

    from marquee.plans import jobs
    from marquee.plans.data import FilmData

    target = tempfile.mkdtemp(prefix="catalog-", dir="/tmp")
    d = FilmData(spark, sf0001)
    jobs.load_catalog(spark, {n: d.raw(n) for n in jobs.CATALOG_TABLES}, target)
    titles = jobs.read_catalog(spark, target)["title_basics"]
    plan = executed_plan(titles.where("filmid = 'tt0000001'").select("filmid", "titletype"))
    assert "PushedFilters: [IsNotNull(filmid), EqualTo(filmid,tt0000001)" in plan
    assert "ReadSchema: struct<filmid:string,titletype:string>" in plan
