"""Chart extraction from stored pages: hand-built pages with edge cases, and
page_cells checked against a plain Python HTML parser over the stored pages."""

import datetime as dt
import os
import re

from html.parser import HTMLParser

import pytest

from marquee.operators import extract as X
from marquee.operators.pages import current_pages, pages_to_cut
from marquee.sources.tables import read_table
from tests.conftest import as_bag

SITE = "https://charts.example.com"
T0 = dt.datetime(2020, 12, 1)


def cell(text, cls="c", href=None):
    inner = f'<a href="{href}">{text}</a>' if href else text
    return f'<td class="{cls}">{inner}</td>'


def weekend_row(rank, title, release, distributor="Dist\n\n", hidden=True, cls0="c"):
    cells = [cell(rank, cls0), cell("-"), cell(title, href=f"/release/{release}/?ref_=x"),
             cell("$10"), cell("-"), cell("1,000"), cell("-"), cell("$10"), cell("$30"),
             cell("1"), cell(distributor, href="/distributor/d1/")]
    if hidden:
        cells.append(cell("true", "a hidden"))
    return "<tr>" + "".join(cells) + "</tr>"


def page(rows):
    return ("<html><body><table><tr><th>Rank</th><th>Title</th></tr>"
            + "\n".join(rows) + "</table></body></html>")


@pytest.fixture(scope="module")
def pages(spark):
    rows = [weekend_row(1, "Tom &amp; Jo", "rl1", cls0="x not-hidden"),
            weekend_row(2, "No Link", "rl2").replace('<a href="/release/rl2/?ref_=x">No Link</a>',
                                                      "No Link"),
            "<tr>" + cell("3") + cell("short row") + "</tr>",
            weekend_row(4, "Caf&#233; &quot;Q&quot;", "rl4")]
    rows += [weekend_row(i, f"Film {i}", f"rl{i}") for i in range(5, 13)]
    release1 = ('<a href="/">Home</a><a href="/title/tt1/credits/?r=1">Credits</a>'
                '<a href="/title/tt9/">Other</a>')
    release4 = '<a href="/title/tt4/?ref_=t">Cafe</a>'
    lifetime = page(["<tr>" + cell("1") + cell("Big", href="/title/tt1/?r=1")
                     + cell("$70,100,200") + cell("1999", href="/year/1999/") + "</tr>",
                     "<tr>" + cell("2") + cell("Bad") + "</tr>"])
    data = [
        (f"{SITE}/weekend/1999W21/", T0, 200, page(rows)),
        (f"{SITE}/weekend/1999W21/", T0 - dt.timedelta(days=1), 503, "<html>down</html>"),
        (f"{SITE}/weekend/1999W22/", T0, 200, "<html><p>no table</p></html>"),
        (f"{SITE}/release/rl1/", T0, 200, release1),
        (f"{SITE}/release/rl1/", T0, 200, release1),
        (f"{SITE}/release/rl4/", T0, 200, release4),
        (f"{SITE}/chart/top_lifetime_gross/?offset=0", T0, 200, lifetime),
        (f"{SITE}/chart/top_lifetime_gross/?offset=200", T0, 200, page([])),
        (f"{SITE}/chart/top_lifetime_gross/?offset=400", T0, 200, lifetime),
    ]
    df = spark.createDataFrame(data, "url string, fetched_at timestamp, status int, html string")
    return current_pages(df)


def test_weekend_chart_rows(pages):
    rows = X.weekend_rows(pages)
    chart = X.chart_columns(X.resolve_weekend_rows(rows, X.release_film_ids(pages)))
    got = {r.rank: r for r in chart.collect()}
    assert sorted(got) == [1, 2, 4, 5, 6, 7, 8, 9, 10]
    assert got[1].title == "Tom & Jo" and got[1].filmid == "tt1"
    assert got[1].distributor == "Dist" and got[1].total_gross == "$30"
    assert got[2].filmid is None
    assert got[4].title == 'Café "Q"' and got[4].filmid == "tt4"
    assert got[5].filmid is None
    rejects = X.weekend_row_rejects(rows).collect()
    assert [(r.row_pos, r.cells, r.reason) for r in rejects] == [(3, 2, "cell_count")]


def test_full_chart_has_no_cut(pages):
    rows = X.weekend_rows(pages, top_n=None)
    assert rows.where("cells = 11").count() == 11


def test_lifetime_range_and_chart(pages):
    rng = {r.offset: (r.has_rows, r.used) for r in X.lifetime_page_range(pages).collect()}
    assert rng == {0: (True, True), 200: (False, False), 400: (True, False)}
    rows = X.lifetime_rows(pages)
    chart = X.lifetime_chart(rows).collect()
    assert [(r.rank, r.filmid, r.title, r.lifetimegross, r.year) for r in chart] == [
        ("1", "tt1", "Big", "$70,100,200", 1999)]
    assert [(r.row_pos, r.cells) for r in X.lifetime_row_rejects(rows).collect()] == [(2, 2)]


def test_page_index_and_missing_releases(pages):
    index = X.weekend_page_index(pages)
    assert index.count() == 44 * 53
    stored = {r.yr_week: r.status for r in index.where("url is not null").collect()}
    assert stored == {"1999W21": 200, "1999W22": 200}
    missing = {r.release_id for r in X.missing_release_pages(pages).collect()}
    assert missing == {f"rl{i}" for i in range(5, 13)}


class CellParser(HTMLParser):
    """Reference reading of <tr>/<td> cells with Python's own HTML parser."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows, self.row, self.cell = [], None, None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "tr":
            self.row = []
        elif tag == "td" and self.row is not None:
            self.cell = {"text": "", "href": None, "classes": (a.get("class") or "").split(),
                         "anchors": 0}
        elif tag == "a" and self.cell is not None:
            if self.cell["anchors"] == 0:
                self.cell["href"] = a.get("href")
            self.cell["anchors"] += 1

    def handle_endtag(self, tag):
        if tag == "td" and self.cell is not None:
            self.row.append(self.cell)
            self.cell = None
        elif tag == "tr" and self.row is not None:
            if self.row:
                self.rows.append(self.row)
            self.row = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell["text"] += data


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_page_cells_match_python_parser(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables")
    current = current_pages(read_table(spark, base, "chart_pages"))
    expected = []
    for r in current.select("url", "html").collect():
        parser = CellParser()
        parser.feed(r.html)
        for i, row in enumerate(parser.rows, 1):
            for j, c in enumerate(row, 1):
                expected.append((r.url, i, j, c["text"], c["href"], c["classes"]))
    got = X.page_cells(current).collect()
    assert len(got) == len(expected) > 0
    assert as_bag(got) == as_bag(expected)



class AnchorParser(HTMLParser):
    """Every <a href> of a page in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        href = dict(attrs).get("href")
        if tag == "a" and href is not None:
            self.hrefs.append(href)


def python_weekly_chart(pages):
    """The weekly chart computed row by row in Python from current pages."""

    def path(url):
        return re.sub(r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*", "", url).split("?")[0].split("#")[0]

    film_of = {}
    for url, html in pages:
        m = re.fullmatch(r"/release/([^/]+)/", path(url))
        if m:
            parser = AnchorParser()
            parser.feed(html)
            ids = [re.search(r"title/([^/?]+)/", h) for h in parser.hrefs]
            ids = [i.group(1) for i in ids if i]
            film_of.setdefault(m.group(1), set()).add(ids[0] if ids else None)
    film_of = {k: min((v for v in vs if v is not None), default=None) for k, vs in film_of.items()}

    def integer(text, lo, hi):
        return int(text) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", text) and lo <= int(text) <= hi \
            else None

    rows = []
    for url, html in pages:
        m = re.fullmatch(r"/weekend/([0-9]{4}W[0-9]{2})/", path(url))
        if not m:
            continue
        parser = CellParser()
        parser.feed(html)
        for row in parser.rows[:10]:
            cells = [c for c in row if "hidden" not in c["classes"]]
            if len(cells) != 11:
                continue
            t = [c["text"] for c in cells]
            link = re.search(r"release/([^/?]+)", cells[2]["href"] or "")
            rows.append((integer(t[0], -2**63, 2**63 - 1), t[1],
                         film_of.get(link.group(1)) if link else None, t[2], t[3], t[4], t[5],
                         t[6], t[7], t[8], integer(t[9], -2**15, 2**15 - 1),
                         t[10].replace("\n", ""), m.group(1)))
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weekly_chart_matches_python(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables")
    current = current_pages(read_table(spark, base, "chart_pages"))
    expected = python_weekly_chart([(r.url, r.html) for r in current.collect()])
    chart = X.chart_columns(X.resolve_weekend_rows(X.weekend_rows(current),
                                                   X.release_film_ids(current)))
    assert len(expected) > 0
    assert as_bag(chart.collect()) == as_bag(expected)


def test_markup_edge_cases(spark):
    html = ('<table><!-- <tr><td>commented</td></tr> -->'
            '<tr><td class="x" title="a > b">5 &lt; 6 < 7</td>'
            '<td><a title="go > there" href="/release/rl9/">T</a></td></tr></table>')
    df = spark.createDataFrame([(f"{SITE}/other/", T0, 200, html)],
                               "url string, fetched_at timestamp, status int, html string")
    cells = [(r.row_pos, r.cell_pos, r.text, r.href, r.classes)
             for r in X.page_cells(current_pages(df)).orderBy("cell_pos").collect()]
    assert cells == [(1, 1, "5 < 6 < 7", None, ["x"]), (1, 2, "T", "/release/rl9/", [])]


def test_attributes_are_not_read_out_of_other_attributes(spark):
    cells = ['<td title="the class= hidden row">a</td>', "<td data-class='x' CLASS = 'y  z'>b</td>",
             '<td><a title="see href=/no" id=n href=/yes?a=1>c</a></td>', '<td class>d</td>',
             '<td title=\'class="hidden"\'class="one"id=x class="two">e</td>', '<td class="">f</td>',
             '<td><a name="href=\'/no\'">g</a><a href="/second">h</a></td>', "<td / class=i/>i</td>"]
    df = spark.createDataFrame([("/p", T0, 200, page(["<tr>" + "".join(cells) + "</tr>"]))],
                               "url string, fetched_at timestamp, status int, html string")
    got = X.page_cells(current_pages(df)).orderBy("cell_pos").collect()
    assert [(r.text, r.href, r.classes) for r in got] == [
        ("a", None, []), ("b", None, ["y", "z"]), ("c", "/yes?a=1", []), ("d", None, []),
        ("e", None, ["one"]), ("f", None, []), ("gh", None, []), ("i", None, ["i/"])]


def test_tables_within_cells_keep_the_cells_around_them(spark):
    html = page(['<tr><td>a<table><tr><th>h</th><td class="x">b <a href="/n">c</a></td></tr>'
                 "<tr><td>d</table></td><td>e</td></tr>", "<tr><td>f</td></tr>"])
    df = spark.createDataFrame([("/p", T0, 200, html)],
                               "url string, fetched_at timestamp, status int, html string")
    got = [(r.row_pos, r.cell_pos, r.text, r.href, r.classes)
           for r in X.page_cells(current_pages(df)).orderBy("row_pos", "cell_pos").collect()]
    assert got == [(1, 1, "ahb cd", "/n", []), (1, 2, "e", None, []), (2, 1, "b c", "/n", ["x"]),
                   (3, 1, "d", None, []), (4, 1, "f", None, [])]


EXTRACTIONS = [X.page_cells, X.visible_weekend_cells, X.weekend_page_index, X.release_film_ids,
               X.weekend_rows, X.lifetime_page_range, X.lifetime_rows, X.missing_release_pages,
               X.crawl_queue]


@pytest.mark.parametrize("extract", EXTRACTIONS, ids=lambda f: f.__name__)
def test_pages_are_cut_where_they_are_stored(spark, data_root, extract):
    """Fetches cut before the latest is picked give what the latest fetches give."""
    fetches = read_table(spark, os.path.join(data_root, "odd"), "chart_pages")
    stored = pages_to_cut(fetches, small=0)
    assert stored is fetches
    got = extract(stored)
    assert as_bag(got.collect()) == as_bag(extract(current_pages(fetches)).collect())
    assert not html_in_shuffles(got)


def test_small_stores_are_dealt_out_as_current_pages(spark, data_root):
    fetches = read_table(spark, os.path.join(data_root, "odd"), "chart_pages")
    assert html_in_shuffles(X.page_cells(pages_to_cut(fetches)))


def test_an_older_fetch_with_rows_does_not_replace_the_latest_without(spark):
    url, older = f"{SITE}/weekend/1999W21/", T0 - dt.timedelta(days=1)
    df = spark.createDataFrame(
        [(url, older, 200, page(["<tr><td>1</td></tr>"])), (url, T0, 200, page([])),
         (f"{SITE}/weekend/1999W22/", T0, 200, None), (f"{SITE}/weekend/1999W23/", T0, 200, "")],
        "url string, fetched_at timestamp, status int, html string")
    assert X.page_cells(df).count() == X.weekend_rows(df).count() == 0


def html_in_shuffles(df):
    """Whether any shuffle of the plan has ``html`` among its columns."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return any("html#" in columns for columns in shuffled)
