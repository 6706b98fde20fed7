"""Reading table rows, cells and links out of stored HTML with Spark expressions.

The pages are flat chart tables with closed or implicitly closed cells, so
regular expressions on the JVM side cut them into rows and cells without a
per-row parser.  Only the decoding of character references (``&amp;``,
``&#39;`` ...) runs in Python, as an Arrow-batched pandas UDF over the
standard library's HTML5 decoder, and only for text that holds an ``&``.
Pages with tables inside table cells, which regular expressions cannot cut,
are first rewritten in Python as flat rows.
"""

from __future__ import annotations

import html
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.columns import col

# The inside of a start tag: attribute text, where quoted values may hold
# '>'.  Possessive runs keep the match linear and shallow on long tags.
_TAG_BODY = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
# A <tr> element's inner markup; a row also ends where the next row or the
# table section begins, for markup that leaves </tr> out.
ROW_PATTERN = (rf"(?is)<tr\b{_TAG_BODY}>(.*?)"
               r"(?:</tr\s*>|(?=<tr\b)|(?=</?t(?:able|body|head|foot)\b)|$)")
# A whole <td> element within a row, also when </td> is left out.
CELL_PATTERN = rf"(?is)<td\b{_TAG_BODY}>.*?(?:</td\s*>|(?=<t[dh]\b)|$)"
CELL_OPEN_TAG = rf"(?is)^<td\b({_TAG_BODY})>"
CELL_WRAPPER = rf"(?is)^<td\b{_TAG_BODY}>|</td\s*>$"
HAS_CELL = r"(?i)<td\b"
# Markup starts with a letter, '/', '!' or '?' after '<'; '5 < 6' is text.
ANY_TAG = rf"(?s)<[A-Za-z/!?]{_TAG_BODY}>"
ANCHOR_OPEN_TAG = rf"(?is)<a\b{_TAG_BODY}>"
HAS_ANCHOR = r"(?i)<a\b"
# A table that begins before the one around it ends.
NESTED_TABLE = r"(?i)<table\b[^<]*+(?:<(?!/?table\b)[^<]*+)*+<table\b"
# Comments, and script or style bodies, hold no table cells.
NOT_CONTENT = r"(?is)<!--.*?-->|<(script|style)\b[^>]*>.*?</\1\s*>"


def content(html_col: str | Column) -> Column:
    """The page without comments and script or style bodies."""
    return F.regexp_replace(col(html_col), NOT_CONTENT, "")


def attribute(tag_attrs: str | Column, name: str) -> Column:
    """Value of attribute ``name`` in the text of one start tag, with or without
    the tag's ``<name``, or NULL when absent.

    Attributes are read one after another, so text that looks like an attribute
    within another's quotes is never taken for one.  The first of that name counts.
    """
    c = col(tag_attrs)
    value = r"""(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)"""
    other = rf"(?!{name}[\s/>=]|{name}$)[^\s/>][^\s/>=]*+(?:\s*+=\s*+{value}?+)?+"
    found = F.regexp_extract(
        c, rf"(?is)^(?:<[a-z]++)?+(?:[\s/]*+{other})*+[\s/]*+{name}\s*+=\s*+({value})", 1)
    quoted = F.substring(found, 1, 1).isin('"', "'")
    return F.when(quoted, F.substring(found, F.lit(2), F.length(found) - 2)).otherwise(
        F.nullif(found, F.lit("")))


def table_rows(html_col: str | Column) -> Column:
    """The inner markup of every <tr> that holds a <td>, in page order.

    The rows of a table within a cell follow the row around them, whose cell
    keeps their text too.
    """
    page = content(html_col)
    flat = flat_rows(F.when(col(html_col).rlike(NESTED_TABLE), page))
    rows = F.regexp_extract_all(F.coalesce(flat, page), F.lit(ROW_PATTERN), F.lit(1))
    return F.filter(rows, lambda r: r.rlike(HAS_CELL))


def row_cells(row_markup: str | Column) -> Column:
    """Every <td> element of one row, as an array of structs with fields
    ``classes`` (class tokens), ``hidden``, ``text`` (tags removed, not yet
    decoded) and ``href`` (of the first <a>, not yet decoded)."""
    raw = F.regexp_extract_all(col(row_markup), F.lit(CELL_PATTERN), F.lit(0))

    def parse(cell: Column) -> Column:
        attrs = F.regexp_extract(cell, CELL_OPEN_TAG, 1)
        inner = F.regexp_replace(cell, CELL_WRAPPER, "")
        cls = F.coalesce(attribute(attrs, "class"), F.lit(""))
        classes = F.filter(F.split(cls, r"[ \t\n\f\r]+"), lambda x: x != "")
        first_anchor = F.regexp_extract(inner, ANCHOR_OPEN_TAG, 0)
        href = F.when(inner.rlike(HAS_ANCHOR), attribute(first_anchor, "href"))
        return F.struct(
            classes.alias("classes"),
            F.array_contains(classes, "hidden").alias("hidden"),
            F.regexp_replace(inner, ANY_TAG, "").alias("text"),
            href.alias("href"),
        )

    return F.transform(raw, parse)


def anchor_hrefs(html_col: str | Column) -> Column:
    """The href of every <a> start tag that has one, in document order."""
    tags = F.regexp_extract_all(content(html_col), F.lit(ANCHOR_OPEN_TAG), F.lit(0))
    hrefs = F.transform(tags, lambda t: attribute(t, "href"))
    return F.filter(hrefs, lambda h: h.isNotNull())


def link_segment(href: str | Column, after: str, stop: str = "/?") -> Column:
    """The path segment after ``after`` up to the next character in ``stop``;
    NULL when there is none."""
    seg = F.regexp_extract(col(href), rf"{after}([^{stop}]+)", 1)
    return F.nullif(seg, F.lit(""))


# The UDFs below travel to the Python workers by value, so executors need
# only pandas and the standard library, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


_TABLE_TAG = re.compile(rf"(?is)<(/?)(table|tr|td|th)\b{_TAG_BODY}>")


def _flattened(page):
    rows = []
    tables = [{"row": None, "cell": None}]  # the open ones, innermost last
    end = 0
    for tag in _TABLE_TAG.finditer(page):
        for table in tables:
            if table["cell"] is not None:
                table["cell"].append(page[end:tag.start()])
        end = tag.end()
        closing, name = tag[1], tag[2].lower()
        if name == "table":
            if not closing:
                tables.append({"row": None, "cell": None})
            elif len(tables) > 1:
                tables.pop()
            continue
        table = tables[-1]
        table["cell"] = None
        if name == "tr":
            table["row"] = None if closing else []
            if not closing:
                rows.append(table["row"])
        elif name == "td" and not closing and table["row"] is not None:
            table["cell"] = [tag[0]]
            table["row"].append(table["cell"])
    return "".join("<tr>" + "".join("".join(c) + "</td>" for c in row) + "</tr>" for row in rows)


@F.pandas_udf(T.StringType())
def flat_rows(pages: pd.Series) -> pd.Series:
    """The table rows of each page, with those of nested tables after the row around them."""
    return pages.map(lambda p: None if p is None else _flattened(p))


def _decode_one(value):
    if value is None or "&" not in value:
        return value
    return html.unescape(value)


@F.pandas_udf(T.StringType())
def decode_text(texts: pd.Series) -> pd.Series:
    """Decode HTML character references (``&amp;`` is ``&``) in each string."""
    needs = texts.str.contains("&", regex=False, na=False)
    if not needs.any():
        return texts
    out = texts.copy()
    out[needs] = texts[needs].map(html.unescape)
    return out


# In a link, '&' and a name without ';' start the next parameter, not a character.
_PLAIN_AMPERSAND = re.compile(r"&(?=[A-Za-z][A-Za-z0-9]*(?:=|$|[^A-Za-z0-9;=]))")


@F.pandas_udf(T.StringType())
def decode_href(hrefs: pd.Series) -> pd.Series:
    """Decode character references in attribute values, such as ``&amp;`` between the
    parameters of a link; a bare ``&region=`` stays as it is."""
    return hrefs.map(lambda h: h if h is None or "&" not in h else
                     html.unescape(_PLAIN_AMPERSAND.sub("&amp;", h)))


@F.pandas_udf(T.ArrayType(T.StringType()))
def decode_texts(arrays: pd.Series) -> pd.Series:
    """Decode HTML character references in every string of each array."""
    return arrays.map(lambda a: None if a is None else [_decode_one(v) for v in a])
