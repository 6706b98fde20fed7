"""Personal data, compared with a plain search.  All numbers and addresses are made up."""

import re

import pytest
from pyspark.sql import functions as F

from marquee.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def confirmed(text):
    """(kind, start, end) of a plain search with the strict checks."""
    def good(kind, found):
        digits = [int(d) for d in re.findall("[0-9]", found)]
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits[::-1])]
        return (kind == "email" or kind == "ip" and max(map(int, found.split("."))) < 256
                or kind == "card" and 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
                or kind == "phone" and 9 <= len(digits) <= 15)
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items()
            for m in re.finditer(p, text or "") if good(k, m[0])]


# Made-up texts for this test.
TEXTS = [
    None, "", "no data", "jo.li@mail.example.com", "ü😀 a@b.c_d@e.f.g@h.i x@y a@@b.c @c.d",
    "1.2.3.4.5.6.7.8 256.1.1.1 00001.2.3.255 999.1.2.3.4 1..2.3.4", "+1 (555) 555-0100. +1 2 3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111 4", "+41 79 555 01 00 +4 (((",
    "12345678901234567890123 0000000000000", "a@b.c" * 30, "tel 555-0199 or (743) 555-0101",
    "9" * 70_000, "1 " * 40_000 + "z", "x@" * 30_000 + "y.z", "a." * 50_000 + "@b", "a@b" + ".c" * 50_000,
]


def test_confirmed_spans_equal_a_plain_search(docs):
    rows = [*enumerate(TEXTS), (3, TEXTS[3])]  # one row is repeated
    found = personal_data.find_personal_data(docs(rows)).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    for r in found:
        base = [tuple(s)[:3] for s in r.spans if s.kind in PATTERNS and s.score == 1.0]
        assert base == confirmed(TEXTS[r.doc_id])


def test_trees_add_spans_that_look_like_confirmed_ones(docs):
    texts = [f"call me at +1 (555) 555-{i:04d} today" for i in range(400)]
    texts += [f"written in {1900 + i % 100} as item 77{i:06d}" for i in range(400)]
    texts += ["call me at 1 (555) 555-0123 today"] * 3  # no sign before the country code
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs(list(enumerate(texts)))).collect()}
    assert all([s.kind for s in found[i]] == ["phone"] for i in range(400))
    assert not any(found[i] for i in range(400, 800))
    assert all([(s.kind, s.start, s.end) for s in found[i]] == [("number", 11, 27)] for i in range(800, 803))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "a@b.cd")]])
def test_small_tables(docs, rows):
    found = personal_data.find_personal_data(docs(rows)).collect()
    assert [(r.doc_id, len(r.spans)) for r in found] == [(i, int(bool(t))) for i, t in rows]


def test_thresholds_and_trees_come_from_all_proposals(spark, monkeypatch):
    def some(label, n):
        return spark.range(n).select(
            F.col("id").alias("row"), F.lit("number").alias("kind"), F.col("id").alias("start"),
            F.lit(label).alias("label"), *(F.lit(float(label)).alias(c) for c in personal_data.FEATURES))

    learnt, inner = [], personal_data.land
    monkeypatch.setattr(personal_data, "land", lambda df, name: learnt.append(inner(df, name)) or learnt[-1])
    model, thresholds = personal_data.fit(some(0, 50_000).unionByName(some(1, 30_000)))
    weights = learnt[0].groupBy("label").agg(F.sum("weight"), F.count("*")).collect()
    assert {tuple(r) for r in weights} == {(0, 50_000.0, 2), (1, 30_000.0, 2)}
    assert [r.kind for r in thresholds.collect()] == ["number"]
