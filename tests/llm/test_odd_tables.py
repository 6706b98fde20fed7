"""Tables whose other columns bear the names of results, and null, empty and repeated rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import (bpe, langid, near_duplicates, neighbours, packing, quality, repeats, secrets,
                         toxicity, vectors)

# Names that the operators give their results or use on the way.
OTHERS = ("score", "label", "spans", "ids", "start", "length", "kept", "component_id", "n_links",
          "n_removed", "lang_pred", "rank", "toxic", "quality", "count", "rows", "block", "total")
# The credential and the insult are made up for the test.
ROWS = [(i, f"plain words number{i} here and there", "en") for i in range(30)] + [
    (i, f"tu grumblefink numero{i} por donde", "es") for i in range(30, 60)] + [
    (60, None, None), (61, "", "en"), (62, "password=hunter2secret", None), (63, "12 34", "en"),
    (62, "password=hunter2secret", None), (None, "lost words", None)]


@pytest.fixture(scope="module")
def table(spark):
    plain = spark.createDataFrame(ROWS, "doc_id long, text string, lang string")
    return plain.withColumn("source", F.lit(None).cast("string")).withColumns(
        {c: F.lit("other") for c in OTHERS}).repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i < 30), int(i >= 30)) for i in range(60)] + [
        (None, None, None), (61, None, None)], "doc_id long, quality int, toxic int")


def test_languages(table):
    got = langid.identify(table, langid.fit(table)).collect()
    assert len(got) == len(ROWS)
    found = {r.doc_id: (r.lang_pred, r.score) for r in got}
    assert all(found[i][0] == ("en" if i < 30 else "es") for i in range(60))
    assert found[60] == found[61] == found[63] == ("und", 0.0)
    assert {r.lang_pred for r in langid.identify(table, {}).collect()} == {"und"}


def test_quality(table, labels):
    model = quality.fit(table, labels)
    got = {r.doc_id: r.score for r in quality.score(table, model).collect()}
    assert all((got[i] >= 0.5) == (i < 30) for i in range(60))
    assert all(0 <= s <= 1 for s in got.values())
    assert quality.fit(table, labels.limit(0)) is None
    assert {r.score for r in quality.score(table, None).collect()} == {0.5}


def test_toxicity(table, labels):
    got = toxicity.score(table, toxicity.fit(table, labels)).collect()
    assert len(got) == len(ROWS)
    assert all((r.score >= 0.5) == (30 <= r.doc_id < 60) for r in got if r.doc_id is not None)


def test_secrets(table):
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(table).collect()}
    assert got[62] == [("assign", 0, 22)] and not any(v for d, v in got.items() if d != 62)
    hidden = secrets.redact(table)
    assert hidden.columns == table.columns and hidden.count() == len(ROWS)
    assert {r.text for r in hidden.where("doc_id = 62").collect()} == {"[secret]"}


def test_packing_and_encoding(table, tokenizers_dir):
    pieces = packing.pack(table, os.path.join(tokenizers_dir, "word_bpe_49k.json"))
    assert pieces.select("doc_id").distinct().count() == len({r[0] for r in ROWS})
    ranks = os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")
    back = bpe.decode_ids(bpe.encode_texts(table, ranks), ranks).collect()
    assert sorted(bytes(r.decoded).decode() for r in back) == sorted(r[1] or "" for r in ROWS)


def test_repeats_and_near_duplicates(table):
    cut = repeats.remove_repeats(table.withColumn("version", F.lit("other"))).collect()
    assert len(cut) == len(ROWS) and {r.spans for r in cut} == {r.version for r in cut} == {"other"}
    assert sorted(bytes(r.kept).decode() for r in cut) == sorted(r[1] or "" for r in ROWS)
    stage = dict(corpus_pipeline.STAGES)["repeated_passages"]
    assert sorted(map(str, stage(table.sparkSession, table, "").collect())) == sorted(
        map(str, table.collect()))
    groups = near_duplicates.join_similar(table).collect()
    assert len(groups) == len(ROWS) and all(r.kept for r in groups)


def test_vectors(spark):
    rows = spark.createDataFrame([(i, [1.0, float(i % 3)], 1) for i in range(12)],
                                 "vec_id long, embedding array<float>, label int")
    rows = rows.withColumns({c: F.lit("other") for c in OTHERS if c != "label"})
    assert {r.n_links for r in vectors.link_similar(rows).collect()} <= {3, 7}
    assert neighbours.nearest(rows, rows.where("vec_id = 0"), k=3).count() == 3


def test_empty_tables(table, labels):
    none = table.limit(0)
    assert langid.identify(none, langid.fit(none)).count() == 0
    assert quality.score(none, quality.fit(none, labels)).count() == 0
    assert toxicity.score(none, toxicity.fit(none, labels)).count() == 0
    assert secrets.find_secrets(none).count() == secrets.redact(none).count() == 0
