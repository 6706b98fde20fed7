"""The stages from documents to sequences on a small corpus with known faults."""

import random

import corpus_pipeline as pipeline

# The credentials and insults here are made up for the test.
SECRET = "password = hunter2secret"


def corpus():
    rng = random.Random(2)

    def text(n):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))

    passage = text(60)
    rows = {i: text(80) for i in range(60)}
    rows |= {i: text(40) + " you grumblefink " + text(30) for i in range(60, 90)}
    rows |= {100: rows[3], 101: rows[4] + " end", 102: text(90) + passage,
             103: text(90) + passage + text(5), 104: text(20) + f" {SECRET} " + text(9), 105: None}
    return rows


def test_every_stage_takes_effect(spark, tmp_path):
    rows = corpus()
    spark.createDataFrame(
        [(i, t, "en", "web", len(t or "")) for i, t in rows.items()],
        "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i >= 60)) for i in range(88)],
                          "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    columns = docs.columns
    for name, stage in pipeline.STAGES:
        docs = pipeline.land(stage(spark, docs, str(tmp_path)), name)
        if name != "packing":
            assert docs.columns == columns
            kept.append({r.doc_id: r.text for r in docs.collect()})
    clean = set(range(60)) | {102, 103, 104, 105}
    assert set(kept[0]) == clean | {100, 101}
    assert set(kept[1]) == set(kept[2]) == set(kept[3]) == clean
    assert kept[2][102] == rows[102] and len(kept[2][103]) < len(rows[103]) - 300
    assert kept[3][104] == rows[104].replace(SECRET, "[secret]")
    assert {r.doc_id for r in docs.collect()} == clean
    assert pipeline.run(spark, str(tmp_path)).count() == docs.count()
