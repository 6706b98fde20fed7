"""Filters in every order, compared with applying them one after another."""

import re
from itertools import permutations

import pytest

from marquee.llm import filter_audit


def by_hand(docs, labels):
    """The report by applying the filters to each part's documents in turn."""
    first = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)

    def fails(doc):
        text = doc[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {f for f, failed in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search("[#$%&*|]", text), doc[0] > first[text])) if failed}

    rows, total = {}, {}
    for part in {d[2] or "" for d in docs}:
        mine = [(d, fails(d)) for d in docs if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [d for d, failed in left if f in failed]
                left = [x for x in left if f not in x[1]]
                total[part, f] = total.get((part, f), 0) + len(gone)
                rows[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in x for _, x in mine) - len(gone),
                    sum(x == {f} for _, x in mine), sum(labels.get(d[0], (0, 0))[0] == 1 for d in gone),
                    sum(labels.get(d[0], (0, 0))[1] == 1 for d in gone))
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def some_documents():
    plain = " ".join(f"word{i}" for i in range(120))
    texts = [plain, plain + " end", "Ab c short", "same same " * 80, "LOUD WORDS " * 60,
             plain + " 5 % off", "", None, "one\vtwo\x1cthree", "word\t" * 99 + "\n"]
    docs = [(i, texts[i * 7 % 10 if i % 3 else 0], ("en", "de", None, "")[i % 4]) for i in range(90)]
    return docs[::-1] + docs[:4] + [(2, docs[2][1], "fr")]  # copies come first, some rows are repeated


@pytest.mark.parametrize("files", [1, 6])
def test_every_order_matches_filters_applied_in_turn(spark, tmp_path, files):
    docs = some_documents()
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 90, 3)} | {1: (None, None)}
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    for n in range(files):  # later files hold smaller ids, so earlier counts are taken back
        rows = docs[n * len(docs) // files:(n + 1) * len(docs) // files]
        spark.createDataFrame(rows, table.schema).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/documents")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()],
                                  "doc_id long, quality int, toxic int")
    found = filter_audit.audit(f"{tmp_path}/documents", marks, batches=files).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == by_hand(docs, labels)
    assert len(found) == 600 * len({d[2] or "" for d in docs})


def test_a_task_may_read_copies_in_several_record_batches(spark, tmp_path):
    docs = [(i, f"text {i % 40}", "en") for i in range(60)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").coalesce(1).write.parquet(
        f"{tmp_path}/documents")
    marks = spark.createDataFrame([(3, 1, 0)], "doc_id long, quality int, toxic int")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "7")
    try:
        found = filter_audit.audit(f"{tmp_path}/documents", marks).collect()
    finally:
        spark.conf.set(setting, before)
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == by_hand(docs, {3: (1, 0)})


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(
        f"{tmp_path}/documents")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(f"{tmp_path}/documents", marks).count() == 0
