"""Toxicity with misspelled terms and texts without a word."""

import numpy as np

from marquee.llm import toxicity


def test_one_wrong_letter_is_a_misspelling():
    automaton = toxicity.TermAutomaton({"grumble": 2.0, "abc": 1.0, "zap*": 3.0})
    words = ["grumble", "grumbel", "grumbe", "grrumble", "rumble", "gramble", "abd", "zapper", "x"]
    points = np.array([ord(c) for w in words for c in w], np.uint32)
    ends = np.cumsum([len(w) for w in words])
    kinds, _ = automaton.match(points, ends - [len(w) for w in words], ends)
    assert kinds.tolist() == [1, 0, 2, 2, 2, 2, 0, 1, 0]


def test_scores_separate_the_classes(spark, docs):
    # The insult is made up for the test.
    rows = [(i, f"plain words number{i} here") for i in range(40)] + [
        (i, f"you grumblefink number{i} go") for i in range(40, 70)] + [
        (100, None), (101, ""), (102, "you grumblefnk"), (103, "fine words")]
    labels = spark.createDataFrame([(i, int(40 <= i < 70)) for i in (*range(70), 100, 101)],
                                   "doc_id long, toxic int")
    table = docs(rows)
    got = {r.doc_id: r for r in toxicity.score(table, toxicity.fit(table, labels)).collect()}
    assert len(got) == len(rows)
    assert all((got[i].score >= 0.5) == (40 <= i < 70) for i in range(70))
    assert got[102].score >= 0.5 and got[100].score == got[101].score < 0.5
