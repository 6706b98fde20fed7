import numpy as np
import pytest

from marquee.llm import quality


def test_scores_keep_the_real_share_of_good_documents(spark, docs):
    # Made-up texts that say nothing about their labels, six of seven of which are good.
    words = np.array("river stone window garden letter summer engine basket".split())
    draw = np.random.default_rng(3)
    table = docs([(i, " ".join(draw.choice(words, 30))) for i in range(3500)]).cache()
    labels = spark.createDataFrame([(i, int(i % 7 > 0)) for i in range(3500)],
                                   "doc_id long, quality int")
    model = quality.fit(table, labels, rows_per_class=300)
    scores = [r.score for r in quality.score(table, model).collect()]
    assert np.mean(scores) == pytest.approx(6 / 7, abs=0.06)


def test_all_unlabelled_documents_can_teach(spark, docs, monkeypatch):
    # Made-up texts of good and bad words; one in ten has a label.
    words = np.array("river stone cloud paper bonus prize cheap click".split())
    draw = np.random.default_rng(5)
    table = docs([(i, " ".join(words[draw.integers(0, 4, 30) + 4 * (draw.random(30) < i % 2 / 2)]))
                  for i in range(4000)]).cache()
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)],
                                   "doc_id long, quality int")
    scored, count = [], quality._score_counts

    def counted(*args):
        scored.append(count(*args))
        return scored[-1]

    monkeypatch.setattr(quality, "_score_counts", counted)
    assert quality.fit(table, labels, rows_per_class=100)
    # Each round either view labels a twentieth of all 3,600, not of a sample.  Rows with
    # equal scores are dealt by hash: 180 +- 13 a round, so three deviations after four.
    for view in range(2):
        left = [int(views[view][1].sum()) for views in scored]
        assert left[0] == 3600
        assert left == pytest.approx([3600 - 180 * i for i in range(5)], abs=80)
