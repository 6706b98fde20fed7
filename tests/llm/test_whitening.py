"""Whitened embeddings, compared with numpy's own eigenvectors."""

import numpy as np
import pytest

from marquee.llm import whitening as W


def whitened(spark, rows, components=16):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string")
    grid, size = W.on_grid(table.repartition(5))
    model = W.fit(grid, size, components)
    return model, [] if model is None else W.whiten(grid, model).orderBy("vec_id").collect()


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_rank_one_updates_keep_an_eigendecomposition(size):
    rng = np.random.default_rng(size)
    x = np.floor(rng.normal(size=(90, size)) * 50 * rng.random(size)).astype(np.int64)
    x[:, -1] = x[:, 0]  # one direction without any variance, and repeated vectors
    x[40:50] = x[:10]
    one, other = W.Spectrum.empty(size), W.Spectrum.empty(size)
    for at in range(0, 50, 10):
        one.add(x[at:at + 10])
    other.add(x[50:])
    one.merge(other)
    scatter = np.cov(x.T, bias=True).reshape(size, size) * len(x)
    made = one.vectors @ np.diag(one.values) @ one.vectors.T
    assert np.allclose(made, scatter, atol=1e-10 * scatter.max())
    assert np.allclose(one.vectors.T @ one.vectors, np.eye(size), atol=1e-12)


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1, .5, .2, .1]).astype(np.float32)
    vectors[200:] = vectors[0]  # a third are copies of one vector
    model, rows = whitened(spark, [(i, v.tolist(), "x") for i, v in enumerate(vectors)], 4)

    x = np.floor(64 * vectors.astype(np.float64)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = ((x - distinct.mean(0)) @ directions / np.sqrt(values))[:, ::-1][:, :4]
    got = np.array([r.whitened for r in rows])
    assert model.n == len(distinct) and len(rows) == 300
    assert np.allclose(got * np.sign(got[0]), expected * np.sign(expected[0]), atol=1e-8)
    assert np.allclose(model.explained, (values / values.sum())[::-1][:4])
    assert model.identity_error < 1e-10
    n, sums = len(distinct), distinct.sum(0)
    assert [r.deviation for r in rows] == ((n * x - sums) ** 2).sum(1).tolist()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(1, None, ""), (2, [1.0, None], ""), (3, [nan, 1.0], ""), (4, [1.0, inf], ""),
           (5, [], ""), (6, [1.0, 2.0, 3.0], ""), (7, [1e30, 0.0], "")]
    assert whitened(spark, odd[:5]) == (None, [])
    good = [(10, [0.0, 1.0], ""), (11, [2.0, 1.0], ""), (11, [2.0, 1.0], ""), (None, [1.0, 1.0], "")]
    model, rows = whitened(spark, odd + good)
    assert model.n == 3 and [r.vec_id for r in rows] == [None, 10, 11, 11]
    assert {len(r.whitened) for r in rows} == {1}  # the second entry never varies
    one, rows = whitened(spark, [(1, [0.5, 1.0], ""), (2, [0.5, 1.0], "")])
    assert one.n == 1 and [r.whitened for r in rows] == [[], []]
