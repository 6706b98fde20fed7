"""Links and neighbours of embeddings against comparisons of all pairs."""

import numpy as np
import pytest

from marquee.llm import neighbours, vectors

ODD = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [], [1.0]]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(80, 16))
    x = np.concatenate([centres, *(centres[:n] + rng.normal(size=(n, 16)) * s
                                   for n, s in ((40, 0.05), (40, 0.2), (30, 0.4), (1, 0.01)))])
    x = np.append(x, np.repeat(x[:1], 5, 0), 0).astype(np.float32)
    return [(i, v.tolist(), i % 2 if i % 17 else None) for i, v in enumerate(x)]


@pytest.fixture
def table(spark, rows):
    odd = [(1000 + i, v, 1) for i, v in enumerate(ODD)]
    return spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>, "
                                 "label int").repartition(3)


def test_links(table, rows):
    x = np.array([r[1] for r in rows], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([-1 if r[2] is None else r[2] for r in rows])
    near = (x @ x.T >= 0.93) & (label[:, None] == label) & (label >= 0)[:, None]
    np.fill_diagonal(near, False)
    reach = near | np.eye(len(x), dtype=bool)
    for _ in range(8):
        reach = reach @ reach
    got = vectors.link_similar(table).collect()
    assert len(got) == len(rows) + len(ODD) + 3
    for r in got:
        plain = r.vec_id >= 1000
        assert r.n_links == (0 if plain else near[r.vec_id].sum())
        assert r.component_id == (r.vec_id if plain else reach[r.vec_id].argmax())
        assert r.kept == (r.component_id == r.vec_id)


def test_neighbours(table, rows):
    x = np.array([r[1] for r in rows], np.float64)
    got = neighbours.nearest(table, table.filter("vec_id % 5 = 0"), k=4).collect()
    found = total = 0
    for q in range(0, len(x), 5):
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        distance[q] = np.inf
        want = np.lexsort((np.arange(len(x)), distance))[:4].tolist()
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r for r, *_ in own] == [1, 2, 3, 4]
        assert all(abs(s - distance[i]) < 1e-12 for _, i, s in own)
        found += len({i for _, i, _ in own} & set(want))
        total += 4
    assert found >= 0.9 * total
    assert {r.query_id for r in got} == set(range(0, len(x), 5))


@pytest.fixture(scope="module")
def clusters():
    """Vectors near 60 centres, and one vector that a third of the rows hold."""
    rng = np.random.default_rng(8)
    x = np.repeat(rng.normal(size=(60, 32)) * 3, 60, 0) + rng.normal(size=(3600, 32)) * 0.3
    return np.concatenate([x, np.repeat(x[:1], 1800, 0)])[rng.permutation(5400)]


def test_neighbours_over_many_cells(spark, clusters, monkeypatch):
    monkeypatch.setattr(neighbours, "INDEX_ROWS", 200)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(clusters)],
                                  "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.filter("vec_id % 50 = 0")).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, len(clusters), 50):
        distance = np.sqrt(((clusters - clusters[q]) ** 2).sum(1))
        distance[q] = np.inf
        want = np.lexsort((np.arange(len(clusters)), distance))[:10].tolist()
        assert len(set(found[q])) == 10
        if distance[want[-1]] == 0:  # equal vectors are never missed
            assert found[q] == want
        hits += len(set(found[q]) & set(want))
    assert hits >= 0.95 * 10 * len(found)


def test_search_stops_early(clusters):
    tree = neighbours.ProjectionTree(np.arange(len(clusters)), clusters)
    for q in range(0, len(clusters), 50):
        assert len(tree.search(q, clusters[q], 10, neighbours.reach(0.98))) == 10
    assert len(tree.leaves) > 80
    assert tree.read < 0.25 * len(tree.leaves) * len(range(0, len(clusters), 50))


def test_empty_table(table):
    assert vectors.link_similar(table.limit(0)).count() == 0
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0
