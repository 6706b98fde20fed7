"""Whitening embeddings: uncorrelated components of variance one.

Every task keeps the eigendecomposition of its vectors' scatter and updates it
step by step: a centred row adds a matrix of rank one, whose effect on the
eigenvalues a secular equation gives.  The spectra of all tasks are then
merged in a tree, again by rank-one updates.  Two passes over the vectors turn
the result into eigenvectors of the exact covariance (Rayleigh-Ritz), and
measure how far the whitened vectors are from having the identity as theirs.

Vectors are put on a grid of whole numbers first, so counts and sums are exact
and equal vectors count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.landing import land

STEPS, SHIFT = 64, 1_000_000  # a vector's entry c becomes floor(64 c) + 1,000,000
LARGEST_ENTRY = 2.0**40
MERGED_AT_ONCE = 16
SMALLEST_SHARE = 1e-13  # of the largest eigenvalue; below it a variance is rounding
EPS = np.finfo(np.float64).eps
STATE = "part long, n long, sums binary, spread binary, vectors binary"


@dataclass
class Whitening:
    """``n`` distinct vectors with sums ``sums``; ``vectors`` holds one component a
    column, ``variances`` their eigenvalues and ``explained`` their share of the whole."""
    n: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


# -- rank-one updates --------------------------------------------------------

def secular_roots(d: np.ndarray, z2: np.ndarray) -> np.ndarray:
    """(root, pole) distances of the roots of 1 + sum(z2 / (d - root)) = 0.

    ``d`` ascends strictly and ``z2`` is positive, so one root follows each
    pole.  Roots are measured from the nearer pole, which keeps their
    distances exact; each step replaces the sums over the poles on either side
    by one pole each, and falls back on halving the interval.
    """
    m = len(d)
    right = np.append(d[1:], d[-1] + 1.5 * z2.sum())
    half = (right - d) / 2
    at_half = 1 + (z2 / (d - (d + half)[:, None])).sum(1)
    upper = (at_half < 0) & (np.arange(m) < m - 1)
    delta = d - np.where(upper, right, d)[:, None]
    low = np.where(upper, -half, np.where(at_half < 0, half, 0.0))
    high = np.where(upper, 0.0, np.where(at_half < 0, 2 * half, half))
    root = (low + high) / 2
    before = np.tri(m)
    behind = 1 - before
    each = np.arange(m)
    follower = np.minimum(each + 1, m - 1)
    for _ in range(60):
        away = delta - root[:, None]
        part = z2 / away
        slope = part / away
        psi, dpsi = (part * before).sum(1), (slope * before).sum(1)
        phi, dphi = (part * behind).sum(1), (slope * behind).sum(1)
        value = 1 + psi + phi
        rounding = 1 + np.abs(psi) + np.abs(phi) + np.abs(root) * (dpsi + dphi)
        done = np.abs(value) <= 8 * EPS * rounding
        if done.all():
            break
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        a, b = away[each, each], away[each, follower]
        s, t = a * a * dpsi, b * b * dphi
        c = value - a * dpsi - b * dphi
        linear = c * (a + b) + s + t
        wide = np.sqrt(np.maximum(linear * linear - 4 * c * a * b * value, 0))
        with np.errstate(all="ignore"):
            step = np.where(linear <= 0, (linear - wide) / (2 * c),
                            2 * a * b * value / (linear + wide))
            step[-1] = a[-1] + s[-1] / c[-1] if m > 1 else a[-1] + s[-1]
            new = root + step
        bad = ~((new > low) & (new < high))
        new[bad] = ((low + high) / 2)[bad]
        root = np.where(done, root, new)
    return root[:, None] - delta


def rank_one(values: np.ndarray, vectors: np.ndarray, x: np.ndarray) -> None:
    """Adds x x' to the matrix with these eigenvalues and eigenvectors, in place."""
    z = vectors.T @ x
    size = np.sqrt(z @ z)
    tolerance = 8 * EPS * (values.max() + size * size)
    # Deflation: a vector at right angles to x keeps its place, and of two
    # equal eigenvalues one vector can be turned to be so.
    live = np.flatnonzero(np.abs(z) * size > tolerance)
    live = live[np.argsort(values[live], kind="stable")]
    for i in np.flatnonzero(np.diff(values[live]) <= tolerance):
        p, q = live[i], live[i + 1]
        r = np.hypot(z[p], z[q])
        c, s = z[q] / r, z[p] / r
        vectors[:, [p, q]] = vectors[:, [p, q]] @ np.array([[c, s], [-s, c]])
        z[p], z[q] = 0.0, r
    live = live[np.abs(z[live]) * size > tolerance]
    if not len(live):
        return
    d = values[live]
    gaps = secular_roots(d, z[live] ** 2)  # root j less pole i
    # The vector for which these roots are exact gives orthogonal eigenvectors.
    m = len(d)
    others = (d[None, :] - d[:, None])[~np.eye(m, dtype=bool)].reshape(m, m - 1).T
    exact = np.sqrt(np.abs((gaps[:-1] / others).prod(0) * gaps[-1]))
    turn = (np.copysign(exact, z[live]) / gaps).T
    turn /= np.sqrt((turn * turn).sum(0))
    values[live] = d + gaps.diagonal()
    vectors[:, live] = vectors[:, live] @ turn


class Spectrum:
    """Number, sums and eigendecomposed scatter of some vectors."""

    def __init__(self, n: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.sums, self.values, self.vectors = n, sums, values, vectors

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def _update(self, n: int, sums: np.ndarray, scatter: np.ndarray) -> None:
        """Takes in ``n`` vectors whose scatter about their mean the rows of ``scatter`` make up."""
        if self.n:
            apart = sums / n - self.sums / self.n
            rank_one(self.values, self.vectors, apart * np.sqrt(self.n * n / (self.n + n)))
        for row in scatter:
            rank_one(self.values, self.vectors, row)
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, x: np.ndarray) -> None:
        """Takes in the rows of ``x``, first turned into as few rows as they have entries
        with the same scatter, so that a large block costs no more updates than that."""
        if len(x):
            sums = x.sum(0)
            self._update(len(x), sums, np.linalg.qr(_centred(x, len(x), sums), mode="r"))

    def merge(self, other: Spectrum) -> None:
        if other.n:
            self._update(other.n, other.sums,
                         (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)

    def row(self, part: int) -> dict:
        return {"part": [part], "n": [self.n], "sums": [self.sums.tobytes()],
                "spread": [self.values.tobytes()], "vectors": [self.vectors.tobytes()]}

    @classmethod
    def read(cls, row: dict) -> Spectrum:
        sums, values, vectors = (np.frombuffer(row[c], t).copy() for c, t in (
            ("sums", np.int64), ("spread", np.float64), ("vectors", np.float64)))
        return cls(row["n"], sums, values, vectors.reshape(len(sums), len(sums)))


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (n * x - sums) / n


# -- tables of vectors -------------------------------------------------------

def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def on_grid(rows: DataFrame) -> tuple[DataFrame, int]:
    """(vec_id, x) of the usable rows of (vec_id, embedding), and the length of x.

    Left out are vectors that are NULL or hold a NULL or an entry that isn't
    finite (or of 2**40 or more), and those of another length than most.
    """
    usable = F.forall("embedding", lambda c: F.coalesce(
        F.abs(c.cast("double")) < LARGEST_ENTRY, F.lit(False)))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + F.lit(SHIFT))
    kept = rows.select("vec_id", "embedding").filter(usable & (F.size("embedding") > 0))
    usual = kept.groupBy(F.size("embedding").alias("size")).count().orderBy(
        F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else 0
    return kept.filter(F.size("embedding") == size).select(
        "vec_id", x.cast("array<bigint>").alias("x")), size


def _tree(rows: DataFrame, merge: Callable[[pa.Table], pa.Table]) -> dict | None:
    """One row out of one for each task, a few of them merged at a time."""
    rows = land(rows, "partial")
    parts = rows.agg(F.max("part")).first()[0]
    if parts is None:
        return None
    while parts:
        groups = rows.withColumn("part", F.floor(F.col("part") / MERGED_AT_ONCE))
        rows = land(groups.groupBy("part").applyInArrow(merge, rows.schema), "merged")
        parts //= MERGED_AT_ONCE
    return rows.first().asDict()


def _spectra(vectors: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(size)
        for batch in batches:
            spectrum.add(_matrix(batch.column(0), size))
        if spectrum.n:
            yield pa.RecordBatch.from_pydict(spectrum.row(TaskContext.get().partitionId()))

    return vectors.mapInArrow(run, STATE)


def _merged(rows: pa.Table) -> pa.Table:
    first, *others = rows.sort_by([("n", "descending"), ("sums", "ascending")]).to_pylist()
    whole = Spectrum.read(first)
    for row in others:
        whole.merge(Spectrum.read(row))
    return pa.table(whole.row(first["part"]))


def _projected_covariance(vectors: DataFrame, n: int, sums: np.ndarray,
                          basis: np.ndarray) -> np.ndarray:
    """The covariance of all vectors as the columns of ``basis`` see it."""
    size, width = basis.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            y = _centred(_matrix(batch.column(0), size), n, sums) @ basis
            total += y.T @ y
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()],
                                          "total": [total.tobytes()]})

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(t, np.float64) for t in rows["total"].to_pylist())
        return pa.table({"part": rows["part"][:1], "total": [total.tobytes()]})

    row = _tree(vectors.mapInArrow(run, "part long, total binary"), add)
    return np.frombuffer(row["total"], np.float64).reshape(width, width) / n


def fit(grid: DataFrame, size: int, components: int = 16) -> Whitening | None:
    """The whitening of the distinct vectors of ``grid`` (x), None without any.

    Components come by falling variance; those without any are left out.
    """
    distinct = land(grid.select("x").distinct(), "vectors")
    tasks = int(grid.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    state = _tree(_spectra(distinct.repartition(tasks), size), _merged)
    if state is None:
        return None
    whole = Spectrum.read(state)
    basis, _ = np.linalg.qr(whole.vectors)
    values, turn = np.linalg.eigh(_projected_covariance(distinct, whole.n, whole.sums, basis))
    order = np.argsort(-values)
    order = order[values[order] > SMALLEST_SHARE * max(values.max(), 0)][:components]
    vectors, variances = (basis @ turn)[:, order], values[order]
    error = 0.0
    if len(order):
        seen = _projected_covariance(distinct, whole.n, whole.sums,
                                     vectors / np.sqrt(variances))
        error = float(np.abs(seen - np.eye(len(order))).max())
    return Whitening(whole.n, whole.sums, vectors, variances, variances / values.sum(), error)


def whiten(grid: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) for every row of ``grid`` (vec_id, x).

    ``deviation`` is the sum of (n x - sums)**2, NULL beyond 64 bits, and
    ``whitened`` holds the vector's components.  Repeated rows give repeated results.
    """
    n, sums = model.n, model.sums
    scaled = model.vectors / np.sqrt(model.variances)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * _matrix(batch.column(1), len(sums)) - sums
            fits = (apart.astype(np.float64) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((apart * apart).sum(1), mask=~fits)
            y = apart / n @ scaled
            ends = np.arange(len(y) + 1, dtype=np.int32) * y.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), deviation, pa.ListArray.from_arrays(ends, y.ravel())],
                ["vec_id", "deviation", "whitened"])

    return grid.select("vec_id", "x").mapInArrow(
        run, "vec_id long, deviation long, whitened array<double>")
