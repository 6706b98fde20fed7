"""Nearest neighbours of embeddings, by a few random projections.

Squared distances between projected vectors, over the true ones, follow a
chi-square distribution.  So a box of projected space that lies too far from
a query, for the distance of the neighbours already found, is left out with a
known small probability of missing one.  The test cuts work twice: a query
visits only the cells of the table that pass it, and within a cell it reads
the leaves of a kd-tree, nearest first, until it fails.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm import textblocks as tb
from marquee.llm.landing import land
from marquee.llm.vectors import matrix, usable

PROJECTED = 8
LEAF = 64
INDEX_ROWS = 8192  # vectors of a cell, about
SAMPLE_ROWS = 20_000  # vectors, about, that the borders of the cells are fitted to
MOST_PARTITIONS = 10_000


@cache
def axes(size: int) -> np.ndarray:
    return np.random.default_rng(13).normal(size=(size, PROJECTED))


def chi_square(x: float, degrees: int) -> float:
    """The distribution function for an even number of degrees of freedom."""
    half, term, total = x / 2, 1.0, 1.0
    for i in range(1, degrees // 2):
        term *= half / i
        total += term
    return 1 - math.exp(-half) * total


def reach(certainty: float) -> float:
    """How many times the squared true distance the projected one is at most, with
    probability ``certainty``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, PROJECTED) < certainty else (low, middle)
    return high


def gaps(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances from projected points to boxes; rounding never parts equal points."""
    gap = np.maximum(low - at, at - high) - 1e-9 * (1 + np.abs(at))
    return (np.maximum(gap, 0) ** 2).sum(-1)


class ProjectionTree:
    """A kd-tree over the projections of some vectors."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        self.ids, self.x = ids, x
        points = x @ axes(x.shape[1])
        self.leaves, todo = [], [np.arange(len(x))]
        while todo:
            rows = todo.pop()
            if len(rows) <= LEAF:
                self.leaves.append(rows)
                continue
            axis = np.ptp(points[rows], axis=0).argmax()
            order = np.argpartition(points[rows, axis], len(rows) // 2)
            todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
        self.low = np.array([points[r].min(0) for r in self.leaves])
        self.high = np.array([points[r].max(0) for r in self.leaves])
        self.read = 0  # leaves read by all searches

    def search(self, query: int, vector: np.ndarray, k: int, limit: float,
               bound: float = math.inf) -> list[tuple[float, int]]:
        """The ``k`` nearest found within ``bound``, as (distance, id), without the query
        itself.  ``limit`` is the ``reach`` of the wanted certainty."""
        gap = gaps(vector @ axes(len(vector)), self.low, self.high)
        order = np.argsort(gap, kind="stable")
        gap, best, taken, step = gap[order], [], 0, 1
        while True:
            worst = best[-1][0] if len(best) == k else bound
            allowed = np.searchsorted(gap, limit * worst * worst, side="right")
            if taken >= allowed:
                break
            # One leaf settles most searches; for those that go on, larger steps cost less.
            leaves = order[taken:min(taken + step, allowed)]
            taken, step = taken + len(leaves), 2 * step
            rows = np.concatenate([self.leaves[i] for i in leaves])
            distance = np.sqrt(((self.x[rows] - vector) ** 2).sum(1))
            near = np.flatnonzero((distance <= worst) & (self.ids[rows] != query))
            if len(near) > k:  # ties with the last one stay
                near = near[distance[near] <= np.partition(distance[near], k - 1)[k - 1]]
            best = heapq.nsmallest(k, best + list(zip(
                distance[near].tolist(), self.ids[rows[near]].tolist())))
        self.read += taken
        return best


def cell_cuts(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Axis and value of each cut that halves the points, ``depth`` times over: cut i is
    followed by cuts 2i + 1 and 2i + 2."""
    axis, value = np.zeros(2**depth - 1, np.int64), np.zeros(2**depth - 1)
    held = [np.arange(len(points))]
    for i in range(len(axis)):
        rows, held[i] = held[i], None
        if len(rows):
            axis[i] = np.ptp(points[rows], axis=0).argmax()
            value[i] = np.median(points[rows, axis[i]])
        above = points[rows, axis[i]] > value[i]
        held += [rows[~above], rows[above]]
    return axis, value


def _projections(batch: pa.RecordBatch) -> np.ndarray:
    sizes = batch.column("size").to_numpy()
    points = np.empty((len(sizes), PROJECTED))
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        x = batch.column("embedding").take(pa.array(rows))
        points[rows] = matrix(pa.chunked_array([x]), size) @ axes(size)
    return points


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32),
                                    pa.array(values))


def _project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = _projections(batch)
        yield pa.RecordBatch.from_arrays(
            [_lists(points.ravel(), np.full(len(points), PROJECTED))], ["point"])


def _place(axis: np.ndarray, value: np.ndarray, depth: int):
    """Adds each vector's cell and projection."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _projections(batch)
            cut = np.zeros(len(points), np.int64)
            for _ in range(depth):
                cut = 2 * cut + 1 + (points[np.arange(len(cut)), axis[cut]] > value[cut])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array((cut - len(axis)).astype(np.int32)),
                 _lists(points.ravel(), np.full(len(points), PROJECTED))],
                [*batch.schema.names, "cell", "point"])

    return run


class Cells(NamedTuple):
    """The cells that hold vectors: their length, box, first block and number of blocks."""
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    blocks: np.ndarray


def _visits(cells: Cells, limit: float, home: bool):
    """Adds the blocks that each query is to visit: those of its nearest cell (``home``), or
    those of all others that its ``bound`` leaves."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not len(cells.size):
            return
        step = max(1, 250_000 // len(cells.size))
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                same = batch.column("size").to_numpy()[:, None] == cells.size
                gap = np.where(same, gaps(_projections(batch)[:, None], cells.low, cells.high),
                               math.inf)
                chosen = np.arange(len(cells.size)) == gap.argmin(1)[:, None]
                if not home:
                    bound = batch.column("bound").to_numpy()[:, None]
                    chosen = ~chosen & (gap <= limit * bound * bound)
                query, cell = np.nonzero(chosen & same)
                blocks = tb.ranges(cells.first[cell], cells.blocks[cell])
                counts = np.bincount(query, cells.blocks[cell], batch.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, _lists(blocks.astype(np.int32), counts)],
                    [*batch.schema.names, "blocks"])

    return run


def _search(k: int, limit: float):
    """Searches block after block: its vectors come first and are indexed once, then its
    queries are answered as they stream by."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, tree = None, [], None
        for batch in batches:
            at = batch.column("block").to_numpy()
            asked = batch.column("asked").to_numpy(zero_copy_only=False)
            turns = (np.flatnonzero((at[1:] != at[:-1]) | (asked[1:] != asked[:-1])) + 1).tolist()
            found = []
            for low, high in zip([0, *turns], [*turns, len(at)]):
                if low == high:
                    continue
                part = pa.Table.from_batches([batch.slice(low, high - low)])
                if at[low] != block:
                    block, held, tree = at[low], [], None
                if not asked[low]:
                    held.append(part)
                    continue
                if not held:
                    continue
                size = part["size"][0].as_py()
                if tree is None:
                    index = pa.concat_tables(held)
                    tree = ProjectionTree(index["vec_id"].to_numpy(),
                                          matrix(index["embedding"], size))
                for query, vector, bound in zip(part["vec_id"].to_pylist(), matrix(
                        part["embedding"], size), part["bound"].to_pylist()):
                    found += [(query, i, d) for d, i in tree.search(query, vector, k, limit, bound)]
            query, near, score = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(query, pa.int64()), pa.array(near, pa.int64()),
                 pa.array(score, pa.float64())], ["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10,
            certainty: float = 0.98) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest of ``vectors`` to each of ``queries``
    (both vec_id, embedding) by Euclidean distance, without the query's own row.

    Ties go to the smaller id; vectors of different length are never compared, and
    rows that share an id count once.  Every vector belongs to a cell of projected
    space; large cells, such as those of very many equal vectors, are held in
    several blocks.  A query first searches its nearest cell.  What it finds there
    bounds the distances that matter, and tells which other cells it has to visit.  A
    true neighbour is found with a probability of at least about ``certainty``.
    """
    spark = vectors.sparkSession
    limit = reach(certainty)
    everyone = land(usable(vectors), "vectors")
    count = everyone.count()
    depth = max(0, math.ceil(math.log2(max(count, 1) / INDEX_ROWS)))
    sampled = F.pmod(F.xxhash64("vec_id", F.lit("cells")), F.lit(max(1, count // SAMPLE_ROWS))) == 0
    sample = everyone.filter(sampled).mapInArrow(_project, "point array<double>").toArrow()
    numbers = everyone.schema["embedding"].dataType.simpleString()
    columns = f"vec_id long, embedding {numbers}, size int"
    placed = land(everyone.mapInArrow(
        _place(*cell_cuts(matrix(sample["point"], PROJECTED), depth), depth),
        f"{columns}, cell int, point array<double>"), "cells")

    # One row for each cell, a small and known part of the table.
    corners = [F.array(*(end(F.get("point", F.lit(i))) for i in range(PROJECTED)))
               for end in (F.min, F.max)]
    rows = sorted(placed.groupBy("size", "cell").agg(F.count("*"), *corners).collect())
    blocks = np.array([-(-r[2] // (2 * INDEX_ROWS)) for r in rows], np.int64)
    first = np.cumsum(blocks) - blocks
    cells = Cells(np.array([r[0] for r in rows]), np.array([r[3] for r in rows]),
                  np.array([r[4] for r in rows]), first, blocks)
    starts = spark.createDataFrame(
        [(r[0], r[1], f, b) for r, f, b in zip(rows, first.tolist(), blocks.tolist())],
        "size int, cell int, first int, blocks int")
    block = (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("blocks"))).cast("int")
    indexed = placed.join(starts, ["size", "cell"]).select(
        block.alias("block"), F.lit(False).alias("asked"), "vec_id", "embedding", "size",
        F.lit(math.inf).alias("bound"))

    def search(asked: DataFrame, home: bool) -> DataFrame:
        visits = asked.mapInArrow(_visits(cells, limit, home),
                                  f"{columns}, bound double, blocks array<int>").select(
            F.explode("blocks").alias("block"), F.lit(True).alias("asked"), "vec_id", "embedding",
            "size", "bound")
        partitions = min(max(int(blocks.sum()), 1), MOST_PARTITIONS)
        return land(indexed.unionByName(visits).repartition(partitions, "block")
                    .sortWithinPartitions("block", "asked").mapInArrow(
                        _search(k, limit), "query_id long, vec_id long, score double"), "found")

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    asked = land(usable(queries), "queries").select("vec_id", "embedding", "size")
    near = search(asked.withColumn("bound", F.lit(math.inf)), home=True)
    bounds = ranked(near).filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    far = search(asked.join(bounds, "vec_id", "left").withColumn(
        "bound", F.coalesce("bound", F.lit(math.inf))), home=False)
    return ranked(near.unionByName(far)).select("query_id", "rank", "vec_id", "score")
