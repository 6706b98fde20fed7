"""Embeddings: which vectors take part in comparisons, and near-duplicate links.

Vectors that are NULL, zero, or hold NULL or non-finite numbers take no part,
and vectors of different length are never compared.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected
from marquee.llm.landing import land

BLOCKS = 4
GRID_AXES = 2
TILE = 2000


def usable(vectors: DataFrame, *keep: str) -> DataFrame:
    """(vec_id, embedding, size and ``keep``) of the vectors that take part, one row an id."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x.cast("double")) < F.lit(math.inf))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.filter("vec_id is not null").filter(sound)
    # Of rows that share an id, the smallest counts.
    return rows.groupBy("vec_id").agg(F.min(F.struct(*keep, "embedding")).alias("r")).select(
        "vec_id", *(f"r.{k}" for k in keep), "r.embedding", F.size("r.embedding").alias("size"))


def matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(
        np.float64).reshape(-1, size)


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


@cache
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, which spreads every vector evenly over the blocks."""
    return np.linalg.qr(np.random.default_rng(11).normal(size=(size, size)))[0]


def block_bounds(size: int) -> list[tuple[int, int]]:
    cuts = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int).tolist()
    return list(zip(cuts[:-1], cuts[1:]))


def _cells(reach: float):
    """Rows (block, cell, home) for each vector: its own cell of each block's grid, and
    every cell that holds vectors within the block's budget of it."""

    def run(batches):
        for batch in batches:
            out = []
            sizes = batch.column(1).to_numpy()
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                x = unit(matrix(pa.chunked_array([batch.column(2).take(pa.array(rows))]), size))
                x = x @ rotation(size)
                for block, (low, high) in enumerate(block_bounds(size)):
                    radius = reach * math.sqrt((high - low) / size) + 1e-9
                    at = x[:, low:min(high, low + GRID_AXES)]
                    width = 2.5 * radius
                    own = np.floor(at / width).astype(np.int64)
                    first = np.floor((at - radius) / width).astype(np.int64)
                    last = np.floor((at + radius) / width).astype(np.int64)
                    for step in np.ndindex(*[2] * at.shape[1]):
                        cell = first + np.array(step)
                        near = (cell <= last).all(1)
                        code = cell[near] @ (1 << 20) ** np.arange(at.shape[1])
                        out.append((rows[near], np.full(near.sum(), block), code,
                                    np.zeros(near.sum(), bool)))
                    out.append((rows, np.full(len(rows), block),
                                own @ (1 << 20) ** np.arange(at.shape[1]), np.ones(len(rows), bool)))
            if out:
                row, block, cell, home = (np.concatenate(c) for c in zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), batch.column(3).take(pa.array(row)),
                     batch.column(1).take(pa.array(row)), pa.array(block.astype(np.int32)),
                     pa.array(cell), pa.array(home)],
                    ["vec_id", "label", "size", "block", "cell", "home"])

    return run


def _compare(least: float, reach: float):
    """Links between the vectors at home in a tile and those that visit it."""

    def run(tile: pa.Table) -> pa.Table:
        size, block = tile["size"][0].as_py(), tile["block"][0].as_py()
        ids, home = tile["vec_id"].to_numpy(), tile["home"].to_numpy()
        x = unit(matrix(tile["embedding"], size))
        a, b = x[home], x[~home]
        linked = a @ b.T >= least
        linked &= ids[home][:, None] != ids[~home][None, :]
        at, to = np.nonzero(linked)
        # A link belongs to the first block whose budget it keeps, and counts there only.
        turned = rotation(size)
        for number, (low, high) in enumerate(block_bounds(size)[:block + 1]):
            budget = (reach * math.sqrt((high - low) / size) + 1e-9) ** 2
            p, q = a @ turned[:, low:high], b @ turned[:, low:high]
            within = np.concatenate([((p[at[i:i + 100_000]] - q[to[i:i + 100_000]]) ** 2).sum(1)
                                     for i in range(0, len(at) + 1, 100_000)]) <= budget
            chosen = within if number == block else ~within
            at, to = at[chosen], to[chosen]
        count = np.bincount(at, minlength=len(a))
        # Roots over both sides tie everything linked in this tile together.
        own, other = ids[home], ids[~home]
        root_a, root_b = own.copy(), other.copy()
        while len(at):
            before = root_a.sum(dtype=object), root_b.sum(dtype=object)
            np.minimum.at(root_b, to, root_a[at])
            np.minimum.at(root_a, at, root_b[to])
            if before == (root_a.sum(dtype=object), root_b.sum(dtype=object)):
                break
        seen, visits = np.flatnonzero(count), np.unique(to)
        return pa.table({
            "vec_id": np.append(own[seen], other[visits]),
            "links": np.append(count[seen], np.zeros(len(visits), np.int64)),
            "root": np.append(root_a[seen], root_b[visits])})

    return run


def link_similar(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding,
    label): links join vectors of one label with a cosine of at least ``least``.

    Unit vectors that near lie within a squared distance of 2 - 2 ``least``.
    Cut into blocks of coordinates, they lie within the proportional share of
    it in at least one block, so joining every block by that range and
    checking the cosine of what meets finds all links.  Vectors that take no
    part, NULL labels among them, have no links and are kept.
    """
    reach = math.sqrt(max(0.0, 2 - 2 * least))
    known = land(usable(vectors.filter("label is not null"), "label"), "vectors")
    cells = land(known.select("vec_id", "size", "embedding", F.col("label").cast("long")).mapInArrow(
        _cells(reach), "vec_id long, label long, size int, block int, cell long, home boolean"),
        "cells")
    key = ["label", "size", "block", "cell"]
    parts = land(cells.groupBy(key).agg(
        F.ceil(F.count_if("home") / TILE).cast("int").alias("homes"),
        F.ceil(F.count_if(~F.col("home")) / TILE).cast("int").alias("visits")).filter(
        "homes > 0 and visits > 0"), "parts")
    # Every part of a cell's own vectors meets every part of its visitors, in a tile each.
    own = F.pmod(F.xxhash64("vec_id"), F.when(F.col("home"), F.col("homes")).otherwise(
        F.col("visits"))).cast("int")
    tiles = cells.join(parts, key).withColumn("own", own).select(
        "vec_id", *key, "home", "own", F.explode(F.sequence(F.lit(0), F.when(
            F.col("home"), F.col("visits")).otherwise(F.col("homes")) - 1)).alias("other")).select(
        "vec_id", *key, "home", F.when(F.col("home"), F.col("own")).otherwise(
            F.col("other")).alias("i"), F.when(F.col("home"), F.col("other")).otherwise(
            F.col("own")).alias("j"))
    found = land(tiles.join(known.select("vec_id", "embedding"), "vec_id").groupBy(
        *key, "i", "j").applyInArrow(_compare(least, reach), "vec_id long, links long, root long"),
        "links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    roots = connected(found.select(F.col("vec_id").alias("u"), F.col("root").alias("v")))
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(counts, "vec_id", "left").join(
        roots.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
