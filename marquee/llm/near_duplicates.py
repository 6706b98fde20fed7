"""Joining texts whose sets of word n-grams are alike.

Every distinct text gets ``TREES`` keys, each a hash of several MinHash values.
Their number is the same for all texts: the largest, up to ``DEPTH``, with which
texts at the threshold share a key with the wanted recall.  Texts that share a
key form groups, and within a group the sets of n-grams themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import textblocks as tb
from marquee.llm.components import connected
from marquee.llm.landing import land

TREES, DEPTH = 24, 12
TILE = 1024


def prefix_length(threshold: float, recall: float) -> int:
    """The longest prefix by which texts at the threshold meet with this recall."""
    length = DEPTH
    while length > 1 and 1 - (1 - threshold**length) ** TREES < recall:
        length -= 1
    return length


def ngrams(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` words, and each text's first (one more for the end).

    Words are runs without white space.  A text with fewer words has one run of them all.
    """
    starts, ends, first = tb.words(data, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    hashes = tb.range_hashes(tb.prefix_hashes(data), starts, ends)
    size = np.diff(first)
    count = np.where(size == 0, 0, np.maximum(size - n + 1, 1))
    begin = tb.ranges(first[:-1], count)
    end = np.minimum(begin + n, np.repeat(first[1:], count))
    return (tb.range_hashes(tb.prefix_hashes(hashes), begin, end), np.append(0, np.cumsum(count)))


def _paths(docs: DataFrame, n: int, length: int) -> DataFrame:
    """(doc_id, paths): for each tree, a hash of the first ``length`` MinHash values."""
    seeds = np.random.default_rng(7).integers(0, 1 << 32, (TREES * length, 2), dtype=np.uint32)
    seeds[:, 0] |= 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tb.blocks(batches):
            grams, first = ngrams(data, offsets, n)
            held = np.flatnonzero(np.diff(first))
            if not len(held):
                continue
            grams = (grams >> np.uint64(32)).astype(np.uint32)
            least = np.stack([np.minimum.reduceat((grams * a) ^ b, first[held])
                              for a, b in seeds], 1).reshape(len(held), TREES, length)
            path = np.broadcast_to(np.arange(TREES, dtype=np.uint64), (len(held), TREES))
            for level in range(length):
                path = tb.mix(path ^ least[:, :, level]) + tb.ONE
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(held)), pa.ListArray.from_arrays(
                    np.arange(0, path.size + 1, TREES, dtype=np.int32),
                    pa.array(path.ravel().view(np.int64)))], ["doc_id", "paths"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, paths array<long>")


def similar_pairs(grams: np.ndarray, first: np.ndarray, threshold: float) -> np.ndarray:
    """Flags, for every two texts, whether their sets' Jaccard similarity is high enough."""
    texts = len(first) - 1
    owner = np.repeat(np.arange(texts), np.diff(first))
    order = np.lexsort((owner, grams))
    grams, owner = grams[order], owner[order]
    new = np.append(True, (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1]))
    grams, owner = grams[new], owner[new]
    size = np.bincount(owner, minlength=texts).astype(np.float64)
    _, which, held = np.unique(grams, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(held > 1)
    number = np.full(len(held), -1)
    number[shared] = np.arange(len(shared))
    column = number[which]
    common = np.zeros((texts, texts))
    step = max(256, 4_000_000 // texts)
    # ``column`` ascends where it is not -1, since n-grams are sorted.
    owner, column = owner[column >= 0], column[column >= 0]
    for low in range(0, len(shared), step):
        a, b = np.searchsorted(column, (low, low + step))
        part = np.zeros((texts, min(step, len(shared) - low)), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        common += part @ part.T
    alike = common >= threshold * (size[:, None] + size[None, :] - common) - 1e-9
    np.fill_diagonal(alike, False)
    return alike & (size[:, None] > 0) & (size[None, :] > 0)


def _verify(n: int, threshold: float):
    """One tile of a group: how many links each text has there, and the text it hangs on."""

    def run(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        doc, side = tile["doc_id"].to_numpy(), tile["side"].to_numpy()
        data, offsets = tb.string_bytes(tile["text"])
        alike = similar_pairs(*ngrams(data, offsets, n), threshold)
        if side.any():
            alike &= side[:, None] != side[None, :]  # pairs of one part are another tile's
        linked = np.flatnonzero(alike.any(1))
        # The smallest row reachable in this tile ties linked texts together.
        root = np.arange(len(doc))
        while True:
            lower = np.minimum(root, np.where(alike, root[None, :], len(doc)).min(
                1, initial=len(doc)))
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        return pa.table({"doc_id": doc[linked], "links": alike[linked].sum(1).astype(np.int64),
                         "root": doc[root[linked]]})

    return run


def join_similar(docs: DataFrame, n: int = 5, threshold: float = 0.8,
                 recall: float = 0.999) -> DataFrame:
    """(doc_id, n_links, component_id, kept) for every row of ``docs`` (doc_id, text).

    Two texts are linked if the Jaccard similarity of their sets of ``n`` words
    is at least ``threshold``.  ``n_links`` counts the other distinct texts linked
    to the document's own; equal texts belong together without being counted.
    ``component_id`` is the smallest doc_id reachable, ``kept`` marks it.
    Texts without a word (and NULL) link with nothing.  Rows without an id
    are kept, with no component; repeated ids are one document.
    """
    known = docs.filter("doc_id is not null and text is not null").select("doc_id", "text")
    copies = land(known.filter(F.col("text").rlike(r"\S")).select(
        "doc_id", F.unhex(F.md5("text")).alias("content")), "contents")
    # Landed, so that the join can split a text with very many copies.
    repeated = land(copies.groupBy("content").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1"), "copies")
    classes = land(copies.join(repeated.select("content", "first"), "content").select(
        "doc_id", "first").distinct(), "classes")
    later = classes.filter("doc_id <> first")
    distinct = known.join(later.select("doc_id"), "doc_id", "left_anti")

    paths = land(_paths(known, n, prefix_length(threshold, recall)).join(
        later.select("doc_id"), "doc_id", "left_anti").select(
        "doc_id", F.explode("paths").alias("path")), "paths")
    met = land(paths.groupBy("path").agg(F.min("doc_id").alias("v"), F.max("doc_id").alias("w"))
               .filter("v < w").select("path", "v"), "prefixes")
    groups = land(connected(paths.join(met, "path").select(F.col("doc_id").alias("u"), "v")),
                  "groups")
    sizes = land(groups.groupBy("component").agg(
        F.ceil(F.count("*") / TILE).cast("int").alias("parts")), "sizes")
    dealt = groups.join(sizes, "component").select(
        F.col("node").alias("doc_id"), "component", "parts",
        F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part"))
    # A large group is compared part by part: the pairs of two parts make one tile.
    tiles = distinct.join(dealt, "doc_id").select(
        "doc_id", "text", "component", "part",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).select(
        "doc_id", "text", "component", F.least("part", "other").alias("low"),
        F.greatest("part", "other").alias("high"),
        (F.col("part") > F.col("other")).cast("int").alias("side"))
    across = F.when(F.col("low") == F.col("high"), 0).otherwise(F.col("side"))
    found = land(tiles.withColumn("side", across).groupBy("component", "low", "high").applyInArrow(
        _verify(n, threshold), "doc_id long, links long, root long"), "found")

    links = found.groupBy("doc_id").agg(F.sum("links").alias("n_links"))
    roots = connected(found.select(F.col("doc_id").alias("u"), F.col("root").alias("v")))
    linked = land(links.join(roots, F.col("doc_id") == F.col("node")).select(
        F.col("doc_id").alias("first"), "n_links", "component"), "linked")
    everyone = docs.select("doc_id").join(classes, "doc_id", "left").select(
        "doc_id", F.coalesce("first", "doc_id").alias("first"))
    component = F.coalesce("component", "first")
    return everyone.join(linked, "first", "left").select(
        "doc_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
