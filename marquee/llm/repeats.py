"""Removing passages that already occur earlier in the corpus, byte for byte.

A byte goes if a string of ``length`` bytes that covers it also starts
earlier: in a document with a smaller id, or earlier in the same one.

Every such string holds an anchor, the substring of ``ANCHOR`` bytes with the
lowest hash, so equal strings have equal anchors in the same place.  The
neighbouring strings with one anchor form a context.

1. Contexts that are equal as a whole are settled by their hashes: all but
   the first are repeats.
2. The remaining different contexts of one anchor, which lie at the borders of
   repeated passages, are compared string by string.  Suffixes that begin with
   a string found twice meet in a suffix array.  A stack scan over its common
   prefixes gives the tree of intervals; those whose occurrences differ in
   the byte before them are the maximal repeats, with all their occurrences.
3. Anchors with very many different contexts, such as those in lines that
   countless documents share, are settled string by string like step 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import textblocks as tb
from marquee.llm.landing import land

ANCHOR = 32
MOST_CONTEXTS = 500
SUFFIXES_AT_ONCE = 100_000
# One context: ``count`` neighbouring strings of one document, the first at ``start``.
RECORD = np.dtype([("anchor", "u8"), ("context", "u8"), ("doc", "i8"), ("version", "i4"),
                   ("start", "u4"), ("count", "u4"), ("repeat", "?")])
SPAN = "doc_id long, version int, start long, stop long"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def contexts(prefixes: np.ndarray, offsets: np.ndarray,
             length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first string, number of strings and text of every context of the
    texts with these prefix hashes."""
    none = np.empty(0, np.int64)
    if len(prefixes) <= length:
        return none.astype(np.uint64), none, none, none
    hashes = tb.window_hashes(prefixes, ANCHOR)
    # Equal hashes: the first position, which equal strings agree on.
    keys = hashes & ~np.uint64(0xFFFFFFFF) | np.arange(len(hashes), dtype=np.uint64)
    lowest = (sliding_minimum(keys, length - ANCHOR + 1)
              & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = tb.ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
    lowest = lowest[inside]
    new = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1])) if len(inside) else none
    first = inside[new]
    return (hashes[lowest[new]], first, np.diff(np.append(new, len(inside))),
            np.searchsorted(offsets, first, "right") - 1)


def _new_contexts(records: np.ndarray) -> np.ndarray:
    """Which of the sorted records differ from the one before.  Contexts are equal if both
    their hash and that of their anchor are."""
    new = np.ones(len(records), bool)
    new[1:] = (records["context"][1:] != records["context"][:-1]) \
        | (records["anchor"][1:] != records["anchor"][:-1])
    return new


def _earlier(records: np.ndarray) -> np.ndarray:
    """Which records have an equal context that starts earlier; ``records`` get sorted."""
    order = np.argsort(records["context"])
    hashes = records["context"][order]
    equal = hashes[1:] == hashes[:-1]
    tied = np.append(equal, False) | np.append(False, equal)
    among = records[order[tied]]
    order[tied] = order[tied][np.lexsort((among["start"], among["doc"], among["anchor"],
                                          among["context"]))]
    records[:] = records[order]
    new = _new_contexts(records)
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return (records["doc"] != records["doc"][first]) | (records["start"] != records["start"][first])


def _joined(records: np.ndarray) -> np.ndarray:
    """Known repeats, with those that follow each other in a document made one."""
    if not len(records):
        return records
    records = records[np.lexsort((records["start"], records["version"], records["doc"]))]
    follows = (records["doc"][1:] == records["doc"][:-1]) \
        & (records["version"][1:] == records["version"][:-1]) \
        & (records["start"][1:] == records["start"][:-1] + records["count"][:-1])
    first = np.flatnonzero(np.append(True, ~follows))
    joined = records[first]
    joined["count"] = np.add.reduceat(records["count"], first)
    joined["repeat"] = True
    # Repeats are only passed on, so any even deal does.
    joined["anchor"] = tb.mix(joined["doc"].astype(np.uint64))
    return joined


def _parcels(records: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A block's contexts dealt to buckets by anchor, one binary value for each bucket.

    Repeats within the block are settled here, so that even the most frequent
    context is sent on once.
    """
    repeat = _earlier(records) if len(records) else np.empty(0, bool)
    records = np.concatenate([records[~repeat], _joined(records[repeat])])
    bucket = (records["anchor"] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    used, first = np.unique(bucket[order], return_index=True)
    parts = np.split(records[order], first[1:]) if len(used) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())],
        ["bucket", "records"])


def _settle(parcels: DataFrame, partitions: int, length: int) -> DataFrame:
    """Spans of the repeats among all parcels' contexts (``anchor`` NULL), and the first
    of each different context of an anchor that has several (``anchor`` given, with
    ``many`` where these are more than ``MOST_CONTEXTS``)."""

    def spans(records: np.ndarray, anchor: pa.Array, many: pa.Array) -> pa.RecordBatch:
        start = records["start"].astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(records["doc"].copy()), pa.array(records["version"].copy()), pa.array(start),
             pa.array(start + records["count"] + length - 1), anchor, many],
            ["doc_id", "version", "start", "stop", "anchor", "many"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [tb.string_bytes(b.column(1))[0].tobytes() for b in batches]
        records = np.frombuffer(b"".join(held), RECORD)
        del held
        done, records = records[records["repeat"]], records[~records["repeat"]]
        repeat = _earlier(records) if len(records) else np.empty(0, bool)
        for part in (done, records[repeat]):
            for low in range(0, len(part), 50_000):
                rows = part[low:low + 50_000]
                yield spans(rows, pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.bool_()))
        first = records[_new_contexts(records)]
        _, which, number = np.unique(first["anchor"], return_inverse=True, return_counts=True)
        number = number[which]
        first, number = first[number > 1], number[number > 1]
        for low in range(0, len(first), 50_000):
            rows = first[low:low + 50_000]
            yield spans(rows, pa.array(rows["anchor"].astype(np.int64)),
                        pa.array(number[low:low + 50_000] > MOST_CONTEXTS))

    return parcels.repartition(partitions, "bucket").mapInArrow(
        run, SPAN + ", anchor long, many boolean")


def maximal_repeats(text: np.ndarray, starts: np.ndarray, stops: np.ndarray, least: int,
                    opens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal repeats of at least ``least`` bytes among suffixes [start, stop) of ``text``.

    Returns the suffixes' order, and for each repeat its length and its range
    in that order, as rows (length, from, to).  ``opens`` marks suffixes with
    nothing known before them; these count as different from all others.
    """
    sizes = stops - starts
    width = int(sizes.max())
    padded = np.append(text, np.zeros(width, np.uint8))
    matrix = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    matrix[np.arange(width) >= sizes[:, None]] = 0
    order = np.argsort(np.ascontiguousarray(matrix).view(f"S{width}").ravel(), kind="stable")
    matrix, sizes = matrix[order], sizes[order]
    differ = matrix[1:] != matrix[:-1]
    common = np.where(differ.any(1), differ.argmax(1), width)
    common = np.minimum(common, np.minimum(sizes[1:], sizes[:-1]))
    before = np.where(opens[order], -1 - np.arange(len(order)),
                      text[np.maximum(starts[order] - 1, 0)].astype(np.int64))
    changes = np.append(0, np.cumsum(before[1:] != before[:-1]))
    found: list[tuple[int, int, int]] = []
    stack: list[tuple[int, int]] = []  # open intervals: common length, first suffix
    long = np.flatnonzero(common >= least)
    previous = -2
    for i, prefix in zip([*long.tolist(), len(order) + 1], [*common[long].tolist(), 0]):
        if i != previous + 1:
            found += [(size, first, previous + 2) for size, first in stack]
            stack = []
        first = i
        while stack and stack[-1][0] > prefix:
            size, first = stack.pop()
            found.append((size, first, i + 1))
        if not stack or stack[-1][0] < prefix:
            stack.append((prefix, first))
        previous = i
    repeats = np.array(found, np.int64).reshape(-1, 3)
    diverse = changes[repeats[:, 2] - 1] != changes[repeats[:, 1]]
    return order, repeats[diverse]


def _border_repeats(length: int):
    """Repeats among the different contexts of each anchor, through suffix arrays."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not sum(map(len, held)):
            return
        table = pa.Table.from_batches(held)
        table = table.sort_by("anchor")
        anchor = table["anchor"].to_numpy()
        doc, version, start = (table[c].to_numpy() for c in ("doc_id", "version", "start"))
        text, ends = tb.string_bytes(table["context"])
        suffixes = np.append(0, np.cumsum(np.diff(ends) - length + 1))
        bounds = np.append(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, len(anchor))
        at = 0
        while at < len(anchor):
            # Whole anchors, as many as make up one array of suffixes.
            later_groups = bounds[bounds > at]
            fit = later_groups[suffixes[later_groups] <= suffixes[at] + SUFFIXES_AT_ONCE]
            to = int(fit[-1] if len(fit) else later_groups[0])
            each = np.diff(suffixes[at:to + 1])
            owner = np.repeat(np.arange(at, to), each)
            place = tb.ranges(ends[at:to], each)
            # A suffix is in no repeat if its first string occurs once.
            strings = tb.window_hashes(tb.prefix_hashes(text[ends[at]:ends[to]]), length)
            _, which, number = np.unique(strings[place - ends[at]], return_inverse=True,
                                         return_counts=True)
            again = number[which] > 1
            at, owner, place = to, owner[again], place[again]
            if not len(place):
                continue
            order, found = maximal_repeats(text, place, ends[owner + 1], length,
                                           place == ends[owner])
            size, low, high = found.T
            members = order[tb.ranges(low, high - low)]
            group = np.repeat(np.arange(len(found)), high - low)
            begin = start[owner[members]] + place[members] - ends[owner[members]]
            whose = doc[owner[members]]
            rank = np.lexsort((begin, whose, group))
            head = rank[np.cumsum(high - low) - (high - low)][group]
            later = (whose != whose[head]) | (begin != begin[head])
            yield pa.RecordBatch.from_arrays(
                [pa.array(whose[later]), pa.array(version[owner[members]][later]),
                 pa.array(begin[later]), pa.array((begin + size[group])[later])],
                ["doc_id", "version", "start", "stop"])

    return run


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, version, start, stop): byte ranges of ``docs`` (doc_id, version, text) that
    repeat earlier text; they may overlap."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = 8 * partitions
    sent = "bucket long, records binary"

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tb.blocks(batches):
            prefixes = tb.prefix_hashes(data)
            anchor, first, count, text = contexts(prefixes, offsets, length)
            records = np.zeros(len(anchor), RECORD)
            records["anchor"], records["count"] = anchor, count
            records["context"] = tb.range_hashes(prefixes, first, first + count + length - 1)
            records["doc"] = rows.column(0).to_numpy()[text]
            records["version"] = rows.column(1).to_numpy()[text]
            records["start"] = first - offsets[text]
            yield _parcels(records, buckets)

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every string of the given contexts as a context of its own."""
        for batch in batches:
            for low in range(0, len(batch), 10_000):
                part = batch.slice(low, 10_000)
                text, ends = tb.string_bytes(part.column(3))
                each = np.diff(ends) - length + 1
                owner, place = np.repeat(np.arange(len(part)), each), tb.ranges(ends[:-1], each)
                records = np.zeros(len(owner), RECORD)
                records["context"] = records["anchor"] = tb.range_hashes(
                    tb.prefix_hashes(text), place, place + length)
                records["count"] = 1
                records["doc"] = part.column(0).to_numpy()[owner]
                records["version"] = part.column(1).to_numpy()[owner]
                records["start"] = part.column(2).to_numpy()[owner] + place - ends[owner]
                yield _parcels(records, buckets)

    texts = docs.select("doc_id", "version", "text")
    settled = land(_settle(texts.mapInArrow(index, sent), partitions, length), "contexts")
    cut = "substring(cast(text as binary), int(start + 1), int(stop - start))"
    borders = land(settled.filter("anchor is not null").join(texts, ["doc_id", "version"]).select(
        "doc_id", "version", "start", F.expr(cut).alias("context"), "anchor", "many"), "borders")
    arrays = borders.filter("not many").repartition(partitions, "anchor").mapInArrow(
        _border_repeats(length), SPAN)
    single = _settle(borders.filter("many").mapInArrow(strings, sent), partitions, length)
    names = ["doc_id", "version", "start", "stop"]
    return settled.filter("anchor is null").select(names).unionByName(arrays).unionByName(
        single.filter("anchor is null").select(names))


def remove_repeats(docs: DataFrame, length: int = 100, whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes of the text), ``n_removed`` and ``n_spans``.

    With ``whole_characters``, a character stays whole if any of its bytes
    does, so that ``kept`` is valid text.  NULL and empty texts stay as they are
    (``kept`` is empty).  Repeated rows are one document and lose the same
    bytes; so do different texts under one id, none of which is earlier than
    the other at the same place.  Rows without an id are neither searched nor
    cut.  Columns of ``docs`` that bear the results' names give way to them.
    """
    columns = [c for c in docs.columns if c not in ("kept", "n_removed", "n_spans")]
    docs = docs.select(*columns, F.pmod(F.xxhash64("text"), F.lit(2**31 - 1)).cast("int").alias(
        "_text_version"))
    known = docs.filter("doc_id is not null")
    spans = repeated_spans(known.select(
        "doc_id", F.col("_text_version").alias("version"),
        F.coalesce("text", F.lit("")).alias("text")), length)
    by_document = spans.groupBy("doc_id", F.col("version").alias("_text_version")).agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("_text_spans"))
    joined = known.join(by_document, ["doc_id", "_text_version"], "left").unionByName(
        docs.filter("doc_id is null"), allowMissingColumns=True)
    joined = joined.select(*columns, "_text_spans")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.schema.get_field_index("text"))
            kept, removed, runs = [], [], []
            for row in range(len(batch)):
                spans = batch.column(len(columns))[row]
                data = (text[row].as_py() or "").encode()
                parts, end, gone, number = [], 0, 0, 0
                if spans.is_valid:
                    fields = spans.values
                    merged: list[list[int]] = []
                    for a, b in zip(fields.field(0).to_pylist(), fields.field(1).to_pylist()):
                        if merged and a <= merged[-1][1]:
                            merged[-1][1] = max(b, merged[-1][1])
                        else:
                            merged.append([a, b])
                    for start, stop in merged:
                        if whole_characters:
                            while start < stop and data[start] & 0xC0 == 0x80:
                                start += 1
                            while stop < len(data) and stop > start and data[stop] & 0xC0 == 0x80:
                                stop -= 1
                        parts.append(data[end:start])
                        end, gone, number = stop, gone + stop - start, number + 1
                parts.append(data[end:])
                kept.append(b"".join(parts))
                removed.append(gone)
                runs.append(number)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(columns)], pa.array(kept, pa.binary()),
                 pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                [*columns, "kept", "n_removed", "n_spans"])

    schema = joined.select(*columns).schema.add("kept", "binary").add("n_removed", "long").add(
        "n_spans", "long")
    return joined.mapInArrow(cut, schema)
