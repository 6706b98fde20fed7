"""Packing tokenized documents into training sequences of fixed length.

All documents' tokens are thought of as one long run that is cut every
``length`` tokens.  A first pass tokenizes and notes how many tokens precede
each document in its partition; prefix sums over the partitions' totals then
give every document its place in the run, and a second pass cuts each
document at the window bounds on its own.  Only the last sequence is short.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm import bpe
from marquee.llm import textblocks as tb
from marquee.llm.landing import land

TOKENS = "doc_id long, ids binary, n long, part int, before long"
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


def normalized(text: str) -> str:
    """Composed characters in lower case, each lowered by itself."""
    return (text if text.isascii() else unicodedata.normalize("NFC", text)).replace(
        "Σ", "σ").lower()


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """(doc_id, ids, n, part, before): every text's ids and then ``end_id``, in the
    form ``bpe.encode_texts`` gives; ``before`` counts the ids earlier in the partition."""
    with open(tokenizer_file, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.merge_encoder(content.value)
        part, before = TaskContext.get().partitionId(), 0
        for rows, _, _ in tb.blocks(batches):
            lowered = pa.array([normalized(t) for t in rows.column(1).to_pylist()], pa.string())
            data, offsets = tb.string_bytes(lowered)
            starts, ends = bpe.pretokens(data, offsets, word_ends=True)
            ids, sizes = encoder.encode(data, starts, ends) if len(starts) else (
                np.empty(0, np.int32), np.empty(0, np.int64))
            cuts = bpe.row_ends(starts, sizes, offsets)
            ids = np.insert(ids, cuts, end_id)
            cuts = cuts + np.arange(1, len(cuts) + 1)
            counts = np.diff(cuts, prepend=0)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), bpe.id_column(ids, cuts), pa.array(counts),
                 pa.array(np.full(len(counts), part, np.int32)),
                 pa.array(before + cuts - counts)], ["doc_id", "ids", "n", "part", "before"])
            before += int(cuts[-1])

    return tb.text_rows(docs).mapInArrow(run, TOKENS)


def pack(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of all documents in sequences of ``length`` tokens.

    One row a piece: ``doc_id``, ``start`` (ids of the document before the
    piece), ``length``, ``doc_tokens``, the piece's ``sequence_id`` and
    ``offset`` there, and its ``ids`` (little-endian unsigned 32-bit).  A
    document's ids are its text's and then ``end_id``, so NULL and empty texts
    are one id long.  Repeated rows are packed as often as they occur; an
    empty table gives no rows.  Every sequence but the last is full.
    """
    tokens = land(tokenized(docs, tokenizer_file, end_id), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("n").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 512):
                part = batch.slice(row, 512)
                place, sizes = part.column(2).to_numpy(), part.column(3).to_numpy()
                first = place // length
                pieces = (place + sizes - 1) // length - first + 1
                doc = np.repeat(np.arange(len(part)), pieces)
                window = tb.ranges(first, pieces)
                begin = np.maximum(window * length, place[doc])
                end = np.minimum((window + 1) * length, (place + sizes)[doc])
                data, _ = tb.string_bytes(part.column(1))
                ids = bpe.id_column(np.frombuffer(data.tobytes(), "<u4"), np.cumsum(end - begin))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(doc)), *map(pa.array, (
                        begin - place[doc], end - begin, sizes[doc], window,
                        begin - window * length)), ids],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    # One row for each partition of the input: small enough for every executor.
    placed = tokens.join(F.broadcast(bases), "part").select(
        "doc_id", "ids", (F.col("base") + F.col("before")).alias("place"), "n")
    return placed.mapInArrow(cut, PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids): the packed sequences themselves, at most ``length`` ids each."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(ordered.alias("p")).select(
        "sequence_id", F.aggregate("p", F.lit(b""), lambda a, x: F.concat(a, x["ids"])).alias("ids"))
