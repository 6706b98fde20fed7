"""Text columns as numpy arrays, in blocks of bounded size.

Arrow hands a text column over as one run of UTF-8 bytes with row offsets.
The operators here work on those bytes directly, a block of rows at a time, so
no Python string is made per word and memory stays near the block size (one
row longer than a block is a block of its own).
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 0
# The code points with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B)))
ONE = np.uint64(1)
HASH_BASE = 0x9E3779B97F4A7C15
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def text_rows(docs: DataFrame, *others: str) -> DataFrame:
    """``doc_id``, the text with NULL as empty, and any other columns asked for."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *others)


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string (or binary) column and its row offsets, from 0."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def blocks(batches: Iterable[pa.RecordBatch],
           limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with about ``limit`` text bytes, with bytes and offsets."""
    for batch in batches:
        row, column = 0, batch.schema.get_field_index("text")
        sizes = np.append(0, np.cumsum(pc.binary_length(batch.column(column)).to_numpy(
            zero_copy_only=False).astype(np.int64))) if len(batch) else np.zeros(1, np.int64)
        while row < len(batch):
            end = max(row + 1, int(np.searchsorted(sizes, sizes[row] + limit, "right")) - 1)
            part = batch.slice(row, end - row)
            yield part, *string_bytes(part.column(column))
            row = end


@cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """HASH_BASE and its inverse modulo 2**64, to the powers 0 to n - 1."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 4096)
        for name, base in (("up", HASH_BASE), ("down", pow(HASH_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of bytes, or of wider numbers such as code
    points; ``range_hashes`` takes substrings from them."""
    values = _byte_values()[data] if data.dtype == np.uint8 else mix(data.astype(np.uint64) + ONE)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * _powers(len(data) + 1)[0][:-1], out=total[1:])
    return total


def range_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the substrings [start, end): equal bytes, equal hash."""
    down = _powers(len(prefixes))[1]
    return mix((prefixes[ends] - prefixes[starts]) * down[starts]
               + (ends - starts).astype(np.uint64))


def window_hashes(prefixes: np.ndarray, width: int) -> np.ndarray:
    """``range_hashes`` of every substring of ``width``, in order."""
    down = _powers(len(prefixes))[1]
    return mix((prefixes[width:] - prefixes[:-width]) * down[:-width] + np.uint64(width))


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values; one-to-one."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@cache
def character_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER)
                         for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    table[[ord(c) for c in WHITE_SPACE]] = SPACE
    return table


@cache
def lower_case() -> np.ndarray:
    """The lower-case code point of every code point, where that is a single one."""
    return np.fromiter((ord(low) if len(low := chr(c).lower()) == 1 else c
                        for c in range(sys.maxunicode + 1)), np.uint32, sys.maxunicode + 1)


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of UTF-8 bytes and the byte at which each starts."""
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    return points, np.flatnonzero((data & 0xC0) != 0x80)


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of letters and digits, lowered: the text's code points, the first and the
    end of each run among them, and each row's first run (one more for the end)."""
    points, at = code_points(data)
    bounds = np.searchsorted(at, offsets)
    inside = np.zeros(len(points) + 2, bool)
    kind = character_classes()[points]
    inside[1:-1] = (kind == LETTER) | (kind == NUMBER)
    step = inside[1:] != inside[:-1]
    begins, ends = step & inside[1:], step & inside[:-1]
    cut = bounds[1:-1]
    cut = cut[inside[cut] & inside[cut + 1]]
    begins[cut] = ends[cut] = True
    starts = np.flatnonzero(begins)
    return lower_case()[points], starts, np.flatnonzero(ends), np.searchsorted(starts, bounds)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word (a run without ASCII white space) and each
    row's first word, with one more entry for the end."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data > 32) | (data < 9) | ((data > 13) & (data < 28))
    step = inside[1:] != inside[:-1]
    begins, ends = step & inside[1:], step & inside[:-1]
    cut = offsets[1:-1]
    cut = cut[inside[cut] & inside[cut + 1]]
    begins[cut] = ends[cut] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each range in turn, as one index array."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
