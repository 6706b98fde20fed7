"""Byte-pair encoding of whole text columns, and decoding back to bytes.

A block's texts are cut into pretokens on arrays, and each distinct pretoken
is encoded once.  Distinct pretokens of similar length form one padded matrix
of token ids.  In each round every row merges its leftmost pair of lowest
rank, found through a hashed table of pairs; rows without a pair left are
done and leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm import textblocks as tb

NONE = np.int32(2**31 - 1)
LONGEST_ROW = 256
CACHED_WORDS = 400_000


class HashIndex:
    """A number for each 64-bit key: open addressing on arrays, for whole arrays of keys."""

    EMPTY = ~np.uint64(0)

    def __init__(self, size: int):
        self.bits = int(2 * size).bit_length()
        self.keys = np.full(1 << self.bits, self.EMPTY)
        self.values = np.full(1 << self.bits, NONE, np.int32)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(tb.HASH_BASE) >> np.uint64(64 - self.bits)).astype(np.int64)

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Adds keys that differ from each other and from those present."""
        slot, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):
            free = todo[self.keys[slot[todo]] == self.EMPTY]
            self.keys[slot[free]] = keys[free]
            mine = free[self.keys[slot[free]] == keys[free]]
            self.values[slot[mine]] = values[mine]
            todo = todo[self.keys[slot[todo]] != keys[todo]]
            slot[todo] = (slot[todo] + 1) & ((1 << self.bits) - 1)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, NONE for unknown ones."""
        slot = self._slot(keys)
        found, out = self.keys[slot], self.values[slot]
        todo = np.flatnonzero(found != keys)
        out[todo] = NONE
        todo = todo[found[todo] != self.EMPTY]
        while len(todo):
            slot[todo] = (slot[todo] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slot[todo]]
            hit = todo[found == keys[todo]]
            out[hit] = self.values[slot[hit]]
            todo = todo[(found != keys[todo]) & (found != self.EMPTY)]
        return out


class PairTable:
    """The rank of each pair of token ids that merges."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray):
        self.index = HashIndex(2 * len(left))
        self.index.put(self._keys(left, right), rank.astype(np.int32))

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # Padding (-1) makes keys that no pair of ids has.
        return (left.astype(np.int64) << 32 ^ right.astype(np.int64)).view(np.uint64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, NONE where it doesn't merge."""
        return self.index.get(self._keys(left, right).ravel()).reshape(left.shape)


class Encoder:
    """Merges of one vocabulary.

    ``first`` and ``last`` give the id of a byte inside and at the end of a
    pretoken, ``merged`` the id a merge of each rank makes, ``whole`` the
    pretokens that are one token without any merging.
    """

    def __init__(self, pairs: PairTable, merged: np.ndarray, first: np.ndarray,
                 last: np.ndarray, whole: dict[bytes, int], tokens: list[bytes]):
        self.pairs, self.merged, self.first, self.last = pairs, merged, first, last
        self.whole = whole
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_ends = np.cumsum([len(t) for t in tokens])
        self.token_sizes = np.array([len(t) for t in tokens])
        self._forget()

    def _forget(self):
        self.known = HashIndex(CACHED_WORDS)
        self.ids, self.begins, self.sizes = (np.empty(0, np.int32), np.empty(0, np.int64),
                                             np.empty(0, np.int64))
        self.text, self.text_begins, self.lengths = (np.empty(0, np.uint8), np.empty(0, np.int64),
                                                     np.empty(0, np.int64))

    def encode(self, data: np.ndarray, starts: np.ndarray,
               ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pretokens in turn, and how many each has."""
        hashes = tb.range_hashes(tb.prefix_hashes(data), starts, ends)
        entry = self.known.get(hashes)
        missing = np.flatnonzero(entry == NONE)
        if len(missing):
            new, at = np.unique(hashes[missing], return_index=True)
            if len(self.sizes) + len(new) > CACHED_WORDS and len(self.sizes):
                self._forget()
                return self.encode(data, starts, ends)
            if len(new) > CACHED_WORDS:
                half = len(starts) // 2
                parts = [self.encode(data, starts[:half], ends[:half]),
                         self.encode(data, starts[half:], ends[half:])]
                return tuple(np.concatenate(p) for p in zip(*parts))
            begins, lengths = starts[missing[at]], (ends - starts)[missing[at]]
            ids, sizes = self._encode_new(data, begins, begins + lengths)
            self.known.put(new, np.arange(len(self.sizes), len(self.sizes) + len(new)))
            self.begins = np.append(self.begins, len(self.ids) + np.cumsum(sizes) - sizes)
            self.ids, self.sizes = np.append(self.ids, ids), np.append(self.sizes, sizes)
            self.text_begins = np.append(self.text_begins,
                                         len(self.text) + np.cumsum(lengths) - lengths)
            self.text = np.append(self.text, data[tb.ranges(begins, lengths)])
            self.lengths = np.append(self.lengths, lengths)
            entry[missing] = self.known.get(hashes[missing])
        sizes = self.sizes[entry]
        other = self._different(data, starts, ends, entry)
        if not len(other):
            return self.ids[tb.ranges(self.begins[entry], sizes)], sizes
        ids, sizes[other] = self._encode_new(data, starts[other], ends[other])
        out, begins = np.empty(sizes.sum(), np.int32), np.cumsum(sizes) - sizes
        out[tb.ranges(begins[other], sizes[other])] = ids
        same = np.setdiff1d(np.arange(len(entry)), other)
        out[tb.ranges(begins[same], sizes[same])] = self.ids[
            tb.ranges(self.begins[entry[same]], sizes[same])]
        return out, sizes

    def _different(self, data, starts, ends, entry) -> np.ndarray:
        """Pretokens that only share the hash of the known one that they were taken for."""
        lengths = ends - starts
        as_long = self.lengths[entry] == lengths
        rows = np.flatnonzero(as_long)
        unlike = (data[tb.ranges(starts[rows], lengths[rows])]
                  != self.text[tb.ranges(self.text_begins[entry[rows]], lengths[rows])])
        if unlike.any():
            as_long[np.repeat(rows, lengths[rows])[unlike]] = False
        return np.flatnonzero(~as_long)

    def _encode_new(self, data, starts, ends):
        lengths = ends - starts
        out_sizes, found = np.zeros(len(starts), np.int64), []
        direct = np.zeros(len(starts), bool)
        if self.whole:
            text = data.tobytes()
            ids = np.array([self.whole.get(text[s:e], -1)
                            for s, e in zip(starts.tolist(), ends.tolist())], np.int32)
            direct = ids >= 0
            out_sizes[direct] = 1
            found.append((np.flatnonzero(direct), ids[direct]))
        low = 0
        for width in (4, 8, 12, 16, 24, 32, 64, 128, LONGEST_ROW):
            rows = np.flatnonzero(~direct & (lengths > low) & (lengths <= width))
            low = width
            for part in np.array_split(rows, len(rows) * width // 500_000 + 1):
                if len(part):
                    cells = starts[part, None] + np.arange(width)
                    inside = np.arange(width) < lengths[part, None]
                    matrix = np.where(inside, self.first[data[np.minimum(cells, len(data) - 1)]],
                                      np.int32(-1))
                    matrix[np.arange(len(part)), lengths[part] - 1] = self.last[data[ends[part] - 1]]
                    merged = self._merge_rows(matrix)
                    kept = merged >= 0
                    out_sizes[part] = kept.sum(1)
                    found.append((np.repeat(part, out_sizes[part]), merged[kept]))
        for row in np.flatnonzero(~direct & (lengths > LONGEST_ROW)):
            ids = self.first[data[starts[row]:ends[row]]]
            ids[-1] = self.last[data[ends[row] - 1]]
            ids = self._merge_long(ids)
            out_sizes[row] = len(ids)
            found.append((np.full(len(ids), row), ids))
        owner = np.concatenate([f[0] for f in found])
        return np.concatenate([f[1] for f in found])[np.argsort(owner, kind="stable")], out_sizes

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Each row merged as far as it goes, padded with -1."""
        done = np.full(matrix.shape, -1, np.int32)
        rows = np.arange(len(matrix))
        ranks = np.full(matrix.shape, NONE, np.int32)
        ranks[:, :-1] = self.pairs(matrix[:, :-1], matrix[:, 1:])
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            live = best != NONE
            if not live.all():
                done[rows[~live], :matrix.shape[1]] = matrix[~live]
                rows, matrix, ranks = rows[live], matrix[live], ranks[live]
                at, best = at[live], best[live]
                if not len(rows):
                    break
            each, width = np.arange(len(rows)), matrix.shape[1]
            matrix[each, at] = self.merged[best]
            source = np.arange(width - 1)[None, :]
            source = source + (source > at[:, None])
            matrix = np.take_along_axis(matrix, source, 1)
            # A merge removes the pair rank at its own place; later ranks move up.
            ranks = np.take_along_axis(ranks, source, 1)
            follower = np.where(at + 1 < width - 1, matrix[each, np.minimum(at + 1, width - 2)], -1)
            ranks[each, at] = self.pairs(matrix[each, at], follower)
            before = np.flatnonzero(at > 0)
            ranks[before, at[before] - 1] = self.pairs(matrix[before, at[before] - 1],
                                                       matrix[before, at[before]])
        return done

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """One very long pretoken: the same merges in the same order from a heap."""
        ids = ids.tolist()
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self.pairs(np.array(ids[:-1], np.int32), np.array(ids[1:], np.int32)).tolist()
        heap = [(r, i) for i, r in enumerate(ranks) if r != NONE]
        heapq.heapify(heap)
        now = ranks + [int(NONE)]

        def rank(i: int) -> int:
            if i < 0 or after[i] >= n:
                return int(NONE)
            return int(self.pairs(np.array([ids[i]]), np.array([ids[after[i]]]))[0])

        while heap:
            r, i = heapq.heappop(heap)
            if ids[i] < 0 or now[i] != r:
                continue
            gone = after[i]
            ids[i], ids[gone], after[i] = int(self.merged[r]), -1, after[gone]
            if after[i] < n:
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0:
                    now[j] = rank(j)
                    if now[j] != NONE:
                        heapq.heappush(heap, (now[j], j))
        return np.array([x for x in ids if x >= 0], np.int32)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the ids in turn, and how many each has."""
        sizes = self.token_sizes[ids]
        return self.token_bytes[tb.ranges(self.token_ends[ids] - sizes, sizes)], sizes


@lru_cache(2)
def rank_encoder(content: bytes) -> Encoder:
    """From a rank file: one base64 token and its rank a line.  Two neighbours merge
    when their joined bytes are a token, whose rank is also its id."""
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, content.splitlines())}
    pairs = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
             if t[:i] in ranks and t[i:] in ranks]
    left, right, rank = np.array(pairs, np.int64).T
    first = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
    tokens = [b""] * (max(ranks.values()) + 1)
    for t, r in ranks.items():
        tokens[r] = t
    return Encoder(PairTable(left, right, rank), np.arange(len(tokens), dtype=np.int32),
                   first, first, ranks, tokens)


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


@lru_cache(2)
def merge_encoder(content: bytes) -> Encoder:
    """From a tokenizer file in JSON with a list of merges and marked word ends."""
    model = json.loads(content)["model"]
    vocab, mark = model["vocab"], model.get("end_of_word_suffix") or ""
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    left, right, made = (np.array(x, np.int64) for x in zip(
        *((vocab[a], vocab[b], vocab[a + b]) for a, b in merges)))
    letters = byte_letters()
    first = np.array([vocab[c] for c in letters], np.int32)
    last = np.array([vocab[c + mark] for c in letters], np.int32)
    return Encoder(PairTable(left, right, np.arange(len(merges))), made.astype(np.int32),
                   first, last, {}, [b""])


def pretokens(data: np.ndarray, offsets: np.ndarray,
              word_ends: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every pretoken.

    Texts are cut into runs of letters, of numbers and of other characters,
    and at the English contractions 's 't 're 've 'm 'll 'd.  A run takes the
    one space before it with it; other white space stays apart.  With
    ``word_ends``, numbers are single characters and white space is dropped.
    """
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    points, at = tb.code_points(data)
    n = len(points)
    kind = np.append(tb.character_classes()[points], tb.OTHER)
    points = np.append(points, [0, 0, 0])
    text_start = np.zeros(n + 3, bool)
    text_start[np.searchsorted(at, offsets)] = True
    text_start[n:] = True
    cut = text_start.copy()
    cut[1:n] |= kind[1:n] != kind[:n - 1]
    if word_ends:
        cut[:n] |= kind[:n] == tb.NUMBER
    else:
        last = np.flatnonzero((kind[:n] == tb.SPACE) & (kind[1:n + 1] != tb.SPACE)
                              & ~text_start[1:n + 1])
        cut[last] = True
        cut[last[points[last] == 32] + 1] = False
    mark = np.flatnonzero((points[:n] == ord("'")) & cut[:n] & cut[1:n + 1] & ~text_start[1:n + 1])
    one, two = points[mark + 1], np.where(text_start[mark + 2], 0, points[mark + 2])
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.isin(one * 256 + two, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) \
        & (two < 256)
    cut[mark[short | long] + 1] = False
    cut[mark[short] + 2] = True
    cut[mark[long] + 3] = True
    begins = np.flatnonzero(cut[:n])
    starts, ends = at[begins], np.append(at[begins[1:]], len(data))
    if word_ends:
        kept = kind[begins] != tb.SPACE
        return starts[kept], ends[kept]
    return starts, ends


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def id_column(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Token ids as one binary value a row: little-endian unsigned 32-bit integers."""
    return _binary(ids.astype("<u4").view(np.uint8), np.append(0, ends) * 4)


def row_ends(starts: np.ndarray, sizes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many ids there are up to the end of each row."""
    total = np.append(0, np.cumsum(sizes))
    return total[np.searchsorted(starts, offsets[1:])]


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text).

    ``ids`` holds the text's token ids as little-endian unsigned 32-bit
    integers; NULL and empty texts have none.  Rows keep their partitions;
    repeated rows give repeated results.  ``rank_file`` is read here once and
    sent to the tasks.
    """
    with open(rank_file, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(content.value)
        for rows, data, offsets in tb.blocks(batches):
            starts, ends = pretokens(data, offsets)
            ids, sizes = encoder.encode(data, starts, ends) if len(starts) else (
                np.empty(0, np.int32), np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), id_column(ids, row_ends(starts, sizes, offsets))],
                ["doc_id", "ids"])

    return tb.text_rows(docs).mapInArrow(run, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, ids, decoded): the rows of ``encode_texts`` with the bytes their ids
    stand for."""
    with open(rank_file, "rb") as f:
        content = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(content.value)
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                raw, offsets = tb.string_bytes(part.column(1))
                data, sizes = encoder.decode(np.frombuffer(raw.tobytes(), "<u4").astype(np.int64))
                ends = np.append(0, np.cumsum(sizes))[offsets // 4]
                yield pa.RecordBatch.from_arrays([*part.columns, _binary(data, ends)],
                                                 ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(
        run, "doc_id long, ids binary, decoded binary")
