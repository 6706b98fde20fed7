"""Removal of repeated passages against a search over all strings."""

import random

import numpy as np
import pyarrow as pa

from marquee.llm import repeats


def expected(rows, length):
    """Every string of the corpus in order; a byte goes if one over it was seen before."""
    seen, out = {}, {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if seen.setdefault(data[i:i + length], (doc, i)) != (doc, i):
                gone[i:i + length] = b"\1" * length
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (bytes(b for b, g in zip(data, gone) if not g), sum(gone), runs)
    return out


def corpus():
    rng = random.Random(5)

    def text(n):
        return "".join(rng.choice("abcdé ") for _ in range(n))

    shared = [text(n) for n in (99, 100, 101, 150, 400)]
    line = text(85)
    rows = [(i, text(rng.randrange(0, 300)) + rng.choice(shared)[rng.randrange(0, 9):]
             + text(rng.randrange(0, 60)) + line + rng.choice("xy") * 30 + rng.choice(shared))
            for i in range(60)]
    return rows + [(100, None), (101, ""), (102, "a" * 1500), (103, "ab" * 300), (104, rows[3][1]),
                   (105, rows[3][1] + "z"), (106, "\0" * 130), (107, "q" + "\0" * 140)]


def check(docs, rows):
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans)
           for r in repeats.remove_repeats(docs(rows)).collect()}
    want = expected(rows, 100)
    assert {d: v[1:] for d, v in got.items()} == {d: v[1:] for d, v in want.items()}
    assert got == want


def test_removed_bytes_equal_a_full_search(docs):
    check(docs, corpus())


def test_frequent_anchors_give_the_same_result(docs):
    # More contexts than one suffix array takes share the anchors of one line.
    rng = random.Random(6)
    line = "".join(rng.choice("abcd ") for _ in range(95))
    rows = [(i, f"{i:05d}" * 4 + line + rng.choice(["one ", "two ", "six "]) * 3 + f"{i * 7:06d}" * 9)
            for i in range(repeats.MOST_CONTEXTS + 200)]
    check(docs, rows)


def test_rows_without_id_and_repeated_rows(docs):
    text = "".join(random.Random(8).choices("abcdefghé", k=300))
    rows = repeats.remove_repeats(docs([(None, text), (1, text), (1, text), (2, text)]),
                                  whole_characters=True).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [
        (0, 0), (1, 0), (1, 0), (2, len(text.encode()))]
    assert repeats.remove_repeats(docs([])).count() == 0


def test_contexts_that_share_a_hash_are_told_apart_by_their_anchors():
    records = np.zeros(4, repeats.RECORD)
    records["context"] = 7
    records["anchor"] = [1, 2, 1, 2]
    records["doc"] = [5, 4, 6, 4]
    records["start"] = [0, 0, 0, 9]
    earlier = repeats._earlier(records)
    assert [(r["anchor"], r["doc"], r["start"]) for r in records[earlier]] == [(1, 6, 0), (2, 4, 9)]


def test_suffix_arrays_hold_only_strings_found_twice(monkeypatch):
    rng = random.Random(9)
    anchor, passage = "".join(rng.choices("abcd", k=32)), "".join(rng.choices("abcd", k=36))
    texts = ["".join(rng.choices("efgh", k=68)) + anchor + "".join(rng.choices("efgh", k=68))
             for _ in range(50)]
    texts += [t[:68] + anchor + passage + t[104 + 32:] for t in texts[:1]]
    texts += [texts[-1][:30] + "z" + texts[-1][31:]]  # the last two share 137 bytes
    seen, inner = [], repeats.maximal_repeats
    monkeypatch.setattr(repeats, "maximal_repeats",
                        lambda text, starts, *rest: seen.append(len(starts)) or inner(text, starts, *rest))
    n = len(texts)
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(n), pa.int64()), pa.array([0] * n, pa.int32()), pa.array([0] * n, pa.int64()),
         pa.array([t.encode() for t in texts], pa.binary()), pa.array([1] * n, pa.int64())],
        ["doc_id", "version", "start", "context", "anchor"])
    found = pa.Table.from_batches(repeats._border_repeats(100)([batch])).to_pylist()
    strings = [{t[i:i + 100] for i in range(len(t) - 99)} for t in texts]
    shared = sum(sum(s in other for other in strings) > 1 for own in strings for s in own)
    assert sum(seen) == shared < 200
    assert {"doc_id": n - 1, "version": 0, "start": 31, "stop": len(texts[-1])} in found
