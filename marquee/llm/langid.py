"""Language identification with high-dimensional random vectors.

Every letter has a random vector of ones and minus ones.  A letter trigram is
bound from its letters' vectors, permuted by their position; a text's vector is
the sum of its trigrams' vectors.  The normed texts of a language add up to its
prototype, and a text gets the language whose prototype has the highest cosine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import textblocks as tb
from marquee.llm.sampling import per_class

DIMENSIONS = 1024
UNDETERMINED = "und"


def letter_vectors(points: np.ndarray) -> np.ndarray:
    """The random vector of each code point, the same on every machine."""
    lanes = np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64) * np.uint64(tb.HASH_BASE)
    bits = tb.mix(tb.mix(points.astype(np.uint64) + tb.ONE)[:, None] ^ lanes[None, :])
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def text_vectors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The trigram sum of each text, and whether it has a letter."""
    n = len(offsets) - 1
    points, at = tb.code_points(data)
    doc = np.repeat(np.arange(n), np.diff(np.searchsorted(at, offsets)))
    letter = tb.character_classes()[points] == tb.LETTER
    has_letter = np.bincount(doc[letter], minlength=n) > 0
    # Other characters become one space between words, and one at both ends.
    points = np.where(letter, tb.lower_case()[points], 32)
    kept = letter.copy()
    kept[1:] |= letter[:-1] & (doc[1:] == doc[:-1])
    points, doc = points[kept], doc[kept]
    opening = np.flatnonzero(np.diff(doc, prepend=-1))
    points, doc = np.insert(points, opening, 32), np.insert(doc, opening, doc[opening])
    vectors = np.zeros((n, DIMENSIONS), np.float32)
    same = np.flatnonzero(doc[2:] == doc[:-2]) if len(doc) > 2 else np.empty(0, np.int64)
    if not len(same):
        return vectors, has_letter
    letters = np.flatnonzero(np.bincount(points))
    number = np.zeros(int(letters[-1]) + 1, np.int64)
    number[letters] = np.arange(len(letters))
    spelled, size = number[points], len(letters)
    codes = (spelled[same] * size + spelled[same + 1]) * size + spelled[same + 2]
    trigrams, which = np.unique(codes, return_inverse=True)
    base = letter_vectors(letters)
    moved = [np.roll(base, k, axis=1) for k in (2, 1, 0)]
    doc = doc[same]
    for low in range(0, len(trigrams), 8192):
        part = trigrams[low:low + 8192]
        bound = (moved[0][part // size**2] * moved[1][part // size % size]
                 * moved[2][part % size]).astype(np.float32)
        inside = (which >= low) & (which < low + len(part))
        for first in range(0, n, 256):
            rows = min(256, n - first)
            here = inside & (doc >= first) & (doc < first + rows)
            if here.any():
                counts = np.bincount((doc[here] - first) * len(part) + which[here] - low,
                                     minlength=rows * len(part)).reshape(rows, len(part))
                vectors[first:first + rows] += counts.astype(np.float32) @ bound
    return vectors, has_letter


def _bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each language's sum of normed text vectors in this partition."""
    sums: dict[str, np.ndarray] = {}
    for rows, data, offsets in tb.blocks(batches):
        vectors, has_letter = text_vectors(data, offsets)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        langs = np.array(rows.column(2).to_pylist())
        for lang in set(langs[has_letter]):
            sums[lang] = sums.get(lang, 0) + vectors[has_letter & (langs == lang)].sum(0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.string()),
         pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], ["lang", "total"])


def fit(labelled: DataFrame, rows_per_language: int = 4000) -> dict[str, np.ndarray]:
    """A prototype for each ``lang`` of ``labelled`` (doc_id, text, lang), from at most
    about ``rows_per_language`` texts each."""
    sample, _ = per_class(labelled.filter("text is not null"), "lang", rows_per_language)
    parts = tb.text_rows(sample, "lang").repartition(16).mapInArrow(
        _bundles, "lang string, total array<double>").collect()
    sums: dict[str, np.ndarray] = {}
    for row in parts:
        sums[row.lang] = sums.get(row.lang, 0) + np.array(row.total)
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(sums.items())}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score): the nearest prototype's language and its cosine.

    NULL texts and texts without a letter get ``und`` and 0, as does everything
    when there is no prototype; of equal cosines the first language by name wins.
    """
    names = np.array([*prototypes, UNDETERMINED])
    matrix = np.array([*prototypes.values()], np.float32).reshape(-1, DIMENSIONS)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tb.blocks(batches):
            vectors, has_letter = text_vectors(data, offsets)
            norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
            cosines = np.append(vectors @ matrix.T / norms[:, None],
                                np.full((len(rows), 1), -2, np.float32), 1)
            best = np.where(has_letter, cosines.argmax(1), len(names) - 1)
            score = np.where(best < len(names) - 1, cosines[np.arange(len(best)), best], 0)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(names[best].tolist(), pa.string()),
                 pa.array(np.clip(score.astype(float), 0, 1))], ["doc_id", "lang_pred", "score"])

    return tb.text_rows(docs).mapInArrow(run, "doc_id long, lang_pred string, score double")
