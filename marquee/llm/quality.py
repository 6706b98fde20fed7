"""A document quality score from two classifiers that teach each other.

One sees only the text's words, the other only what is known about the page:
its source, its language and the text's length and layout.  Starting from the
labelled documents, each round lets either one score all unlabelled documents
and label those it is surest about, for the other to learn from.  Both scores
are then calibrated on labelled documents held back from the rounds, and
combined.

Models are fitted on bounded samples, of the labelled documents and of those
that each round labels; sampled rows count as often as what they stand for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import textblocks as tb
from marquee.llm.landing import land
from marquee.llm.sampling import logistic_fit, per_class, sigmoid

CONTENT_SIZE = 512
TAG_SIZE = 32
LAYOUT_SIZE = 12
STEPS = 1000  # scores are counted in steps of a thousandth


def _content(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shares of hashed words, and of hashed pairs of neighbouring characters."""
    n = len(offsets) - 1
    starts, ends, first = tb.words(data, offsets)
    word = tb.range_hashes(tb.prefix_hashes(tb.ASCII_LOWER[data]), starts, ends)
    doc = np.repeat(np.arange(n), np.diff(first))
    half = CONTENT_SIZE // 2
    words = np.bincount(doc * half + (word % np.uint64(half)).astype(np.int64),
                        minlength=n * half).reshape(n, half)
    pair = tb.mix(data[:-1].astype(np.uint64) << np.uint64(8) | data[1:]) if len(data) else \
        np.empty(0, np.uint64)
    doc = np.repeat(np.arange(n), np.diff(offsets))[:len(pair)]
    pairs = np.bincount(doc * half + (pair % np.uint64(half)).astype(np.int64),
                        minlength=n * half).reshape(n, half)
    return np.concatenate([np.sqrt(x / np.maximum(x.sum(1, keepdims=True), 1))
                           for x in (words, pairs)], 1).astype(np.float32)


def _page(data: np.ndarray, offsets: np.ndarray, tags: list[list]) -> np.ndarray:
    """Length and layout of the text, and hashed source and language."""
    n = len(offsets) - 1
    starts, _, first = tb.words(data, offsets)
    kinds = np.zeros((6, 256), bool)
    kinds[0, 10] = kinds[1, 65:91] = kinds[2, 48:58] = kinds[3, 128:] = True
    kinds[4, [c for c in range(33, 127) if not chr(c).isalnum()]] = True
    kinds[5, 32] = True
    counts = np.array([np.diff(np.append(0, np.cumsum(k[data]))[offsets]) for k in kinds]).T
    size, n_words = np.diff(offsets), np.diff(first)
    word = tb.range_hashes(tb.prefix_hashes(data), starts, starts + 1) if len(starts) else starts
    repeated = np.zeros(len(starts) + 1)
    repeated[2:] = np.cumsum(word[1:] == word[:-1])
    out = np.zeros((n, LAYOUT_SIZE + TAG_SIZE), np.float32)
    out[:, :6] = np.sqrt(counts / np.maximum(size, 1)[:, None])
    out[:, 6] = np.log1p(size) / 10
    out[:, 7] = np.log1p(n_words) / 10
    out[:, 8] = size / np.maximum(n_words, 1) / 10
    out[:, 9] = (repeated[first[1:]] - repeated[first[:-1]]) / np.maximum(n_words, 1)
    out[:, 10] = np.log1p(counts[:, 0]) / 10
    out[:, 11] = size == 0
    for name, column in enumerate(tags):
        for row, value in enumerate(column):
            out[row, LAYOUT_SIZE + zlib.crc32(f"{name}{value}".encode()) % TAG_SIZE] = 1
    return out


def _even(weights: np.ndarray) -> np.ndarray:
    """Weights with a mean of one, so that a penalty counts the same for any sample."""
    return weights * (len(weights) / weights.sum())


@dataclass
class View:
    """One classifier: standardized inputs, coefficients and calibration."""

    mean: np.ndarray
    scale: np.ndarray
    coefficients: np.ndarray
    calibration: tuple[float, float] = (1.0, 0.0)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> View:
        mean = np.average(x, 0, weights)
        scale = np.sqrt(np.average((x - mean) ** 2, 0, weights)) + 1e-3
        inputs = np.append((x - mean) / scale, np.ones((len(x), 1)), 1)
        return cls(mean, scale, logistic_fit(inputs, y, _even(weights), penalty=20.0))

    def raw(self, x: np.ndarray) -> np.ndarray:
        slope = self.coefficients[:-1] / self.scale
        return x @ slope + (self.coefficients[-1] - self.mean @ slope)

    def calibrate(self, x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> None:
        inputs = np.stack([self.raw(x), np.ones(len(x))], 1)
        self.calibration = tuple(logistic_fit(inputs, y, _even(weights)))

    def logit(self, x: np.ndarray) -> np.ndarray:
        return self.calibration[0] * self.raw(x) + self.calibration[1]


@dataclass
class QualityModel:
    content: View
    page: View
    combined: np.ndarray

    def score(self, content: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, ...]:
        """The combined score and each view's own."""
        a, b = self.content.logit(content), self.page.logit(page)
        return (sigmoid(np.stack([a, b, np.ones(len(a))], 1) @ self.combined),
                sigmoid(a), sigmoid(b))


def _inputs(docs: DataFrame, *keep: str) -> DataFrame:
    tags = [c for c in ("source", "lang") if c in docs.columns]
    return tb.text_rows(docs, *(F.coalesce(c, F.lit("")).alias(c) for c in tags), *keep)


def _views(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, tags: int) -> tuple:
    return (_content(data, offsets),
            _page(data, offsets, [rows.column(2 + i).to_pylist() for i in range(tags)]))


def _split(inputs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Both views' inputs from their stored bytes."""
    rows = tb.string_bytes(inputs)[0].view(np.float32).reshape(-1, CONTENT_SIZE + LAYOUT_SIZE
                                                               + TAG_SIZE)
    return rows[:, :CONTENT_SIZE], rows[:, CONTENT_SIZE:]


def _place(doc_id: np.ndarray, salt: int) -> np.ndarray:
    """A number from 0 to 1 for each document, the same in every run."""
    return (tb.mix(tb.mix(doc_id.astype(np.uint64)) + np.uint64(salt)) >> np.uint64(12)) / 2.0**52


@dataclass
class Lesson:
    """What a round's views teach: each labels rows below its first cut-off 0 for the
    other view, and rows from its second one on 1."""

    views: list[View]
    cuts: list[tuple[float, float]]


def _taught(inputs: tuple, doc_id: np.ndarray, lessons: list[Lesson]) -> list[np.ndarray]:
    """The labels that rows got in ``lessons`` for either view to learn from, -1 without."""
    labels = [np.full(len(doc_id), -1) for _ in inputs]
    for turn, lesson in enumerate(lessons):
        # The fraction orders rows of one step, anew in each round.
        fraction = _place(doc_id, turn + 1)
        for own, (low, high) in enumerate(lesson.cuts):
            sure = np.floor(lesson.views[own].raw(inputs[own]) * STEPS) + fraction
            label = labels[1 - own]
            new = label < 0
            label[new & (sure < low)] = 0
            label[new & (sure >= high)] = 1
    return labels


def _score_counts(rows: DataFrame, known: DataFrame, views: list[View],
                  lessons: list[Lesson]) -> list[tuple]:
    """For each view the steps of its scores, ascending, and how many rows have each,
    among all unlabelled rows that it has not labelled yet."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs, doc_id = _split(batch.column(1)), batch.column(0).to_numpy()
            labels = _taught(inputs, doc_id, lessons)
            steps = [pa.array(np.floor(view.raw(inputs[own]) * STEPS).astype(np.int64),
                              mask=labels[1 - own] >= 0) for own, view in enumerate(views)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *steps],
                                             ["doc_id", "content", "page"])

    counted = rows.mapInArrow(run, "doc_id long, content long, page long").join(
        known, "doc_id", "left_anti").select(
        F.posexplode(F.array("content", "page")).alias("own", "step")).filter(
        "step is not null").groupBy("own", "step").agg(
        F.count("*").alias("n")).toPandas().sort_values("step")
    return [tuple(counted.loc[counted["own"] == own, c].to_numpy() for c in ("step", "n"))
            for own in range(len(views))]


def _cut(steps: np.ndarray, counts: np.ndarray, rows: int) -> float:
    """The score in steps, with a fraction of the last one, below which ``rows`` rows lie."""
    below = np.append(0, np.cumsum(counts))
    at = min(int(np.searchsorted(below, rows, "right")) - 1, len(steps) - 1)
    return float(steps[at] + (rows - below[at]) / counts[at])


def _newly_taught(rows: DataFrame, known: DataFrame, lessons: list[Lesson],
                  shares: tuple[float, float]) -> list:
    """Inputs and labels of unlabelled rows that the last lesson labelled, for each view; ``shares``
    says which part of the rows labelled 0 and 1 to take."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs, doc_id = _split(batch.column(1)), batch.column(0).to_numpy()
            before = _taught(inputs, doc_id, lessons[:-1])
            for view, label in enumerate(_taught(inputs, doc_id, lessons)):
                taken = np.flatnonzero((before[view] < 0) & (label >= 0) & (
                    _place(doc_id, 0) < np.array(shares)[label]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_id[taken]), pa.array(np.full(len(taken), view)),
                     pa.array(label[taken]),
                     pa.array([r.tobytes() for r in inputs[view][taken]], pa.binary())],
                    ["doc_id", "view", "label", "inputs"])

    taught = rows.mapInArrow(run, "doc_id long, view long, label long, inputs binary").join(
        known, "doc_id", "left_anti").toPandas().sort_values(["doc_id", "inputs"])
    found = []
    for view, width in enumerate((CONTENT_SIZE, LAYOUT_SIZE + TAG_SIZE)):
        own = taught[taught["view"] == view]
        found.append((np.frombuffer(b"".join(own["inputs"]), np.float32).reshape(-1, width),
                      own["label"].to_numpy()))
    return found


def cotrain(views: tuple[np.ndarray, np.ndarray], label: np.ndarray, weights: np.ndarray,
            rows: DataFrame, known: DataFrame, rows_per_class: int, rounds: int = 5,
            share: float = 0.05) -> QualityModel:
    """Fits both views on labelled rows, where ``weights`` says how many documents each
    stands for, and on those of ``rows`` (doc_id, inputs) that are not in ``known``.

    In each round either view labels the ``share`` of all unlabelled documents it
    is surest about, in the classes' known proportion, for the other view.  Of
    these the other view learns from at most about ``rows_per_class`` over all
    rounds for each label, weighted to stand for the rest.
    """
    held = np.arange(len(label)) % 4 == 0
    learned = [(x[~held], label[~held], weights[~held]) for x in views]
    rate = np.average(label[~held], weights=weights[~held])
    lessons: list[Lesson] = []
    for turn in range(rounds + 1):
        fitted = [View.fit(*part) for part in learned]
        if turn == rounds:
            break
        counts = _score_counts(rows, known, fitted, lessons)
        if not turn:
            total = int(counts[0][1].sum())
            low, high = int(total * share * (1 - rate)), int(total * share * rate)
        if not low + high:
            break
        lessons.append(Lesson(fitted, [
            (_cut(steps, n, min(low, n.sum())), _cut(steps, n, max(n.sum() - high, low)))
            if len(n) else (-np.inf, np.inf) for steps, n in counts]))
        shares = tuple(min(1.0, rows_per_class / rounds / max(1, n)) for n in (low, high))
        learned = [tuple(map(np.concatenate, zip(part, (x, y, 1 / np.array(shares)[y]))))
                   for part, (x, y) in zip(learned, _newly_taught(rows, known, lessons, shares))]
    for view, x in zip(fitted, views):
        view.calibrate(x[held], label[held], weights[held])
    both = np.stack([v.logit(x[held]) for v, x in zip(fitted, views)] + [np.ones(held.sum())], 1)
    return QualityModel(*fitted, logistic_fit(both, label[held], _even(weights[held])))


def fit(docs: DataFrame, labels: DataFrame, rows_per_class: int = 4000) -> QualityModel | None:
    """Learns from documents with ``labels`` (doc_id, quality 0 or 1) and from all
    unlabelled ones; None without both classes.

    At most about ``rows_per_class`` labelled documents of each class are used, which
    count as often as their class occurs, and as many that the views label.
    """
    known = land(labels.filter("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.max("quality").cast("int").alias("label")), "labels")
    chosen, counts = per_class(docs.select("doc_id").distinct().join(known, "doc_id"), "label",
                               rows_per_class)
    if not counts.get(0) or not counts.get(1):
        return None
    tags = len([c for c in ("source", "lang") if c in docs.columns])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tb.blocks(batches):
            inputs = np.append(*_views(rows, data, offsets, tags), 1)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([r.tobytes() for r in inputs], pa.binary())],
                ["doc_id", "inputs"])

    # Landed, since every round reads them.
    rows = land(_inputs(docs.filter("doc_id is not null")).mapInArrow(
        run, "doc_id long, inputs binary"), "inputs")
    # Two bounded classes of two numbers each.
    table = rows.join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "inputs"])
    label = table["label"].to_numpy().astype(np.int64)
    weights = np.ones(len(label))
    for value, n in counts.items():
        weights[label == value] = n / max(1, (label == value).sum())
    return cotrain(_split(pa.array(table["inputs"], pa.binary())), label, weights,
                   rows, known, rows_per_class)


def score(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """(doc_id, score, content_score, page_score) of every document, from 0 to 1.

    NULL texts, sources and languages count as empty; without a model all
    scores are one half.
    """
    tags = len([c for c in ("source", "lang") if c in docs.columns])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tb.blocks(batches):
            scores = model.score(*_views(rows, data, offsets, tags)) if model else \
                [np.full(len(rows), 0.5)] * 3
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *(pa.array(s.astype(float)) for s in scores)],
                ["doc_id", "score", "content_score", "page_score"])

    return _inputs(docs).mapInArrow(
        run, "doc_id long, score double, content_score double, page_score double")
