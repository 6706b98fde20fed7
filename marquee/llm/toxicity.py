"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Terms are words and word beginnings that mark toxic labelled documents.  They
form a trie; stepping a Levenshtein automaton along it gives a deterministic
automaton whose states are built when a text first needs them, and which all
distinct words of a block run through together.  A hit inside quotation marks
counts as reported speech, apart from direct ones, and a logistic regression
over these counts gives the score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import textblocks as tb
from marquee.llm.bpe import NONE, HashIndex
from marquee.llm.sampling import logistic_fit, per_class

FEATURES = ["direct", "misspelled", "quoted", "weight", "n_words"]
SCHEMA = "doc_id long, " + ", ".join(f"{name} double" for name in FEATURES)
QUOTES = [ord(c) for c in '"“”„«»']
WINDOW_WORDS = 6
PREFIX_LENGTHS = range(3, 9)
FUZZY_LENGTH = 5
CACHED_WORDS = 1_000_000


class TermAutomaton:
    """The lexicon's trie intersected with a Levenshtein automaton.

    ``terms`` maps a term to its weight; a term that ends in ``*`` matches
    every word it begins, others match whole words, and with one letter
    wrong, missing or added if they have at least ``FUZZY_LENGTH`` letters.
    """

    NO_HIT, EXACT, MISSPELLED = 0, 1, 2

    def __init__(self, terms: dict[str, float]):
        self.children: list[dict[int, int]] = [{}]
        self.whole: dict[int, float] = {}
        self.begins: dict[int, float] = {}
        self.reach = [0]
        for term, weight in sorted(terms.items()):
            node, word = 0, term.rstrip("*")
            fuzzy = int(term == word and len(word) >= FUZZY_LENGTH)
            self.reach[0] |= fuzzy
            for letter in map(ord, word):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.reach.append(0)
                node = self.children[node][letter]
                self.reach[node] |= fuzzy
            (self.whole if term == word else self.begins)[node] = weight
        letters = sorted({c for node in self.children for c in node})
        self.alphabet = np.array(letters, np.uint32)
        self.longest = max((len(t) for t in terms), default=0) + 1
        self.fuzzy_nodes = {n for n in self.whole if self.reach[n]}
        # State 0 is the dead end.  -1 marks steps not yet worked out.
        self.states: dict[object, int] = {frozenset(): 0}
        self.kinds, self.weights = [0], [0.0]
        self.steps = np.full((64, len(letters) + 1), -1, np.int32)
        self.steps[0] = 0
        self.members: list[object] = [frozenset()]
        self.start = self._state(self._skipped({(0, 0)}))

    def _skipped(self, items: set[tuple[int, int]]) -> frozenset:
        """Adds the places reached by leaving out one of a term's letters."""
        more = {(child, 1) for node, errors in items if not errors
                for child in self.children[node].values() if self.reach[child]}
        return frozenset(i for i in items | more if not i[1] or (i[0], 0) not in items)

    def _state(self, items: object) -> int:
        if items in self.states:
            return self.states[items]
        number = self.states[items] = len(self.members)
        self.members.append(items)
        if number == len(self.steps):
            self.steps = np.concatenate([self.steps, np.full_like(self.steps, -1)])
        if isinstance(items, float):  # a word beginning was found: every further letter is fine
            self.steps[number], kind, weight = number, self.EXACT, items
        else:
            exact = [self.whole[n] for n, e in items if n in self.whole and not e]
            close = [self.whole[n] for n, e in items if n in self.fuzzy_nodes and e]
            kind = self.EXACT if exact else self.MISSPELLED if close else self.NO_HIT
            weight = max(exact or close or [0.0])
        self.kinds.append(kind)
        self.weights.append(weight)
        return number

    def _step(self, state: int, letter: int) -> int:
        code = int(self.alphabet[letter]) if letter < len(self.alphabet) else -1
        after = set()
        for node, errors in self.members[state]:
            child = self.children[node].get(code)
            if child is not None:
                if not errors and child in self.begins:
                    return self._state(self.begins[child])
                after.add((child, errors))
            if not errors and self.reach[node]:
                after.add((node, 1))
                after.update((c, 1) for c in self.children[node].values() if self.reach[c])
        return self._state(self._skipped(after))

    def match(self, points: np.ndarray, starts: np.ndarray,
              ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Kind of hit and term weight of each word."""
        state = np.full(len(starts), self.start, np.int64)
        live = np.arange(len(starts))
        for i in range(self.longest + 1):
            live = live[(starts[live] + i < ends[live]) & (state[live] > 0)]
            if not len(live):
                break
            codes = points[starts[live] + i]
            letter = np.searchsorted(self.alphabet, codes)
            letter[self.alphabet[np.minimum(letter, len(self.alphabet) - 1)] != codes] = \
                len(self.alphabet)
            for s, c in np.unique(np.stack([state[live], letter], 1)[
                    self.steps[state[live], letter] < 0], axis=0):
                step = self._step(int(s), int(c))
                self.steps[s, c] = step
            state[live] = self.steps[state[live], letter]
        return np.array(self.kinds)[state], np.array(self.weights)[state]


def count_hits(docs: DataFrame, terms: dict[str, float], *keep: str) -> DataFrame:
    """(doc_id, direct, misspelled, quoted, weight, n_words) of every text; ``keep``
    names further number columns that stay."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(terms)
        known = HashIndex(CACHED_WORDS)
        kinds, weights = np.empty(0, np.int8), np.empty(0)
        for rows, data, offsets in tb.blocks(batches):
            points, starts, ends, first = tb.terms(data, offsets)
            hashes = tb.range_hashes(tb.prefix_hashes(points), starts, ends)
            entry = known.get(hashes)
            if (missing := np.flatnonzero(entry == NONE)).size:
                new, at = np.unique(hashes[missing], return_index=True)
                if len(kinds) + len(new) > CACHED_WORDS:
                    known = HashIndex(max(CACHED_WORDS, len(hashes)))
                    kinds, weights = np.empty(0, np.int8), np.empty(0)
                    missing = np.arange(len(hashes))
                    new, at = np.unique(hashes, return_index=True)
                kind, weight = automaton.match(points, starts[missing[at]], ends[missing[at]])
                known.put(new, np.arange(len(kinds), len(kinds) + len(new)))
                kinds = np.append(kinds, kind.astype(np.int8))
                weights = np.append(weights, weight)
                entry = known.get(hashes)
            hit = np.flatnonzero(kinds[entry])
            doc = np.searchsorted(first, hit, "right") - 1
            # Quotation marks on both sides of a hit, within a few words of the same text.
            marks = np.flatnonzero(np.isin(points, QUOTES))
            left = starts[np.maximum(hit - WINDOW_WORDS, first[doc])]
            right = ends[np.minimum(hit + WINDOW_WORDS, first[doc + 1] - 1)]
            before = np.searchsorted(marks, starts[hit]) - np.searchsorted(marks, left)
            after = np.searchsorted(marks, right) - np.searchsorted(marks, ends[hit])
            quoted = (before > 0) & (after > 0)
            kind, n = kinds[entry[hit]], len(rows)
            columns = [np.bincount(doc[chosen], minlength=n).astype(float) for chosen in (
                (kind == TermAutomaton.EXACT) & ~quoted,
                (kind == TermAutomaton.MISSPELLED) & ~quoted, quoted)]
            columns.append(np.bincount(doc, weights[entry[hit]] * ~quoted, n).astype(float))
            columns.append(np.diff(first).astype(float))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *map(pa.array, columns), *rows.columns[2:]],
                ["doc_id", *FEATURES, *rows.schema.names[2:]])

    return tb.text_rows(docs, *keep).mapInArrow(
        run, SCHEMA + "".join(f", {name} double" for name in keep))


def _document_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct words and word beginnings."""
    for rows, data, offsets in tb.blocks(batches):
        points, starts, ends, first = tb.terms(data, offsets)
        text = points.tobytes().decode("utf-32-le")
        spans = list(zip(starts.tolist(), ends.tolist()))
        for i, label in enumerate(rows.column(2).to_pylist()):
            found = {text[s:e] for s, e in spans[first[i]:first[i + 1]]}
            found |= {w[:k] + "*" for w in found for k in PREFIX_LENGTHS if len(w) >= k}
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array([float(label)] * len(found), pa.float64())],
                ["term", "toxic"])


def learn_lexicon(sample: DataFrame, size: int = 400) -> dict[str, float]:
    """The terms with the highest log-odds of toxic against clean documents."""
    counted = tb.text_rows(sample, "toxic").mapInArrow(
        _document_terms, "term string, toxic double").groupBy("term").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("clean"))
    totals = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not totals[0] or not totals[1]:
        return {}
    odds = F.log((F.col("bad") + 0.5) / (totals[0] + 1)) \
        - F.log((F.col("clean") + 1.5) / (totals[1] + 1))
    best = counted.filter(F.col("bad") >= max(3, totals[0] / 200)).select(
        "term", odds.alias("weight")).filter("weight > 2").orderBy(
        F.desc("weight"), "term").limit(10 * size).collect()
    terms: dict[str, float] = {}
    for row in sorted(best, key=lambda r: (r.term[-1:] != "*", len(r.term), r.term)):
        shorter = [terms.get(row.term[:k] + "*", 0.0) for k in range(1, len(row.term) - 1)]
        if row.term[-1:] != "*" or max(shorter, default=0.0) < row.weight - 0.7:
            terms[row.term] = float(row.weight)
    return dict(sorted(terms.items(), key=lambda t: (-t[1], t[0]))[:size])


@dataclass
class ToxicityModel:
    terms: dict[str, float]
    coefficients: list[float]


def _inputs(direct, misspelled, quoted, weight, n_words, log) -> list:
    """The regression's inputs, for numpy arrays or Spark columns alike."""
    return [log(1 + direct), log(1 + misspelled), log(1 + quoted), log(1 + weight),
            log(1 + 100 * weight / (n_words + 10)), log(1 + n_words)]


def fit(docs: DataFrame, labels: DataFrame, rows_per_class: int = 6000) -> ToxicityModel:
    """Learns lexicon and score from documents whose ``labels`` (doc_id, toxic 0 or 1)
    say so, on at most about ``rows_per_class`` documents of either class."""
    known = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.max("toxic").cast("double").alias("toxic"))
    chosen, counts = per_class(known, "toxic", rows_per_class)
    # At most twice rows_per_class rows of two numbers.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    terms = learn_lexicon(sample)
    if not terms:
        rate = counts.get(1.0, 0) / max(1, sum(counts.values()))
        return ToxicityModel({}, [0.0] * 6 + [float(np.log((rate + 1e-3) / (1 - rate + 1e-3)))])
    rows = count_hits(sample, terms, "toxic").toPandas()
    x = np.stack(_inputs(*(rows[f].to_numpy() for f in FEATURES), np.log)
                 + [np.ones(len(rows))], 1)
    y = rows["toxic"].to_numpy()
    # Sampled classes count as often as they occur.
    share = np.where(y == 1, counts[1.0] / max(1, y.sum()), counts[0.0] / max(1, (1 - y).sum()))
    return ToxicityModel(terms, logistic_fit(x, y, share * len(y) / share.sum()).tolist())


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``count_hits`` of every document with its ``score`` from 0 to 1.

    NULL and empty texts get the score of a text without hits; repeated rows
    get equal scores.
    """
    hits = count_hits(docs, model.terms) if model.terms else docs.select(
        "doc_id", *(F.lit(0.0).alias(f) for f in FEATURES))
    inputs = _inputs(*(F.col(f) for f in FEATURES), F.log)
    total = F.lit(model.coefficients[-1])
    for coefficient, value in zip(model.coefficients, inputs):
        total = total + coefficient * value
    return hits.withColumn("score", 1 / (1 + F.exp(-total)))
