"""Finding secrets in texts with a trigram index in front of the patterns.

Each pattern is turned into a Boolean query over letter triples that every
match must hold.  A block of texts is indexed by the triples that any query
asks for; intersecting and joining their postings leaves the texts in which
the pattern itself then looks.  A pattern without such triples searches every
text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm import textblocks as tb

MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters.

    Matches are found from the left without overlap, and short ones then dropped.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    flags: int = 0


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
         r"([A-Za-z0-9+/_.=-]+)", 6, 2, re.IGNORECASE | re.ASCII),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Well-known prefixes of keys and tokens that common services issue.
MORE_RULES = (
    Rule("forge", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def trigram_query(rule: Rule) -> list[set[frozenset[str]]]:
    """What every match holds: for each item of the list, all triples of one of its sets.

    An empty list asks for nothing.  Triples are in lower case and ASCII.
    """
    parsed = parser.parse(rule.pattern, rule.flags)
    # Without regard to case, these also match letters outside ASCII, such as the long s.
    folded = set("iks") if not parsed.state.flags & re.ASCII and (
        parsed.state.flags & re.IGNORECASE or re.search(r"\(\?[a-z]*i", rule.pattern)) else set()
    clauses: list[set[frozenset[str]]] = []
    strings = {""}

    def close() -> None:
        triples = {frozenset(t for t in (s[i:i + 3] for i in range(len(s) - 2))
                             if t.isascii() and not folded & set(t)) for s in strings}
        if frozenset() not in triples:
            clauses.append(triples)

    for part in _strings(parsed):
        longer = part and {a + b for a in strings for b in part}
        if longer and len(longer) <= MOST_STRINGS:
            strings = longer
        else:
            close()
            strings = part if part and len(part) <= MOST_STRINGS else {""}
    close()
    return clauses


def _strings(parsed) -> Iterator[set[str] | None]:
    """The strings that each part in turn can match; None for too many."""
    for op, value in parsed:
        if op is ops.LITERAL:
            yield {chr(value).lower()}
        elif op is ops.IN and all(o is ops.LITERAL for o, _ in value):
            yield {chr(v).lower() for _, v in value}
        elif op is ops.SUBPATTERN:
            yield from _strings(value[3])
        elif op is ops.BRANCH:
            options = [_joined(branch) for branch in value[1]]
            yield None if None in options else set().union(*options)
        elif op is ops.MAX_REPEAT and value[1] == 1 and (once := _joined(value[2])):
            yield once | {""} if value[0] == 0 else once
        else:
            yield None


def _joined(parsed) -> set[str] | None:
    strings = {""}
    for part in _strings(parsed):
        if part is None or len(strings) * len(part) > MOST_STRINGS:
            return None
        strings = {a + b for a in strings for b in part}
    return strings


class TrigramIndex:
    """Which texts of a block hold each of the wanted triples."""

    def __init__(self, queries: list[list[set[frozenset[str]]]]):
        triples = sorted({t for q in queries for clause in q for s in clause for t in s})
        self.number = {t: i + 1 for i, t in enumerate(triples)}
        self.table = np.zeros(1 << 24, np.int16)
        for triple, i in self.number.items():
            a, b, c = triple.encode("latin-1")
            self.table[a << 16 | b << 8 | c] = i

    def postings(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """A row of flags, one for each text, for each triple; row 0 is unused."""
        held = np.zeros((len(self.number) + 1, len(offsets) - 1), bool)
        if len(data) > 2:
            low = tb.ASCII_LOWER[data].astype(np.int32)
            found = self.table[low[:-2] << 16 | low[1:-1] << 8 | low[2:]]
            at = np.flatnonzero(found)
            text = np.searchsorted(offsets, at, "right") - 1
            inside = at + 3 <= offsets[text + 1]
            held[found[at[inside]], text[inside]] = True
        return held

    def candidates(self, held: np.ndarray, query: list[set[frozenset[str]]]) -> np.ndarray:
        """The texts that a pattern with this query can match."""
        chosen = np.ones(held.shape[1], bool)
        for clause in query:
            chosen &= np.any([held[[self.number[t] for t in s]].all(0) for s in clause], axis=0)
        return np.flatnonzero(chosen)


def _search(rules: tuple[Rule, ...]):
    """A function from batches to blocks of rows with their texts' sorted matches."""
    queries = [trigram_query(r) for r in rules]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        index = TrigramIndex(queries)
        patterns = [re.compile(r.pattern, r.flags) for r in rules]
        for rows, data, offsets in tb.blocks(batches):
            held = index.postings(data, offsets)
            texts = rows.column(rows.schema.get_field_index("text")).to_pylist()
            found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for i, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
                for text in index.candidates(held, query):
                    found[text] += [(m.start(), i, m.end()) for m in pattern.finditer(texts[text])
                                    if len(m[rule.group]) >= rule.least]
            yield rows, texts, [sorted(f) for f in found]

    return run


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """(doc_id, spans): the secrets of every text, as an array of (kind, start, end).

    Positions count characters, ``end`` is the first one after the match.  Spans
    are sorted by start and then in the order of ``rules``.  NULL and empty
    texts have none; repeated rows give repeated results.
    """
    search, names = _search(rules), [r.kind for r in rules]
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, found in search(batches):
            spans = [[{"kind": names[i], "start": s, "end": e} for s, i, e in f] for f in found]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(spans, pa.list_(item))], ["doc_id", "spans"])

    return tb.text_rows(docs).mapInArrow(
        run, "doc_id long, spans array<struct<kind string, start int, end int>>")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def redact(docs: DataFrame, mark: str = "[secret]",
           rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``, overlapping ones by
    one; all other columns and NULL texts stay as they are."""
    search, columns = _search(rules), docs.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts, found in search(batches):
            at = rows.schema.get_field_index("text")
            for row, spans in enumerate(found):
                kept, end = [], 0
                for start, _, stop in spans:
                    if start >= end:
                        kept += [texts[row][end:start], mark]
                    end = max(end, stop)
                if spans:
                    texts[row] = "".join(kept) + texts[row][end:]
            yield rows.set_column(at, "text", pa.array(texts, rows.schema.field(at).type))

    known = docs.filter("text is not null").select(columns)
    return known.mapInArrow(run, docs.schema).unionByName(docs.filter("text is null"))
