"""Secrets found through the trigram index against a plain search of every text."""

import random
import re

from marquee.llm import secrets
from marquee.llm.secrets import Rule

# All credentials here are made up for the test.
PIECES = ["password", "PassWd", "secret", "API_KEY", "apikey", "token", "AKIA", "ghp_", "eyJ", ".",
          '"', "'", " ", "  ", ":", "=", "é", "ſecret=longvalue1", "\n", "abc123", "DEADBEEF",
          "0123456789abcdef", "Zx9+/_", "A1B2C3D4E5F6G7H8", "-----BEGIN RSA PRIVATE KEY-----"]


def plain(text, rules):
    found = [(m.start(), i, m.end()) for i, r in enumerate(rules)
             for m in re.finditer(r.pattern, text or "", r.flags) if len(m[r.group]) >= r.least]
    return [(rules[i].kind, start, end) for start, i, end in sorted(found)]


def check(docs, rules):
    rng = random.Random(9)
    rows = [(i, "".join(rng.choices(PIECES, k=rng.randrange(30)))) for i in range(600)]
    rows += [(600, None), (601, ""), (602, "x " * 50_000 + "token: abcdef" + " y" * 50_000)]
    got = {r.doc_id: [tuple(s) for s in r.spans]
           for r in secrets.find_secrets(docs(rows), rules).collect()}
    want = {doc: plain(text, rules) for doc, text in rows}
    assert got == want
    assert {kind for spans in want.values() for kind, *_ in spans} >= {rules[0].kind}


def test_known_kinds(docs):
    check(docs, secrets.BASE_RULES + secrets.MORE_RULES)


def test_patterns_of_every_shape_miss_nothing(docs):
    check(docs, (Rule("choice", r"(?:token|sec(?:ret)?)\s*[:=]"), Rule("short", r"\.{2}"),
                 Rule("either", r"AKIA|ghp_"), Rule("maybe", r"pass(?:word)?[ :]"),
                 Rule("ahead", r"api_?key(?=[:=])", flags=re.IGNORECASE | re.ASCII),
                 Rule("many", r"(?:abc){1,3}123"), Rule("none", r"[A-Z]+\d"),
                 Rule("accent", r"é+ſecret"), Rule("accents", r"éſecret"),
                 Rule("folded", r"secret=long", flags=re.IGNORECASE),
                 Rule("inline", r"(?i:SECRET)=LONG|(?i:secret=long)")))


def test_patterns_without_fixed_letters_ask_for_no_triples():
    assert secrets.trigram_query(Rule("hex", r"[0-9a-f]{24,}")) == []
    assert secrets.trigram_query(Rule("key", r"AKIA[A-Z]+")) == [{frozenset({"aki", "kia"})}]
