"""Encoding and packing against the tokenizer libraries."""

import base64
import hashlib
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from marquee.llm import bpe, packing

PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
TEXTS = [None, "", " ", "\n", "'s", "it's I'll 'self we've!'s  x 's", "  a   b\n\n c \t d  ",
         "don''t 're'd 'l 'r", "x" * 700 + "the" * 300, "12345 678 ²½ ٣",
         "日本語のテキスト です", "ab" * 5000,
         "é é ñ \U0001f600\U0001f600 a b\x85c\x1cd", "ΣΑΣ İX",
         "The same text.", "The same text.", "a long text of words " * 900]


# Two different words of letters a and b for which hashes modulo a power of two are equal.
PARITY = "".join("ab"[i.bit_count() % 2] for i in range(2048))
TEXTS += [PARITY, f"x {PARITY} {PARITY.translate({97: 98, 98: 97})} {PARITY} end",
          PARITY.translate({97: 98, 98: 97})]


def ids(value):
    return np.frombuffer(value, "<u4").tolist()


def test_encoding_equals_the_library_and_decodes_to_the_text(docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode_ids(bpe.encode_texts(docs(enumerate(TEXTS)), path), path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert ids(row.ids) == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_packing_places_every_token_once(docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack(docs(enumerate(TEXTS)), path, length=64)
    rows = sorted(pieces.collect(), key=lambda r: (r.doc_id, r.start))
    for doc, text in enumerate(TEXTS):
        own = [r for r in rows if r.doc_id == doc]
        assert [i for r in own for i in ids(r.ids)] == library.encode(
            text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in own] == list(np.cumsum([0] + [r.length for r in own[:-1]]))
        assert {r.doc_tokens for r in own} == {sum(r.length for r in own)}
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    assert [s * 64 + o for s, o, _ in places] == list(np.cumsum([0] + [n for *_, n in places[:-1]]))
    whole = {r.sequence_id: ids(r.ids) for r in packing.sequences(pieces).collect()}
    assert all(len(whole[s]) == 64 for s in range(max(whole)))
    assert hashlib.sha256(b"".join(bytes(r.ids) for r in sorted(
        rows, key=lambda r: (r.sequence_id, r.offset)))).digest() == hashlib.sha256(
        np.array([i for s in sorted(whole) for i in whole[s]], "<u4").tobytes()).digest()


def test_empty_table(docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    assert packing.pack(docs([]), path).count() == 0
    assert bpe.encode_texts(docs([]), os.path.join(
        tokenizers_dir, "byte_bpe_multi_50k.tiktoken")).count() == 0
