"""The operators' queries over a small folder of tables, against plain Python."""

import base64
import hashlib
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from marquee.llm import queries
from tests.llm.test_personal_data import confirmed
from tests.llm.test_tokens import PATTERN

WORDS = {"en": "the river and a house with green light over every road",
         "de": "der Fluss und ein Haus mit dem Licht auf jeder Strasse"}
SHARED = "This passage of well over one hundred bytes stands in several documents of the table, word for word. "


def text_of(i, lang):
    words = WORDS[lang].split()
    body = " ".join(words[(i * 7 + k * k) % len(words)] + str(i % 3) * (k % 5 == 0) for k in range(40))
    # Credentials, addresses and insults made up for the test.
    return body + (f" api_key = Zx{i:06d}q9", f" mail jo{i}@mail.example.com or +1 (555) 555-01{i:02d}",
                   " you vile grotty muppet", " " + SHARED)[i % 4]


DOCUMENTS = [(i, text_of(i, lang), lang, "web", 1) for i in range(80) for lang in [("en", "de")[i // 4 % 2]]]
DOCUMENTS += [(80, None, None, None, None), (81, "", "en", "web", 0), (82, "123 456", "en", "web", 7)]
TEXTS = {d[0]: d[1] or "" for d in DOCUMENTS}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(DOCUMENTS, "doc_id long, text string, lang string, source string, "
                                     "n_chars long").repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 4 != 2), int(i % 4 == 2)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def rows(df, columns):
    assert df.dtypes[:len(columns.split())] == [tuple(c.split(":")) for c in columns.split()]
    return {r.doc_id: r for r in df.collect()}


def digest(data):
    return hashlib.sha256(data).hexdigest()


def test_packed_pieces(spark, folder, tokenizers_dir):
    df = queries.packed_pieces(spark, folder)
    assert df.dtypes == [(c, "bigint") for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                                 "sequence_id", "offset")]
    library = Tokenizer.from_file(f"{tokenizers_dir}/word_bpe_49k.json")
    seen = dict.fromkeys(TEXTS, 0)
    for r in df.orderBy("doc_id", "start").collect():
        ids = library.encode(TEXTS[r.doc_id], add_special_tokens=False).ids + [1]
        assert (r.start, r.doc_tokens) == (seen[r.doc_id], len(ids))
        seen[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
        assert r.offset + r.length <= 2048
    assert all(seen.values())


def test_byte_pair_round_trip(spark, folder, tokenizers_dir):
    with open(f"{tokenizers_dir}/byte_bpe_multi_50k.tiktoken", "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = rows(queries.bpe_round_trip(spark, folder),
               "doc_id:bigint n_tokens:bigint ids_sha256:string decoded_sha256:string")
    assert {i: tuple(r)[1:] for i, r in got.items()} == {
        i: (len(ids), digest(np.array(ids, "<u4").tobytes()), digest(t.encode()))
        for i, t in TEXTS.items() for ids in [library.encode_ordinary(t)]}


def test_secrets_and_personal_data(spark, folder):
    got = rows(queries.document_secrets(spark, folder),
               "doc_id:bigint n_assign:bigint n_access:bigint n_hex:bigint base_sha256:string spans:string")
    for i, text in TEXTS.items():
        found = [f"assign:{m.start()}:{m.end()}" for m in re.finditer("api_key = Zx[0-9]+q9", text)]
        assert (got[i].n_assign, got[i].base_sha256) == (len(found), digest(",".join(found).encode()))
    got = rows(queries.document_personal_data(spark, folder), "doc_id:bigint n_email:bigint n_ip:bigint "
               "n_card:bigint n_phone:bigint base_sha256:string spans:string")
    for i, text in TEXTS.items():
        spans = confirmed(text)
        assert [got[i][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [
            sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")]
        assert got[i].base_sha256 == digest(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode())


def test_repeated_passages(spark, folder):
    got = rows(queries.repeated_passages(spark, folder),
               "doc_id:bigint n_bytes:bigint n_removed:bigint n_spans:bigint kept_sha256:string")
    seen = set()
    for i, text in sorted(TEXTS.items()):
        data = text.encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert tuple(got[i])[1:] == (len(data), gone.sum(), (gone[:-1] & ~gone[1:]).sum(), digest(kept))
    assert sum(r.n_removed for r in got.values()) > 1000


def test_learned_columns_keep_their_folds_apart(spark, folder):
    languages = rows(queries.document_languages(spark, folder),
                     "doc_id:bigint held_out:boolean lang_pred:string score:double")
    scored = "doc_id:bigint held_out:boolean score:double predicted:int"
    toxic = rows(queries.document_toxicity(spark, folder), scored)
    quality = rows(queries.document_quality(spark, folder), scored)
    for i in TEXTS:
        part = zlib.crc32(str(i).encode())
        assert languages[i].held_out == (part % 4 == 2)
        assert toxic[i].held_out == quality[i].held_out == (part % 5 == 0)
        for r in (toxic[i], quality[i]):
            assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
    assert {i: r.lang_pred for i, r in languages.items()} == {
        d[0]: d[2] if d[0] < 80 else "und" for d in DOCUMENTS}
    assert [toxic[i].predicted for i in range(80)] == [int(i % 4 == 2) for i in range(80)]
