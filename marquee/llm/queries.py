"""The operators applied to whole tables, one function for each query.

Each takes the session and the folder of input tables.  Vocabulary files are
read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    bpe,
    filter_audit,
    langid,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    quality,
    repeats,
    secrets,
    toxicity,
    vectors,
    whitening,
)
from marquee.sources.tables import read_table, table_glob


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens, with checksums."""
    pieces = packing.pack(read_table(spark, sf_dir, "documents"),
                          tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded to byte-pair tokens and decoded, with digests of both."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode_texts(read_table(spark, sf_dir, "documents"), ranks)
    return bpe.decode_ids(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def remainder(of: int) -> Column:
    """crc32 of the document id as text, modulo ``of``: how documents are dealt to folds."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % of, F.lit(-1))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; remainder 2 of 4 is kept out of learning."""
    docs = read_table(spark, sf_dir, "documents")
    prototypes = langid.fit(docs.filter(remainder(4) != 2))
    return langid.identify(docs, prototypes).select(
        "doc_id", (remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document; remainder 0 of 5 is kept out of learning."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").filter(remainder(5) != 0)
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.select("doc_id", (remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "direct", "misspelled", "quoted")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document; remainder 0 of 5 is kept out of learning."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").filter(remainder(5) != 0)
    scored = quality.score(docs, quality.fit(docs.filter(remainder(5) != 0), labels))
    return scored.select("doc_id", (remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "content_score", "page_score")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of every document: counts of the base kinds, a digest and all spans."""
    found = secrets.find_secrets(read_table(spark, sf_dir, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = [r.kind for r in secrets.BASE_RULES]
    return found.select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(secrets.spans_text(of(*base)), 256).alias("base_sha256"),
        secrets.spans_text(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word runs."""
    return near_duplicates.join_similar(read_table(spark, sf_dir, "documents"))


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings of one label that are linked by a cosine of at least 0.93."""
    return vectors.link_similar(read_table(spark, sf_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = read_table(spark, sf_dir, "embeddings")
    return neighbours.nearest(rows, rows.filter("vec_id % 100 = 0"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five filters removes from the documents, in every order of applying them."""
    return filter_audit.audit(table_glob(sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data of every document: counts of the confirmed kinds, a digest and all spans."""
    found = personal_data.find_personal_data(read_table(spark, sf_dir, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds) & (s["score"] == 1.0))

    base = list(personal_data.STRICT)
    return found.select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(secrets.spans_text(of(*base)), 256).alias("base_sha256"),
        secrets.spans_text(F.col("spans")).alias("spans"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's first 16 whitened components, one row each."""
    grid, size = whitening.on_grid(read_table(spark, sf_dir, "embeddings"))
    model = whitening.fit(grid, size)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, "
                                         "whitened double, explained double, identity_error double")
    rows = whitening.whiten(grid, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        "deviation", "whitened", F.get(F.lit(model.explained.tolist()), "place").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))
