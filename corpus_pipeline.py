"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near-duplicates stays,
passages that already occurred are cut out, secrets are masked, and what is
left is tokenized and packed.  Each stage takes (spark, docs, folder of input
tables) and works on all that the stage before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import near_duplicates, packing, repeats, secrets, toxicity
from marquee.llm.landing import land
from marquee.sources.tables import read_table


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``n_chars`` counted anew, in the order of ``columns``."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(columns)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that are more likely toxic than not."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    rejected = toxicity.score(docs, model).filter("score >= 0.5").select("doc_id")
    return docs.join(land(rejected.distinct(), "toxic"), "doc_id", "left_anti")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of every group of near-duplicates, and all others."""
    rejected = near_duplicates.join_similar(docs).filter("not kept").select("doc_id")
    return docs.join(land(rejected.distinct(), "duplicates"), "doc_id", "left_anti")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages out of the texts that occur in earlier ones."""
    # Other columns keep their values even if they bear the names of results.
    own = {c: f"own_{c}" for c in docs.columns if c not in ("doc_id", "text")}
    cut = repeats.remove_repeats(docs.withColumnsRenamed(own), whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string")).alias("text")
    cut = cut.select("doc_id", text, *(F.col(new).alias(c) for c, new in own.items()))
    return _with_text(cut, docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks passwords, keys and tokens in the texts."""
    return _with_text(secrets.redact(docs), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048, one row a piece."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeats),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each one's result written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, sf_dir), name)
    return docs
