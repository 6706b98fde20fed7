"""What each of several document filters removes, for every order of applying them.

All that an order can change follows from counts: how many documents of a part
fail which set of filters.  One filter drops copies, texts that a smaller
doc_id has too, and those show only as files come in.  So documents are read as
a stream of available files.  For every text the stream keeps the smallest id
seen; when a smaller one arrives, the earlier document becomes a copy, and its
count moves from one set of failed filters to another.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import permutations
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from marquee.session import fresh_dir
from marquee.sources.store import read_if_written

FILTERS = "ABCDE"
SHORT, REPETITIVE, SHOUTING, SYMBOLS, COPY, GOOD, TOXIC = (1 << i for i in range(7))
WHITE_SPACE = r"[\x20\x09-\x0D]+"
LAST_ID = (1 << 63) - 1  # of documents without an id
TEXTS_PER_KEY = 256
TEXT = ["a", "b"]
COUNTS = "part string, flags int, n long"
SEEN = f"bucket long, a long, b long, id long, {COUNTS}"
REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")


def failed_filters(text: Column) -> Column:
    """A bit for each filter that a text fails by itself."""
    words = F.filter(F.split(text, WHITE_SPACE, -1), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return (F.when(F.size(words) < 100, SHORT).otherwise(0)
            + F.when(100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
                     REPETITIVE).otherwise(0)
            + F.when(100 * capitals > 10 * F.length(text), SHOUTING).otherwise(0)
            + F.when(text.rlike("[#$%&*|]"), SYMBOLS).otherwise(0))


def _marked(docs: DataFrame, labels: DataFrame, keys: int) -> DataFrame:
    """Documents as (bucket, a, b, id, part, flags, n): 128 bits of the text's digest, the
    group of texts that shares a state, and one bit for each failed filter and label."""
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(text, 256)
    a, b = (F.conv(F.substring(digest, at, 16), 16, -10).cast("long") for at in (1, 17))
    known = labels.groupBy("doc_id").agg(
        (F.when(F.max(F.col("quality") == 1), GOOD).otherwise(0)
         + F.when(F.max(F.col("toxic") == 1), TOXIC).otherwise(0)).alias("marks"))
    rows = docs.select("doc_id", a.alias("a"), b.alias("b"),
                       F.coalesce("lang", F.lit("")).alias("part"),
                       failed_filters(text).alias("failed"))
    return rows.join(known, "doc_id", "left").select(
        F.pmod("a", F.lit(keys)).cast("long").alias("bucket"), "a", "b",
        F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), "part",
        (F.col("failed") + F.coalesce("marks", F.lit(0))).cast("int").alias("flags"),
        F.lit(1).cast("long").alias("n"))


def _is_copy(rows: pd.DataFrame) -> pd.Series:
    return rows["id"] > rows.groupby(TEXT)["id"].transform("min")


def _combined(chunks: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One task's documents with only the first of each text left as such.

    The others are copies whatever else arrives.  They are only counted, in
    buckets below 0, so a text with very many copies is a row or two a task.
    """
    held = [c for c in chunks if len(c)]
    if not held:
        return
    rows = pd.concat(held, ignore_index=True)
    copy = _is_copy(rows)
    copies = rows[copy].assign(flags=rows["flags"] | COPY)
    copies = copies.groupby(["part", "flags"], as_index=False)["n"].sum()
    yield rows[~copy]
    yield copies.assign(bucket=-1 - copies["flags"], a=0, b=0, id=0)[list(rows.columns)]


def _retract(key, chunks: Iterable[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Changes of the counts by one bucket's new documents.

    The state holds the first document of every text, several rows if its id
    is repeated.
    """
    new = pd.concat(list(chunks)).drop(columns="bucket")
    if key[0] < 0:
        yield new.groupby(["part", "flags"], as_index=False)["n"].sum()
        return
    columns = ["a", "b", "id", "part", "flags"]
    old = new[:0]
    if state.exists:
        numbers, parts = state.get
        old = pd.DataFrame(np.frombuffer(numbers, np.int64).reshape(-1, 6).copy(),
                           columns=[*columns, "n"])
        old["part"] = np.array(json.loads(parts), object)[old["part"]]
    rows = pd.concat([old, new], ignore_index=True)
    copy = _is_copy(rows)
    before = rows.index < len(old)
    changed = rows.assign(flags=rows["flags"] | np.where(copy, COPY, 0))[copy | ~before]
    retracted = rows[copy & before]
    yield pd.concat([changed, retracted.assign(n=-retracted["n"])]).groupby(
        ["part", "flags"], as_index=False)["n"].sum()

    first = rows[~copy].groupby(columns, as_index=False)["n"].sum()
    codes, parts = pd.factorize(first["part"])
    numbers = first.assign(part=codes)[[*columns, "n"]].to_numpy(np.int64)
    state.update((numbers.tobytes(), json.dumps(list(parts))))


def _report(counts: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part, from its counts by ``flags``."""
    flags, n = counts["flags"].to_numpy(), counts["n"].to_numpy()
    good, toxic = n * (flags & GOOD > 0), n * (flags & TOXIC > 0)
    failed = flags & (1 << len(FILTERS)) - 1
    rows, total = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        earlier = 0
        for step, letter in enumerate(order, 1):
            own = 1 << FILTERS.index(letter)
            fails, gone = failed & own > 0, failed & earlier > 0
            removed = fails & ~gone
            earlier |= own
            total[letter] += n[removed].sum()
            rows.append(("".join(order), step, n[failed & earlier == 0].sum(), n[removed].sum(),
                         n[fails & gone].sum(), n[failed == own].sum(), good[removed].sum(),
                         toxic[removed].sum()))
    out = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant",
                                      "unique_fails", "good_lost", "toxic_lost"])
    out["shapley"] = [total[order[step - 1]] for order, step in zip(out.filter_order, out.step)]
    out.insert(0, "part", counts["part"].iloc[0])
    return out


def count_failures(path: str, labels: DataFrame, root: str, batches: int = 4) -> DataFrame:
    """(part, flags, n): how many documents of a part fail which filters.

    Reads the Parquet files that ``path`` matches, about ``batches`` equal
    lots after one another, and keeps its checkpoint and the counts' changes
    below ``root``.  A lot that is repeated after a fault overwrites its changes.
    """
    spark = labels.sparkSession
    stored = spark.read.parquet(path)
    keys = stored.count() // TEXTS_PER_KEY + 1
    stream = spark.readStream.schema(stored.schema).option(
        "maxFilesPerTrigger", ceil(len(stored.inputFiles()) / batches) or 1).parquet(path)

    def write(batch: DataFrame, number: int) -> None:
        batch.groupBy("part", "flags").agg(F.sum("n").alias("n")).write.mode(
            "overwrite").parquet(f"{root}/changes/batch_id={number}")

    changes = _marked(stream, labels, keys).mapInPandas(_combined, SEEN).groupBy(
        "bucket").applyInPandasWithState(_retract, COUNTS, "texts binary, parts string", "append",
                                         GroupStateTimeout.NoTimeout)
    changes.writeStream.foreachBatch(write).option(
        "checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start(
        ).awaitTermination()
    written = read_if_written(spark, f"{root}/changes", COUNTS)
    if written is None:
        return spark.createDataFrame([], COUNTS)
    return written.groupBy("part", "flags").agg(F.sum("n").alias("n")).filter("n <> 0")


def audit(path: str, labels: DataFrame, batches: int = 4) -> DataFrame:
    """What every filter removes at every step of every order, for each value of ``lang``.

    Documents are (doc_id, text, lang) in Parquet files that ``path`` matches;
    ``labels`` holds (doc_id, quality, toxic).  Filters: A fewer than 100 words,
    B fewer than 80 % distinct words, C more than 10 % capitals, D special
    characters, E a text that a smaller doc_id has too.  ``removed`` counts what
    a filter removes at its step, ``redundant`` what an earlier one took already,
    ``unique_fails`` what fails no other, ``good_lost`` and ``toxic_lost`` the
    labelled ones among the removed, ``shapley`` the removed over all orders.

    A NULL text is empty, a NULL lang the part ''.  Repeated rows of one id are
    no copies of each other; documents without an id come last.  An empty table
    gives no rows.
    """
    counts = count_failures(path, labels, fresh_dir(labels.sparkSession, "filter-audit"), batches)
    return counts.groupBy("part").applyInPandas(_report, REPORT)
