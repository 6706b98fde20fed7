"""Keeping rating counters current from the review topic with Structured Streaming.

The topic is read from its earliest retained message.  Stored copies of a
message (same partition and offset) are told apart by one bit for each offset,
kept as state per topic partition and block of offsets, so state grows by one
bit a message.  Every micro-batch sums its new reviews per topic partition and
film and writes the sums to its own folder ``batch_id=N``, overwriting that
folder if the batch is replayed; a replay or a restart from the checkpoint
neither loses nor double-counts a review.  Readers add the sums up.

The running job folds its batches into a snapshot from time to time and removes
the folders that the snapshot before it already covered.  Seeds are published
separately and added at read time, so republishing a seed never erases totals.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from marquee.operators import ratings as R
from marquee.sources.store import read_if_written, remove_folder

MESSAGE_SCHEMA = ("msg_partition INT, msg_offset BIGINT, sent_at TIMESTAMP, value STRING")
RECEIPT_PREFIX = "Updated speed layer for review for "
DEFAULT_INTERVAL = "2 seconds"
RECEIPT_SCHEMA = "msg_partition INT, msg_offset BIGINT, message STRING, batch_id BIGINT"
# Sums of one batch: one row per topic partition and film key, and one with a
# NULL key for what was not counted.
SUM_COLUMNS = ("total_score", "num_votes", "rejected", "redelivered")
TOTALS_SCHEMA = ("msg_partition INT, film_key STRING, total_score BIGINT, num_votes BIGINT, "
                 "rejected BIGINT, redelivered BIGINT, first_offset BIGINT, last_offset BIGINT")
SCORES = range(R.MIN_SCORE, R.MAX_SCORE + 1)
# Offsets that share one state row, of one bit each.
BLOCK_OFFSETS = 1 << 14
BATCHES_PER_SNAPSHOT = 500


@dataclass
class StreamFolders:
    """Where one deployment of the stream keeps its outputs and checkpoints."""
    root: str

    @property
    def totals(self) -> str:
        return f"{self.root}/totals"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def compacted(self) -> str:
        return f"{self.root}/compacted"

    @property
    def receipts(self) -> str:
        return f"{self.root}/receipts"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def message_file_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Review messages appended as files to a folder (or matching a glob)."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def message_topic_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Review messages from a Kafka topic, from the earliest retained offset."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", "earliest")
           .load())
    return broker_messages(raw)


def broker_messages(records: DataFrame) -> DataFrame:
    """Review messages out of a broker's records (partition, offset, timestamp, value)."""
    return records.select(F.col("partition").alias("msg_partition"),
                          F.col("offset").alias("msg_offset"),
                          F.col("timestamp").alias("sent_at"),
                          F.col("value").cast("string").alias("value"))


def publish_reviews(reviews: DataFrame, path: str | None = None,
                    servers: str | None = None, topic: str | None = None) -> None:
    """Append reviews (film_key, review) to the review topic as the web form's
    JSON messages with no key: to a Kafka topic, or to a folder of files.

    Kafka numbers the messages itself.  In a folder they have no id, and the file
    stream delivers each once, so that two equal reviews stay two messages.
    """
    none = F.lit(None)
    value = R.encode_reviews(reviews.select(
        none.alias("msg_partition"), none.alias("msg_offset"), "film_key", "review")).select("value")
    if servers and topic:
        (value.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
    elif path:
        value.select(
            none.cast("int").alias("msg_partition"), none.cast("bigint").alias("msg_offset"),
            F.current_timestamp().alias("sent_at"), "value").write.mode("append").parquet(path)
    else:
        raise ValueError("name a folder or a Kafka topic")


# The function below travels to the Python workers by value, so executors need
# only pandas and numpy, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _mark_copies(key, chunks, state):
    """Rows of one block of offsets, each marked if its offset was seen before."""
    seen = np.zeros(BLOCK_OFFSETS, bool)
    if state.exists:
        seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)).astype(bool)
    for rows in chunks:
        place = rows.pop("place").to_numpy()
        known = place >= 0
        rows["is_copy"] = known & (seen[place] | rows["msg_offset"].duplicated().to_numpy())
        seen[place[known]] = True
        yield rows
    if key[0] is not None:
        state.update((np.packbits(seen).tobytes(),))


def decoded_stream(messages: DataFrame) -> DataFrame:
    """Each stored message decoded, with ``is_copy`` for those delivered before.

    A message without a partition or offset has no copies: each is its own.
    """
    decoded = R.decode_messages(messages.select(*R.MESSAGE_ID, "sent_at", "value"))
    has_id = F.col("msg_partition").isNotNull() & F.col("msg_offset").isNotNull()
    size = F.lit(BLOCK_OFFSETS).cast("bigint")
    placed = decoded.select(
        F.when(has_id, F.concat_ws(":", "msg_partition", F.floor(F.col("msg_offset") / size)))
        .alias("block"),
        F.when(~has_id, F.pmod(F.xxhash64("value"), F.lit(64))).alias("spread"),
        # As text, since missing numbers would turn large offsets into fractions.
        *[F.col(c).cast("string").alias(c) for c in R.MESSAGE_ID],
        F.when(has_id, F.pmod("msg_offset", size)).otherwise(-1).cast("int").alias("place"),
        "film_key", F.coalesce("review", F.lit(0)).alias("review"), "reason")
    marked = placed.groupBy("block", "spread").applyInPandasWithState(
        lambda key, chunks, state: _mark_copies(
            key, (c.drop(columns=["block", "spread"]) for c in chunks), state),
        "msg_partition string, msg_offset string, film_key string, review bigint, "
        "reason string, is_copy boolean",
        "seen binary", "append", GroupStateTimeout.NoTimeout)
    return marked.withColumns({"msg_partition": F.col("msg_partition").cast("int"),
                               "msg_offset": F.col("msg_offset").cast("bigint")})


def start_score_spread(messages: DataFrame, folders: StreamFolders,
                       interval: str | None = DEFAULT_INTERVAL) -> StreamingQuery:
    """Start counting how often each film got each score.

    The counts are the stream's own state, one row a film, which ``score_spread``
    reads.  Spark adds them up within a batch before it shuffles by film.
    """
    new = decoded_stream(messages).where(~F.col("is_copy") & F.col("reason").isNull())
    votes = new.groupBy("film_key").agg(*[
        F.count_if(F.col("review") == n).alias(f"score{n}") for n in SCORES])
    return (votes.writeStream.format("noop").outputMode("update")
            .option("checkpointLocation", folders.checkpoint("spread"))
            .trigger(**_trigger(interval))
            .start())


def score_spread(spark: SparkSession, folders: StreamFolders,
                 film: str | None = None) -> DataFrame:
    """(film_key, votes, median_score) of every film, or of one, as of the last whole
    batch; read from the stream's state, whether or not the stream runs."""
    state = spark.read.format("statestore").load(folders.checkpoint("spread"))
    # The state holds one count for each score, in order and all of the same name.
    names = [f"score{n}" for n in SCORES]
    counts = F.col("value").cast(f"struct<{','.join(f'{c}: bigint' for c in names)}>")
    rows = state.select("key.film_key", counts.alias("counts")).select(
        "film_key", F.array(*[f"counts.{c}" for c in names]).alias("votes"))
    if film is not None:
        rows = rows.where(F.col("film_key") == film)
    upto = F.transform(F.sequence(F.lit(1), F.lit(len(SCORES))), lambda n: F.aggregate(
        F.slice("votes", 1, n), F.lit(0).cast("bigint"), lambda a, b: a + b))
    below_half = F.array_size(F.filter(upto, lambda n: 2 * n < F.element_at(upto, -1)))
    return rows.select("film_key", "votes", (below_half + 1).cast("bigint").alias("median_score"))


def batch_sums(decoded: DataFrame) -> DataFrame:
    """Scores, votes, rejects and copies per topic partition and film key."""
    new = ~F.col("is_copy")
    counted = new & F.col("reason").isNull()
    return (decoded.withColumn("film_key", F.when(counted, F.col("film_key")))
            .groupBy("msg_partition", "film_key").agg(
                F.coalesce(F.sum(F.when(counted, F.col("review"))), F.lit(0)).alias("total_score"),
                F.count_if(counted).alias("num_votes"),
                F.count_if(new & F.col("reason").isNotNull()).alias("rejected"),
                F.count_if("is_copy").alias("redelivered"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset")))


def _trigger(interval: str | None) -> dict:
    return {"availableNow": True} if interval is None else {"processingTime": interval}


def start_review_totals(messages: DataFrame, folders: StreamFolders,
                        interval: str | None = DEFAULT_INTERVAL,
                        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT) -> StreamingQuery:
    """Start the running totals; each batch overwrites ``totals/batch_id=N``
    with the sums of its new reviews.

    Every ``batches_per_snapshot`` batches a snapshot is written.  Folders of
    this run that the snapshot before it covers are then removed: readers that
    started from that one never open them.
    """
    covered: list[str] = []
    open_folders: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{folders.totals}/batch_id={batch_id}"
        batch_sums(batch).write.mode("overwrite").parquet(target)
        open_folders.append(target)
        if (batch_id + 1) % batches_per_snapshot == 0:
            snapshot = compact_review_totals(batch.sparkSession, folders)
            while covered:
                remove_folder(batch.sparkSession, covered.pop())
            covered.extend([*open_folders, *([snapshot] if snapshot else [])])
            open_folders.clear()

    return (decoded_stream(messages).writeStream
            .outputMode("append")
            .foreachBatch(write_batch)
            .option("checkpointLocation", folders.checkpoint("totals"))
            .trigger(**_trigger(interval))
            .start())


def start_review_quarantine(messages: DataFrame, folders: StreamFolders,
                            interval: str | None = DEFAULT_INTERVAL) -> StreamingQuery:
    """Append every message that cannot be counted, with its reason, to the
    rejects folder (a file sink: exactly once through its own log).

    This query keeps no state: a stored copy of a rejected message is
    appended again and dropped when the folder is read (``read_rejects``),
    which is cheap because rejects are a small share of the topic.
    """
    rejects = (R.decode_messages(messages.select(*R.MESSAGE_ID, "sent_at", "value"))
               .where(F.col("reason").isNotNull())
               .select(*R.MESSAGE_ID, "value", "reason"))
    return (rejects.writeStream.format("parquet").outputMode("append")
            .option("path", folders.rejects)
            .option("checkpointLocation", folders.checkpoint("rejects"))
            .trigger(**_trigger(interval))
            .start())


def start_review_receipts(messages: DataFrame, folders: StreamFolders,
                          interval: str | None = DEFAULT_INTERVAL,
                          show_rows: int = 10) -> StreamingQuery:
    """A receipt line per counted review; each batch writes its receipts to
    ``receipts/batch_id=N`` and prints its first rows."""
    receipts = (decoded_stream(messages).where(~F.col("is_copy") & F.col("reason").isNull())
                .select(*R.MESSAGE_ID,
                        F.concat(F.lit(RECEIPT_PREFIX), F.col("film_key")).alias("message")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{folders.receipts}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(target)
        batch.sparkSession.read.parquet(target).show(show_rows, truncate=False)

    return (receipts.writeStream.outputMode("append")
            .foreachBatch(write_batch)
            .option("checkpointLocation", folders.checkpoint("receipts"))
            .trigger(**_trigger(interval))
            .start())


def _all_sums(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The newest snapshot's sums and those of later batches, with ``batch_id``.

    Snapshots are folders ``upto=N`` that cover every batch up to N.  One counts
    when its success marker, written last, is there.
    """
    schema = f"{TOTALS_SCHEMA}, batch_id BIGINT"
    sums = read_if_written(spark, folders.totals, schema)
    if sums is None:
        sums = spark.createDataFrame([], schema)
    upto = _newest_snapshot(spark, folders)
    if upto is None:
        return sums
    snapshot = spark.read.schema(TOTALS_SCHEMA).parquet(f"{folders.compacted}/upto={upto}")
    return snapshot.withColumn("batch_id", F.lit(upto).cast("bigint")).unionByName(
        sums.where(F.col("batch_id") > upto))


def _newest_snapshot(spark: SparkSession, folders: StreamFolders) -> int | None:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folders.compacted}/upto=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in found or []),
               default=None)


def read_review_totals(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Current sum of scores and number of reviews per film key."""
    return (_all_sums(spark, folders).where(F.col("num_votes") > 0).groupBy("film_key")
            .agg(F.sum("total_score").alias("total_score"), F.sum("num_votes").alias("num_votes")))


def read_topic_account(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """What became of every offset, per topic partition: messages (counted and
    rejected), offsets without a message (missing) and copies (redelivered)."""
    sums = _all_sums(spark, folders).groupBy("msg_partition").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.sum("redelivered").alias("redelivered"), F.sum("num_votes").alias("counted"),
        F.sum("rejected").alias("rejected"))
    messages = F.col("counted") + F.col("rejected")
    return sums.select(
        "msg_partition", "first_offset", "last_offset", messages.alias("messages"),
        (F.col("last_offset") - F.col("first_offset") + 1 - messages).alias("missing"),
        "redelivered", "counted", "rejected")


def read_receipts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    receipts = read_if_written(spark, folders.receipts, RECEIPT_SCHEMA)
    if receipts is None:
        receipts = spark.createDataFrame([], RECEIPT_SCHEMA)
    return receipts.select(*R.MESSAGE_ID, "message")


def read_rejects(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Quarantined messages, each message id once."""
    return R.unique_messages(spark.read.parquet(folders.rejects))


def compact_review_totals(spark: SparkSession, folders: StreamFolders) -> str | None:
    """Fold the sums of every batch so far into a new snapshot, so readers stop
    reading old batch folders; returns its folder, or None without a new batch."""
    sums = _all_sums(spark, folders)
    upto = sums.agg(F.max("batch_id")).first()[0]
    if upto is None or upto == _newest_snapshot(spark, folders):
        return None
    target = f"{folders.compacted}/upto={upto}"
    (sums.groupBy("msg_partition", "film_key")
     .agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS],
          F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
     .write.mode("overwrite").parquet(target))
    return target


def live_ratings(spark: SparkSession, seed: DataFrame, folders: StreamFolders) -> DataFrame:
    """Seed counters plus streamed review totals, per film key."""
    return R.live_ratings(seed, read_review_totals(spark, folders))


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Process everything available now, then stop (for bounded runs)."""
    for q in queries:
        q.processAllAvailable()
    for q in queries:
        q.stop()


def count_topic(spark: SparkSession, messages: DataFrame, folders: StreamFolders) -> None:
    """Count and quarantine every message of a topic's stream that is there now."""
    run_until_caught_up([start_review_totals(messages, folders),
                         start_review_quarantine(messages, folders)])


def submit_and_count(spark: SparkSession, submissions: DataFrame, root: str) -> DataFrame:
    """Publish submissions (film_key, review) to a topic folder below ``root`` and
    return the totals that the stream counts from it."""
    publish_reviews(submissions, path=f"{root}/topic")
    folders = StreamFolders(f"{root}/stream")
    count_topic(spark, message_file_stream(spark, f"{root}/topic"), folders)
    return read_review_totals(spark, folders)
