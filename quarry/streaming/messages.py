"""Message streams: ingest, hashtag extraction, sliding window counts and trending tags.

Streams read Parquet message files with a declared schema. Progress and
operator state live in a checkpoint folder, so a stopped job resumes where it
left off. Sinks are exactly once: the file sink keeps its own commit log, and
``foreachBatch`` writers overwrite the folder of their batch id, so a batch
replayed after a failure replaces its earlier output instead of adding to it.

Window counts use event time (``posted_at``) with half-open windows and a
watermark that bounds the state, which holds counts per second rather than
window copies (see ``quarry.streaming.panes``). A window is final once all its
seconds are; at the end of a bounded replay the windows still open are finished
by ``flush_open_windows``, which reads only the messages of the last window
length before the final cut-off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import hashtags
from quarry.session import reliable_checkpoint
from quarry.streaming.panes import SECOND_SCHEMA, count_seconds, window_counts, window_ranks, window_runs

MESSAGE_SCHEMA = (
    "msg_id bigint, author string, posted_at timestamp, received_at timestamp, lang string, text string"
)
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Settings that a stateful query records in its checkpoint when it first starts: state lives in RocksDB on each
#: executor's local disk instead of the JVM heap, and each batch checkpoints its changes rather than a full snapshot.
STATEFUL_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def message_stream(spark: SparkSession, folder: str, glob: str | None = None,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over the Parquet message files of ``folder``."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder)


def message_table(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """The same files read as a batch table."""
    reader = spark.read.schema(MESSAGE_SCHEMA).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)


def tag_occurrences(messages: DataFrame) -> DataFrame:
    """(ts, tag): one row per hashtag occurrence, case and punctuation kept."""
    return messages.select(
        F.col("posted_at").alias("ts"), F.explode(hashtags(F.col("text"), 1, lowercase=False)).alias("tag")
    )


def sliding_counts(tags: DataFrame, length_seconds: int = 300, slide_seconds: int = 1,
                   lateness_seconds: int | None = 3600) -> DataFrame:
    """(window_start, window_end, tag, n) over event-time windows; no zero rows.

    Windows are ``[start, start + length)`` with starts on multiples of the
    slide. Each occurrence is copied once per window that holds it, by
    exploding the range of its window starts (one generator instead of one
    projection per window); the copies are made after the occurrences are
    spread over all shuffle partitions, then counted.

    The watermark is declared on the window start with a delay of
    ``lateness + length``: a window then closes exactly when the latest event
    time minus ``lateness`` passes its end, as with a watermark of
    ``lateness`` on the event time itself.
    """
    if length_seconds % slide_seconds:
        raise ValueError("window length must be a multiple of the slide")
    per_window = length_seconds // slide_seconds
    pane = F.floor(F.unix_micros("ts") / F.lit(slide_seconds * 1_000_000)).cast("bigint")
    # Spread occurrences over all cores before the expansion multiplies them;
    # hashing tag and time also splits a tag that dominates the stream. The
    # count is explicit so that adaptive execution does not merge this small
    # shuffle back into one task.
    parts = 2 * tags.sparkSession.sparkContext.defaultParallelism
    tags = tags.repartition(parts, "tag", "ts")
    starts = tags.select(
        "tag", F.explode(F.sequence(pane - (per_window - 1), pane)).alias("_pane")
    ).select(F.timestamp_seconds(F.col("_pane") * slide_seconds).alias("window_start"), "tag")
    if lateness_seconds is not None:
        starts = starts.withWatermark("window_start", f"{lateness_seconds + length_seconds} seconds")
    counts = starts.groupBy("window_start", "tag").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {length_seconds} SECONDS")).alias("window_end"),
        "tag",
        "n",
    )


def rank_windows(counts: DataFrame, k: int = 10) -> DataFrame:
    """(window_end, tag, n, rank): the ``k`` commonest tags per window, ties by tag."""
    order = Window.partitionBy("window_end").orderBy(F.desc("n"), F.asc("tag"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("window_end", "tag", "n", F.col("rank").cast("int"))
    )


def _start(writer, trigger: str | None, spark: SparkSession | None = None,
           settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start a query; without ``trigger`` run it over what is available and wait.

    ``settings`` apply while the query starts (it keeps its own copy, and its
    checkpoint keeps them across restarts); the session is then restored.
    """
    previous: dict[str, str | None] = {}
    for key, value in (settings or {}).items():
        previous[key] = spark.conf.get(key, None)
        spark.conf.set(key, value)
    try:
        if trigger:
            return writer.trigger(processingTime=trigger).start()
        query = writer.trigger(availableNow=True).start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    query.awaitTermination()
    return query


def batch_writer(path: str):
    """A foreachBatch function that writes batch ``id`` to ``<path>/batch=<id>``,
    replacing whatever an earlier attempt of the same batch wrote."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def run_ingest(spark: SparkSession, source: str, output: str, checkpoint: str, glob: str | None = None,
               trigger: str | None = None, files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every message file of ``source`` to the Parquet table ``output``, exactly once.

    Without ``trigger`` the job processes what is there and stops; it can be
    started again later with the same checkpoint to pick up new files.
    """
    stream = message_stream(spark, source, glob, files_per_trigger)
    writer = stream.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return _start(writer.outputMode("append"), trigger)


def run_unique_ingest(spark: SparkSession, source: str, output: str, checkpoint: str, glob: str | None = None,
                      trigger: str | None = None, lateness: int = 3600, files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each message of ``source`` once to the Parquet table ``output``, however often it is delivered.

    Messages and their copies arrive at most ``lateness`` seconds after they
    were posted. So an id is forgotten once the latest post is that much later,
    which bounds the state. One more second keeps a message that comes at the
    last moment.
    """
    stream = message_stream(spark, source, glob, files_per_trigger).withWatermark("posted_at", f"{lateness + 1} seconds")
    writer = stream.dropDuplicatesWithinWatermark(["msg_id"]).writeStream.format("parquet").option("path", output)
    return _start(writer.option("checkpointLocation", checkpoint).outputMode("append"), trigger)


def run_tag_extraction(spark: SparkSession, source: str, output: str, checkpoint: str, glob: str | None = None,
                       trigger: str | None = None) -> StreamingQuery:
    """Write (ts, tag) occurrences of the message stream to the Parquet table ``output``."""
    tags = tag_occurrences(message_stream(spark, source, glob))
    writer = tags.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return _start(writer.outputMode("append"), trigger)


def closed_window_writer(spark: SparkSession, output: str, carried: str, length: int, finish: Callable[[DataFrame], DataFrame]):
    """A foreachBatch function over final seconds that writes what ``finish`` makes of the windows they close.

    A window may reach back into earlier batches. So each batch leaves the
    seconds that open windows still need, with the place up to which windows are
    closed, in ``<carried>/batch=<id>``, and the next one reads them there. Both
    folders are replaced when a batch is repeated, so each window is written once.
    """
    write, carry = batch_writer(output), batch_writer(carried)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        before = spark.createDataFrame([], SECOND_SCHEMA)
        if batch_id:
            before = spark.read.schema(SECOND_SCHEMA).parquet(f"{carried}/batch={batch_id - 1}")
        seconds = reliable_checkpoint(batch.unionByName(before))
        # A row without a tag names the last second that was final before.
        earlier = before.where("tag is null").agg(F.max("second")).first()[0]
        latest = seconds.agg(F.max("second")).first()[0]
        if latest is None:
            carry(seconds, batch_id)
            return
        tags, first_open = seconds.where("tag is not null"), latest + 2 - length
        after = F.lit(earlier + 1 - length) if earlier is not None else F.lit(-2**62)
        if earlier is None or latest > earlier:
            write(finish(window_runs(tags, length, after, F.lit(first_open - 1))), batch_id)
        marker = spark.range(1).select(F.lit(latest).cast("bigint").alias("second"), F.lit(None).cast("string").alias("tag"),
                                       F.lit(0).cast("bigint").alias("n"))
        carry(tags.where(F.col("second") >= first_open).unionByName(marker), batch_id)

    return write_batch


def _run_windows(spark: SparkSession, source: str, output: str, checkpoint: str, glob: str | None, trigger: str | None,
                 length: int, lateness: int, files_per_trigger: int | None, finish) -> StreamingQuery:
    seconds = count_seconds(tag_occurrences(message_stream(spark, source, glob, files_per_trigger)), lateness)
    write = closed_window_writer(spark, output, f"{checkpoint.rstrip('/')}-seconds", length, finish)
    writer = seconds.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, trigger, spark, STATEFUL_SETTINGS)


def run_window_counts(spark: SparkSession, source: str, output: str, checkpoint: str, glob: str | None = None,
                      trigger: str | None = None, length: int = 300, lateness: int = 3600,
                      files_per_trigger: int | None = None) -> StreamingQuery:
    """Write final (window_start, window_end, tag, n) rows of closed one-second-slide
    windows to ``<output>/batch=<id>``, each window once, in the batch that closes it."""
    return _run_windows(spark, source, output, checkpoint, glob, trigger, length, lateness, files_per_trigger,
                        lambda runs: window_counts(runs, length))


def run_trending(spark: SparkSession, source: str, output: str, checkpoint: str, glob: str | None = None,
                 trigger: str | None = "1 second", k: int = 10, length: int = 300, lateness: int = 3600,
                 files_per_trigger: int | None = None) -> StreamingQuery:
    """Rank the ``k`` commonest tags of every window as soon as it closes.

    Every tag's count of a window is known in the batch that closes it, so each
    batch ranks whole windows. Ranks are written to ``<output>/batch=<id>``,
    replacing any earlier attempt of the batch.
    """
    return _run_windows(spark, source, output, checkpoint, glob, trigger, length, lateness, files_per_trigger,
                        lambda runs: window_ranks(runs, length, k))


def flush_open_windows(messages: DataFrame, closed_until, length_seconds: int = 300,
                       slide_seconds: int = 1) -> DataFrame:
    """(window_start, window_end, tag, n) of the windows ending after ``closed_until``.

    Used once a bounded replay has been consumed: those windows never saw
    their watermark pass. Only messages of the last window length before the
    cut-off can fall in them, and the filter reaches the Parquet scan.
    """
    tags = messages
    if closed_until is not None:
        tags = messages.where(F.col("posted_at") > F.lit(closed_until) - F.expr(f"INTERVAL {length_seconds} SECONDS"))
    counts = sliding_counts(tag_occurrences(tags), length_seconds, slide_seconds, lateness_seconds=None)
    if closed_until is not None:
        counts = counts.where(F.col("window_end") > F.lit(closed_until))
    return counts


def last_closed_window_end(closed: DataFrame):
    """The latest window end among closed windows already written (None if none)."""
    return closed.agg(F.max("window_end").alias("e")).first()["e"]
