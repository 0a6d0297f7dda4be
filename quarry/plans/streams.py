"""Streaming jobs over the messages table, run as bounded replays.

Each job reads the table file as a stream, runs until every file present has
been processed, and returns the sink as a DataFrame. Output and checkpoints
go to a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quarry.session import work_dir
from quarry.streaming.messages import (
    flush_open_windows,
    last_closed_window_end,
    message_table,
    rank_windows,
    run_tag_extraction,
    run_trending,
    run_window_counts,
)

TABLE_GLOB = "messages.parquet"
TAG_SCHEMA = "ts timestamp, tag string"
COUNT_SCHEMA = "window_start timestamp, window_end timestamp, tag string, n bigint"
RANK_SCHEMA = "window_end timestamp, tag string, n bigint, rank int"


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows written to a sink folder; empty when nothing was written."""
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    try:
        return spark.read.schema(schema).parquet(path).select(*cols)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def finish_trending(spark: SparkSession, source: str, ranks_path: str, glob: str | None = None,
                    k: int = 10) -> DataFrame:
    """All ranks of a bounded replay: the closed windows already ranked by the
    stream plus the windows left open at the end of the input."""
    closed = read_sink(spark, ranks_path, RANK_SCHEMA)
    cutoff = last_closed_window_end(closed)
    tail = rank_windows(flush_open_windows(message_table(spark, source, glob), cutoff), k)
    return closed.unionByName(tail)


def stream_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag occurrences of the message stream, case kept, timed by posted_at."""
    base = work_dir(spark, "stream_hashtags")
    run_tag_extraction(spark, data_dir, f"{base}/out", f"{base}/checkpoint", glob=TABLE_GLOB)
    return read_sink(spark, f"{base}/out", TAG_SCHEMA)


def stream_hashtag_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute sliding hashtag counts on event time, every window."""
    base = work_dir(spark, "stream_window_counts")
    run_window_counts(spark, data_dir, f"{base}/out", f"{base}/checkpoint", glob=TABLE_GLOB, trigger=None)
    closed = read_sink(spark, f"{base}/out", COUNT_SCHEMA)
    cutoff = last_closed_window_end(closed)
    return closed.unionByName(flush_open_windows(message_table(spark, data_dir, TABLE_GLOB), cutoff))


def trending_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten commonest tags of every five-minute window."""
    base = work_dir(spark, "trending_hashtags")
    query = run_trending(spark, data_dir, f"{base}/ranks", f"{base}/checkpoint", glob=TABLE_GLOB, trigger="1 second", k=k)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return finish_trending(spark, data_dir, f"{base}/ranks", TABLE_GLOB, k)


# ---- expected answers as DuckDB SQL over the tables as views ---------------

_TAGS = """
t AS (SELECT posted_at, text, regexp_replace(text, ' +$', '') AS s FROM messages),
occ AS (SELECT posted_at AS ts, unnest(CASE WHEN text = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                                            ELSE string_split(s, ' ') END) AS tag FROM t),
tags AS (SELECT ts, tag FROM occ WHERE starts_with(tag, '#'))
"""
STREAM_HASHTAGS_SQL = "WITH " + _TAGS + " SELECT ts, tag FROM tags"
STREAM_HASHTAG_WINDOW_COUNTS_SQL = "WITH " + _TAGS + """,
starts AS (SELECT CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) - k AS s, tag
           FROM tags, range(0, 300) r(k))
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 300) * 1000000) AS window_end, tag,
       count(*) AS n
FROM starts GROUP BY s, tag
"""
TRENDING_HASHTAGS_SQL = "WITH c AS (" + STREAM_HASHTAG_WINDOW_COUNTS_SQL + """),
r AS (SELECT window_end, tag, n, CAST(row_number() OVER (PARTITION BY window_end ORDER BY n DESC, tag) AS INTEGER)
      AS rank FROM c)
SELECT window_end, tag, n, rank FROM r WHERE rank <= 10
"""
