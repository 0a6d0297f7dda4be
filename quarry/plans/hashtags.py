"""Hashtag rankings over message text (batch).

Tags are the space-separated tokens that start with '#', lower-cased, with
punctuation kept ('#tag!' differs from '#tag'); a bare '#' counts unless
``min_length`` is 2. Redelivered messages count again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import field, hashtags
from quarry.operators.relational import count_by_key, top_k
from quarry.session import read_table
from quarry.sources.text import drop_header_lines


def tag_counts(texts: DataFrame, text: Column, min_length: int = 1) -> DataFrame:
    """(tag, n) over all messages."""
    return count_by_key(texts.select(F.explode(hashtags(text, min_length)).alias("tag")), "tag")


def commonest_tags(messages: DataFrame, k: int = 10, min_length: int = 1) -> DataFrame:
    """(tag, n): the ``k`` commonest tags, ties by tag; a common tag is
    pre-counted on the map side, so it never lands whole in one task."""
    return top_k(tag_counts(messages, F.col("text"), min_length), [F.desc("n"), F.asc("tag")], k)


def heavy_hitter_tags(messages: DataFrame, k: int = 10, tracked: int = 10000) -> DataFrame:
    """(tag, n): approximate top-``k`` tags from a frequent-items sketch.

    Each partition keeps a fixed-size sketch of at most ``tracked`` counters;
    sketches merge into one. The count error is about 3.5 / (0.75 *
    next_power_of_two(tracked / 0.75)) of all tag occurrences, about 0.03% for
    10,000 counters, and exact when there are fewer distinct tags than counters.
    """
    tags = messages.select(F.explode(hashtags(F.col("text"))).alias("tag"))
    top = tags.agg(F.expr(f"approx_top_k(tag, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("tag"), F.col("t.count").cast("bigint").alias("n")
    )


def csv_line_tags(lines: DataFrame, header: str | None = None, k: int = 10, min_length: int = 1,
                  text_field: int = 3) -> DataFrame:
    """(tag, n): top tags from raw, unquoted CSV message lines.

    Every line equal to the header (the first line when ``header`` is None) is
    dropped, repeats included. The text is field ``text_field`` (0-based), which
    ends at the next comma.
    """
    body = drop_header_lines(lines, header)
    text = field(F.col("line"), ",", text_field)
    return top_k(tag_counts(body, text, min_length), [F.desc("n"), F.asc("tag")], k)


# ---- jobs over a data folder ------------------------------------------------

def top_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten commonest lower-cased hashtags."""
    return commonest_tags(read_table(spark, data_dir, "messages"), k, min_length=1)


def top_hashtags_min2(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten commonest lower-cased hashtags, bare '#' ignored."""
    return commonest_tags(read_table(spark, data_dir, "messages"), k, min_length=2)


def approx_top_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Approximate heavy-hitter hashtags."""
    return heavy_hitter_tags(read_table(spark, data_dir, "messages"), k)


# ---- expected answers as DuckDB SQL over the tables as views ---------------

def _top_tags_sql(min_length: int) -> str:
    return f"""
WITH t AS (SELECT text, regexp_replace(text, ' +$', '') AS s FROM messages),
     w AS (SELECT unnest(CASE WHEN text = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                              ELSE string_split(s, ' ') END) AS tok FROM t)
SELECT lower(tok) AS tag, count(*) AS n FROM w
WHERE starts_with(tok, '#') AND length(tok) >= {min_length}
GROUP BY 1 ORDER BY n DESC, tag LIMIT 10
"""


TOP_HASHTAGS_SQL = _top_tags_sql(1)
TOP_HASHTAGS_MIN2_SQL = _top_tags_sql(2)
