"""Word counts over book text: raw space-separated, ASCII-normalized, Unicode,
ranked, and an approximate vocabulary size.

Tokens follow the JVM split rule (leading and inner empty pieces count,
trailing ones do not; an empty line is one empty token).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import space_tokens, word_tokens
from quarry.operators.relational import count_by_key
from quarry.session import read_table


def _count_tokens(lines: DataFrame, tokens: Column) -> DataFrame:
    return count_by_key(lines.select(F.explode(tokens).alias("word")), "word")


def raw_word_counts(lines: DataFrame, col: str = "line") -> DataFrame:
    """(word, n) of space-separated tokens, case and punctuation kept."""
    return _count_tokens(lines, space_tokens(F.col(col)))


def normalized_word_counts(lines: DataFrame, col: str = "line", unicode: bool = False) -> DataFrame:
    """(word, n) of lower-cased tokens split at runs of non-word characters."""
    return _count_tokens(lines, word_tokens(F.col(col), unicode=unicode))


def vocabulary_estimate(lines: DataFrame, col: str = "line", lg_config_k: int = 16) -> DataFrame:
    """(n_distinct): HyperLogLog sketch estimate of distinct normalized tokens.

    With 2**16 buckets the relative standard error is about 0.4%, so the
    estimate stays within 2%. Partial sketches merge across tasks; the sketch
    is exact while the vocabulary is small.
    """
    words = lines.select(F.explode(word_tokens(F.col(col))).alias("word"))
    sketch = F.hll_sketch_agg("word", lg_config_k)
    return words.agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("n_distinct"))


# ---- jobs over a data folder ------------------------------------------------

def word_count_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive space-separated word counts."""
    return raw_word_counts(read_table(spark, data_dir, "book_lines"))


def word_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased ASCII word counts."""
    return normalized_word_counts(read_table(spark, data_dir, "book_lines"))


def word_count_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased ASCII word counts, least frequent first."""
    return normalized_word_counts(read_table(spark, data_dir, "book_lines")).orderBy("n", "word")


def word_count_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word counts where accented letters belong to words."""
    return normalized_word_counts(read_table(spark, data_dir, "book_lines"), unicode=True)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary size."""
    return vocabulary_estimate(read_table(spark, data_dir, "book_lines"))


# ---- expected answers as DuckDB SQL over the tables as views ---------------

def _word_count_sql(separator: str, lower: bool) -> str:
    word = "lower(word)" if lower else "word"
    return f"""
WITH t AS (SELECT line, regexp_replace(line, '({separator})+$', '') AS s FROM book_lines),
     w AS (SELECT unnest(CASE WHEN line = '' THEN ['']
                              WHEN s = '' THEN []::VARCHAR[]
                              ELSE regexp_split_to_array(s, '{separator}') END) AS word FROM t)
SELECT {word} AS word, count(*) AS n FROM w GROUP BY 1
"""


WORD_COUNT_RAW_SQL = _word_count_sql(" ", lower=False)
WORD_COUNT_NORMALIZED_SQL = _word_count_sql("[^A-Za-z0-9_]+", lower=True)
WORD_COUNT_RANKED_SQL = WORD_COUNT_NORMALIZED_SQL + " ORDER BY n, word"
WORD_COUNT_UNICODE_SQL = _word_count_sql(r"[^\p{L}\p{Nd}\p{M}\p{Pc}]+", lower=True)
