"""The words that set each chapter of a book apart from all other chapters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import word_tokens
from quarry.session import read_table, reliable_checkpoint

HEADING = "CHAPTER "
#: Lines of a book that are put in order together.
STRETCH_LINES = 10_000


def with_chapters(lines: DataFrame, heading: str = HEADING) -> DataFrame:
    """(book_id, chapter, line): every line but the headings, with the number of headings before it in its book.

    Headings are first counted for each stretch of line numbers. Only the lines
    of one stretch are then put in order together, so a book may be of any length.
    """
    marked = lines.select("book_id", "line_no", "line_id", "line", F.floor(F.col("line_no") / STRETCH_LINES).alias("_stretch"),
                          F.col("line").startswith(heading).alias("_heading"))
    earlier = Window.partitionBy("book_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = marked.groupBy("book_id", "_stretch").agg(F.count_if("_heading").alias("_n")).select(
        "book_id", "_stretch", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("book_id", "_stretch").orderBy("line_no", "line_id").rowsBetween(Window.unboundedPreceding, 0)
    numbered = marked.withColumn("_within", F.count_if("_heading").over(within)).join(offsets, ["book_id", "_stretch"])
    return numbered.where(~F.col("_heading")).select(
        "book_id", (F.col("_before") + F.col("_within")).cast("int").alias("chapter"), "line")


def keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """(book_id, chapter, rank, word, n, score): the ``k`` words with the largest n * ln((C + 1) / (c + 1)).

    ``n`` is how often the chapter has the word, ``c`` how many of all ``C``
    chapters with words have it. Ranks go by the score to 9 decimals, then by word.
    """
    words = with_chapters(lines).select(
        "book_id", "chapter", F.explode(word_tokens(F.col("line"), unicode=True, drop_empty=True)).alias("word"))
    counts = reliable_checkpoint(words.groupBy("book_id", "chapter", "word").agg(F.count(F.lit(1)).alias("n")))
    n_chapters = counts.select("book_id", "chapter").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("c"))
    scored = counts.join(spread, "word").withColumn("score", F.col("n") * F.log((F.lit(n_chapters) + 1.0) / (F.col("c") + 1)))
    best = Window.partitionBy("book_id", "chapter").orderBy(F.desc(F.round("score", 9)), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "book_id", "chapter", "rank", "word", "n", "score")


def chapter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that most set each chapter apart."""
    return keywords(read_table(spark, data_dir, "book_lines"))


CHAPTER_KEYWORDS_SQL = r"""
WITH l AS (
  SELECT book_id, line, CAST(count(*) FILTER (starts_with(line, 'CHAPTER ')) OVER (PARTITION BY book_id ORDER BY line_no, line_id) AS INTEGER) AS chapter
  FROM book_lines),
w AS (
  SELECT book_id, chapter, unnest(list_filter(regexp_split_to_array(lower(line), '[^\p{L}\p{Nd}\p{M}\p{Pc}]+'), lambda t: t <> '')) AS word
  FROM l WHERE NOT starts_with(line, 'CHAPTER ')),
n AS (SELECT book_id, chapter, word, count(*) AS n FROM w GROUP BY ALL),
c AS (SELECT word, count(*) AS c FROM n GROUP BY word),
s AS (SELECT n.*, n * ln(((SELECT count(DISTINCT (book_id, chapter)) FROM n) + 1) / (c + 1)) AS score FROM n JOIN c USING (word)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY book_id, chapter ORDER BY round(score, 9) DESC, word) AS INTEGER) AS rank FROM s)
SELECT book_id, chapter, rank, word, n, score FROM r WHERE rank <= 10
"""
