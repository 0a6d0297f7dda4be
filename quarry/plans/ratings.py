"""Rating reports: star histogram, item popularity, top items, one user's
history, fold assignment, per-user hold-out and approximate rater counts.

Names come from the ``titles`` catalog, one per id: the greatest non-null
title in binary order (a catalog may list an id twice). Popularity counts
every ratings row, repeats, re-ratings and null ratings included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import (
    attach_names,
    attach_names_to_few,
    count_by_key,
    greatest_name,
    top_k,
)
from quarry.operators.splits import kfold_split, per_group_holdout
from quarry.session import read_table


def title_dictionary(titles: DataFrame) -> DataFrame:
    """(item_id, name): the greatest non-null title of each id."""
    return greatest_name(titles, "item_id", "title")


def star_histogram(ratings: DataFrame) -> DataFrame:
    """(rating, n) for every non-null star value, by rating."""
    return count_by_key(ratings.where(F.col("rating").isNotNull()), "rating").orderBy("rating")


def popularity(ratings: DataFrame) -> DataFrame:
    """(item_id, n): ratings rows per item, least rated first, ties by id."""
    return count_by_key(ratings, "item_id").orderBy("n", "item_id")


def popularity_named(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """(item_id, name, n): popularity grouped by id, with the item's title.

    Both sides are aggregated by item_id before the join, so the join reuses
    their hash partitioning and adds no shuffle of its own.
    """
    counts = count_by_key(ratings, "item_id")
    return (
        attach_names(counts, title_dictionary(titles), "item_id")
        .select("item_id", "name", "n")
        .orderBy("n", "item_id")
    )


def most_rated(ratings: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, name, n): the ``k`` most rated items, names looked up last."""
    best = top_k(count_by_key(ratings, "item_id"), [F.desc("n"), F.asc("item_id")], k)
    named = attach_names_to_few(best, title_dictionary(titles), "item_id")
    return named.select("item_id", "name", "n").orderBy(F.desc("n"), F.asc("item_id"))


def history(ratings: DataFrame, titles: DataFrame, user_id: int = 1) -> DataFrame:
    """(item_id, name, rating, rated_at): every ratings row of one user, titled."""
    mine = ratings.where(F.col("user_id") == F.lit(user_id)).select("item_id", "rating", "rated_at")
    return attach_names(mine, title_dictionary(titles), "item_id").select(
        "item_id", "name", "rating", "rated_at"
    )


def distinct_raters_estimate(ratings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """(item_id, n_users): HyperLogLog sketch estimate of distinct users per item.

    With 2**14 buckets the relative standard error is about 0.8%, well inside
    5%. A sketch starts as an exact list of hashes and only grows into buckets
    as the item gains raters, so rarely rated items stay small and exact, and a
    heavily rated item never holds more than the fixed bucket array.
    """
    return ratings.groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("bigint").alias("n_users")
    )


# Ordering of ratings rows used for folds and hold-outs.
def _fold_order():
    return [F.asc("user_id"), F.asc("item_id"), F.asc("rated_at"), F.asc_nulls_first("rating")]


def _holdout_order():
    return [F.asc("rated_at"), F.asc("item_id"), F.asc_nulls_first("rating")]


def rating_folds(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Every ratings row with ``fold`` 1..k: contiguous blocks of the
    (user, item, time, rating) order."""
    cols = ratings.select("user_id", "item_id", "rating", "rated_at")
    return kfold_split(cols, _fold_order(), k=k, name="fold")


def user_holdout(ratings: DataFrame, start: int = 1, stop: int = 10, max_test: int = 0) -> DataFrame:
    """Every ratings row with ``is_test``: rows ``start``..``stop`` of each user's
    (time, item, rating) order, capped globally at ``max_test`` when positive."""
    cols = ratings.select("user_id", "item_id", "rating", "rated_at")
    return per_group_holdout(cols, "user_id", _holdout_order(), start=start, stop=stop, max_test=max_test)


# ---- jobs over a data folder ------------------------------------------------

def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per star value."""
    return star_histogram(read_table(spark, data_dir, "ratings"))


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per item, least rated first."""
    return popularity(read_table(spark, data_dir, "ratings"))


def item_popularity_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per item with titles, least rated first."""
    return popularity_named(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "titles"))


def top_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most rated items with titles."""
    return most_rated(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "titles"), k)


def user_history(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """All ratings of one user with titles."""
    return history(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "titles"), user_id)


def ratings_user_holdout_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with the hold-out flag for each user's rows 11 to 20 (the second split)."""
    return user_holdout(read_table(spark, data_dir, "ratings"), 11, 20, 0)


def rating_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n): number of ratings rows, repeats and null ratings included."""
    return read_table(spark, data_dir, "ratings").agg(F.count(F.lit(1)).alias("n"))


def ratings_user_holdout_capped(spark: SparkSession, data_dir: str, max_test: int = 1000) -> DataFrame:
    """Ratings with the hold-out flag for rows 1 to 10 of each user, at most
    ``max_test`` test rows in all (the first candidates in user order)."""
    return user_holdout(read_table(spark, data_dir, "ratings"), 1, 10, max_test)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per item."""
    return distinct_raters_estimate(read_table(spark, data_dir, "ratings"))


def ratings_kfold(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Ratings with their cross-validation fold."""
    return rating_folds(read_table(spark, data_dir, "ratings"), k)


def ratings_user_holdout(spark: SparkSession, data_dir: str, start: int = 1, stop: int = 10,
                         max_test: int = 0) -> DataFrame:
    """Ratings with the per-user hold-out flag."""
    return user_holdout(read_table(spark, data_dir, "ratings"), start, stop, max_test)


# ---- expected answers as DuckDB SQL over the tables as views ---------------

TITLE_NAMES_SQL = """
SELECT item_id, max(title) AS name FROM titles WHERE title IS NOT NULL GROUP BY item_id
"""

RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY rating ORDER BY rating
"""

RATING_ROW_COUNT_SQL = "SELECT count(*) AS n FROM ratings"

ITEM_POPULARITY_SQL = """
SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id ORDER BY n, item_id
"""

ITEM_POPULARITY_NAMED_SQL = f"""
WITH c AS (SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id),
     t AS ({TITLE_NAMES_SQL})
SELECT c.item_id, t.name, c.n FROM c LEFT JOIN t USING (item_id) ORDER BY c.n, c.item_id
"""

TOP_ITEMS_SQL = f"""
WITH c AS (SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id),
     t AS ({TITLE_NAMES_SQL})
SELECT c.item_id, t.name, c.n FROM c LEFT JOIN t USING (item_id)
ORDER BY c.n DESC, c.item_id LIMIT 10
"""

USER_HISTORY_SQL = f"""
WITH t AS ({TITLE_NAMES_SQL})
SELECT r.item_id, t.name, r.rating, r.rated_at FROM ratings r LEFT JOIN t USING (item_id)
WHERE r.user_id = 1
"""

RATINGS_KFOLD_SQL = """
WITH p AS (
  SELECT user_id, item_id, rating, rated_at,
         row_number() OVER (ORDER BY user_id, item_id, rated_at, rating NULLS FIRST) AS pos,
         count(*) OVER () AS total
  FROM ratings)
SELECT user_id, item_id, rating, rated_at, CAST(floor((pos - 1) * 5 / total) + 1 AS INTEGER) AS fold FROM p
"""

def _holdout_sql(start: int, stop: int) -> str:
    return f"""
SELECT user_id, item_id, rating, rated_at,
       row_number() OVER (PARTITION BY user_id ORDER BY rated_at, item_id, rating NULLS FIRST)
         BETWEEN {start} AND {stop} AS is_test
FROM ratings
"""


RATINGS_USER_HOLDOUT_SQL = _holdout_sql(1, 10)
RATINGS_USER_HOLDOUT_SECOND_SQL = _holdout_sql(11, 20)
RATINGS_USER_HOLDOUT_CAPPED_SQL = """
WITH n AS (
  SELECT user_id, item_id, rating, rated_at,
         row_number() OVER (PARTITION BY user_id ORDER BY rated_at, item_id, rating NULLS FIRST) AS num
  FROM ratings),
c AS (SELECT *, CASE WHEN num BETWEEN 1 AND 10
                     THEN row_number() OVER (PARTITION BY num BETWEEN 1 AND 10 ORDER BY user_id, num) END AS cand
      FROM n)
SELECT user_id, item_id, rating, rated_at, coalesce(cand <= 1000, false) AS is_test FROM c
"""
