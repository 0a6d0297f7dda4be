"""A stored table of current ratings, kept up to date by monthly deliveries.

The table is a folder with one subfolder for each version. A merge reads the
latest finished version and writes the next one beside it, so readers always
find a whole table, a merge that dies leaves no trace in it, and earlier
versions can be read until they are cleared away.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.ratings import title_dictionary
from quarry.session import read_table, work_dir

SCHEMA = "user_id bigint, item_id bigint, rating double, rated_at timestamp"


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row for each user and item with a rating: the latest, and of several at that time the greatest.

    Taking the greatest gives the same result in any order and however often a
    row is seen, which is what makes deliveries safe to reorder and repeat.
    """
    known = ratings.where("rating is not null")
    best = known.groupBy("user_id", "item_id").agg(F.max(F.struct("rated_at", "rating")).alias("last"))
    return best.select("user_id", "item_id", "last.rating", "last.rated_at")


class RatingStore:
    """The versions of a stored table of current ratings below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _newest(self, pattern: str) -> int:
        """The greatest number of a version whose files match, 0 without any."""
        files = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        found = files.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(files) or []
        return max((int(re.search(r"/version=(\d+)", f.getPath().toString())[1]) for f in found), default=0)

    def read(self) -> DataFrame:
        """The latest finished version; empty before the first merge."""
        number = self._newest("version=*/_SUCCESS")
        if not number:
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(f"{self.path}/version={number}")

    def merge(self, delivery: DataFrame) -> None:
        """Adds the ratings of a delivery: new pairs of user and item, and newer ratings of known ones.

        The new version's number is greater than any before, also that of a merge that died.
        """
        columns = [c.split()[0] for c in SCHEMA.split(", ")]
        merged = latest_ratings(self.read().unionByName(latest_ratings(delivery).select(columns)))
        merged.write.parquet(f"{self.path}/version={self._newest('version=*') + 1}")


def month_of(time: Column) -> Column:
    return F.date_trunc("month", time)


def current_ratings(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The stored table after every month of the ratings was merged into it, one delivery after another."""
    ratings = read_table(spark, data_dir, "ratings")
    store = RatingStore(spark, path or work_dir(spark, "current-ratings"))
    for row in ratings.select(month_of(F.col("rated_at")).alias("month")).distinct().orderBy("month").collect():
        following = F.lit(row.month) + F.expr("INTERVAL 1 MONTH")
        store.merge(ratings.where((F.col("rated_at") >= F.lit(row.month)) & (F.col("rated_at") < following)))
    return store.read()


def best_by_genre(ratings: DataFrame, titles: DataFrame, k: int = 10, weight: int = 10) -> DataFrame:
    """(genre, rank, item_id, name, n_ratings, score): the ``k`` best items of each genre by a cautious mean.

    The mean of an item counts as if ``weight`` more users had given it the mean
    of all ratings. Ranks go by the score to 9 decimals, then by item.
    """
    items = latest_ratings(ratings).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("_sum"))
    mean = items.agg(F.sum("_sum") / F.sum("n_ratings")).first()[0]
    scored = items.select("item_id", "n_ratings", ((F.col("_sum") + weight * F.lit(mean)) / (F.col("n_ratings") + weight)).alias("score"))
    genres = titles.select("item_id", F.explode("genres").alias("genre")).where("genre is not null").distinct()
    best = Window.partitionBy("genre").orderBy(F.desc(F.round("score", 9)), "item_id")
    top = genres.join(scored, "item_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return top.join(title_dictionary(titles), "item_id", "left").select("genre", "rank", "item_id", "name", "n_ratings", "score")


def best_titles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best rated titles of each genre."""
    return best_by_genre(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "titles"))


CURRENT_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) = 1
"""
BEST_TITLES_BY_GENRE_SQL = f"""
WITH r AS ({CURRENT_RATINGS_SQL}),
i AS (SELECT item_id, count(*) AS n, sum(rating) AS s FROM r GROUP BY item_id),
g AS (SELECT DISTINCT item_id, unnest(genres) AS genre FROM titles),
t AS (SELECT item_id, max(title) AS name FROM titles GROUP BY item_id),
s AS (SELECT genre, item_id, name, n AS n_ratings, (s + 10 * (SELECT avg(rating) FROM r)) / (n + 10) AS score
      FROM i JOIN g USING (item_id) LEFT JOIN t USING (item_id) WHERE genre IS NOT NULL),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, item_id) AS INTEGER) AS rank FROM s)
SELECT genre, rank, item_id, name, n_ratings, score FROM k WHERE rank <= 10
"""
