"""Explicit-feedback matrix factorization with Spark ML's ALS, for 64-bit ids.

Spark ML takes ids of 32 bits. So users and items are numbered in order of their
ids first, and a fitted model keeps the numbers to give back the ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.positions import with_global_position
from quarry.session import checkpoint_root, reliable_checkpoint

#: A block of users or items gets about so many ratings; there are never fewer blocks than MIN_BLOCKS.
RATINGS_PER_BLOCK = 10_000_000
MIN_BLOCKS = 10


def training_rows(ratings: DataFrame) -> DataFrame:
    """Ratings rows with a rating, as listed (repeats kept)."""
    return ratings.where(F.col("rating").isNotNull()).select("user_id", "item_id", "rating")


@dataclass(frozen=True)
class Numbers:
    """``users`` (user_id, user) and ``items`` (item_id, item): each id with its number."""

    users: DataFrame
    items: DataFrame

    @staticmethod
    def of(ratings: DataFrame) -> Numbers:
        """Numbers for all users and items of the ratings, from one sort of both."""
        kinds = F.array(F.struct(F.lit(0).alias("kind"), F.col("user_id").alias("id")),
                        F.struct(F.lit(1).alias("kind"), F.col("item_id").alias("id")))
        ids = ratings.select(F.inline(kinds)).where("id is not null").distinct()
        positions = with_global_position(ids, [F.asc("kind"), F.asc("id")], name="number")
        numbers = reliable_checkpoint(positions.withColumn("number", F.col("number").cast("int")))
        return Numbers(*(numbers.where(F.col("kind") == kind).select(F.col("id").alias(f"{name}_id"), F.col("number").alias(name))
                         for kind, name in enumerate(["user", "item"])))

    def attach(self, rows: DataFrame) -> DataFrame:
        """The rows whose user and item are both known, with their numbers."""
        return rows.join(self.users, "user_id").join(self.items, "item_id")


@dataclass(frozen=True)
class Factorization:
    """A fitted model with the numbers of its users and items."""

    model: ALSModel
    numbers: Numbers

    def score(self, rows: DataFrame) -> DataFrame:
        """The rows (user_id, item_id) of known users and items with their ``prediction``."""
        return self.model.transform(self.numbers.attach(rows)).drop("user", "item")

    def ranked(self, found: DataFrame) -> DataFrame:
        """(user_id, item_id, score, rank) from Spark ML's lists for each user."""
        rows = found.select("user", F.posexplode("recommendations").alias("_pos", "_rec")).select(
            "user", F.col("_rec.item").alias("item"), F.col("_rec.rating").cast("double").alias("score"),
            (F.col("_pos") + 1).cast("int").alias("rank"))
        return rows.join(self.numbers.users, "user").join(self.numbers.items, "item").select("user_id", "item_id", "score", "rank")

    def save(self, path: str) -> None:
        """Writes the model and its numbers to a new folder."""
        self.model.save(f"{path}/model")
        self.numbers.users.write.parquet(f"{path}/users")
        self.numbers.items.write.parquet(f"{path}/items")

    @staticmethod
    def load(spark: SparkSession, path: str) -> Factorization:
        return Factorization(ALSModel.load(f"{path}/model"),
                             Numbers(spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/items")))


def train_als(ratings: DataFrame, rank: int = 8, iterations: int = 20, reg: float = 0.01, seed: int = 42,
              numbers: Numbers | None = None) -> Factorization:
    """Fit user and item factors.

    The penalty defaults to 0.01, not Spark ML's 0.1. The number of blocks grows
    with the ratings. ALS checkpoints its factor lineage to the shared checkpoint
    folder every 10 rounds. ``numbers`` saves numbering the same ids again when
    several models are trained.
    """
    checkpoint_root(ratings.sparkSession)
    rows = training_rows(ratings)
    numbers = numbers or Numbers.of(rows)
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        implicitPrefs=False,
        seed=seed,
        coldStartStrategy="drop",
    ).setNumBlocks(max(MIN_BLOCKS, -(-rows.count() // RATINGS_PER_BLOCK)))
    return Factorization(als.fit(numbers.attach(rows).select("user", "item", "rating")), numbers)


def fit_report(fitted: Factorization, ratings: DataFrame) -> DataFrame:
    """(n_users, n_items, train_rmse, baseline_rmse) over the training rows.

    The baseline predicts every rating by the global mean, so its error is
    the population standard deviation of the ratings.
    """
    return fitted.score(training_rows(ratings)).agg(
        F.count_distinct("user_id").cast("bigint").alias("n_users"),
        F.count_distinct("item_id").cast("bigint").alias("n_items"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("train_rmse"),
        F.stddev_pop("rating").alias("baseline_rmse"),
    )


def recommend_all(fitted: Factorization, k: int = 10) -> DataFrame:
    """(user_id, item_id, score, rank): top ``k`` items per user, rated ones allowed."""
    return fitted.ranked(fitted.model.recommendForAllUsers(k))


def recommend_for(fitted: Factorization, users: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, item_id, score, rank) for the users in ``users`` (column user_id)."""
    return fitted.ranked(fitted.model.recommendForUserSubset(fitted.numbers.users.join(users, "user_id", "left_semi"), k))
