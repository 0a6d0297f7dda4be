"""Recommendations from an ALS factorization of the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.factorization import fit_report, recommend_all, recommend_for, train_als
from quarry.operators.relational import attach_names_to_few
from quarry.plans.ratings import history, title_dictionary
from quarry.session import read_table, work_dir
from quarry.sources.sinks import write_csv


def user_recommendations(ratings: DataFrame, titles: DataFrame, user_id: int = 1, k: int = 10,
                         history_path: str | None = None, seed: int = 42) -> DataFrame:
    """(item_id, name, score, rank): the user's top ``k`` items with titles.

    With ``history_path`` the user's rating history, with titles, is written
    there first (CSV with header) as the report that precedes the list.
    """
    if history_path:
        write_csv(history(ratings, titles, user_id), history_path, header=True)
    model = train_als(ratings, seed=seed)
    users = ratings.where((F.col("user_id") == F.lit(user_id)) & F.col("rating").isNotNull()).select("user_id").distinct()
    recs = recommend_for(model, users, k)
    named = attach_names_to_few(recs, title_dictionary(titles), "item_id")
    return named.select("item_id", "name", "score", "rank").orderBy("rank")


def als_model_fit(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fit of a rank-8 ALS model against the global-mean baseline."""
    ratings = read_table(spark, data_dir, "ratings")
    return fit_report(train_als(ratings, seed=seed), ratings)


def recommend_items_all_users(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Top ``k`` predicted items for every user."""
    return recommend_all(train_als(read_table(spark, data_dir, "ratings"), seed=seed), k)


def recommended_titles(spark: SparkSession, data_dir: str, user_id: int = 1, k: int = 10) -> DataFrame:
    """Ten named recommendations for one user, after writing that user's history."""
    return user_recommendations(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "titles"),
        user_id,
        k,
        history_path=work_dir(spark, "user_history"),
    )
