"""Choosing the recommender's penalty by its error on ratings that it hasn't seen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.factorization import Numbers, train_als, training_rows
from quarry.plans.ratings import user_holdout
from quarry.session import read_table, reliable_checkpoint, work_dir

PENALTIES = (0.01, 0.1, 0.3)
COLUMNS = "penalty double, n_train bigint, n_test bigint, baseline_rmse double, test_rmse double, is_best boolean"


def root_mean_square(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def tune_penalty(ratings: DataFrame, model_path: str, penalties: Sequence[float] = PENALTIES) -> DataFrame:
    """(penalty, n_train, n_test, baseline_rmse, test_rmse, is_best), one row for each penalty.

    Each user's first ten ratings are held out; those of users and items that no
    other rating has can't be predicted and are left out. The baseline predicts
    the mean training rating. The penalty with the smallest error, and of equal
    ones the smallest, is used to train on all ratings; that model is saved to
    ``model_path``. Without test rows the errors are null and the smallest
    penalty is used.
    """
    split = reliable_checkpoint(user_holdout(ratings).where("rating is not null"))
    train = training_rows(split.where("not is_test"))
    numbers = Numbers.of(train)
    test = reliable_checkpoint(numbers.attach(split.where("is_test")).select("user_id", "item_id", "rating"))
    n_train, mean = train.agg(F.count(F.lit(1)), F.avg("rating")).first()
    n_test, baseline = test.agg(F.count(F.lit(1)), root_mean_square(F.col("rating") - F.lit(mean))).first()
    errors = {}
    for penalty in sorted(penalties):
        scored = train_als(train, reg=penalty, numbers=numbers).score(test)
        errors[penalty] = scored.agg(root_mean_square(F.col("rating") - F.col("prediction"))).first()[0]
    best = min(errors, key=lambda p: (errors[p] is None, errors[p] or 0.0, p))
    train_als(ratings, reg=best).save(model_path)
    return ratings.sparkSession.createDataFrame(
        [(p, n_train, n_test, baseline, error, p == best) for p, error in errors.items()], COLUMNS)


def recommender_tuning(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The held-out error of each penalty; the model with the best one is saved."""
    return tune_penalty(read_table(spark, data_dir, "ratings"), model_path or work_dir(spark, "recommender"))
