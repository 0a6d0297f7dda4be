"""Factorization of ratings with large ids, and the choice of its penalty."""

import random

from pyspark.sql import functions as F

from quarry.operators.factorization import Factorization, fit_report, recommend_all, recommend_for, train_als
from quarry.plans.tuning import recommender_tuning
from tests.conftest import data_dir

BIG = 2**40


def made_up_ratings(spark, offset):
    draw = random.Random(4)
    rows = [(offset + u, offset * 2 + i, float(1 + (u + i) % 5)) for u in range(30) for i in range(20) if draw.random() < 0.6]
    return spark.createDataFrame([*rows, (offset, offset * 2, None)], "user_id bigint, item_id bigint, rating double")


def test_ids_of_64_bits_train_and_come_back(spark, scratch):
    small, large = (train_als(made_up_ratings(spark, offset)) for offset in (0, BIG))
    rows = [sorted(map(tuple, recommend_all(m, 3).collect())) for m in (small, large)]
    assert len(rows[1]) == 90 and all(u >= BIG and i >= 2 * BIG for u, i, _, _ in rows[1])
    assert [(u + BIG, i + 2 * BIG, k) for u, i, _, k in rows[0]] == [(u, i, k) for u, i, _, k in rows[1]]
    report = fit_report(large, made_up_ratings(spark, BIG)).first()
    assert (report.n_users, report.n_items) == (30, 20) and report.train_rmse < report.baseline_rmse / 2
    large.save(f"{scratch}/model")
    again = Factorization.load(spark, f"{scratch}/model")
    one = spark.createDataFrame([(BIG + 3,), (5,)], "user_id bigint")
    assert recommend_for(again, one, 3).collect() == [r for r in recommend_for(large, one, 3).collect()]
    assert {r.user_id for r in recommend_for(again, one, 3).collect()} == {BIG + 3}


def test_the_best_penalty_beats_the_mean(spark, scratch):
    rows = recommender_tuning(spark, data_dir("sf0.01"), f"{scratch}/best").orderBy("penalty").collect()
    assert [r.penalty for r in rows] == [0.01, 0.1, 0.3]
    assert len({(r.n_train, r.n_test, r.baseline_rmse) for r in rows}) == 1
    best = [r for r in rows if r.is_best]
    assert len(best) == 1 and best[0].test_rmse == min(r.test_rmse for r in rows) < best[0].baseline_rmse
    ratings = spark.read.parquet(f"{data_dir('sf0.01')}/ratings.parquet").where("rating is not null")
    users = Factorization.load(spark, f"{scratch}/best").numbers.users
    assert users.count() == ratings.agg(F.count_distinct("user_id")).first()[0]
