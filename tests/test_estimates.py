"""Jobs without an exact answer: factorization laws and sketch error bounds."""

import math

from pyspark.sql import functions as F

from quarry.plans import books, hashtags, ratings, recommendations
from quarry.session import read_table
from tests.conftest import data_dir


def test_als_fit_beats_global_mean(spark):
    row = recommendations.als_model_fit(spark, data_dir("sf0.01")).first()
    r = read_table(spark, data_dir("sf0.01"), "ratings").where(F.col("rating").isNotNull())
    assert row["n_users"] == r.select("user_id").distinct().count()
    assert row["n_items"] == r.select("item_id").distinct().count()
    assert row["train_rmse"] < row["baseline_rmse"]


def test_recommendations_follow_their_laws(spark):
    recs = recommendations.recommend_items_all_users(spark, data_dir("odd")).toPandas()
    n_items = read_table(spark, data_dir("odd"), "ratings").where(F.col("rating").isNotNull()).select(
        "item_id").distinct().count()
    assert recs["score"].map(math.isfinite).all()
    for _, g in recs.groupby("user_id"):
        g = g.sort_values("rank")
        assert len(g) == min(10, n_items)
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        assert g["item_id"].is_unique
        assert (g["score"].diff().dropna() <= 1e-6).all()


def test_user_recommendations_have_titles(spark):
    got = recommendations.recommended_titles(spark, data_dir("sf0.01")).collect()
    assert [r["rank"] for r in got] == list(range(1, 11))


def test_distinct_rater_estimates_within_bounds(spark):
    est = ratings.approx_distinct_raters(spark, data_dir("odd"))
    exact = read_table(spark, data_dir("odd"), "ratings").groupBy("item_id").agg(F.count_distinct("user_id").alias("x"))
    j = est.join(exact, "item_id", "full").toPandas()
    assert j["n_users"].notna().all() and j["x"].notna().all()
    small = j[j["x"] < 10]
    assert ((small["n_users"] - small["x"]).abs() <= 1).all()
    big = j[j["x"] >= 10]
    assert ((big["n_users"] - big["x"]).abs() <= (big["x"] * 0.05).round()).all()


def test_vocabulary_estimate_within_two_percent(spark):
    est = books.approx_distinct_words(spark, data_dir("sf0.01")).first()["n_distinct"]
    exact = books.word_count_normalized(spark, data_dir("sf0.01")).count()
    assert abs(est - exact) <= 0.02 * exact


def test_heavy_hitters_within_bounds(spark):
    folder = data_dir("odd")
    approx = {r["tag"]: r["n"] for r in hashtags.approx_top_hashtags(spark, folder).collect()}
    exact_df = hashtags.tag_counts(read_table(spark, folder, "messages"), F.col("text"))
    exact = {r["tag"]: r["n"] for r in exact_df.collect()}
    total = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    assert len(approx) <= 10
    for tag, n in approx.items():
        assert abs(n - exact.get(tag, 0)) <= 0.001 * total
    for tag, n in exact.items():
        if n > tenth + 0.002 * total:
            assert tag in approx


def test_heavy_hitters_with_more_tags_than_counters(spark):
    # Made-up messages: three dominant tags among 20,000 rare ones.
    rare = spark.range(20000).select(F.concat(F.lit("#r"), F.col("id").cast("string")).alias("text"))
    heavy = spark.range(3000).select(
        F.concat_ws(" ", F.lit("#big"), F.when(F.col("id") % 2 == 0, F.lit("#mid")).otherwise(F.lit("#low")),
                    F.when(F.col("id") % 3 == 0, F.lit("#big")).otherwise(F.lit("x"))).alias("text")
    )
    messages = rare.unionByName(heavy).repartition(8)
    total = 20000 + 3000 * 2 + 1000
    got = {r["tag"]: r["n"] for r in hashtags.heavy_hitter_tags(messages, k=3, tracked=200).collect()}
    assert set(got) == {"#big", "#mid", "#low"}
    exact = {"#big": 4000, "#mid": 1500, "#low": 1500}
    for tag, n in got.items():
        assert abs(n - exact[tag]) <= 0.05 * total


def test_distinct_raters_for_a_heavily_rated_item(spark):
    # Made-up ratings: item 1 rated by 200,000 users (each twice), items 2 and 3 by a few.
    many = spark.range(400000).select((F.col("id") % 200000).alias("user_id"), F.lit(1).cast("bigint").alias("item_id"))
    few = spark.createDataFrame([(1, 2), (2, 2), (2, 2), (5, 3)], "user_id bigint, item_id bigint")
    est = {r["item_id"]: r["n_users"] for r in ratings.distinct_raters_estimate(many.unionByName(few)).collect()}
    assert abs(est[1] - 200000) <= 0.05 * 200000
    assert est[2] == 2 and est[3] == 1
