"""Linear regression on labelled points: gradient-descent ridge weight,
elastic net with intercept, a repeatable half split and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.regression import fit_elastic_net, gradient_descent_weight, with_features
from quarry.operators.splits import hash_half
from quarry.session import read_table


def split_points(points: DataFrame) -> DataFrame:
    """Points with ``is_test``: an md5 half of point_id, independent of partitioning."""
    return points.select("point_id", "label", "x", hash_half(F.col("point_id")).alias("is_test"))


def elastic_net_fit(points: DataFrame) -> DataFrame:
    """(slope, intercept) of elastic net (reg 0.3, mix 0.8) on the training half."""
    train = split_points(points).where(~F.col("is_test"))
    model = fit_elastic_net(train, ["x"])
    return points.sparkSession.createDataFrame(
        [(float(model.coefficients[0]), float(model.intercept))], "slope double, intercept double"
    )


def elastic_net_scores(points: DataFrame) -> DataFrame:
    """(point_id, label, prediction) for the test half, model trained on the other half."""
    split = split_points(points)
    model = fit_elastic_net(split.where(~F.col("is_test")), ["x"])
    test = with_features(split.where(F.col("is_test")), ["x"])
    return model.transform(test).select("point_id", "label", F.col("prediction").cast("double"))


def ridge_scores(points: DataFrame) -> DataFrame:
    """(point_id, label, prediction = w * x), trained and scored on the same points."""
    w = gradient_descent_weight(points).first()["weight"]
    return points.select("point_id", "label", (F.lit(w) * F.col("x")).alias("prediction"))


# ---- jobs over a data folder ------------------------------------------------

def points_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points with a repeatable test flag."""
    return split_points(read_table(spark, data_dir, "points"))


def ridge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-descent ridge weight and rounds run."""
    return gradient_descent_weight(read_table(spark, data_dir, "points"))


def ridge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge predictions beside labels."""
    return ridge_scores(read_table(spark, data_dir, "points"))


def elastic_net_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net slope and intercept on the training half."""
    return elastic_net_fit(read_table(spark, data_dir, "points"))


def elastic_net_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net predictions for the test half."""
    return elastic_net_scores(read_table(spark, data_dir, "points"))


# ---- expected answers as DuckDB SQL over the tables as views ---------------

POINTS_SPLIT_SQL = """
SELECT point_id, label, x, substr(md5(CAST(point_id AS VARCHAR)), 1, 1) < '8' AS is_test FROM points
"""
RIDGE_WEIGHTS_SQL = """
WITH RECURSIVE m AS (SELECT avg(x * x) AS sxx, avg(x * label) AS sxy FROM points),
gd(t, w, done) AS (
  SELECT 0, 0.0::DOUBLE, false
  UNION ALL
  SELECT gd.t + 1,
         gd.w * (1 - 0.01 / sqrt(gd.t + 1)) - (1 / sqrt(gd.t + 1)) * (m.sxx * gd.w - m.sxy),
         gd.t + 1 >= 2 AND abs((gd.w * (1 - 0.01 / sqrt(gd.t + 1)) - (1 / sqrt(gd.t + 1)) * (m.sxx * gd.w - m.sxy)) - gd.w)
             < 0.001 * greatest(abs(gd.w * (1 - 0.01 / sqrt(gd.t + 1)) - (1 / sqrt(gd.t + 1)) * (m.sxx * gd.w - m.sxy)), 1)
  FROM gd, m WHERE NOT gd.done AND gd.t < 100)
SELECT w AS weight, CAST(t AS INTEGER) AS rounds FROM gd ORDER BY t DESC LIMIT 1
"""
RIDGE_PREDICTIONS_SQL = f"""
WITH w AS ({RIDGE_WEIGHTS_SQL})
SELECT point_id, label, w.weight * x AS prediction FROM points, w
"""
_ENET = """
WITH tr AS (SELECT * FROM points WHERE NOT (substr(md5(CAST(point_id AS VARCHAR)), 1, 1) < '8')),
m AS (SELECT avg(x) AS mx, avg(label) AS my, stddev_pop(x) AS sx, stddev_pop(label) AS sy, corr(x, label) AS r FROM tr),
f AS (SELECT sign(r) * greatest(abs(r) - (0.3 / sy) * 0.8, 0) / (1 + (0.3 / sy) * 0.2) * sy / sx AS slope, mx, my FROM m),
model AS (SELECT slope, my - slope * mx AS intercept FROM f)
"""
ELASTIC_NET_MODEL_SQL = _ENET + "SELECT slope, intercept FROM model"
ELASTIC_NET_PREDICTIONS_SQL = _ENET + """
SELECT point_id, label, intercept + slope * x AS prediction FROM points, model
WHERE substr(md5(CAST(point_id AS VARCHAR)), 1, 1) < '8'
"""
