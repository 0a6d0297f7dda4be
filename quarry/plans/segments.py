"""Groups of customers who buy alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import utc_date
from quarry.operators.regression import with_features
from quarry.session import read_table, reliable_checkpoint

#: Each start places the first centres anew; the closest fit counts.
STARTS = 2
#: Passes that look for first centres. More of them find enough different ones also beside extreme customers.
SEARCHES = 5


def customer_habits(purchases: DataFrame) -> DataFrame:
    """(customer_id, n_purchases, total_spent, days_idle): how often, how much and how recently each customer bought."""
    once = purchases.where("customer_id is not null").dropDuplicates(["purchase_id"])
    customers = reliable_checkpoint(once.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_purchases"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("total_spent"),
        F.max(utc_date(F.col("purchased_at"))).alias("last_day"),
    ))
    latest = customers.agg(F.max("last_day")).first()[0]
    return customers.select("customer_id", "n_purchases", "total_spent", F.date_diff(F.lit(latest), "last_day").alias("days_idle"))


def segment_customers(purchases: DataFrame, n_segments: int = 5) -> DataFrame:
    """:func:`customer_habits` with ``segment``, from 1 for the most active customers to ``n_segments``.

    Segments are the clusters of k-means over the logarithms of purchases and
    spending and the idle days, each scaled to the same spread. Where no more
    than ``n_segments`` customers differ, each kind is a segment of its own.
    """
    habits = customer_habits(purchases)
    kinds = habits.drop("customer_id").distinct().limit(n_segments + 1).collect()
    if len(kinds) <= n_segments:
        kinds.sort(key=lambda kind: (-kind.n_purchases, -kind.total_spent, kind.days_idle))
        numbered = habits.sparkSession.createDataFrame(
            [(*kind, i) for i, kind in enumerate(kinds, 1)], "n_purchases bigint, total_spent decimal(22,2), days_idle int, segment int")
        return habits.join(F.broadcast(numbered), habits.columns[1:]).select(*habits.columns, "segment")
    features = with_features(habits.select(
        "*", F.log1p("n_purchases").alias("often"), F.log1p(F.greatest("total_spent", F.lit(0)).cast("double")).alias("much"),
        F.col("days_idle").cast("double").alias("idle"),
    ), ["often", "much", "idle"])
    scaled = StandardScaler(inputCol="features", outputCol="scaled", withMean=True).fit(features).transform(features)
    points = scaled.select(*habits.columns, "scaled").persist()
    try:
        fits = [KMeans(k=n_segments, featuresCol="scaled", seed=seed, initSteps=SEARCHES, maxIter=100).fit(points)
                for seed in range(STARTS)]
    finally:
        points.unpersist()
    best = min(fits, key=lambda model: model.summary.trainingCost)
    centres = [often + much - idle for often, much, idle in best.clusterCenters()]
    order = sorted(range(len(centres)), key=lambda i: -centres[i])
    number = F.array(*(F.lit(order.index(i) + 1) for i in range(len(centres))))
    return best.transform(points).select(*habits.columns, F.get(number, F.col("prediction")).alias("segment"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five segments of customers by how often, how much and how recently they buy."""
    return segment_customers(read_table(spark, data_dir, "purchases"))
