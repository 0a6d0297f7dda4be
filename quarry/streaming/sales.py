"""Hourly sales of each city from a stream of purchases, each counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.streaming.messages import batch_writer

PURCHASE_SCHEMA = (
    "purchase_id bigint, customer_id bigint, product_code string, category string, quantity int, "
    "amount decimal(12,2), purchased_at timestamp"
)
SALES_SCHEMA = "hour timestamp, city string, n_purchases bigint, revenue decimal(22,2), batch bigint"


def hourly_sales(purchases: DataFrame, members: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """(hour, city, n_purchases, revenue) of a stream, with each buyer's city from the table of members.

    Copies of a purchase count once if no more than ``lateness_seconds`` of
    purchases lie between them; purchases that come later than that are left out.
    """
    cities = members.select(F.col("member_id").alias("customer_id"), "city")
    once = purchases.withWatermark("purchased_at", f"{lateness_seconds} seconds").dropDuplicatesWithinWatermark(["purchase_id"])
    counts = once.join(cities, "customer_id", "left").groupBy(F.window("purchased_at", "1 hour"), "city").agg(
        F.count(F.lit(1)).alias("n_purchases"), F.sum("amount").alias("revenue"))
    return counts.select(F.col("window.start").alias("hour"), "city", "n_purchases", "revenue")


def run_hourly_sales(spark: SparkSession, source: str, members: DataFrame, output: str, checkpoint: str,
                     trigger: str | None = None, lateness_seconds: int = 3600) -> StreamingQuery:
    """Writes the totals that changed in each batch to ``<output>/batch=<id>``.

    Without ``trigger`` the job processes what is there and stops; it goes on
    from the same checkpoint when started again. A batch that is repeated after
    a failure replaces its own folder.
    """
    stream = spark.readStream.schema(PURCHASE_SCHEMA).parquet(source)
    writer = hourly_sales(stream, members, lateness_seconds).writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint).foreachBatch(batch_writer(output))
    if trigger:
        return writer.trigger(processingTime=trigger).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def current_sales(spark: SparkSession, output: str) -> DataFrame:
    """(hour, city, n_purchases, revenue) as they stand after the latest batch."""
    totals = spark.read.schema(SALES_SCHEMA).parquet(output)
    last = totals.groupBy("hour", "city").agg(F.max_by(F.struct("n_purchases", "revenue"), "batch").alias("last"))
    return last.select("hour", "city", "last.*")


LIVE_CITY_SALES_SQL = """
SELECT date_trunc('hour', purchased_at) AS hour, city, count(*) AS n_purchases, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM (SELECT DISTINCT ON (purchase_id) * FROM purchases) p LEFT JOIN members m ON m.member_id = p.customer_id
GROUP BY ALL
"""
