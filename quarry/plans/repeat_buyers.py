"""Who will buy again this month, judged by the months before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import utc_date
from quarry.operators.classification import fit_yes_no
from quarry.session import read_table, reliable_checkpoint

FEATURES = ["purchases", "active", "idle", "age"]


def monthly_purchases(purchases: DataFrame) -> DataFrame:
    """(customer_id, month, n): purchases of each customer in each month with any; months count from year 0."""
    day = utc_date(F.col("purchased_at"))
    once = purchases.where("customer_id is not null").dropDuplicates(["purchase_id"])
    return once.groupBy("customer_id", (F.year(day) * 12 + F.month(day) - 1).alias("month")).agg(F.count(F.lit(1)).alias("n"))


def known_before(months: DataFrame, month: int) -> DataFrame:
    """Everyone who bought before ``month``: the features of those earlier purchases, and ``bought``, whether they did in it."""
    earlier = F.col("month") < month
    customers = months.where(F.col("month") <= month).groupBy("customer_id").agg(
        F.sum(F.when(earlier, F.col("n"))).alias("n"), F.count_if(earlier).alias("n_months"),
        F.min("month").alias("first"), F.max(F.when(earlier, F.col("month"))).alias("last"),
        F.bool_or(~earlier).alias("bought"),
    )
    age = F.lit(month) - F.col("first")
    return customers.where("n is not null").select(
        "customer_id", "bought", F.log("n").alias("purchases"), (F.col("n_months") / age).alias("active"),
        F.log(F.lit(month) - F.col("last")).alias("idle"), F.log(age).alias("age"),
    )


def forecast_buyers(purchases: DataFrame) -> DataFrame:
    """(customer_id, bought, probability) for all who bought before the latest month.

    ``probability`` is the forecast that they buy in the latest month. The model
    learns from the month before it: from those who had bought earlier, and
    whether they came back. The latest month itself only fills ``bought``.
    Without anyone to learn from, every probability is a half.
    """
    months = reliable_checkpoint(monthly_purchases(purchases))
    latest = months.agg(F.max("month")).first()[0] or 0
    model = fit_yes_no(known_before(months, latest - 1), FEATURES, "bought")
    return known_before(months, latest).select("customer_id", "bought", model.probability().alias("probability"))


def repeat_buyer_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each earlier customer was to buy in the latest month, and whether they did."""
    return forecast_buyers(read_table(spark, data_dir, "purchases"))
