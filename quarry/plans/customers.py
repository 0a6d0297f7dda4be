"""How long customers keep buying after their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table


def retention(purchases: DataFrame) -> DataFrame:
    """(cohort_month, months_later, n_customers, share): who of those who first bought in a month bought again later.

    A customer's months are gathered before the shuffle as a set of month
    numbers, so that a customer costs one row, however much they buy.
    """
    month = F.year("purchased_at") * 12 + F.month("purchased_at") - 1
    customers = purchases.where("customer_id is not null").groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    first = customers.withColumn("cohort", F.array_min("months"))
    active = first.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("n_customers"))
    # Every customer of a cohort bought in its first month. One row for each month: the join is small.
    sizes = active.where("month = cohort").select("cohort", F.col("n_customers").alias("size"))
    return active.join(sizes, "cohort").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_later"), "n_customers", (F.col("n_customers") / F.col("size")).alias("share"),
    )


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each month's new customers who buy again in later months."""
    return retention(read_table(spark, data_dir, "purchases"))


CUSTOMER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', purchased_at) AS DATE) AS m FROM purchases WHERE customer_id IS NOT NULL),
c AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS cohort FROM a),
n AS (SELECT cohort AS cohort_month, CAST(datediff('month', cohort, m) AS INTEGER) AS months_later, count(*) AS n FROM c GROUP BY ALL)
SELECT cohort_month, months_later, n AS n_customers, n / max(n) OVER (PARTITION BY cohort_month) AS share FROM n
"""
