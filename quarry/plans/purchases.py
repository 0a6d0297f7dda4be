"""Spend per customer and products bought per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import collect_sorted_by_key, sum_by_key
from quarry.session import read_table


def spend(purchases: DataFrame) -> DataFrame:
    """(customer_id, total): exact decimal sum of non-null amounts, refunds included."""
    known = purchases.where(F.col("customer_id").isNotNull())
    return sum_by_key(known, "customer_id", "amount", name="total")


def spend_ranked(purchases: DataFrame) -> DataFrame:
    """Spend ordered by total ascending (nulls last), ties by customer id."""
    return spend(purchases).orderBy(F.asc_nulls_last("total"), F.asc("customer_id"))


def city_products(purchases: DataFrame, members: DataFrame, distinct: bool = False) -> DataFrame:
    """(city, products): sorted product codes bought by members of each city.

    Purchases are counted per (customer, product) before the join, so a very
    active customer or a very large city costs one row per distinct product,
    not one per purchase; the list is expanded from those counts at the end.
    """
    per_customer = purchases.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "product_code").agg(
        F.count(F.lit(1)).alias("_n")
    )
    cities = members.where(F.col("city").isNotNull()).select(F.col("member_id").alias("customer_id"), "city")
    joined = per_customer.join(cities, on="customer_id", how="inner")
    return collect_sorted_by_key(joined, "city", "product_code", "products", distinct=distinct, weight="_n")


# ---- jobs over a data folder ------------------------------------------------

def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spent per customer."""
    return spend(read_table(spark, data_dir, "purchases"))


def customer_spend_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per customer from smallest to largest."""
    return spend_ranked(read_table(spark, data_dir, "purchases"))


def products_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought in each city, repeats kept."""
    return city_products(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "members"))


def distinct_products_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products bought in each city."""
    return city_products(
        read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "members"), distinct=True
    )


# ---- expected answers as DuckDB SQL over the tables as views ---------------

CUSTOMER_SPEND_SQL = """
SELECT customer_id, CAST(sum(amount) AS DECIMAL(22,2)) AS total FROM purchases
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
CUSTOMER_SPEND_RANKED_SQL = CUSTOMER_SPEND_SQL + " ORDER BY total ASC NULLS LAST, customer_id"
PRODUCTS_BY_CITY_SQL = """
SELECT m.city, list(p.product_code ORDER BY p.product_code) AS products
FROM purchases p JOIN members m ON p.customer_id = m.member_id
WHERE m.city IS NOT NULL GROUP BY m.city
"""
DISTINCT_PRODUCTS_BY_CITY_SQL = """
SELECT m.city, list(DISTINCT p.product_code ORDER BY p.product_code) AS products
FROM purchases p JOIN members m ON p.customer_id = m.member_id
WHERE m.city IS NOT NULL GROUP BY m.city
"""
