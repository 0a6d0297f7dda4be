"""Products that many customers buy together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table, reliable_checkpoint


def frequent_sets(purchases: DataFrame, min_baskets: int = 5, min_percent: int = 1) -> DataFrame:
    """(products, n_customers, share, lift): each set of products that enough customers have bought.

    A customer's basket holds every product they ever bought. A set is listed if
    at least ``min_baskets`` baskets and ``min_percent`` percent of all contain
    it, however many products it has. ``lift`` says how many times more often
    its products meet than if customers chose them independently.

    Spark's FP-growth mines the sets in parallel; a basket is no longer than the
    list of products, however much a customer buys.
    """
    baskets = reliable_checkpoint(
        purchases.where("customer_id is not null").groupBy("customer_id").agg(F.collect_set("product_code").alias("items")))
    n_baskets = baskets.count()
    least = max(min_baskets, -(-n_baskets * min_percent // 100))
    if n_baskets < least:  # no set can qualify
        baskets = baskets.limit(0)
    # FP-growth rounds the share up to a number of baskets: half a basket less gives exactly `least`.
    mined = FPGrowth(minSupport=min(1.0, (least - 0.5) / max(n_baskets, 1))).fit(baskets).freqItemsets
    sets = reliable_checkpoint(mined.select(F.array_sort("items").alias("products"), F.col("freq").alias("n_customers"),
                                            (F.col("freq") / n_baskets).alias("share")))
    single = sets.where(F.size("products") == 1).select(F.col("products")[0].alias("product"), F.col("share").alias("alone"))
    by_chance = F.aggregate(F.array_sort(F.collect_list("alone")), F.lit(1.0), lambda product, share: product * share)
    return (
        sets.select("*", F.explode("products").alias("product")).join(single, "product")
        .groupBy("products", "n_customers", "share").agg(by_chance.alias("by_chance"))
        .select("products", "n_customers", "share", (F.col("share") / F.col("by_chance")).alias("lift"))
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of products that at least one in a hundred customers has bought."""
    return frequent_sets(read_table(spark, data_dir, "purchases"))


FREQUENT_PRODUCT_SETS_SQL = """
WITH RECURSIVE b AS (SELECT DISTINCT customer_id, product_code FROM purchases WHERE customer_id IS NOT NULL),
t AS (SELECT count(DISTINCT customer_id) AS n FROM b),
s AS (
  SELECT [product_code] AS products, customer_id FROM b
  QUALIFY count(*) OVER (PARTITION BY product_code) >= greatest(5, (SELECT n FROM t) / 100)
  UNION ALL
  SELECT list_append(s.products, b.product_code) AS products, b.customer_id FROM s JOIN b USING (customer_id)
  WHERE b.product_code > s.products[-1]
  QUALIFY count(*) OVER (PARTITION BY list_append(s.products, b.product_code)) >= greatest(5, (SELECT n FROM t) / 100)),
f AS (SELECT products, count(*) AS n_customers, count(*) / (SELECT n FROM t) AS share FROM s GROUP BY products),
e AS (SELECT *, unnest(products) AS product FROM f)
SELECT e.products, e.n_customers, e.share, e.share / product(o.share) AS lift
FROM e JOIN f o ON o.products = [e.product] GROUP BY e.products, e.n_customers, e.share
"""
