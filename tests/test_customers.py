"""Customer segments, forecasts of repeat buyers and frequent product sets."""

import datetime as dt
import math
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from quarry.plans.baskets import FREQUENT_PRODUCT_SETS_SQL, frequent_product_sets, frequent_sets
from quarry.plans.repeat_buyers import forecast_buyers, repeat_buyer_forecast
from quarry.plans.segments import customer_segments, segment_customers
from tests.compare import assert_same_bag, duck_over, duck_rows, spark_rows
from tests.conftest import data_dir

PURCHASES = "purchase_id bigint, customer_id bigint, product_code string, amount decimal(12,2), purchased_at timestamp"


def bought(spark, rows):
    """Made-up purchases from (customer, product, amount, days after the first of January)."""
    start = dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(i, c, p, a if a is None else Decimal(a), start + dt.timedelta(days=d)) for i, (c, p, a, d) in enumerate(rows)], PURCHASES)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_segments_are_compact(spark, folder):
    rows = customer_segments(spark, data_dir(folder)).collect()
    expected = duck_rows(duck_over(data_dir(folder)), """
        WITH p AS (SELECT DISTINCT * FROM purchases WHERE customer_id IS NOT NULL)
        SELECT customer_id, count(*), CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)),
               CAST((SELECT max(purchased_at) FROM p) AS DATE) - CAST(max(purchased_at) AS DATE) FROM p GROUP BY 1""")[1]
    assert_same_bag(spark_rows(spark.createDataFrame(rows).drop("segment")), expected)
    points = np.array([[math.log1p(r.n_purchases), math.log1p(max(r.total_spent, 0)), r.days_idle] for r in rows])
    points = (points - points.mean(0)) / points.std(0)
    segment = np.array([r.segment for r in rows])
    assert set(segment) == {1, 2, 3, 4, 5}
    means = np.array([points[segment == s].mean(0) for s in range(1, 6)])
    distances = ((points[:, None] - means)**2).sum(2)
    assert (distances.argmin(1) + 1 == segment).mean() >= 0.99
    assert distances[np.arange(len(rows)), segment - 1].sum() <= 0.4 * (points**2).sum()


def test_few_or_no_customers(spark):
    none = bought(spark, [(None, "a", 1, 0)])
    assert segment_customers(none).collect() == forecast_buyers(none).collect() == frequent_sets(none).collect() == []
    two = {r.customer_id: r for r in segment_customers(bought(spark, [(1, "a", -5, 0), (2, "a", None, 3), (2, "a", 9, 4)])).collect()}
    assert (two[1].total_spent, two[1].days_idle, two[2].n_purchases) == (Decimal(-5), 4, 2)
    assert two[2].segment == 1 and two[1].segment == 2
    # With one month before the latest there is nobody to learn from.
    assert [tuple(r) for r in forecast_buyers(bought(spark, [(1, "a", 1, 0), (2, "a", 1, 40)])).collect()] == [(1, False, 0.5)]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_the_share_of_buyers(spark, folder):
    rows = repeat_buyer_forecast(spark, data_dir(folder)).collect()
    months = duck_rows(duck_over(data_dir(folder)), """
        SELECT DISTINCT customer_id, datediff('month', purchased_at, (SELECT max(purchased_at) FROM purchases WHERE customer_id IS NOT NULL))
        FROM purchases WHERE customer_id IS NOT NULL""")[1]
    at = [{c for c, ago in months if ago == n} for n in (0, 1)]
    before = [{c for c, ago in months if ago > n} for n in (0, 1)]
    assert {r.customer_id: r.bought for r in rows} == {c: c in at[0] for c in before[0]} and len(rows) == len(before[0])
    share = len(before[1] & at[1]) / len(before[1])

    def surprise(forecast):
        return -np.mean([math.log(forecast(r) if r.bought else 1 - forecast(r)) for r in rows])

    assert surprise(lambda r: r.probability) < surprise(lambda r: share) - 0.01


def test_the_latest_month_changes_no_forecast(spark):
    # Made-up customers: the n-th buys in every n-th month.
    rows = [(c, "a", 1, 31 * m) for c in range(1, 7) for m in range(0, 8, c)]
    earlier = [r for r in rows if r[3] < 31 * 7]
    one, other = ({r.customer_id: r.probability for r in forecast_buyers(bought(spark, earlier + [(c, "a", 1, 31 * 7)] * n)).collect()}
                  for c, n in ((1, 1), (6, 9)))
    assert one == pytest.approx(other) and all(0 < p < 1 for p in one.values())


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_frequent_sets_match_sql(spark, folder):
    got = spark_rows(frequent_product_sets(spark, data_dir(folder)))
    assert_same_bag(got, duck_rows(duck_over(data_dir(folder)), FREQUENT_PRODUCT_SETS_SQL)[1])


def test_frequent_sets_of_every_size(spark):
    baskets = {c: "abcd" if c < 5 else "ab" if c < 8 else "c" for c in range(12)}
    rows = [(c, p, 1, 0) for c, basket in baskets.items() for p in basket + basket[0]]
    expected = {}
    for size in range(1, 5):
        for products in combinations("abcd", size):
            n = sum(set(products) <= set(basket) for basket in baskets.values())
            alone = math.prod(sum(p in basket for basket in baskets.values()) / 12 for p in products)
            if n >= 5:
                expected[products] = (n, n / 12, pytest.approx(n / 12 / alone))
    assert {tuple(r.products): tuple(r)[1:] for r in frequent_sets(bought(spark, rows)).collect()} == expected
